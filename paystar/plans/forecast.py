"""Forecast of monthly benefit spend per state.

Recent reference months are incomplete: back pay for a month keeps arriving
for up to several months after it.  The forecast therefore first "nowcasts"
each month by dividing what has been booked so far by the share of a month's
final amount that is normally booked at that age (estimated from older,
settled months), then fits a least-squares trend per state over the whole
history and extends it ``horizon`` months ahead.  Months count less the older
they are (``fade`` per month), so the trend can turn.

The band comes from experience: the same forecast is replayed from every earlier
month, and the band is as wide as ``BAND`` of the past errors at that distance
were, measured in each state's own scatter around its trend.

Everything starts from one aggregate of the facts, spend per (state,
reference month, posting month), whose size is bounded by the calendar and
not by the number of payments.  A back-test replays the forecast from many
past months ("origins") over that aggregate, each origin seeing only what
had been booked by then, so it also costs one scan of the facts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.functions.dates import month_index, month_start, months_between_months
from paystar.operators.joins import with_municipality
from paystar.schema import Star
from paystar.session import checkpoint_root

# What a month counts against the next younger one, and the share of past errors inside the band.
FADE, BAND = 0.6, 0.9


def posting_cube(star: Star, as_of=None) -> DataFrame:
    """Spend per (state, reference month, posting month); the forecast's only scan of the facts.

    ``as_of`` (a first-of-month date) keeps payments posted up to that month.
    Payments of a code missing from the dimension keep a NULL state: they
    still count in the completion factors, which are national.
    """
    payments = star.payments
    if as_of is not None:
        payments = payments.where(month_start("posting_month") <= F.lit(as_of))
    return (with_municipality(payments, star.municipalities, how="left")
            .groupBy("state", month_start("reference_month").alias("month"),
                     month_start("posting_month").alias("posted"))
            .agg(F.sum(F.col("amount").cast("double")).alias("amount")))


def stored_cube(star: Star, as_of=None) -> DataFrame:
    """``posting_cube`` checkpointed once, so every branch of a forecast reads it instead of the facts.

    The cube has one row per (state, reference month, posting month), so the
    stored copy stays small however many payments there are.
    """
    checkpoint_root(star.payments.sparkSession)
    return posting_cube(star, as_of).checkpoint(eager=True)


def _as_seen_from(cube: DataFrame, origins: list) -> DataFrame:
    """Each cube row once per origin month at or after its posting month."""
    seen = F.filter(F.array(*[F.lit(o) for o in origins]), lambda o: o >= F.col("posted"))
    return cube.select("*", F.explode(seen).alias("origin"))


def completion_factors(seen: DataFrame, settle_months: int = 6) -> DataFrame:
    """(origin, age, factor): share of a month's final amount booked within ``age`` months.

    Estimated, per origin, from reference months at least ``settle_months``
    older than the origin, whose amounts are taken as final.
    """
    settled = seen.where(F.col("month") <= F.add_months("origin", -settle_months))
    lagged = settled.select("origin", F.greatest(months_between_months("posted", "month"), F.lit(0)).alias("lag"),
                            "amount")
    per_lag = lagged.groupBy("origin", "lag").agg(F.sum("amount").alias("amount"))
    ages = F.explode(F.sequence(F.lit(0), F.lit(settle_months))).alias("age")
    grid = per_lag.select("origin", "lag", "amount", ages)
    return grid.groupBy("origin", "age").agg(
        (F.sum(F.when(F.col("lag") <= F.col("age"), F.col("amount"))) / F.sum("amount")).alias("factor"))


def _trend_ahead(seen: DataFrame, horizon: int, fade: float, settle_months: int) -> DataFrame:
    """(origin, state, step, month, forecast_amount, scatter, fitted_months) from what each origin has seen."""
    factors = completion_factors(seen, settle_months)
    monthly = (seen.where(F.col("state").isNotNull() & (F.col("month") <= F.col("origin")))
               .groupBy("origin", "state", "month").agg(F.sum("amount").alias("booked"))
               .withColumn("age", F.least(months_between_months("origin", "month"), F.lit(settle_months))))
    x, y, w = (F.col(c) for c in "xyw")
    # One row per (origin, age): a few hundred rows at most.
    nowcast = (monthly.join(F.broadcast(factors), ["origin", "age"], "left")
               .select("origin", "state", (F.col("booked") / F.coalesce("factor", F.lit(1.0))).alias("y"),
                       (month_index("month") - month_index("origin")).alias("x"))
               .withColumn("w", F.pow(F.lit(fade), -x)))
    sums = {"n": F.count("*"), "sw": F.sum(w), "sx": F.sum(w * x), "sy": F.sum(w * y), "sxy": F.sum(w * x * y),
            "sxx": F.sum(w * x * x), "syy": F.sum(w * y * y)}
    fit = nowcast.groupBy("origin", "state").agg(*(v.alias(k) for k, v in sums.items()))
    mean_x, mean_y = F.col("sx") / F.col("sw"), F.col("sy") / F.col("sw")
    var_x = F.col("sxx") / F.col("sw") - mean_x * mean_x
    cov, var_y = F.col("sxy") / F.col("sw") - mean_x * mean_y, F.col("syy") / F.col("sw") - mean_y * mean_y
    slope = F.when(F.col("n") > 1, cov / var_x).otherwise(0.0)
    fit = fit.select("origin", "state", "n", slope.alias("slope"), (mean_y - slope * mean_x).alias("level"),
                     F.sqrt(F.greatest(var_y - slope * cov, F.lit(0.0))).alias("scatter"))
    return (fit.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
            .select("origin", "state", "step", F.add_months("origin", F.col("step")).alias("month"),
                    F.greatest(F.col("level") + F.col("slope") * F.col("step"), F.lit(0.0)).alias("forecast_amount"),
                    "scatter", F.col("n").cast("int").alias("fitted_months")))


def forecast_from_cube(cube: DataFrame, origins: list, horizon: int = 3, fade: float = FADE,
                       settle_months: int = 6) -> DataFrame:
    """Forecasts per (origin, state) for the ``horizon`` months after each origin.

    For every origin month only rows posted by then are used, for its trend and
    for the past errors that set its band.  An origin too early to have past errors
    gets a band of two scatters, and ``tried`` is 0.
    """
    first = cube.agg(F.min("month")).first()[0]
    earlier = _months(first, max(origins))[settle_months:] if first else []
    replayed = _trend_ahead(_as_seen_from(cube, sorted({*earlier, *origins})), horizon, fade, settle_months)
    final = (_as_seen_from(cube, origins).where("state is not null").where(F.col("month") <= F.add_months("origin", -settle_months))
             .groupBy("origin", "state", "month").agg(F.sum("amount").alias("actual")))
    past = replayed.where(F.col("origin").isin(earlier)).select("state", "month", "step", "forecast_amount", "scatter")
    error = F.abs(F.col("forecast_amount") - F.col("actual")) / F.greatest("scatter", F.lit(1.0))
    widths = (past.join(final, ["state", "month"]).groupBy("origin", "step")
              .agg(F.percentile(error, F.lit(BAND)).alias("width"), F.count("*").alias("tried")))
    half = F.coalesce("width", F.lit(2.0)) * F.greatest("scatter", F.lit(1.0))
    return (replayed.where(F.col("origin").isin(origins)).join(F.broadcast(widths), ["origin", "step"], "left")
            .select("origin", "state", "step", "month", "forecast_amount",
                    F.greatest(F.col("forecast_amount") - half, F.lit(0.0)).alias("lower_amount"),
                    (F.col("forecast_amount") + half).alias("upper_amount"), "fitted_months",
                    F.coalesce("tried", F.lit(0)).alias("tried")))


def spend_forecast_by_state(star: Star, horizon: int = 3, fade: float = FADE, as_of=None) -> DataFrame:
    """Monthly spend forecast per state for the ``horizon`` months after the data.

    ``as_of`` (a first-of-month date) limits the history to payments posted
    up to that month, which is how the forecast is back-tested.
    """
    cube = stored_cube(star, as_of)
    last = as_of or cube.agg(F.max("posted")).first()[0]
    return forecast_from_cube(cube, [last], horizon, fade).select(
        "state", "month", "forecast_amount", "lower_amount", "upper_amount", "fitted_months")


def _months(first: dt.date, last: dt.date) -> list[dt.date]:
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def forecast_backtest(star: Star, horizon: int = 3, fade: float = FADE, settle_months: int = 6) -> DataFrame:
    """Accuracy of ``spend_forecast_by_state`` replayed from every usable past month.

    An origin is usable when it has ``settle_months`` of older history for
    the completion factors and a settled month to forecast.  Each forecast
    month is compared with its final spend, so only months at least
    ``settle_months`` before the last posting month are scored.  Per state
    and step ahead (and per step nationwide, with state NULL, and overall,
    with step NULL too): the number of origins scored, the weighted absolute
    percentage error, the bias and the share of months inside the band, counted
    where past errors set the band.
    """
    cube = stored_cube(star)
    bounds = cube.agg(F.min("month").alias("first"), F.max("posted").alias("last")).first()
    if bounds["first"] is None:
        raise ValueError("no payments to back-test")
    months = _months(bounds["first"], bounds["last"])
    # The last month whose spend is final, and the origins that forecast at least one such month.
    settled_until = months[-settle_months - 1] if len(months) > settle_months else None
    origins = [o for o in months[settle_months:] if settled_until and o < settled_until]
    if not origins:
        raise ValueError("the history is too short to back-test")
    actual = (cube.where(F.col("state").isNotNull() & (F.col("month") <= F.lit(settled_until)))
              .groupBy("state", "month").agg(F.sum("amount").alias("actual")))
    forecasts = forecast_from_cube(cube, origins, horizon, fade, settle_months)
    scored = forecasts.join(actual, ["state", "month"])
    inside = (F.col("actual") >= F.col("lower_amount")) & (F.col("actual") <= F.col("upper_amount"))
    return (scored.rollup("step", "state").agg(
        F.count_distinct("origin").alias("origins"),
        (F.sum(F.abs(F.col("forecast_amount") - F.col("actual"))) / F.sum("actual")).alias("wape"),
        (F.sum(F.col("forecast_amount") - F.col("actual")) / F.sum("actual")).alias("bias"),
        F.avg(F.when(F.col("tried") > 0, inside.cast("double"))).alias("band_coverage"))
        .select("state", "step", "origins", "wape", "bias", "band_coverage"))
