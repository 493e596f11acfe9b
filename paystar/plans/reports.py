"""The twelve analytical reports over the star.

Every report filters payments by a date range that reaches the Parquet scan,
joins the bounded municipality dimension by broadcast, and aggregates with
map-side partial aggregation before any shuffle.  Windows only ever run over
aggregated rows (states, months, municipalities), never over payments.

Each report has a DuckDB statement beside it (``*_SQL``) that states the same
result over tables registered under their own names, with default parameters;
the tests compare the two.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystar.functions.dates import month_start
from paystar.operators.joins import bounded_broadcast
from paystar.plans.common import (
    decimal_mean, largest_city, located_in_year, money_sum, payments_in_year, pct,
)
from paystar.schema import Star
from paystar.session import stored

FOCUS_STATES = ("BA", "PI", "MA", "PA", "SE")


def _city_codes(star: Star, city: str, state: str) -> DataFrame:
    return star.municipalities.where(
        (F.col("municipality_name") == city) & (F.col("state") == state)).select("municipality_id")


def payment_history(star: Star, beneficiary_id: int, municipality_id: int, year: int = 2024) -> DataFrame:
    """One person's payments in one municipality, flagged for the year and for back pay."""
    person = star.beneficiaries.where(F.col("beneficiary_id") == beneficiary_id).select(
        "beneficiary_id", "beneficiary_name")
    place = star.municipalities.where(F.col("municipality_id") == municipality_id).select("municipality_id")
    rows = (star.payments
            .where((F.col("beneficiary_id") == beneficiary_id) & (F.col("municipality_id") == municipality_id))
            .join(bounded_broadcast(person), "beneficiary_id")
            .join(bounded_broadcast(place), "municipality_id"))
    ref_year, post_year = F.year("reference_month"), F.year("posting_month")
    retro = (ref_year == year - 1) & (post_year == year)
    label = F.date_format("reference_month", "MM-yyyy")
    return (rows.select(
        "beneficiary_name", "amount",
        (ref_year == year).alias("in_year"),
        label.alias("reference_label"),
        retro.alias("is_retroactive"),
        F.when(retro, label).alias("retroactive_label"),
        "reference_month")
        .orderBy("reference_month").drop("reference_month"))



def pareto_by_state(star: Star, year: int = 2024) -> DataFrame:
    """Each state's share and cumulative share of the year's spend."""
    per_state = located_in_year(star, year).groupBy("state").agg(
        money_sum().alias("total_amount"),
        F.count_distinct("beneficiary_id").alias("people"),
        F.count_distinct("municipality_id").alias("places"))
    # One row per state: the unpartitioned windows below see a few dozen rows.
    share = per_state.withColumn("pct_of_total", pct(F.col("total_amount"),
                                                     F.sum("total_amount").over(Window.partitionBy())))
    running = Window.orderBy(F.col("pct_of_total").desc())  # default RANGE frame: ties share a value
    return (share.select(
        "state", "total_amount", "pct_of_total",
        F.sum("pct_of_total").over(running).alias("cumulative_pct"),
        F.try_divide(F.col("total_amount").cast("double"), F.col("people").cast("double")).alias("amount_per_beneficiary"),
        F.try_divide(F.col("total_amount").cast("double"), F.col("places").cast("double")).alias("amount_per_municipality"))
        .orderBy(F.col("pct_of_total").desc()))


PARETO_BY_STATE_SQL = """
WITH s AS (
  SELECT m.state, SUM(p.amount) AS total_amount,
         COUNT(DISTINCT p.beneficiary_id) AS people, COUNT(DISTINCT p.municipality_id) AS places
  FROM payments p JOIN municipalities m USING (municipality_id)
  WHERE p.reference_month >= DATE '2024-01-01' AND p.reference_month < DATE '2025-01-01'
  GROUP BY m.state),
t AS (SELECT *, 100.0 * total_amount / SUM(total_amount) OVER () AS pct_of_total FROM s)
SELECT state, total_amount, pct_of_total,
       SUM(pct_of_total) OVER (ORDER BY pct_of_total DESC) AS cumulative_pct,
       total_amount / people AS amount_per_beneficiary,
       total_amount / places AS amount_per_municipality
FROM t ORDER BY pct_of_total DESC
"""


def city_vs_state_trend(star: Star, city: str | None = None, state: str = "SP", year: int = 2024) -> DataFrame:
    """Monthly head count of a city against the mean municipality of its state."""
    city = city if city is not None else largest_city(star, state)
    in_state = located_in_year(star, year, ("municipality_name", "state")).where(F.col("state") == state)
    month = F.date_format("reference_month", "yyyy-MM").alias("month")
    city_counts = (in_state.where(F.col("municipality_name") == city).groupBy(month)
                   .agg(F.count_distinct("beneficiary_id").alias("city_beneficiaries")))
    per_code = in_state.groupBy(month, "municipality_id").agg(
        F.count_distinct("beneficiary_id").alias("people"))
    in_month = per_code.groupBy("month").agg(F.sum("people").alias("people"), F.count(F.lit(1)).alias("places"))
    joined = city_counts.join(in_month, "month").withColumn("one", F.lit(1))
    w = Window.orderBy("month")  # at most twelve rows

    def change(total: str, parts: str):
        """Change of ``total / parts`` in percent, from whole numbers with one division, so it is rounded once."""
        now, n = F.col(total).cast("decimal(15,0)"), F.col(parts).cast("decimal(6,0)")
        before, n_before = (F.coalesce(F.lag(c).over(w), F.col(c)).cast(kind)
                            for c, kind in ((total, "decimal(15,0)"), (parts, "decimal(6,0)")))
        return F.round(F.try_divide((now * n_before - before * n) * 100, before * n), 2).cast("double")

    return (joined.select(
        "month", F.col("city_beneficiaries").cast("bigint"),
        F.round(F.col("people").cast("decimal(20,0)") / F.col("places").cast("decimal(20,0)"), 0).cast("double").alias("state_avg_beneficiaries"),
        change("city_beneficiaries", "one").alias("city_change_pct"),
        change("people", "places").alias("state_change_pct"))
        .orderBy("month"))


_CITY_SQL = """(SELECT m.municipality_name FROM payments p JOIN municipalities m USING (municipality_id)
   WHERE m.state = 'SP' GROUP BY m.municipality_id, m.municipality_name
   ORDER BY COUNT(*) DESC, m.municipality_id LIMIT 1)"""

CITY_VS_STATE_TREND_SQL = f"""
WITH y AS (
  SELECT p.*, m.municipality_name, strftime(p.reference_month, '%Y-%m') AS month
  FROM payments p JOIN municipalities m USING (municipality_id)
  WHERE m.state = 'SP' AND p.reference_month >= DATE '2024-01-01' AND p.reference_month < DATE '2025-01-01'),
c AS (SELECT month, COUNT(DISTINCT beneficiary_id) AS n FROM y
      WHERE municipality_name = {_CITY_SQL} GROUP BY month),
k AS (SELECT month, municipality_id, COUNT(DISTINCT beneficiary_id) AS n FROM y GROUP BY ALL),
s AS (SELECT month, SUM(n)::DECIMAL(38,18) / COUNT(*) AS mean FROM k GROUP BY month),
j AS (SELECT c.month, c.n, s.mean,
             COALESCE(LAG(c.n) OVER (ORDER BY c.month), c.n) AS pn,
             COALESCE(LAG(s.mean) OVER (ORDER BY c.month), s.mean) AS pm
      FROM c JOIN s USING (month))
SELECT month, n AS city_beneficiaries, ROUND(mean, 0)::DOUBLE AS state_avg_beneficiaries,
       ROUND((n - pn) * 100.0 / pn, 2) AS city_change_pct,
       ROUND((mean - pm) * 100 / pm, 2)::DOUBLE AS state_change_pct
FROM j ORDER BY month
"""


def continuous_dependency(star: Star, city: str | None = None, state: str = "SP", year: int = 2024,
                          months: int = 6) -> DataFrame:
    """Share of the city's people in the year paid in exactly ``months`` distinct months."""
    city = city if city is not None else largest_city(star, state)
    codes = bounded_broadcast(_city_codes(star, city, state))
    per_person = (payments_in_year(star, year).join(codes, "municipality_id")
                  .groupBy("beneficiary_id")
                  .agg(F.count_distinct(month_start("reference_month")).alias("months")))
    totals = per_person.agg(F.count(F.lit(1)).alias("total_beneficiaries"),
                            F.count_if(F.col("months") == months).alias("continuous_beneficiaries"))
    ratio = F.try_divide(F.col("continuous_beneficiaries").cast("decimal(20,0)") * 100,
                         F.col("total_beneficiaries").cast("decimal(20,0)"))
    return totals.select(
        F.col("total_beneficiaries").cast("bigint"), F.col("continuous_beneficiaries").cast("bigint"),
        F.round(ratio, 2).cast("decimal(10,2)").alias("continuous_pct"))


CONTINUOUS_DEPENDENCY_SQL = f"""
WITH per AS (
  SELECT p.beneficiary_id, COUNT(DISTINCT date_trunc('month', p.reference_month)) AS months
  FROM payments p JOIN municipalities m USING (municipality_id)
  WHERE m.state = 'SP' AND m.municipality_name = {_CITY_SQL}
    AND p.reference_month >= DATE '2024-01-01' AND p.reference_month < DATE '2025-01-01'
  GROUP BY p.beneficiary_id)
SELECT COUNT(*) AS total_beneficiaries, COUNT(*) FILTER (WHERE months = 6) AS continuous_beneficiaries,
       ROUND(100.0 * COUNT(*) FILTER (WHERE months = 6) / NULLIF(COUNT(*), 0), 2)::DECIMAL(10,2) AS continuous_pct
FROM per
"""


def payment_outliers(star: Star, year: int = 2024, factor: float | int | Decimal = 2) -> DataFrame:
    """Payments of the year above ``factor`` times their municipality's mean."""
    in_year = payments_in_year(star, year)
    stats = in_year.groupBy("municipality_id").agg(
        F.sum("amount").alias("_total"), F.count(F.lit(1)).alias("_n"))
    factor_lit = F.lit(Decimal(str(factor)))
    flagged = (in_year.join(bounded_broadcast(stored(stats, "municipality-means")), "municipality_id")
               .where(F.col("amount") * F.col("_n") > factor_lit * F.col("_total")))
    names = star.beneficiaries.select("beneficiary_id", "beneficiary_name")
    places = bounded_broadcast(star.municipalities.select("municipality_id", "municipality_name", "state"))
    return (flagged.join(names, "beneficiary_id").join(places, "municipality_id")
            .select("beneficiary_name", "municipality_name", "state", "amount",
                    (F.col("_total").cast("double") / F.col("_n")).alias("municipality_avg"))
            .orderBy(F.col("amount").desc()))


PAYMENT_OUTLIERS_SQL = """
WITH y AS (SELECT * FROM payments
           WHERE reference_month >= DATE '2024-01-01' AND reference_month < DATE '2025-01-01'),
s AS (SELECT municipality_id, SUM(amount) AS total, COUNT(*) AS n FROM y GROUP BY municipality_id)
SELECT b.beneficiary_name, m.municipality_name, m.state, y.amount, s.total::DOUBLE / s.n AS municipality_avg
FROM y JOIN s USING (municipality_id) JOIN beneficiaries b USING (beneficiary_id)
     JOIN municipalities m USING (municipality_id)
WHERE y.amount * s.n > 2 * s.total
ORDER BY y.amount DESC
"""


def high_volume_municipalities(star: Star, threshold: float | int | Decimal = 50_000_000) -> DataFrame:
    """Municipality codes whose all-time spend is above ``threshold``."""
    per_code = star.payments.groupBy("municipality_id").agg(
        money_sum().alias("total_amount"), F.count_distinct("beneficiary_id").alias("beneficiaries"))
    dim = bounded_broadcast(star.municipalities.select("municipality_id", "municipality_name", "state"))
    return (per_code.where(F.col("total_amount") > F.lit(Decimal(str(threshold))))
            .join(dim, "municipality_id")
            .select("municipality_name", "state", "total_amount", "beneficiaries")
            .orderBy(F.col("total_amount").desc()))


HIGH_VOLUME_MUNICIPALITIES_SQL = """
SELECT m.municipality_name, m.state, SUM(p.amount) AS total_amount, COUNT(DISTINCT p.beneficiary_id) AS beneficiaries
FROM payments p JOIN municipalities m USING (municipality_id)
GROUP BY m.municipality_id, m.municipality_name, m.state
HAVING SUM(p.amount) > 50000000
ORDER BY total_amount DESC
"""


def capital_vs_interior(star: Star, state: str = "SP", capital: str | None = None, year: int = 2024) -> DataFrame:
    """The capital of a state against the rest of the state in a year."""
    capital = capital if capital is not None else largest_city(star, state)
    rows = located_in_year(star, year, ("municipality_name", "state")).where(F.col("state") == state)
    location = F.when(F.col("municipality_name") == capital, F.lit("capital")).otherwise(F.lit("interior"))
    return rows.groupBy(location.alias("location")).agg(
        money_sum().alias("total_amount"), F.count_distinct("beneficiary_id").alias("beneficiaries"))


CAPITAL_VS_INTERIOR_SQL = f"""
SELECT CASE WHEN m.municipality_name = {_CITY_SQL} THEN 'capital' ELSE 'interior' END AS location,
       SUM(p.amount) AS total_amount, COUNT(DISTINCT p.beneficiary_id) AS beneficiaries
FROM payments p JOIN municipalities m USING (municipality_id)
WHERE m.state = 'SP' AND p.reference_month >= DATE '2024-01-01' AND p.reference_month < DATE '2025-01-01'
GROUP BY 1
"""


def beneficiary_change(star: Star, month_a: dt.date = dt.date(2024, 1, 1),
                       month_b: dt.date = dt.date(2024, 6, 1)) -> DataFrame:
    """Net change per state in distinct paid people between two reference months."""
    rows = star.payments.where(F.col("reference_month").isin(month_a, month_b))
    rows = rows.join(bounded_broadcast(star.municipalities.select("municipality_id", "state")), "municipality_id")
    counted = rows.groupBy("state").agg(
        F.count_distinct(F.when(F.col("reference_month") == F.lit(month_a), F.col("beneficiary_id"))).alias("beneficiaries_a"),
        F.count_distinct(F.when(F.col("reference_month") == F.lit(month_b), F.col("beneficiary_id"))).alias("beneficiaries_b"))
    return (counted.withColumn("change", F.col("beneficiaries_b") - F.col("beneficiaries_a"))
            .orderBy(F.col("change").desc()))


BENEFICIARY_CHANGE_SQL = """
SELECT m.state,
       COUNT(DISTINCT CASE WHEN p.reference_month = DATE '2024-01-01' THEN p.beneficiary_id END) AS beneficiaries_a,
       COUNT(DISTINCT CASE WHEN p.reference_month = DATE '2024-06-01' THEN p.beneficiary_id END) AS beneficiaries_b,
       beneficiaries_b - beneficiaries_a AS change
FROM payments p JOIN municipalities m USING (municipality_id)
WHERE p.reference_month IN (DATE '2024-01-01', DATE '2024-06-01')
GROUP BY m.state ORDER BY change DESC
"""


def median_beneficiaries(star: Star, exclude_states: Sequence[str] = ("DF",)) -> DataFrame:
    """Per state, the exact median of distinct paid people per municipality name.

    The median runs over one value per municipality name, a set bounded by
    the dimension, so the exact ``percentile`` aggregate is safe here.
    """
    dim = star.municipalities.where(~F.col("state").isin(*exclude_states)) if exclude_states else star.municipalities
    rows = star.payments.join(bounded_broadcast(dim.select("municipality_id", "municipality_name", "state")),
                              "municipality_id")
    per_name = rows.groupBy("state", "municipality_name").agg(F.count_distinct("beneficiary_id").alias("n"))
    return (per_name.groupBy("state").agg(F.percentile("n", 0.5).cast("double").alias("median_beneficiaries"))
            .orderBy(F.col("median_beneficiaries").desc()))


MEDIAN_BENEFICIARIES_SQL = """
WITH n AS (
  SELECT m.state, m.municipality_name, COUNT(DISTINCT p.beneficiary_id) AS n
  FROM payments p JOIN municipalities m USING (municipality_id)
  WHERE m.state <> 'DF' GROUP BY ALL)
SELECT state, quantile_cont(n, 0.5)::DOUBLE AS median_beneficiaries FROM n
GROUP BY state ORDER BY median_beneficiaries DESC
"""


def top_average_payment(star: Star, focus_states: Sequence[str] = FOCUS_STATES, year: int = 2024,
                        k: int = 10) -> DataFrame:
    """Top municipality names by mean payment, for focus states and nationwide.

    Both lists come from one stored aggregate, a row per municipality name; each is cut with ``orderBy().limit()``
    (a per-partition top-k merge), then ranked over its k rows, which gives
    the global rank because every higher mean is inside the cut.
    """
    groups = stored(located_in_year(star, year, ("municipality_name", "state")).groupBy(
        "municipality_name", "state").agg(decimal_mean().alias("mean")), "municipality-means")
    order = [F.col("mean").desc(), F.col("municipality_name"), F.col("state")]

    def top(category: str, df: DataFrame) -> DataFrame:
        cut = df.orderBy(*order).limit(k)
        return cut.select(
            F.lit(category).alias("category"),
            F.rank().over(Window.orderBy(F.col("mean").desc())).cast("bigint").alias("ranking"),
            "municipality_name", "state", F.col("mean").cast("double").alias("avg_amount"))

    focus = top("focus", groups.where(F.col("state").isin(*focus_states)))
    national = top("national", groups)
    return focus.unionByName(national).orderBy("ranking", "category")


TOP_AVERAGE_PAYMENT_SQL = """
WITH g AS (
  SELECT m.municipality_name, m.state, AVG(p.amount) AS mean
  FROM payments p JOIN municipalities m USING (municipality_id)
  WHERE p.reference_month >= DATE '2024-01-01' AND p.reference_month < DATE '2025-01-01'
  GROUP BY ALL),
f AS (SELECT * FROM g WHERE state IN ('BA','PI','MA','PA','SE') ORDER BY mean DESC, municipality_name, state LIMIT 10),
n AS (SELECT * FROM g ORDER BY mean DESC, municipality_name, state LIMIT 10)
SELECT 'focus' AS category, RANK() OVER (ORDER BY mean DESC) AS ranking, municipality_name, state, mean::DOUBLE AS avg_amount FROM f
UNION ALL
SELECT 'national', RANK() OVER (ORDER BY mean DESC), municipality_name, state, mean::DOUBLE FROM n
ORDER BY ranking, category
"""


def payment_bands(star: Star, focus_states: Sequence[str] = FOCUS_STATES, year: int = 2024,
                  cutoff: float | int | Decimal = 700) -> DataFrame:
    """Low and high payment counts for the focus states and for all others."""
    rows = located_in_year(star, year)
    group = F.when(F.col("state").isin(*focus_states), F.lit("focus")).otherwise(F.lit("other"))
    cut = F.lit(Decimal(str(cutoff)))
    counted = rows.groupBy(group.alias("state_group")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col("amount") <= cut).alias("low_payments"),
        F.count_if(F.col("amount") > cut).alias("high_payments"))
    return counted.withColumn("high_pct", pct(F.col("high_payments"), F.col("payments")))


PAYMENT_BANDS_SQL = """
SELECT CASE WHEN m.state IN ('BA','PI','MA','PA','SE') THEN 'focus' ELSE 'other' END AS state_group,
       COUNT(*) AS payments, COUNT(*) FILTER (WHERE p.amount <= 700) AS low_payments,
       COUNT(*) FILTER (WHERE p.amount > 700) AS high_payments,
       100.0 * COUNT(*) FILTER (WHERE p.amount > 700) / COUNT(*) AS high_pct
FROM payments p JOIN municipalities m USING (municipality_id)
WHERE p.reference_month >= DATE '2024-01-01' AND p.reference_month < DATE '2025-01-01'
GROUP BY 1
"""


def state_statistics(star: Star, year: int = 2024) -> DataFrame:
    """Minimum, maximum, mean and sample deviation of amounts per state."""
    return (located_in_year(star, year).groupBy("state").agg(
        F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount"),
        F.avg("amount").cast("double").alias("avg_amount"),
        F.stddev_samp(F.col("amount").cast("double")).alias("stddev_amount"))
        .orderBy(F.col("stddev_amount").desc_nulls_first()))


STATE_STATISTICS_SQL = """
SELECT m.state, MIN(p.amount) AS min_amount, MAX(p.amount) AS max_amount,
       AVG(p.amount)::DOUBLE AS avg_amount, STDDEV_SAMP(p.amount::DOUBLE) AS stddev_amount
FROM payments p JOIN municipalities m USING (municipality_id)
WHERE p.reference_month >= DATE '2024-01-01' AND p.reference_month < DATE '2025-01-01'
GROUP BY m.state ORDER BY stddev_amount DESC NULLS FIRST
"""

__all__ = [
    "FOCUS_STATES", "payment_history", "pareto_by_state", "city_vs_state_trend", "continuous_dependency",
    "payment_outliers", "high_volume_municipalities", "capital_vs_interior", "beneficiary_change",
    "median_beneficiaries", "top_average_payment", "payment_bands", "state_statistics",
]
