"""How likely a person's payments are to stop within three months.

A discrete-time survival model: every month in which a person was paid is one
observation, which either ends in three months without a payment or does not.
Observations are grouped by what was known about the person in that month:

- months with a payment among the last three and among the last twelve, and
- how long after the start of the records the first payment came.  People who were
  there from the start have been paid for longer than the records can tell.

The chance of leaving is the share of observations in a group that did end,
pulled towards the share over all groups where a group is small.

Payments are often booked months late, so each month of a person carries the month
in which it was first booked, and every observation sees only what had been booked by
then.  The model for a month learns from observations whose three months had passed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystar.functions.dates import month_index
from paystar.operators.joins import bounded_broadcast
from paystar.session import stored

AHEAD = 3
# Observations from so many months teach the model; older ones tell less about today.
LEARNED_MONTHS = 12
# Observations that the overall share of leavers counts for in each group.
PRIOR = 50
_GROUP = ["last_three", "last_twelve", "entered"]


def paid_months(payments: DataFrame) -> DataFrame:
    """(beneficiary_id, months) with the months of each person as (month, booked), one entry per calendar month."""
    first = payments.groupBy("beneficiary_id", month_index("reference_month").alias("month")).agg(
        F.min(month_index("posting_month")).alias("booked"))
    return first.groupBy("beneficiary_id").agg(F.collect_list(F.struct("month", "booked")).alias("months"))


def _known(months: Column, at: Column) -> Column:
    return F.filter(months, lambda m: (m["month"] <= at) & (m["booked"] <= at))


def _group(months: Column, at: Column, start: int) -> list[Column]:
    """The columns of ``_GROUP`` for what was known at month ``at``, with records from month ``start`` on."""
    known = _known(months, at)

    def within(n: int) -> Column:
        return F.size(F.filter(known, lambda m: m["month"] > at - n))

    return [within(3).alias("last_three"), within(12).alias("last_twelve"),
            F.least(F.coalesce(F.array_min(F.transform(known, lambda m: m["month"])), at) - start, F.lit(3)).alias("entered")]


def _stays(months: Column, at: Column) -> Column:
    return F.exists(months, lambda m: (m["month"] > at) & (m["month"] <= at + AHEAD))


def _risk(people: DataFrame, as_of: int) -> DataFrame:
    """(beneficiary_id, exit_probability) of everyone paid for month ``as_of``, from what was known in it."""
    now = F.lit(as_of)
    past = people.select("beneficiary_id", _known(F.col("months"), now).alias("months"))
    start = past.agg(F.min(F.array_min(F.transform("months", lambda m: m["month"])))).first()[0] or 0
    observed = (past.select("months", F.explode("months.month").alias("at"))
                .where(F.col("at").between(as_of - AHEAD - LEARNED_MONTHS + 1, as_of - AHEAD))
                .select(*_group(F.col("months"), F.col("at"), start), (~_stays(F.col("months"), F.col("at"))).alias("left")))
    groups = stored(observed.groupBy(*_GROUP).agg(F.count("*").alias("seen"), F.count_if("left").alias("left")), "exit-groups")
    seen, left = groups.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.coalesce(F.sum("left"), F.lit(0))).first()
    overall = (left + 1) / (seen + 2)
    chances = groups.select(*_GROUP, ((F.col("left") + PRIOR * overall) / (F.col("seen") + PRIOR)).alias("chance"))
    targets = people.where(F.exists("months", lambda m: m["month"] == now)).select("beneficiary_id", *_group(F.col("months"), now, start))
    return targets.join(bounded_broadcast(chances), _GROUP, "left").select(
        "beneficiary_id", F.coalesce("chance", F.lit(overall)).alias("exit_probability"))


def programme_exit_risk(payments: DataFrame) -> DataFrame:
    """Everyone paid for the latest month, and everyone paid three months before it, whose outcome is known."""
    people = stored(paid_months(payments), "paid-months")
    latest = people.agg(F.max(F.array_max(F.transform("months", lambda m: m["month"])))).first()[0] or 0
    parts = []
    for as_of, known in ((latest, False), (latest - AHEAD, True)):
        day = F.make_date(F.lit(as_of // 12), F.lit(as_of % 12 + 1), F.lit(1))
        risk = _risk(people, as_of)
        left = people.select("beneficiary_id", (~_stays(F.col("months"), F.lit(as_of))).alias("has_left"))
        risk = risk.join(left, "beneficiary_id") if known else risk.withColumn("has_left", F.lit(None).cast("boolean"))
        parts.append(risk.select("beneficiary_id", day.alias("as_of_month"), "has_left", "exit_probability"))
    return parts[0].unionByName(parts[1])


def exit_accuracy(risk: DataFrame) -> DataFrame:
    """How well the known outcomes were foreseen, one row per month.

    ``mean_left`` and ``mean_stayed`` are the mean probabilities of those who left and who
    stayed; ``right_order`` is the chance that a leaver got the higher one of the two, ties half.
    """
    # A model has one probability per group, so this table stays small.
    levels = risk.where("has_left is not null").groupBy("as_of_month", "exit_probability").agg(
        F.count_if("has_left").alias("left"), F.count_if(~F.col("has_left")).alias("stayed"))
    below = Window.partitionBy("as_of_month").orderBy("exit_probability").rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.withColumn("lower", F.coalesce(F.sum("stayed").over(below), F.lit(0)) + F.col("stayed") / 2)
    p, left, stayed = F.col("exit_probability"), F.sum("left"), F.sum("stayed")
    return levels.groupBy("as_of_month").agg(
        left.alias("people_left"), stayed.alias("people_stayed"),
        F.try_divide(F.sum(p * F.col("left")), left).alias("mean_left"), F.try_divide(F.sum(p * F.col("stayed")), stayed).alias("mean_stayed"),
        F.try_divide(F.sum(F.col("left") * F.col("lower")), (left * stayed).cast("double")).alias("right_order"))
