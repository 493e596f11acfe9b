"""What drives the monthly change in a state's spend: people who enter, leave, move or get another amount."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystar.functions.dates import month_start
from paystar.operators.joins import with_municipality
from paystar.plans.common import dealt_by
from paystar.schema import MONEY_TOTAL, Star


def spend_change_drivers(star: Star) -> DataFrame:
    """One row per state and month with a payment in that month or the one before.

    Payments are dealt by person and summed per person, state and month.  Each sum counts as the
    current amount of its month and as the previous amount of the next, so that all that is needed
    about a person in a month, in every state, meets in one group of a few rows.
    """
    first, last, known = star.payments.join(star.municipalities.select("municipality_id"), "municipality_id", "left_semi").agg(
        F.trunc(F.min("reference_month"), "month"), F.trunc(F.max("reference_month"), "month"), F.count(F.lit(1))).first()
    payments = with_municipality(star.payments, star.municipalities).select(
        "beneficiary_id", "state", month_start("reference_month").alias("month"), "amount")
    sums = dealt_by(payments, known, "beneficiary_id").groupBy("beneficiary_id", "state", "month").agg(F.sum("amount").alias("amount"))
    none = F.lit(None).cast(MONEY_TOTAL)
    sides = sums.select("beneficiary_id", "state", F.inline(F.array(
        F.struct("month", F.col("amount").alias("current"), none.alias("previous")),
        F.struct(F.add_months("month", 1).alias("month"), none.alias("current"), F.col("amount").alias("previous")))))
    places = (sides.where((F.col("month") > F.lit(first)) & (F.col("month") <= F.lit(last)))
              .groupBy("beneficiary_id", "month", "state").agg(F.max("current").alias("current"), F.max("previous").alias("previous")))
    everywhere = Window.partitionBy("beneficiary_id", "month")
    rows = places.select("*", F.count("current").over(everywhere).alias("paid_now"),
                         F.count("previous").over(everywhere).alias("paid_before"))
    new, gone = F.col("previous").isNull(), F.col("current").isNull()

    def total(amount, condition=F.lit(True)):
        return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0)).cast(MONEY_TOTAL)

    return rows.groupBy("state", "month").agg(
        total(F.col("previous")).alias("previous_amount"),
        total(F.col("current"), new & (F.col("paid_before") == 0)).alias("entered_amount"),
        total(F.col("current"), new & (F.col("paid_before") > 0)).alias("moved_in_amount"),
        total(F.col("current") - F.col("previous")).alias("changed_amount"),
        total(F.col("previous"), gone & (F.col("paid_now") == 0)).alias("left_amount"),
        total(F.col("previous"), gone & (F.col("paid_now") > 0)).alias("moved_out_amount"),
        total(F.col("current")).alias("current_amount"))


# Reference statement for DuckDB over tables registered under their own names.
SPEND_CHANGE_DRIVERS_SQL = """
WITH s AS (SELECT beneficiary_id AS id, state, date_trunc('month', reference_month)::DATE AS month, SUM(amount) AS amount
           FROM payments JOIN municipalities USING (municipality_id) GROUP BY ALL),
pairs AS (
  SELECT COALESCE(c.id, p.id) AS id, COALESCE(c.state, p.state) AS state, COALESCE(c.month, (p.month + INTERVAL 1 MONTH)::DATE) AS month,
         c.amount AS cur, p.amount AS prev
  FROM s c FULL JOIN s p ON c.id = p.id AND c.state = p.state AND c.month = (p.month + INTERVAL 1 MONTH)::DATE),
moves AS (SELECT *, COUNT(cur) OVER w AS now, COUNT(prev) OVER w AS before FROM pairs WINDOW w AS (PARTITION BY id, month))
SELECT state, month, COALESCE(SUM(prev), 0)::DECIMAL(20,2) AS previous_amount,
       COALESCE(SUM(cur) FILTER (WHERE prev IS NULL AND before = 0), 0)::DECIMAL(20,2) AS entered_amount,
       COALESCE(SUM(cur) FILTER (WHERE prev IS NULL AND before > 0), 0)::DECIMAL(20,2) AS moved_in_amount,
       COALESCE(SUM(cur - prev), 0)::DECIMAL(20,2) AS changed_amount,
       COALESCE(SUM(prev) FILTER (WHERE cur IS NULL AND now = 0), 0)::DECIMAL(20,2) AS left_amount,
       COALESCE(SUM(prev) FILTER (WHERE cur IS NULL AND now > 0), 0)::DECIMAL(20,2) AS moved_out_amount,
       COALESCE(SUM(cur), 0)::DECIMAL(20,2) AS current_amount
FROM moves WHERE month > (SELECT MIN(month) FROM s) AND month <= (SELECT MAX(month) FROM s) GROUP BY state, month
"""
