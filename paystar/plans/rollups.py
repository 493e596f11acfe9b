"""Municipality and state rollups of a year's spend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from paystar.functions.dates import in_year, month_start
from paystar.operators.joins import bounded_broadcast
from paystar.plans.common import dealt_by, located_in_year, money_sum, payments_in_year, pct
from paystar.schema import MONEY_TOTAL, Star


def state_municipality_rollup(star: Star, year: int = 2024) -> DataFrame:
    """Spend, rows and distinct people per municipality, per state and nationwide, in one pass.

    Payments are dealt by person and summed per person and municipality.  One of these sums counts
    the person in each municipality, one in each state and one nationwide, so that the levels only
    add up numbers and no people are shuffled again.
    """
    located = located_in_year(star, year, ("municipality_name", "state")).select(
        "beneficiary_id", "state", "municipality_id", "municipality_name", "amount")
    rows = dealt_by(located, payments_in_year(star, year).count(), "beneficiary_id")
    place = ["state", "municipality_id", "municipality_name"]
    sums = rows.groupBy("beneficiary_id", *place).agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("payments"))

    def first_in(window: WindowSpec) -> Column:
        """1 for the first of a known person's sums in the window, else 0."""
        return ((F.row_number().over(window) == 1) & F.col("beneficiary_id").isNotNull()).cast("bigint")

    in_state = Window.partitionBy("beneficiary_id", "state").orderBy("municipality_id", "municipality_name")
    anywhere = Window.partitionBy("beneficiary_id").orderBy(*place)
    people = sums.select(*place, "amount", "payments", F.col("beneficiary_id").isNotNull().cast("bigint").alias("_here"),
                         first_in(in_state).alias("_in_state"), first_in(anywhere).alias("_anywhere"))
    grouped = people.groupingSets([place, ["state"], []], *place).agg(
        money_sum().alias("total_amount"), F.sum("payments").alias("payments"), F.sum("_here").alias("_here"),
        F.sum("_in_state").alias("_in_state"), F.sum("_anywhere").alias("_anywhere"), F.grouping_id().alias("_g"))
    beneficiaries = (F.when(F.col("_g") == 0, F.col("_here")).when(F.col("_g") == 3, F.col("_in_state"))
                     .otherwise(F.col("_anywhere")))
    level = (F.when(F.col("_g") == 0, F.lit("municipality"))
             .when(F.col("_g") == 3, F.lit("state")).otherwise(F.lit("national")))
    return grouped.select(level.alias("level"), "state", "municipality_id", "municipality_name",
                          "total_amount", "payments", beneficiaries.alias("beneficiaries"))


STATE_MUNICIPALITY_ROLLUP_SQL = """
WITH y AS (SELECT p.*, m.municipality_name, m.state FROM payments p JOIN municipalities m USING (municipality_id)
           WHERE p.reference_month >= DATE '2024-01-01' AND p.reference_month < DATE '2025-01-01')
SELECT 'municipality' AS level, state, municipality_id, municipality_name, SUM(amount) AS total_amount,
       COUNT(*) AS payments, COUNT(DISTINCT beneficiary_id) AS beneficiaries FROM y GROUP BY state, municipality_id, municipality_name
UNION ALL
SELECT 'state', state, NULL, NULL, SUM(amount), COUNT(*), COUNT(DISTINCT beneficiary_id) FROM y GROUP BY state
UNION ALL
SELECT 'national', NULL, NULL, NULL, SUM(amount), COUNT(*), COUNT(DISTINCT beneficiary_id) FROM y
"""


def top_municipalities_per_state(star: Star, year: int = 2024, k: int = 5) -> DataFrame:
    """The k codes with the largest yearly spend in every state, ranked within it.

    Codes are aggregated before the per-state window, so each window sees at
    most the state's municipalities.
    """
    per_code = payments_in_year(star, year).groupBy("municipality_id").agg(
        money_sum().alias("total_amount"), F.count_distinct("beneficiary_id").alias("beneficiaries"))
    dim = bounded_broadcast(star.municipalities.select("municipality_id", "municipality_name", "state"))
    named = per_code.join(dim, "municipality_id")
    order = Window.partitionBy("state").orderBy(F.col("total_amount").desc(), F.col("municipality_id"))
    rank = Window.partitionBy("state").orderBy(F.col("total_amount").desc())
    ranked = named.select("*", F.row_number().over(order).alias("_pos"), F.rank().over(rank).alias("ranking"))
    return ranked.where(F.col("_pos") <= k).select(
        "state", "municipality_id", "municipality_name", "total_amount", "beneficiaries",
        F.col("ranking").cast("bigint"))


TOP_MUNICIPALITIES_PER_STATE_SQL = """
WITH c AS (SELECT municipality_id, SUM(amount) AS total_amount, COUNT(DISTINCT beneficiary_id) AS beneficiaries
           FROM payments WHERE reference_month >= DATE '2024-01-01' AND reference_month < DATE '2025-01-01' GROUP BY 1),
r AS (SELECT m.state, c.municipality_id, m.municipality_name, c.total_amount, c.beneficiaries,
             ROW_NUMBER() OVER (PARTITION BY m.state ORDER BY c.total_amount DESC, c.municipality_id) AS pos,
             RANK() OVER (PARTITION BY m.state ORDER BY c.total_amount DESC) AS ranking
      FROM c JOIN municipalities m USING (municipality_id))
SELECT state, municipality_id, municipality_name, total_amount, beneficiaries, ranking FROM r WHERE pos <= 5
"""


def year_over_year_municipality_change(star: Star, year_a: int = 2023, year_b: int = 2024) -> DataFrame:
    """Spend and distinct people per code in two reference years, with the change."""
    rows = star.payments.where(in_year("reference_month", year_a) | in_year("reference_month", year_b))
    in_a, in_b = in_year("reference_month", year_a), in_year("reference_month", year_b)
    zero = F.lit(0)
    per = rows.groupBy("municipality_id").agg(
        F.coalesce(F.sum(F.when(in_a, F.col("amount"))), zero).cast(MONEY_TOTAL).alias("amount_a"),
        F.coalesce(F.sum(F.when(in_b, F.col("amount"))), zero).cast(MONEY_TOTAL).alias("amount_b"),
        F.count_distinct(F.when(in_a, F.col("beneficiary_id"))).alias("beneficiaries_a"),
        F.count_distinct(F.when(in_b, F.col("beneficiary_id"))).alias("beneficiaries_b"))
    dim = bounded_broadcast(star.municipalities.select("municipality_id", "municipality_name", "state"))
    change = (F.col("amount_b") - F.col("amount_a")).cast(MONEY_TOTAL)
    return per.join(dim, "municipality_id").select(
        "municipality_id", "municipality_name", "state", "amount_a", "amount_b", "beneficiaries_a",
        "beneficiaries_b", change.alias("amount_change"),
        pct(change, F.when(F.col("amount_a") != 0, F.col("amount_a"))).alias("amount_change_pct"))


YEAR_OVER_YEAR_MUNICIPALITY_CHANGE_SQL = """
WITH c AS (SELECT municipality_id,
             COALESCE(SUM(amount) FILTER (WHERE year(reference_month) = 2023), 0) AS amount_a,
             COALESCE(SUM(amount) FILTER (WHERE year(reference_month) = 2024), 0) AS amount_b,
             COUNT(DISTINCT beneficiary_id) FILTER (WHERE year(reference_month) = 2023) AS beneficiaries_a,
             COUNT(DISTINCT beneficiary_id) FILTER (WHERE year(reference_month) = 2024) AS beneficiaries_b
           FROM payments WHERE year(reference_month) IN (2023, 2024) GROUP BY 1)
SELECT c.municipality_id, m.municipality_name, m.state, amount_a, amount_b, beneficiaries_a, beneficiaries_b,
       amount_b - amount_a AS amount_change, 100.0 * (amount_b - amount_a) / NULLIF(amount_a, 0) AS amount_change_pct
FROM c JOIN municipalities m USING (municipality_id)
"""


def unpaid_municipalities(star: Star, year: int = 2024) -> DataFrame:
    """Dimension rows with no payment in a year, with their last paid month."""
    paid = star.payments.where(in_year("reference_month", year)).select("municipality_id").distinct()
    last = star.payments.groupBy("municipality_id").agg(F.max(month_start("reference_month")).alias("last_paid_month"))
    unpaid = star.municipalities.join(bounded_broadcast(paid), "municipality_id", "left_anti")
    return unpaid.join(last, "municipality_id", "left").select(
        "municipality_id", "municipality_name", "state", "last_paid_month")


UNPAID_MUNICIPALITIES_SQL = """
SELECT m.municipality_id, m.municipality_name, m.state,
       (SELECT MAX(date_trunc('month', p.reference_month))::DATE FROM payments p WHERE p.municipality_id = m.municipality_id) AS last_paid_month
FROM municipalities m
WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.municipality_id = m.municipality_id
                  AND p.reference_month >= DATE '2024-01-01' AND p.reference_month < DATE '2025-01-01')
"""
