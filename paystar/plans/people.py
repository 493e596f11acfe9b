"""Per-person histories: tenure, interruptions, amount changes and moves.

Payments are first reduced to one row per (person, month) with a partial
aggregate; the per-person windows then see at most one row per calendar
month, however many payments a person or a municipality has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystar.functions.dates import month_index, month_start
from paystar.operators.joins import with_municipality
from paystar.plans.common import dealt_by, money_sum, payments_in_year
from paystar.schema import MONEY_TOTAL, Star
from paystar.session import stored


def person_months(payments: DataFrame) -> DataFrame:
    """(beneficiary_id, month, idx, amount, first_code): one row per person and paid month."""
    return payments.groupBy("beneficiary_id", month_start("reference_month").alias("month")).agg(
        money_sum().alias("amount"), F.min("municipality_id").alias("first_code")
    ).withColumn("idx", month_index("month"))


def _runs(df: DataFrame, keys: list[str], **totals: tuple[Callable, str]) -> DataFrame:
    """Longest run of consecutive month indexes per key (gaps and islands), and its number of months.

    ``totals`` adds columns over all rows of a key, each given as a function and the column it
    takes.  It is applied to every run and then to its results, as ``F.min`` and ``F.sum`` can be.
    """
    w = Window.partitionBy(*keys).orderBy("idx")
    islands = df.withColumn("_island", F.col("idx") - F.row_number().over(w))
    lengths = islands.groupBy(*keys, "_island").agg(
        F.count(F.lit(1)).alias("_len"), *(function(column).alias(name) for name, (function, column) in totals.items()))
    return lengths.groupBy(*keys).agg(
        F.max("_len").alias("longest_run"), F.sum("_len").alias("months"),
        *(function(name).alias(name) for name, (function, _) in totals.items()))


def beneficiary_tenure(star: Star) -> DataFrame:
    """First and last month, months paid, gap months, longest run and total per person."""
    months = person_months(star.payments.where(F.col("beneficiary_id").isNotNull()))
    people = _runs(months, ["beneficiary_id"], first_month=(F.min, "month"), last_month=(F.max, "month"),
                   total_amount=(F.sum, "amount"))
    span = month_index("last_month") - month_index("first_month") + 1
    return people.select(
        "beneficiary_id", "first_month", "last_month", F.col("months").alias("months_paid"),
        (span - F.col("months")).cast("bigint").alias("gap_months"),
        F.col("longest_run").cast("bigint"), F.col("total_amount").cast(MONEY_TOTAL))


BENEFICIARY_TENURE_SQL = """
WITH m AS (SELECT beneficiary_id, date_trunc('month', reference_month)::DATE AS month, SUM(amount) AS amount
           FROM payments GROUP BY ALL),
i AS (SELECT *, (year(month) * 12 + month(month)) AS idx FROM m),
g AS (SELECT *, idx - ROW_NUMBER() OVER (PARTITION BY beneficiary_id ORDER BY idx) AS isl FROM i),
r AS (SELECT beneficiary_id, MAX(n) AS longest_run FROM (SELECT beneficiary_id, isl, COUNT(*) AS n FROM g GROUP BY ALL) GROUP BY 1)
SELECT beneficiary_id, MIN(month) AS first_month, MAX(month) AS last_month, COUNT(*) AS months_paid,
       MAX(idx) - MIN(idx) + 1 - COUNT(*) AS gap_months, ANY_VALUE(r.longest_run) AS longest_run,
       SUM(amount) AS total_amount
FROM i JOIN r USING (beneficiary_id) GROUP BY beneficiary_id
"""


def payment_interruptions(star: Star) -> DataFrame:
    """Every run of unpaid months between two paid months of a person."""
    months = person_months(star.payments)
    w = Window.partitionBy("beneficiary_id").orderBy("idx")
    with_prev = months.select("beneficiary_id", "month", "idx", "first_code",
                              F.lag("month").over(w).alias("prev_month"), F.lag("idx").over(w).alias("prev_idx"))
    gaps = with_prev.where(F.col("idx") - F.col("prev_idx") > 1)
    return gaps.select(
        "beneficiary_id",
        F.add_months("prev_month", 1).alias("gap_start"),
        F.add_months("month", -1).alias("gap_end"),
        (F.col("idx") - F.col("prev_idx") - 1).cast("int").alias("gap_months"),
        F.col("first_code").alias("resumed_municipality_id"))


PAYMENT_INTERRUPTIONS_SQL = """
WITH m AS (SELECT beneficiary_id, date_trunc('month', reference_month)::DATE AS month, MIN(municipality_id) AS code
           FROM payments GROUP BY ALL),
l AS (SELECT *, LAG(month) OVER (PARTITION BY beneficiary_id ORDER BY month) AS prev FROM m)
SELECT beneficiary_id, (prev + INTERVAL 1 MONTH)::DATE AS gap_start, (month - INTERVAL 1 MONTH)::DATE AS gap_end,
       ((year(month) * 12 + month(month)) - (year(prev) * 12 + month(prev)) - 1)::INT AS gap_months,
       code AS resumed_municipality_id
FROM l WHERE prev IS NOT NULL AND prev < month - INTERVAL 1 MONTH
"""


def benefit_amount_changes(star: Star) -> DataFrame:
    """Paid months whose total differs from the person's previous paid month."""
    months = person_months(star.payments)
    w = Window.partitionBy("beneficiary_id").orderBy("idx")
    lagged = months.select("beneficiary_id", "month", "amount",
                           F.lag("month").over(w).alias("previous_month"),
                           F.lag("amount").over(w).alias("previous_amount"))
    changed = lagged.where(F.col("previous_month").isNotNull() & (F.col("amount") != F.col("previous_amount")))
    return changed.select("beneficiary_id", "month", "previous_month", "previous_amount", "amount",
                          (F.col("amount") - F.col("previous_amount")).cast(MONEY_TOTAL).alias("change"))


BENEFIT_AMOUNT_CHANGES_SQL = """
WITH m AS (SELECT beneficiary_id, date_trunc('month', reference_month)::DATE AS month, SUM(amount) AS amount
           FROM payments GROUP BY ALL),
l AS (SELECT *, LAG(month) OVER w AS previous_month, LAG(amount) OVER w AS previous_amount
      FROM m WINDOW w AS (PARTITION BY beneficiary_id ORDER BY month))
SELECT beneficiary_id, month, previous_month, previous_amount, amount, amount - previous_amount AS change
FROM l WHERE previous_month IS NOT NULL AND amount <> previous_amount
"""


def interstate_moves(star: Star) -> DataFrame:
    """Moves between states: consecutive single-state months of a person in different states."""
    rows = with_municipality(star.payments, star.municipalities)
    per_month = rows.groupBy("beneficiary_id", month_start("reference_month").alias("month")).agg(
        F.count_distinct("state").alias("_states"), F.min("state").alias("state"))
    single = per_month.where(F.col("_states") == 1)
    w = Window.partitionBy("beneficiary_id").orderBy("month")
    moves = (single.select("beneficiary_id", F.lag("state").over(w).alias("from_state"), F.col("state").alias("to_state"))
             .where(F.col("from_state").isNotNull() & (F.col("from_state") != F.col("to_state"))))
    return moves.groupBy("from_state", "to_state").agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("beneficiary_id").alias("beneficiaries"))


INTERSTATE_MOVES_SQL = """
WITH s AS (SELECT p.beneficiary_id, date_trunc('month', p.reference_month) AS month,
                  COUNT(DISTINCT m.state) AS n, MIN(m.state) AS state
           FROM payments p JOIN municipalities m USING (municipality_id) GROUP BY ALL),
l AS (SELECT beneficiary_id, LAG(state) OVER (PARTITION BY beneficiary_id ORDER BY month) AS from_state, state AS to_state
      FROM s WHERE n = 1)
SELECT from_state, to_state, COUNT(*) AS moves, COUNT(DISTINCT beneficiary_id) AS beneficiaries
FROM l WHERE from_state IS NOT NULL AND from_state <> to_state GROUP BY ALL
"""


def multi_municipality_beneficiaries(star: Star, year: int = 2024) -> DataFrame:
    """People paid in two or more known codes in a year."""
    rows = with_municipality(payments_in_year(star, year), star.municipalities)
    per = rows.groupBy("beneficiary_id").agg(
        F.count_distinct("municipality_id").alias("municipalities"), F.count_distinct("state").alias("states"),
        F.count(F.lit(1)).alias("payments"),
        F.min(month_start("reference_month")).alias("first_month"),
        F.max(month_start("reference_month")).alias("last_month"))
    return per.where(F.col("municipalities") >= 2)


MULTI_MUNICIPALITY_BENEFICIARIES_SQL = """
SELECT p.beneficiary_id, COUNT(DISTINCT p.municipality_id) AS municipalities, COUNT(DISTINCT m.state) AS states,
       COUNT(*) AS payments, MIN(date_trunc('month', p.reference_month))::DATE AS first_month,
       MAX(date_trunc('month', p.reference_month))::DATE AS last_month
FROM payments p JOIN municipalities m USING (municipality_id)
WHERE p.reference_month >= DATE '2024-01-01' AND p.reference_month < DATE '2025-01-01'
GROUP BY p.beneficiary_id HAVING COUNT(DISTINCT p.municipality_id) >= 2
"""


def repeated_instalments(star: Star) -> DataFrame:
    """People paid more than once for one month in one municipality, with the extra amount."""
    payments = dealt_by(star.payments, star.payments.count(), "beneficiary_id", "municipality_id")
    groups = payments.groupBy("beneficiary_id", "municipality_id", month_start("reference_month").alias("reference_month")).agg(
        F.count(F.lit(1)).alias("payments"), F.count_distinct("amount").alias("distinct_amounts"),
        money_sum().alias("total_amount"), F.max("amount").alias("_largest"))
    return groups.where(F.col("payments") >= 2).select(
        "beneficiary_id", "municipality_id", "reference_month", "payments", "distinct_amounts", "total_amount",
        (F.col("total_amount") - F.col("_largest")).cast(MONEY_TOTAL).alias("extra_amount"))


REPEATED_INSTALMENTS_SQL = """
SELECT beneficiary_id, municipality_id, date_trunc('month', reference_month)::DATE AS reference_month,
       COUNT(*) AS payments, COUNT(DISTINCT amount) AS distinct_amounts, SUM(amount) AS total_amount,
       SUM(amount) - MAX(amount) AS extra_amount
FROM payments GROUP BY ALL HAVING COUNT(*) >= 2
"""


def consecutive_dependency(star: Star, year: int = 2024, months: int = 6) -> DataFrame:
    """Per state, people whose longest run of paid months in the year reaches ``months``."""
    rows = with_municipality(payments_in_year(star, year), star.municipalities)
    active = (rows.select("state", "beneficiary_id", month_start("reference_month").alias("month")).distinct()
              .withColumn("idx", month_index("month")))
    runs = _runs(active, ["state", "beneficiary_id"])
    per_state = runs.groupBy("state").agg(
        F.count(F.lit(1)).alias("beneficiaries"), F.count_if(F.col("longest_run") >= months).alias("qualifying"))
    ratio = F.col("qualifying").cast("decimal(20,0)") * 100 / F.col("beneficiaries").cast("decimal(20,0)")
    return per_state.select("state", "beneficiaries", "qualifying",
                            F.round(ratio, 2).cast("decimal(10,2)").alias("qualifying_pct"))


CONSECUTIVE_DEPENDENCY_SQL = """
WITH a AS (SELECT DISTINCT m.state, p.beneficiary_id, year(p.reference_month) * 12 + month(p.reference_month) AS idx
           FROM payments p JOIN municipalities m USING (municipality_id)
           WHERE p.reference_month >= DATE '2024-01-01' AND p.reference_month < DATE '2025-01-01'),
g AS (SELECT *, idx - ROW_NUMBER() OVER (PARTITION BY state, beneficiary_id ORDER BY idx) AS isl FROM a),
r AS (SELECT state, beneficiary_id, MAX(n) AS run FROM (SELECT state, beneficiary_id, isl, COUNT(*) AS n FROM g GROUP BY ALL) GROUP BY ALL)
SELECT state, COUNT(*) AS beneficiaries, COUNT(*) FILTER (WHERE run >= 6) AS qualifying,
       ROUND(100.0 * COUNT(*) FILTER (WHERE run >= 6) / COUNT(*), 2)::DECIMAL(10,2) AS qualifying_pct
FROM r GROUP BY state
"""


def top_beneficiaries_by_total(star: Star, year: int = 2024, k: int = 100) -> DataFrame:
    """The k people with the largest totals in a year, with names and places.

    The cut is a per-partition top-k merged on the driver side of the plan
    (``TakeOrderedAndProject``), so no task holds more than k rows per
    partition; the names are joined to the k rows only.
    """
    per = payments_in_year(star, year).groupBy("beneficiary_id").agg(
        money_sum().alias("total_amount"), F.count(F.lit(1)).alias("payments"),
        F.count_distinct("municipality_id").alias("municipalities"))
    top = per.orderBy(F.col("total_amount").desc(), F.col("beneficiary_id")).limit(k)
    ranked = top.withColumn("ranking", F.rank().over(Window.orderBy(F.col("total_amount").desc())).cast("bigint"))
    names = star.beneficiaries.select("beneficiary_id", "beneficiary_name")
    ranked = stored(ranked, "top-people")
    # The k rows travel to the names, so the dimension is scanned but not shuffled.
    names = names.join(F.broadcast(ranked.select("beneficiary_id")), "beneficiary_id")
    return (ranked.join(names, "beneficiary_id", "left")
            .select("beneficiary_id", "beneficiary_name", "total_amount", "payments", "municipalities", "ranking"))


TOP_BENEFICIARIES_BY_TOTAL_SQL = """
WITH t AS (SELECT beneficiary_id, SUM(amount) AS total_amount, COUNT(*) AS payments,
                  COUNT(DISTINCT municipality_id) AS municipalities
           FROM payments WHERE reference_month >= DATE '2024-01-01' AND reference_month < DATE '2025-01-01'
           GROUP BY 1 ORDER BY total_amount DESC, beneficiary_id LIMIT 100)
SELECT t.beneficiary_id, b.beneficiary_name, t.total_amount, t.payments, t.municipalities,
       RANK() OVER (ORDER BY t.total_amount DESC) AS ranking
FROM t LEFT JOIN beneficiaries b USING (beneficiary_id)
"""
