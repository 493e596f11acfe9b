"""Month-grain views of spend: dashboards, back pay, cohorts and flows.

Months are first-of-month dates of ``reference_month`` (mid-month dates join
their month).  Every plan aggregates payments first; windows run over the
aggregated (state, month) or (person, month) rows, whose size per key is
bounded by the number of calendar months, never by payment rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystar.functions.dates import month_index, month_start, months_between_months
from paystar.operators.joins import bounded_broadcast, with_municipality
from paystar.plans.common import money_sum, pct
from paystar.schema import MONEY_TOTAL, Star
from paystar.session import stored


def latest_month(payments: DataFrame):
    """The latest first-of-month reference month in the data (one aggregated value)."""
    return payments.agg(F.max(month_start("reference_month"))).first()[0]


def monthly_spend_by_state(star: Star) -> DataFrame:
    """Spend, payments, distinct people and distinct codes per state and month."""
    rows = with_municipality(star.payments, star.municipalities)
    return rows.groupBy("state", month_start("reference_month").alias("month")).agg(
        money_sum().alias("total_amount"), F.count(F.lit(1)).alias("payments"),
        F.count_distinct("beneficiary_id").alias("beneficiaries"),
        F.count_distinct("municipality_id").alias("municipalities"))


MONTHLY_SPEND_BY_STATE_SQL = """
SELECT m.state, date_trunc('month', p.reference_month)::DATE AS month, SUM(p.amount) AS total_amount,
       COUNT(*) AS payments, COUNT(DISTINCT p.beneficiary_id) AS beneficiaries,
       COUNT(DISTINCT p.municipality_id) AS municipalities
FROM payments p JOIN municipalities m USING (municipality_id) GROUP BY ALL
"""


def _lag() -> F.Column:
    return months_between_months("posting_month", "reference_month")


def retroactive_payments_summary(star: Star) -> DataFrame:
    """Back pay (booked in a later month than it pays for) per state and posting month."""
    rows = with_municipality(star.payments.where(_lag() > 0), star.municipalities)
    return rows.groupBy("state", month_start("posting_month").alias("posting_month")).agg(
        F.count(F.lit(1)).alias("payments"), money_sum().alias("total_amount"),
        F.count_distinct("beneficiary_id").alias("beneficiaries"),
        F.avg(_lag()).cast("double").alias("avg_lag_months"), F.max(_lag()).cast("int").alias("max_lag_months"))


RETROACTIVE_PAYMENTS_SUMMARY_SQL = """
WITH r AS (SELECT p.*, m.state,
             (year(posting_month) - year(reference_month)) * 12 + month(posting_month) - month(reference_month) AS lag
           FROM payments p JOIN municipalities m USING (municipality_id))
SELECT state, date_trunc('month', posting_month)::DATE AS posting_month, COUNT(*) AS payments,
       SUM(amount) AS total_amount, COUNT(DISTINCT beneficiary_id) AS beneficiaries,
       AVG(lag)::DOUBLE AS avg_lag_months, MAX(lag)::INT AS max_lag_months
FROM r WHERE lag > 0 GROUP BY ALL
"""


def posting_lag_distribution(star: Star) -> DataFrame:
    """Rows, spend and share of all rows per whole-month posting lag."""
    per_lag = star.payments.groupBy(_lag().alias("lag_months")).agg(
        F.count(F.lit(1)).alias("payments"), money_sum().alias("total_amount"))
    # One row per lag value: the unpartitioned window sees a handful of rows.
    return per_lag.withColumn("share_pct", pct(F.col("payments"), F.sum("payments").over(Window.partitionBy())))


POSTING_LAG_DISTRIBUTION_SQL = """
WITH l AS (SELECT ((year(posting_month) - year(reference_month)) * 12 + month(posting_month) - month(reference_month))::INT AS lag_months, amount FROM payments)
SELECT lag_months, COUNT(*) AS payments, SUM(amount) AS total_amount,
       100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS share_pct
FROM l GROUP BY lag_months
"""


def back_pay_revisions(star: Star) -> DataFrame:
    """Per state and month: amount booked in the month itself against the final amount."""
    rows = with_municipality(star.payments, star.municipalities)
    month = month_start("reference_month")
    on_time = month_start("posting_month") <= month
    per = rows.groupBy("state", month.alias("month")).agg(
        F.coalesce(F.sum(F.when(on_time, F.col("amount"))), F.lit(0)).cast(MONEY_TOTAL).alias("initial_amount"),
        money_sum().alias("final_amount"),
        F.count_if(~on_time).alias("late_payments"))
    late = (F.col("final_amount") - F.col("initial_amount")).cast(MONEY_TOTAL)
    return per.select("state", "month", "initial_amount", "final_amount", late.alias("late_amount"),
                      "late_payments", pct(late, F.when(F.col("initial_amount") != 0, F.col("initial_amount")))
                      .alias("revision_pct"))


BACK_PAY_REVISIONS_SQL = """
WITH r AS (SELECT m.state, date_trunc('month', p.reference_month)::DATE AS month,
                  date_trunc('month', p.posting_month)::DATE AS pm, p.amount
           FROM payments p JOIN municipalities m USING (municipality_id))
SELECT state, month, COALESCE(SUM(amount) FILTER (WHERE pm <= month), 0) AS initial_amount,
       SUM(amount) AS final_amount, SUM(amount) - COALESCE(SUM(amount) FILTER (WHERE pm <= month), 0) AS late_amount,
       COUNT(*) FILTER (WHERE pm > month) AS late_payments,
       100.0 * (SUM(amount) - COALESCE(SUM(amount) FILTER (WHERE pm <= month), 0))
             / NULLIF(COALESCE(SUM(amount) FILTER (WHERE pm <= month), 0), 0) AS revision_pct
FROM r GROUP BY ALL
"""


def posting_month_cash_totals(star: Star) -> DataFrame:
    """Cash view per state and posting month, split into current-month pay and back pay."""
    rows = with_municipality(star.payments, star.municipalities)
    posted, ref = month_start("posting_month"), month_start("reference_month")
    zero = F.lit(0)
    return rows.groupBy("state", posted.alias("posting_month")).agg(
        F.count(F.lit(1)).alias("payments"), money_sum().alias("total_amount"),
        F.coalesce(F.sum(F.when(ref == posted, F.col("amount"))), zero).cast(MONEY_TOTAL).alias("current_amount"),
        F.coalesce(F.sum(F.when(ref < posted, F.col("amount"))), zero).cast(MONEY_TOTAL).alias("back_pay_amount"),
        F.count_if(ref < posted).alias("back_pay_payments"))


POSTING_MONTH_CASH_TOTALS_SQL = """
WITH r AS (SELECT m.state, date_trunc('month', p.posting_month)::DATE AS pm,
                  date_trunc('month', p.reference_month)::DATE AS rm, p.amount
           FROM payments p JOIN municipalities m USING (municipality_id))
SELECT state, pm AS posting_month, COUNT(*) AS payments, SUM(amount) AS total_amount,
       COALESCE(SUM(amount) FILTER (WHERE rm = pm), 0) AS current_amount,
       COALESCE(SUM(amount) FILTER (WHERE rm < pm), 0) AS back_pay_amount,
       COUNT(*) FILTER (WHERE rm < pm) AS back_pay_payments
FROM r GROUP BY ALL
"""


def municipality_month_summary(payments: DataFrame) -> DataFrame:
    """Spend, rows, distinct people and posting range per code and month (no dimension join)."""
    return payments.groupBy("municipality_id", month_start("reference_month").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"), F.count_distinct("beneficiary_id").alias("beneficiaries"),
        money_sum().alias("total_amount"),
        F.min("posting_month").alias("first_posting_month"), F.max("posting_month").alias("last_posting_month"))


MUNICIPALITY_MONTH_SUMMARY_SQL = """
SELECT municipality_id, date_trunc('month', reference_month)::DATE AS month, COUNT(*) AS payments,
       COUNT(DISTINCT beneficiary_id) AS beneficiaries, SUM(amount) AS total_amount,
       MIN(posting_month) AS first_posting_month, MAX(posting_month) AS last_posting_month
FROM payments GROUP BY ALL
"""


def write_month_summary(summary: DataFrame, path: str) -> None:
    """Store the summary as a table partitioned by month."""
    summary.repartition("month").write.mode("errorifexists").partitionBy("month").parquet(path)


def refresh_month_summary(summary_path: str, payments: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert the stored summary with a typed batch, rewriting only touched months.

    Touched (code, month) keys are recomputed over the stored payments of
    those keys plus the batch; the touched month partitions are rewritten
    with dynamic partition overwrite, so untouched months are never written.
    Returns the stored summary after the refresh.
    """
    spark = batch.sparkSession
    summary = spark.read.parquet(summary_path)
    cols = ["municipality_id", "month", "payments", "beneficiaries", "total_amount",
            "first_posting_month", "last_posting_month"]
    touched = batch.select("municipality_id", month_start("reference_month").alias("month")).distinct()
    touched = bounded_broadcast(touched.checkpoint(eager=True))
    touched_months = touched.select("month").distinct()
    first, last = touched.agg(F.min("month"), F.last_day(F.max("month"))).first()
    history = (payments.where(F.col("reference_month").between(F.lit(first), F.lit(last)))
               .select(*batch.columns).withColumn("month", month_start("reference_month"))
               .join(touched, ["municipality_id", "month"], "left_semi").drop("month"))
    recomputed = municipality_month_summary(history.unionByName(batch))
    kept = (summary.join(F.broadcast(touched_months), "month", "left_semi")
            .join(touched, ["municipality_id", "month"], "left_anti"))
    rewrite = kept.select(*cols).unionByName(recomputed.select(*cols)).checkpoint(eager=True)
    (rewrite.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(summary_path))
    return spark.read.parquet(summary_path).select(*cols)


def cohort_retention(star: Star, max_k: int = 12) -> DataFrame:
    """Share of each monthly entry cohort paid k months after entry, k = 0..max_k."""
    active = star.payments.select("beneficiary_id", month_start("reference_month").alias("month")).distinct()
    cohorts = active.groupBy("beneficiary_id").agg(F.min("month").alias("cohort_month"))
    last = latest_month(star.payments)
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = (sizes.select("cohort_month", "cohort_size",
                         F.explode(F.sequence(F.lit(0), F.lit(max_k))).alias("months_after"))
            .where(F.add_months("cohort_month", F.col("months_after")) <= F.lit(last)))
    retained = (active.join(cohorts, "beneficiary_id")
                .select("cohort_month", months_between_months("month", "cohort_month").alias("months_after"))
                .where(F.col("months_after").between(0, max_k))
                .groupBy("cohort_month", "months_after").agg(F.count(F.lit(1)).alias("retained")))
    out = grid.join(retained, ["cohort_month", "months_after"], "left")
    return out.select("cohort_month", F.col("months_after").cast("int"), "cohort_size",
                      F.coalesce("retained", F.lit(0)).cast("bigint").alias("retained"),
                      pct(F.coalesce("retained", F.lit(0)), F.col("cohort_size")).alias("retained_pct"))


COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT beneficiary_id, date_trunc('month', reference_month)::DATE AS month FROM payments),
c AS (SELECT beneficiary_id, MIN(month) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1),
l AS (SELECT MAX(month) AS last_month FROM a),
g AS (SELECT s.cohort_month, s.cohort_size, k.months_after FROM s, l, range(0, 13) k(months_after)
      WHERE s.cohort_month + INTERVAL (k.months_after) MONTH <= l.last_month),
r AS (SELECT c.cohort_month, ((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month)) AS months_after,
             COUNT(*) AS retained FROM a JOIN c USING (beneficiary_id) GROUP BY ALL)
SELECT g.cohort_month, g.months_after::INT AS months_after, g.cohort_size, COALESCE(r.retained, 0) AS retained,
       100.0 * COALESCE(r.retained, 0) / g.cohort_size AS retained_pct
FROM g LEFT JOIN r USING (cohort_month, months_after)
"""


def entries_and_exits_by_month(star: Star) -> DataFrame:
    """Per state and month: active people, entries, returns after a gap, and exits.

    Works on distinct (state, person, month) rows, stored once for the counts and the
    events; the per-person window sees at most one row per calendar month.
    """
    active = stored(with_municipality(star.payments, star.municipalities)
                    .select("state", "beneficiary_id", month_start("reference_month").alias("month")).distinct()
                    .withColumn("idx", month_index("month")), "active-months")
    w = Window.partitionBy("state", "beneficiary_id").orderBy("idx")
    flagged = active.select("state", "beneficiary_id", "month", "idx",
                            F.lag("idx").over(w).alias("prev"), F.lead("idx").over(w).alias("next"))
    last = latest_month(star.payments)
    starts = flagged.where(F.col("prev").isNull() | (F.col("prev") < F.col("idx") - 1)).select(
        "state", "month", F.when(F.col("prev").isNull(), F.lit("entry")).otherwise(F.lit("return")).alias("kind"))
    exits = flagged.where(F.col("next").isNull() | (F.col("next") > F.col("idx") + 1)).select(
        "state", F.add_months("month", 1).alias("month"), F.lit("exit").alias("kind"))
    events = starts.unionByName(exits).groupBy("state", "month").agg(
        F.count_if(F.col("kind") == "entry").alias("entries"),
        F.count_if(F.col("kind") == "return").alias("returns"),
        F.count_if(F.col("kind") == "exit").alias("exits"))
    counts = active.groupBy("state", "month").agg(F.count(F.lit(1)).alias("active"))
    first = active.groupBy("state").agg(F.min("month").alias("first_month"))
    grid = first.select("state", F.explode(F.sequence(
        "first_month", F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    out = grid.join(counts, ["state", "month"], "left").join(events, ["state", "month"], "left")
    zero = F.lit(0)
    return out.select("state", "month",
                      *[F.coalesce(c, zero).cast("bigint").alias(c) for c in ("active", "entries", "returns", "exits")])


ENTRIES_AND_EXITS_BY_MONTH_SQL = """
WITH a AS (SELECT DISTINCT m.state, p.beneficiary_id, date_trunc('month', p.reference_month)::DATE AS month
           FROM payments p JOIN municipalities m USING (municipality_id)),
l AS (SELECT MAX(date_trunc('month', reference_month))::DATE AS last_month FROM payments),
f AS (SELECT state, MIN(month) AS first_month FROM a GROUP BY 1),
g AS (SELECT f.state, unnest(generate_series(f.first_month, l.last_month, INTERVAL 1 MONTH))::DATE AS month FROM f, l),
x AS (SELECT g.state, g.month,
        (SELECT COUNT(*) FROM a WHERE a.state = g.state AND a.month = g.month) AS active,
        (SELECT COUNT(*) FROM a WHERE a.state = g.state AND a.month = g.month
           AND NOT EXISTS (SELECT 1 FROM a b WHERE b.state = a.state AND b.beneficiary_id = a.beneficiary_id AND b.month < a.month)) AS entries,
        (SELECT COUNT(*) FROM a WHERE a.state = g.state AND a.month = g.month
           AND NOT EXISTS (SELECT 1 FROM a b WHERE b.state = a.state AND b.beneficiary_id = a.beneficiary_id AND b.month = a.month - INTERVAL 1 MONTH)
           AND EXISTS (SELECT 1 FROM a b WHERE b.state = a.state AND b.beneficiary_id = a.beneficiary_id AND b.month < a.month - INTERVAL 1 MONTH)) AS returns,
        (SELECT COUNT(*) FROM a WHERE a.state = g.state AND a.month = g.month - INTERVAL 1 MONTH
           AND NOT EXISTS (SELECT 1 FROM a b WHERE b.state = a.state AND b.beneficiary_id = a.beneficiary_id AND b.month = g.month)) AS exits
      FROM g)
SELECT * FROM x
"""


def _refresh_sql() -> str:
    from paystar.operators.load import TYPED_STAGING_SQL
    return f"""
WITH {TYPED_STAGING_SQL},
allp AS (SELECT reference_month, posting_month, municipality_id, beneficiary_id, amount FROM payments
         UNION ALL SELECT rm, pm, code, bid, amt FROM typed)
SELECT municipality_id, date_trunc('month', reference_month)::DATE AS month, COUNT(*) AS payments,
       COUNT(DISTINCT beneficiary_id) AS beneficiaries, SUM(amount) AS total_amount,
       MIN(posting_month) AS first_posting_month, MAX(posting_month) AS last_posting_month
FROM allp GROUP BY ALL
"""


REFRESH_MONTH_SUMMARY_SQL = _refresh_sql()
