"""Whole-star corrections: keep only rows that obey the declared rules, and apply pending corrections in one go."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.operators import snapshots
from paystar.operators.counters import beneficiary_counts_full
from paystar.operators.integrity import apply_municipality_recodes, apply_removal_requests
from paystar.operators.joins import bounded_broadcast
from paystar.operators.people import merge_duplicates, surplus_ids
from paystar.schema import MAX_LENGTHS, PRIMARY_KEYS, REQUIRED, STAR_TABLES, Star
from paystar.session import stored

_FAULTS = "array<struct<column_name:string,reason:string>>"


def _dimension_faults(name: str):
    """The broken rules of a dimension row, as an array that is empty for good rows."""
    rules = [(F.col(c).isNull(), c, "null") for c in REQUIRED[name]]
    rules += [(F.char_length(c) > n, c, "too_long") for c, n in MAX_LENGTHS[name].items()]
    return F.array_compact(F.array(*(F.when(broken, F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("reason")))
                                     for broken, c, r in rules))).cast(_FAULTS)


def enforce_constraints(spark: SparkSession, star: Star, root: str) -> DataFrame:
    """Write the rows that keep every rule as a new star below ``root``, and all others apart.

    Dimensions are judged first; a payment enters if both its dimension rows did.  Rejected
    rows lie complete in ``rejected_<table>``, with their faults.  Returns one row per fault.
    """
    judged = {n: star.table(n).withColumn("faults", _dimension_faults(n)) for n in ("municipalities", "beneficiaries")}
    payments = star.payments
    for name, df in judged.items():
        key = PRIMARY_KEYS[name]
        fate = df.where(F.col(key).isNotNull()).select(key, F.when(F.size("faults") > 0, "rejected").otherwise("entered").alias(f"{name}_fate"))
        payments = payments.join(bounded_broadcast(fate), key, "left")
    found = [F.when(F.coalesce(f"{n}_fate", F.lit("missing")) != "entered", F.struct(
        F.lit(PRIMARY_KEYS[n]).alias("column_name"), F.coalesce(f"{n}_fate", F.lit("missing")).alias("reason"))) for n in judged]
    judged["payments"] = payments.select(*star.payments.columns, F.array_compact(F.array(*found)).cast(_FAULTS).alias("faults"))
    for name, df in judged.items():  # dimensions before payments
        df = df if name != "payments" else stored(df, "judged-payments")
        snapshots.publish(spark, root, replace={name: df.where(F.size("faults") == 0).drop("faults"),
                                                f"rejected_{name}": df.where(F.size("faults") > 0)})
    return reduce(DataFrame.unionByName, (
        snapshots.read(spark, root, f"rejected_{n}").select(
            F.lit(n).alias("table_name"), F.col(PRIMARY_KEYS[n]).cast("bigint").alias("key_value"), F.inline("faults"))
        for n in STAR_TABLES))


def changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """(key_value, change, old, new) of every key whose row differs; values compare exactly."""
    columns = [c for c in before.columns if c != key]
    old = before.select(key, F.struct(*columns).alias("old"))
    new = after.select(key, F.struct(*columns).alias("new"))
    both = old.join(new, key, "full")
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(F.col(key).cast("bigint").alias("key_value"), change.alias("change"), "old", "new")


def apply_pending_corrections(spark: SparkSession, star: Star, recodes: DataFrame, removals: DataFrame, root: str) -> DataFrame:
    """Recode municipalities, remove unpaid keys on request, merge people registered twice; each sees the step before.

    Below ``root`` go the corrected star with its counter, and the changed rows of each table
    with their old and new values, in ``changed_<table>``.  Returns one row per changed key.
    """
    _, recoded = apply_municipality_recodes(spark, recodes, star)
    decisions, removed = apply_removal_requests(removals, recoded)
    merged = merge_duplicates(removed, stored(surplus_ids(removed.beneficiaries), "surplus-ids"))
    snapshots.publish(spark, root, replace={n: merged.table(n) for n in STAR_TABLES})
    after = snapshots.read_star(spark, root)
    changes = {f"changed_{n}": changed_rows(star.table(n), after.table(n), PRIMARY_KEYS[n]) for n in STAR_TABLES}
    snapshots.publish(spark, root, replace={**changes, "beneficiary_counts": beneficiary_counts_full(after)})
    return reduce(DataFrame.unionByName, (
        snapshots.read(spark, root, f"changed_{n}").select(F.lit(n).alias("table_name"), "key_value", "change") for n in STAR_TABLES))


# Reference statement for DuckDB over tables registered under their own names.
ENFORCE_STAR_CONSTRAINTS_SQL = """
WITH m AS (SELECT 'municipalities' AS table_name, municipality_id::BIGINT AS key_value, unnest([
             CASE WHEN municipality_id IS NULL THEN ['municipality_id', 'null'] END, CASE WHEN municipality_name IS NULL THEN ['municipality_name', 'null'] END,
             CASE WHEN state IS NULL THEN ['state', 'null'] END, CASE WHEN length(municipality_name) > 100 THEN ['municipality_name', 'too_long'] END,
             CASE WHEN length(state) > 2 THEN ['state', 'too_long'] END]) AS fault FROM municipalities),
b AS (SELECT 'beneficiaries' AS table_name, beneficiary_id AS key_value, unnest([
        CASE WHEN beneficiary_id IS NULL THEN ['beneficiary_id', 'null'] END, CASE WHEN beneficiary_name IS NULL THEN ['beneficiary_name', 'null'] END,
        CASE WHEN length(beneficiary_name) > 150 THEN ['beneficiary_name', 'too_long'] END, CASE WHEN length(tax_id) > 14 THEN ['tax_id', 'too_long'] END]) AS fault
      FROM beneficiaries),
d AS (SELECT * FROM m WHERE fault IS NOT NULL UNION ALL SELECT * FROM b WHERE fault IS NOT NULL),
p AS (SELECT 'payments' AS table_name, payment_id AS key_value, unnest([
        CASE WHEN municipality_id NOT IN (SELECT municipality_id FROM municipalities WHERE municipality_id IS NOT NULL) THEN ['municipality_id', 'missing']
             WHEN municipality_id IN (SELECT key_value FROM d WHERE table_name = 'municipalities') THEN ['municipality_id', 'rejected'] END,
        CASE WHEN beneficiary_id NOT IN (SELECT beneficiary_id FROM beneficiaries WHERE beneficiary_id IS NOT NULL) THEN ['beneficiary_id', 'missing']
             WHEN beneficiary_id IN (SELECT key_value FROM d WHERE table_name = 'beneficiaries') THEN ['beneficiary_id', 'rejected'] END]) AS fault FROM payments)
SELECT table_name, key_value, fault[1] AS column_name, fault[2] AS reason FROM (FROM d UNION ALL FROM p) WHERE fault IS NOT NULL
"""
