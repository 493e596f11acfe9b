"""Normalize a raw batch into the star.

The load follows the order of the warehouse's foreign keys: municipalities,
then beneficiaries, then payments.  Existing dimension rows always win over
incoming ones and conflicting incoming variants collapse to one row per key;
every kept raw row becomes a payment, repeated rows included.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.functions.raw import cast_code, cast_id, code_ok, has_id, raw_field_errors, typed_payment_columns
from paystar.operators.joins import bounded_broadcast
from paystar.schema import BENEFICIARIES, MONEY_TOTAL, MUNICIPALITIES, PAYMENTS, RAW_FIELDS, STAR_TABLES, Star, table_path
from paystar.session import stored, work_folder


class LoadError(RuntimeError):
    """The batch failed validation; nothing was written."""


def kept_rows(staging: DataFrame) -> DataFrame:
    """Raw rows that become payments: beneficiary id neither NULL nor empty."""
    return staging.where(has_id("beneficiary_id"))


def municipality_candidates(staging: DataFrame) -> DataFrame:
    """Distinct (code, name, state) of all raw rows, kept or not."""
    return (staging.where(F.col("municipality_id").isNotNull())
            .select(cast_code("municipality_id", strict=True).alias("municipality_id"), "municipality_name", "state").distinct())


def new_municipalities(staging: DataFrame, municipalities: DataFrame) -> DataFrame:
    """One row per code of the batch absent from the dimension; the smallest (name, state) wins."""
    candidates = municipality_candidates(staging)
    unseen = candidates.join(bounded_broadcast(municipalities.select("municipality_id")),
                             "municipality_id", "left_anti")
    chosen = unseen.groupBy("municipality_id").agg(
        F.min(F.struct("municipality_name", "state")).alias("v"))
    return chosen.select("municipality_id", "v.municipality_name", "v.state")


def add_new_municipalities(staging: DataFrame, municipalities: DataFrame) -> DataFrame:
    """The dimension plus one row per unseen code."""
    return (municipalities.select(*MUNICIPALITIES.fieldNames())
            .unionByName(new_municipalities(staging, municipalities)))


def beneficiary_candidates(staging: DataFrame) -> DataFrame:
    """One row per beneficiary id of the kept rows: smallest name, then smallest tax id, NULL last."""
    rows = kept_rows(staging).select(
        cast_id("beneficiary_id", strict=True).alias("beneficiary_id"), "beneficiary_name", "tax_id")
    chosen = rows.groupBy("beneficiary_id").agg(F.min(F.struct(
        "beneficiary_name", F.col("tax_id").isNull().alias("no_tax"), "tax_id")).alias("v"))
    return chosen.select("beneficiary_id", "v.beneficiary_name", "v.tax_id")


def new_beneficiaries(staging: DataFrame, beneficiaries: DataFrame) -> DataFrame:
    """One row per beneficiary id of the kept rows absent from the dimension."""
    return beneficiary_candidates(staging).join(
        beneficiaries.select("beneficiary_id"), "beneficiary_id", "left_anti")


def add_new_beneficiaries(staging: DataFrame, beneficiaries: DataFrame) -> DataFrame:
    """The dimension plus one row per unseen beneficiary id."""
    return (beneficiaries.select(*BENEFICIARIES.fieldNames())
            .unionByName(new_beneficiaries(staging, beneficiaries)))


def build_payments(staging: DataFrame) -> DataFrame:
    """Typed payment rows of the kept raw rows; an unparseable value fails the job."""
    return kept_rows(staging).select(*typed_payment_columns(strict=True))


def typed_lines(staging: DataFrame) -> DataFrame:
    """Every raw row with its values typed once; text columns stay as they are.

    ``kept`` marks the rows that become payments and ``broken`` those whose values
    would make the load fail.  Of rows that are not kept only the municipality counts.
    """
    kept = has_id("beneficiary_id")
    any_error = reduce(Column.__or__, (bad for _, bad in raw_field_errors()))
    bad_place = F.col("municipality_id").isNotNull() & ~F.coalesce(code_ok("municipality_id"), F.lit(False))
    typed = dict(zip(PAYMENTS.fieldNames()[1:], typed_payment_columns(strict=False)))
    return staging.select(
        *[c for c in staging.columns if c not in typed], kept.alias("kept"),
        F.when(kept, any_error).otherwise(bad_place).alias("broken"),
        *[(F.when(kept, c) if name == "beneficiary_id" else c).alias(name) for name, c in typed.items()])


def unseen_municipalities(lines: DataFrame, municipalities: DataFrame, earliest: Sequence[str] = ()) -> DataFrame:
    """One row per code of ``typed_lines`` absent from the dimension.

    The row that comes first by the columns ``earliest``, then by (name, state), wins.
    """
    unseen = lines.where("municipality_id is not null").join(
        bounded_broadcast(municipalities.select("municipality_id")), "municipality_id", "left_anti")
    chosen = unseen.groupBy("municipality_id").agg(F.min(F.struct(*earliest, "municipality_name", "state")).alias("v"))
    return chosen.select("municipality_id", "v.municipality_name", "v.state", *(f"v.{c}" for c in earliest))


def unseen_beneficiaries(lines: DataFrame, beneficiaries: DataFrame, earliest: Sequence[str] = ()) -> DataFrame:
    """One row per person of the kept ``typed_lines`` absent from the dimension; the smallest name, then tax id, wins."""
    chosen = lines.where("kept").groupBy("beneficiary_id").agg(F.min(F.struct(
        *earliest, "beneficiary_name", F.col("tax_id").isNull().alias("no_tax"), "tax_id")).alias("v"))
    return (chosen.join(beneficiaries.select("beneficiary_id"), "beneficiary_id", "left_anti")
            .select("beneficiary_id", "v.beneficiary_name", "v.tax_id", *(f"v.{c}" for c in earliest)))


def assign_payment_ids(rows: DataFrame, start_after: int, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Add a unique ``payment_id`` above ``start_after`` to every row.

    Rows are hashed into buckets sized from the row count.  In its bucket, identical
    rows are collapsed with a count, so repeated rows cannot pile into one task, and
    numbered in column order; the total of the buckets before it is added, and each
    distinct row expands to its copies with consecutive ids.  The ids depend only on
    the rows, never on how the input is partitioned.  The rows are read three times.
    """
    cols = rows.columns
    buckets = max(1, math.ceil(rows.count() / rows_per_bucket))
    bucket = F.pmod(F.xxhash64(*cols), F.lit(buckets)).alias("_bucket")
    distinct = rows.groupBy(*cols, bucket).agg(F.count(F.lit(1)).alias("_copies"))
    within = Window.partitionBy("_bucket").orderBy(*cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = distinct.withColumn("_end", F.sum("_copies").over(within))
    sizes = rows.groupBy(bucket).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    placed = numbered.join(bounded_broadcast(offsets), "_bucket")
    first_id = F.lit(start_after) + F.col("_offset") + F.col("_end") - F.col("_copies") + 1
    expanded = placed.select(*cols, first_id.alias("_first"),
                             F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)).alias("_k"))
    return expanded.select((F.col("_first") + F.col("_k")).cast("bigint").alias("payment_id"), *cols)


def max_payment_id(payments: DataFrame) -> int:
    value = payments.agg(F.max("payment_id")).first()[0]
    return int(value) if value is not None else 0


def append_payments(df: DataFrame, path: str) -> None:
    """Append fact rows partitioned by reference month, sorted by person inside.

    Range partitioning on (reference_month, beneficiary_id) splits a hot
    month or municipality across tasks and keeps few files per folder.
    """
    (df.repartitionByRange("reference_month", "beneficiary_id")
       .write.mode("append").partitionBy("reference_month").parquet(path))


def load_star(spark: SparkSession, staging: DataFrame, star: Star, out_root: str,
              grow: bool = False) -> tuple[DataFrame, Star]:
    """Validate the batch, then append its new dimension rows and payments below ``out_root``.

    Only new rows are written, municipalities and beneficiaries first.  With
    ``grow`` the folder holds the given star already and grows in place; without
    it the folder gets the new rows alone.  Nothing is written when any check
    fails.  Returns the per-table counts and the star after the load.

    ``staging`` holds the nine raw text fields, as ``read_payment_files`` returns them.
    They are read and typed once, into a table that goes when the load is done.
    """
    with work_folder(spark, "load") as folder:
        lines = stored(typed_lines(staging.select(*RAW_FIELDS)), "lines", folder)
        if not lines.where("broken").isEmpty():
            raise LoadError("the batch holds values that do not parse; see unparseable_staging_rows")
        payments = lines.where("kept").select(*PAYMENTS.fieldNames()[1:])
        # Stored before anything is appended: the tables they are compared with may be the ones that grow.
        added = Star(municipalities=stored(unseen_municipalities(lines, star.municipalities), "municipalities", folder),
                     beneficiaries=stored(unseen_beneficiaries(lines, star.beneficiaries), "beneficiaries", folder),
                     payments=payments.withColumn("payment_id", F.lit(0).cast("bigint")))
        check_batch(added, star)
        counts = [(n, star.table(n).count(), added.table(n).count()) for n in ("municipalities", "beneficiaries", "payments")]
        numbered = assign_payment_ids(payments, max_payment_id(star.payments))
        for name in ("municipalities", "beneficiaries"):
            added.table(name).write.mode("append" if grow else "errorifexists").parquet(table_path(out_root, name))
        append_payments(numbered, table_path(out_root, "payments"))
    result = spark.createDataFrame([(n, before, new, before + new) for n, before, new in counts],
                                   "table_name string, rows_before bigint, rows_added bigint, rows_after bigint")
    schemas = {"municipalities": MUNICIPALITIES, "beneficiaries": BENEFICIARIES, "payments": PAYMENTS}
    stored_star = {n: spark.read.schema(schemas[n]).parquet(table_path(out_root, n)).select(*schemas[n].fieldNames())
                   for n in STAR_TABLES}
    if not grow:
        stored_star = {n: star.table(n).select(*df.columns).unionByName(df) for n, df in stored_star.items()}
    return result, Star(**stored_star)


def build_star_from_files(spark: SparkSession, files: str, out_root: str) -> DataFrame:
    """Load all text files below ``files`` into a new star below ``out_root``.

    Returns what each municipality holds: payments, distinct people and total amount.
    """
    from paystar.sources.flatfiles import read_payment_files

    schemas = {"municipalities": MUNICIPALITIES, "beneficiaries": BENEFICIARIES, "payments": PAYMENTS}
    empty = Star(**{n: spark.createDataFrame([], schema) for n, schema in schemas.items()})
    _, star = load_star(spark, read_payment_files(spark, files), empty, out_root)
    # Distinct people in two steps: a large municipality's people are counted by many tasks.
    people = star.payments.groupBy("municipality_id", "beneficiary_id").agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
    totals = people.groupBy("municipality_id").agg(F.sum("n").alias("payments"), F.count("*").alias("beneficiaries"),
                                                   F.sum("amount").cast(MONEY_TOTAL).alias("total_amount"))
    return star.municipalities.join(totals, "municipality_id", "left").select(
        "municipality_id", "municipality_name", "state",
        *(F.coalesce(F.col(c), F.lit(0).cast(kind)).alias(c) for c, kind in
          (("payments", "bigint"), ("beneficiaries", "bigint"), ("total_amount", MONEY_TOTAL))))


def check_batch(added: Star, star: Star) -> None:
    """Fail unless the new rows keep the required columns and lengths, and every payment finds both dimension rows."""
    from paystar.operators.integrity import check_required_columns, find_orphan_payments

    if not check_required_columns(added).where("violations > 0").isEmpty():
        raise LoadError("incoming rows break required-column or length rules")
    known = {n: star.table(n).select(key).unionByName(added.table(n).select(key))
             for n, key in (("municipalities", "municipality_id"), ("beneficiaries", "beneficiary_id"))}
    if not find_orphan_payments(Star(payments=added.payments, **known)).isEmpty():
        raise LoadError("incoming payments name a missing dimension row")


# Reference statements for DuckDB over tables registered under their own names.
TYPED_STAGING_SQL = """typed AS (
  SELECT *, strptime(posting_month, '%Y-%m-%d')::DATE AS pm, strptime(reference_month, '%Y-%m-%d')::DATE AS rm,
         municipality_id::INT AS code, beneficiary_id::BIGINT AS bid, replace(amount, ',', '.')::DECIMAL(10,2) AS amt
  FROM payment_staging WHERE beneficiary_id IS NOT NULL AND beneficiary_id <> '')"""

NEW_MUNICIPALITIES_SQL = """new_m AS (
  SELECT municipality_id::INT AS municipality_id, municipality_name, state FROM payment_staging
  WHERE municipality_id::INT NOT IN (SELECT municipality_id FROM municipalities)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY municipality_id::INT ORDER BY municipality_name, state) = 1)"""

NEW_BENEFICIARIES_SQL = """new_b AS (
  SELECT bid AS beneficiary_id, beneficiary_name, tax_id FROM typed
  WHERE bid NOT IN (SELECT beneficiary_id FROM beneficiaries)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY bid ORDER BY beneficiary_name, tax_id NULLS LAST) = 1)"""

ADD_NEW_MUNICIPALITIES_SQL = f"""
WITH {NEW_MUNICIPALITIES_SQL}
SELECT municipality_id, municipality_name, state FROM municipalities UNION ALL SELECT * FROM new_m
"""

ADD_NEW_BENEFICIARIES_SQL = f"""
WITH {TYPED_STAGING_SQL}, {NEW_BENEFICIARIES_SQL}
SELECT beneficiary_id, beneficiary_name, tax_id FROM beneficiaries UNION ALL SELECT * FROM new_b
"""

BUILD_PAYMENTS_SQL = f"""
WITH {TYPED_STAGING_SQL}
SELECT pm AS posting_month, rm AS reference_month, code AS municipality_id, bid AS beneficiary_id, amt AS amount FROM typed
"""

LOAD_STAR_SQL = f"""
WITH {TYPED_STAGING_SQL}, {NEW_MUNICIPALITIES_SQL}, {NEW_BENEFICIARIES_SQL}
SELECT table_name, rows_before, rows_added, rows_before + rows_added AS rows_after FROM (
  SELECT 'municipalities' AS table_name, (SELECT COUNT(*) FROM municipalities) AS rows_before,
         (SELECT COUNT(*) FROM new_m) AS rows_added
  UNION ALL SELECT 'beneficiaries', (SELECT COUNT(*) FROM beneficiaries), (SELECT COUNT(*) FROM new_b)
  UNION ALL SELECT 'payments', (SELECT COUNT(*) FROM payments), (SELECT COUNT(*) FROM typed))
"""
