"""The beneficiary dimension over time: versions of details, and people registered twice.

People are matched by name and tax id after ``functions.text`` has removed
differences in case, accents and spaces.  A missing or blank value matches nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.functions.raw import amount_ok, cast_id, has_id, parse_amount
from paystar.functions.text import normalize_name, normalize_tax_id
from paystar.operators import snapshots
from paystar.operators.counters import beneficiary_counts_full
from paystar.operators.joins import bounded_broadcast
from paystar.operators.load import typed_lines
from paystar.schema import MONEY_TOTAL, PAYMENTS, Star
from paystar.session import stored, work_folder


# ---------------------------------------------------------------- versions

def _sightings(staging: DataFrame) -> DataFrame:
    """Each person's details at each arrival time; the largest (source_file, line_no) of that time counts."""
    rows = staging.where(has_id("beneficiary_id")).select(
        cast_id("beneficiary_id", strict=True).alias("beneficiary_id"), "received_at",
        F.struct("source_file", "line_no").alias("line"), F.struct("beneficiary_name", "tax_id").alias("details"))
    return _last_line(rows)


def _last_line(rows: DataFrame) -> DataFrame:
    last = rows.groupBy("beneficiary_id", "received_at").agg(F.max(F.struct("line", "details")).alias("last"))
    return last.select("beneficiary_id", "received_at", "last.line", "last.details")


def versions_of(known: DataFrame, sightings: DataFrame) -> DataFrame:
    """Number and date the versions of each person; ``known`` has the details from before all sightings.

    A person has one row per arrival time here, so the window stays small however many lines name them.
    """
    rows = (known.select("beneficiary_id", F.lit(None).cast("timestamp").alias("received_at"),
                         F.struct("beneficiary_name", "tax_id").alias("details"))
            .unionByName(sightings.select("beneficiary_id", "received_at", "details")))
    person = Window.partitionBy("beneficiary_id").orderBy(F.col("received_at").asc_nulls_first())
    same = F.col("details").eqNullSafe(F.lag("details").over(person))
    started = rows.withColumn("starts", (F.row_number().over(person) == 1) | ~same).where("starts")
    return started.select("beneficiary_id", F.row_number().over(person).alias("version"), "details.beneficiary_name",
                          "details.tax_id", F.col("received_at").alias("valid_from"),
                          F.lead("received_at").over(person).alias("valid_to"))


def extend_versions(spark: SparkSession, root: str, staging: DataFrame, beneficiaries: DataFrame) -> DataFrame:
    """Add a delivery to the stored versions below ``root``, which start with ``beneficiaries``.

    The sightings behind the versions are stored too, and the people that a delivery
    names are dated anew from all of theirs.  So deliveries may come in any order and
    overlap; the versions are those of one joint delivery.
    """
    with work_folder(spark, "versions") as folder:
        seen = stored(_sightings(staging), "seen", folder)
        if snapshots.has_table(spark, root, "versions"):
            old = snapshots.read(spark, root, "versions")
            earlier = snapshots.read(spark, root, "sightings")
        else:
            old = versions_of(beneficiaries, seen.limit(0))
            earlier = seen.limit(0)
        named = bounded_broadcast(seen.select("beneficiary_id").distinct())
        known = old.where("valid_from is null").join(named, "beneficiary_id", "left_semi")
        sightings = _last_line(earlier.join(named, "beneficiary_id", "left_semi").unionByName(seen))
        versions = old.join(named, "beneficiary_id", "left_anti").unionByName(versions_of(known, sightings))
        snapshots.publish(spark, root, append={"sightings": seen}, replace={"versions": versions})
    return snapshots.read(spark, root, "versions")


# ---------------------------------------------------------------- registered twice

def _identity(rows: DataFrame, *columns: str) -> DataFrame:
    """Rows with a usable name and tax id, as ``name_key`` and ``tax_key``."""
    keyed = rows.select(*columns, normalize_name("beneficiary_name").alias("name_key"), normalize_tax_id("tax_id").alias("tax_key"))
    return keyed.where("name_key <> '' and tax_key is not null")


def surplus_ids(beneficiaries: DataFrame) -> DataFrame:
    """(beneficiary_id, surviving_id) of every id whose person has a smaller one."""
    keyed = _identity(beneficiaries, "beneficiary_id")
    people = (keyed.groupBy("name_key", "tax_key").agg(F.min("beneficiary_id").alias("surviving_id"), F.count("*").alias("ids"))
              .where("ids > 1").drop("ids"))
    return keyed.join(people, ["name_key", "tax_key"]).where("beneficiary_id > surviving_id").select("beneficiary_id", "surviving_id")


def merge_duplicates(star: Star, surplus: DataFrame) -> Star:
    """The star without the surplus ids; their payments take the surviving id."""
    surplus = bounded_broadcast(surplus)
    moved = star.payments.join(surplus, "beneficiary_id", "left").withColumn(
        "beneficiary_id", F.coalesce("surviving_id", "beneficiary_id")).select(*star.payments.columns)
    return star.replace(payments=moved, beneficiaries=star.beneficiaries.join(surplus, "beneficiary_id", "left_anti"))


def merge_duplicate_beneficiaries(spark: SparkSession, star: Star, root: str) -> DataFrame:
    """Merge people registered twice and write the new star, with its counter, below ``root``.

    Returns one row per removed id: the surviving one, and the payments that moved there.
    """
    surplus = stored(surplus_ids(star.beneficiaries), "surplus-ids")
    merged = merge_duplicates(star, surplus)
    snapshots.publish(spark, root, replace={n: merged.table(n) for n in ("municipalities", "beneficiaries", "payments")})
    snapshots.publish(spark, root, replace={"beneficiary_counts": beneficiary_counts_full(snapshots.read_star(spark, root))})
    moved = (star.payments.join(bounded_broadcast(surplus), "beneficiary_id", "left_semi").groupBy("beneficiary_id")
             .agg(F.count("*").alias("payments_moved"), F.sum("amount").cast(MONEY_TOTAL).alias("amount_moved")))
    return surplus.join(moved, "beneficiary_id", "left").select(
        "beneficiary_id", "surviving_id", F.coalesce("payments_moved", F.lit(0).cast("bigint")).alias("payments_moved"),
        F.coalesce("amount_moved", F.lit(0).cast(MONEY_TOTAL)).alias("amount_moved"))


# ---------------------------------------------------------------- payments without an id

def recover_skipped_payments(spark: SparkSession, staging: DataFrame, beneficiaries: DataFrame, root: str) -> DataFrame:
    """Find the person behind each raw line without a beneficiary id, where one known person fits.

    People are known from the dimension and from all lines with an id.  Below ``root``,
    ``recovered`` gets the lines of one fitting person as typed payments, ready to load, and
    ``unresolved`` the other raw lines, as well as those whose values do not parse.

    Known people are first reduced to one row per name and tax id, so a name that many
    lines share meets a single row, and Spark can split those lines over tasks.
    """
    known = beneficiaries.select("beneficiary_id", "beneficiary_name", "tax_id").unionByName(
        staging.where(has_id("beneficiary_id")).select(cast_id("beneficiary_id", strict=True).alias("beneficiary_id"),
                                                       "beneficiary_name", "tax_id"))
    people = (_identity(known, "beneficiary_id").distinct().groupBy("name_key", "tax_key")
              .agg(F.count("*").alias("candidates"), F.min("beneficiary_id").alias("only_id")))
    lines = staging.where(~F.coalesce(has_id("beneficiary_id"), F.lit(False))).dropDuplicates(["source_file", "line_no"])
    named = _identity(lines, "source_file", "line_no").join(people, ["name_key", "tax_key"]).select(
        "source_file", "line_no", "candidates", F.when(F.col("candidates") == 1, F.col("only_id")).alias("found_id"))
    found = stored(lines.join(named, ["source_file", "line_no"], "left"), "skipped-lines")
    ready = typed_lines(found.where("found_id is not null").withColumn("beneficiary_id", F.col("found_id").cast("string"))).where("not broken")
    left = found.join(ready.select("source_file", "line_no"), ["source_file", "line_no"], "left_anti")
    snapshots.publish(spark, root, append={
        "recovered": ready.select("source_file", "line_no", *PAYMENTS.fieldNames()[1:]),
        "unresolved": left.select(*staging.columns, F.coalesce("candidates", F.lit(0)).alias("candidates"))})
    return found.select("source_file", "line_no", F.coalesce("candidates", F.lit(0).cast("bigint")).alias("candidates"),
                        F.col("found_id").alias("beneficiary_id"),
                        F.when(amount_ok("amount"), parse_amount("amount")).alias("amount"))


# Reference statement for DuckDB over tables registered under their own names.
BENEFICIARY_VERSIONS_SQL = """
WITH seen AS (
  SELECT beneficiary_id::BIGINT AS beneficiary_id, received_at, beneficiary_name, tax_id FROM payment_staging WHERE beneficiary_id <> ''
  QUALIFY row_number() OVER (PARTITION BY beneficiary_id::BIGINT, received_at ORDER BY source_file DESC, line_no DESC) = 1
  UNION ALL SELECT beneficiary_id, NULL, beneficiary_name, tax_id FROM beneficiaries),
marked AS (SELECT *, row_number() OVER w = 1 OR beneficiary_name IS DISTINCT FROM lag(beneficiary_name) OVER w
                     OR tax_id IS DISTINCT FROM lag(tax_id) OVER w AS starts
           FROM seen WINDOW w AS (PARTITION BY beneficiary_id ORDER BY received_at NULLS FIRST))
SELECT beneficiary_id, (row_number() OVER w)::INT AS version, beneficiary_name, tax_id, received_at AS valid_from,
       lead(received_at) OVER w AS valid_to
FROM marked WHERE starts WINDOW w AS (PARTITION BY beneficiary_id ORDER BY received_at NULLS FIRST)
"""
