"""Reports on a raw batch before and around its load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.functions.raw import cast_code, cast_id, has_id, parse_amount, parse_date
from paystar.operators.joins import bounded_broadcast
from paystar.schema import MONEY_TOTAL


def staging_profile(staging: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, empty strings and distinct non-NULL values."""
    text = {f.name for f in staging.schema.fields if f.dataType.typeName() == "string"}
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(staging.columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
        aggs.append((F.count_if(F.col(c) == F.lit("")) if c in text else F.lit(0).cast("bigint")).alias(f"e{i}"))
        aggs.append(F.count_distinct(c).alias(f"d{i}"))
    one = staging.agg(*aggs)
    cols = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"),
                 F.col(f"e{i}").alias("empties"), F.col(f"d{i}").alias("distinct_values"))
        for i, c in enumerate(staging.columns)])).alias("c")
    return one.select("rows", cols).select("c.column_name", "rows", "c.nulls", "c.empties",
                                           F.col("c.distinct_values").cast("bigint").alias("distinct_values"))


def find_repeated_staging_rows(staging: DataFrame) -> DataFrame:
    """Raw rows delivered more than once as exact copies, with their number of copies."""
    groups = staging.groupBy(*staging.columns).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") > 1).select("source_file", "line_no", "copies")


def _conflicts(keyed: DataFrame, entity: str) -> DataFrame:
    variants = keyed.groupBy("key", "a", "b").agg(F.count(F.lit(1)).alias("n"))
    per_key = variants.groupBy("key").agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows"))
    return per_key.where(F.col("variants") > 1).select(
        F.lit(entity).alias("entity"), F.col("key").cast("bigint").alias("key_value"),
        "variants", F.col("rows").cast("bigint").alias("rows"))


def find_staging_key_conflicts(staging: DataFrame) -> DataFrame:
    """Codes and ids whose raw rows disagree on names, state or tax id."""
    places = staging.select(cast_code("municipality_id").alias("key"),
                            F.col("municipality_name").alias("a"), F.col("state").alias("b")).where("key IS NOT NULL")
    people = staging.where(has_id("beneficiary_id")).select(
        cast_id("beneficiary_id").alias("key"), F.col("beneficiary_name").alias("a"), F.col("tax_id").alias("b"))
    return _conflicts(places, "municipality").unionByName(_conflicts(people.where("key IS NOT NULL"), "beneficiary"))


def _drift(variants: DataFrame, stored: DataFrame, entity: str, columns: list[str]) -> DataFrame:
    """``variants``: (key, <columns>, n) counted raw tuples; ``stored``: (key, <columns>) dimension rows."""
    s = stored.select("key", *[F.col(c).alias(f"s_{c}") for c in columns])
    joined = variants.join(s, "key")
    frames = []
    for c in columns:
        differing = joined.where(~F.col(c).eqNullSafe(F.col(f"s_{c}")))
        per_value = differing.groupBy("key", f"s_{c}", c).agg(F.sum("n").alias("n"))
        per_key = per_value.groupBy("key", f"s_{c}").agg(
            F.count(F.lit(1)).alias("variants"), F.sum("n").cast("bigint").alias("rows"))
        frames.append(per_key.select(
            F.lit(entity).alias("entity"), F.col("key").cast("bigint").alias("key_value"),
            F.lit(c).alias("column_name"), F.col(f"s_{c}").alias("stored_value"), "variants", "rows"))
    return frames[0].unionByName(frames[1])


def dimension_drift(staging: DataFrame, beneficiaries: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Stored dimension rows whose raw rows carry another name, state or tax id."""
    people = (staging.where(has_id("beneficiary_id"))
              .select(cast_id("beneficiary_id").alias("key"), "beneficiary_name", "tax_id")
              .groupBy("key", "beneficiary_name", "tax_id").agg(F.count(F.lit(1)).alias("n")))
    places = (staging.select(cast_code("municipality_id").alias("key"), "municipality_name", "state")
              .groupBy("key", "municipality_name", "state").agg(F.count(F.lit(1)).alias("n")))
    stored_people = beneficiaries.select(F.col("beneficiary_id").alias("key"), "beneficiary_name", "tax_id")
    stored_places = bounded_broadcast(municipalities.select(
        F.col("municipality_id").alias("key"), "municipality_name", "state"))
    return (_drift(people, stored_people, "beneficiary", ["beneficiary_name", "tax_id"])
            .unionByName(_drift(places, stored_places, "municipality", ["municipality_name", "state"])))


def late_file_report(staging: DataFrame) -> DataFrame:
    """Per delivered file: its posting month, arrival, row counts and days late."""
    per_file = staging.groupBy("source_file").agg(
        F.min(F.trunc(parse_date("posting_month"), "month")).alias("posting_month"),
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~has_id("beneficiary_id")).alias("skipped_rows"))
    # Midnight UTC of the first day after the posting month, in microseconds.
    due = F.unix_date(F.add_months(F.col("posting_month"), 1)).cast("bigint") * F.lit(86_400_000_000)
    days = F.floor((F.unix_micros(F.col("received_at")) - due) / F.lit(86_400_000_000)).cast("int")
    return per_file.select("source_file", "posting_month", "received_at", "rows", "skipped_rows",
                           days.alias("days_late"), (days > 30).alias("is_late"))


def load_audit_by_file(staging: DataFrame, beneficiaries: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Per raw file: lines read, skipped, loaded, amount loaded and new keys it brings."""
    kept = has_id("beneficiary_id")
    base = staging.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~kept).alias("skipped"),
        F.count_if(kept).alias("loaded"),
        F.coalesce(F.sum(F.when(kept, parse_amount("amount", strict=True))), F.lit(0)).cast(MONEY_TOTAL)
        .alias("loaded_amount"))
    people = (staging.where(kept).select("source_file", cast_id("beneficiary_id", strict=True).alias("beneficiary_id"))
              .distinct().join(beneficiaries.select("beneficiary_id"), "beneficiary_id", "left_anti")
              .groupBy("source_file").agg(F.count(F.lit(1)).alias("new_beneficiaries")))
    places = (staging.select("source_file", cast_code("municipality_id").alias("municipality_id"))
              .where("municipality_id IS NOT NULL").distinct()
              .join(bounded_broadcast(municipalities.select("municipality_id")), "municipality_id", "left_anti")
              .groupBy("source_file").agg(F.count(F.lit(1)).alias("new_municipalities")))
    return (base.join(people, "source_file", "left").join(places, "source_file", "left")
            .select("source_file", "lines", "skipped", "loaded", "loaded_amount",
                    F.coalesce("new_beneficiaries", F.lit(0)).cast("bigint").alias("new_beneficiaries"),
                    F.coalesce("new_municipalities", F.lit(0)).cast("bigint").alias("new_municipalities")))




# Reference statements for DuckDB over tables registered under their own names.
_STAGING_COLUMNS = ["source_file", "line_no", "received_at", "posting_month", "reference_month", "state",
                    "municipality_id", "municipality_name", "tax_id", "beneficiary_id", "beneficiary_name", "amount"]
_TEXT = set(_STAGING_COLUMNS) - {"line_no", "received_at"}

STAGING_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"{f'COUNT(*) FILTER (WHERE {c} = {chr(39) * 2})' if c in _TEXT else '0'} AS empties, "
    f"COUNT(DISTINCT {c}) AS distinct_values FROM payment_staging" for c in _STAGING_COLUMNS)

FIND_REPEATED_STAGING_ROWS_SQL = f"""
SELECT source_file, line_no, COUNT(*) AS copies FROM payment_staging
GROUP BY {", ".join(_STAGING_COLUMNS)} HAVING COUNT(*) > 1
"""

FIND_STAGING_KEY_CONFLICTS_SQL = """
WITH m AS (SELECT municipality_id::INT AS k, municipality_name AS a, state AS b, COUNT(*) AS n FROM payment_staging GROUP BY ALL),
b AS (SELECT beneficiary_id::BIGINT AS k, beneficiary_name AS a, tax_id AS b, COUNT(*) AS n FROM payment_staging
      WHERE beneficiary_id IS NOT NULL AND beneficiary_id <> '' GROUP BY ALL)
SELECT 'municipality' AS entity, k::BIGINT AS key_value, COUNT(*) AS variants, SUM(n) AS rows FROM m GROUP BY k HAVING COUNT(*) > 1
UNION ALL
SELECT 'beneficiary', k, COUNT(*), SUM(n) FROM b GROUP BY k HAVING COUNT(*) > 1
"""

DIMENSION_DRIFT_SQL = """
WITH b AS (SELECT s.beneficiary_id::BIGINT AS k, s.beneficiary_name AS sn, s.tax_id AS st, d.beneficiary_name AS dn, d.tax_id AS dt
           FROM payment_staging s JOIN beneficiaries d ON d.beneficiary_id = s.beneficiary_id::BIGINT
           WHERE s.beneficiary_id IS NOT NULL AND s.beneficiary_id <> ''),
m AS (SELECT s.municipality_id::INT AS k, s.municipality_name AS sn, s.state AS st, d.municipality_name AS dn, d.state AS dt
      FROM payment_staging s JOIN municipalities d ON d.municipality_id = s.municipality_id::INT)
SELECT 'beneficiary' AS entity, k::BIGINT AS key_value, 'beneficiary_name' AS column_name, dn AS stored_value,
       COUNT(DISTINCT COALESCE(sn, chr(0))) AS variants, COUNT(*) AS rows FROM b WHERE sn IS DISTINCT FROM dn GROUP BY k, dn
UNION ALL SELECT 'beneficiary', k, 'tax_id', dt, COUNT(DISTINCT COALESCE(st, chr(0))), COUNT(*) FROM b WHERE st IS DISTINCT FROM dt GROUP BY k, dt
UNION ALL SELECT 'municipality', k, 'municipality_name', dn, COUNT(DISTINCT COALESCE(sn, chr(0))), COUNT(*) FROM m WHERE sn IS DISTINCT FROM dn GROUP BY k, dn
UNION ALL SELECT 'municipality', k, 'state', dt, COUNT(DISTINCT COALESCE(st, chr(0))), COUNT(*) FROM m WHERE st IS DISTINCT FROM dt GROUP BY k, dt
"""

LATE_FILE_REPORT_SQL = """
WITH f AS (SELECT source_file, MIN(date_trunc('month', try_strptime(posting_month, '%Y-%m-%d')))::DATE AS posting_month,
                  MIN(received_at) AS received_at, COUNT(*) AS rows,
                  COUNT(*) FILTER (WHERE beneficiary_id IS NULL OR beneficiary_id = '') AS skipped_rows
           FROM payment_staging GROUP BY 1)
SELECT *, floor((epoch_us(received_at) - epoch_us((posting_month + INTERVAL 1 MONTH)::TIMESTAMP)) / 86400000000)::INT AS days_late,
       floor((epoch_us(received_at) - epoch_us((posting_month + INTERVAL 1 MONTH)::TIMESTAMP)) / 86400000000) > 30 AS is_late
FROM f
"""

LOAD_AUDIT_BY_FILE_SQL = """
SELECT s.source_file, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE beneficiary_id IS NULL OR beneficiary_id = '') AS skipped,
       COUNT(*) FILTER (WHERE beneficiary_id <> '') AS loaded,
       COALESCE(SUM(replace(amount, ',', '.')::DECIMAL(10,2)) FILTER (WHERE beneficiary_id <> ''), 0)::DECIMAL(20,2) AS loaded_amount,
       COUNT(DISTINCT TRY_CAST(beneficiary_id AS BIGINT)) FILTER (WHERE beneficiary_id <> '' AND TRY_CAST(beneficiary_id AS BIGINT) NOT IN (SELECT beneficiary_id FROM beneficiaries)) AS new_beneficiaries,
       COUNT(DISTINCT municipality_id::INT) FILTER (WHERE municipality_id::INT NOT IN (SELECT municipality_id FROM municipalities)) AS new_municipalities
FROM payment_staging s GROUP BY 1
"""
