"""Delimited text files in the raw payment layout.

Files are UTF-8, ';' separated, with one header line and the nine fields of
``paystar.schema.RAW_FIELDS``.  Reading declares every field as text, so
nothing is inferred and values come back exactly as written (an empty field
reads as NULL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.operators.joins import bounded_broadcast
from paystar.schema import MONEY, RAW_FIELDS, RAW_FILE, Star

FILE_OPTIONS = {"sep": ";", "encoding": "UTF-8", "header": "true"}
# The writer trims spaces unless told not to; names may end in a space.
WRITE_OPTIONS = {**FILE_OPTIONS, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_payment_files(spark: SparkSession, path: str, sep: str = ";", encoding: str = "UTF-8",
                       header: bool = True) -> DataFrame:
    """All files below ``path`` as (source_file, nine text fields); one row per data line."""
    df = (spark.read.schema(RAW_FILE)
          .option("sep", sep).option("encoding", encoding).option("header", str(header).lower())
          .option("mode", "PERMISSIVE").option("recursiveFileLookup", "true")
          .csv(path))
    return df.select(F.col("_metadata.file_name").alias("source_file"), *RAW_FIELDS)


def to_flat_rows(star: Star) -> DataFrame:
    """Payments with both dimension rows, as text in the raw layout (decimal comma)."""
    people = star.beneficiaries.select("beneficiary_id", "beneficiary_name", "tax_id")
    places = star.municipalities.select("municipality_id", "municipality_name", "state")
    rows = star.payments.join(people, "beneficiary_id").join(bounded_broadcast(places), "municipality_id")
    amount = F.replace(F.col("amount").cast(MONEY).cast("string"), F.lit("."), F.lit(","))
    return rows.select(
        F.date_format("posting_month", "yyyy-MM-dd").alias("posting_month"),
        F.date_format("reference_month", "yyyy-MM-dd").alias("reference_month"),
        "state", F.col("municipality_id").cast("string").alias("municipality_id"), "municipality_name",
        "tax_id", F.col("beneficiary_id").cast("string").alias("beneficiary_id"), "beneficiary_name",
        amount.alias("amount"))


def write_payment_files(flat: DataFrame, path: str, partition_by: tuple[str, ...] = ("state", "reference_month"),
                        max_records_per_file: int = 1_000_000) -> None:
    """Write flat rows as ';' separated UTF-8 files with a header, in partition folders.

    The files keep all nine fields: the folders are named for copies of the
    partition columns (``by_state=...``).  A line break inside a value becomes a
    space, as the layout has one line per row.

    Range partitioning on the partition columns plus the person id spreads a
    hot state or month over several tasks while keeping few files per folder.
    """
    one_line = flat.select(*(F.regexp_replace(c, r"[\r\n]+", " ").alias(c) for c in flat.columns),
                           *(F.col(c).alias(f"by_{c}") for c in partition_by))
    (one_line.repartitionByRange(*partition_by, "beneficiary_id")
     .write.mode("errorifexists").option("maxRecordsPerFile", max_records_per_file)
     .options(**WRITE_OPTIONS).partitionBy(*(f"by_{c}" for c in partition_by)).csv(path))


# Reference statement for DuckDB over tables registered under their own names.
PUBLISH_FLAT_EXTRACT_SQL = """
SELECT strftime(p.posting_month, '%Y-%m-%d') AS posting_month, strftime(p.reference_month, '%Y-%m-%d') AS reference_month,
       m.state, p.municipality_id::VARCHAR AS municipality_id, m.municipality_name, b.tax_id,
       p.beneficiary_id::VARCHAR AS beneficiary_id, b.beneficiary_name, replace(p.amount::VARCHAR, '.', ',') AS amount
FROM payments p JOIN beneficiaries b USING (beneficiary_id) JOIN municipalities m USING (municipality_id)
"""
