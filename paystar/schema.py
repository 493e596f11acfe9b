"""Table schemas of the star and of the raw batch, and the ``Star`` bundle."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
MONEY_TOTAL = T.DecimalType(20, 2)

MUNICIPALITIES = T.StructType([
    T.StructField("municipality_id", T.IntegerType()),
    T.StructField("municipality_name", T.StringType()),
    T.StructField("state", T.StringType()),
])

BENEFICIARIES = T.StructType([
    T.StructField("beneficiary_id", T.LongType()),
    T.StructField("beneficiary_name", T.StringType()),
    T.StructField("tax_id", T.StringType()),
])

PAYMENTS = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("posting_month", T.DateType()),
    T.StructField("reference_month", T.DateType()),
    T.StructField("municipality_id", T.IntegerType()),
    T.StructField("beneficiary_id", T.LongType()),
    T.StructField("amount", MONEY),
])

# The nine text fields of a raw payment file, in file order.
RAW_FIELDS = ["posting_month", "reference_month", "state", "municipality_id",
              "municipality_name", "tax_id", "beneficiary_id", "beneficiary_name", "amount"]

RAW_FILE = T.StructType([T.StructField(c, T.StringType()) for c in RAW_FIELDS])

# Raw rows as landed: the file, the line within it and its arrival time,
# followed by the nine text fields.
STAGING = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    *RAW_FILE.fields,
])

COUNTS = T.StructType([
    T.StructField("municipality_id", T.IntegerType()),
    T.StructField("beneficiary_count", T.LongType()),
])

# Declared maximum lengths, in characters.
MAX_LENGTHS = {
    "municipalities": {"municipality_name": 100, "state": 2},
    "beneficiaries": {"beneficiary_name": 150, "tax_id": 14},
}

# Columns that may not be NULL.
REQUIRED = {
    "municipalities": ["municipality_id", "municipality_name", "state"],
    "beneficiaries": ["beneficiary_id", "beneficiary_name"],
    "payments": ["payment_id", "posting_month", "reference_month",
                 "municipality_id", "beneficiary_id", "amount"],
}

PRIMARY_KEYS = {
    "municipalities": "municipality_id",
    "beneficiaries": "beneficiary_id",
    "payments": "payment_id",
}

STAR_TABLES = ("municipalities", "beneficiaries", "payments")


@dataclass(frozen=True)
class Star:
    """The three star tables as DataFrames."""

    payments: DataFrame
    municipalities: DataFrame
    beneficiaries: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> "Star":
        values = {n: self.table(n) for n in STAR_TABLES}
        values.update(tables)
        return Star(**values)


def table_path(root: str, name: str) -> str:
    """Where a table lives below a folder: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table stored below ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_star(spark: SparkSession, root: str) -> Star:
    """Read the star tables stored below ``root``."""
    return Star(**{n: read_table(spark, root, n) for n in STAR_TABLES})


def read_staging(spark: SparkSession, root: str) -> DataFrame:
    """Read the landed raw batch stored below ``root``."""
    return read_table(spark, root, "payment_staging")
