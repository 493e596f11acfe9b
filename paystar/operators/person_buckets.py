"""Payments kept in buckets by person, for lookups of single people.

The table is partitioned by reference month and bucketed by ``beneficiary_id``.  A
filter on one person opens one bucket of each month, and joins or totals by person
need no shuffle of the payments.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.schema import PAYMENTS

ROWS_PER_BUCKET = 1_000_000
FEWEST_BUCKETS = 16


def buckets_for(payments: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """How many buckets keep those of the largest month to about ``rows_per_bucket`` rows."""
    largest = payments.groupBy("reference_month").count().agg(F.max("count")).first()[0] or 0
    return max(FEWEST_BUCKETS, math.ceil(largest / rows_per_bucket))


def save_by_person(payments: DataFrame, table: str, path: str, buckets: int | None = None) -> DataFrame:
    """Write payments below ``path`` as the catalog table ``table`` and return it.

    An existing table gets the rows appended; it needs its own number of ``buckets``
    again.  Rows meet by month and bucket before they are written, so that each
    bucket of a month is one file, or a few where it is far larger than the others.
    """
    buckets = buckets or buckets_for(payments)
    columns = PAYMENTS.fieldNames()
    placed = (payments.select(*columns, F.pmod(F.hash("beneficiary_id"), F.lit(buckets)).alias("bucket"))
              .hint("rebalance", "reference_month", "bucket").select(*columns))
    (placed.write.mode("append").partitionBy("reference_month").bucketBy(buckets, "beneficiary_id")
     .sortBy("beneficiary_id").option("path", path).saveAsTable(table))
    return payments.sparkSession.table(table).select(*columns)
