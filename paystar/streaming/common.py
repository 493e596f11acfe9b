"""Shared pieces of the streaming jobs.

Raw rows land as Parquet files in the staging layout; a file stream source
picks them up.  Sinks written from ``foreachBatch`` are replay-safe: each
micro-batch writes only below ``<table>/batch_id=<id>`` with overwrite, and
reads only batch ids smaller than its own, so a batch re-run after a failure
rewrites exactly its own output.  Tables that later batches read back are also
joined into larger segments, so a batch opens a few folders however many came
before it, and every row is rewritten only a few times.  Stateful aggregations keep their state in
the query checkpoint and emit updated keys, stored the same way; the current
value of a key is its row from the highest batch id.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paystar.schema import STAGING

# Batches joined into one segment, and segments into the next larger one.
SEGMENT = 16


def staging_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed raw rows below ``source`` (a folder or a glob of Parquet files)."""
    reader = spark.readStream.schema(STAGING)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def batch_ids(spark: SparkSession, table: str) -> list[int]:
    """Batch ids with a committed folder below ``table`` (a file listing, no Spark job)."""
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return []
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id=") and fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's output, replacing any earlier attempt of the same batch."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table}/batch_id={batch_id}")


def segments(batches: int) -> list[tuple[int, int]]:
    """(first batch, number of batches) of the largest segments that hold the first ``batches`` batches."""
    size, first, out = 1, 0, []
    while size * SEGMENT <= batches:
        size *= SEGMENT
    while size:
        while first + size <= batches:
            out.append((first, size))
            first += size
        size //= SEGMENT
    return out


def _segment_path(table: str, first: int, size: int) -> str:
    return f"{table}/batch_id={first}" if size == 1 else f"{table}_joined/size={size}/first={first}"


def join_batches(spark: SparkSession, table: str, batch_id: int) -> None:
    """Write the segments that end with this batch; call it once the batch is stored."""
    part, size = 1, SEGMENT
    while (batch_id + 1) % size == 0:
        start = batch_id + 1 - size
        parts = [_segment_path(table, first, part) for first in range(start, batch_id + 1, part)]
        spark.read.parquet(*parts).hint("rebalance").write.mode("overwrite").parquet(_segment_path(table, start, size))
        part, size = size, size * SEGMENT


def with_earlier(rows: DataFrame, table: str, batch_id: int) -> DataFrame:
    """``rows`` and, in the same columns, what all batches before ``batch_id`` stored in ``table``."""
    paths = [_segment_path(table, *s) for s in segments(batch_id)]
    return rows.unionByName(rows.sparkSession.read.schema(rows.schema).parquet(*paths)) if paths else rows


def read_batches(spark: SparkSession, table: str) -> DataFrame | None:
    """Rows of all committed batches, or None when there are none."""
    ids = batch_ids(spark, table)
    if not ids:
        return None
    paths = [f"{table}/batch_id={i}" for i in ids]
    return spark.read.option("basePath", table).parquet(*paths)


def latest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For upserted rows stored per batch, each key's row from its highest batch id."""
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def upsert_sink(table: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function storing each batch's updated rows under its batch id."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)
    return sink


def utc_day(col: str) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(col)) / 86400).cast("int"))
