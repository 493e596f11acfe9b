"""Joins against dimensions, with broadcasts behind an explicit size check.

A broadcast copies a table to every executor, so it is only requested for a
side whose size is proven small.  The check reads Catalyst's size estimate
of the side's optimized plan, which costs no job: for file scans it comes
from the file sizes, projections scale it by row width, and filters and
aggregates never lower it, so it bounds the real size from above (up to
compression, which the limit allows for).
For an aggregate the estimate follows its input instead of its result, so small
aggregates of a large table are stored first (``session.stored``): their size is
then that of their own files.
A side whose estimate is too large gets no hint; AQE then measures the real
shuffle output at run time and broadcasts only if it turns out small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated on-disk size of a side broadcast on request.  Parquet
# expands several times in memory, so this stays well under executor memory.
BROADCAST_BYTE_LIMIT = 16 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df``'s optimized plan, in bytes (no job runs)."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> bool:
    return estimated_bytes(df) <= max_bytes


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when its estimated size is under the limit, else unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df


def with_municipality(payments: DataFrame, municipalities: DataFrame,
                      columns: tuple[str, ...] = ("state",), how: str = "inner") -> DataFrame:
    """Attach municipality columns to payments by code.

    ``inner`` drops payments with a code unknown to the dimension.  The
    dimension is small and bounded, so it is broadcast after the size check
    and the fact side is never shuffled for this join.
    """
    dim = municipalities.select("municipality_id", *columns)
    return payments.join(bounded_broadcast(dim), "municipality_id", how)
