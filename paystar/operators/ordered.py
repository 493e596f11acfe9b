"""Order statistics computed without putting a whole group in one task.

``cumulative_by_group`` is a distributed prefix sum: rows are range
partitioned on (group, order), each partition sums its own slice, and the
totals of earlier slices are added back from a small per-partition table.
No task ever holds more than one range partition, however large a group is.
Exact quantiles and the Gini coefficient are built on it, starting from a
frequency table of (group, value, count) so that repeated values are merged
by map-side aggregation before anything is ordered.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystar.operators.joins import bounded_broadcast
from paystar.session import checkpoint_root, stored

ROWS_PER_RANGE = 2_000_000


def _range_partitions(df: DataFrame, rows_per_range: int) -> int:
    n = df.count()
    return max(1, math.ceil(n / rows_per_range))


def cumulative_by_group(df: DataFrame, group_cols: Sequence[str], order_col: str,
                        value_cols: Sequence[str], rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add ``cum_<v>`` = sum of ``v`` over rows of the same group with order <= this row's.

    ``order_col`` must be unique within a group (as in a frequency table).
    """
    group_cols = list(group_cols)
    checkpoint_root(df.sparkSession)
    parts = _range_partitions(df, rows_per_range)
    ranged = (df.repartitionByRange(parts, *group_cols, order_col)
              .withColumn("_slice", F.spark_partition_id())
              .checkpoint(eager=True))
    local_w = (Window.partitionBy("_slice", *group_cols).orderBy(order_col)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.select("*", *[F.sum(v).over(local_w).alias(f"_local_{v}") for v in value_cols])
    slice_totals = ranged.groupBy("_slice", *group_cols).agg(
        *[F.sum(v).alias(f"_slice_{v}") for v in value_cols])
    before_w = (Window.partitionBy(*group_cols).orderBy("_slice")
                .rowsBetween(Window.unboundedPreceding, -1))
    offsets = slice_totals.select(
        "_slice", *group_cols,
        *[F.coalesce(F.sum(f"_slice_{v}").over(before_w), F.lit(0)).alias(f"_offset_{v}")
          for v in value_cols])
    joined = local.join(bounded_broadcast(offsets), ["_slice", *group_cols])
    return joined.select(
        *df.columns,
        *[(F.col(f"_local_{v}") + F.col(f"_offset_{v}")).alias(f"cum_{v}") for v in value_cols])


def frequency_table(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """(group, value, n) with n the number of rows holding the value."""
    return df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("n"))


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    probabilities: dict[str, float], rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Exact, linearly interpolated quantiles per group.

    With the n values of a group sorted, the p-quantile is the value at
    0-based position p * (n - 1), interpolated between its neighbours.
    Returns one row per group with a DOUBLE column per name in
    ``probabilities`` plus ``n`` (row count).
    """
    group_cols = list(group_cols)
    freq = stored(frequency_table(df, group_cols, value_col), "frequencies")
    cum = cumulative_by_group(freq, group_cols, value_col, ["n"], rows_per_range)
    totals = freq.groupBy(*group_cols).agg(F.sum("n").alias("total"))
    targets = None
    for name, p in probabilities.items():
        pos = F.lit(p) * (F.col("total") - 1)
        t = totals.select(*group_cols, "total", F.lit(name).alias("q"),
                          pos.alias("pos"), F.floor(pos).alias("lo"), F.ceil(pos).alias("hi"))
        targets = t if targets is None else targets.unionByName(t)
    # A value covers 0-based positions [cum_n - n, cum_n - 1].
    covered = cum.select(*group_cols, F.col(value_col).cast("double").alias("v"),
                         (F.col("cum_n") - F.col("n")).alias("first_pos"),
                         (F.col("cum_n") - 1).alias("last_pos"))
    t = bounded_broadcast(targets)
    lo = covered.join(t, group_cols).where(
        (F.col("lo") >= F.col("first_pos")) & (F.col("lo") <= F.col("last_pos")))
    lo = lo.select(*group_cols, "q", "pos", "lo", "total", F.col("v").alias("v_lo"))
    hi = covered.join(t, group_cols).where(
        (F.col("hi") >= F.col("first_pos")) & (F.col("hi") <= F.col("last_pos")))
    hi = hi.select(*group_cols, "q", F.col("v").alias("v_hi"))
    both = lo.join(hi, [*group_cols, "q"])
    value = F.col("v_lo") + (F.col("pos") - F.col("lo")) * (F.col("v_hi") - F.col("v_lo"))
    wide = both.groupBy(*group_cols, "total").pivot("q", list(probabilities)).agg(F.first(value))
    return wide.withColumnRenamed("total", "n")


def sample_per_group(df: DataFrame, group_cols: Sequence[str], k: int, key: F.Column,
                     tie_col: str) -> DataFrame:
    """The k rows with the smallest ``key`` (uniform in [0, 1)) in every group.

    Rows pass a per-group threshold chosen so that about k plus a safety
    margin survive; only those candidates are ranked.  A group left with fewer
    than min(k, n) candidates is retried with a larger threshold, so the
    result is exact: the k smallest keys overall are always below the
    threshold that kept k of them.
    """
    group_cols = list(group_cols)
    checkpoint_root(df.sparkSession)
    keyed = df.withColumn("_key", key)
    sizes = keyed.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    margin = k + 4.0 * math.sqrt(k) + 8.0
    thresholds = sizes.withColumn("_t", F.least(F.lit(1.0), F.lit(margin) / F.col("_n")))
    while True:
        thresholds = stored(thresholds, "thresholds")
        candidates = (keyed.join(bounded_broadcast(thresholds), group_cols)
                      .where(F.col("_key") < F.col("_t"))
                      .checkpoint(eager=True))
        got = candidates.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_got"))
        check = thresholds.join(got, group_cols, "left").withColumn(
            "_short", F.coalesce(F.col("_got"), F.lit(0)) < F.least(F.lit(k), F.col("_n")))
        if check.where("_short").limit(1).count() == 0:
            break
        thresholds = check.select(
            *group_cols, "_n",
            F.when(F.col("_short"), F.least(F.lit(1.0), F.col("_t") * 2)).otherwise(F.col("_t")).alias("_t"))
    w = Window.partitionBy(*group_cols).orderBy("_key", tie_col)
    ranked = candidates.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
    return ranked.drop("_key", "_t", "_n", "_rank")
