"""Helpers shared by the report plans."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystar.functions.dates import in_year
from paystar.operators.joins import with_municipality
from paystar.schema import MONEY_TOTAL, Star


# Rows that one task groups at once; groups of one row each then take some 100 MB.
ROWS_PER_TASK = 500_000


def dealt_by(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt by key to as many tasks as its ``rows`` rows need, before it is grouped.

    For keys with few rows each, such as people.  Summing those before the shuffle would save
    next to nothing, yet hold a whole split of the input in memory.  Groupings by the keys and
    any further columns then stay within their task.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))
    return df.repartition(tasks, *keys)


def payments_in_year(star: Star, year: int) -> DataFrame:
    """Payments whose reference_month falls in ``year`` (a prunable range filter)."""
    return star.payments.where(in_year("reference_month", year))


def located_in_year(star: Star, year: int, columns: tuple[str, ...] = ("state",)) -> DataFrame:
    """Payments of ``year`` with municipality columns; unknown codes drop out."""
    return with_municipality(payments_in_year(star, year), star.municipalities, columns)


def money_sum(col: str = "amount") -> Column:
    return F.sum(col).cast(MONEY_TOTAL)


def decimal_mean(col: str = "amount") -> Column:
    """Mean of a decimal column as sum / count, keeping the decimal scale."""
    return F.sum(col) / F.count(F.lit(1)).cast("decimal(20,0)")


def pct(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator as DOUBLE; NULL when the denominator is 0."""
    return F.try_divide(numerator.cast("double") * 100.0, denominator.cast("double"))


def largest_city(star: Star, state: str) -> str | None:
    """Name of the state's municipality code with the most payment rows.

    Used as the default city of the city reports; reads one aggregated row.
    """
    per_code = star.payments.groupBy("municipality_id").agg(F.count(F.lit(1)).alias("rows"))
    ranked = (per_code.join(star.municipalities.where(F.col("state") == state), "municipality_id")
              .orderBy(F.col("rows").desc(), F.col("municipality_id")).select("municipality_name"))
    first = ranked.first()
    return first[0] if first else None


