"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the number of copies the mix should hold of it.
The rates stay as close to one copy each as the token targets allow, measured
by entropy; the solution tilts them exponentially in document size.  Their odds
against the limit are ``exp(tilt * size)``, so no rate passes the limit.  One
tilt per source solves the convex dual, found by Newton steps in which Spark
sums the tokens and their slope over all documents.

Rates depend only on source and size, so the steps run over counts of documents
per (source, size).  Rounding carries the remainder from size to size, largest
first; what a source is still off by is then mended with single copies of
fitting sizes.  Which documents of a size get the extra copy follows from a hash
of the id, so reruns agree.

Null texts have size 0.  A null source is a source of its own, the last one.
Repeated rows get the same number of copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystar.operators.joins import bounded_broadcast
from paystar.session import stored

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
# Documents ranked in one task when extra copies are dealt among equals.
RANK_ROWS = 50_000
WORD = r"[^\x20\x09-\x0D]+"


def token_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                  most: int = MOST_COPIES) -> DataFrame:
    """Add ``source_rank`` and ``target`` to one row per source with its ``source_size``.

    Targets follow the weights, dealt to the sources by name in turn, and add up
    to ``share`` of all tokens.  None exceeds ``most`` times its source; what is
    cut there goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_level = Window.orderBy("level", "source_rank")
    before, here_on = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = (sources.withColumn("source_rank", F.row_number().over(by_name) - 1)
              .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                 (F.col("source_rank") % len(weights) + 1).cast("int")))
              .withColumn("limit", (F.col("source_size") * most).cast("double"))
              .withColumn("level", F.col("limit") / F.col("weight")))
    # With the sources that fill up first at their limits, what a unit of weight gets among the rest.
    rest = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    levels = levels.withColumn("unit", rest / F.sum("weight").over(here_on))
    unit = F.min(F.when(F.col("unit") <= F.col("level"), F.struct("level", "unit"))).over(everything)["unit"]
    return levels.select("source", "source_rank", "source_size",
                         F.least("limit", F.coalesce(unit * F.col("weight"), F.col("limit"))).alias("target"))


def _rate(tilt: Column, most: int) -> Column:
    return F.lit(float(most)) / (1 + F.exp(-tilt * F.col("relative_size")))


def _tilts(cells: DataFrame, most: int) -> DataFrame:
    """(source_rank, tilt) that make each source's expected tokens meet its target.

    Newton steps on the dual; a step that leaves the bracket known so far is
    replaced by its middle, or by a longer stride while one side is open.
    Sources at their limit keep a null tilt: all their rates are ``most``.
    """
    state = stored(cells.where("target < source_size * {} and target > 0".format(most)).groupBy("source_rank")
                   .agg(F.first("target").alias("target"), F.first("source_size").alias("source_size"))
                   .withColumn("share", F.col("target") / (F.col("source_size") * most))
                   .select("source_rank", F.ln(F.col("share") / (1 - F.col("share"))).alias("tilt"),
                           F.lit(None).cast("double").alias("low"), F.lit(None).cast("double").alias("high"),
                           F.lit(False).alias("met")), "tilts")
    tokens, rate = F.col("documents") * F.col("size"), _rate(F.col("tilt"), most)
    while not state.where("not met").isEmpty():
        sums = (cells.join(bounded_broadcast(state), "source_rank").groupBy("source_rank", "tilt", "low", "high")
                .agg((F.sum(tokens * rate) - F.first("target")).alias("over"),
                     F.sum(tokens * F.col("relative_size") * rate * (1 - rate / most)).alias("slope"),
                     F.first("target").alias("target")))
        sums = sums.withColumns({"low": F.when(F.col("over") < 0, F.col("tilt")).otherwise(F.col("low")),
                                 "high": F.when(F.col("over") >= 0, F.col("tilt")).otherwise(F.col("high"))})
        newton = F.col("tilt") - F.try_divide("over", "slope")
        stride = 1 + F.abs("tilt")
        fallback = F.coalesce((F.col("low") + F.col("high")) / 2,
                              F.when(F.col("over") < 0, F.col("tilt") + stride).otherwise(F.col("tilt") - stride))
        inside = (newton > F.coalesce("low", F.col("tilt") - stride)) & (newton < F.coalesce("high", F.col("tilt") + stride))
        met = (F.abs("over") <= F.col("target") * 1e-6) | (F.abs(F.col("high") - F.col("low")) < 1e-9 * stride) | (stride > 1e6)
        state = stored(sums.select("source_rank", F.when(met, F.col("tilt"))
                                   .when(inside, newton).otherwise(fallback).alias("tilt"), "low", "high",
                                   met.alias("met")), "tilts")
    return state.select("source_rank", "tilt")


def _whole_copies(cells: DataFrame, most: int) -> DataFrame:
    """Add ``copies``, the whole number of copies all documents of a cell get together."""
    largest_first = Window.partitionBy("source_rank").orderBy(F.desc("size"))
    source = Window.partitionBy("source_rank")
    upto = F.sum(F.col("documents") * F.col("rate")).over(largest_first)
    cells = cells.withColumn("upto", F.floor(upto + 0.5))
    cells = cells.withColumn("copies", F.col("upto") - F.lag("upto", 1, 0).over(largest_first))
    for _ in range(4):  # each pass leaves less than the smallest document it could not fit in
        cells = cells.withColumn("gap", F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source))
        room = F.when(F.col("gap") > 0, F.col("copies") < F.col("documents") * most).otherwise(F.col("copies") > 0)
        cells = cells.withColumn("fits", room & (F.col("size") > 0) & (F.col("size") <= F.abs("gap")))
        cells = cells.withColumn("spent", F.sum(F.when(F.col("fits"), F.col("size"))).over(largest_first))
        cells = cells.withColumn("copies", F.col("copies") + F.when(F.col("fits") & (F.col("spent") <= F.abs("gap")),
                                                                    F.signum("gap").cast("long")).otherwise(0))
    return cells


def _with_thresholds(cells: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add ``each`` and ``threshold``: documents whose hash is not above the threshold get one copy more."""
    cells = cells.withColumns({"each": F.expr("copies div documents"), "extra": F.expr("copies % documents"),
                               "parts": F.ceil(F.col("documents") / RANK_ROWS)})
    # The hash range of a very common size is cut into parts; only the part with the last extra copy is ranked.
    part = F.floor((F.col("order_key") / 2.0 ** 64 + 0.5) * F.col("parts"))
    cell = ["source_rank", "size"]
    ranked = (sizes.join(bounded_broadcast(cells.where("extra > 0")), sizes.source.eqNullSafe(cells.source)
                         & (sizes.size == cells.size))
              .select("source_rank", cells.size, "extra", "order_key", part.alias("part")))
    upto = Window.partitionBy(*cell).orderBy("part")
    last = (ranked.groupBy(*cell, "extra", "part").count().withColumn("upto", F.sum("count").over(upto))
            .where("upto >= extra and upto - count < extra")
            .select(*cell, "part", (F.col("extra") - F.col("upto") + F.col("count")).alias("rank")))
    order = Window.partitionBy(*cell, "part").orderBy("order_key")
    thresholds = (ranked.join(bounded_broadcast(last), [*cell, "part"]).withColumn("place", F.row_number().over(order))
                  .where("place = rank").select(*cell, F.col("order_key").alias("threshold")))
    return cells.join(thresholds, cell, "left")


def _keys(docs: DataFrame) -> dict[str, Column]:
    return {"size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
            "order_key": F.xxhash64("doc_id")}


def mixing_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                most: int = MOST_COPIES) -> tuple[DataFrame, DataFrame]:
    """(plan, sizes): copies per (source, size), and the documents' ids, sources and sizes."""
    sizes = stored(docs.select("doc_id", "source", "text").withColumns(_keys(docs)).drop("text"), "sizes")
    counts = sizes.groupBy("source", "size").agg(F.count("*").alias("documents"))
    sources = token_targets(
        counts.groupBy("source").agg(F.sum(F.col("documents") * F.col("size")).alias("source_size")), weights, share, most)
    cells = stored(counts.join(bounded_broadcast(sources).withColumnRenamed("source", "name"),
                               F.col("source").eqNullSafe(F.col("name"))).drop("name")
                   .withColumn("relative_size", F.col("size") * F.sum(F.col("documents")).over(Window.partitionBy("source_rank"))
                               / F.greatest("source_size", F.lit(1))), "cells")
    cells = (cells.join(_tilts(cells, most), "source_rank", "left")
             .withColumn("rate", F.when(F.col("tilt").isNotNull(), _rate(F.col("tilt"), most))
                         .when(F.col("target") > 0, F.lit(float(most))).otherwise(0.0)))
    cells = stored(_whole_copies(cells, most).select("source", "source_rank", "size", "documents", "source_size",
                                                     "target", "copies"), "copies")
    return stored(_with_thresholds(cells, sizes).select("source", "size", "source_size", "target", "each", "threshold"),
                  "plan"), sizes


def with_copies(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    """Add source_size, target and copies to rows with source, size and order_key."""
    plan = bounded_broadcast(plan.withColumnsRenamed({"source": "plan_source", "size": "plan_size"}))
    extra = F.coalesce(F.col("order_key") <= F.col("threshold"), F.lit(False)).cast("long")
    return (keyed.join(plan, F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("size") == F.col("plan_size")))
            .withColumn("copies", F.col("each") + extra).drop("plan_source", "plan_size", "each", "threshold"))


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
          most: int = MOST_COPIES) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, columns unchanged."""
    plan, _ = mixing_plan(docs, weights, share, most)
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")  # names may hold dots
    keyed = docs.select(row, "source", *(c.alias(n) for n, c in _keys(docs).items()))
    return (with_copies(keyed, plan).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy")).select("row.*"))
