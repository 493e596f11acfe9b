"""Clean a corpus for training: from raw documents to balanced shards.

Each stage takes the documents that the one before it kept.  Its result is
written to the shared work folder and read again, so a lost executor costs no
more than the tasks it ran.

All stages take null texts as empty ones, texts of any length as a whole, and other
columns as they are.  An empty table stays empty.  What else a stage does with odd
rows is said at its function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystar.llm import jaccard, jobs, mixing, sharding, tiling, toxicity
from paystar.session import stored

TOXIC_FROM = 0.7
SHARDS = 16


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects; repeated rows share their fate, and empty texts stay."""
    return toxicity.without_toxic(docs, jobs.toxicity_model(spark, sf_dir), TOXIC_FROM)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, one of repeated rows too; texts without words all stay."""
    return jaccard.one_of_each(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, all repeated rows of them; texts without words stay."""
    return tiling.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source meets its share of words.

    Rows without a source are a source of their own.  Texts without words add nothing to any share.
    """
    return mixing.mixed(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard of each document; equal texts share one, unless they alone outweigh it."""
    return sharding.sharded(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
