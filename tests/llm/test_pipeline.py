"""The corpus pipeline from end to end."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import documents, words


def test_stages_keep_the_columns_and_do_their_work(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.columns, stage(spark, docs, folder).cache()
        assert docs.columns == before
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0.5 * counts[0]
    last = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert last.count() == counts[-1] and last.select("shard").distinct().count() == corpus_pipeline.SHARDS
    spark.catalog.clearCache()


def test_odd_rows_pass_every_stage(spark, data_root):
    """Made-up rows: nulls in every column, repeated rows, a long text, and columns named like those that stages make."""
    folder = f"{data_root}/sf0.001"
    leaked = spark.read.parquet(f"{folder}/benchmark.parquet").where("text is not null").first()["text"]
    plain, long = " ".join(words(60, 1)), " ".join(words(100_000, 2))
    texts = [None, "", " \n", "...", plain, plain, plain.upper(), long, f"{plain[:50]} {leaked}", None]
    docs = documents(spark, texts, sources=["a", None, "a", "b", "a", "a", None, "b", "a", None], ids=[1, 2, 3, 4, 5, 5, 6, 7, 8, None])
    docs = docs.withColumn("meta.size", F.lit(1)).withColumn("copies", F.lit(None).cast("int"))
    stages = dict(corpus_pipeline.STAGES)
    kept = {name: sorted((r["doc_id"] or 0 for r in stage(spark, docs, folder).collect())) for name, stage in stages.items()}
    assert kept["near duplicates"] == [0, 1, 2, 3, 4, 5, 7, 8]
    assert kept["benchmark decontamination"] == [0, 1, 2, 3, 4, 5, 5, 6, 7]
    assert kept["sharding"] == sorted([0, 1, 2, 3, 4, 5, 5, 6, 7, 8])
    assert set(kept["toxicity"]) <= set(kept["sharding"]) and set(kept["source mixing"]) <= set(kept["sharding"])
    for name, stage in stages.items():
        out = stage(spark, docs.limit(0), folder)
        assert out.count() == 0 and [c for c in out.columns if c != "shard"] == [c for c in docs.columns if c != "shard"], name
