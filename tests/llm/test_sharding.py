"""Sharding: balance, equal texts, places and cheap rebalancing."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from paystar.llm import sharding
from tests.llm.samples import documents


def corpus(spark):
    draw = random.Random(1)
    texts = ["x" * draw.randint(0, 400) + str(i) for i in range(6000)]
    return documents(spark, [*texts, *["copy " * 40] * 3000, None, "", *texts[:50]])


def test_shards_hold_equal_bytes_and_number_their_rows(spark):
    rows = sharding.shard_places(corpus(spark), 16).cache()
    stats = rows.groupBy("shard").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"), F.max("place").alias("last"),
                                      F.countDistinct("place").alias("places")).collect()
    mean = sum(r["bytes"] for r in stats) / 16
    assert len(stats) == 16 and all(abs(r["bytes"] - mean) < 0.05 * mean for r in stats)
    assert all(r["last"] == r["n"] - 1 and r["places"] == r["n"] for r in stats)
    small = rows.where("size < 1000 and size <> 201").groupBy("text_crc32", "size").agg(F.countDistinct("shard").alias("n"))
    assert small.where("n > 1").count() == 0
    rows.unpersist()


def test_one_more_shard_moves_few_slots(spark):
    old = sharding.slot_map(sharding.keyed(corpus(spark)), 16)
    new = sharding.rebalanced(old, 17)
    moved = sum(old.n_bytes[k] for k in old.shard if old.shard[k] != new.shard[k])
    total = sum(old.n_bytes.values())
    assert new.version == 2 and moved < 0.12 * total
    assert max(new.loads()) - min(new.loads()) < 0.05 * total / 17


def test_small_texts_stay_whole_beside_a_heavy_one(spark):
    heavy = "copy " * 40
    slot = {r["doc_id"]: r["slot"] for r in sharding.keyed(documents(spark, [heavy, *map(str, range(20_000))])).collect()}
    beside = [str(i - 1) for i in slot if i and slot[i] == slot[0]][:3]
    rows = sharding.shard_places(documents(spark, [heavy] * 3000 + beside * 6), 4)
    assert beside and rows.where("size < 100").groupBy("text_crc32").agg(F.countDistinct("shard").alias("n")).where("n > 1").isEmpty()
    assert rows.where("size > 100").select("shard").distinct().count() == 4


def test_a_grown_corpus_keeps_most_places(spark, tmp_path):
    docs, folder = corpus(spark), str(tmp_path / "maps")
    more = documents(spark, ["new " * 30 + str(i) for i in range(600)], ids=list(range(100_000, 100_600)))
    first = sharding.sharded(docs, 16, folder).select("doc_id", F.col("shard").alias("before"))
    second = sharding.sharded(docs.unionByName(more), 16, folder)
    both = second.join(first, "doc_id")
    assert both.where("shard <> before").count() < 0.15 * both.count()
    assert sharding.latest(spark, folder).version == 2
    loads = sharding.latest(spark, folder).loads()
    assert max(loads) - min(loads) < 0.05 * sum(loads) / 16


def test_column_names_with_dots(spark):
    docs = documents(spark, ["a", "b"]).withColumnRenamed("lang", "meta.lang")
    assert sharding.sharded(docs, 2).columns == [c for c in docs.columns if c != "shard"] + ["shard"]


def test_columns_stay_and_empty_tables_pass(spark):
    docs = documents(spark, ["a", "a", None], ids=[1, 1, None])
    rows = sharding.sharded(docs, 4)
    assert set(rows.columns) == set(docs.columns) and rows.count() == 3 and rows.where("shard >= 4").count() == 0
    assert sharding.sharded(documents(spark, []), 4).count() == 0
    assert sharding.shard_places(documents(spark, []), 4).count() == 0
