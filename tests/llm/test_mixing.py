"""Source mixing: targets, limits and reruns."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from paystar.llm import mixing
from tests.llm.samples import documents


def corpus(spark):
    draw = random.Random(5)
    sources = draw.choices(["a", "b", "c", "d", "é", None], [50, 5, 20, 10, 10, 5], k=1500)
    return documents(spark, [" ".join("w" * draw.randint(0, 80)) or None for _ in sources], sources)


def targets(sizes: list[int]) -> list[float]:
    """Shares by weight; what exceeds twice a source's size goes to the others."""
    weights, full, total = [(5, 2, 1)[i % 3] for i in range(len(sizes))], set(), 1.5 * sum(sizes)
    while True:
        open_ = [i for i in range(len(sizes)) if i not in full]
        unit = (total - sum(2 * sizes[i] for i in full)) / max(1, sum(weights[i] for i in open_))
        above = {i for i in open_ if unit * weights[i] > 2 * sizes[i]}
        if not above:
            return [2.0 * n if i in full else unit * weights[i] for i, n in enumerate(sizes)]
        full |= above


def test_sources_meet_their_targets(spark):
    plan, sizes = mixing.mixing_plan(corpus(spark))
    rows = mixing.with_copies(sizes, plan)
    assert rows.count() == 1500 and rows.where("copies > 2 or copies < 0").count() == 0
    per_source = rows.groupBy("source").agg(F.sum("size").alias("size"), F.first("source_size").alias("source_size"),
                                            F.first("target").alias("target"), F.sum(F.expr("size * copies")).alias("taken"))
    found = sorted(per_source.collect(), key=lambda r: (r["source"] is None, r["source"]))
    for r, target in zip(found, targets([r["size"] for r in found])):
        assert r["source_size"] == r["size"] and abs(r["target"] - target) < 1e-6 * target
        assert abs(r["taken"] - target) <= 80


def test_reruns_agree_and_columns_stay(spark):
    docs = corpus(spark)
    first, second = (mixing.mixed(d).groupBy("doc_id").count().collect() for d in (docs, docs.repartition(7)))
    assert sorted(first) == sorted(second)
    assert mixing.mixed(docs).columns == docs.columns
    assert mixing.mixed(documents(spark, [])).count() == 0
    assert mixing.mixed(documents(spark, [None, ""])).count() <= 4
