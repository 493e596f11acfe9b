"""Held-out accuracy of the text models, and their answers on odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from paystar.llm import jobs, quality, toxicity
from tests.llm.samples import documents


def auc(scores: np.ndarray, labels: np.ndarray) -> float:
    """Chance that a row of label 1 scores above one of label 0."""
    good, bad = scores[labels == 1], scores[labels == 0]
    return float(((good[:, None] > bad).mean() + (good[:, None] >= bad).mean()) / 2)


@pytest.mark.parametrize("job,label,least", [(jobs.quality_scores, "quality", 0.9), (jobs.toxicity_scores, "toxic", 0.95)])
def test_held_out_accuracy(spark, data_root, job, label, least):
    folder = f"{data_root}/sf0.1"
    rows = job(spark, folder)
    assert rows.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    seen = rows.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    hits, labels = seen["predicted"] == 1, seen[label] == 1
    print(label, len(seen), auc(seen["score"].to_numpy(), seen[label].to_numpy()), (hits & labels).sum() / labels.sum(),
          (hits & labels).sum() / max(1, hits.sum()))
    assert auc(seen["score"].to_numpy(), seen[label].to_numpy()) >= least


@pytest.mark.parametrize("model", [quality, toxicity])
def test_odd_rows_get_a_score(spark, model):
    docs = documents(spark, [None, "", "a b", "a b", "x" * 600_000, "\x00�"], ids=[None, 1, 2, 2, 3, 4])
    labels = spark.createDataFrame([(1, 0), (2, 1), (2, 1), (None, 1), (9, 0)], "doc_id long, label int")
    for known in (labels, labels.limit(0)):
        scores = [r["score"] for r in model.score(docs, model.train(docs, known)).collect()]
        assert len(scores) == 6 and all(0 <= s <= 1 for s in scores)
    assert model.score(docs.limit(0), model.train(docs, labels)).count() == 0


def test_trees_learn_a_rare_label():
    rng = np.random.default_rng(1)
    x, y = rng.normal(size=(20_000, 5)), np.zeros(20_000)
    y[:15], x[:15, 3] = 1, 9
    chances = quality.predict(quality.grow(x, y, trees=60, depth=4, rate=0.15), x)
    assert chances[:15].min() > 2 * chances[15:].max()
