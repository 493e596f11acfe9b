"""Toxicity scores from a sparse linear model trained online.

Features are hashed word n-grams: single words, word stems (leading bytes, so
that inflected forms share a weight), neighbouring pairs and pairs that skip
one word.  A feature counts once per document, however long the text is.

Training is FTRL-proximal logistic regression.  Every feature has a learning
rate of its own, and the L1 term leaves most weights at exactly zero, so the
finished model is a few thousand (feature, weight) pairs that travel to every
task.  The labelled sample is dealt into slices by a hash of the document id;
each slice trains in one task and the slices' weights are averaged.

Null and empty texts have no features and get the score of the intercept.
Repeated rows are scored one by one.  Without usable labels every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.llm.words import bound_batches, mix, text_slices, word_hashes

FEATURE_BITS = 20
STEM_BYTES = 5
# Labelled rows used for training at most, and rows per training task.
MAX_TRAINING_ROWS = 40_000
SLICE_ROWS = 5_000

_PAIR, _SKIP, _STEM = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


@dataclass(frozen=True)
class SparseModel:
    """Non-zero weights by feature index, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def _features(raw: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(feature indexes, row of each) of a slice, one kind of n-gram after the other."""
    words, offsets = word_hashes(raw, at)
    stems, _ = word_hashes(raw, at, STEM_BYTES)
    rows = np.repeat(np.arange(len(at) - 1), np.diff(offsets))
    shift = np.uint64(64 - FEATURE_BITS)
    yield words >> shift, rows
    yield mix(stems ^ _STEM) >> shift, rows
    for gap, salt in ((1, _PAIR), (2, _SKIP)):
        both = rows[gap:] == rows[:-gap]
        yield (mix(words[:-gap] * salt + words[gap:]) >> shift)[both], rows[gap:][both]


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, np.ndarray]]:
    """(order key, label, distinct feature indexes) of every labelled document."""
    for batch in batches:
        keys, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("order_key", "label"))
        for first, end, raw, at in text_slices(batch.column("text")):
            parts = list(_features(raw, at))
            index = np.concatenate([x for x, _ in parts]).astype(np.int64)
            pairs = np.unique(np.concatenate([r for _, r in parts]) << FEATURE_BITS | index)
            cuts = np.searchsorted(pairs, np.arange(end - first + 1) << FEATURE_BITS)
            for i in range(end - first):
                yield keys[first + i], labels[first + i], (
                    pairs[cuts[i]:cuts[i + 1]] & ((1 << FEATURE_BITS) - 1)).astype(np.int32)


def _ftrl(examples: list[tuple[int, int, np.ndarray]], passes: int, rate: float, l1: float,
          toxic_weight: float) -> tuple[np.ndarray, float]:
    """Weights and intercept after ``passes`` over the examples in order."""
    size = 1 << FEATURE_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(zi: np.ndarray, ni: np.ndarray) -> np.ndarray:
        return np.where(np.abs(zi) <= l1, 0.0, (np.sign(zi) * l1 - zi) / ((1 + np.sqrt(ni)) / rate))

    for _ in range(passes):
        for _, label, index in examples:
            index = np.append(index, size)
            zi, ni = z[index], n[index]
            w = weights(zi, ni)
            w[-1] = -zi[-1] / ((1 + np.sqrt(ni[-1])) / rate)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            error *= toxic_weight if label else 1.0
            grown = ni + error * error
            z[index] = zi + error - (np.sqrt(grown) - np.sqrt(ni)) / rate * w
            n[index] = grown
    return weights(z[:-1], n[:-1]), float(-z[-1] / ((1 + np.sqrt(n[-1])) / rate))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, passes: int = 6,
          rate: float = 1.0, l1: float = 20.0, toxic_weight: float = 10.0) -> SparseModel:
    """Fit the model on at most ``max_rows`` labelled documents.

    ``labels`` holds (doc_id, label) with label 0 or 1; when there are more
    labelled ids than the bound, those with the smallest hashes are used.
    ``toxic_weight`` is how much an error on a toxic document counts, as those are rare.
    """
    bound_batches(docs.sparkSession)
    order = F.xxhash64("doc_id").alias("order_key")
    chosen = (labels.where("doc_id is not null and label is not null").groupBy("doc_id")
              .agg(F.max("label").cast("int").alias("label"))
              .orderBy(order, "doc_id").limit(max_rows))
    rows = chosen.count()
    slices = max(1, -(-rows // SLICE_ROWS))
    examples = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                .select(order, "label", "text").withColumn("slice", F.expr(f"pmod(order_key, {slices})")))

    def fit(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sorted(_documents(batches), key=lambda x: (x[0], len(x[2])))
        weights, intercept = _ftrl(own, passes, rate, l1, toxic_weight)
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_pydict({
            "feature": np.append(kept, -1), "weight": np.append(weights[kept], intercept) * len(own),
            "rows": np.append(np.zeros(len(kept), np.int64), len(own))})

    fitted = (examples.groupBy("slice").applyInArrow(fit, "feature long, weight double, rows long")
              .groupBy("feature").agg(F.sum("weight").alias("weight"), F.sum("rows").alias("rows"))
              .orderBy("feature").toArrow())  # one row per feature: 2 ** FEATURE_BITS + 1 at most
    if not fitted.num_rows:
        return SparseModel(np.zeros(0, np.int64), np.zeros(0), 0.0)
    feature, weight = fitted["feature"].to_numpy(), fitted["weight"].to_numpy() / fitted["rows"][0].as_py()
    return SparseModel(feature[1:], weight[1:], float(weight[0]))


def _scores(texts: pa.Array, model: SparseModel, table: np.ndarray) -> np.ndarray:
    out = np.full(len(texts), model.intercept)
    for first, end, raw, at in text_slices(texts):
        found = []
        for index, rows in _features(raw, at):
            hit = np.flatnonzero(table[index])
            found.append(rows[hit] << FEATURE_BITS | index[hit].astype(np.int64))
        pairs = np.unique(np.concatenate(found))
        out[first:end] += np.bincount(pairs >> FEATURE_BITS, table[pairs & ((1 << FEATURE_BITS) - 1)], end - first)
    return 1 / (1 + np.exp(-np.clip(out, -35, 35)))


def _table(model: SparseModel) -> np.ndarray:
    table = np.zeros(1 << FEATURE_BITS)
    table[model.features] = model.weights
    return table


def score(docs: DataFrame, model: SparseModel) -> DataFrame:
    """(doc_id, score) for every row of ``docs``; the higher, the likelier toxic."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(model)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(_scores(batch.column(1), model, table))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def without_toxic(docs: DataFrame, model: SparseModel, threshold: float) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(model)
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column(text), model, table) < threshold))

    numbered = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))  # names may hold dots
    return numbered.mapInArrow(run, numbered.schema).toDF(*docs.columns)
