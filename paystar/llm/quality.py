"""Quality scores from histogram gradient-boosted trees over document statistics.

The statistics describe the make-up of a text, not its words: shares of letters,
capitals, digits and kinds of punctuation, word and line lengths, and how much
repeats.  They are computed where the text lies, so only a few numbers for each
labelled document leave the tasks for training.

Training bins every statistic once and grows trees level by level from the
histograms of the gradients.  The trees have one depth and lie in flat arrays;
a whole batch of documents walks down all of them in step.

Null and empty texts have all statistics at zero and get a score like any other.
Repeated rows are scored one by one.  Without labels of both kinds every score
is the share of good labels, or 0.5 without any.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.llm.words import bound_batches, text_slices, word_hashes

# Labelled documents used for training at most.
MAX_TRAINING_ROWS = 40_000
BINS = 64

_KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".", ",", "!?", "|", "#$%&*@",
          "'\"()-:;"]
_KIND = np.full(256, len(_KINDS), np.int64)
for _i, _chars in enumerate(_KINDS):
    _KIND[[ord(c) for c in _chars]] = _i
_KIND[128:] = len(_KINDS) + 1
_KIND_COUNT = len(_KINDS) + 2
STATISTICS = _KIND_COUNT + 8


@dataclass(frozen=True)
class Trees:
    """Complete trees of one depth: split statistic and limit per inner node, value per leaf."""

    start: float
    statistic: np.ndarray
    limit: np.ndarray
    value: np.ndarray


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS numbers for each text."""
    out = np.zeros((len(texts), STATISTICS))
    for first, end, raw, at in text_slices(texts, lower=False):
        n, size = end - first, np.diff(at)
        kinds = np.bincount(np.repeat(np.arange(n) * _KIND_COUNT, size) + _KIND[raw], minlength=n * _KIND_COUNT)
        kinds = kinds.reshape(n, _KIND_COUNT)
        words, offsets = word_hashes(raw, at)
        count = np.diff(offsets)
        row = np.repeat(np.arange(n), count)
        order = np.lexsort((words, row))
        same = (words[order][1:] == words[order][:-1]) & (row[1:] == row[:-1])
        again = (words[1:] == words[:-1]) & (row[1:] == row[:-1])
        some, letters = np.maximum(count, 1), kinds[:, [0, 1, 2, _KIND_COUNT - 1]].sum(axis=1)
        spaces = kinds[:, 3] + kinds[:, 4]
        lines = kinds[:, 4] + 1
        out[first:end] = np.column_stack([
            kinds / np.maximum(size, 1)[:, None], np.log1p(size), np.log1p(count), letters / some,
            np.bincount(row[1:][same], minlength=n) / some, np.bincount(row[1:][again], minlength=n) / some,
            count / lines, (size - letters - spaces) / some, spaces / some])
    return out


def grow(x: np.ndarray, y: np.ndarray, trees: int, depth: int, rate: float, least: float = 5.0) -> Trees:
    """Boost ``trees`` trees on the logistic loss of labels 0 and 1."""
    share = float(np.clip(y.mean(), 1e-6, 1 - 1e-6)) if len(y) else 0.5
    start = float(np.log(share / (1 - share)))
    inner, leaves = (1 << depth) - 1, 1 << depth
    least *= share * (1 - share)  # both sides of a split weigh as much as so many rows did at the start
    if not len(y) or y.min() == y.max():
        return Trees(start, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, leaves)))
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.column_stack([np.searchsorted(edges[:, j], x[:, j]) for j in range(x.shape[1])])
    columns = binned + np.arange(x.shape[1]) * BINS
    score, flat = np.full(len(y), start), x.shape[1] * BINS
    out = Trees(start, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves)))
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = p - y, np.maximum(p * (1 - p), 1e-6)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            width = 1 << level
            at = (columns + (node * flat)[:, None]).ravel()
            sums = [np.bincount(at, np.repeat(v, x.shape[1]), width * flat).reshape(width, x.shape[1], BINS).cumsum(axis=2)
                    for v in (slope, curve)]
            (left_s, left_c), (all_s, all_c) = sums, (s[:, :, -1:] for s in sums)
            gain = left_s ** 2 / (left_c + 1) + (all_s - left_s) ** 2 / (all_c - left_c + 1) - all_s ** 2 / (all_c + 1)
            gain[(left_c < least) | (all_c - left_c < least)] = 0
            gain = gain[:, :, :-1].reshape(width, -1)
            best = gain.argmax(axis=1)
            feature, cut = best // (BINS - 1), best % (BINS - 1)
            split = gain[np.arange(width), best] > 1e-9
            nodes = width - 1 + np.arange(width)
            out.statistic[t, nodes] = feature
            out.limit[t, nodes] = np.where(split, edges[cut, feature], np.inf)
            node = 2 * node + (binned[np.arange(len(y)), feature[node]] > np.where(split, cut, BINS)[node])
        value = -rate * np.bincount(node, slope, leaves) / (np.bincount(node, curve, leaves) + 1)
        out.value[t] = value
        score += value[node]
    return out


def predict(trees: Trees, x: np.ndarray) -> np.ndarray:
    """The chance of label 1 for each row of statistics."""
    score, rows = np.full(len(x), trees.start), np.arange(len(x))
    inner = trees.statistic.shape[1]
    for statistic, limit, value in zip(trees.statistic, trees.limit, trees.value):
        node = np.zeros(len(x), np.int64)
        while len(node) and node[0] < inner:
            node = 2 * node + 1 + (x[rows, statistic[node]] > limit[node])
        score += value[node - inner]
    return 1 / (1 + np.exp(-score))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, trees: int = 120,
          depth: int = 4, rate: float = 0.15) -> Trees:
    """Fit the trees on at most ``max_rows`` labelled documents.

    ``labels`` holds (doc_id, label) with label 0 or 1; when there are more
    labelled ids than the bound, those with the smallest hashes are used.
    """
    bound_batches(docs.sparkSession)
    chosen = (labels.where("doc_id is not null and label is not null").groupBy("doc_id")
              .agg(F.max("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = statistics(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"),
                 pa.FixedSizeListArray.from_arrays(pa.array(numbers.ravel()), STATISTICS).cast(pa.list_(pa.float64()))],
                ["doc_id", "label", "numbers"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .mapInArrow(measure, f"doc_id {kind}, label int, numbers array<double>")
              .dropDuplicates(["doc_id"]).orderBy("doc_id").toArrow())  # max_rows rows of a few numbers each
    x = sample["numbers"].combine_chunks().flatten().to_numpy().reshape(-1, STATISTICS)
    return grow(x, sample["label"].to_numpy().astype(float), trees, depth, rate)


def score(docs: DataFrame, trees: Trees) -> DataFrame:
    """(doc_id, score) for every row of ``docs``; the higher, the likelier good."""
    bound_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(predict(trees, statistics(batch.column(1))))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
