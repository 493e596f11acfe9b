"""Importance resampling: draw the documents that look most like a target text.

Features are single words and pairs of neighbouring words, hashed into buckets.
A bucket is worth the logarithm of how much more frequent it is in the target
than in the documents; a document's weight is the mean over its features.
Random noise with a Gumbel distribution is added to the weights, and the highest
sums are drawn: that samples without replacement, in proportion to the exponent
of the weights.  The noise comes from the document id, so reruns agree.

A bucket is the CRC-32 of a feature's bytes.  As a CRC is linear, every byte adds
its own part, which depends only on the byte and on its distance from the end.
These parts lie in a table; one pass looks them all up and joins those of each
feature by exclusive or.  The length of the feature adds a constant.  Features
longer than the table are folded block by block.

Null, empty and wordless texts have no features and weigh 0.  Repeated rows are
weighed one by one; null ids share one noise value and lose ties.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.llm.words import text_slices, word_spans
from paystar.operators.ordered import cumulative_by_group
from paystar.session import stored

BUCKETS = 10_000
# Share of the documents to draw, and the fewest words of a document that may be drawn.
DRAWN_PERCENT, LEAST_WORDS = 25, 20

_BLOCK = 64
_ONES = np.uint32(0xFFFFFFFF)


def _bytewise(values: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Apply a linear map, given by its results for each value of each of the four bytes."""
    return (tables[0][values & 255] ^ tables[1][values >> 8 & 255] ^ tables[2][values >> 16 & 255] ^ tables[3][values >> 24])


def _crc_tables() -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Parts of a byte by distance from the end, start values by length, and skips over 1, 2, 4, ... blocks."""
    last = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        last = np.where(last & 1, last >> 1 ^ np.uint32(0xEDB88320), last >> 1).astype(np.uint32)

    def next_zero(x: np.ndarray) -> np.ndarray:
        return x >> 8 ^ last[x & 255]

    parts, starts = [last], [np.array(_ONES)]
    skip = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for _ in range(_BLOCK):
        parts.append(next_zero(parts[-1]))
        starts.append(next_zero(starts[-1]))
        skip = next_zero(skip)
    skips = [skip]
    while len(skips) < 32:
        skips.append(_bytewise(skips[-1], skips[-1]))
    return np.array(parts[:_BLOCK]), np.array(starts[:_BLOCK]), skips


_PARTS, _STARTS, _SKIPS = _crc_tables()


def _folded(values: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Move each value as many blocks further from the end."""
    values = values.copy()
    for bit in range(int(blocks.max(initial=0)).bit_length()):
        far = np.flatnonzero(blocks >> bit & 1)
        values[far] = _bytewise(values[far], _SKIPS[bit])
    return values


def _joined(data: np.ndarray, first: np.ndarray, after: np.ndarray) -> np.ndarray:
    """The parts of each word's bytes joined; ``after`` bytes follow the word in its feature."""
    distance = np.repeat(first[1:] + after - 1, np.diff(first)) - np.arange(len(data))
    if distance.max(initial=0) < _BLOCK:
        return np.bitwise_xor.reduceat(_PARTS[distance, data], first[:-1])
    block, distance = distance // _BLOCK, distance % _BLOCK
    opens = np.ones(len(data), bool)
    opens[1:] = block[1:] != block[:-1]
    opens[first[:-1]] = True
    at = np.flatnonzero(opens)
    runs = _folded(np.bitwise_xor.reduceat(_PARTS[distance, data], at), block[at])
    return np.bitwise_xor.reduceat(runs, np.searchsorted(at, first[:-1]))


def feature_crcs(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of every word and of every word with the next one, joined by a space.

    Returns both, whether a next word exists in the text, and each text's offsets in the words.
    """
    capital = (raw >= ord("A")) & (raw <= ord("Z"))
    raw = raw + capital * np.uint8(32)
    starts, ends = word_spans(raw, at)
    size = ends - starts + 1
    offsets = np.searchsorted(starts, at)
    follows = np.ones(len(starts), bool)
    follows[offsets[1:][offsets[1:] > 0] - 1] = False
    if not len(starts):
        return np.zeros(0, np.uint32), np.zeros(0, np.uint32), follows, offsets
    first = np.concatenate(([0], np.cumsum(size)))
    data = raw[np.repeat(starts - first[:-1], size) + np.arange(first[-1])]

    def opening(length: np.ndarray) -> np.ndarray:
        return _folded(_STARTS[length % _BLOCK], length // _BLOCK) ^ _ONES

    alone = _joined(data, first, np.zeros(len(size), np.int64))
    after = np.append(size[1:], 0)
    space = _folded(_PARTS[after % _BLOCK, ord(" ")], after // _BLOCK)
    pair = _joined(data, first, after + 1) ^ space ^ np.append(alone[1:], np.uint32(0))
    return alone ^ opening(size), pair ^ opening(size + 1 + after), follows, offsets


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket; tasks add up their own first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, raw, at in text_slices(batch.column(0), lower=False):
                alone, pair, follows, _ = feature_crcs(raw, at)
                counts += np.bincount(np.concatenate((alone, pair[follows])) % buckets, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "features"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(run, "bucket long, features long").groupBy("bucket").sum("features").collect():
        counts[row[0]] = row[1]  # one row per bucket
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold logarithm of each bucket's frequency in the target over that in the source, rounded down."""
    s_all, t_all, n = int(source.sum()), int(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight of every row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, _, raw, at in text_slices(batch.column("text"), lower=False):
                alone, pair, follows, offsets = feature_crcs(raw, at)
                worth = gains[alone % len(gains)] + np.where(follows, gains[pair % len(gains)], 0)
                words = np.diff(offsets)
                features = np.maximum(2 * words - 1, 0)
                total = np.diff(np.concatenate(([0], np.cumsum(worth)))[offsets])
                rows.append(np.column_stack((words, features, total // np.maximum(features, 1))))
            numbers = np.concatenate(rows) if rows else np.zeros((0, 3), np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x) for x in numbers.T)],
                                             ["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def ranked(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS,
           seed: int = 7) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every row of ``docs``.

    ``target`` needs a column ``text``.  Ranks count from 1 by falling score, ties by
    doc_id; rows that are not drawn have none.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256),
                              1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    rows = stored(weights(docs, gains).withColumn("score", F.col("weight") + noise), "weights")
    able = rows.where(F.col("n_words") >= least_words)
    # Scores are whole numbers within some ten thousand, so their table stays small at any corpus size.
    scores = sorted(able.groupBy("score").count().collect(), reverse=True)
    places = percent * sum(r["count"] for r in scores) // 100
    limit, above = None, 0
    for row in scores:
        if above >= places:
            break
        limit, above = row["score"], above + row["count"]
    near = F.lit(False) if limit is None else (F.col("n_words") >= least_words) & (F.col("score") >= limit)
    order = F.struct((-F.col("score")).alias("falling"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "weight")
    placed = cumulative_by_group(rows.where(near).withColumns({"order": order, "one": F.lit(1)}), [], "order", ["one"])
    columns = ["doc_id", "n_features", "weight", "score"]
    return (placed.select(*columns, F.when(F.col("cum_one") <= places, F.col("cum_one")).alias("rank"))
            .unionByName(rows.where(~near).select(*columns, F.lit(None).cast("long").alias("rank"))))


def resampled(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT) -> DataFrame:
    """The drawn rows of ``docs``, with all their columns; ids must be unique."""
    drawn = ranked(docs, target, percent).where("rank is not null").select(F.col("doc_id").alias("drawn_id"))
    return docs.join(drawn, docs.doc_id == drawn.drawn_id, "left_semi")
