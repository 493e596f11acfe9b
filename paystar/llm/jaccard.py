"""Similarity join of documents on runs of five words, with Bayesian pruning.

Two texts are linked when the Jaccard similarity of their word shingles reaches
the threshold.  Only texts that agree on at least one band of MinHash values
are ever compared; with 20 bands of 4 a pair at 0.8 similarity is missed less
than once in 30,000.

1. Every text is sketched once.  Texts with the same shingles form a class,
   and from there on one member stands for all of them.
2. Classes that share a band meet there with their sketches alone, and each pair
   only in the first band that it shares.  Its MinHash values are compared a few at
   a time, and the pair is dropped once the chance that it reaches the threshold
   is below ``TOLERANCE``.
3. Classes with a pair left meet again with their texts, and just the pairs that
   are left are verified on the shingles themselves.

A band with many classes is cut into blocks, and each pair of blocks is compared
apart, so frequent bands spread over many tasks.  No pair is ever written: tasks
return a row per class, with its links and the smallest class that they lead to.

Null, empty and wordless texts are linked to nothing.  A text of fewer than
five words is one shingle.  Repeated rows count as copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.llm.words import minhashes, mix, shingle_hashes, text_slices, word_hashes
from paystar.operators.graph import connected_components
from paystar.operators.joins import bounded_broadcast
from paystar.session import stored

SHINGLE_WORDS = 5
BANDS, BAND_VALUES = 20, 4
# MinHash values looked at between two decisions, and the chance of a link at which a pair is dropped.
STEP, TOLERANCE = 16, 1e-6
# Texts and bytes of text in one side of a comparison.
BLOCK_ROWS, BLOCK_BYTES = 400, 8 << 20
# Pairs and bytes of text that a task looks at together, unless a single comparison has more.
CHUNK_PAIRS, CHUNK_BYTES = 400_000, 4 << 20

# One comparison: a band, and the two blocks of its classes that meet.
_MEETING = ["band", "low", "high"]


def _shingles(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for first, end, raw, at in text_slices(texts):
        yield first, end, *shingle_hashes(*word_hashes(raw, at), SHINGLE_WORDS)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A class key (sum of the shingle hashes) and the band keys of every text."""
    salts = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
    for batch in batches:
        n = len(batch)
        keys, wordless = np.zeros(n, np.uint64), np.ones(n, bool)
        bands, sketch = np.zeros((n, BANDS), np.uint64), np.zeros((n, BANDS * BAND_VALUES), np.uint32)
        for first, end, shingles, at in _shingles(batch.column("text")):
            full = np.flatnonzero(at[:-1] < at[1:])
            if not len(full):
                continue
            wordless[first + full] = False
            keys[first + full] = np.add.reduceat(mix(shingles), at[:-1][full])
            values = minhashes(shingles, at, BANDS * BAND_VALUES)
            sketch[first:end] = values
            values = values.reshape(-1, BANDS, BAND_VALUES).astype(np.uint64)
            own = np.broadcast_to(salts, (end - first, BANDS))
            for i in range(BAND_VALUES):
                own = mix(own ^ values[:, :, i])
            bands[first:end] = own
        counts = np.where(wordless, 0, BANDS)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), batch.column("n_bytes"),
             pa.array(keys.view(np.int64), mask=wordless),
             pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(np.arange(n + 1, dtype=np.int32) * sketch.itemsize * BANDS * BAND_VALUES),
                                                    pa.py_buffer(sketch)]),
             pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(counts))).astype(np.int32),
                                      pa.array(bands[~wordless].ravel().view(np.int64)))],
            ["doc_id", "text_key", "n_bytes", "class_key", "sketch", "bands"])


def fewest_matches(threshold: float, seen: int, tolerance: float = TOLERANCE) -> int:
    """The fewest equal MinHash values among ``seen`` that leave a link possible.

    Under a uniform prior the similarity has a beta posterior; its upper tail is
    the chance of at most that many hits in ``seen + 1`` draws at the threshold.
    """
    chance = 0.0
    for hits in range(seen + 1):
        chance += comb(seen + 1, hits) * threshold ** hits * (1 - threshold) ** (seen + 1 - hits)
        if chance >= tolerance:
            return hits
    return seen


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut batches that are sorted by meeting into tables of whole meetings, each within the CHUNK limits if it can be."""
    held: list[pa.RecordBatch] = []

    def cut(last: bool) -> Iterator[pa.Table]:
        table = pa.Table.from_batches(held)
        keys = np.column_stack([table[c].to_numpy() for c in _MEETING])
        starts = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1))))
        ends = np.append(starts[1:], len(keys))
        cost = (ends - starts) ** 2 / 2 / CHUNK_PAIRS
        if "text" in table.column_names:
            size = np.concatenate(([0], np.cumsum(table["n_bytes"].to_numpy())))
            cost = np.maximum(cost, (size[ends] - size[starts]) / CHUNK_BYTES)
        whole = len(starts) if last else len(starts) - 1
        chunk = np.cumsum(cost[:whole]).astype(np.int64)
        for c in np.unique(chunk):
            own = np.flatnonzero(chunk == c)
            yield table.slice(starts[own[0]], ends[own[-1]] - starts[own[0]])
        held[:] = [] if last else table.slice(starts[-1]).to_batches()

    for batch in batches:
        if len(batch):
            held.append(batch)
            yield from cut(last=False)
    if held:
        yield from cut(last=True)


def _pairs_left(table: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that meet here first and may still reach the threshold, by their sketches."""
    keys = np.column_stack([table[c].to_numpy() for c in _MEETING])
    starts = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1))))
    n, block, number = len(keys), table["block"].to_numpy(), table["band_number"].to_numpy()
    after = np.repeat(np.append(starts[1:], n), np.diff(np.append(starts, n))) - np.arange(n) - 1
    a = np.repeat(np.arange(n), after)
    b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(after) - after, after)
    meet = (keys[a, 1] == keys[a, 2]) | (block[a] != block[b])
    a, b = a[meet], b[meet]
    values = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint32).reshape(n, -1)
    hits = np.zeros(len(a), np.int64)
    for start in range(0, values.shape[1], STEP):
        same = values[a, start:start + STEP] == values[b, start:start + STEP]
        hits += same.sum(axis=1)
        bands = start // BAND_VALUES + np.arange(same.shape[1] // BAND_VALUES)
        met_before = (same.reshape(len(a), len(bands), BAND_VALUES).all(axis=2) & (bands < number[a][:, None])).any(axis=1)
        alive = ~met_before & (hits >= fewest_matches(threshold, min(start + STEP, values.shape[1])))
        a, b, hits = a[alive], b[alive], hits[alive]
    return a, b


def _candidates(threshold: float):
    """Keep the classes of each meeting that have a pair left."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _meetings(batches):
            yield from table.take(pa.array(np.unique(np.concatenate(_pairs_left(table, threshold))))).to_batches()
    return run


def _verified(texts: pa.Array, a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Which of the text pairs (a, b) reach the threshold; ``a`` is sorted."""
    parts = list(_shingles(texts))
    at = np.concatenate([[0], *(np.diff(x[3]) for x in parts)]).cumsum()
    column = np.unique(np.concatenate([x[2] for x in parts]), return_inverse=True)[1]
    rows = np.repeat(np.arange(len(at) - 1), np.diff(at))
    own = np.unique(rows * (column.max() + 1) + column)  # every shingle of a text once
    rows, column = np.divmod(own, column.max() + 1)
    at = np.searchsorted(rows, np.arange(len(at)))
    size, has = np.diff(at), np.zeros(column.max() + 1, bool)
    both, starts = np.zeros(len(a), np.int64), np.flatnonzero(np.concatenate(([True], a[1:] != a[:-1])))
    for s, e in zip(starts, np.append(starts[1:], len(a))):
        mine, others = column[at[a[s]]:at[a[s] + 1]], b[s:e]
        has[mine] = True
        first = np.concatenate(([0], np.cumsum(size[others])))
        shared = has[column[np.repeat(at[others] - first[:-1], size[others]) + np.arange(first[-1])]]
        both[s:e] = np.add.reduceat(shared, first[:-1], dtype=np.int64)
        has[mine] = False
    return both >= threshold * (size[a] + size[b] - both) - 1e-9


def _links(threshold: float):
    """Verify the pairs of each meeting; a row for each class with a link."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _meetings(batches):
            a, b = _pairs_left(table, threshold)
            if not len(a):
                continue
            linked = _verified(table["text"].combine_chunks(), a, b, threshold)
            a, b = a[linked], b[linked]
            keys, copies = table["class_key"].to_numpy(), table["copies"].to_numpy()
            count = (np.bincount(a, copies[b], len(keys)) + np.bincount(b, copies[a], len(keys))).astype(np.int64)
            root = np.arange(len(keys))
            while (root[a] != root[b]).any():
                low = np.minimum(root[a], root[b])
                np.minimum.at(root, a, low)
                np.minimum.at(root, b, low)
            own = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays([pa.array(keys[own]), pa.array(keys[root[own]]), pa.array(count[own])],
                                             ["class_key", "root", "links"])
    return run


def _meeting_order(rows: DataFrame) -> DataFrame:
    """Bring the rows of each meeting together; a task reads one meeting after the other."""
    return rows.repartition(*_MEETING).sortWithinPartitions(*_MEETING)


def similar_documents(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_key, group_id, links.

    ``group_id`` is the smallest doc_id among all documents joined by links,
    over any number of steps; ``links`` is the number of other documents whose
    similarity to this one reaches the threshold, copies included.
    """
    sketches = stored(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .withColumns({"text_key": F.xxhash64("text"), "n_bytes": F.octet_length("text")})
        .mapInArrow(_sketch, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long, n_bytes int, "
                             "class_key long, sketch binary, bands array<long>"), "sketches")
    rows = sketches.select("doc_id", "text_key", "class_key")
    # One member stands for its class; texts of a class have the same sketch.
    classes = stored(
        sketches.where("class_key is not null").groupBy("class_key")
        .agg(F.count("*").alias("copies"), F.min(F.struct("text_key", "doc_id", "n_bytes")).alias("member"),
             F.min("doc_id").alias("first_id")), "classes")
    bands = (sketches.where("class_key is not null").select("class_key", "n_bytes", F.posexplode("bands").alias("band_number", "band"))
             .groupBy("class_key", "band_number", "band").agg(F.max("n_bytes").alias("n_bytes")))
    blocks = stored(bands.groupBy("band").agg(F.count("*").alias("classes"), F.greatest(
        F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("n_bytes") / BLOCK_BYTES)).alias("blocks")).where("classes > 1"), "blocks")
    shared = bands.join(bounded_broadcast(blocks.drop("classes")), "band").withColumn("block", F.expr("pmod(xxhash64(class_key), blocks)"))
    sketch = sketches.select("class_key", "sketch").dropDuplicates(["class_key"])
    met = (shared.join(sketch, "class_key")
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
           .select("band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "band_number",
                   "block", "class_key", "sketch"))
    near = stored(_meeting_order(met).mapInArrow(_candidates(threshold), met.schema), "candidates")

    wanted = near.select("class_key").distinct().join(classes, "class_key").select("class_key", "copies", "member.*")
    texts = docs.select("doc_id", "text").withColumn("text_key", F.xxhash64(F.coalesce("text", F.lit(""))))
    wanted = bounded_broadcast(stored(wanted, "wanted"))
    # One text for each class, that of its member, even where the member's row repeats.
    texts = (texts.join(wanted, (texts.text_key == wanted.text_key) & texts.doc_id.eqNullSafe(wanted.doc_id))
             .select("class_key", "copies", "n_bytes", "text").dropDuplicates(["class_key"]))
    found = stored(_meeting_order(near.join(texts, "class_key"))
                   .mapInArrow(_links(threshold), "class_key long, root long, links long"), "links")
    groups = connected_components(found, "class_key", "root")
    links = found.groupBy("class_key").agg(F.sum("links").alias("links"))
    named = (classes.join(groups, "class_key", "left").join(links, "class_key", "left")
             .select("class_key", F.coalesce("component", "class_key").alias("component"), "first_id",
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    names = named.groupBy("component").agg(F.min("first_id").alias("group_id"))
    named = stored(named.join(names, "component").select("class_key", "group_id", "links"), "groups")
    return (rows.join(bounded_broadcast(named), "class_key", "left")
            .select("doc_id", "text_key", F.when(F.col("class_key").isNull(), F.col("doc_id"))
                    .otherwise(F.col("group_id")).alias("group_id"), F.coalesce("links", F.lit(0)).alias("links")))


def one_of_each(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest doc_id.

    Columns stay as they are.  Rows without words all stay.
    """
    found = similar_documents(docs, threshold)
    # Wordless rows have no links and are their own group, whatever their id.
    grouped = stored(found.where("links > 0"), "grouped")
    keepers = grouped.groupBy("group_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("keeper"))
    rows = (grouped.groupBy("group_id", "doc_id", "text_key").count().join(keepers, "group_id")
            .withColumn("kept", F.col("keeper.doc_id").eqNullSafe(F.col("doc_id"))
                        & (F.col("keeper.text_key") == F.col("text_key"))))
    leaving = bounded_broadcast(stored(rows.where("not kept or count > 1").select(
        F.col("doc_id").alias("row_id"), F.col("text_key").alias("row_text"), "kept"), "leaving"))
    same = docs.doc_id.eqNullSafe(leaving.row_id) & (F.xxhash64(F.coalesce(docs.text, F.lit(""))) == leaving.row_text)
    # A keeper that occurs as several equal rows stays once.
    repeated = leaving.where("kept")
    stay = docs.join(leaving, same, "left_anti")
    return stay if repeated.isEmpty() else stay.unionByName(
        docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))
