"""Product codes: compress vectors to one byte for each part.

Vectors are turned into whole numbers and cut into equal parts.  Every position
has a codebook, and a part is stored as the number of its nearest entry.  The
codebooks are learned over all vectors: assign each part, then move each entry to
the mean of its parts.  Whole numbers make every sum and every tie exact, so the
result does not depend on how the rows are spread over tasks.

Nearest entries are found with a geometric near-neighbour access tree over each
codebook.  A node keeps a few entries as split points, gives the others to their
nearest one, and stores how near and how far each of these groups lies from every
split point.  A query whose own distance to a split point leaves that range by more
than its best distance so far skips the whole group.  These distances are rounded
so that a group is skipped only when it is certainly farther; what remains is
compared in whole numbers, and the lower entry wins ties.

Vectors that are null or empty, or that hold a null, infinite or undefined
component, are left out, as are those whose length differs from that of the
smallest id.  Components of ``LARGEST`` or more cannot be squared exactly and stop
the job.  Repeated rows count each time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.operators.joins import bounded_broadcast
from paystar.session import stored

PARTS, ENTRIES, ROUNDS = 4, 256, 4
SCALE = 1024
LARGEST = 2 ** 16
# Split points of a node; groups of up to twice as many entries are not divided further.
SPLITS = 12


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of every row of ``a`` to every row of ``b``, in whole numbers."""
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)


class EntryTree:
    """Exact nearest-entry search over some entries of a codebook."""

    def __init__(self, entries: np.ndarray, numbers: np.ndarray | None = None) -> None:
        numbers = np.arange(len(entries)) if numbers is None else numbers
        apart = _squared(entries, entries)
        chosen = [0] if len(entries) > 2 * SPLITS else list(range(len(entries)))
        while len(chosen) < min(SPLITS, len(entries)):  # the entry farthest from all chosen ones is next
            far = apart[:, chosen].min(axis=1)
            far[chosen] = -1
            chosen.append(int(far.argmax()))
        chosen = np.sort(np.array(chosen, np.int64))
        self.points, self.numbers = entries[chosen], numbers[chosen]
        rest = np.setdiff1d(np.arange(len(entries)), chosen)
        owner = apart[np.ix_(rest, chosen)].argmin(axis=1) if len(rest) else rest
        distance = np.sqrt(apart[chosen].astype(float))
        self.groups = []
        for j in range(len(chosen)):
            own = rest[owner == j]
            if len(own):
                self.groups.append((j, distance[:, own].min(axis=1), distance[:, own].max(axis=1),
                                    EntryTree(entries[own], numbers[own])))

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest entry of every query."""
        best = np.full(len(queries), np.iinfo(np.int64).max)
        entry = np.full(len(queries), -1)
        self._search(queries, np.arange(len(queries)), best, entry)
        return entry, best

    def _search(self, queries: np.ndarray, rows: np.ndarray, best: np.ndarray, entry: np.ndarray) -> None:
        if not len(rows):
            return
        squares = _squared(queries[rows], self.points)
        at = squares.argmin(axis=1)
        found, number = squares[np.arange(len(rows)), at], self.numbers[at]
        better = (found < best[rows]) | (found == best[rows]) & (number < entry[rows])
        best[rows[better]], entry[rows[better]] = found[better], number[better]
        if not self.groups:
            return
        distance = np.sqrt(squares.astype(float))
        slack = 1e-9 * (1 + distance.max(axis=1))
        for own in (True, False):  # the group of the nearest split point comes first: it tightens the bound for the others
            for j, low, high, group in self.groups:
                asked = np.flatnonzero((at == j) == own)
                gap = np.maximum(distance[asked] - high, low - distance[asked]).max(axis=1)
                near = gap - slack[asked] <= np.sqrt(best[rows[asked]].astype(float))
                group._search(queries, rows[asked[near]], best, entry)


@dataclass(frozen=True)
class Codebooks:
    """The entries of every position: an array of positions x entries x components."""

    entries: np.ndarray

    def trees(self) -> list[EntryTree]:
        return [EntryTree(part) for part in self.entries]

    def digest(self) -> str:
        """SHA-256 of all components in order, as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The vectors that some rows of codes stand for."""
        parts = [book[codes[:, p]] for p, book in enumerate(self.entries)]
        return np.concatenate(parts, axis=1) / SCALE


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label and cells of every usable row of (vec_id, embedding, label), written to the work folder."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            size = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            numbers = pc.list_flatten(lists).to_numpy(zero_copy_only=False).astype(float)
            row = np.repeat(np.arange(len(size)), size)
            usable = (size > 0) & (np.bincount(row[~np.isfinite(numbers)], minlength=len(size)) == 0)
            cells = numbers[usable[row]]
            if (np.abs(cells) >= LARGEST).any():
                raise ValueError(f"components must stay below {LARGEST}")
            offsets = np.concatenate(([0], np.cumsum(size[usable]))).astype(np.int32)
            kept = batch.filter(pa.array(usable))
            yield pa.RecordBatch.from_arrays(
                [kept.column("vec_id"), kept.column("label"),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.floor(SCALE * cells).astype(np.int32)))],
                ["vec_id", "label", "cells"])

    kinds = {c: vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    rows = stored(vectors.select("vec_id", "embedding", "label").mapInArrow(
        run, f"vec_id {kinds['vec_id']}, label {kinds['label']}, cells array<int>"), "vectors")
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "cells").select(F.size("cells")).first()
    return rows.where(F.size("cells") == (first[0] if first else 0))


def _assigned(batch: pa.RecordBatch, trees: list[EntryTree]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The parts of a batch of vectors (position, row, component), their entries and their squared distances."""
    cells = pc.list_flatten(batch.column("cells")).to_numpy(zero_copy_only=False).astype(np.int64)
    parts = cells.reshape(len(batch), len(trees), -1).transpose(1, 0, 2)
    found = [tree.nearest(part) for tree, part in zip(trees, parts)]
    return parts, np.array([f[0] for f in found]), np.array([f[1] for f in found])


def _improved(rows: DataFrame, books: Codebooks) -> Codebooks:
    """Move every entry to the mean of the parts nearest to it, rounded down; unused entries stay."""
    positions, entries, width = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = books.trees()
        sums = np.zeros((positions * entries, width + 1), np.int64)  # the last column counts
        for batch in batches:
            if len(batch):
                parts, entry, _ = _assigned(batch, trees)
                at = (entry + entries * np.arange(positions)[:, None]).ravel()
                np.add.at(sums, at, np.concatenate((parts.reshape(len(at), width), np.ones((len(at), 1), np.int64)), axis=1))
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.ravel()[used])], ["cell", "total"])

    sums = np.zeros(positions * entries * (width + 1), np.int64)
    for row in rows.select("cells").mapInArrow(run, "cell long, total long").groupBy("cell").sum("total").collect():
        sums[row[0]] = row[1]  # as many rows as the codebooks have components
    sums = sums.reshape(positions, entries, width + 1)
    count = sums[:, :, -1:]
    return Codebooks(np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), books.entries))


def train(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Learn codebooks over all ``whole_vectors``, starting from those with the smallest ids."""
    start = rows.orderBy(F.col("vec_id").asc_nulls_last(), "cells").limit(entries).select("cells").collect()
    cells = np.array([r["cells"] for r in start], np.int64).reshape(len(start), -1 if start else parts)
    if cells.shape[1] % parts:
        raise ValueError(f"vectors of {cells.shape[1]} components have no {parts} equal parts")
    books = Codebooks(cells.reshape(len(start), parts, cells.shape[1] // parts).transpose(1, 0, 2))
    for _ in range(rounds if start else 0):
        books = _improved(rows, books)
    return books


def encoded(rows: DataFrame, books: Codebooks) -> DataFrame:
    """vec_id, label, code and error of all ``whole_vectors``: a byte for each part, and the sum of squared distances."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = books.trees()
        for batch in batches:
            if len(batch):
                _, entry, squares = _assigned(batch, trees)
                codes = np.ascontiguousarray(entry.T.astype(np.uint8))
                ends = pa.py_buffer((np.arange(len(batch) + 1) * len(trees)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("label"),
                     pa.Array.from_buffers(pa.binary(), len(batch), [None, ends, pa.py_buffer(codes)]),
                     pa.array(squares.sum(axis=0))], ["vec_id", "label", "code", "error"])

    kinds = {c: rows.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    return rows.mapInArrow(run, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code binary, error long")


def with_label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with the errors summed over all rows of the same label; null labels belong together."""
    codes = stored(codes, "codes")
    sums = stored(codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return codes.join(bounded_broadcast(sums), F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label")
