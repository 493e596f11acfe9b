"""Benchmark decontamination by greedy string tiling.

A test item counts as leaked into a document when tiles cover enough of its
words.  A tile is a run of at least five words that both texts share; the
longest run is marked first, and no word is used twice.  As tiles may lie in
any order, a passage whose sentences were moved around is still found.

1. Every run of five words of the benchmark is a seed.  Seeds are hashed into a
   table, and a bitmap of fixed size tells documents which of their own runs can
   be seeds at all.
2. Those few runs are joined to the seeds.  A document and an item that share too few
   seeds for the coverage asked for are dropped.
3. What is left is tiled, one document and item at a time.  Running Karp-Rabin hashes
   tell whether the two share an unmarked run of a given length; halving the range of
   lengths finds the longest.  That takes no more memory than the two texts, however
   often their words repeat.

Null, empty and wordless texts match nothing.  Items of fewer than five words
must appear in full.  Repeated rows are judged one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.llm.words import mix, run_hashes, shingle_hashes, text_slices, word_hashes
from paystar.operators.joins import bounded_broadcast
from paystar.session import stored

TILE_WORDS = 5
COVERAGE = 0.8
# Bits of a hash that the bitmap of seeds looks at: 8 MB, whatever the size of the benchmark.
BITMAP_BITS = 26


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(item, item_words, seed_words, seed, places) for every distinct seed of every item."""
    for batch in batches:
        for first, _, raw, at in text_slices(batch.column("text")):
            words, offsets = word_hashes(raw, at)
            size = np.diff(offsets)
            seeds, places = shingle_hashes(words, offsets, TILE_WORDS)
            row = np.repeat(np.arange(len(size)), np.diff(places))
            order = np.lexsort((seeds, row))
            row, seeds = row[order], seeds[order]
            new = np.flatnonzero(np.concatenate((np.ones(min(1, len(row)), bool), (row[1:] != row[:-1]) | (seeds[1:] != seeds[:-1]))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("item").take(pa.array(first + row[new])), pa.array(size[row[new]]),
                 pa.array(np.minimum(size[row[new]], TILE_WORDS)), pa.array(seeds[new].view(np.int64)),
                 pa.array(np.diff(np.append(new, len(row))))], ["item", "item_words", "seed_words", "seed", "places"])


def _bitmap(seeds: DataFrame) -> np.ndarray:
    """One bit for every value that the leading bits of a seed can have."""
    bit = F.shiftrightunsigned("seed", 64 - BITMAP_BITS)
    words = seeds.groupBy(F.shiftright(bit, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(seed, {64 - BITMAP_BITS}) & 63 as int))")).alias("bits")).toArrow()
    out = np.zeros(1 << (BITMAP_BITS - 6), np.uint64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return out


def _document_seeds(bitmap: np.ndarray, sizes: list[int]):
    """(doc_id, text_key, seed) for the distinct runs of each document that can be seeds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for first, _, raw, at in text_slices(batch.column("text")):
                words, offsets = word_hashes(raw, at)
                for size in sizes:
                    runs, places = shingle_hashes(words, offsets, size)
                    bit = runs >> np.uint64(64 - BITMAP_BITS)
                    hits = np.flatnonzero(bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1))
                    row = first + np.searchsorted(places, hits, "right") - 1
                    found.append(np.unique(np.rec.fromarrays((row, runs[hits].view(np.int64)))))
            rows = np.concatenate(found) if found else np.rec.fromarrays((np.zeros(0, int), np.zeros(0, int)))
            at = pa.array(rows["f0"])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(at), batch.column("text_key").take(at), pa.array(rows["f1"])],
                                             ["doc_id", "text_key", "seed"])
    return run


def tiles(document: np.ndarray, item: np.ndarray, words: int) -> list[tuple[int, int, int]]:
    """Greedy tiling of two texts, given as hashes of their words, with tiles of at least ``words`` words.

    Returns (place in the document, place in the item, length), longest first; ties
    go to the earliest place in the item, then in the document.
    """
    def shared(length: int) -> tuple[np.ndarray, np.ndarray]:
        a, b = (np.arange(max(0, len(text) - length + 1)) for text in (document, item))
        return run_hashes(document)(a, length), run_hashes(item)(b, length)

    # Only what some seed covers can be part of a tile; one other word stands for all between two such places.
    ours, theirs = shared(words)
    starts = np.flatnonzero(np.isin(ours, theirs))
    covered = np.zeros(len(document) + 1, np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + words, -1)
    covered = np.cumsum(covered)[:-1] > 0
    place = np.flatnonzero(covered | np.concatenate(([False], covered[:-1])))
    document, item = np.where(covered, document, mix(np.arange(len(document), dtype=np.uint64)))[place], item.copy()
    found, longest, marks = [], min(len(document), len(item)), 1 << 40
    while longest >= words:
        low, high = words - 1, longest  # a shared run of ``low`` words exists, or is too short to matter
        length = high
        while low < high:
            if np.isin(*reversed(shared(length))).any():
                low = length
            else:
                high = length - 1
            length = (low + high + 1) // 2
        if low < words:
            break
        ours, theirs = shared(low)
        at_item = int(np.isin(theirs, ours).argmax())
        at_doc = int((ours == theirs[at_item]).argmax())
        found.append((int(place[at_doc]), at_item, low))
        for text, at in ((document, at_doc), (item, at_item)):  # marked words equal nothing any more
            text[at:at + low] = mix(np.arange(marks, marks + low, dtype=np.uint64))
            marks += low
        longest = low
    return found


def _tiled(coverage: float):
    """Tile every row's document and item, and keep the items that are covered far enough."""
    def words(texts: pa.Array) -> list[np.ndarray]:
        out = []
        for _, _, raw, at in text_slices(texts):
            hashes, offsets = word_hashes(raw, at)
            out += np.split(hashes, offsets[1:-1])
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in range(len(batch)):  # a document's words at a time, as many rows may hold long texts
                (document,), (item,) = words(batch.column("text").slice(row, 1)), words(batch.column("item_text").slice(row, 1))
                own = tiles(document, item, min(TILE_WORDS, len(item)))
                covered = sum(n for _, _, n in own)
                if covered >= coverage * len(item) - 1e-9:
                    rows.append((row, len(item), covered, len(own)))
            found = np.array(rows, np.int64).reshape(-1, 4)
            at = pa.array(found[:, 0])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(at) for c in ("doc_id", "text_key", "item_id")),
                 *(pa.array(x.astype(np.int32)) for x in found.T[1:]), pa.array(found[:, 2] / found[:, 1])],
                ["doc_id", "text_key", "item_id", "item_words", "covered_words", "tiles", "coverage"])
    return run


def _leaks(docs: DataFrame, benchmark: DataFrame, coverage: float) -> DataFrame:
    """The rows of ``find_leaks``, with the hash of the document's text."""
    items = stored(benchmark.select(F.monotonically_increasing_id().alias("item"), "item_id", F.col("text").alias("item_text")), "items")
    seeds = stored(items.select("item", F.col("item_text").alias("text")).mapInArrow(
        _item_seeds, "item long, item_words long, seed_words long, seed long, places long"), "seeds")
    sizes = sorted(r[0] for r in seeds.select("seed_words").distinct().collect())
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    hits = texts.mapInArrow(_document_seeds(_bitmap(seeds), sizes), f"doc_id {kind}, text_key long, seed long")
    # A tile of n words has n - 4 seeds, so seeds times their words bound what tiles can cover.
    able = (hits.join(bounded_broadcast(seeds), "seed").groupBy("doc_id", "text_key", "item")
            .agg(F.sum(F.col("places") * F.col("seed_words")).alias("most"), F.first("item_words").alias("item_words"))
            .where(F.col("most") >= coverage * F.col("item_words") - 1e-9)
            .select(F.col("doc_id").alias("able_id"), F.col("text_key").alias("able_key"), "item"))
    able = stored(able, "able").join(bounded_broadcast(items), "item").drop("item")
    pairs = texts.join(bounded_broadcast(stored(able, "pairs")), F.col("doc_id").eqNullSafe(F.col("able_id")) & (F.col("text_key") == F.col("able_key")))
    item_kind = benchmark.schema["item_id"].dataType.simpleString()
    return pairs.select("doc_id", "text_key", "text", "item_id", "item_text").mapInArrow(
        _tiled(coverage), f"doc_id {kind}, text_key long, item_id {item_kind}, item_words int, covered_words int, tiles int, coverage double")


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """(doc_id, item_id, item_words, covered_words, tiles, coverage) of every leaked item."""
    return _leaks(docs, benchmark, coverage).drop("text_key")


def without_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The rows of ``docs`` that hold no item of the benchmark, with all their columns."""
    leaky = stored(_leaks(docs, benchmark, coverage).select(F.col("doc_id").alias("leaky_id"), F.col("text_key").alias("leaky_key")).distinct(), "leaky")
    return docs.join(bounded_broadcast(leaky), docs.doc_id.eqNullSafe(F.col("leaky_id"))
                     & (F.xxhash64(F.coalesce(docs.text, F.lit(""))) == F.col("leaky_key")), "left_anti")
