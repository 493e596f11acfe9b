"""Removal of passages that repeat anywhere in a corpus, byte for byte.

A byte goes when it lies in a string of ``length`` bytes that also starts at
another place, in the same text or in another one.  Matches may overlap, never
cross texts, and are judged on the input, not on what is left of it.

1. Every text is cut into units.  All strings of ``length`` bytes that have the
   same smallest hashed byte run (their anchor) form a unit, so equal strings lie
   in units with equal anchors, whatever surrounds them.
2. Anchors that occur once are done: nothing near them repeats.  Units that
   repeat as a whole are done too: all of their strings repeat.
3. What is left are units that share an anchor and differ somewhere, as at the
   ends of a shared passage.  Their bytes are dealt to buckets by anchor.  In a
   bucket, shards are sorted into Burrows-Wheeler transforms of their own, which
   are then merged: starting from an arbitrary interleave, each round sorts it by
   two more leading bytes in a single stable pass over the transforms.  The round
   in which a boundary appears gives the length of the common prefix there; intervals
   that still hold several suffixes after ``length`` bytes are the repeated strings.

An anchor with more text than a bucket holds has its strings counted one by one,
which spreads it over all tasks.

Null texts count as empty; texts shorter than ``length`` stay whole.  Equal texts,
repeated rows included, are copies of each other and go entirely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.llm.words import bound_batches, byte_run_hashes, mix, text_slices
from paystar.operators.joins import bounded_broadcast, fits_broadcast
from paystar.session import stored

LENGTH = 200
ANCHOR_BYTES = 32
# Bytes of text compared in one task, and sorted at once there.
BUCKET_BYTES, SHARD_BYTES = 2 << 20, 1 << 18

_UNIT = "struct<anchor: long, digest: long, first: int, strings: short>"


def _units(raw: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(row, anchor hash, hash of all bytes, first string, number of strings) of every unit of a slice."""
    none = tuple(np.zeros(0, kind) for kind in (np.int64, np.uint64, np.uint64, np.int64, np.int64))
    sizes = np.maximum(np.diff(at) - length + 1, 0)
    if not sizes.any():
        return none
    run_hash = byte_run_hashes(raw)
    run = min(ANCHOR_BYTES, length)
    hashes = mix(run_hash(np.arange(len(raw) - run + 1), run))
    # The upper half orders the runs; the lower half says where a run starts and lets the first of equals win.
    least = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    width, wanted = 1, length - run + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    rows = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.arange(len(rows)) + (at[:-1] - np.cumsum(sizes) + sizes)[rows]
    anchors = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(anchors, prepend=-1))
    count = np.diff(np.append(cuts, len(starts)))
    first, own = starts[cuts], rows[cuts]
    digest = mix(run_hash(first, count + length - 1) + count.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return own, hashes[anchors[cuts]], digest, first - at[own], count


def _profile(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(first + rows, *rest) for first, _, raw, at in text_slices(batch.column("text"), lower=False)
                     for rows, *rest in [_units(raw, at, length)]]
            rows, anchor, digest, first, count = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, int)] * 5
            units = pa.StructArray.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(digest.view(np.int64)), pa.array(first.astype(np.int32)),
                 pa.array(count.astype(np.int16))], ["anchor", "digest", "first", "strings"])
            cuts = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), batch.column("n_bytes"),
                 pa.ListArray.from_arrays(pa.array(cuts), units)], ["doc_id", "text_key", "n_bytes", "units"])
    return run


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` in order; ties at seven symbols are settled by doubling."""
    n, depth = len(text), 7
    padded, key = np.concatenate((text.astype(np.int64), np.zeros(depth, np.int64))), np.zeros(n, np.int64)
    for i in range(depth):
        key = key * 257 + padded[i:i + n]
    order = np.argsort(key)
    key, tied = key[order], np.arange(n)
    rank = np.zeros(n, np.int64)
    while len(tied):
        new = np.concatenate(([True], key[1:] != key[:-1]))
        own = order[tied]
        rank[own] = np.maximum.accumulate(np.where(new, tied, 0))
        tied = tied[~(new & np.append(new[1:], True))]
        own = order[tied]
        after = own + depth
        key = rank[own] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        again = np.argsort(key)
        order[tied], key, depth = own[again], key[again], depth * 2
    return order


def transform(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The Burrows-Wheeler transform of a shard, and where the suffix of each of its rows starts."""
    order = _suffix_order(text)
    return text[order - 1], order


def repeated_strings(shards: list[tuple[np.ndarray, np.ndarray]], ends: np.ndarray, length: int) -> np.ndarray:
    """Merge transforms; returns the starts of the strings of ``length`` symbols that occur more than once.

    ``ends`` marks the places, counted over all shards, right behind the strings to
    compare.  Each round moves from there to the suffixes that are longer by two
    symbols, one if ``length`` is odd at first.  Those alone in their interval have
    no equal, nor has anything in front of them, so they leave the interleave.
    """
    starts = np.cumsum([0, *(len(x) for x, _ in shards)])
    symbols = np.concatenate([x for x, _ in shards])
    place = np.concatenate([order + s for (_, order), s in zip(shards, starts)])
    longer = np.empty(len(symbols), np.int32)  # row of the suffix with one more symbol in front
    for (own, _), s in zip(shards, starts):
        longer[s + np.argsort(own, kind="stable")] = np.arange(s, s + len(own), dtype=np.int32)
    rows = np.flatnonzero(ends[place]).astype(np.int32)
    interval = np.zeros(len(rows), np.int32)
    pairs = symbols[longer].astype(np.uint16) << 8 | symbols
    for symbols, longer in [(symbols, longer)] * (length % 2) + [(pairs, longer[longer])] * (length // 2):
        leading = symbols[rows]
        order = np.argsort(leading, kind="stable")
        leading, interval = leading[order], interval[order]
        new = np.ones(len(order) + 1, bool)
        new[1:-1] = (leading[1:] != leading[:-1]) | (interval[1:] != interval[:-1])
        shared = ~(new[:-1] & new[1:])
        rows, interval = longer[rows[order[shared]]], np.cumsum(new[:-1][shared], dtype=np.int32)
    return np.sort(place[rows])


def _compare(length: int):
    """Find the repeated strings among the texts of one bucket; a row for each run of them."""
    def run(table: pa.Table) -> pa.Table:
        pieces = table["piece"].combine_chunks()
        sizes = _lengths(pieces)
        at = np.concatenate(([0], np.cumsum(sizes + 1)))
        text = np.zeros(at[-1], np.uint8)  # UTF-8 has no byte 255, so 0 is free to end a text
        inside = np.ones(at[-1], bool)
        inside[at[1:] - 1] = False
        _, offsets, data = pieces.buffers()
        begin = np.frombuffer(offsets, np.int32)[pieces.offset]
        text[inside] = np.frombuffer(data, np.uint8)[begin:begin + sizes.sum()] + 1
        cuts = np.unique(np.append(at[np.searchsorted(at, np.arange(0, at[-1], SHARD_BYTES))], at[-1]))
        ends = np.arange(at[-1]) - np.repeat(at[:-1], sizes + 1) >= length
        found = repeated_strings([transform(text[a:b]) for a, b in zip(cuts[:-1], cuts[1:])], ends, length)
        row = np.searchsorted(at, found, "right") - 1
        known = table["repeated"].to_numpy()
        found, row = found[~known[row]], row[~known[row]]
        new = np.ones(len(found) + 1, bool)
        new[1:-1] = (np.diff(found) != 1) | (np.diff(row) != 0)
        heads, tails = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
        row = row[heads]
        shift = table["first"].to_numpy()[row] - at[row]
        return pa.table({"text_key": table["text_key"].to_numpy()[row], "n_bytes": table["n_bytes"].to_numpy()[row],
                         "start": (found[heads] + shift).astype(np.int32),
                         "end": (found[tails] + shift + length).astype(np.int32)})
    return run


def _lengths(pieces: pa.Array) -> np.ndarray:
    width = np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset:pieces.offset + len(pieces) + 1]
    return np.diff(width).astype(np.int64)


def _keyed(docs: DataFrame) -> DataFrame:
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .withColumns({"text_key": F.xxhash64("text"), "n_bytes": F.octet_length("text")}))


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(text_key, n_bytes, start, end) of repeated passages; those of one text may overlap.

    ``text_key`` is the xxhash64 of the text.
    """
    bound_batches(docs.sparkSession)
    same = ["text_key", "n_bytes"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    profile = stored(_keyed(docs).where(F.col("n_bytes") >= length).mapInArrow(
        _profile(length), f"doc_id {kind}, text_key long, n_bytes int, units array<{_UNIT}>"), "units")
    copied = stored(profile.groupBy(same).agg(F.count("*").alias("copies"), F.min("doc_id").alias("keeper"))
                    .where("copies > 1"), "copied")
    # One row stands for all copies of a text.
    texts = (profile.join(bounded_broadcast(copied), same, "left")
             .where(F.col("copies").isNull() | F.col("doc_id").eqNullSafe(F.col("keeper")))
             .select(*same, "doc_id", F.col("copies").isNotNull().alias("copied"), F.inline("units")))
    # Stored, so that the join below has plain shuffles on both sides and large anchors can be split.
    anchors = stored(texts.groupBy("anchor").agg(F.min("digest").alias("low"), F.max("digest").alias("high"),
                                           (F.count("*") + F.max(F.col("copied").cast("int"))).alias("n"))
                     .where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("mixed")), "anchors")
    shared = stored(texts.join(bounded_broadcast(anchors), "anchor"), "shared")
    whole = shared.where("not mixed and not copied")

    each = ["anchor", "digest"]
    place = F.struct(*same, "doc_id", "first", "strings", "copied")
    units = stored(shared.where("mixed").groupBy(each).agg(F.min(place).alias("place"), (
        (F.count("*") > 1) | F.max("copied")).alias("repeated")), "mixed")
    again = shared.where("mixed and not copied").join(units.where("repeated").select(each), each, "left_semi")
    loads = units.groupBy("anchor").agg(F.sum(F.col("place.strings") + length).alias("load"))
    crowded = stored(loads.where(F.col("load") > BUCKET_BYTES).select("anchor", F.lit(True).alias("crowded")), "crowded")
    total = units.agg(F.sum(F.col("place.strings") + length)).first()[0] or 0

    wanted = (units.select(*each, "repeated", "place.*").join(bounded_broadcast(crowded), "anchor", "left")
              .groupBy(*same, F.col("doc_id").alias("owner"))
              .agg(F.collect_list(F.struct("anchor", "first", "strings", "repeated", "crowded")).alias("units")))
    bytes_of = F.transform("units", lambda u: F.struct(
        u["anchor"].alias("anchor"), u["first"].alias("first"), u["repeated"].alias("repeated"), u["crowded"].alias("crowded"),
        F.substring(F.col("text").cast("binary"), u["first"] + 1, u["strings"] + (length - 1)).alias("piece")))
    pieces = stored(_matched(_keyed(docs), stored(wanted, "wanted")).where(F.col("doc_id").eqNullSafe(F.col("owner")))
                    .select(*same, F.inline(bytes_of)), "pieces")
    bucket = F.pmod("anchor", F.lit(max(1, -(-2 * total // BUCKET_BYTES))))
    merged = (pieces.where("crowded is null").groupBy(bucket.alias("bucket"))
              .applyInArrow(_compare(length), "text_key long, n_bytes int, start int, end int"))
    single = F.explode(F.sequence(F.lit(0), F.octet_length("piece") - length))
    strings = (pieces.where("crowded").select(*same, "first", "repeated", "piece", single.alias("skip"))
               .withColumn("string", F.substring("piece", F.col("skip") + 1, F.lit(length)))
               .select(*same, "repeated", (F.col("first") + F.col("skip")).alias("start"), F.xxhash64("string").alias("a"),
                       F.xxhash64(F.lit(1), "string").alias("b")))
    counted = (strings.where("not repeated").join(strings.groupBy("a", "b").count().where("count > 1"), ["a", "b"])
               .select(*same, "start", (F.col("start") + length).alias("end")))
    return (copied.select(*same, F.lit(0).alias("start"), F.col("n_bytes").alias("end"))
            .union(merged).union(counted)
            .union(whole.select(again.columns).union(again).select(
                *same, "first", (F.col("first") + F.col("strings") + (length - 1)).cast("int"))))


def _matched(docs: DataFrame, texts: DataFrame, how: str = "inner") -> DataFrame:
    """``docs`` with the columns that ``texts`` has for their text."""
    same = ["text_key", "n_bytes"]
    if how == "inner" and fits_broadcast(texts.select(same)):  # then only texts that match are shuffled
        docs = docs.join(F.broadcast(texts.select(same)), same, "left_semi")
    return docs.join(texts, same, how)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join overlapping spans and take them out of the text."""
    for batch in batches:
        kept, spans = [], []
        for text, found in zip(batch.column("text"), batch.column("found")):
            data, own, merged, at, parts = text.as_buffer(), found.values, [], 0, []
            if own is not None and len(own):
                start, end = (own.field(i).to_numpy() for i in range(2))
                order = np.argsort(start)
                start, end = start[order], np.maximum.accumulate(end[order])
                new = np.append(True, start[1:] > end[:-1])
                merged = list(zip(start[new].tolist(), end[np.append(new[1:], True)].tolist()))
            view = memoryview(data) if data is not None else memoryview(b"")
            for a, b in merged:
                parts.append(view[at:a])
                at = b
            kept.append(b"".join([*parts, view[at:]]))
            spans.append([{"start": a, "end": b} for a, b in merged])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_bytes"),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "spans", "kept"])


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, spans, kept) of every row of ``docs``.

    ``spans`` are the removed runs of bytes and ``kept`` the bytes that are left, which
    may begin or end inside a character.
    """
    spans = repeated_spans(docs, length).groupBy("text_key", "n_bytes").agg(F.collect_list(F.struct("start", "end")).alias("found"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (_matched(_keyed(docs), spans, "left").select("doc_id", "n_bytes", "text", "found")
            .mapInArrow(_cut, f"doc_id {kind}, n_bytes int, spans array<struct<start: int, end: int>>, kept binary"))
