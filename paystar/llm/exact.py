"""Exact deduplication through an extendible-hash index on shared files.

Texts are equal when they agree after all ASCII white space is deleted.  Each
distinct text is one index entry: the SHA-256 digest of what is left, the row that
stays, and the number of rows.

The leading bits of the digest lead through a directory to a bucket.  Starting
from one bucket, those with too many entries are split in two by their next bit,
which doubles the directory whenever a bucket already uses all its bits.  A
bucket is owned by one task: texts whose keys collide are chained there and told
apart by all bytes of their digests.  Rows are combined before they travel to
the owner, so a text that makes up much of the corpus arrives as a few rows.

Null texts count as empty, and all empty texts are equal.  Of equal texts the
row with the most characters stays, then the one with the smallest doc_id (null
ids last); of rows that repeat even the id, one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystar.session import stored

BUCKET_ENTRIES = 200_000
# Rows of one text that can reach its owner at most.
SALTS = 32


def _better_first() -> Column:
    return F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")


def directory(entries: dict[int, int], capacity: int, most_bits: int) -> list[int]:
    """Bucket of each directory slot, given the entries under each key prefix of ``most_bits`` bits."""
    buckets, bits = {(0, 0): sum(entries.values())}, 0
    full = [(0, 0)] if buckets[0, 0] > capacity else []
    while full:
        depth, prefix = full.pop()
        if depth == most_bits:
            continue
        del buckets[depth, prefix]
        bits = max(bits, depth + 1)
        for half in (2 * prefix, 2 * prefix + 1):
            shift = most_bits - depth - 1
            size = sum(entries.get(k, 0) for k in range(half << shift, (half + 1) << shift))
            buckets[depth + 1, half] = size
            if size > capacity:
                full.append((depth + 1, half))
    slots = [0] * (1 << bits)
    for number, (depth, prefix) in enumerate(sorted(buckets, key=lambda b: b[1] << (most_bits - b[0]))):
        for slot in range(prefix << (bits - depth), (prefix + 1) << (bits - depth)):
            slots[slot] = number
    return slots


def digests(docs: DataFrame) -> DataFrame:
    """doc_id, n_chars, digest and a number of its own for every row, written to the work folder."""
    text = F.coalesce("text", F.lit(""))
    squeezed = F.translate(text, " \t\n\x0b\x0c\r", "")
    return stored(docs.select("doc_id", F.char_length(text).alias("n_chars"), F.unhex(F.sha2(squeezed, 256)).alias("digest"),
                              F.monotonically_increasing_id().alias("row")), "digests")


def build_index(rows: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """The index over the rows of ``digests``: bucket, digest, best and group_size of every text.

    The index is written to the shared work folder, each bucket by the task that owns it.
    """
    combined = stored(rows.groupBy("digest", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt"))
                      .agg(F.min(_better_first()).alias("best"), F.count("*").alias("group_size")).drop("salt"), "combined")
    # Key bits to count entries by: enough to split every bucket below its capacity, and some for uneven ones.
    bits = (combined.count() // capacity).bit_length() + 3
    prefix = F.shiftright(F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long"), 32 - bits).cast("int")
    counts = combined.groupBy(prefix.alias("prefix")).count().collect()  # some rows for each bucket
    slots = directory({r["prefix"]: r["count"] for r in counts}, capacity, bits)
    slot = F.shiftright(prefix, bits - (len(slots) - 1).bit_length())
    # Owners hold whole buckets, so the grouping below needs no further shuffle.
    owned = combined.withColumn("bucket", F.element_at(F.lit(slots), slot + 1)).repartition(max(slots) + 1, "bucket")
    return stored(owned.groupBy("bucket", "digest").agg(F.min("best").alias("best"), F.sum("group_size").alias("group_size")), "index")


def equal_texts(docs: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """doc_id, keep_id, group_size, kept and digest of every row of ``docs``."""
    rows = digests(docs)
    # Nothing after this join needs a text's rows in one place, so Spark may split those of a frequent text.
    found = rows.join(build_index(rows, capacity).drop("bucket"), "digest")
    return found.select("doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
                        (F.col("best.row") == F.col("row")).alias("kept"), "digest")
