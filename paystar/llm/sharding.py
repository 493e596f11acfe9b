"""Sharding through fixed virtual slots.

A record's text decides its slot, one of a few thousand that never change.  A
small table maps slots to shards so that all shards hold nearly the same number
of bytes.  The table is stored in versions: when the corpus has grown or the number
of shards changes, the latest version is edited and only as many slots move as needed.

Equal texts share a slot and so a shard.  A text that fills much of a shard gets a
slot of its own.  Only a text that alone outweighs a shard, all its copies taken
together, is dealt on by document id.

Null texts count as empty.  Repeated rows go to the same shard.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.operators.joins import bounded_broadcast
from paystar.session import path_exists, stored

SLOTS = 4096
# A text of more than this part of a shard has its own slot.
OWN_SLOT = 0.25
# Records numbered in one task.
PLACE_ROWS = 100_000

Key = tuple[int, int]  # slot and part


@dataclass(frozen=True)
class SlotMap:
    """Which shard holds each part of each slot, with its bytes; at most about twice SLOTS entries.

    ``own`` gives the slots of large texts by the hash of the text, ``parts`` the number
    of parts of the slots that have several.
    """

    version: int
    shards: int
    own: dict[int, int] = field(default_factory=dict)
    parts: dict[int, int] = field(default_factory=dict)
    shard: dict[Key, int] = field(default_factory=dict)
    n_bytes: dict[Key, int] = field(default_factory=dict)

    def loads(self) -> list[int]:
        out = [0] * self.shards
        for key, shard in self.shard.items():
            out[shard] += self.n_bytes[key]
        return out


def keyed(docs: DataFrame) -> DataFrame:
    """doc_id, size, text_crc32, text_key and slot of every record."""
    return docs.select("doc_id", *(c.alias(n) for n, c in _keys().items()))


def _keys() -> dict[str, Column]:
    text = F.coalesce("text", F.lit(""))
    return {"size": F.octet_length(text).cast("long") + 1, "text_crc32": F.crc32(text), "text_key": F.xxhash64(text),
            "slot": F.pmod(F.xxhash64(text), F.lit(SLOTS))}


def _found(table: dict[int, int], key: Column, default: Column) -> Column:
    """The value of ``key`` in a small table, or ``default``."""
    if not table:
        return default
    return F.coalesce(F.try_element_at(F.create_map(*(F.lit(x).cast("long") for pair in table.items() for x in pair)), key), default)


def _place_of(own: dict[int, int], parts: dict[int, int]) -> tuple[Column, Column]:
    """Slot and part of a record, large texts considered."""
    slot = _found(own, F.col("text_key"), F.col("slot"))
    return slot, F.pmod(F.xxhash64("doc_id"), _found(parts, slot, F.lit(1).cast("long")))


def slot_map(records: DataFrame, shards: int, old: SlotMap | None = None) -> SlotMap:
    """The map for the records of ``keyed``: an edit of ``old``, or a first version."""
    old = old or SlotMap(0, shards)
    sizes = {r["slot"]: r["n_bytes"] for r in records.groupBy("slot").agg(F.sum("size").alias("n_bytes")).collect()}
    total = sum(sizes.values())
    large = OWN_SLOT * total / shards
    own, parts = dict(old.own), dict(old.parts)
    full = [slot for slot, n in sizes.items() if n > large]
    if full:
        texts = (records.where(F.col("slot").isin(full)).groupBy("text_key").agg(F.sum("size").alias("n_bytes"))
                 .where(F.col("n_bytes") > large).orderBy("text_key").collect())  # at most shards / OWN_SLOT texts
        for text in texts:
            slot = own.setdefault(text["text_key"], SLOTS + len(own))
            if text["n_bytes"] * shards > total and slot not in parts:
                parts[slot] = -(-text["n_bytes"] * SLOTS // total)
    n_bytes = {(slot, 0): n for slot, n in sizes.items()}
    if own:
        slot, part = _place_of(own, parts)
        places = records.groupBy(slot.alias("slot"), part.alias("part")).agg(F.sum("size").alias("n_bytes")).collect()
        n_bytes = {(r["slot"], r["part"]): r["n_bytes"] for r in places}
    return rebalanced(replace(old, own=own, parts=parts, n_bytes=n_bytes), shards)


def rebalanced(old: SlotMap, shards: int) -> SlotMap:
    """The next version for ``shards`` shards.

    Slots leave only shards that hold more than their fair share, or that no longer
    exist, and only until the rest fits.  They and new slots go, largest first, to the
    shard that is lightest by then.
    """
    fair = sum(old.n_bytes.values()) / shards
    loads, placed, free = [0] * shards, {}, []
    for key in sorted(old.n_bytes, key=lambda k: (-old.n_bytes[k], k)):
        shard = old.shard.get(key, shards)
        if shard < shards and loads[shard] + old.n_bytes[key] <= fair:
            loads[shard] += old.n_bytes[key]
            placed[key] = shard
        else:
            free.append(key)
    heap = [(n, i) for i, n in enumerate(loads)]
    heapq.heapify(heap)
    for key in free:
        load, placed[key] = heap[0]
        heapq.heapreplace(heap, (load + old.n_bytes[key], placed[key]))
    return replace(old, version=old.version + 1, shards=shards, shard=placed)


_MAP = "text_key long, slot long, part long, parts long, shard int, n_bytes long, shards int"


def saved(spark: SparkSession, slots: SlotMap, folder: str | None = None) -> DataFrame:
    """The map as a table, written to the new folder ``version=N`` below ``folder``, or else to the work folder."""
    texts = {slot: text for text, slot in slots.own.items()}
    rows = [(texts.get(slot), slot, part, slots.parts.get(slot, 1), shard, slots.n_bytes[slot, part], slots.shards)
            for (slot, part), shard in sorted(slots.shard.items())]
    table = spark.createDataFrame(rows, _MAP).coalesce(1)
    if folder is None:
        return stored(table, "slot-map")
    path = f"{folder.rstrip('/')}/version={slots.version}"
    table.write.mode("errorifexists").parquet(path)
    return spark.read.schema(_MAP).parquet(path)


def latest(spark: SparkSession, folder: str) -> SlotMap | None:
    """The newest map that ``saved`` wrote below ``folder``."""
    if not path_exists(spark, folder):
        return None
    versions = spark.read.schema(f"{_MAP}, version int").parquet(folder)
    version = versions.agg(F.max("version")).first()[0]
    rows = versions.where(F.col("version") == version).collect()
    return SlotMap(version, rows[0]["shards"], {r["text_key"]: r["slot"] for r in rows if r["text_key"] is not None},
                   {r["slot"]: r["parts"] for r in rows if r["parts"] > 1},
                   {(r["slot"], r["part"]): r["shard"] for r in rows}, {(r["slot"], r["part"]): r["n_bytes"] for r in rows}) if rows else None


def _located(records: DataFrame, slots: SlotMap, table: DataFrame) -> DataFrame:
    """Add ``shard`` to records with doc_id, text_key and slot; the map has a fixed bound and is broadcast."""
    slot, part = _place_of(slots.own, slots.parts)
    place = table.select(F.col("slot").alias("map_slot"), F.col("part").alias("map_part"), "shard")
    return (records.withColumns({"slot": slot, "own_part": part})
            .join(F.broadcast(place), (F.col("slot") == F.col("map_slot")) & (F.col("own_part") == F.col("map_part")))
            .drop("own_part", "map_slot", "map_part"))


def sharded(docs: DataFrame, shards: int, folder: str | None = None) -> DataFrame:
    """``docs`` with a column ``shard``, which replaces one of that name.

    With ``folder``, the newest map there is edited and saved as the next version, so
    that most documents stay where earlier runs put them.
    """
    spark = docs.sparkSession
    slots = slot_map(keyed(docs), shards, latest(spark, folder) if folder else None)
    columns = [F.col(f"`{c}`") for c in docs.columns if c != "shard"]
    rows = docs.select(F.struct(*columns).alias("row"), "doc_id", *(_keys()[c].alias(c) for c in ("text_key", "slot")))
    return _located(rows, slots, saved(spark, slots, folder)).select("row.*", "shard")


def shard_places(docs: DataFrame, shards: int) -> DataFrame:
    """doc_id, size, text_crc32, slot, shard and place of every record.

    Places count from 0 without gaps in each shard.  They are dealt in ranges
    of a hash, so that no shard has to pass through one task.
    """
    records = stored(keyed(docs), "records")
    slots = slot_map(records, shards)
    located = _located(records, slots, saved(docs.sparkSession, slots))
    ranges = max(1, -(-records.count() // (shards * PLACE_ROWS)))
    located = located.withColumn("range", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(ranges)))
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (located.groupBy("shard", "range").count()
              .select("shard", "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    order = Window.partitionBy("shard", "range").orderBy("doc_id", "text_crc32", "size")
    return (located.withColumn("place", F.row_number().over(order) - 1).join(bounded_broadcast(starts), ["shard", "range"])
            .select("doc_id", "size", "text_crc32", "slot", "shard", (F.col("place") + F.col("start")).alias("place")))
