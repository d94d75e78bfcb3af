"""Sharding through fixed virtual slots.

Records are hashed into a fixed number of slots, far more than there are
shards, and a small versioned map says which shard holds which slot. To
rebalance, the bytes per slot are summed and the map is edited: overfull
shards give up slots, the emptiest take them, and all other slots stay where
they are. Map and sums have one row per slot, so the driver can edit them
whatever the size of the corpus. A later run edits the map that the last one
stored.
"""

from __future__ import annotations

import heapq
import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchlens.llm.corpus import read, staged
from merchlens.sources.tables import fresh_dir, publish, read_published, workspace

SLOTS = 8192
MAP = "version int, slot int, shard int"


def first_map(shards: int, slots: int = SLOTS) -> list[int]:
    """The map before any byte is counted: slots are dealt out in turn."""
    return [slot % shards for slot in range(slots)]


def rebalanced(shard_of: list[int], size: list[int], shards: int, tolerance: float = 0.005) -> list[int]:
    """The map after moving slots so that all `shards` hold about as much. A map
    that is even within `tolerance` stays as it is.

    Slots of shards that no longer exist all move. If moving the surplus
    alone leaves the fullest shard more than `tolerance` above its fair
    share, all slots are dealt anew, largest first.
    """
    fair = sum(size) / shards
    new, load, moving = list(shard_of), [0] * shards, []
    for slot, shard in enumerate(shard_of):
        if shard < shards:
            load[shard] += size[slot]
        else:
            moving.append(slot)
    if max(shard_of) < shards and max(load) <= fair * (1 + tolerance):
        return new
    for slot in sorted(range(len(size)), key=lambda s: (-size[s], s)):
        shard = shard_of[slot]
        if shard < shards and size[slot] and load[shard] - size[slot] >= fair:
            load[shard] -= size[slot]
            moving.append(slot)
    for slots in (moving, range(len(size))):
        if slots is not moving:
            load = [0] * shards
        heap = [(b, s) for s, b in enumerate(load)]
        heapq.heapify(heap)
        for slot in sorted(slots, key=lambda s: (-size[s], s)):
            filled, shard = heapq.heappop(heap)
            new[slot], load[shard] = shard, filled + size[slot]
            heapq.heappush(heap, (load[shard], shard))
        if max(load) <= fair * (1 + tolerance):
            break
    return new


def stored_map(spark: SparkSession, maps: str) -> tuple[int, list[int]]:
    """Version and shards of the newest map in the folder `maps`; 0 and no shards without one."""
    table = read_published(spark, maps, MAP)
    rows = table.orderBy("slot").collect() if table is not None else []  # a row per slot
    return (rows[0]["version"] if rows else 0), [r["shard"] for r in rows]


def save_map(spark: SparkSession, maps: str, version: int, shard_of: list[int]) -> None:
    """Store one version of the map as a table of its own; no version is ever changed."""
    publish(spark.createDataFrame([(version, s, x) for s, x in enumerate(shard_of)], MAP).coalesce(1), maps)


def in_slots(rows: DataFrame, often: DataFrame, slots: int) -> DataFrame:
    """`rows` with the virtual slot of their `record`. The copies of the rows in
    `often` are spread over the slots, and all others keep one slot for good."""
    spread = F.when(F.col("repeated").isNull(), F.col("record")).otherwise(F.xxhash64("record", F.floor(F.rand(7) * slots)))
    return (rows.join(F.broadcast(often), F.col("record") == F.col("repeated"), "left")
            .withColumn("virtual_slot", F.pmod(spread, F.lit(slots)).cast("int")).drop("repeated"))


def measure(docs: DataFrame, slots: int) -> tuple[DataFrame, DataFrame]:
    """(doc_id, size, text_crc32, record, virtual_slot) of each row, and the
    records that repeat so often that they would overfill a slot.

    A null text has no bytes; each record adds 8 for its length field. Records
    are told apart by id and text, so those without an id spread as well. At
    most `slots` records can hold more than an even share of all bytes, which
    bounds the second table.
    """
    data = F.coalesce("text", F.lit("")).cast("binary")
    rows = staged(docs.select("doc_id", (F.length(data) + 8).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
                              F.xxhash64("doc_id", "text").alias("record")), "records")
    share = (rows.agg(F.sum("size")).first()[0] or 0) / slots
    often = staged(rows.groupBy(F.col("record").alias("repeated")).agg(F.sum("size").alias("bytes"), F.count("*").alias("copies"))
                   .where((F.col("copies") > 1) & (F.col("bytes") > share)).select("repeated"), "repeated-records")
    return staged(in_slots(rows, often, slots), "slots"), often


def balanced_map(measured: DataFrame, shards: int, slots: int, maps: str | None) -> DataFrame:
    """The newest map in `maps`, edited for the measured records and stored as
    the next version. Without a stored map, the first one is stored and edited."""
    spark = measured.sparkSession
    maps = maps or fresh_dir(spark, "slot-map")
    version, old = stored_map(spark, maps)
    if not old:
        version, old = 1, first_map(shards, slots)
        save_map(spark, maps, version, old)
    if len(old) != slots:
        raise ValueError(f"the stored map has {len(old)} slots, not {slots}: the number of slots is fixed")
    size = [0] * slots
    for slot, total in measured.groupBy("virtual_slot").agg(F.sum("size")).collect():  # a row per slot
        size[slot] = total
    new = rebalanced(old, size, shards)
    if new != old:
        save_map(spark, maps, version + 1, new)
    return read_published(spark, maps, MAP)


def shard_by_slots(docs: DataFrame, shards: int, slots: int = SLOTS, maps: str | None = None) -> DataFrame:
    """The shard of each document of (doc_id, text), and its place there.

    Returns doc_id, size, text_crc32, law, shard, slot (the record's place in
    its shard, from 0 without gaps, by virtual slot and then id), grown_shard
    (null: what a further shard takes depends on the bytes per slot),
    virtual_slot and map_version, one row per row. Repeated rows share a slot
    unless they would overfill it. An empty table gives no row. Other columns
    are ignored. `maps` is the folder with the versions of the map.
    """
    measured, _ = measure(docs, slots)
    places = balanced_map(measured, shards, slots, maps)
    rows = measured.groupBy("virtual_slot").agg(F.count("*").alias("rows"))
    in_shard = Window.partitionBy("shard").orderBy("slot")
    starts = (places.join(rows, F.col("slot") == F.col("virtual_slot"))
              .select("version", "virtual_slot", "shard", (F.sum("rows").over(in_shard) - F.col("rows")).alias("start")))
    in_slot = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")) - 1
    return measured.select("*", in_slot.alias("place")).join(starts, "virtual_slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("start") + F.col("place")).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot", F.col("version").alias("map_version"))


def with_shards(docs: DataFrame, shards: int, slots: int = SLOTS, maps: str | None = None) -> DataFrame:
    """`docs` with the column `shard`, which replaces one of that name. The
    texts stay in place: only the map is joined to them."""
    measured, often = measure(docs, slots)
    places = balanced_map(measured, shards, slots, maps)
    rows = in_slots(docs.drop("shard").select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("record")), often, slots)
    return rows.join(places, F.col("virtual_slot") == F.col("slot")).select("doc.*", "shard")


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents in 24 shards of about equal bytes. Each corpus keeps its
    map in the workspace, so a later run moves only what has grown uneven."""
    maps = f"{workspace(spark)}/slot-maps/{zlib.crc32(base.encode()):08x}"
    return shard_by_slots(read(spark, base, "documents"), 24, maps=maps)
