"""Sharding by fixed virtual slots.

Every record hashes into one of a few thousand virtual slots, for good. A small
versioned table says which shard holds which slot. Balancing the shards, or
adding one, edits that table and moves whole slots; records never hash anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.llm.common import save

SLOTS = 4096


def slotted(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Per document: doc_id, size (UTF-8 bytes plus one), text_crc32 and virtual_slot.

    A null text has no bytes. Documents without an id are spread by their text,
    so that they don't share one slot. Repeated rows share their slot.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64("text"))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(key, F.lit(slots)).cast("int").alias("virtual_slot"),
    )


def slot_loads(records: DataFrame, slots: int = SLOTS) -> tuple[list[int], list[int]]:
    """Bytes and records of each virtual slot: two lists with one number per slot, whatever the corpus size."""
    size, count = [0] * slots, [0] * slots
    for r in records.groupBy("virtual_slot").agg(F.sum("size").alias("b"), F.count("*").alias("n")).collect():
        size[r.virtual_slot], count[r.virtual_slot] = r.b, r.n
    return size, count


def first_map(shards: int, slots: int = SLOTS) -> list[int]:
    """The map of version 0: slots dealt out in turn. Item i is the shard of slot i."""
    return [slot % shards for slot in range(slots)]


def rebalance(shard_of: list[int], size: list[int], shards: int, tolerance: float = 1e-4) -> list[int]:
    """An edited copy of the map under which the shards hold nearly equal bytes.

    Again and again the fullest shard gives the emptiest one the slot that best
    halves their difference, or swaps two slots where no single one helps. It
    ends when the two differ by less than ``tolerance`` of a shard's mean, or
    when neither step helps. A higher ``shards`` adds empty shards to be filled.
    """
    held: list[set[int]] = [set() for _ in range(shards)]
    for slot, shard in enumerate(shard_of):
        held[shard].add(slot)
    load = [sum(size[s] for s in group) for group in held]
    while True:
        full, empty = load.index(max(load)), load.index(min(load))
        gap = load[full] - load[empty]
        if gap <= tolerance * sum(load) / shards:
            break
        move = min((s for s in held[full] if 0 < size[s] < gap), key=lambda s: (abs(gap - 2 * size[s]), s), default=None)
        swap = _swap(held[full], held[empty], size, gap)
        if move is None and swap is None:
            break
        out, back = swap or (move, None)
        if move is not None and swap and abs(gap - 2 * size[move]) <= abs(gap - 2 * (size[out] - size[back])):
            out, back = move, None
        for slot, here, there in ((out, full, empty), (back, empty, full)):
            if slot is not None:
                held[here].remove(slot)
                held[there].add(slot)
                load[here] -= size[slot]
                load[there] += size[slot]
    edited = list(shard_of)
    for shard, group in enumerate(held):
        for slot in group:
            edited[slot] = shard
    return edited


def _swap(full: set[int], empty: set[int], size: list[int], gap: int) -> tuple[int, int] | None:
    """The pair of slots whose exchange best halves the gap: one walk along both sorted groups."""
    ups, downs = sorted(full, key=lambda s: (size[s], s)), sorted(empty, key=lambda s: (size[s], s))
    best, found, j = gap, None, 0
    for up in ups:
        while j < len(downs) and 2 * (size[up] - size[downs[j]]) > gap:
            j += 1
        for k in (j - 1, j):
            if 0 <= k < len(downs) and 0 < (d := size[up] - size[downs[k]]) < gap and abs(gap - 2 * d) < best:
                best, found = abs(gap - 2 * d), (up, downs[k])
    return found


def map_table(spark: SparkSession, shard_of: list[int], version: int) -> DataFrame:
    """The map as a table of version, virtual_slot and shard."""
    listed = F.split(F.lit(",".join(map(str, shard_of))), ",")
    slot = F.col("id").cast("int")
    return spark.range(len(shard_of)).select(
        F.lit(version).alias("version"), slot.alias("virtual_slot"), F.get(listed, slot).cast("int").alias("shard")
    )


def store_map(shard_map: DataFrame, folder: str) -> None:
    """Adds one version of the map to the versions stored in ``folder``."""
    shard_map.coalesce(1).write.mode("append").partitionBy("version").parquet(folder)


def stored_map(spark: SparkSession, folder: str, version: int | None = None) -> list[int]:
    """One stored version of the map, the latest by default."""
    maps = spark.read.parquet(folder)
    if version is None:
        version = maps.agg(F.max("version")).first()[0]
    return [r.shard for r in maps.where(F.col("version") == version).orderBy("virtual_slot").collect()]


def shard_documents(docs: DataFrame, shards: int, slots: int = SLOTS) -> DataFrame:
    """Deals documents into shards of nearly equal bytes.

    Returns doc_id, size, text_crc32, shard, slot (the document's place in its
    shard, from 0 without gaps), virtual_slot and map_version. An empty table
    gives no rows. A single text larger than a shard's share can't be split.
    """
    records = save(slotted(docs, slots), "slotted")
    size, count = slot_loads(records, slots)
    shard_of = rebalance(first_map(shards, slots), size, shards)
    begun, start = [0] * shards, []
    for slot, shard in enumerate(shard_of):
        start.append(begun[shard])
        begun[shard] += count[slot]
    starts = F.split(F.lit(",".join(map(str, start))), ",")
    placed = map_table(docs.sparkSession, shard_of, 1).withColumn("start", F.get(starts, F.col("virtual_slot")).cast("long"))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")
    return (
        records.withColumn("place", F.row_number().over(within) - 1)
        .join(F.broadcast(placed), "virtual_slot")
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot"), "virtual_slot", F.col("version").alias("map_version"))
    )
