"""Deal records into shards of equal size through a fixed set of virtual slots.

A record's slot is a hash and never changes.  A small table says which shard
holds each slot; it is kept in versions, and rebalancing edits that table
instead of dealing all records anew.
"""

from __future__ import annotations

import heapq
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 8192
#: Bytes that a record takes besides its text.
OVERHEAD = 16


def record_size(text: Column) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + OVERHEAD).cast("long")


def slot_of(*key: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")


def first_map(shards: int, slots: int = SLOTS) -> list[int]:
    """The map before any sizes are known: slots dealt in turn."""
    return [slot % shards for slot in range(slots)]


def _spread(owners: list[int], sizes: list[int], shards: int) -> int:
    """Difference between the largest and the smallest shard."""
    load = [0] * shards
    for owner, size in zip(owners, sizes):
        load[owner] += size
    return max(load) - min(load)


def rebalance(owners: list[int], sizes: list[int], shards: int, tolerance: float = 0.003) -> list[int]:
    """Edit a slot map so that shard sizes become near equal, and move no more than that takes.

    A map whose shards differ by at most `tolerance` of a share stays as it is.
    Otherwise each shard gives up the slots that do not fit into its share,
    smallest first, and each of them, largest first, goes to the shard that holds
    least.  Slots of shards that no longer exist always move.
    """
    share = sum(sizes) / shards
    if max(owners) < shards and _spread(owners, sizes, shards) <= tolerance * share:
        return list(owners)
    load, owners, freed = [0] * shards, list(owners), []
    for slot in sorted(range(len(sizes)), key=lambda s: (-sizes[s], s)):
        if owners[slot] < shards and load[owners[slot]] + sizes[slot] <= share:
            load[owners[slot]] += sizes[slot]
        else:
            freed.append(slot)
    heap = [(size, shard) for shard, size in enumerate(load)]
    heapq.heapify(heap)
    for slot in freed:
        size, shard = heapq.heappop(heap)
        owners[slot] = shard
        heapq.heappush(heap, (size + sizes[slot], shard))
    return owners


def write_map(spark: SparkSession, owners: list[int], path: str, version: int) -> None:
    """Store one version of a slot map; an existing version is never overwritten."""
    rows = spark.createDataFrame(list(enumerate(owners)), "virtual_slot int, shard int")
    rows.coalesce(1).write.mode("errorifexists").parquet(os.path.join(path, f"version={version}"))


def read_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.parquet(os.path.join(path, f"version={version}"))


def shard_documents(
    docs: DataFrame, map_path: str, shards: int = 40, slots: int = SLOTS, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per row of `docs`: id, size, virtual slot, shard and gapless position in the shard.

    Writes map version 1 (slots in turn) and version 2 (rebalanced by the bytes
    measured per slot) to `map_path`, and places records by version 2.  A null
    text has size 16.  Equal texts spread over slots, since the id is hashed
    too; only rows equal in id and text share one.  Empty input gives no rows.
    """
    spark = docs.sparkSession
    text = F.col(text_col)
    records = docs.select(
        F.col(id_col), record_size(text).alias("size"), F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
    ).withColumn("virtual_slot", slot_of(F.col(id_col), F.col("text_crc32"), slots=slots))

    totals = {r["virtual_slot"]: r for r in records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()}
    sizes = [totals[s]["bytes"] if s in totals else 0 for s in range(slots)]
    write_map(spark, first_map(shards, slots), map_path, 1)
    write_map(spark, rebalance(first_map(shards, slots), sizes, shards), map_path, 2)

    counts = spark.createDataFrame([(s, r["n"]) for s, r in totals.items()], "virtual_slot int, n long")
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        read_map(spark, map_path, 2).join(counts, "virtual_slot", "left")
        .withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    )
    within = Window.partitionBy("virtual_slot").orderBy(id_col, "text_crc32", "size")
    return (
        records.withColumn("position", F.row_number().over(within) - 1)
        .join(F.broadcast(placed), "virtual_slot")  # one row per slot
        .select(id_col, "size", "text_crc32", "virtual_slot", "shard", (F.col("position") + F.col("offset")).alias("position"))
    )
