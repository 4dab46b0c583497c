"""Shards of near-equal size through fixed virtual slots and a versioned slot map.

Records hash into thousands of slots that never change.  Which shard holds a
slot is a small table, stored under a version number.  Rebalancing edits that
table: it moves or swaps the few slots that even out the shards and leaves all
others where they are, so only the moved slots' records travel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm.tables import free_name, without

SLOTS = 8192
ROW_BYTES = 16


def virtual_slot(id_col: Column, text_col: Column, slots: int = SLOTS) -> Column:
    """The fixed slot of a record: its id decides, or its text where it has no id."""
    return F.pmod(F.xxhash64(id_col, F.when(id_col.isNull(), text_col)), F.lit(slots)).cast("int")


def rebalanced(shard_of: list[int], loads: list[int], shards: int) -> list[int]:
    """The slot map after the moves and swaps that even out the shards' bytes.

    Each step looks at the fullest and the emptiest shard and makes the one
    move or swap between them that comes closest to halving their difference.
    It ends when none narrows it.
    """
    shard_of = [s if 0 <= s < shards else k % shards for k, s in enumerate(shard_of)]
    totals, members = [0] * shards, [set() for _ in range(shards)]
    for slot, shard in enumerate(shard_of):
        totals[shard] += loads[slot]
        members[shard].add(slot)
    while True:
        high, low = max(range(shards), key=totals.__getitem__), min(range(shards), key=totals.__getitem__)
        gap = totals[high] - totals[low]
        given = sorted((loads[s], s) for s in members[high])
        taken = [(0, -1), *sorted((loads[s], s) for s in members[low])]
        best, k = None, 0
        for size, slot in given:
            while k + 1 < len(taken) and size - taken[k + 1][0] >= gap / 2:
                k += 1
            for other, partner in taken[k:k + 2]:
                if 0 < size - other < gap and (best is None or abs(2 * (size - other) - gap) < best[0]):
                    best = abs(2 * (size - other) - gap), size - other, slot, partner
        if best is None:
            return shard_of
        _, moved, slot, partner = best
        for who, source, target in ((slot, high, low), (partner, low, high)):
            if who >= 0:
                members[source].remove(who)
                members[target].add(who)
                shard_of[who] = target
        totals[high] -= moved
        totals[low] += moved


def latest_map(spark: SparkSession, store: str) -> tuple[int, list[int], int]:
    """The newest complete version in the store, its shard per slot, and the next free version number.

    A store without a complete version gives version -1 and no slots.
    """
    root = spark._jvm.org.apache.hadoop.fs.Path(store)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    begun = {int(f.getPath().getName().split("=")[1]): f.getPath() for f in (files.listStatus(root) if files.exists(root) else [])
             if f.getPath().getName().startswith("version=")}
    free = max(begun, default=-1) + 1
    versions = [v for v, path in begun.items() if files.exists(spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"))]
    if not versions:
        return -1, [], free
    rows = spark.read.parquet(f"{store}/version={max(versions)}").orderBy("virtual_slot").collect()
    return max(versions), [r["shard"] for r in rows], free


def shard_records(docs: DataFrame, store: str, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with its shard of ``shards`` and its place there.

    The slot map is read from the folder ``store``; if it needs edits for these
    rows, the edited map is written there as the next version.  Added columns,
    which replace any of the same name: ``size`` (UTF-8 bytes of the text plus
    16), ``virtual_slot``, ``shard``, ``slot`` (the row's place in its shard,
    gapless from 0) and ``map_version``.

    A null text has no bytes.  Rows that repeat an id share its slot.  Rows
    without an id go to the slot of their text.  One slot's records are numbered together, ``SLOTS`` tasks
    in all, whatever their number.
    """
    spark = docs.sparkSession
    docs = (without(docs, "size", "virtual_slot", "shard", "slot", "map_version")
            .withColumn("size", F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + ROW_BYTES)
            .withColumn("virtual_slot", virtual_slot(F.col(id_col), F.col(text_col))))
    # At most one row per slot reaches the driver, whatever the number of records.
    stats = {r["virtual_slot"]: r for r in
             docs.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()}
    loads = [stats[s]["bytes"] if s in stats else 0 for s in range(SLOTS)]
    version, old, free = latest_map(spark, store)
    shard_of = rebalanced(old or [s % shards for s in range(SLOTS)], loads, shards)
    if shard_of != old:
        version = free
        (spark.createDataFrame(list(enumerate(shard_of)), "virtual_slot int, shard int").coalesce(1)
         .write.parquet(f"{store}/version={version}"))
    filled, places = [0] * shards, []
    for slot, shard in enumerate(shard_of):
        places.append((slot, shard, filled[shard], version))
        filled[shard] += stats[slot]["n"] if slot in stats else 0
    before = free_name(docs, "before")
    places = spark.createDataFrame(places, f"virtual_slot int, shard int, `{before}` long, map_version int")
    return (docs.join(F.broadcast(places), "virtual_slot")
            .withColumn("slot", F.col(before) + F.expr(
                f"row_number() over (partition by virtual_slot order by `{id_col}`, size, xxhash64(`{text_col}`))") - 1)
            .drop(before))
