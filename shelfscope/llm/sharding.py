"""Sharding by a consistent-hash ring with bounded loads.

Shards own many virtual nodes on a ring of fixed slots. A row's key names a slot, and the row
goes to the shard of the next node clockwise. A shard that is full passes what would come
next on to the following shard, so loads are balanced whatever the keys are, and a change of
the shard count moves few rows. Only the number of rows per slot reaches the driver.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import DataFrame, Window, functions as F

SLOTS = 4096


def ring(shards: int, virtual_nodes: int = 64) -> list[list[int]]:
    """For each slot, all shards in the order in which their nodes follow clockwise."""
    at: dict[int, int] = {}
    for shard in range(shards):
        for node in range(virtual_nodes):
            digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
            at.setdefault(int.from_bytes(digest, "big") % SLOTS, shard)
    nodes = sorted(at)
    orders = []
    for slot in range(SLOTS):
        clockwise = [at[n] for n in nodes if n >= slot] + [at[n] for n in nodes if n < slot]
        orders.append(list(dict.fromkeys([*clockwise, *range(shards)])))
    return orders


def loads(counts: dict[int, int], shards: int, load_factor: float,
          virtual_nodes: int = 64) -> list[tuple[int, int, int, int, int]]:
    """Deal each slot's rows out: ``(slot, first, end, shard, place)`` runs of row numbers.

    With a ``load_factor`` of 1 the shards' sizes differ by one row at most; a larger one
    lets a shard exceed the mean by that factor and keeps more rows on their first shard.
    """
    total = sum(counts.values())
    if load_factor <= 1:
        free = [total // shards + (shard < total % shards) for shard in range(shards)]
    else:
        free = [math.ceil(load_factor * total / shards)] * shards
    used, runs = [0] * shards, []
    for slot, order in enumerate(ring(shards, virtual_nodes)):
        first, end = 0, counts.get(slot, 0)
        for shard in order:
            taken = min(end - first, free[shard] - used[shard])
            if taken > 0:
                runs.append((slot, first, first + taken, shard, used[shard]))
                used[shard] += taken
                first += taken
    return runs


def assign_shards(rows: DataFrame, key: str, shards: int, load_factor: float = 1.0,
                  virtual_nodes: int = 64) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's gapless place in its shard.

    ``key`` should be unique: rows of one key share a slot of the ring and are numbered in
    one task. Null is a key like any other. Columns already named ``shard`` or ``slot`` are
    replaced. An empty table stays empty.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    on_ring = F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int")
    counts = {r["at"]: r["count"] for r in rows.groupBy(on_ring.alias("at")).count().collect()}
    runs = spark.createDataFrame(loads(counts, shards, load_factor, virtual_nodes),
                                 "at int, first bigint, end bigint, shard int, place bigint")
    order = Window.partitionBy("ring_at").orderBy(F.xxhash64(key, F.lit(1)), key)
    numbered = rows.withColumn("ring_at", on_ring).withColumn("ring_row", F.row_number().over(order) - 1)
    # One run per slot, and one more for each shard that fills: a few thousand rows at any size.
    placed = numbered.join(F.broadcast(runs), (F.col("ring_at") == F.col("at")) & (F.col("ring_row") >= F.col("first"))
                           & (F.col("ring_row") < F.col("end")))
    return placed.select(*rows.columns, "shard", (F.col("place") + F.col("ring_row") - F.col("first")).alias("slot"))
