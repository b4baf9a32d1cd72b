"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Shards stand on the ring at many virtual nodes; a row belongs to the next node
clockwise.  Once a shard is full, its rows go on clockwise to the next shard
with room.  Capacities add up to the number of rows, so shard sizes differ by
one row at most.  Rows are only counted per arc of the ring to decide this;
each row then finds its shard by its rank within the arc.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ARCS = 4096
VIRTUAL_NODES = 128
ROWS_TOGETHER = 50_000


def clockwise_shards(spark: SparkSession, shards: int, nodes: int = VIRTUAL_NODES, arcs: int = ARCS) -> list[list[int]]:
    """For each arc, all shards in the order in which their virtual nodes follow it."""
    placed = (spark.range(shards * nodes)
              .select(F.pmod(F.xxhash64(F.lit("node"), F.col("id") % shards, F.floor(F.col("id") / shards)), F.lit(arcs)).alias("arc"),
                      (F.col("id") % shards).alias("shard")).orderBy("arc", F.xxhash64("shard", "arc")).collect())
    orders: list[list[int]] = []
    for arc in range(arcs):
        ahead = [r.shard for r in placed if r.arc >= arc] + [r.shard for r in placed if r.arc < arc]
        orders.append(list(dict.fromkeys(ahead)))
    return orders


def place_arcs(counts: dict[int, int], orders: list[list[int]], shards: int) -> Iterator[dict[str, int]]:
    """Give every arc's rows to shards: ranks `low` to `high` of an arc go to a shard, from place `first` there."""
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    for arc in sorted(counts):
        low = 0
        for shard in orders[arc]:
            taken = min(counts[arc] - low, room[shard] - used[shard])
            if taken:
                yield {"arc": arc, "low": low, "high": low + taken, "shard": shard, "first": used[shard]}
                used[shard] += taken
                low += taken


def shard_rows(rows: DataFrame, key: str, shards: int, arcs: int = ARCS, together: int = ROWS_TOGETHER) -> DataFrame:
    """All rows and columns plus shard (0 to shards - 1) and slot (gapless from 0 within a shard).

    `key` places a row on the ring; a NULL key is a key like any other.  Rows
    of one arc are ranked in buckets of about `together` rows, spread by a
    hash of the whole row, so that a key with very many rows is split.
    Columns that already have these names are replaced; an empty table gives
    an empty result.
    """
    spark = rows.sparkSession
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    placed = rows.select(*kept, F.pmod(F.xxhash64(key), F.lit(arcs)).alias("_arc"), F.xxhash64(*rows.columns).alias("_row"))
    counts = {r["_arc"]: r["count"] for r in placed.groupBy("_arc").count().collect()}
    buckets = max(1, -(-max(counts.values(), default=0) // together))
    placed = placed.withColumn("_bucket", F.pmod("_row", F.lit(buckets)))
    before = Window.partitionBy("_arc").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_arc", "_bucket").count().select(
        "_arc", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_arc", "_bucket").orderBy("_row", key)) - 1
    ranked = placed.withColumn("_within", within).join(starts, ["_arc", "_bucket"]).withColumn(
        "_rank", F.col("_start") + F.col("_within"))
    table = json.dumps(list(place_arcs(counts, clockwise_shards(spark, shards, arcs=arcs), shards)))
    places = spark.range(1).select(F.inline(F.from_json(
        F.lit(table), "array<struct<arc:long,low:long,high:long,shard:int,first:long>>")))
    found = ranked.join(F.broadcast(places), (F.col("_arc") == F.col("arc")) & (F.col("_rank") >= F.col("low"))
                        & (F.col("_rank") < F.col("high")))
    return found.select(*[ranked[c] for c in kept], places["shard"],
                        (F.col("first") + F.col("_rank") - F.col("low")).alias("slot"))
