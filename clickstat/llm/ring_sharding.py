"""Balanced shards from a consistent-hash ring with bounded loads.

Every shard stands at many points of a ring. A key belongs to the first shard clockwise
from its own place. A shard takes no more than its share; keys that find it full go on
clockwise to the next shard with room. Shards therefore differ by one row at most, and when
a shard is added, most keys stay.

The ring is cut into a fixed number of cells. Only the number of rows in each cell comes to
the driver, which settles how many of them go where; the rows themselves are placed by a
window in each cell and a join with that small plan.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELLS = 1 << 14


def ring_order(shards: int, points: int) -> list[list[int]]:
    """For each cell, all shards in the order in which they follow clockwise."""
    at: dict[int, list[int]] = {}
    for shard in range(shards):
        for point in range(points):
            digest = hashlib.blake2b(f"{shard}/{point}".encode(), digest_size=8).digest()
            at.setdefault(int.from_bytes(digest, "big") % CELLS, []).append(shard)
    order, after = [[] for _ in range(CELLS)], list(range(shards))
    for cell in [*range(CELLS - 1, -1, -1)] * 2:  # twice round, so that the ring closes
        if cell in at:
            here = sorted(set(at[cell]))
            after = [*here, *(shard for shard in after if shard not in here)]
        order[cell] = after
    return order


def spread(counts: dict[int, int], shards: int, points: int) -> list[dict[str, int]]:
    """Which rows of each cell, by their rank there, go to which shard, and at which slot they start."""
    total, order = sum(counts.values()), ring_order(shards, points)
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used, placed, plan = [0] * shards, dict.fromkeys(counts, 0), []
    for turn in range(shards):
        for cell in sorted(counts):
            shard = order[cell][turn]
            taken = min(counts[cell] - placed[cell], room[shard] - used[shard])
            if taken:
                plan.append({"cell": cell, "low": placed[cell], "high": placed[cell] + taken, "shard": shard, "slot": used[shard]})
                used[shard] += taken
                placed[cell] += taken
    return plan


def place(docs: DataFrame, key: str, shards: int, ties: list[Column] | None = None, points: int = 128, into: str = "place") -> DataFrame:
    """``docs`` with a struct column ``into`` of ``shard`` and ``slot``, which counts from 0 in each shard.

    ``key`` decides the place on the ring and should tell rows apart; ``ties`` order rows that
    share it. Rows that are alike in both may change places with each other. Null keys share
    one place. A column named like ``into`` is replaced.
    """
    cell = F.pmod(F.xxhash64(F.lit("ring"), F.col(key)), F.lit(CELLS))
    counts = {row["cell"]: row["count"] for row in docs.select(cell.alias("cell")).groupBy("cell").count().collect()}
    plan = F.from_json(F.lit(json.dumps(spread(counts, shards, points))), "array<struct<cell: long, low: long, high: long, shard: int, slot: long>>")
    plan = docs.sparkSession.range(1).select(F.inline(plan))
    columns = [c for c in docs.columns if c != into]
    rows = docs.select(F.struct(*columns).alias("row"), cell.alias("at"), F.struct(F.col(key), *(ties or [])).alias("order"))
    ranked = rows.select("row", "at", (F.row_number().over(Window.partitionBy("at").orderBy("order")) - 1).alias("rank"))
    found = ranked.join(F.broadcast(plan), (F.col("at") == F.col("cell")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
    return found.select("row.*", F.struct("shard", (F.col("slot") + F.col("rank") - F.col("low")).alias("slot")).alias(into))
