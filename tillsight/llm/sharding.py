"""Deal rows into shards of nearly equal byte size.

Rows are ordered by a hash of their group (equal texts share a group). A
size-weighted sample of those keys gives quantile boundaries, which cut the key
space into many more ranges than shards. A range that holds too much, because
one group is large, is subdivided by row. Exact range sizes then decide which
ranges each shard takes, largest first.
"""

from __future__ import annotations

import heapq
import json

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES_PER_SHARD = 64
CELLS = 64


def _boundaries(sample: list, ranges: int) -> list[float]:
    """Key values that start a new range: weighted quantiles of the sample, and
    both ends of every key that alone outweighs half a range."""
    keys = np.array([r["key"] for r in sample], dtype=np.float64)
    weights = np.array([r["weight"] for r in sample], dtype=np.float64)
    if not len(keys):
        return []
    distinct, index = np.unique(keys, return_inverse=True)
    weight = np.bincount(index, weights)
    share = weight.sum() / ranges
    at = np.searchsorted(np.cumsum(weight), np.arange(1, ranges) * share)
    heavy = distinct[weight >= share / 2]
    return np.unique(np.concatenate([distinct[at], heavy, np.nextafter(heavy, np.inf)])).tolist()


def _deal(cells: dict[int, dict[int, int]], n_shards: int) -> dict[int, list[int]]:
    """Shard of every cell of every range. A range stays whole unless it
    exceeds a shard; then its cells are dealt separately."""
    target = sum(sum(c.values()) for c in cells.values()) / n_shards
    units = []
    for r, c in cells.items():
        total = sum(c.values())
        parts = 1 if total <= target or len(c) == 1 else min(CELLS, int(np.ceil(total / (0.9 * target))))
        members: list[list[int]] = [[] for _ in range(parts)]
        loads = [(0, p) for p in range(parts)]
        for cell in sorted(c, key=lambda x: (-c[x], x)):
            load, p = heapq.heappop(loads)
            members[p].append(cell)
            heapq.heappush(loads, (load + c[cell], p))
        units += [(load, r, members[p]) for load, p in loads]
    shard_of = {r: [0] * CELLS for r in cells}
    shards = [(0, s) for s in range(n_shards)]
    for size, r, members in sorted(units, key=lambda u: (-u[0], u[1], u[2])):
        load, s = heapq.heappop(shards)
        for cell in members:
            shard_of[r][cell] = s
        heapq.heappush(shards, (load + size, s))
    return shard_of


def shard_rows(rows: DataFrame, n_shards: int, size: Column, group: Column, row: Column,
               sample_rows: int = 65_536) -> DataFrame:
    """``rows`` with ``shard`` (int, from 0) and ``slot`` (long, gapless from 0
    within the shard); columns of those names are replaced.

    ``size`` is what shards share equally, and rows of equal ``group`` stay in
    one shard unless they outweigh it. ``row`` tells rows of a group apart.
    NULL groups form one group, a NULL size counts as 0, and repeated rows each
    get their own slot. An empty table gives an empty result.

    The driver sees about ``sample_rows`` sampled keys and at most one size per
    range and cell (64 ranges a shard, 64 cells a range), whatever the input.
    """
    ranges = n_shards * RANGES_PER_SHARD
    keyed = rows.drop("shard", "slot").withColumns({
        "_key": F.shiftrightunsigned(F.xxhash64(group), 11).cast("double"),
        "_row": F.xxhash64(row),
        "_size": F.coalesce(size.cast("long"), F.lit(0)),
    })
    total = keyed.agg(F.sum("_size")).first()[0]
    rate = F.col("_size") * F.lit(sample_rows / max(total or 0, 1))
    draw = F.shiftrightunsigned(F.xxhash64("_key", "_row", F.lit("draw")), 11) / F.lit(float(1 << 53))
    sample = keyed.where(draw < rate).select(F.col("_key").alias("key"), F.greatest(rate, F.lit(1.0)).alias("weight"))
    splits = [-np.inf, *(_boundaries(sample.collect(), ranges) or [0.0]), np.inf]
    ranged = Bucketizer(splits=splits, inputCol="_key", outputCol="_range").transform(keyed).withColumns({
        "_range": F.col("_range").cast("int"), "_cell": F.pmod("_row", F.lit(CELLS)).cast("int")})

    cells: dict[int, dict[int, int]] = {}
    counts: dict[tuple[int, int], int] = {}
    for r in ranged.groupBy("_range", "_cell").agg(F.sum("_size").alias("b"), F.count(F.lit(1)).alias("n")).collect():
        cells.setdefault(r["_range"], {})[r["_cell"]] = r["b"]
        counts[r["_range"], r["_cell"]] = r["n"]
    shard_of = _deal(cells, n_shards)
    filled = [0] * n_shards
    first_slot = {r: [0] * CELLS for r in cells}
    for (r, c), n in sorted(counts.items()):
        first_slot[r][c] = filled[shard_of[r][c]]
        filled[shard_of[r][c]] += n

    def lookup(table: dict[int, list[int]], kind: str) -> Column:
        nested = json.dumps([table.get(r, []) for r in range(len(splits) - 1)])
        return F.from_json(F.lit(nested), f"array<array<{kind}>>")[F.col("_range")][F.col("_cell")]

    in_cell = Window.partitionBy("_range", "_cell").orderBy("_key", "_row")
    return ranged.withColumns({
        "shard": lookup(shard_of, "int"),
        "slot": lookup(first_slot, "bigint") + F.row_number().over(in_cell) - 1,
    }).drop("_key", "_row", "_size", "_range", "_cell")


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder ``shard=N`` per shard, as Parquet."""
    sharded.repartition("shard", F.floor(F.col("slot") / 1_000_000)).write.partitionBy("shard").parquet(path)
