"""Exact grouped quantiles without holding a group in memory.

Spark's exact ``percentile`` merges, per group, a map of every distinct value, so
one very large group must fit in one task's memory. Here equal values are counted
first, and ranks are read off the running counts (see ``running_sum``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.running import running_sum


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float]) -> DataFrame:
    """One row per group with ``q<i>`` the exact ``probs[i]`` quantile of
    ``value``, interpolating linearly between neighbouring ranks (the NumPy and
    pandas default). NULL values are ignored."""
    counts = df.where(F.col(value).isNotNull()).groupBy(
        *keys, F.col(value).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    quantiles = []
    for i, p in enumerate(probs):
        rank = (F.col("total") - 1) * F.lit(p)  # from 0
        low = F.min(F.when(F.col("upto") > F.floor(rank), F.col("_v")))
        high = F.min(F.when(F.col("upto") > F.ceil(rank), F.col("_v")))
        quantiles.append((low + F.max(rank - F.floor(rank)) * (high - low)).alias(f"q{i}"))
    return running_sum(counts, keys, ["_v"], "_n").groupBy(*keys).agg(*quantiles)
