"""Running sums over groups too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.sources.storage import shared_root


def running_sum(rows: DataFrame, keys: list[str], order: list[str | Column], value: str) -> DataFrame:
    """``rows`` with ``upto``, the sum of ``value`` over the row and those before
    it in its group, and ``total``, the sum over the group.

    Rows are dealt into ranges of the whole order. Each range is summed on its
    own and starts from the sum of the ranges before it, so a group that holds
    most of the rows is still shared between tasks. ``keys`` must not be NULL and
    ``order`` should leave no ties.
    """
    shared_root(rows.sparkSession)
    dealt = rows.repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(*keys, "_range").agg(F.sum(value).alias("_sum")).select(
        *keys, "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"), F.sum("_sum").over(group).alias("total"))
    within = Window.partitionBy(*keys, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return dealt.join(starts, [*keys, "_range"]).select(
        *rows.columns, (F.col("_start") + F.sum(value).over(within)).alias("upto"), "total")
