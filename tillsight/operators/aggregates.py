"""Aggregation and ranking building blocks shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.bands import band_label
from tillsight.functions.dayparts import time_segment
from tillsight.settings import DAY, NIGHT

TOTAL = "decimal(28,4)"


def sum0(c: Column | str, dtype: str = TOTAL) -> Column:
    """Sum that is 0 rather than NULL when every value is NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0)).cast(dtype)


def band_sales(df: DataFrame, keys: list[str], band_col: str, width: int, label: str,
               sales: str = "total_sales", units: str = "units_sold") -> DataFrame:
    """Sales and units per keys and price band, for lines that have a band.

    Keeps the band's lower edge in ``band_col`` for ordering and labels the
    band as '[lo, hi)' in ``label``. Only observed bands appear.
    """
    return (
        df.where(F.col(band_col).isNotNull())
        .groupBy(*keys, band_col)
        .agg(sum0("totalAmount").alias(sales), sum0("quantity").alias(units))
        .withColumn(label, band_label(band_col, width))
    )


def with_dominant(df: DataFrame, keys: list[str], measure: str, band_col: str,
                  label: str, out: str) -> DataFrame:
    """Repeat on every row of a group the label of its row with the greatest
    ``measure``; a tie goes to the lowest band.

    Runs on already-aggregated rows (one per band), so the window partitions
    stay small however large the input.
    """
    best = F.max(
        F.struct(F.col(measure).alias("m"), (-F.col(band_col)).alias("neg_lo"), F.col(label).alias("l"))
    ).over(Window.partitionBy(*keys))
    return df.withColumn(out, best["l"])


def day_night_sales(df: DataFrame, keys: list[str], band_col: str, width: int,
                    label: str) -> DataFrame:
    """Day against night sales and units per keys and band in one aggregate.

    Conditional sums do in one shuffle what a pivot does in two, and always
    give all four measure columns, 0 where a part has no lines.
    """
    dn = F.col("day_night")
    is_day, is_night = dn == DAY, dn == NIGHT
    return (
        df.where(F.col(band_col).isNotNull() & dn.isin(DAY, NIGHT))
        .groupBy(*keys, band_col)
        .agg(
            sum0(F.when(is_day, F.col("totalAmount"))).alias("total_sales_day"),
            sum0(F.when(is_night, F.col("totalAmount"))).alias("total_sales_night"),
            sum0(F.when(is_day, F.col("quantity"))).alias("units_sold_day"),
            sum0(F.when(is_night, F.col("quantity"))).alias("units_sold_night"),
        )
        .withColumn("total_sales_combined", F.col("total_sales_day") + F.col("total_sales_night"))
        .withColumn(label, band_label(band_col, width))
    )


def top_k(df: DataFrame, keys: list[str], order: list[Column], k: int,
          position: str | None = None) -> DataFrame:
    """The first k rows of each group in the given order.

    The order must be total so that the choice is repeatable. Spark plans a
    per-partition limit before the shuffle, so each group sends at most k
    rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= k)
    if position:
        return ranked.withColumnRenamed("_pos", position)
    return ranked.drop("_pos")


def bills(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Collapse lines into bills keyed by number (plus optional keys): the
    earliest non-NULL local time and the sum of the line amounts.

    Lines without a number form no bill. Partial aggregation before the
    shuffle keeps a bill with very many lines cheap.
    """
    keys = list(keys or [])
    return (
        df.where(F.col("number").isNotNull())
        .groupBy(*keys, "number")
        .agg(F.min("date").alias("date"), sum0("totalAmount").alias("totalAmount"))
    )


def with_time_segment(bill_df: DataFrame) -> DataFrame:
    """Add the bill's time segment and drop bills outside day and night."""
    return bill_df.withColumn("time_segment", time_segment("date")).where(
        F.col("time_segment").isNotNull()
    )


def latest_per_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One row per key: the one with the greatest ``order_col``.

    A max over a struct is an ordinary aggregate with map-side partial
    aggregation, so a key with a huge number of versions is reduced inside
    each task instead of being sorted in one. Rows tied on ``order_col`` are
    resolved by the remaining columns, so the result is repeatable. The rows are
    sorted to be grouped; a hash comes first, as keys often share a long beginning.
    """
    rest = [c for c in df.columns if c not in keys and c != order_col]
    best = F.max(F.struct(F.col(order_col), *[F.col(c) for c in rest])).alias("_best")
    return df.groupBy(F.xxhash64(*keys).alias("_hash"), *keys).agg(best).select(
        *keys, *[F.col("_best")[c].alias(c) for c in [order_col] + rest]
    ).select(*df.columns)
