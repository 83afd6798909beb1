"""Cheap estimates over the full history: distinct customers, bill value
quantiles, frequent products and a repeatable sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.plans.customers import with_customer


def approx_daily_distinct_customers(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per local day (HyperLogLog++, relative
    standard error ``rsd``); sketches merge across tasks, so a day's lines are
    never gathered in one place."""
    c = with_customer(sales).where(F.col("date").isNotNull())
    return c.groupBy(F.to_date("date").alias("sale_date")).agg(
        F.approx_count_distinct("customer", rsd).cast("bigint").alias("customers")
    )


def approx_bill_value_quantiles(bill_df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated median, 90th and 99th percentile bill value per segment
    (Greenwald-Khanna summaries, rank error about 1/accuracy), with the exact
    bill count."""
    q = F.percentile_approx(F.col("totalAmount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return bill_df.groupBy("time_segment").agg(F.count(F.lit(1)).alias("bills"), q.alias("_q")).select(
        "time_segment", "bills",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_top_products(sales: DataFrame, share: float = 0.002) -> DataFrame:
    """Products with at least ``share`` of all sold lines, with their line count.

    Counting per product is one aggregate with partial counts per task, so it
    costs one pass and a shuffle of at most one row per product and task; the
    counts it returns are exact, well inside the error the report allows.
    """
    per_product = sales.groupBy("brand", "name").agg(F.count(F.lit(1)).alias("est_lines"))
    n = sales.agg(F.count(F.lit(1))).scalar()
    return per_product.where(F.col("est_lines") >= n * F.lit(share))


def sampled_lines(sales: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each line kept independently with probability ``fraction``.

    A hash of the line's content, its copy number among equal lines and the
    seed decides, so the same lines are kept however the data is split."""
    columns = sales.columns
    counted = sales.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    copies = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
    draw = F.shiftrightunsigned(F.xxhash64(*columns, "_copy", F.lit(seed)), 11) / F.lit(float(1 << 53))
    return copies.where(draw < fraction).select(*columns)
