"""Market-basket analysis: product pairs, frequent item sets and rules.

Baskets are the distinct products of each bill. Item sets and rules come from
Spark ML's FP-growth, which splits the work by item across tasks through
conditional baskets; pairs are counted by a join of the bills' products.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.sources.storage import shared_root

# Separates brand and name inside an item text.
ITEM_SEPARATOR = " / "


def baskets(sales: DataFrame) -> DataFrame:
    """One row per bill with a number: the distinct ``brand / name`` items."""
    item = F.concat(F.col("brand"), F.lit(ITEM_SEPARATOR), F.col("name"))
    return (
        sales.where(F.col("number").isNotNull())
        .groupBy("number")
        .agg(F.collect_set(item).alias("items"))
    )


def _fit(basket_df: DataFrame, min_count: float, n: int, min_confidence: float = 0.0) -> FPGrowthModel:
    # FP-growth keeps item sets with freq >= ceil(minSupport * n); aiming half
    # a basket below the integer threshold makes that exact despite rounding.
    threshold = math.ceil(min_count - 1e-9)
    support = max(threshold - 0.5, 0.5) / max(n, 1)
    fp = FPGrowth(itemsCol="items", minSupport=min(support, 1.0), minConfidence=min_confidence)
    return fp.fit(basket_df)


def mine(sales: DataFrame, min_support: float = 0.001, min_bills: int = 5,
         min_confidence: float = 0.2) -> tuple[DataFrame, DataFrame, int]:
    """Frequent item sets (at least ``min_support`` of bills and at least
    ``min_bills`` bills), association rules and the number of bills."""
    b = baskets(sales).select("items").cache()
    n = b.count()
    threshold = max(min_support * n, float(min_bills))
    model = _fit(b, threshold, n, min_confidence)
    itemsets = model.freqItemsets.where(F.col("freq") >= F.lit(threshold)).select(
        F.array_sort("items").alias("items"), F.col("freq").cast("bigint").alias("freq")
    )
    rules = model.associationRules.where(F.col("confidence") >= F.lit(min_confidence)).select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.col("confidence").cast("double"),
        F.col("lift").cast("double"),
        F.col("support").cast("double"),
    )
    return itemsets, rules, n


def frequent_itemsets(sales: DataFrame, min_support: float = 0.001, min_bills: int = 5) -> DataFrame:
    return mine(sales, min_support, min_bills)[0]


def association_rules(sales: DataFrame, min_support: float = 0.001, min_bills: int = 5,
                      min_confidence: float = 0.2) -> DataFrame:
    return mine(sales, min_support, min_bills, min_confidence)[1]


def product_pair_counts(sales: DataFrame, min_bills: int = 5) -> DataFrame:
    """Unordered pairs of different (brand, name) products found together on
    at least ``min_bills`` bills, with the number of such bills.

    Products on fewer bills are left out first. The rest is joined to itself on
    the bill, so the work grows with the pairs on bills, not with larger sets.
    Products are numbered in their own order, and pairs are counted by number."""
    shared_root(sales.sparkSession)
    product = F.struct("brand", "name")
    lines = sales.where(F.col("number").isNotNull()).select("number", product.alias("product")).distinct()
    common = lines.groupBy("product").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_bills).select("product")
    # Stored, as numbers given anew could differ.
    common = common.repartitionByRange("product").sortWithinPartitions("product").withColumn("id", F.monotonically_increasing_id()).checkpoint()
    # Short rows make many pairs, so they stay dealt to all tasks.
    tasks = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = lines.join(common, "product").select("number", "id").repartition(tasks, "number")
    a, b = lines.withColumnRenamed("id", "a"), lines.withColumnRenamed("id", "b")
    pairs = a.join(b, "number").where(F.col("a") < F.col("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("bills"))
    first, second = (common.select(F.col("id").alias(x), F.col("product").alias(f"product_{x}")) for x in "ab")
    return pairs.where(F.col("bills") >= min_bills).join(first, "a").join(second, "b").select(
        F.col("product_a.brand").alias("brand_a"), F.col("product_a.name").alias("name_a"),
        F.col("product_b.brand").alias("brand_b"), F.col("product_b.name").alias("name_b"), "bills")
