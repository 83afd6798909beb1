"""The chain's sales table, and reports that build on it.

``sales_mart`` links every current bill line to its store, its catalogue product and
the list price at the moment of sale. A line never matches more than one row of a
lookup, so linking neither drops nor doubles lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions import sale_instant
from tillsight.operators import sum0
from tillsight.plans.catalog import catalog_price_history, catalog_skus
from tillsight.plans.cleaning import kept_lines, sku_source, typed_lines
from tillsight.settings import DEFAULT_ZONE

MART_COLUMNS = [
    "number", "line_no", "sold_at", "sale_date", "billed_by", "store_code", "category", "brand", "name",
    "product_id", "saleUnitPrice", "quantity", "totalAmount", "list_price",
]


def _one_product(codes: DataFrame, key: str, prices: DataFrame) -> DataFrame:
    """Each value of ``key`` with the product it names, its list prices, and whether
    it names several. One row per value, however many entries carry it."""
    named = codes.groupBy(key).agg(F.min("product_id").alias("lo"), F.max("product_id").alias("hi"))
    one = named.select(key, F.when(F.col("lo") == F.col("hi"), F.col("lo")).alias("product_id"))
    return one.join(prices, "product_id", "left").select(
        key, F.struct(F.col("product_id").alias("id"), "prices").alias(f"by_{key}"))


def price_lists(entries: DataFrame) -> DataFrame:
    """Every product's list prices with their validity, as one array."""
    return catalog_price_history(entries).groupBy("product_id").agg(
        F.collect_list(F.struct("valid_from", "valid_to", "mrp")).alias("prices"))


def price_at(prices: Column, instant: Column) -> Column:
    """The list price in force at an instant; NULL before the first version."""
    valid = F.filter(prices, lambda p: (p["valid_from"] <= instant) & (p["valid_to"].isNull() | (instant < p["valid_to"])))
    return F.get(valid, F.lit(0))["mrp"]


def sales_mart(current: DataFrame, roster: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per current bill line that cleaning keeps, with its links.

    ``current`` holds the latest version of every bill line. A line's till gives its
    store and time zone; lines of unknown tills have no store and use the default
    zone. The product is the one whose catalogue code equals the line's cleaned code,
    else the one with the line's alternate code; a code that several products share
    gives none. Roster and catalogue are reduced to one row per key before they are
    joined, and adaptive execution broadcasts them if they are small enough.
    """
    tills = roster.select(F.col("cashier_id").alias("billed_by"), "store_code", F.col("time_zone").alias("zone"))
    kept = kept_lines(current, None)
    sku = sku_source(kept)
    lines = kept.join(tills, "billed_by", "left").withColumns(
        {"zone": F.coalesce("zone", F.lit(DEFAULT_ZONE)), "sold_at": sale_instant("date")})
    lines = typed_lines(lines, F.col("zone"), sku, extra=["store_code", "sold_at"])

    prices = price_lists(entries)
    by_sku = _one_product(catalog_skus(entries), "sku", prices)
    by_code = _one_product(entries.where(F.col("code") != "").select("code", "product_id"), "code", prices)
    linked = lines.join(by_sku, "sku", "left").join(by_code, "code", "left")
    # A code that the catalogue knows decides, even if it is ambiguous.
    product = F.coalesce("by_sku", "by_code")
    return linked.withColumn("_product", product).select(
        "number", "line_no", "sold_at", F.to_date("date").alias("sale_date"), "billed_by", "store_code",
        "category", "brand", "name", F.col("_product.id").alias("product_id"), "saleUnitPrice", "quantity",
        "totalAmount", price_at(F.col("_product.prices"), F.col("sold_at")).alias("list_price"),
    )


def price_changes(entries: DataFrame) -> DataFrame:
    """Every change of a product's list price: when, from what and to what."""
    before = F.lag("mrp").over(Window.partitionBy("product_id").orderBy("valid_from"))
    return catalog_price_history(entries).select(
        "product_id", F.col("valid_from").alias("changed_at"), before.alias("old_price"), F.col("mrp").alias("new_price"),
    ).where(F.col("old_price") != F.col("new_price"))


def price_change_effect(mart: DataFrame, entries: DataFrame, days: int = 14) -> DataFrame:
    """Units and sales of a product in the ``days`` before and after each change of
    its list price. A line near two changes counts for both; a change without sales
    keeps its row.

    Time is cut into bins of ``days``. The window of a change covers at most three
    bins and a line lies in one, so lines and changes meet by product and bin.
    """
    width = days * 86_400_000_000
    changes = price_changes(entries)
    at = F.unix_micros("changed_at")
    windows = changes.select("product_id", at.alias("_at"), F.explode(F.sequence(
        F.floor((at - width) / width), F.floor((at + width - 1) / width))).alias("_bin"))
    sold = F.unix_micros("sold_at")
    lines = mart.where(F.col("product_id").isNotNull() & F.col("sold_at").isNotNull()).groupBy(
        "product_id", sold.alias("_sold")).agg(sum0("quantity").alias("units"), sum0("totalAmount").alias("sales"))
    near = lines.withColumn("_bin", F.floor(F.col("_sold") / width)).join(windows, ["product_id", "_bin"])
    after = F.col("_sold") >= F.col("_at")
    near = near.where((F.col("_sold") >= F.col("_at") - width) & (F.col("_sold") < F.col("_at") + width))
    names = ["units_before", "units_after", "sales_before", "sales_after"]
    sums = near.groupBy("product_id", F.timestamp_micros("_at").alias("changed_at")).agg(
        *[sum0(F.when(after if name.endswith("after") else ~after, F.col(name.split("_")[0]))).alias(name) for name in names])
    found = changes.join(sums, ["product_id", "changed_at"], "left")
    return found.select("product_id", "changed_at", "old_price", "new_price", *[
        F.coalesce(F.col(name), F.lit(0)).cast("decimal(28,4)").alias(name) for name in names])
