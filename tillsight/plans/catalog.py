"""Product catalogue versions and how till sales line up with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions import canonical_sku, category_label
from tillsight.operators import sum0

CATALOG_COLUMNS = ["product_id", "entry_id", "sku", "code", "brand", "name", "category_text", "mrp", "changed_at"]


def catalog_current_versions(entries: DataFrame) -> DataFrame:
    """The current entry of each product: latest changed_at, then smallest
    entry_id, so re-sent duplicates collapse. One aggregate, no sort."""
    rest = [c for c in CATALOG_COLUMNS if c not in ("product_id", "changed_at", "entry_id")]
    best = F.max(F.struct(
        F.col("changed_at"), (-F.col("entry_id")).alias("_neg_id"), F.col("entry_id"), *[F.col(c) for c in rest]
    )).alias("_b")
    return entries.groupBy("product_id").agg(best).select(
        "product_id", *[F.col("_b")[c].alias(c) for c in ["entry_id"] + rest + ["changed_at"]]
    ).select(*CATALOG_COLUMNS)


def catalog_price_history(entries: DataFrame) -> DataFrame:
    """List-price validity intervals [valid_from, valid_to) per product.

    Entries of a product with the same changed_at are one version, valued by
    the smallest entry_id. valid_to is the next version's start, NULL for the
    current one.
    """
    versions = entries.groupBy("product_id", F.col("changed_at").alias("valid_from")).agg(
        F.min(F.struct("entry_id", "mrp")).alias("_v")
    )
    nxt = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from"))
    return versions.select(
        "product_id", "valid_from", nxt.alias("valid_to"),
        F.col("_v.mrp").alias("mrp"), F.col("_v.entry_id").alias("entry_id"),
    )


def catalog_skus(entries: DataFrame) -> DataFrame:
    """Distinct (canonical sku, product_id) pairs, excluding the empty code."""
    return (
        entries.select(canonical_sku("sku").alias("sku"), "product_id")
        .where(F.col("sku") != "")
        .distinct()
    )


def catalog_price_deviation(sales_with_instant: DataFrame, entries: DataFrame) -> DataFrame:
    """Till price against the list price valid at the sale instant, per product.

    The catalogue's price intervals are first keyed by canonical code, so the
    lines are joined once, with the interval as a filter; a code has only a
    handful of versions, so the join does not multiply lines by more than that.
    """
    lines = sales_with_instant.where(F.col("sale_instant").isNotNull() & (F.col("sku") != "")).select(
        "sku", "sale_instant", "saleUnitPrice"
    )
    hist = catalog_price_history(entries).where(F.col("mrp").isNotNull())
    priced = lines.join(catalog_skus(entries).join(hist, "product_id"), "sku").where(
        (F.col("valid_from") <= F.col("sale_instant"))
        & (F.col("valid_to").isNull() | (F.col("sale_instant") < F.col("valid_to")))
    )
    p, m = F.col("saleUnitPrice"), F.col("mrp")
    return priced.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(p < m, 1)).alias("below"),
        F.count(F.when(p == m, 1)).alias("equal"),
        F.count(F.when(p > m, 1)).alias("above"),
        F.avg(F.try_divide(p.cast("double"), m.cast("double"))).alias("avg_ratio"),
    )


def unmatched_catalog_lines(sales: DataFrame, entries: DataFrame) -> DataFrame:
    """Canonical product codes sold at the tills that no catalogue entry has,
    with their lines, sales and first sale time."""
    known = entries.select(canonical_sku("sku").alias("sku")).distinct()
    per_sku = sales.groupBy("sku").agg(
        F.count(F.lit(1)).alias("lines"),
        sum0("totalAmount").alias("total_sales"),
        F.min("date").alias("first_sold"),
    )
    return per_sku.join(known, "sku", "left_anti")


def product_price_points(sales: DataFrame) -> DataFrame:
    """Every distinct unit price a product sold at, with first and last sale."""
    return (
        sales.where(F.col("date").isNotNull())
        .groupBy("category", "brand", "name", "saleUnitPrice")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("date").alias("first_sold"), F.max("date").alias("last_sold"))
    )


def catalog_category_disagreement(raw: DataFrame, entries: DataFrame) -> DataFrame:
    """Products whose till category label differs from their catalogue label,
    with the number of till lines involved.

    Till lines are first reduced to one row per (code, label) pair, so the
    join with the catalogue moves counts, not lines.
    """
    # Count lines per (code, category text) first; the label depends on the
    # text only, so it is computed once per distinct pair, not per line.
    till = (
        raw.select(canonical_sku("sku").alias("sku"), "category")
        .where(F.col("sku") != "")
        .groupBy("sku", "category")
        .agg(F.count(F.lit(1)).alias("lines"))
        .groupBy("sku", category_label("category").alias("till_label"))
        .agg(F.sum("lines").alias("lines"))
    )
    current = catalog_current_versions(entries).select(
        canonical_sku("sku").alias("sku"), "product_id", category_label("category_text").alias("catalog_label")
    ).where(F.col("sku") != "")
    joined = till.join(current, "sku").where(~F.col("till_label").eqNullSafe(F.col("catalog_label")))
    return joined.groupBy("product_id", "till_label", "catalog_label").agg(
        F.sum("lines").cast("bigint").alias("lines")
    )
