"""The daily sales reports, each computed from cleaned sales lines.

Every function takes the cleaned lines of ``clean_sales`` and returns a lazy
DataFrame with a fixed schema; nothing runs until the caller writes or
collects. Five of them are one operator, band sales plus dominant band, with
different keys, band width and day-part split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions import band_lo, envelope_label
from tillsight.functions.customers import display_text, has_display
from tillsight.operators import (
    TOTAL,
    band_sales,
    bills,
    day_night_sales,
    sum0,
    top_k,
    with_dominant,
    with_time_segment,
)
from tillsight.settings import BAND_WIDTH, FOCUS_BAND_WIDTH, FOCUS_CATEGORIES, TOP_CUSTOMERS


def product_price_range(sales: DataFrame) -> DataFrame:
    """Sales, units and the price envelope per (category, brand, name),
    rounded outward to 50-rupee steps. Lines with negative prices or no date
    count too."""
    return (
        sales.groupBy("category", "brand", "name")
        .agg(
            sum0("totalAmount").alias("total_sales"),
            sum0("quantity").alias("units_sold"),
            F.min("saleUnitPrice").alias("lo"),
            F.max("saleUnitPrice").alias("hi"),
        )
        .select(
            "category", "brand", "name",
            envelope_label("lo", "hi", BAND_WIDTH).alias("price_range"),
            "total_sales", "units_sold",
        )
    )


def _banded(sales: DataFrame, keys: list[str]) -> DataFrame:
    agg = band_sales(sales, keys, "band_lo", BAND_WIDTH, "price_range")
    top = with_dominant(agg, keys, "total_sales", "band_lo", "price_range", "top_price_range")
    return top.select(*keys, "price_range", "total_sales", "units_sold", "top_price_range")


def category_price_range(sales: DataFrame) -> DataFrame:
    """Sales and units per category and 50-rupee band with the category's
    best-selling band (ties to the lowest band) on every row."""
    return _banded(sales, ["category"])


def brand_price_range(sales: DataFrame) -> DataFrame:
    """As category_price_range, per category and brand."""
    return _banded(sales, ["category", "brand"])


def cashier_category_price_range(sales: DataFrame) -> DataFrame:
    """As category_price_range, per cashier and category, for all-cashier lines."""
    return _banded(sales, ["billed_by", "category"])


_DN_COLUMNS = [
    "price_range",
    "total_sales_day",
    "total_sales_night",
    "units_sold_day",
    "units_sold_night",
    "total_sales_combined",
    "top_price_range",
]


def _day_night(sales: DataFrame, keys: list[str]) -> DataFrame:
    agg = day_night_sales(sales, keys, "band_lo", BAND_WIDTH, "price_range")
    top = with_dominant(agg, keys, "total_sales_combined", "band_lo", "price_range", "top_price_range")
    return top.select(*keys, *_DN_COLUMNS)


def category_day_night(sales: DataFrame) -> DataFrame:
    """Day against night sales per category and band; OTHER lines are left
    out and the top band is chosen on day plus night sales."""
    return _day_night(sales, ["category"])


def brand_day_night(sales: DataFrame) -> DataFrame:
    """As category_day_night, per category and brand."""
    return _day_night(sales, ["category", "brand"])


def store_category_day_night(store_sales: DataFrame) -> DataFrame:
    """As category_day_night, per store, for lines cleaned in store time."""
    return _day_night(store_sales, ["store_code", "category"])


def customer_keys(sales: DataFrame, categories: list[str] | None = FOCUS_CATEGORIES) -> DataFrame:
    """Spend, units and line count per category and customer display key.

    Lines whose name and phone give no key are dropped.
    """
    lines = sales if categories is None else sales.where(F.col("category").isin(*categories))
    return (
        lines.withColumn("customer_display", display_text("customerName", "customerMobile"))
        .where(has_display("customer_display"))
        .groupBy("category", "customer_display")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            sum0("totalAmount").alias("total_value"),
            sum0("quantity").alias("total_units"),
        )
    )


def top_customers(keys: DataFrame, measure: str, k: int = TOP_CUSTOMERS) -> DataFrame:
    """The k customers with the greatest ``measure`` per category, ties broken
    by the display key in binary order."""
    ranked = top_k(keys, ["category"], [F.desc(measure), F.asc("customer_display")], k)
    return ranked.select("category", "customer_display", measure)


def top_customers_by_value(sales: DataFrame, k: int = TOP_CUSTOMERS) -> DataFrame:
    return top_customers(customer_keys(sales), "total_value", k)


def top_customers_by_volume(sales: DataFrame, k: int = TOP_CUSTOMERS) -> DataFrame:
    return top_customers(customer_keys(sales), "total_units", k)


def bill_level(sales: DataFrame) -> DataFrame:
    """One row per bill in the day or night segment: its earliest local time,
    its total and its segment. A bill spanning segments counts wholly in the
    segment of its first line."""
    return with_time_segment(bills(sales)).select("number", "date", "totalAmount", "time_segment")


def segment_summary(bill_df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Bills, sales and mean bill value per time segment (and optional keys)."""
    keys = list(keys or [])
    return (
        bill_df.groupBy(*keys, "time_segment")
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("totalAmount").alias("_sum"))
        .select(
            *keys,
            "time_segment",
            "transactions",
            F.col("_sum").cast(TOTAL).alias("total_sales"),
            (F.col("_sum").cast("double") / F.col("transactions")).alias("avg_order_value"),
        )
    )


def time_segment_summary(sales: DataFrame) -> DataFrame:
    """Bill count, sales and average order value for day and night."""
    return segment_summary(bill_level(sales))


def focus_price_bands(sales: DataFrame) -> DataFrame:
    """Sales and units in 100-rupee bands for the focus categories, with each
    category's dominant band."""
    focus = sales.where(F.col("category").isin(*FOCUS_CATEGORIES)).withColumn(
        "band100", band_lo("saleUnitPrice", FOCUS_BAND_WIDTH)
    )
    agg = band_sales(focus, ["category"], "band100", FOCUS_BAND_WIDTH, "price_band_100",
                     units="total_units")
    top = with_dominant(agg, ["category"], "total_sales", "band100", "price_band_100", "dominant_band")
    return top.select("category", "price_band_100", "total_sales", "total_units", "dominant_band")


__all__ = [
    "bill_level",
    "brand_day_night",
    "brand_price_range",
    "cashier_category_price_range",
    "category_day_night",
    "category_price_range",
    "customer_keys",
    "focus_price_bands",
    "product_price_range",
    "segment_summary",
    "store_category_day_night",
    "time_segment_summary",
    "top_customers",
    "top_customers_by_value",
    "top_customers_by_volume",
]
