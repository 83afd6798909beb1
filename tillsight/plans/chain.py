"""Chain-wide reports over the cleaned lines of every cashier.

They take the output of ``clean_sales_all_cashiers`` (or of the per-store
cleaning, for reports in store time) and aggregate before any window, so
windows only ever see already-reduced rows: one per day, band, product or
customer-day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions import band_label, day_part_of_hour
from tillsight.operators import TOTAL, bills, sum0, top_k, with_time_segment
from tillsight.operators.running import running_sum
from tillsight.plans.reports import segment_summary
from tillsight.settings import BAND_WIDTH


def store_time_segment_summary(store_sales: DataFrame) -> DataFrame:
    """Bills, sales and mean bill value per store and segment, with day and
    night judged in each store's own time zone. A bill is (store, number)."""
    b = with_time_segment(bills(store_sales, ["store_code"]))
    return segment_summary(b, ["store_code"])


def daily_category_sales(sales: DataFrame) -> DataFrame:
    """Lines, distinct bills, sales and units per local day and category."""
    return (
        sales.where(F.col("date").isNotNull())
        .groupBy(F.to_date("date").alias("sale_date"), "category")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("number").alias("bills"),
            sum0("totalAmount").alias("total_sales"),
            sum0("quantity").alias("units_sold"),
        )
    )


def hourly_sales_profile(sales: DataFrame) -> DataFrame:
    """Lines, sales and units by local hour of day and category."""
    return (
        sales.where(F.col("date").isNotNull())
        .groupBy(F.hour("date").cast("int").alias("hour"), "category")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            sum0("totalAmount").alias("total_sales"),
            sum0("quantity").alias("units_sold"),
        )
        .select("hour", "category", day_part_of_hour("hour").alias("day_night"),
                "lines", "total_sales", "units_sold")
    )


def rolling_7day_category_sales(daily: DataFrame) -> DataFrame:
    """Each category's daily sales over a gap-free calendar from its first to
    its last sale day, with the trailing seven-day total.

    The calendar is generated per category from its date range, so its size
    is categories x days, independent of the number of lines.
    """
    span = daily.groupBy("category").agg(F.min("sale_date").alias("d0"), F.max("sale_date").alias("d1"))
    calendar = span.select("category", F.explode(F.sequence("d0", "d1")).alias("sale_date"))
    filled = calendar.join(daily.select("category", "sale_date", "total_sales"), ["category", "sale_date"], "left")
    filled = filled.withColumn("total_sales", F.coalesce("total_sales", F.lit(0)).cast(TOTAL))
    w = Window.partitionBy("category").orderBy("sale_date").rowsBetween(-6, 0)
    return filled.select("category", "sale_date", "total_sales",
                         F.sum("total_sales").over(w).cast(TOTAL).alias("sales_7d"))


def week_over_week_category_growth(daily: DataFrame) -> DataFrame:
    """Weekly (Monday-start) sales per category with the previous week's
    sales and the relative change."""
    weekly = daily.groupBy(
        "category", F.trunc("sale_date", "week").alias("week_start")
    ).agg(F.sum("total_sales").cast(TOTAL).alias("total_sales"))
    prev = weekly.select(
        "category",
        F.date_add("week_start", 7).alias("week_start"),
        F.col("total_sales").alias("prev_sales"),
    )
    out = weekly.join(prev, ["category", "week_start"], "left")
    growth = F.when(
        F.col("prev_sales") != 0,
        (F.col("total_sales") - F.col("prev_sales")).cast("double") / F.col("prev_sales").cast("double"),
    )
    return out.select("category", "week_start", "total_sales", "prev_sales", growth.alias("growth"))


def sales_rollup_category_brand_daypart(sales: DataFrame) -> DataFrame:
    """Sales and units at four levels: category-brand-day part, category-brand,
    category, and overall, from one ROLLUP aggregate."""
    level = (
        F.when(F.grouping_id() == 0, "detail")
        .when(F.grouping_id() == 1, "brand")
        .when(F.grouping_id() == 3, "category")
        .otherwise("all")
    )
    return sales.rollup("category", "brand", "day_night").agg(
        level.alias("level"),
        F.count(F.lit(1)).alias("lines"),
        sum0("totalAmount").alias("total_sales"),
        sum0("quantity").alias("units_sold"),
    ).select("level", "category", "brand", "day_night", "lines", "total_sales", "units_sold")


def brand_share_in_category(sales: DataFrame) -> DataFrame:
    """Each brand's sales, share of its category and rank within it."""
    per_brand = sales.groupBy("category", "brand").agg(sum0("totalAmount").alias("total_sales"))
    cat_total = F.sum("total_sales").over(Window.partitionBy("category"))
    rank = F.row_number().over(
        Window.partitionBy("category").orderBy(F.desc("total_sales"), F.asc("brand"))
    )
    return per_brand.select(
        "category", "brand", "total_sales",
        F.when(cat_total != 0, F.col("total_sales").cast("double") / cat_total.cast("double")).alias("share"),
        rank.cast("int").alias("position"),
    )


def _product_sales(sales: DataFrame) -> DataFrame:
    return sales.groupBy("category", "brand", "name").agg(
        sum0("totalAmount").alias("total_sales"), sum0("quantity").alias("units_sold")
    )


def top_products_per_category(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k best-selling (brand, name) products of each category."""
    ranked = top_k(_product_sales(sales), ["category"],
                   [F.desc("total_sales"), F.asc("brand"), F.asc("name")], k, position="position")
    return ranked.select("category", "brand", "name", "total_sales", "units_sold",
                         F.col("position").cast("int"))


def product_abc_classes(sales: DataFrame, a_share: float = 0.8, b_share: float = 0.95) -> DataFrame:
    """A/B/C class of each product by the cumulative share of its category's
    sales taken by the products before it in descending order of sales."""
    prod = sales.groupBy("category", "brand", "name").agg(sum0("totalAmount").alias("total_sales"))
    ranked = running_sum(prod, ["category"], [F.desc("total_sales"), F.asc("brand"), F.asc("name")], "total_sales")
    total = F.col("total").cast("double")
    before = (F.col("upto") - F.col("total_sales")).cast("double") / total
    klass = F.when(before < a_share, "A").when(before < b_share, "B").otherwise("C")
    return ranked.select("category", "brand", "name", "total_sales",
                         F.when(total > 0, F.col("upto").cast("double") / total).alias("cum_share"),
                         F.when(total > 0, klass).alias("abc_class"))


def monthly_top_price_band(sales: DataFrame) -> DataFrame:
    """Each category's best-selling 50-rupee band per local month, with its
    share of the category's banded sales that month."""
    banded = (
        sales.where(F.col("date").isNotNull() & F.col("band_lo").isNotNull())
        .groupBy(F.trunc(F.to_date("date"), "month").alias("month"), "category", "band_lo")
        .agg(sum0("totalAmount").alias("total_sales"))
    )
    per_month = banded.groupBy("month", "category").agg(
        F.max(F.struct(F.col("total_sales"), (-F.col("band_lo")).alias("neg_lo"))).alias("best"),
        F.sum("total_sales").alias("_all"),
    )
    top_lo = -F.col("best.neg_lo")
    return per_month.select(
        "month", "category",
        band_label(top_lo, BAND_WIDTH).alias("top_price_range"),
        F.col("best.total_sales").cast(TOTAL).alias("top_sales"),
        F.when(F.col("_all") != 0, F.col("best.total_sales").cast("double") / F.col("_all").cast("double")).alias("share"),
    )


def weekday_hour_heatmap(sales: DataFrame) -> DataFrame:
    """Bills and sales by weekday (1 = Monday) and local hour of the bill's
    first line, over bills of every cashier; hours 6-8 are kept."""
    b = bills(sales).where(F.col("date").isNotNull())
    return b.groupBy(
        (F.weekday("date") + 1).cast("int").alias("weekday"), F.hour("date").cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("bills"), F.sum("totalAmount").cast(TOTAL).alias("total_sales"))


def returns_by_category(sales: DataFrame) -> DataFrame:
    """Returned units and refunds per category against its gross sales."""
    q, a = F.col("quantity"), F.col("totalAmount")
    agg = sales.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when((q < 0) | (a < 0), 1)).alias("return_lines"),
        (-sum0(F.when(q < 0, q))).cast(TOTAL).alias("returned_units"),
        (-sum0(F.when(a < 0, a))).cast(TOTAL).alias("refunded"),
        sum0(F.when(a > 0, a)).alias("gross_sales"),
    )
    rate = F.when(F.col("gross_sales") != 0, F.col("refunded").cast("double") / F.col("gross_sales").cast("double"))
    return agg.withColumn("return_rate", rate)


def bill_day_part_splits(sales: DataFrame) -> DataFrame:
    """Bills whose lines fall into more than one day part, with the part of
    the earliest dated line (OTHER when no line has a time)."""
    b = (
        sales.where(F.col("number").isNotNull())
        .groupBy("number")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("day_night").cast("int").alias("parts"),
            F.min(F.when(F.col("date").isNotNull(), F.struct("date", "day_night"))).alias("_first"),
            sum0("totalAmount").alias("total"),
        )
    )
    return b.where(F.col("parts") >= 2).select(
        "number", "lines", "parts",
        F.coalesce(F.col("_first.day_night"), F.lit("OTHER")).alias("first_part"),
        "total",
    )


def store_daily_sales(store_sales: DataFrame) -> DataFrame:
    """Lines, bills, sales and mean bill value per store and local sale day,
    with the day taken in each store's own time zone. Lines without a time
    are left out; a bill is a distinct non-NULL number within the store."""
    per_day = (
        store_sales.where(F.col("date").isNotNull())
        .groupBy("store_code", F.to_date("date").alias("sale_date"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("number").alias("bills"),
            sum0("totalAmount").alias("total_sales"),
        )
    )
    avg = F.when(F.col("bills") > 0, F.col("total_sales").cast("double") / F.col("bills"))
    return per_day.withColumn("avg_bill_value", avg)
