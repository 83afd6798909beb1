"""Ready-to-run queries over a data folder.

Each function takes a SparkSession and a folder holding the tables as
``<folder>/<table>.parquet`` (``pos_lines``, ``bill_payments``,
``catalog_entries``, ``cashier_roster``, ``category_labels``), plus keyword
parameters with the documented defaults, and returns a lazy DataFrame.
Functions whose job writes tables (ingestion, the daily job, exports, merges)
write under a fresh folder below ``spark.checkpoint.dir`` and return what they
wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillsight.plans import cleaning, daily, reports
from tillsight.settings import DEFAULT_CASHIER, DEFAULT_RUN_AT, DEFAULT_ZONE
from tillsight.sources import fresh_dir, raw_lines, read_table, table_path


def _pos(spark: SparkSession, data_dir: str) -> DataFrame:
    # The scanned pos_lines as stored. Cleaning filters these columns before
    # normalising them, so its filters reach the Parquet reader.
    return read_table(spark, data_dir, "pos_lines")


def _sales(spark: SparkSession, data_dir: str, cashier: str, zone: str) -> DataFrame:
    return cleaning.clean_sales(_pos(spark, data_dir), cashier, zone)


def _report_lines(spark: SparkSession, data_dir: str, cashier: str, zone: str) -> DataFrame:
    # Reports never read the product code, so they skip the table-wide
    # product code decision and its extra pass over the input.
    return cleaning.clean_sales(_pos(spark, data_dir), cashier, zone, table_wide_sku=False)


# ---------------------------------------------------------------- cleaning

def clean_sales(spark: SparkSession, data_dir: str, cashier: str = DEFAULT_CASHIER,
                zone: str = DEFAULT_ZONE) -> DataFrame:
    """One cashier's raw lines as typed, filtered sales lines."""
    return _sales(spark, data_dir, cashier, zone)


def clean_sales_all_cashiers(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Every named cashier's raw lines cleaned by the same rules at once."""
    return cleaning.clean_sales_all_cashiers(_pos(spark, data_dir), zone)


def normalize_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct till category text with its canonical label and line count."""
    return cleaning.category_map(raw_lines(spark, data_dir))


def canonical_sku(spark: SparkSession, data_dir: str, cashier: str = DEFAULT_CASHIER) -> DataFrame:
    """How each product code on the kept lines becomes its canonical form."""
    return cleaning.sku_map(_pos(spark, data_dir), cashier)


def cleaning_row_counts(spark: SparkSession, data_dir: str, cashier: str = DEFAULT_CASHIER) -> DataFrame:
    """Rows left after each cleaning stage."""
    return cleaning.stage_counts(raw_lines(spark, data_dir), cashier)


def quarantine_rejected_lines(spark: SparkSession, data_dir: str, cashier: str = DEFAULT_CASHIER,
                              out: str | None = None) -> DataFrame:
    """Write the cashier's rejected lines with their first reason to a
    quarantine table and return it."""
    from tillsight.sources.sinks import write_table

    out = out or fresh_dir(spark, "quarantine")
    write_table(cleaning.quarantine(_pos(spark, data_dir), cashier), out)
    return spark.read.parquet(out)


# ------------------------------------------------------- the daily reports

def product_price_range(spark: SparkSession, data_dir: str, cashier: str = DEFAULT_CASHIER,
                        zone: str = DEFAULT_ZONE) -> DataFrame:
    return reports.product_price_range(_report_lines(spark, data_dir, cashier, zone))


def category_price_range(spark: SparkSession, data_dir: str, cashier: str = DEFAULT_CASHIER,
                         zone: str = DEFAULT_ZONE) -> DataFrame:
    return reports.category_price_range(_report_lines(spark, data_dir, cashier, zone))


def brand_price_range(spark: SparkSession, data_dir: str, cashier: str = DEFAULT_CASHIER,
                      zone: str = DEFAULT_ZONE) -> DataFrame:
    return reports.brand_price_range(_report_lines(spark, data_dir, cashier, zone))


def category_day_night(spark: SparkSession, data_dir: str, cashier: str = DEFAULT_CASHIER,
                       zone: str = DEFAULT_ZONE) -> DataFrame:
    return reports.category_day_night(_report_lines(spark, data_dir, cashier, zone))


def brand_day_night(spark: SparkSession, data_dir: str, cashier: str = DEFAULT_CASHIER,
                    zone: str = DEFAULT_ZONE) -> DataFrame:
    return reports.brand_day_night(_report_lines(spark, data_dir, cashier, zone))


def customer_display_keys(spark: SparkSession, data_dir: str, cashier: str = DEFAULT_CASHIER,
                          zone: str = DEFAULT_ZONE) -> DataFrame:
    return reports.customer_keys(_report_lines(spark, data_dir, cashier, zone)).select(
        "category", "customer_display", "lines", "total_value", "total_units"
    )


def top_customers_by_value(spark: SparkSession, data_dir: str, cashier: str = DEFAULT_CASHIER,
                           zone: str = DEFAULT_ZONE, k: int = 5) -> DataFrame:
    return reports.top_customers_by_value(_report_lines(spark, data_dir, cashier, zone), k)


def top_customers_by_volume(spark: SparkSession, data_dir: str, cashier: str = DEFAULT_CASHIER,
                            zone: str = DEFAULT_ZONE, k: int = 5) -> DataFrame:
    return reports.top_customers_by_volume(_report_lines(spark, data_dir, cashier, zone), k)


def bill_level(spark: SparkSession, data_dir: str, cashier: str = DEFAULT_CASHIER,
               zone: str = DEFAULT_ZONE) -> DataFrame:
    return reports.bill_level(_report_lines(spark, data_dir, cashier, zone))


def time_segment_summary(spark: SparkSession, data_dir: str, cashier: str = DEFAULT_CASHIER,
                         zone: str = DEFAULT_ZONE) -> DataFrame:
    return reports.time_segment_summary(_report_lines(spark, data_dir, cashier, zone))


def focus_price_bands(spark: SparkSession, data_dir: str, cashier: str = DEFAULT_CASHIER,
                      zone: str = DEFAULT_ZONE) -> DataFrame:
    return reports.focus_price_bands(_report_lines(spark, data_dir, cashier, zone))


def run_manifest(spark: SparkSession, data_dir: str, cashier: str = DEFAULT_CASHIER,
                 zone: str = DEFAULT_ZONE, run_at: dt.datetime = DEFAULT_RUN_AT) -> DataFrame:
    """The manifest of a daily run over the folder's raw lines."""
    return daily.run_manifest(spark, _pos(spark, data_dir), cashier, zone, run_at)


def daily_sales_reports(spark: SparkSession, data_dir: str, cashier: str = DEFAULT_CASHIER,
                        zone: str = DEFAULT_ZONE, run_at: dt.datetime = DEFAULT_RUN_AT,
                        out: str | None = None) -> DataFrame:
    """Run the daily job, writing every output under ``out``; returns the manifest."""
    out = out or fresh_dir(spark, "daily")
    return daily.run_daily_reports(spark, _pos(spark, data_dir), out, cashier, zone, run_at)


# ----------------------------------------------------------- intake

def ingest_raw_lines(spark: SparkSession, data_dir: str, out: str | None = None,
                     source: str | None = None, fmt: str = "parquet", multiline: bool = True) -> DataFrame:
    """Read a raw export (by default the folder's pos_lines), validate it and
    store it as the raw lines table; returns the stored table."""
    from tillsight.sources import read_export, select_raw, validate_raw, write_table

    df = validate_raw(read_export(spark, source or table_path(data_dir, "pos_lines"), fmt, multiline))
    out = out or fresh_dir(spark, "raw_lines")
    write_table(select_raw(df), out)
    return spark.read.parquet(out)


def upsert_current_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of every bill line across all export batches."""
    from tillsight.plans.current import current_lines

    return current_lines(raw_lines(spark, data_dir))


def export_reports_csv(spark: SparkSession, data_dir: str, cashier: str = DEFAULT_CASHIER,
                       zone: str = DEFAULT_ZONE, run_at: dt.datetime = DEFAULT_RUN_AT,
                       out: str | None = None) -> DataFrame:
    """Run the daily job with delimited-text outputs under ``out``; returns,
    per written output, its name, folder and data row count."""
    from pyspark.sql import functions as F

    out = out or fresh_dir(spark, "daily_csv")
    meta = daily.run_daily_reports(spark, _pos(spark, data_dir), out, cashier, zone, run_at, fmt="csv")
    return meta.select(
        "tab",
        F.concat(F.lit(out.rstrip("/") + "/"), F.col("tab")).alias("path"),
        F.col("rows").cast("bigint").alias("rows"),
    )


# ----------------------------------------------------------- chain-wide

def _all(spark: SparkSession, data_dir: str, zone: str, table_wide_sku: bool = False) -> DataFrame:
    return cleaning.clean_sales_all_cashiers(_pos(spark, data_dir), zone, table_wide_sku)


def _store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    # The store reports never read the product code.
    return cleaning.clean_with_store_zone(_pos(spark, data_dir), read_table(spark, data_dir, "cashier_roster"),
                                          table_wide_sku=False)


def cashier_category_price_range(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return reports.cashier_category_price_range(_all(spark, data_dir, zone))


def store_time_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillsight.plans import chain

    return chain.store_time_segment_summary(_store_sales(spark, data_dir))


def store_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per store and local day, each store in its own time zone."""
    from tillsight.plans import chain

    return chain.store_daily_sales(_store_sales(spark, data_dir))


def store_category_day_night(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.store_category_day_night(_store_sales(spark, data_dir))


def daily_category_sales(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    from tillsight.plans import chain

    return chain.daily_category_sales(_all(spark, data_dir, zone))


def hourly_sales_profile(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    from tillsight.plans import chain

    return chain.hourly_sales_profile(_all(spark, data_dir, zone))


def rolling_7day_category_sales(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    from tillsight.plans import chain

    return chain.rolling_7day_category_sales(chain.daily_category_sales(_all(spark, data_dir, zone)))


def week_over_week_category_growth(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    from tillsight.plans import chain

    return chain.week_over_week_category_growth(chain.daily_category_sales(_all(spark, data_dir, zone)))


def sales_rollup_category_brand_daypart(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    from tillsight.plans import chain

    return chain.sales_rollup_category_brand_daypart(_all(spark, data_dir, zone))


def brand_share_in_category(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    from tillsight.plans import chain

    return chain.brand_share_in_category(_all(spark, data_dir, zone))


def top_products_per_category(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE, k: int = 10) -> DataFrame:
    from tillsight.plans import chain

    return chain.top_products_per_category(_all(spark, data_dir, zone), k)


def product_abc_classes(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    from tillsight.plans import chain

    return chain.product_abc_classes(_all(spark, data_dir, zone))


def monthly_top_price_band(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    from tillsight.plans import chain

    return chain.monthly_top_price_band(_all(spark, data_dir, zone))


def weekday_hour_heatmap(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    from tillsight.plans import chain

    return chain.weekday_hour_heatmap(_all(spark, data_dir, zone))


def returns_by_category(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    from tillsight.plans import chain

    return chain.returns_by_category(_all(spark, data_dir, zone))


def bill_day_part_splits(spark: SparkSession, data_dir: str, cashier: str = DEFAULT_CASHIER,
                         zone: str = DEFAULT_ZONE) -> DataFrame:
    from tillsight.plans import chain

    return chain.bill_day_part_splits(_report_lines(spark, data_dir, cashier, zone))


# ----------------------------------------------------------- feed audits

def unknown_cashier_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillsight.plans import audits

    return audits.unknown_cashier_lines(raw_lines(spark, data_dir), read_table(spark, data_dir, "cashier_roster"))


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillsight.plans import audits

    return audits.duplicate_line_report(read_table(spark, data_dir, "pos_lines"))


def late_lines_by_day(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    from tillsight.plans import audits

    return audits.late_lines_by_day(raw_lines(spark, data_dir), zone)


def cashier_daily_summary(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    from tillsight.plans import audits

    return audits.cashier_daily_summary(_pos(spark, data_dir), zone)


# ----------------------------------------------------------- catalogue

def catalog_current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillsight.plans import catalog

    return catalog.catalog_current_versions(read_table(spark, data_dir, "catalog_entries"))


def catalog_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillsight.plans import catalog

    return catalog.catalog_price_history(read_table(spark, data_dir, "catalog_entries"))


def catalog_price_deviation(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    from tillsight.plans import catalog

    sales = cleaning.clean_sales_with_instant(_pos(spark, data_dir), zone)
    return catalog.catalog_price_deviation(sales, read_table(spark, data_dir, "catalog_entries"))


def unmatched_catalog_lines(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    from tillsight.plans import catalog

    return catalog.unmatched_catalog_lines(_all(spark, data_dir, zone, table_wide_sku=True),
                                           read_table(spark, data_dir, "catalog_entries"))


def product_price_points(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    from tillsight.plans import catalog

    return catalog.product_price_points(_all(spark, data_dir, zone))


def catalog_category_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillsight.plans import catalog

    return catalog.catalog_category_disagreement(raw_lines(spark, data_dir),
                                                 read_table(spark, data_dir, "catalog_entries"))


# ----------------------------------------------------------- payments

def bill_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillsight.plans import payments
    from tillsight.plans.current import current_lines

    return payments.bill_payment_reconciliation(current_lines(raw_lines(spark, data_dir), ["totalAmount"]),
                                                read_table(spark, data_dir, "bill_payments"))


def tender_mix_by_day(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    from tillsight.plans import payments

    return payments.tender_mix_by_day(read_table(spark, data_dir, "bill_payments"), zone)


def tender_mix_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment methods per store and week."""
    from tillsight.plans import payments

    return payments.tender_mix_by_store(read_table(spark, data_dir, "bill_payments"), _pos(spark, data_dir),
                                        read_table(spark, data_dir, "cashier_roster"))


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillsight.plans import payments
    from tillsight.plans.current import current_lines

    return payments.basket_size_distribution(current_lines(raw_lines(spark, data_dir), ["totalAmount"]))


# ----------------------------------------------------------- baskets

def product_pair_counts(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE, min_bills: int = 5) -> DataFrame:
    from tillsight.plans import baskets

    return baskets.product_pair_counts(_all(spark, data_dir, zone), min_bills)


def frequent_itemsets(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE,
                      min_support: float = 0.001) -> DataFrame:
    from tillsight.plans import baskets

    return baskets.frequent_itemsets(_all(spark, data_dir, zone), min_support)


def association_rules(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE,
                      min_support: float = 0.001, min_confidence: float = 0.2) -> DataFrame:
    from tillsight.plans import baskets

    return baskets.association_rules(_all(spark, data_dir, zone), min_support, 5, min_confidence)


# ----------------------------------------------------------- customers

def customer_rfm(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE,
                 as_of: dt.date = dt.date(2025, 10, 1)) -> DataFrame:
    from tillsight.plans import customers

    return customers.customer_rfm(_all(spark, data_dir, zone), as_of)


def customer_cohort_retention(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    from tillsight.plans import customers

    return customers.customer_cohort_retention(_all(spark, data_dir, zone))


def new_vs_returning_customers(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    from tillsight.plans import customers

    return customers.new_vs_returning_customers(_all(spark, data_dir, zone))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillsight.plans import customers

    shared_root_for(spark)
    return customers.customer_identity_clusters(raw_lines(spark, data_dir))


def customer_segments_kmeans(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE, k: int = 4) -> DataFrame:
    from tillsight.plans import learning

    return learning.customer_segments_kmeans(_all(spark, data_dir, zone), k)


# ----------------------------------------------------------- estimates

def approx_daily_distinct_customers(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    from tillsight.plans import approx

    return approx.approx_daily_distinct_customers(_all(spark, data_dir, zone))


def approx_bill_value_quantiles(spark: SparkSession, data_dir: str, cashier: str = DEFAULT_CASHIER,
                                zone: str = DEFAULT_ZONE) -> DataFrame:
    from tillsight.plans import approx

    return approx.approx_bill_value_quantiles(reports.bill_level(_report_lines(spark, data_dir, cashier, zone)))


def approx_top_products(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE, share: float = 0.002) -> DataFrame:
    from tillsight.plans import approx

    return approx.approx_top_products(_all(spark, data_dir, zone), share)


def sampled_lines(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE,
                  fraction: float = 0.01, seed: int = 17) -> DataFrame:
    from tillsight.plans import approx

    return approx.sampled_lines(_all(spark, data_dir, zone, table_wide_sku=True), fraction, seed)


# ----------------------------------------------------------- models and audits

def category_text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillsight.plans import learning

    return learning.category_text_classifier(read_table(spark, data_dir, "category_labels"),
                                             raw_lines(spark, data_dir))


def category_text_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category texts that no rule matches, with a suggestion for staff to confirm."""
    from tillsight.plans import learning

    return learning.category_text_review(read_table(spark, data_dir, "category_labels"), raw_lines(spark, data_dir))


def daily_sales_forecast(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    from tillsight.plans import chain, learning

    return learning.daily_sales_forecast(chain.daily_category_sales(_all(spark, data_dir, zone)))


def bill_total_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillsight.plans.current import bill_totals, current_lines
    from tillsight.plans.outliers import bill_total_outliers as outliers

    return outliers(bill_totals(current_lines(raw_lines(spark, data_dir), ["date", "totalAmount"])))


def shared_root_for(spark: SparkSession) -> str:
    """Make sure the session has a shared checkpoint folder; returns it."""
    from tillsight.sources import shared_root

    return shared_root(spark)


# ----------------------------------------------------------- the sales table

def _stored(df: DataFrame, label: str, out: str | None = None) -> DataFrame:
    """``df`` written as a table that replaces what is at ``out``, read back."""
    from tillsight.sources.sinks import write_table

    out = out or fresh_dir(df.sparkSession, label)
    write_table(df, out)
    return df.sparkSession.read.parquet(out)


def sales_mart(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the chain's sales table, every current line linked to store, product and
    list price, in place of its previous version; returns the stored table."""
    from tillsight.plans import mart

    current = _stored(upsert_current_lines(spark, data_dir), "current_lines")
    return _stored(mart.sales_mart(current, read_table(spark, data_dir, "cashier_roster"),
                                   read_table(spark, data_dir, "catalog_entries")), "sales_mart", out)


def price_change_effect(spark: SparkSession, data_dir: str, days: int = 14) -> DataFrame:
    """Each product's sales before and after every change of its list price."""
    from tillsight.plans import mart

    return mart.price_change_effect(sales_mart(spark, data_dir), read_table(spark, data_dir, "catalog_entries"), days)


# ----------------------------------------------------------- the state of the feed

def sales_restatements(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """How each day's sales changed after the first daily run reported them."""
    from tillsight.plans import feed_health

    return feed_health.sales_restatements(_pos(spark, data_dir), zone)


def till_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which an open till delivered no sales lines."""
    from tillsight.plans import feed_health

    return feed_health.till_feed_gaps(_pos(spark, data_dir), read_table(spark, data_dir, "cashier_roster"))


def till_trading_sessions(spark: SparkSession, data_dir: str, pause: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """When each till was in use, as runs of sales without a long pause."""
    from tillsight.plans import feed_health

    return feed_health.till_trading_sessions(_pos(spark, data_dir), read_table(spark, data_dir, "cashier_roster"), pause)


def export_quality_by_day(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Missing and unreadable values per export day and raw column."""
    from tillsight.plans import feed_health

    return feed_health.export_quality_by_day(_pos(spark, data_dir), zone)


def shareable_sales_lines(spark: SparkSession, data_dir: str, secret: str, out: str | None = None) -> DataFrame:
    """Write a copy of all raw lines for outside analysts, with a token in place of
    customer names and phones; returns the written copy."""
    from tillsight.plans import sharing

    return _stored(sharing.shareable_sales_lines(_pos(spark, data_dir), secret), "shareable_lines", out)


# ----------------------------------------------------------- customers and products, learned

def customer_reach_by_period(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE, out: str | None = None) -> DataFrame:
    """Distinct customers per day, week and month, from daily summaries stored at ``out``."""
    from tillsight.plans import reach

    return reach.reach_by_period(_stored(reach.daily_reach(_all(spark, data_dir, zone)), "daily_reach", out))


def product_recommendations(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE, k: int = 10) -> DataFrame:
    """The ``k`` products to offer each customer, learned from all but the last 28 days."""
    from tillsight.plans import recommend

    known, _ = recommend.customer_products(_all(spark, data_dir, zone))
    return recommend.recommend_products(known, k)


def unmatched_product_suggestions(spark: SparkSession, data_dir: str, min_similarity: float = 0.5) -> DataFrame:
    """Catalogue products named most like those that no catalogue code links."""
    from tillsight.plans import name_match

    return name_match.unmatched_product_suggestions(
        sales_mart(spark, data_dir), read_table(spark, data_dir, "catalog_entries"), min_similarity)


def customer_return_forecast(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Each known customer's chance of buying again within four weeks."""
    from tillsight.plans import demand

    return demand.customer_return_forecast(_all(spark, data_dir, zone))


# ----------------------------------------------------------- demand and customer records

def likely_stockouts(spark: SparkSession, data_dir: str, min_missed: float = 5) -> DataFrame:
    """Products that a store sold regularly and then, for a while, not at all."""
    from tillsight.plans import demand

    return demand.likely_stockouts(sales_mart(spark, data_dir), min_missed)


def sales_change_drivers(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Each month's change in category sales by volume, price and range."""
    from tillsight.plans import demand

    return demand.sales_change_drivers(_all(spark, data_dir, zone))


def customer_master(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE, out: str | None = None) -> DataFrame:
    """Write one record per customer in place of the previous table; returns the stored table."""
    from tillsight.plans import customer_records

    sales = cleaning.clean_sales_all_cashiers(upsert_current_lines(spark, data_dir), zone, table_wide_sku=False)
    clusters = _stored(customer_identity_clusters(spark, data_dir), "customer_clusters")
    return _stored(customer_records.customer_master(clusters, raw_lines(spark, data_dir), sales), "customer_master", out)


def expire_customer_details(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2025, 10, 1), days: int = 90,
                            out: str | None = None) -> DataFrame:
    """Write all lines without the names and phones of customers who stayed away for
    more than ``days`` days; returns the written lines.

    ``out`` may be the stored lines themselves. They are replaced only once a complete
    new copy exists, which holds no removed detail either.
    """
    from tillsight.plans import customer_records

    kept = _stored(customer_records.expire_customer_details(_pos(spark, data_dir), as_of, days), "current_details")
    return _stored(kept, "current_details", out) if out else kept
