"""Checks on the raw feed: unknown tills, repeated lines, late exports and
how many lines each till loses to cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions import (
    instant_to_local,
    parse_decimal,
    sale_instant,
    sale_local_time,
    ustrip,
)
from tillsight.functions.categories import has_label
from tillsight.operators import sum0
from tillsight.plans.cleaning import required_filter
from tillsight.sources.raw import as_raw_lines
from tillsight.settings import DEFAULT_ZONE, RAW_COLUMNS


def unknown_cashier_lines(raw: DataFrame, roster: DataFrame) -> DataFrame:
    """Lines and bills per cashier id that is not on the roster, with the
    roster id it most likely means (same text once stripped and lower-cased).

    Lines are reduced to one row per distinct id before meeting the roster,
    so both joins see only a few rows per till.
    """
    per_id = raw.groupBy("billed_by").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("number").alias("bills")
    )
    ids = roster.select(F.col("cashier_id")).distinct()
    unknown = per_id.join(ids, per_id["billed_by"] == ids["cashier_id"], "left_anti")
    guess = ids.select(F.col("cashier_id").alias("suggested_id"))
    return unknown.join(
        guess, F.lower(ustrip(unknown["billed_by"])) == guess["suggested_id"], "left"
    ).select("billed_by", "lines", "bills", "suggested_id")


def duplicate_line_report(raw: DataFrame) -> DataFrame:
    """Raw lines that arrived two or more times with identical content in all
    columns (text compared exactly, NULL equal to NULL), with their copies."""
    return (
        raw.groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def late_lines_by_day(raw: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per local sale day: lines, lines exported over one and over seven days
    after the sale, and the largest export delay in hours."""
    inst = sale_instant("date")
    delay_us = F.unix_micros("exported_at") - F.unix_micros("_inst")
    day_us, week_us = 24 * 3600 * 10**6, 7 * 24 * 3600 * 10**6
    return (
        raw.select(inst.alias("_inst"), "exported_at")
        .where(F.col("_inst").isNotNull())
        .withColumn("_delay", delay_us)
        .groupBy(F.to_date(instant_to_local("_inst", zone)).alias("sale_date"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("_delay") > day_us, 1)).alias("late_1d"),
            F.count(F.when(F.col("_delay") > week_us, 1)).alias("late_7d"),
            (F.max("_delay").cast("double") / 3.6e9).alias("max_delay_hours"),
        )
    )


def cashier_daily_summary(raw: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per till and local sale day: lines received, lines kept by cleaning,
    and the bills and sales of the kept lines."""
    kept = required_filter() & has_label("category")
    amount = parse_decimal(F.when(F.col("_kept"), F.col("totalAmount")))
    # The presence test holds on stored text and on normalised text alike, so
    # it is applied before normalising and reaches the Parquet reader.
    named = as_raw_lines(raw.where(F.col("billed_by").isNotNull() & (F.col("billed_by") != "")))
    return (
        named.withColumn("sale_date", F.to_date(sale_local_time("date", zone)))
        .where(F.col("sale_date").isNotNull())
        .withColumn("_kept", kept)
        .groupBy("billed_by", "sale_date")
        .agg(
            F.count(F.lit(1)).alias("received"),
            F.count(F.when(F.col("_kept"), 1)).alias("kept"),
            F.count_distinct(F.when(F.col("_kept"), F.col("number"))).alias("bills"),
            sum0(amount).alias("total_sales"),
        )
    )
