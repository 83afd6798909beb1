"""Is the till feed complete, readable and on time, and what did lateness change?"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions import instant_to_local, parse_decimal, sale_instant, sale_local_time, utc_to_instant
from tillsight.operators import sum0
from tillsight.plans.cleaning import keep_rule
from tillsight.plans.current import LINE_KEY, mergeable
from tillsight.settings import DEFAULT_ZONE, RAW_TEXT_COLUMNS

REPORT_TIME = dt.time(0, 30)  # UTC, when the daily run starts


def report_deadline(sale_date: Column) -> Column:
    """When the first daily run after a sale date starts."""
    minutes = REPORT_TIME.hour * 60 + REPORT_TIME.minute
    return utc_to_instant(F.timestamp_add("MINUTE", F.lit(minutes), F.date_add(sale_date, 1).cast("timestamp_ntz")))


def sales_restatements(raw: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per sale date, lines and sales as first reported and as known now.

    All versions of a bill line meet in one row, in the order in which they replace
    each other. A version counts as current if none follows, and as reported if the
    first daily run after its own sale date saw it and no later one. Both states thus
    come from one pass, and repeated rows collapse before they are shuffled.
    """
    version = F.struct(
        F.col("exported_at").alias("at"), F.to_date(sale_local_time("date", zone)).alias("day"),
        F.coalesce(keep_rule(), F.lit(False)).alias("kept"), parse_decimal("totalAmount").alias("sales"))
    lines = mergeable(raw).groupBy(*LINE_KEY).agg(F.sort_array(F.collect_set(version)).alias("versions"))
    states = F.transform("versions", lambda v, i: v.withField("next", F.get("versions", i + 1)["at"]).withField(
        "current", i == F.size("versions") - 1))
    each = lines.select(F.explode(states).alias("v")).select("v.*").where("kept AND day IS NOT NULL")
    deadline = report_deadline(F.col("day"))
    seen = (F.col("at") <= deadline) & (F.col("next").isNull() | (F.col("next") > deadline))
    counted = each.withColumn("reported", seen).where("reported OR current")
    sums = counted.groupBy(F.col("day").alias("sale_date")).agg(
        F.count_if("reported").alias("reported_lines"), F.count_if("current").alias("current_lines"),
        sum0(F.when(F.col("reported"), F.col("sales"))).alias("reported_sales"),
        sum0(F.when(F.col("current"), F.col("sales"))).alias("current_sales"))
    return sums.withColumn("change", (F.col("current_sales") - F.col("reported_sales")).cast("decimal(28,4)"))


def _till_lines(raw: DataFrame, roster: DataFrame) -> DataFrame:
    """Lines of roster tills that have a sale instant, with the till's columns."""
    tills = roster.select(F.col("cashier_id").alias("billed_by"), "cashier_id", "store_code", "time_zone")
    return raw.select("billed_by", "number", sale_instant("date").alias("sold_at")).where(
        F.col("sold_at").isNotNull()).join(tills, "billed_by")


def till_feed_gaps(raw: DataFrame, roster: DataFrame) -> DataFrame:
    """The longest runs of days on which an open till delivered no sales line.

    Lines are first reduced to one row per till and day. A gap lies between two
    neighbouring days with sales, or between one of them and the edge of the days on
    which the till was expected: from its opening to its closing, within the span of
    the whole feed.
    """
    days = _till_lines(raw, roster).select(
        "cashier_id", F.to_date(instant_to_local("sold_at", F.col("time_zone"))).alias("day")).distinct()
    span = days.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    expected = roster.select(
        "cashier_id", "store_code", F.greatest("opened_on", span.select("first").scalar()).alias("start"),
        F.least("closed_on", span.select("last").scalar()).alias("end")).where("start <= end")
    sold = expected.join(days, "cashier_id").where("day BETWEEN start AND end").select("cashier_id", "store_code", "day")
    edges = expected.select("cashier_id", "store_code", F.explode(F.array(F.date_sub("start", 1), F.date_add("end", 1))).alias("day"))
    following = F.lead("day").over(Window.partitionBy("cashier_id").orderBy("day"))
    gaps = sold.unionByName(edges).withColumn("next", following).where(F.datediff("next", "day") > 1)
    return gaps.select("cashier_id", "store_code", F.date_add("day", 1).alias("gap_start"), F.date_sub("next", 1).alias("gap_end"),
                       (F.datediff("next", "day") - 1).cast("long").alias("days"))


def till_trading_sessions(raw: DataFrame, roster: DataFrame, pause: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Unbroken runs of sales per till: a session ends when ``pause`` passes without one.

    Sales are compared day by day, so a busy till is shared between tasks. Each day
    takes over the last sale and the running session of the days before it.
    """
    lines = _till_lines(raw, roster).select(
        "cashier_id", "store_code", "sold_at", F.nullif("number", F.lit("")).alias("number")).distinct()
    lines = lines.withColumn("day", F.floor(F.unix_micros("sold_at") / 86_400_000_000))
    till = Window.partitionBy("cashier_id").orderBy("day")
    last = lines.groupBy("cashier_id", "day").agg(F.max("sold_at").alias("last")).select(
        "cashier_id", "day", F.lag("last").over(till).alias("last_before"))
    today = Window.partitionBy("cashier_id", "day").orderBy("sold_at", "number")
    before = F.coalesce(F.lag("sold_at").over(today), "last_before")
    quiet = F.unix_micros("sold_at") - F.unix_micros(before) >= pause // dt.timedelta(microseconds=1)
    marked = lines.join(last, ["cashier_id", "day"]).withColumn("start", F.when(before.isNull() | quiet, F.col("sold_at")))
    running = marked.groupBy("cashier_id", "day").agg(F.max("start").alias("start")).select(
        "cashier_id", "day", F.max("start").over(till.rowsBetween(Window.unboundedPreceding, -1)).alias("start_before"))
    started = F.coalesce(F.max("start").over(today.rowsBetween(Window.unboundedPreceding, 0)), "start_before")
    return marked.join(running, ["cashier_id", "day"]).withColumn("started_at", started).groupBy(
        "cashier_id", "store_code", "started_at").agg(
        F.max("sold_at").alias("ended_at"), F.count_distinct("number").alias("bills"))


def export_quality_by_day(raw: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Missing and unreadable values per export day and raw text column.

    One aggregate counts every column in a single pass; its few rows are then turned
    into one row per column.
    """
    readers = {"date": sale_instant} | dict.fromkeys(["saleUnitPrice", "quantity", "totalAmount"], parse_decimal)
    counts = []
    for name in RAW_TEXT_COLUMNS:
        missing = F.coalesce(F.col(name) == "", F.lit(True))
        bad = F.count_if(~missing & readers[name](name).isNull()) if name in readers else F.lit(0).cast("long")
        counts.append(F.struct(F.lit(name).alias("column_name"), F.count_if(missing).alias("missing"), bad.alias("unreadable")))
    days = raw.groupBy(F.to_date(instant_to_local("exported_at", zone)).alias("export_date")).agg(
        F.count(F.lit(1)).alias("lines"), F.array(*counts).alias("columns"))
    return days.select("export_date", "lines", F.inline("columns")).select(
        "export_date", "column_name", "lines", "missing", "unreadable")
