"""Distinct customers of any period, from one stored summary a day.

A day's summary is a sketch of a few kilobytes that estimates how many distinct
customers it has seen. Sketches of several days combine into one, in which a customer
who bought on many days counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.plans.customers import with_customer

SKETCH_BITS = 14  # 2^14 registers: a standard error of about 0.8 percent


def daily_reach(sales: DataFrame) -> DataFrame:
    """``sale_date`` with the ``sketch`` of its customers, for every day with a sale."""
    return with_customer(sales).where("date IS NOT NULL").groupBy(F.to_date("date").alias("sale_date")).agg(
        F.hll_sketch_agg("customer", F.lit(SKETCH_BITS)).alias("sketch"))


def reach_by_period(days: DataFrame) -> DataFrame:
    """Customers per day, week (from Monday) and month, from daily summaries alone."""
    starts = [F.struct(F.lit(name).alias("period"), start.cast("date").alias("period_start")) for name, start in [
        ("day", F.col("sale_date")), ("week", F.trunc("sale_date", "week")), ("month", F.trunc("sale_date", "month"))]]
    return days.select("sketch", F.inline(F.array(*starts))).groupBy("period", "period_start").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"))
