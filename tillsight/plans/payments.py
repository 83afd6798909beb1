"""Payments against bills: reconciliation, tender mix and basket sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions import instant_to_local, parse_decimal, ustrip
from tillsight.operators import sum0
from tillsight.settings import DEFAULT_ZONE

PAID = "decimal(24,2)"


def bill_payment_reconciliation(current: DataFrame, payments: DataFrame) -> DataFrame:
    """Each bill number found in the lines or the payments, with what was
    billed, what was paid and a status: orphan, unpaid, matched, short, over.

    Both sides are reduced to one row per number before a full outer join.
    """
    billed = current.groupBy("number").agg(
        sum0(F.coalesce(parse_decimal("totalAmount"), F.lit(0))).alias("billed")
    )
    paid = (
        payments.dropDuplicates(["number", "tender", "amount", "paid_at", "reference"])
        .groupBy("number")
        .agg(F.sum("amount").cast(PAID).alias("paid"), F.count(F.lit(1)).alias("payments"))
    )
    j = billed.join(paid, "number", "full_outer")
    b, p = F.col("billed"), F.col("paid")
    status = (
        F.when(b.isNull(), "orphan")
        .when(p.isNull(), "unpaid")
        .when(p == b, "matched")
        .when(p < b, "short")
        .otherwise("over")
    )
    return j.select("number", "billed", "paid", F.coalesce("payments", F.lit(0)).alias("payments"),
                    status.alias("status"))


def tender_name(c) -> F.Column:
    """Tender spelled one way: stripped and upper-cased, UNKNOWN when missing."""
    return F.coalesce(F.upper(ustrip(c)), F.lit("UNKNOWN"))


def tender_mix_by_day(payments: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Payments, amount and refunds per local pay day and tender."""
    return payments.groupBy(
        F.to_date(instant_to_local("paid_at", zone)).alias("pay_date"),
        tender_name(F.col("tender")).alias("tender"),
    ).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast(PAID).alias("amount"),
        F.count(F.when(F.col("amount") < 0, 1)).alias("refunds"),
    )


def tender_mix_by_store(payments: DataFrame, raw: DataFrame, roster: DataFrame) -> DataFrame:
    """Payments, amount and share of each tender per store and local week.

    A payment belongs to the till that wrote its bill. Bills are reduced to one till
    each before they meet the payments, so a bill's lines never multiply them.
    """
    tills = roster.select(F.col("cashier_id").alias("billed_by"), "store_code", "time_zone")
    found = raw.where("number != ''").select("number", "billed_by").join(tills, "billed_by")
    by_bill = found.groupBy("number").agg(F.min(F.struct("billed_by", "store_code", "time_zone")).alias("till"))
    once = payments.dropDuplicates(["number", "tender", "amount", "paid_at", "reference"]).join(by_bill, "number", "left")
    local = instant_to_local("paid_at", F.coalesce("till.time_zone", F.lit(DEFAULT_ZONE)))
    sums = once.groupBy(
        F.col("till.store_code").alias("store_code"), F.to_date(F.trunc(F.to_date(local), "week")).alias("week_start"),
        tender_name(F.col("tender")).alias("tender"),
    ).agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(PAID).alias("amount"))
    total = F.sum("amount").over(Window.partitionBy("store_code", "week_start")).cast("double")
    return sums.withColumn("share", F.col("amount").cast("double") / F.nullif(total, F.lit(0.0)))


def basket_size_distribution(current: DataFrame) -> DataFrame:
    """How many bills have each number of current lines, their share of all
    bills and their mean value."""
    per_bill = current.groupBy("number").agg(
        F.count(F.lit(1)).alias("basket_size"),
        F.sum(F.coalesce(parse_decimal("totalAmount"), F.lit(0))).alias("value"),
    )
    sizes = per_bill.groupBy("basket_size").agg(
        F.count(F.lit(1)).alias("bills"), F.avg(F.col("value").cast("double")).alias("avg_value")
    )
    # The total is summed over the size rows (one per basket size), so the
    # bills are not aggregated a second time.
    all_bills = F.sum("bills").over(Window.partitionBy(F.lit(1)))
    return sizes.select("basket_size", "bills", (F.col("bills") / all_bills).cast("double").alias("share"), "avg_value")
