"""Customer analytics: recency-frequency-spend, cohorts, new against
returning buyers, and phone numbers that belong to one person."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions import digits_phone, person_text
from tillsight.functions.customers import display_text, has_display
from tillsight.operators import sum0
from tillsight.operators.components import connected_components

DEFAULT_AS_OF = dt.date(2025, 10, 1)


def with_customer(sales: DataFrame) -> DataFrame:
    """Lines that identify a customer, with the display key in ``customer``."""
    return sales.withColumn("customer", display_text("customerName", "customerMobile")).where(
        has_display("customer")
    )


def customer_rfm(sales: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and spend per customer across all categories."""
    c = with_customer(sales)
    return c.groupBy(F.col("customer").alias("customer_display")).agg(
        F.max(F.to_date("date")).alias("last_date"),
        F.count_distinct("number").alias("bills"),
        F.count(F.lit(1)).alias("lines"),
        sum0("totalAmount").alias("spend"),
    ).select(
        "customer_display", "last_date",
        F.datediff(F.lit(as_of), "last_date").cast("int").alias("recency_days"),
        "bills", "lines", "spend",
    )


def customer_days(sales: DataFrame) -> DataFrame:
    # One row per (customer, local day): at most one row per day per
    # customer, however many lines a busy customer key has.
    c = with_customer(sales).where(F.col("date").isNotNull())
    return c.select("customer", F.to_date("date").alias("sale_date")).distinct()


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """Customers per first-purchase month still buying n months later."""
    months = customer_days(sales).select(
        "customer", F.trunc("sale_date", "month").alias("month")
    ).distinct()
    first = F.min("month").over(Window.partitionBy("customer"))
    m = months.withColumn("cohort_month", first)
    m = m.withColumn(
        "months_since",
        ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")).cast("int"),
    )
    counts = m.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_since", "customers",
                         (F.col("customers") / size).cast("double").alias("retention"))


def new_vs_returning_customers(sales: DataFrame) -> DataFrame:
    """Per local day: buying customers, how many buy for the first time and
    how many have bought before."""
    days = customer_days(sales)
    first = F.min("sale_date").over(Window.partitionBy("customer"))
    d = days.withColumn("_first", first)
    return d.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("_first") == F.col("sale_date"), 1)).alias("new_customers"),
    ).withColumn("returning", F.col("customers") - F.col("new_customers"))


def phone_person_edges(raw: DataFrame) -> DataFrame:
    """Distinct (phone, person) pairs seen on the same raw line."""
    return (
        raw.select(digits_phone("customerMobile").alias("phone"), person_text("customerName").alias("person"))
        .where(F.col("phone").isNotNull())
        .distinct()
    )


def customer_identity_clusters(raw: DataFrame) -> DataFrame:
    """Phones linked through shared customer names, transitively: each phone
    with the smallest phone of its connected component and the component size.

    Every phone of a person is linked to the person's smallest phone, which
    connects the same phones as all pairs would. Chains of any length end in
    one cluster.
    """
    edges = phone_person_edges(raw)
    hubs = edges.where(F.col("person").isNotNull()).groupBy("person").agg(F.min("phone").alias("hub"))
    links = edges.join(hubs, "person", "left").select("phone", F.coalesce("hub", "phone").alias("hub"))
    labels = connected_components(links)
    # Component sizes by aggregate and join rather than a window, so that one
    # very large component is counted with partial aggregation, not in one task.
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("phones"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("phone"), F.col("component").alias("cluster"), "phones")
