"""One record per customer, and removing the details of customers who left."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions import digits_phone, instant_to_local, person_text, sale_instant
from tillsight.operators import sum0
from tillsight.operators.components import connected_components
from tillsight.plans.customers import DEFAULT_AS_OF, phone_person_edges
from tillsight.settings import DEFAULT_ZONE


def _who(phone: Column, person: Column) -> Column:
    """What tells whose line it is: the phone or, without one, the person."""
    return F.coalesce(F.concat(F.lit("phone "), phone), F.concat(F.lit("name "), person))


def customer_master(clusters: DataFrame, raw: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per cluster of phones that belong together, with its purchases.

    ``clusters`` gives each phone of ``raw`` its cluster, and ``sales`` holds the
    cleaned current lines. A line belongs to the cluster of its phone or, without a
    phone, to that of its person; lines with neither are left out. Phones of one
    person are always in one cluster, so a line has at most one.
    """
    phones = clusters.select("phone", F.col("cluster").alias("customer_id"))
    persons = phone_person_edges(raw).where("person IS NOT NULL").groupBy("person").agg(
        F.min("phone").alias("phone")).join(phones, "phone")
    nobody = F.lit(None).cast("string")
    owners = phones.select(_who(F.col("phone"), nobody).alias("who"), "customer_id").unionByName(
        persons.select(_who(nobody, F.col("person")).alias("who"), "customer_id"))
    lines = sales.select(
        _who(digits_phone("customerMobile"), person_text("customerName")).alias("who"),
        "number", "category", F.to_date("date").alias("day"), "totalAmount")
    # One row per customer, bill and category, from which both summaries follow.
    bought = lines.join(owners, "who").groupBy("customer_id", "number", "category").agg(
        F.min("day").alias("first"), F.max("day").alias("last"), sum0("totalAmount").alias("spend"))
    totals = bought.groupBy("customer_id").agg(
        F.min("first").alias("first_bought"), F.max("last").alias("last_bought"),
        F.count_distinct("number").alias("bills"), sum0("spend").alias("spend"))
    favourite = bought.groupBy("customer_id", "category").agg(sum0("spend").alias("spent")).groupBy("customer_id").agg(
        F.min(F.struct((-F.col("spent")).alias("rank"), "category"))["category"].alias("top_category"))
    known = phones.groupBy("customer_id").agg(F.sort_array(F.collect_list("phone")).alias("phones"))
    names = persons.groupBy("customer_id").agg(F.min("person").alias("name"))
    found = known.join(names, "customer_id", "left").join(totals, "customer_id", "left").join(favourite, "customer_id", "left")
    return found.select(
        "customer_id", "phones", "name", "first_bought", "last_bought", F.coalesce("bills", F.lit(0)).alias("bills"),
        F.coalesce("spend", F.lit(0)).cast("decimal(28,4)").alias("spend"), "top_category")


def expire_customer_details(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int = 90,
                            zone: str = DEFAULT_ZONE) -> DataFrame:
    """All rows of ``raw``, without the names and phones of customers whose latest
    line is more than ``days`` days before ``as_of``.

    Rows that share a phone or a person belong to one customer, directly or through
    other rows; a row with neither stands alone. Phones and persons are linked by
    their hashes, so the checkpoints of that search hold none of them in clear.
    """
    def old(day: str) -> Column:
        return F.coalesce(F.datediff(F.lit(as_of), day) > days, F.lit(False))

    phone, person = _who(digits_phone("customerMobile"), F.lit(None)), _who(F.lit(None), person_text("customerName"))
    day = F.to_date(instant_to_local(F.coalesce(sale_instant("date"), "exported_at"), zone))
    seen = raw.select(F.md5(phone).alias("a"), F.md5(person).alias("b"), day.alias("day")).groupBy(
        F.coalesce("a", "b").alias("a"), F.coalesce("b", "a").alias("b")).agg(F.max("day").alias("day")).where("a IS NOT NULL")
    members = connected_components(seen.select("a", "b"))
    last = seen.join(members, F.col("a") == F.col("node")).groupBy("component").agg(F.max("day").alias("day"))
    gone = members.join(last.where(old("day")), "component").select(F.col("node").alias("_who"), F.lit(True).alias("_gone"))
    rows = raw.withColumns({"_who": F.md5(F.coalesce(phone, person)), "_day": day}).join(gone, "_who", "left")
    expired = F.coalesce("_gone", F.col("_who").isNull() & old("_day"))
    return rows.select(*[
        F.when(~expired, F.col(c)).alias(c) if c in ("customerName", "customerMobile") else F.col(c) for c in raw.columns])
