"""Customer records and the removal of old details against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tillsight import queries
from tillsight.functions import digits_phone, instant_to_local, person_text, sale_instant
from tillsight.plans import customer_records, payments
from tillsight.sources import read_table
from tillsight.sources.raw import RAW_SCHEMA

UTC = dt.timezone.utc


def _line(number, date, name, phone, amount="10", category="Makeup"):
    """A line with a customer made up for the test."""
    return (number, "1", date, "t1", category, "Bloom", "Tint", "100", "1", amount, "1", None, name, phone,
            dt.datetime(2025, 9, 1, tzinfo=UTC))


OLD, NEW = "2025-05-01T10:00:00Z", "2025-09-20T10:00:00Z"
LINES = [
    _line("A/1", OLD, "Ana Roy", "5500000001"), _line("A/2", OLD, "ANA  roy", "5500000002"),
    _line("A/3", NEW, "Bo", "+91 5500000002"),  # keeps all of the above
    _line("A/4", OLD, "Cy", "5500000003"), _line("A/4", OLD, "Cy", "5500000003"),
    _line("A/5", OLD, "cy", None, category="Skincare", amount="50"),  # known by name only
    _line("A/6", OLD, "Nan", "0000000000"), _line("A/7", NEW, "Nan", ""), _line("A/8", "no date", None, None),
]


def test_details_go_with_the_whole_customer(spark):
    raw = spark.createDataFrame(LINES, RAW_SCHEMA)
    found = customer_records.expire_customer_details(raw, dt.date(2025, 10, 1), 90)
    assert found.columns == raw.columns
    kept = Counter((r.number, r.customerName, r.customerMobile) for r in found.collect())
    gone = {"A/4", "A/5", "A/6"}
    assert kept == Counter((r[0], *((None, None) if r[0] in gone else r[12:14])) for r in LINES)


def test_expiry_equals_brute_force_and_repeats_change_nothing(spark, data_root, sf001, scratch):
    for folder in (sf001, f"{data_root}/odd"):
        raw = read_table(spark, folder, "pos_lines")
        day = F.to_date(instant_to_local(F.coalesce(sale_instant("date"), "exported_at"), "Asia/Kolkata"))
        rows = raw.select("*", digits_phone("customerMobile").alias("p"), person_text("customerName").alias("q"), day.alias("day")).collect()
        parent = {}

        def root(x):
            while parent.setdefault(x, x) != x:
                x = parent[x]
            return x

        nodes = [[(k, r[k]) for k in "pq" if r[k] is not None] or [("row", i)] for i, r in enumerate(rows)]
        for n in nodes:
            parent[root(n[0])] = root(n[-1])
        latest = defaultdict(lambda: dt.date.min)
        for n, r in zip(nodes, rows):
            latest[root(n[0])] = max(latest[root(n[0])], r.day)
        old = [(dt.date(2025, 10, 1) - latest[root(n[0])]).days > 90 for n in nodes]
        assert any(old) and not all(old)
        want = Counter(tuple(None if o and c in ("customerName", "customerMobile") else r[c] for c in raw.columns) for o, r in zip(old, rows))
        out = f"{scratch}/{folder.rsplit('/')[-1]}/pos_lines.parquet"
        once = queries.expire_customer_details(spark, folder, out=out)
        assert Counter(map(tuple, once.collect())) == want
        # The second run replaces the lines that it reads.
        again = queries.expire_customer_details(spark, out.rsplit("/", 1)[0], out=out)
        assert Counter(map(tuple, again.collect())) == want


def test_one_record_per_customer(spark):
    raw = spark.createDataFrame(LINES, RAW_SCHEMA)
    from tillsight.plans.cleaning import clean_sales_all_cashiers
    from tillsight.plans.current import current_lines
    from tillsight.plans.customers import customer_identity_clusters

    sales = clean_sales_all_cashiers(current_lines(raw), table_wide_sku=False)
    found = customer_records.customer_master(customer_identity_clusters(raw), raw, sales.where("number != 'A/3'"))
    may = dt.date(2025, 5, 1)
    rows = {r.customer_id: tuple(r)[1:] for r in found.collect()}
    assert rows.pop("5500000001") in [
        (["5500000001", "5500000002"], name, may, may, 2, 20, "Cosmetics") for name in ("ana roy", "bo")]
    assert rows == {"5500000003": (["5500000003"], "cy", may, may, 2, 60, "Skincare")}
    none = customer_records.customer_master(customer_identity_clusters(raw), raw, sales.limit(0)).collect()
    assert {tuple(r)[3:] for r in none} == {(None, None, 0, 0, None)} and len(none) == 2


def test_customer_lines_are_counted_once(spark, sf001):
    table = queries.customer_master(spark, sf001)
    clusters = queries.customer_identity_clusters(spark, sf001)
    assert sorted(p for r in table.collect() for p in r.phones) == sorted(r.phone for r in clusters.collect())
    from tillsight.plans.cleaning import clean_sales_all_cashiers

    sales = clean_sales_all_cashiers(queries.upsert_current_lines(spark, sf001), table_wide_sku=False)
    persons = {r.person for r in customer_records.phone_person_edges(read_table(spark, sf001, "pos_lines")).collect()}
    lines = sales.select(digits_phone("customerMobile").alias("p"), person_text("customerName").alias("q"), "totalAmount").collect()
    want = sum(r.totalAmount or 0 for r in lines if r.p or (r.q and r.q in persons))
    assert table.agg(F.sum("spend")).first()[0] == want


def test_every_payment_counts_once_per_store(spark, sf001):
    found = queries.tender_mix_by_store(spark, sf001)
    paid = read_table(spark, sf001, "bill_payments").dropDuplicates(["number", "tender", "amount", "paid_at", "reference"])
    assert found.agg(F.sum("payments"), F.sum("amount")).first() == paid.agg(F.count("*"), F.sum("amount")).first()
    shares = found.groupBy("store_code", "week_start").agg(F.sum("share").alias("s")).where("s IS NOT NULL").collect()
    assert all(r.s == pytest.approx(1) for r in shares)


def test_a_payment_takes_store_and_week_from_its_bill(spark):
    raw = spark.createDataFrame([("B/1", "z"), ("B/1", "a"), ("B/1", "a"), ("", "a"), ("B/2", "A ")], "number string, billed_by string")
    roster = spark.createDataFrame([("a", "S1", "UTC"), ("z", "S2", "UTC")], "cashier_id string, store_code string, time_zone string")
    sunday = dt.datetime(2025, 6, 8, 20, tzinfo=UTC)  # already Monday in India
    rows = [(1, "B/1", " cash", 30, sunday, None), (2, "B/1", " cash", 30, sunday, None), (3, "B/1", "UPI", 10, sunday, "r"),
            (4, "", "UPI", 5, sunday, None), (5, "B/2", "UPI", -5, sunday, None)]
    paid = spark.createDataFrame(rows, "payment_id long, number string, tender string, amount int, paid_at timestamp, reference string")
    found = payments.tender_mix_by_store(paid.withColumn("amount", paid.amount.cast("decimal(14,2)")), raw, roster)
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("S1", dt.date(2025, 6, 2), "CASH", 1, 30, 0.75), ("S1", dt.date(2025, 6, 2), "UPI", 1, 10, 0.25),
        (None, dt.date(2025, 6, 9), "UPI", 2, 0, None)], key=str)


def test_every_unmatched_text_gets_a_suggestion(spark, sf001):
    found = {r.raw_category: r for r in queries.category_text_review(spark, sf001).collect()}
    want = {r.raw_category: r.lines for r in queries.normalize_category(spark, sf001).where("label IS NULL").collect()}
    assert {k: r.lines for k, r in found.items()} == want and all(r.suggested_label for r in found.values())
