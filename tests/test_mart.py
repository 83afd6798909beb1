"""The sales table and price changes against rows worked out by hand and brute force."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from tillsight import queries
from tillsight.plans import mart
from tillsight.plans.current import current_lines
from tillsight.sources.raw import RAW_SCHEMA

UTC = dt.timezone.utc
ENTRIES = "entry_id long, product_id long, sku string, code string, mrp decimal(12,2), changed_at timestamp"
T0, T1 = dt.datetime(2025, 5, 1, tzinfo=UTC), dt.datetime(2025, 6, 1, tzinfo=UTC)


def _line(number, line_no, date="2025-05-10T19:00:00Z", till="t1", sku="00012", code=None, exported=T1, amount="90"):
    """A line made up for the test."""
    return (number, line_no, date, till, "Makeup", "Bloom", "Tint", "100", "1", amount, sku, code, None, None, exported)


LINES = [
    _line("A/1", "1"),
    _line("A/1", "1"),  # sent twice
    _line("A/1", "2", amount="80"),
    _line("A/1", "2", exported=T1 + dt.timedelta(days=1), amount="85"),  # corrected
    _line("A/2", "1", sku="77"),  # two products share this code
    _line("A/3", "1", sku="", code="999"),  # found by the alternate code
    _line("A/4", "1", till="unknown", sku="555", code="888"),  # the alternate code is shared, too
    _line("A/5", "1", date="no date"),
    _line("A/6", "1", date="2025-06-01T00:00:00Z"),  # at the price change
    _line("A/7", "1", date="2025-04-30T23:59:59Z"),  # before the first price
    _line("", "1"),
]
CATALOGUE = [
    (1, 10, "12", "999", Decimal("100.00"), T0), (2, 10, "12", "999", Decimal("120.00"), T1),
    (3, 10, "12", "999", Decimal("120.00"), T1),  # sent twice
    (4, 20, "77", "888", Decimal("5.00"), T0), (5, 30, "0077", "888", Decimal("6.00"), T0),
]


@pytest.fixture()
def tables(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    roster = spark.createDataFrame([("t1", "S1", "Asia/Dubai")], "cashier_id string, store_code string, time_zone string")
    return current_lines(spark.createDataFrame(LINES, RAW_SCHEMA)), roster, spark.createDataFrame(CATALOGUE, ENTRIES)


def test_lines_and_links(tables):
    found = mart.sales_mart(*tables)
    assert found.columns == mart.MART_COLUMNS
    rows = {(r.number, r.line_no): r for r in found.collect()}
    assert {k: (r.store_code, r.product_id, r.list_price) for k, r in rows.items()} == {
        ("A/1", "1"): ("S1", 10, Decimal("100.00")), ("A/1", "2"): ("S1", 10, Decimal("100.00")),
        ("A/2", "1"): ("S1", None, None), ("A/3", "1"): ("S1", 10, Decimal("100.00")),
        ("A/4", "1"): (None, None, None), ("A/5", "1"): ("S1", 10, None),
        ("A/6", "1"): ("S1", 10, Decimal("120.00")), ("A/7", "1"): ("S1", 10, None)}
    assert rows["A/1", "2"].totalAmount == 85
    # 19:00 UTC is the next day in India but not in Dubai.
    assert rows["A/1", "1"].sale_date == dt.date(2025, 5, 10)
    assert rows["A/4", "1"].sale_date == dt.date(2025, 5, 11)
    assert rows["A/7", "1"].sale_date == dt.date(2025, 5, 1)
    assert rows["A/5", "1"].sale_date is None


def test_linking_neither_drops_nor_doubles(spark, sf001, data_root):
    for folder in (sf001, f"{data_root}/odd"):
        table = queries.sales_mart(spark, folder)
        current = queries.upsert_current_lines(spark, folder)
        from tillsight.plans.cleaning import kept_lines

        assert table.count() == table.select("number", "line_no").distinct().count() == kept_lines(current, None).count()


def _brute_effect(lines, changes, days):
    width = dt.timedelta(days=days)
    by_product = defaultdict(list)
    for r in lines:
        by_product[r.product_id].append(r)
    out = []
    for c in changes:
        sums = {"before": [Decimal(0), Decimal(0)], "after": [Decimal(0), Decimal(0)]}
        for r in by_product[c.product_id]:
            if r.sold_at and c.changed_at - width <= r.sold_at < c.changed_at + width:
                part = sums["before" if r.sold_at < c.changed_at else "after"]
                part[0] += r.quantity or 0
                part[1] += r.totalAmount or 0
        out.append((c.product_id, c.changed_at, c.old_price, c.new_price, sums["before"][0], sums["after"][0], sums["before"][1], sums["after"][1]))
    return sorted(out)


@pytest.mark.parametrize("days", [14, 60])
def test_price_changes_equal_brute_force(spark, sf001, days):
    """With 60 days the windows of neighbouring changes overlap."""
    entries = spark.read.parquet(f"{sf001}/catalog_entries.parquet")
    table = queries.sales_mart(spark, sf001)
    found = mart.price_change_effect(table, entries, days)
    changes = mart.price_changes(entries).collect()
    assert len(changes) > 20
    assert sorted(tuple(r) for r in found.collect()) == _brute_effect(table.collect(), changes, days)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_a_change_without_sales_keeps_its_row(tables):
    current, roster, entries = tables
    table = mart.sales_mart(current.where("number = 'A/2'"), roster, entries)
    (row,) = mart.price_change_effect(table, entries).collect()
    assert (row.product_id, row.old_price, row.new_price, row.units_before, row.sales_after) == (10, 100, 120, 0, 0)
