"""Golden tests: every report over the twelve-line edge fixture."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.edge_fixture import CASHIER, ZONE, edge_raw
from tillsight.plans import reports
from tillsight.plans.cleaning import clean_sales
from tillsight.plans.daily import export_view


def _txt(v) -> str:
    if v is None:
        return ""
    if isinstance(v, Decimal):
        s = format(v.normalize(), "f")
        return s
    if isinstance(v, float):
        return format(v, "g")
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    return str(v)


def _lines(df) -> list[str]:
    return [";".join(_txt(v) for v in row) for row in df.collect()]


@pytest.fixture(scope="module")
def sales(spark):
    return clean_sales(edge_raw(spark), CASHIER, ZONE).cache()


def test_clean_rows(sales):
    rows = sales.orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [str(i) for i in range(1, 9)]
    assert [_txt(r.date) for r in rows] == [
        "2024-03-01 09:00:00", "2024-03-01 19:00:00", "2024-03-01 18:59:00", "2024-03-02 05:59:00",
        "2024-03-02 06:00:00", "", "2024-03-01 19:30:00", "2024-03-01 11:30:00",
    ]
    assert [r.day_night for r in rows] == ["DAY", "NIGHT", "DAY", "NIGHT", "OTHER", "OTHER", "NIGHT", "DAY"]
    assert [r.category for r in rows] == [
        "Skincare", "Skincare", "Cosmetics", "Cosmetics", "Cosmetics", "Bags", "Beverages", "Teddy"]
    assert [r.price_range for r in rows] == [
        "[100, 150)", "[50, 100)", "[0, 50)", "[150, 200)", "[0, 50)", "[300, 350)", None, "[500, 550)"]
    assert [r.sku for r in rows] == ["120", "", "", "77", "78", "79", "80", "81"]
    assert rows[0].revenue == Decimal("200")
    assert rows[7].quantity is None and rows[7].totalAmount is None


def test_product_price_range(sales):
    got = sorted(_lines(reports.product_price_range(sales)))
    assert got == sorted([
        "Bags;Cora;Pouch;[300, 300);300;1",
        "Beverages;Dune;Chips;[-50, 0);-10;1",
        "Cosmetics;Bloom;Liner;[0, 50);200;10",
        "Cosmetics;Bloom;Tint;[0, 150);249;3",
        "Skincare;Aura;Serum;[100, 100);200;2",
        "Skincare;Aura;Toner;[50, 50);200;4",
        "Teddy;Elm;Bear;[500, 500);0;0",
    ])


def test_category_price_range_in_band_order(sales):
    got = _lines(export_view("Category_PriceRange", reports.category_price_range(sales)))
    assert got == [
        "Bags;[300, 350);300;1;[300, 350)",
        "Cosmetics;[0, 50);299;12;[0, 50)",
        "Cosmetics;[150, 200);150;1;[0, 50)",
        "Skincare;[50, 100);200;4;[50, 100)",
        "Skincare;[100, 150);200;2;[50, 100)",
        "Teddy;[500, 550);0;0;[500, 550)",
    ]


def test_brand_reports_insert_brand(sales):
    cat = {tuple(r.split(";")) for r in _lines(reports.category_price_range(sales))}
    brand = {tuple(r.split(";")) for r in _lines(reports.brand_price_range(sales))}
    assert {(r[0],) + r[2:] for r in brand} == cat


def test_category_day_night(sales):
    got = sorted(_lines(reports.category_day_night(sales)))
    assert got == sorted([
        "Cosmetics;[0, 50);99;0;2;0;99;[150, 200)",
        "Cosmetics;[150, 200);0;150;0;1;150;[150, 200)",
        "Skincare;[50, 100);0;200;0;4;200;[50, 100)",
        "Skincare;[100, 150);200;0;2;0;200;[50, 100)",
        "Teddy;[500, 550);0;0;0;0;0;[500, 550)",
    ])


def test_top_customers(sales):
    assert _lines(reports.top_customers_by_value(sales).orderBy("category", "total_value")) == [
        "Cosmetics;oneil;99", "Cosmetics;5550002;150", "Skincare;asha - 5550001;400"]
    assert sorted(_lines(reports.top_customers_by_volume(sales))) == sorted([
        "Cosmetics;oneil;2", "Cosmetics;5550002;1", "Skincare;asha - 5550001;6"])


def test_bills_and_segments(sales):
    assert sorted(_lines(reports.bill_level(sales))) == [
        "B1;2024-03-01 09:00:00;400;09AM-07PM",
        "B2;2024-03-01 18:59:00;99;09AM-07PM",
        "B3;2024-03-02 05:59:00;150;07PM-06AM",
        "B6;2024-03-01 19:30:00;-10;07PM-06AM",
    ]
    assert sorted(_lines(reports.time_segment_summary(sales))) == [
        "07PM-06AM;2;140;70", "09AM-07PM;2;499;249.5"]


def test_focus_price_bands(sales):
    assert sorted(_lines(reports.focus_price_bands(sales))) == sorted([
        "Cosmetics;[0, 100);299;12;[0, 100)",
        "Cosmetics;[100, 200);150;1;[0, 100)",
        "Skincare;[0, 100);200;4;[0, 100)",
        "Skincare;[100, 200);200;2;[0, 100)",
    ])


def test_repeated_line_counts_twice(spark):
    from tests.edge_fixture import ROWS

    s = clean_sales(edge_raw(spark, ROWS + [ROWS[0]]), CASHIER, ZONE)
    got = {r.category: r.total_sales for r in reports.category_price_range(s).collect() if r.price_range == "[100, 150)"}
    assert got["Skincare"] == Decimal("400")


def test_day_only_keeps_night_columns(spark):
    from tests.edge_fixture import ROWS

    s = clean_sales(edge_raw(spark, [ROWS[0]]), CASHIER, ZONE)
    rows = reports.category_day_night(s).collect()
    assert len(rows) == 1 and rows[0].total_sales_night == 0 and rows[0].units_sold_night == 0
