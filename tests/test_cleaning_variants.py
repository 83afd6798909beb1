"""Variants of the edge fixture: product code fallback, blank brand,
header spacing, one focus category only."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.edge_fixture import CASHIER, ROWS, ZONE, edge_raw
from tillsight.plans import cleaning, daily


def _skus(df):
    return [r.sku for r in df.orderBy(F.col("line_no").cast("int")).collect()]


def test_sku_falls_back_to_code_when_no_kept_line_has_one(spark):
    rows = [r[:9] + [""] + r[10:] for r in ROWS]
    got = cleaning.clean_sales(edge_raw(spark, rows), CASHIER, ZONE)
    assert _skus(got) == ["C1", "C2", "C3", "C3", "C4", "C5", "C6", "C7"]


def test_sku_of_a_dropped_line_does_not_prevent_the_fallback(spark):
    rows = [r[:9] + ["" if i != 8 else "120"] + r[10:] for i, r in enumerate(ROWS)]
    got = cleaning.clean_sales(edge_raw(spark, rows), CASHIER, ZONE)
    assert _skus(got)[0] == "C1"


def test_sku_without_code_column_keeps_own_codes(spark):
    got = cleaning.clean_sales(edge_raw(spark), CASHIER, ZONE)
    assert _skus(got)[:3] == ["120", "", ""]


def test_sku_map_reports_the_fallback_source(spark):
    rows = [r[:9] + [""] + r[10:] for r in ROWS]
    got = {r.raw_sku: (r.sku, r.lines) for r in cleaning.sku_map(edge_raw(spark, rows), CASHIER).collect()}
    assert got["C3"] == ("C3", 2)


def test_blank_brand_is_a_value(spark):
    rows = [r[:4] + [" "] + r[5:] for r in ROWS[:1]]
    got = cleaning.clean_sales(edge_raw(spark, rows), CASHIER, ZONE).collect()
    assert len(got) == 1 and got[0].brand == " "


def test_quarantine_and_kept_lines_partition_the_cashier(spark):
    raw = edge_raw(spark)
    kept = cleaning.clean_sales(raw, CASHIER, ZONE).count()
    q = cleaning.quarantine(raw, CASHIER)
    reasons = sorted(r.reason for r in q.collect())
    assert kept + len(reasons) == 11
    assert reasons == ["bad_price", "missing_brand", "unknown_category"]


def test_stage_counts_never_grow(spark):
    got = {r.stage: r.rows for r in cleaning.stage_counts(edge_raw(spark), CASHIER).collect()}
    assert got == {"raw": 12, "cashier": 11, "required": 9, "category": 8}


def test_one_focus_category_lists_empty_top5_of_the_other(spark, scratch):
    rows = [r for r in ROWS if r[3] not in ("Makeup", "cosmetics", "Cosmetics")]
    meta = daily.run_daily_reports(spark, edge_raw(spark, rows), scratch, CASHIER, ZONE,
                                   dt.datetime(2024, 3, 3, 0, 30))
    counts = {r.tab: r.rows for r in meta.collect()}
    assert counts["Top5_Cosmetics_Value"] == 0 and counts["Top5_Skincare_Value"] == 1
    assert counts["Cosmetics_PriceBands"] == 2
