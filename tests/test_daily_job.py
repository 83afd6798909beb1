"""The daily job: one cleaning, every output replaced, manifest, failures."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.edge_fixture import CASHIER, ROWS, ZONE, edge_raw
from tillsight.plans import daily
from tillsight.plans.daily import OUTPUT_ORDER, ReportFailure, run_daily_reports

RUN_AT = dt.datetime(2024, 3, 3, 0, 30, 0)


def test_job_writes_every_output_and_manifest(spark, scratch):
    meta = run_daily_reports(spark, edge_raw(spark), scratch, CASHIER, ZONE, RUN_AT)
    rows = {r.tab: r for r in meta.collect()}
    assert set(rows) == {"RunMetadata", *OUTPUT_ORDER}
    assert rows["RunMetadata"].rows is None and rows["RunMetadata"].run_at == "2024-03-03 00:30:00"
    assert rows["Category_PriceRange"].rows == 6 and rows["Category_PriceRange"].cols == 5
    assert rows["Top5_Skincare_Value"].rows == 1 and rows["Top5_Cosmetics_Volume"].rows == 2
    for tab in OUTPUT_ORDER:
        assert spark.read.parquet(f"{scratch}/{tab}").count() == rows[tab].rows


def test_rerun_replaces_outputs(spark, scratch):
    run_daily_reports(spark, edge_raw(spark), scratch, CASHIER, ZONE, RUN_AT)
    run_daily_reports(spark, edge_raw(spark), scratch, CASHIER, ZONE, RUN_AT)
    assert spark.read.parquet(f"{scratch}/Category_PriceRange").count() == 6
    assert spark.read.parquet(f"{scratch}/RunMetadata").count() == 13


def test_no_surviving_line_fails_before_writing(spark, scratch):
    with pytest.raises(ReportFailure):
        run_daily_reports(spark, edge_raw(spark), scratch, "nobody", ZONE, RUN_AT)
    import os

    assert not os.path.exists(f"{scratch}/RunMetadata")


def test_no_focus_lines_empties_focus_outputs(spark, scratch):
    rows = [r for r in ROWS if r[3] not in ("Skincare", " SKIN care ", "Makeup", "cosmetics", "Cosmetics")]
    meta = run_daily_reports(spark, edge_raw(spark, rows), scratch, CASHIER, ZONE, RUN_AT)
    tabs = {r.tab for r in meta.collect()}
    assert "Cosmetics_PriceBands" not in tabs and "Top5_Skincare_Value" not in tabs
    assert spark.read.parquet(f"{scratch}/Cosmetics_PriceBands").count() == 0


def test_failing_report_does_not_stop_the_others(spark, scratch, monkeypatch):
    def broken(sales):
        raise ValueError("made-up failure for the test")

    monkeypatch.setattr(daily.reports, "brand_price_range", broken)
    with pytest.raises(ReportFailure, match="Brand_PriceRange"):
        run_daily_reports(spark, edge_raw(spark), scratch, CASHIER, ZONE, RUN_AT)
    meta = spark.read.parquet(f"{scratch}/RunMetadata")
    assert meta.where(F.col("tab") == "Brand_PriceRange").count() == 0
    assert spark.read.parquet(f"{scratch}/Category_PriceRange").count() == 6


def test_lazy_manifest_matches_written_one(spark, scratch):
    written = run_daily_reports(spark, edge_raw(spark), scratch, CASHIER, ZONE, RUN_AT)
    lazy = daily.run_manifest(spark, edge_raw(spark), CASHIER, ZONE, RUN_AT)
    assert sorted(written.collect()) == sorted(lazy.collect())


def test_csv_export_blanks_missing_values(spark, scratch):
    run_daily_reports(spark, edge_raw(spark), scratch, CASHIER, ZONE, RUN_AT, fmt="csv")
    text = spark.read.text(f"{scratch}/Product_PriceRange").collect()
    assert text[0].value == "category,brand,name,price_range,total_sales,units_sold"
    assert "Bags,Cora,Pouch,\"[300, 300)\",300.0000,1.0000" in [r.value for r in text]
    meta = spark.read.option("header", True).csv(f"{scratch}/RunMetadata").where(F.col("tab") == "RunMetadata")
    r = meta.first()
    assert r.rows is None and r.cols is None
