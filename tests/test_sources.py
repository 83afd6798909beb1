"""Reading raw exports: text only, empty cells as NULL, validation."""

from __future__ import annotations

import pytest

from tillsight.sources import RawInputError, read_export, validate_raw


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_export_keeps_text_and_strips_headers(spark, scratch):
    p = f"{scratch}/export.csv"
    _write(p, 'number, brand ,billed_by,saleUnitPrice,sku\nB1,Aura,till-1,"1,299",00120.0\nB2, ,till-1,,\n')
    df = validate_raw(read_export(spark, p, "csv"))
    assert df.columns == ["number", "brand", "billed_by", "saleUnitPrice", "sku"]
    rows = df.orderBy("number").collect()
    assert rows[0].saleUnitPrice == "1,299" and rows[0].sku == "00120.0"
    assert rows[1].brand == " " and rows[1].saleUnitPrice is None and rows[1].sku is None


def test_rejects_header_only(spark, scratch):
    p = f"{scratch}/empty.csv"
    _write(p, "number,billed_by\n")
    with pytest.raises(RawInputError):
        validate_raw(read_export(spark, p, "csv"))


def test_rejects_missing_cashier_column(spark, scratch):
    p = f"{scratch}/nocashier.csv"
    _write(p, "number,brand\nB1,Aura\n")
    with pytest.raises(RawInputError):
        validate_raw(read_export(spark, p, "csv"))


def test_ingest_round_trip(spark, sf0001, scratch):
    from tillsight import queries

    stored = queries.ingest_raw_lines(spark, sf0001, out=f"{scratch}/raw")
    src = spark.read.parquet(f"{sf0001}/pos_lines.parquet")
    assert stored.count() == src.count()
    assert stored.columns == src.columns
