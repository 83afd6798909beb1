"""Unit tests of the column expressions on small inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillsight import functions as tf


def _map(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.o for r in df.select("i", expr(F.col("v")).alias("o")).orderBy("i").collect()]


def test_category_rules(spark):
    texts = ["cabbage", "Lifestyle", "delivery menu", "make up", "gift\nbag", " SKIN care ", "Makeup Bag",
             "Snack Food", "Cosmétiques", " Teddy ", "live\rmenu", None]
    assert _map(spark, texts, tf.category_label) == [
        "Bags", "Style Studio", "Live Menu", None, None, "Skincare", "Bags", "Beverages", None, "Teddy",
        "Live Menu", None]


def test_canonical_sku(spark):
    vals = ["00012345", "12345", "00012345.0", "0", "10.00", "0.5", "10.0", None, " 007 "]
    assert _map(spark, vals, tf.canonical_sku) == ["12345", "12345", "12345", "", "10.00", ".5", "10", "", "7"]


def test_parse_decimal(spark):
    vals = ["499", "499.00", "-10", "1,299", "n/a", "₹", "", " 5", "0.5", "12d", "NaN", "inf", None]
    assert _map(spark, vals, tf.parse_decimal) == [
        Decimal("499"), Decimal("499"), Decimal("-10"), None, None, None, None, None, Decimal("0.5"),
        None, None, None, None]


def test_sale_local_time(spark):
    vals = ["2024-03-01T03:30:00Z", "2024-03-01 03:30:00", "2024-03-01T09:00:00+05:30", "2024-03-01T03:30:00-01:00",
            "01/03/2024 09:00", "2024-02-30 01:00:00", "#VALUE!", "2024-03-01T03:30:00.5Z", None]
    got = _map(spark, vals, lambda c: tf.sale_local_time(c, "Asia/Kolkata"))
    assert got == [dt.datetime(2024, 3, 1, 9, 0), dt.datetime(2024, 3, 1, 9, 0), dt.datetime(2024, 3, 1, 9, 0),
                   dt.datetime(2024, 3, 1, 10, 0), None, None, None, None, None]


def test_sale_time_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = _map(spark, ["2024-03-10T07:30:00Z"], lambda c: tf.sale_local_time(c, "Asia/Kolkata"))
        assert got == [dt.datetime(2024, 3, 10, 13, 0)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize(
    "name,phone,expected",
    [
        ("Asha Rao", "5550001", "asha - 5550001"),
        ("O'Neil J", None, "oneil"),
        ("José A", None, "jos"),
        ("Nan", "5550003", "5550003"),
        ("None", None, "none"),
        ("Unknown", None, None),
        ("123", " 5550002 ", "5550002"),
        (None, "nan", None),
        ("  ", "None", None),
    ],
)
def test_customer_display(spark, name, phone, expected):
    df = spark.createDataFrame([(name, phone)], "n string, p string")
    assert df.select(tf.customer_display("n", "p").alias("d")).first().d == expected


def test_day_parts(spark):
    df = spark.createDataFrame([(h,) for h in range(24)] + [(None,)], "h int")
    got = [r.d for r in df.select(tf.day_part_of_hour("h").alias("d")).collect()]
    assert got[:6] == ["NIGHT"] * 6 and got[6:9] == ["OTHER"] * 3
    assert got[9:19] == ["DAY"] * 10 and got[19:24] == ["NIGHT"] * 5 and got[24] == "OTHER"


def test_bands(spark):
    df = spark.createDataFrame([(Decimal("49.99"),), (Decimal("50"),), (Decimal("-0.01"),), (Decimal("0"),)],
                               "p decimal(18,4)")
    got = [r.l for r in df.select(tf.band_label(tf.band_lo("p", 50), 50).alias("l")).collect()]
    assert got == ["[0, 50)", "[50, 100)", None, "[0, 50)"]


def test_cell_text(spark):
    vals = ["nan", "NaN", "<NA>", "None", "NaT", "inf", "-inf", " x ", None]
    assert _map(spark, vals, tf.cell_text) == ["", "", "", "", "", "", "", "x", ""]


def test_phone_digits_and_person(spark):
    assert _map(spark, ["+91 98765 43210", "0000000000", "12345", None], tf.digits_phone) == [
        "9876543210", None, None, None]
    assert _map(spark, ["  Asha   RAO ", "None", "", "unknown"], tf.person_text) == ["asha rao", None, None, None]
