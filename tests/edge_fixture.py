"""A twelve-line raw export that pins down the cleaning edge cases.

Names, phones and bill numbers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillsight.sources.raw import RAW_SCHEMA, as_raw_lines

CASHIER = "till-1"
ZONE = "Asia/Kolkata"

HEADER = ["number", "date", "billed_by", "category", "brand", "name", "saleUnitPrice", "quantity",
          "totalAmount", "sku", "code", "customerName", "customerMobile"]

ROWS = [
    ["B1", "2024-03-01T03:30:00Z", "till-1", " SKIN care ", "Aura", "Serum", "100", "2", "200", "00120.0", "C1", "Asha Rao", "5550001"],
    ["B1", "2024-03-01T13:30:00Z", "till-1", "Skincare", "Aura", "Toner", "50", "4", "200", "0", "C2", "asha!", " 5550001 "],
    ["B2", "2024-03-01T13:29:00Z", "till-1", "Makeup", "Bloom", "Tint", "49.5", "2", "99", "", "C3", "O'Neil J", ""],
    ["B3", "2024-03-02T00:29:00Z", "till-1", "cosmetics", "Bloom", "Tint", "150", "1", "150", "77", "C3", "123", "5550002"],
    ["B4", "2024-03-02T00:30:00Z", "till-1", "Cosmetics", "Bloom", "Liner", "20", "10", "200", "78", "C4", "Unknown", ""],
    ["B5", "not a date", "till-1", "Makeup Bag", "Cora", "Pouch", "300", "1", "300", "79", "C5", "", ""],
    ["B6", "2024-03-01T14:00:00Z", "till-1", "Snack Food", "Dune", "Chips", "-10", "1", "-10", "80", "C6", "", ""],
    ["", "2024-03-01T06:00:00Z", "till-1", "Teddy", "Elm", "Bear", "500", "x", "", "81", "C7", "", ""],
    ["B1", "2024-03-01T03:00:00Z", "till-2", "Skincare", "Aura", "Serum", "100", "1", "100", "120", "C1", "", ""],
    ["B7", "2024-03-01T06:00:00Z", "till-1", "Stationery", "Fern", "Pen", "10", "1", "10", "82", "C8", "", ""],
    ["B8", "2024-03-01T06:00:00Z", "till-1", "Jewellery", "", "Ring", "900", "1", "900", "83", "C9", "", ""],
    ["B9", "2024-03-01T06:00:00Z", "till-1", "Fragrance", "Gale", "Mist", "1,299", "1", "1299", "84", "C10", "", ""],
]

EXPORTED = dt.datetime(2024, 3, 2, 12, 0, 0)


def edge_raw(spark: SparkSession, rows: list[list[str]] | None = None) -> DataFrame:
    rows = ROWS if rows is None else rows
    data = []
    for i, r in enumerate(rows):
        rec = dict(zip(HEADER, r))
        rec["line_no"] = str(i + 1)
        rec["exported_at"] = EXPORTED
        data.append(tuple(rec.get(f.name) for f in RAW_SCHEMA.fields))
    return as_raw_lines(spark.createDataFrame(data, RAW_SCHEMA))
