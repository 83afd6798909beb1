"""Defaults and fixed vocabularies shared by every job."""

from __future__ import annotations

import datetime as _dt

# Till whose lines the single-cashier daily job reports on when none is given.
DEFAULT_CASHIER = "pks-till-01"

# Time zone in which sale times are shown when a job uses one fixed zone.
DEFAULT_ZONE = "Asia/Kolkata"

# Nominal run time stamped on a manifest when the caller gives none, so that
# two runs over the same input produce identical outputs.
DEFAULT_RUN_AT = _dt.datetime(2025, 10, 1, 0, 30, 0)

# Columns of a raw till export, in export order. Every column except
# exported_at is free text as typed at the till.
RAW_TEXT_COLUMNS = [
    "number",
    "line_no",
    "date",
    "billed_by",
    "category",
    "brand",
    "name",
    "saleUnitPrice",
    "quantity",
    "totalAmount",
    "sku",
    "code",
    "customerName",
    "customerMobile",
]
RAW_COLUMNS = RAW_TEXT_COLUMNS + ["exported_at"]

# Category rules, applied in this order to the cleaned category text; the
# first pattern found anywhere in the text gives the label.
CATEGORY_RULES = [
    ("jewel", "Jewellery"),
    ("bag", "Bags"),
    ("cosmetic|makeup", "Cosmetics"),
    ("skin", "Skincare"),
    ("f&b|food|beverage", "Beverages"),
    ("live.*menu", "Live Menu"),
    ("snack", "Snack Spot"),
    ("frag", "Fragrances"),
    ("style", "Style Studio"),
    ("croch", "Crochet"),
    ("tedd", "Teddy"),
]

# The eleven canonical categories.
CATEGORIES = [label for _, label in CATEGORY_RULES]

# Categories that get the customer and 100-rupee band reports.
FOCUS_CATEGORIES = ["Skincare", "Cosmetics"]

# Width in rupees of the price bands of the band reports.
BAND_WIDTH = 50

# Width in rupees of the bands of the focus-category report.
FOCUS_BAND_WIDTH = 100

# How many customers the top-customer reports keep per category.
TOP_CUSTOMERS = 5

# Day parts by local hour: [9, 19) is day, [19, 24) and [0, 6) are night.
DAY_START_HOUR = 9
NIGHT_START_HOUR = 19
NIGHT_END_HOUR = 6
DAY, NIGHT, OTHER = "DAY", "NIGHT", "OTHER"

# Labels of the bill time segments, which use the same hours as the day parts.
DAY_SEGMENT, NIGHT_SEGMENT = "09AM-07PM", "07PM-06AM"

# Phone and name texts that mean "not given".
MISSING_TEXTS = ["nan", "None", ""]

# Cell texts that the delimited-text export writes as blank.
BLANK_CELL_TEXTS = ["nan", "NaN", "<NA>", "None", "NaT", "inf", "-inf"]
