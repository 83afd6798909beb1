"""Column expressions used by the cleaning rules and reports.

Each function maps columns to a column and runs inside Spark's generated code;
none calls back into Python per row.
"""

from tillsight.functions.bands import band_label, band_lo, envelope_label
from tillsight.functions.categories import category_key, category_label
from tillsight.functions.customers import (
    customer_display,
    digits_phone,
    first_name,
    person_text,
    phone_text,
)
from tillsight.functions.dayparts import day_part, day_part_of_hour, hour_start, time_segment
from tillsight.functions.export import cell_text
from tillsight.functions.parsing import (
    MONEY,
    instant_to_local,
    parse_decimal,
    sale_instant,
    sale_local_time,
    utc_to_instant,
)
from tillsight.functions.products import canonical_sku
from tillsight.functions.text import empty_to_null, first_line, ustrip

__all__ = [
    "MONEY",
    "band_label",
    "band_lo",
    "canonical_sku",
    "category_key",
    "category_label",
    "cell_text",
    "customer_display",
    "day_part",
    "day_part_of_hour",
    "digits_phone",
    "empty_to_null",
    "envelope_label",
    "first_line",
    "first_name",
    "hour_start",
    "instant_to_local",
    "parse_decimal",
    "person_text",
    "phone_text",
    "sale_instant",
    "sale_local_time",
    "time_segment",
    "ustrip",
    "utc_to_instant",
]
