"""Price band expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.functions.text import col_of


def band_lo(price: Column | str, width: int) -> Column:
    """Lower edge of the half-open band [lo, lo + width) holding a price; NULL
    for negative or missing prices, which fall in no band."""
    p = col_of(price)
    return F.when(p >= 0, (F.floor(p / width) * width).cast("bigint"))


def band_label(lo: Column | str, width: int) -> Column:
    """'[lo, hi)' with integer edges; NULL when lo is NULL."""
    lo = col_of(lo)
    return F.concat(F.lit("["), lo.cast("string"), F.lit(", "), (lo + width).cast("string"), F.lit(")"))


def envelope_label(low_price: Column | str, high_price: Column | str, width: int) -> Column:
    """'[a, b)' with a the low price rounded down and b the high price rounded up
    to a multiple of width; may be empty ('[100, 100)') or negative."""
    a = (F.floor(col_of(low_price) / width) * width).cast("bigint")
    b = (F.ceil(col_of(high_price) / width) * width).cast("bigint")
    return F.concat(F.lit("["), a.cast("string"), F.lit(", "), b.cast("string"), F.lit(")"))
