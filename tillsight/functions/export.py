"""Rendering report cells as spreadsheet text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.functions.text import col_of, ustrip
from tillsight.settings import BLANK_CELL_TEXTS


def cell_text(c: Column | str) -> Column:
    """Cell as stripped text; missing values and NaN-like words become ''."""
    s = ustrip(col_of(c).cast("string"))
    return F.when(s.isNull() | s.isin(*BLANK_CELL_TEXTS), F.lit("")).otherwise(s)
