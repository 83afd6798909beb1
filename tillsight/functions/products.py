"""Product code expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.functions.text import col_of, ustrip


def canonical_sku(c: Column | str) -> Column:
    """Canonical product code: NULL becomes '', surrounding white space goes,
    one trailing '.0' goes, then every leading zero goes ('0' gives '').

    The input is referenced once, so an expensive input (such as the
    table-wide choice between two code columns) is evaluated once per row.
    """
    s = ustrip(F.coalesce(col_of(c), F.lit("")))
    return F.ltrim(F.regexp_replace(s, r"\.0\z", ""), F.lit("0"))
