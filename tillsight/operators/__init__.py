"""Reusable DataFrame building blocks."""

from tillsight.operators.aggregates import (
    TOTAL,
    band_sales,
    bills,
    day_night_sales,
    latest_per_key,
    sum0,
    top_k,
    with_dominant,
    with_time_segment,
)

__all__ = [
    "TOTAL",
    "band_sales",
    "bills",
    "day_night_sales",
    "latest_per_key",
    "sum0",
    "top_k",
    "with_dominant",
    "with_time_segment",
]
