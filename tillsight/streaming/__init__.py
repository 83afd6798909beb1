"""Structured Streaming jobs over the live till feed."""

from tillsight.streaming.feed import read_feed, run_to_end
from tillsight.streaming.jobs import (
    late_line_counts,
    late_lines,
    run_bill_totals,
    run_clean,
    run_dedup,
    run_hourly_category_sales,
    run_incremental_daily,
    run_ingest,
    run_late_alerts,
    run_upsert_current,
)
from tillsight.streaming.payments import run_payment_matches

__all__ = [
    "late_line_counts",
    "late_lines",
    "read_feed",
    "run_bill_totals",
    "run_clean",
    "run_dedup",
    "run_hourly_category_sales",
    "run_incremental_daily",
    "run_ingest",
    "run_late_alerts",
    "run_payment_matches",
    "run_to_end",
    "run_upsert_current",
]
