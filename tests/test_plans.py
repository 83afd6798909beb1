"""Physical-plan properties: no Python in the report paths, windows always
partitioned, and the cashier filter pushed into the Parquet scan."""

from __future__ import annotations

import pytest

from tillsight import queries

REPORTS = [
    "clean_sales",
    "product_price_range",
    "category_price_range",
    "brand_price_range",
    "category_day_night",
    "brand_day_night",
    "top_customers_by_value",
    "top_customers_by_volume",
    "bill_level",
    "time_segment_summary",
    "focus_price_bands",
    "cashier_category_price_range",
    "store_category_day_night",
    "daily_category_sales",
    "rolling_7day_category_sales",
    "product_abc_classes",
    "customer_rfm",
    "upsert_current_lines",
    "bill_payment_reconciliation",
    "catalog_price_deviation",
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_and_partitioned_windows(spark, sf0001, name):
    plan = _plan(getattr(queries, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)
    for line in plan.splitlines():
        if "windowspecdefinition(" in line:
            spec = line.split("windowspecdefinition(", 1)[1]
            assert not spec.startswith("specifiedwindowframe") and not spec.startswith("ORDER"), line


def test_cashier_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(queries.category_price_range(spark, sf0001, cashier="pks-till-01"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "EqualTo(billed_by,pks-till-01)" in scan


def test_only_needed_columns_are_read(spark, sf0001):
    plan = _plan(queries.time_segment_summary(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "customerName" not in scan and "sku" not in scan
