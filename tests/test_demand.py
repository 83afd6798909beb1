"""Stock-outs, drivers of change and return chances against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from tillsight import queries
from tillsight.plans import demand
from tillsight.plans.chain import daily_category_sales
from tillsight.plans.cleaning import clean_sales_all_cashiers
from tillsight.plans.customers import customer_days
from tillsight.sources import read_table


def _stockouts(lines, min_missed):
    trading, sold = defaultdict(set), defaultdict(lambda: defaultdict(float))
    for r in lines:
        if r.store_code and r.sale_date:
            trading[r.store_code].add(r.sale_date)
            if r.product_id is not None and (r.quantity or 0) > 0:
                sold[r.store_code, r.product_id][r.sale_date] += float(r.totalAmount or 0)
    out = []
    for (store, product), days in sold.items():
        span = sorted(d for d in trading[store] if d >= min(days))
        run = []
        for day in [*span, None]:
            if day is not None and day not in days:
                run.append(day)
                continue
            if run and len(run) * len(days) >= min_missed * len(span):
                out.append((store, product, run[0], run[-1], len(run), pytest.approx(len(run) * sum(days.values()) / len(span))))
            run = []
    return sorted(out, key=lambda r: r[:3])


@pytest.mark.parametrize("min_missed", [1, 5])
def test_stockouts_equal_brute_force(spark, sf001, min_missed):
    mart = queries.sales_mart(spark, sf001)
    found = sorted((tuple(r) for r in demand.likely_stockouts(mart, min_missed).collect()), key=lambda r: r[:3])
    assert found and found == _stockouts(mart.collect(), min_missed)


def test_a_gap_at_the_end_and_days_without_trade(spark):
    day = [dt.date(2025, 5, d) for d in (1, 2, 3, 10, 11)]  # closed from the 4th to the 9th
    rows = [("S", d, 1, 1.0, 8.0) for d in day[:2]] + [("S", d, 2, 1.0, 1.0) for d in day] + [
        ("S", day[3], 1, -1.0, -8.0), ("S", None, 1, 1.0, 8.0), (None, day[4], 1, 1.0, 8.0), ("S", day[0], None, 1.0, 8.0)]
    mart = spark.createDataFrame(rows, "store_code string, sale_date date, product_id long, quantity double, totalAmount double")
    assert [tuple(r) for r in demand.likely_stockouts(mart, 1).collect()] == [("S", 1, day[2], day[4], 3, 3 * 16 / 5)]
    assert demand.likely_stockouts(mart.limit(0)).count() == 0


def test_effects_add_up_and_sales_equal_the_daily_table(spark, sf001):
    sales = clean_sales_all_cashiers(read_table(spark, sf001, "pos_lines"), table_wide_sku=False)
    monthly = defaultdict(int)
    for r in daily_category_sales(sales).collect():
        monthly[r.sale_date.replace(day=1), r.category] += r.total_sales
    rows = demand.sales_change_drivers(sales).collect()
    before = {m: (m - dt.timedelta(days=1)).replace(day=1) for m, _ in monthly}
    assert {(r.month, r.category) for r in rows} == {(m, c) for m, c in monthly if (before[m], c) in monthly}
    for r in rows:
        assert (r.sales, r.prev_sales) == (monthly[r.month, r.category], monthly[before[r.month], r.category])
        assert r.volume_effect + r.price_effect + float(r.range_effect) == pytest.approx(float(r.sales - r.prev_sales), abs=1e-4)


def test_volume_price_and_range(spark):
    may, june, august = (dt.datetime(2025, m, 5) for m in (5, 6, 8))
    rows = [(may, "Bags", None, "a", 100, 10), (june, "Bags", None, "a", 180, 15),  # 5 more at 10, then 30 dearer
            (may, "Bags", "x", "gone", 40, 1), (june, "Bags", "x", "new", 25, 1), (june, "Bags", "x", "returned", -5, -1),
            (august, "Bags", None, "a", 10, 1), (None, "Bags", None, "a", 10, 1)]
    sales = spark.createDataFrame([r[:4] + (float(r[4]), float(r[5])) for r in rows],
                                  "date timestamp_ntz, category string, brand string, name string, totalAmount double, quantity double")
    sales = sales.withColumns({c: sales[c].cast("decimal(18,4)") for c in ("totalAmount", "quantity")})
    (row,) = demand.sales_change_drivers(sales).collect()
    assert tuple(row) == (dt.date(2025, 6, 1), "Bags", 200, 140, 50.0, 30.0, -20)


def test_return_chances_beat_the_mean_and_ignore_later_lines(spark, sf001):
    sales = clean_sales_all_cashiers(read_table(spark, sf001, "pos_lines"), table_wide_sku=False)
    chances = {r.customer_display: r.return_probability for r in demand.customer_return_forecast(sales).collect()}
    days = [tuple(r) for r in customer_days(sales).collect()]
    last = max(d for _, d in days)
    known = {c for c, d in days if d <= last - dt.timedelta(days=28)}
    later = {c for c, d in days if d > last - dt.timedelta(days=28)}
    assert set(chances) == known and all(0 <= p <= 1 for p in chances.values())
    mean = len(known & later) / len(known)
    error = sum((p - (c in later)) ** 2 for c, p in chances.items()) / len(known)
    assert error < mean * (1 - mean)
    kept = sales.where(f"date IS NULL OR to_date(date) = '{last}' OR to_date(date) <= '{last - dt.timedelta(days=28)}'")
    assert {r.customer_display: r.return_probability for r in demand.customer_return_forecast(kept).collect()} == chances
    assert demand.customer_return_forecast(sales.limit(0)).count() == 0
