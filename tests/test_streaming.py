"""Streaming jobs: batch equivalence and restarts without loss or repeats."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.edge_fixture import EXPORTED, HEADER, ROWS
from tillsight import streaming
from tillsight.plans.cleaning import clean_sales
from tillsight.plans.current import bill_totals, current_lines
from tillsight.sources.raw import RAW_SCHEMA, as_raw_lines


def _sorted(rows):
    return sorted(rows, key=repr)


def _frame(spark, rows, exported):
    data = []
    for i, r in enumerate(rows):
        rec = dict(zip(HEADER, r))
        rec["line_no"] = rec.get("line_no") or str(i + 1)
        rec["exported_at"] = exported
        data.append(tuple(rec.get(f.name) for f in RAW_SCHEMA.fields))
    return spark.createDataFrame(data, RAW_SCHEMA)


def _land(spark, landing, name, df):
    df.coalesce(1).write.parquet(f"{landing}/{name}")


def _feed(spark, scratch):
    landing = f"{scratch}/landing"
    first = _frame(spark, ROWS[:6], EXPORTED)
    second = _frame(spark, ROWS[6:] + [ROWS[0]], EXPORTED + dt.timedelta(hours=1))
    _land(spark, landing, "b0", first)
    return landing, first, second


def test_ingest_resumes_without_duplicates(spark, scratch):
    landing, first, second = _feed(spark, scratch)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    assert streaming.run_ingest(spark, f"{landing}/*", out, ckpt).count() == 6
    # A restart with nothing new adds nothing.
    assert streaming.run_ingest(spark, f"{landing}/*", out, ckpt).count() == 6
    _land(spark, landing, "b1", second)
    got = streaming.run_ingest(spark, f"{landing}/*", out, ckpt)
    assert got.count() == 13
    assert got.where(F.col("number") == "").count() == 0


def test_stream_clean_equals_batch_clean(spark, scratch):
    landing, first, second = _feed(spark, scratch)
    _land(spark, landing, "b1", second)
    got = streaming.run_clean(spark, f"{landing}/*", f"{scratch}/out", f"{scratch}/ckpt", "till-1", files_per_batch=1)
    want = clean_sales(as_raw_lines(first.unionByName(second)), "till-1", table_wide_sku=False)
    assert _sorted(got.collect()) == _sorted(want.collect())


def test_dedup_drops_exact_resends_only(spark, scratch):
    landing = f"{scratch}/landing"
    a = _frame(spark, ROWS[:3], EXPORTED)
    _land(spark, landing, "b0", a)
    _land(spark, landing, "b1", a.limit(2))
    fixed = _frame(spark, [ROWS[0][:8] + ["300"] + ROWS[0][9:]], EXPORTED + dt.timedelta(hours=2))
    _land(spark, landing, "b2", fixed)
    got = streaming.run_dedup(spark, f"{landing}/*", f"{scratch}/out", f"{scratch}/ckpt", files_per_batch=1)
    assert got.count() == 4


def test_bill_totals_apply_corrections(spark, scratch):
    landing = f"{scratch}/landing"
    a = _frame(spark, ROWS[:2], EXPORTED)
    _land(spark, landing, "b0", a)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    first = {r.number: r.total for r in streaming.run_bill_totals(spark, f"{landing}/*", out, ckpt).collect()}
    assert str(first["B1"]) == "400.0000"
    fix = ROWS[0][:8] + ["300"] + ROWS[0][9:]
    _land(spark, landing, "b1", _frame(spark, [fix + []], EXPORTED + dt.timedelta(hours=1)))
    got = streaming.run_bill_totals(spark, f"{landing}/*", out, ckpt)
    row = got.where(F.col("number") == "B1").first()
    assert str(row.total) == "500.0000" and row.lines == 2
    both = as_raw_lines(a.unionByName(_frame(spark, [fix], EXPORTED + dt.timedelta(hours=1))))
    want = bill_totals(current_lines(both)).collect()
    assert _sorted(got.collect()) == _sorted(want)


def test_late_alerts_and_incremental_daily(spark, scratch):
    landing = f"{scratch}/landing"
    late = _frame(spark, ROWS[:3], dt.datetime(2024, 3, 5, 0, 0))
    _land(spark, landing, "b0", late)
    alerts = streaming.run_late_alerts(spark, f"{landing}/*", f"{scratch}/a", f"{scratch}/ack")
    assert alerts.count() == 3
    assert {r.sale_date for r in alerts.collect()} == {dt.date(2024, 3, 1)}
    daily = streaming.run_incremental_daily(spark, f"{landing}/*", f"{scratch}/d", f"{scratch}/dck")
    assert {(r.category, r.lines) for r in daily.collect()} == {("Skincare", 2), ("Cosmetics", 1)}


def test_hourly_drops_lines_over_two_days_late(spark, scratch):
    landing = f"{scratch}/landing"
    _land(spark, landing, "b0", _frame(spark, ROWS[:2], dt.datetime(2024, 3, 1, 20, 0)))
    _land(spark, landing, "b1", _frame(spark, [ROWS[2]], dt.datetime(2024, 3, 4, 0, 0)))
    out = f"{scratch}/out"
    got = streaming.run_hourly_category_sales(spark, f"{landing}/*", out, f"{scratch}/ck", files_per_batch=1)
    assert sorted((r.hour_start.hour, r.category, r.lines) for r in got.collect()) == [
        (9, "Skincare", 1), (19, "Skincare", 1)]
    late = streaming.late_line_counts(spark, out).collect()
    assert [(r.category, r.late_lines) for r in late] == [("Cosmetics", 1)]


def test_upsert_stream_keeps_latest_versions(spark, scratch):
    landing = f"{scratch}/landing"
    first = _frame(spark, ROWS[:3], EXPORTED)
    fix = [ROWS[0][:8] + ["300"] + ROWS[0][9:]]
    _land(spark, landing, "b0", first)
    table, ckpt = f"{scratch}/current", f"{scratch}/ck"
    assert streaming.run_upsert_current(spark, f"{landing}/*", table, ckpt).count() == 3
    _land(spark, landing, "b1", _frame(spark, fix, EXPORTED + dt.timedelta(hours=1)))
    _land(spark, landing, "b2", _frame(spark, fix, EXPORTED - dt.timedelta(hours=1)))
    got = streaming.run_upsert_current(spark, f"{landing}/*", table, ckpt, files_per_batch=1)
    row = got.where((F.col("number") == "B1") & (F.col("line_no") == "1")).first()
    assert got.count() == 3 and row.totalAmount == "300" and row.exported_at == EXPORTED + dt.timedelta(hours=1)
