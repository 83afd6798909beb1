"""Stored tables of the streaming jobs keep few files, however many tasks write them."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tillsight import streaming
from tillsight.plans import current
from tillsight.settings import RAW_COLUMNS
from tillsight.streaming import jobs
from tillsight.streaming.feed import run_to_end

DAYS = 3


@pytest.fixture()
def landing(spark, scratch):
    """Lines made up for the test, in four files that each span all days."""
    values = {"number": "concat('S/25/', id * 5000)", "line_no": "'1'", "billed_by": "'pks-till-01'", "category": "'skincare'",
              "brand": "'b'", "name": "'n'", "saleUnitPrice": "'10'", "quantity": "'1'", "totalAmount": "'10'",
              "date": f"concat('2025-05-0', 1 + id % {DAYS}, 'T10:00:00Z')",
              "exported_at": f"timestamp'2025-05-01 12:00:00' + make_interval(0, 0, 0, id % {DAYS})"}
    rows = spark.range(120).repartition(4)
    rows.selectExpr(*[f"{values.get(c, 'string(null)')} AS {c}" for c in RAW_COLUMNS]).write.parquet(f"{scratch}/landing")
    return f"{scratch}/landing"


@pytest.fixture()
def many_tasks(spark):
    """Small shuffles stay dealt to many tasks, as large ones are."""
    names = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    usual = {n: spark.conf.get(n) for n in names}
    for n, v in names.items():
        spark.conf.set(n, v)
    yield
    for n, v in usual.items():
        spark.conf.set(n, v)


def test_daily_job_stores_one_file_for_a_day(spark, landing, scratch, many_tasks):
    daily = streaming.run_incremental_daily(spark, landing, f"{scratch}/out", f"{scratch}/ck")
    assert [r.lines for r in daily.collect()] == [120 // DAYS] * DAYS
    assert len(list(Path(scratch).glob("out/lines/sale_day=*/_batch=0/*.parquet"))) == DAYS


def test_bills_of_a_store_share_a_folder(spark, landing, scratch):
    bills = streaming.run_bill_totals(spark, landing, f"{scratch}/out", f"{scratch}/ck")
    assert bills.count() == 120
    assert len(list(Path(scratch).glob("out/bills/rows/run=*/block=*"))) == 1


def test_hourly_sales_keep_few_state_partitions_and_months(spark, landing, scratch, many_tasks):
    hourly = streaming.run_hourly_category_sales(spark, landing, f"{scratch}/out", f"{scratch}/ck")
    assert hourly.agg(F.sum("lines")).first()[0] == 120
    assert len(list(Path(scratch).glob("ck/state/0/[0-9]*"))) == 16
    assert len(list(Path(scratch).glob("out/rows/run=*/block=*"))) == 1
    assert spark.conf.get("spark.sql.shuffle.partitions") == "40"


def test_running_sums_are_updated_once_for_a_batch(spark, landing, scratch, monkeypatch):
    queries = []
    monkeypatch.setattr(jobs, "run_to_end", lambda query: queries.append(query) or run_to_end(query))
    streaming.run_hourly_category_sales(spark, landing, f"{scratch}/out", f"{scratch}/ck")
    spark.read.parquet(landing).withColumn("number", F.lit("S/25/1")).write.mode("append").parquet(landing)
    streaming.run_hourly_category_sales(spark, landing, f"{scratch}/out", f"{scratch}/ck")
    assert [q.lastProgress["stateOperators"][0]["numRowsUpdated"] for q in queries] == [DAYS, DAYS]


def test_payment_matches_keep_few_state_partitions(spark, landing, scratch, many_tasks):
    paid = spark.read.parquet(landing).selectExpr("1L AS payment_id", "number", "'UPI' AS tender", "cast(10 AS decimal(14,2)) AS amount", "exported_at AS paid_at")
    paid.write.parquet(f"{scratch}/paid")
    matches = streaming.run_payment_matches(spark, landing, f"{scratch}/paid", f"{scratch}/out", f"{scratch}/ck")
    assert matches.where("matched").count() == 120
    assert len(list(Path(scratch).glob("ck/state/0/[0-9]*"))) == 16


def test_current_lines_of_a_store_share_a_folder(spark, landing, scratch):
    current.merge_batch_into_table(spark, spark.read.parquet(landing), f"{scratch}/table")
    assert current.read_current_table(spark, f"{scratch}/table").count() == 120
    assert len(list(Path(scratch).glob("table/rows/run=*/block=*"))) == 1


def test_distinct_lines_store_one_file_for_a_day(spark, landing, scratch, many_tasks):
    assert streaming.run_dedup(spark, landing, f"{scratch}/out", f"{scratch}/ck").count() == 120
    assert len(list(Path(scratch).glob("out/exported_day=*/_batch=0/*.parquet"))) == DAYS


def test_a_correction_does_not_rewrite_its_block(spark, landing, scratch):
    lines, table = spark.read.parquet(landing), f"{scratch}/table"
    current.merge_batch_into_table(spark, lines, table)
    written = lambda: {p: spark.read.parquet(str(p)).count() for p in Path(table, "rows").glob("run=*")}
    for day in range(1, current.MERGED_RUNS + 1):
        before = written()
        fixed = lines.where("number = 'S/25/5000'").withColumns({
            "exported_at": F.expr(f"timestamp'2025-06-01' + make_interval(0, 0, 0, {day})"), "totalAmount": F.lit(str(day))})
        current.merge_batch_into_table(spark, fixed, table)
        # The block is merged into one run when it holds enough of them.
        merged = day == current.MERGED_RUNS
        assert [n for p, n in written().items() if p not in before] == [120 if merged else 1]
        now = current.read_current_table(spark, table)
        assert now.count() == 120
        assert [r.totalAmount for r in now.where("number = 'S/25/5000'").collect()] == [str(day)]
    assert current.current_table(spark, table).read().count() == 120
