"""Merging export batches one by one into the stored current table gives the
same table as merging everything at once, in any batch order, also when a
batch is merged twice."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tillsight.plans import current
from tillsight.sources import raw_lines


def test_batch_by_batch_equals_all_at_once(spark, sf0001, scratch):
    raw = raw_lines(spark, sf0001)
    us = F.unix_micros("exported_at")
    lo, hi = raw.agg(F.min(us), F.max(us)).first()
    step = (hi - lo) // 3 + 1
    slot = ((us - F.lit(lo)) / F.lit(step)).cast("int")
    batches = [raw.where(slot == i) for i in range(3)]
    table = f"{scratch}/current"
    # Later batches first, and the middle batch twice, as after a restart.
    for b in [batches[2], batches[1], batches[1], batches[0]]:
        current.merge_batch_into_table(spark, b, table)
    got = current.read_current_table(spark, table)
    want = current.current_lines(raw)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_interrupted_merge_leaves_the_table_and_can_be_repeated(spark, sf0001, scratch):
    raw = raw_lines(spark, sf0001)
    table = f"{scratch}/current"
    current.merge_batch_into_table(spark, raw.where("line_no = '1'"), table)
    before = current.read_current_table(spark, table).count()
    # A merge that stopped after writing rows, and one that stopped within the index.
    spark.range(1).selectExpr("'lost' AS number").write.parquet(f"{table}/rows/run=stopped/block=0")
    index = Path(table, "index")
    (index / "1").mkdir()
    assert current.read_current_table(spark, table).count() == before
    current.merge_batch_into_table(spark, raw, table)
    got, want = current.read_current_table(spark, table), current.current_lines(raw)
    assert sorted(p.name for p in index.iterdir()) == ["0", "1", "2"]
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_unreadable_table_stops_the_merge(spark, sf0001, scratch):
    raw = raw_lines(spark, sf0001)
    table = f"{scratch}/current"
    current.merge_batch_into_table(spark, raw, table)
    for part in Path(table, "index", "0").glob("*.parquet"):
        part.write_bytes(b"made-up damage for this test")
    with pytest.raises(Exception):
        current.merge_batch_into_table(spark, raw.limit(5), table)
    assert [p.name for p in Path(table, "index").iterdir()] == ["0"]


def test_blocks_stay_few_for_numbers_without_a_store(spark):
    numbers = spark.range(20_000).selectExpr("concat('B', id) AS number")
    assert numbers.select(current.storage_block()).distinct().count() <= current.STORE_GROUPS
    in_order = spark.range(20_000).selectExpr("concat('S1/24/', id) AS number")
    assert in_order.select(current.storage_block()).distinct().count() == 2
