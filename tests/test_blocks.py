"""Stored tables read and rewrite live blocks only, however often they changed."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillsight.operators import latest_per_key
from tillsight.sources.blocks import BlockTable


def test_many_merges_leave_one_live_version_of_each_block(spark, scratch):
    table = BlockTable(spark, f"{scratch}/table", "id long, at long")
    assert table.read().collect() == []
    for at in range(15):
        rows = spark.range(at % 3 * 10, at % 3 * 10 + 20, numPartitions=1).select("id", F.lit(at).cast("long").alias("at"))
        rows = rows.withColumn("block", F.floor(F.col("id") / 10))
        table.merge(rows, lambda stored, new: latest_per_key(stored.unionByName(new), ["id", "block"], "at"))
    read = table.read()
    assert {(r.id, r.at) for r in read.collect()} == {(i, (12, 13, 14, 14)[i // 10]) for i in range(40)}
    assert read.count() == 40
    assert len({f.split("block=")[1].split("/")[0] for f in read.inputFiles()}) == len(read.inputFiles()) == 4
    one = table.read(spark.range(2, 3).withColumnRenamed("id", "block"))
    assert len(one.inputFiles()) == 1 and one.count() == 10
    assert table.read(spark.range(9, 10).withColumnRenamed("id", "block")).count() == 0
