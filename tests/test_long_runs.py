"""Results that must not depend on how data arrives, is split or is linked.
All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillsight.functions.parsing import sale_instant
from tillsight.operators.components import connected_components
from tillsight.plans.approx import sampled_lines
from tillsight.plans.baskets import product_pair_counts
from tillsight.plans.customers import customer_identity_clusters
from tillsight.settings import RAW_COLUMNS
from tillsight.sources.raw import RAW_SCHEMA, read_export
from tillsight.streaming import run_dedup


def _lines(spark, rows):
    full = [tuple(r.get(c) for c in RAW_SCHEMA.names) for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


def test_junk_sale_times_are_null(spark):
    texts = ["sale time was not recorde", "2025-05-01T10:00:00+05:30", "2025-05-01T10:00:00+xx:30", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(sale_instant("t").isNull().alias("n")).collect()
    assert [r["n"] for r in got] == [True, False, True, True]


def test_a_long_chain_of_phones_is_one_cluster(spark):
    order = [*range(0, 400, 2), *range(399, 0, -2)]
    phones = [f"{9_000_000_000 + i}" for i in order]
    rows = [{"customerMobile": p, "customerName": f"Person {chr(97 + k // 26)}{chr(97 + k % 26)}"}
            for i, p in enumerate(phones) for k in (i, i + 1)]
    got = customer_identity_clusters(_lines(spark, rows)).collect()
    assert len(got) == 400 and {(r["cluster"], r["phones"]) for r in got} == {("9000000000", 400)}


def test_components_of_odd_links(spark):
    links = spark.createDataFrame([(1, 2), (2, 1), (3, 3), (None, 4), (9, 2), (7, 8)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(1, 1), (2, 1), (9, 1), (3, 3), (7, 7), (8, 7)}
    assert connected_components(links.limit(0)).count() == 0


def test_samples_do_not_depend_on_partitions(spark):
    rows = spark.range(4000).select((F.col("id") % 3000).alias("line"), F.lit(None).cast("string").alias("x"))
    a, b = (sorted(tuple(r) for r in sampled_lines(rows.repartition(n), 0.1).collect()) for n in (2, 7))
    assert a == b and 300 < len(a) < 500 and len(set(a)) < len(a)


def test_pairs_of_large_equal_bills(spark):
    rows = [(f"b{b}", "brand", f"item {i:02}") for b in range(5) for i in range(80)]
    got = product_pair_counts(spark.createDataFrame(rows, "number string, brand string, name string"))
    assert {r["bills"] for r in got.collect()} == {5} and got.count() == 80 * 79 // 2


def test_pairs_are_counted_by_short_numbers_in_all_tasks(spark):
    rows = [(f"b{b}", brand, name) for b in range(5) for brand, name in (("é", "a"), ("b", "z"), ("b", "y"))]
    got = product_pair_counts(spark.createDataFrame(rows, "number string, brand string, name string"))
    assert sorted(tuple(r) for r in got.collect()) == [("b", "y", "b", "z", 5), ("b", "y", "é", "a", 5), ("b", "z", "é", "a", 5)]
    assert "REPARTITION_BY_NUM" in got._jdf.queryExecution().executedPlan().toString()


def test_csv_cells_keep_line_breaks(spark, scratch):
    _lines(spark, [{"number": "1", "category": "gift\nbag"}, {"number": "2", "category": 'a "b", c'}]).write.option(
        "header", True).option("escape", '"').csv(f"{scratch}/csv")
    got = read_export(spark, f"{scratch}/csv", "csv")
    assert {(r["number"], r["category"]) for r in got.collect()} == {("1", "gift\nbag"), ("2", 'a "b", c')}


def test_distinct_lines_of_late_and_repeated_batches(spark, scratch):
    def row(n, day):
        return {"number": n, "exported_at": dt.datetime(2025, 5, 1) + dt.timedelta(days=day)}

    land = f"{scratch}/landing"
    _lines(spark, [row("a", 60), row("b", 0), row("b", 0), row(None, 30)]).repartition(3).write.parquet(f"{land}/1")
    run = lambda: run_dedup(spark, f"{land}/*", f"{scratch}/out", f"{scratch}/checkpoint", files_per_batch=2)
    assert run().count() == 3
    _lines(spark, [row("b", 0), row("c", 1), row("a", 60), {"number": "no time"}]).write.parquet(f"{land}/2")
    assert run().count() == run().count() == 5
    assert run().columns == list(RAW_COLUMNS)
