"""Recommendations, name suggestions and customer reach against full comparisons."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tillsight import queries
from tillsight.plans import catalog, name_match, reach, recommend
from tillsight.plans.cleaning import clean_sales_all_cashiers
from tillsight.plans.customers import with_customer

KEYS = ["customer_display", *recommend.PRODUCT]


def test_recommendations_hold_up_against_the_best_sellers(spark, sf001):
    sales = clean_sales_all_cashiers(spark.read.parquet(f"{sf001}/pos_lines.parquet"), table_wide_sku=False)
    known, later = recommend.customer_products(sales)
    offers = recommend.recommend_products(known).cache()
    bought, wanted = defaultdict(set), {tuple(r)[:4] for r in later.collect()}
    sold = Counter()
    for r in known.collect():
        bought[r.customer_display].add(tuple(r)[1:4])
        sold[tuple(r)[1:4]] += r.lines
    popular = [p for p, _ in sorted(sold.items(), key=lambda x: (-x[1], x[0]))]
    baseline = 0
    for customer, own in bought.items():
        baseline += sum((customer, *p) in wanted for p in [p for p in popular if p not in own][:10])
    rows = offers.collect()
    assert baseline >= 200
    assert sum((r.customer_display, r.category, r.brand, r.name) in wanted for r in rows) >= 0.6 * baseline
    ranks = defaultdict(list)
    for r in rows:
        ranks[r.customer_display].append(r["rank"])
        assert (r.category, r.brand, r.name) not in bought[r.customer_display]
    assert len({tuple(r[k] for k in KEYS) for r in rows}) == len(rows)
    assert {c: sorted(v) for c, v in ranks.items()} == {
        c: list(range(1, min(10, len(sold) - len(own)) + 1)) for c, own in bought.items() if len(own) < len(sold)}


def test_few_products_give_few_offers(spark):
    """Made-up purchases: one customer has everything, others lack one or two products."""
    rows = [("all", p, 1) for p in "abc"] + [(f"c{i}", "abc"[i % 3], 2) for i in range(12)]
    bought = spark.createDataFrame(rows, "customer_display string, name string, lines long").selectExpr(
        "customer_display", "'C' AS category", "'B' AS brand", "name", "lines")
    found = recommend.recommend_products(bought, groups=2).collect()
    assert Counter(r.customer_display for r in found) == {f"c{i}": 2 for i in range(12)}
    assert recommend.recommend_products(bought.limit(0)).collect() == []


def _grams(brand, name):
    text = re.sub(r"\s+", " ", f"{brand} {name}" if brand is not None else name).strip().lower()
    return frozenset(text[i : i + 3] for i in range(max(len(text) - 2, 1)))


@pytest.mark.parametrize("least", [0.5, 0.3])
def test_suggestions_are_the_most_similar_of_all(spark, sf0001, least):
    entries = spark.read.parquet(f"{sf0001}/catalog_entries.parquet")
    table = queries.sales_mart(spark, sf0001)
    # Half of the linked products lose their link, and some names are typed differently.
    table = table.withColumn("product_id", F.when(F.xxhash64("name") % 2 == 0, F.col("product_id"))).withColumn(
        "name", F.when(F.length("name") % 3 == 0, F.concat(F.lit("  "), F.upper("name"), F.lit("\tx"))).otherwise(F.col("name")))
    known = {r.product_id: _grams(r.brand, r.name) for r in catalog.catalog_current_versions(entries).collect()}
    found = name_match.unmatched_product_suggestions(table, entries, least)
    assert "NestedLoop" not in found._jdf.queryExecution().executedPlan().toString()
    rows = found.collect()
    assert len(rows) > 20 and sum(r.lines for r in rows) == table.where("product_id IS NULL").count()
    for r in rows:
        own = _grams(r.brand, r.name)
        best = max(len(own & g) / len(own | g) for g in known.values())
        assert r.similarity == (pytest.approx(best) if best >= least else None)
        if r.product_id is not None:
            assert r.similarity == pytest.approx(len(own & known[r.product_id]) / len(own | known[r.product_id]))


def test_small_tables_of_names_are_compared_in_all_tasks(spark):
    asked = spark.createDataFrame([("abcdefgh",), ("xyz",), ("ab",)], "text string")
    known = spark.createDataFrame([("abcdefgx",), ("abcdxxxx",), ("ab",)], "text string")
    found = name_match.most_similar(asked, known, 0.5)
    assert {(r.text, r.found, round(r.similarity, 3)) for r in found.collect()} == {("abcdefgh", "abcdefgx", 0.714), ("ab", "ab", 1.0)}
    assert found._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_NUM") >= 2


def test_reach_within_its_error(spark, sf001):
    sales = clean_sales_all_cashiers(spark.read.parquet(f"{sf001}/pos_lines.parquet"), table_wide_sku=False)
    found = {(r.period, r.period_start): r.customers for r in queries.customer_reach_by_period(spark, sf001).collect()}
    days = with_customer(sales).where("date IS NOT NULL").select("customer", F.to_date("date").alias("day"))
    exact = {}
    for period in ("day", "week", "month"):
        start = F.col("day") if period == "day" else F.trunc("day", period)
        exact |= {(period, r.start): r.n for r in days.groupBy(start.alias("start")).agg(F.count_distinct("customer").alias("n")).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= 0.08 * n for k, n in exact.items())
    once = reach.reach_by_period(reach.daily_reach(sales.union(sales)))
    assert {(r.period, r.period_start): r.customers for r in once.collect()} == found
