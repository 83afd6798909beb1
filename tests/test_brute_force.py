"""Queries without reference SQL, checked against direct pandas computations
over the same cleaned lines, and against the laws they must satisfy."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillsight import queries
from tillsight.plans import baskets, catalog, chain, current, customers, payments
from tillsight.plans.cleaning import clean_sales_all_cashiers
from tillsight.sources import raw_lines, read_table


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return raw_lines(spark, sf001).cache()


@pytest.fixture(scope="module")
def sales(raw):
    return clean_sales_all_cashiers(raw, table_wide_sku=False).cache()


@pytest.fixture(scope="module")
def lines_pd(sales):
    return sales.toPandas()


def test_current_lines_keep_latest_and_ignore_batch_order(spark, raw):
    got = current.current_lines(raw)
    pdf = raw.toPandas()
    pdf = pdf[pdf["number"].notna() & (pdf["number"] != "")]
    latest = pdf.groupby(["number", "line_no"])["exported_at"].max()
    assert got.count() == len(latest)
    g = got.toPandas().set_index(["number", "line_no"])["exported_at"]
    assert (g.sort_index() == latest.sort_index()).all()
    # Merging in two batches, later batch first, gives the same table.
    a, b = raw.randomSplit([0.5, 0.5], seed=3)
    merged = current.merge_batch(current.current_lines(b), a)
    assert merged.exceptAll(got).count() == 0 and got.exceptAll(merged).count() == 0


def test_reconciliation_statuses(spark, sf001, raw):
    rec = queries.bill_payment_reconciliation(spark, sf001).toPandas()
    assert rec["number"].is_unique
    cur = current.current_lines(raw)
    billed = {r.number: r.billed for r in payments.bill_payment_reconciliation(cur, read_table(spark, sf001, "bill_payments")).collect()}
    assert len(billed) == len(rec)
    for _, r in rec.iterrows():
        if r.status == "orphan":
            assert pd.isna(r.billed)
        elif r.status == "unpaid":
            assert pd.isna(r.paid)
        elif r.status == "matched":
            assert Decimal(r.paid) == Decimal(r.billed)
        elif r.status == "short":
            assert Decimal(r.paid) < Decimal(r.billed)
        else:
            assert Decimal(r.paid) > Decimal(r.billed)
    pay = read_table(spark, sf001, "bill_payments").toPandas()
    dedup = pay.drop_duplicates(["number", "tender", "amount", "paid_at", "reference"])
    counts = dedup.groupby("number").size()
    got = rec.set_index("number")["payments"]
    for n, c in counts.items():
        assert got[n] == c


def test_basket_sizes_add_up(spark, sf001, raw):
    got = queries.basket_size_distribution(spark, sf001).toPandas()
    cur = current.current_lines(raw).toPandas()
    sizes = cur.groupby("number").size()
    want = sizes.value_counts()
    assert dict(zip(got.basket_size, got.bills)) == want.to_dict()
    assert math.isclose(got["share"].sum(), 1.0)


def test_identity_clusters_match_union_find(spark, sf001, raw):
    got = queries.customer_identity_clusters(spark, sf001).toPandas()
    edges = customers.phone_person_edges(raw).toPandas()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p in edges.phone:
        find(("p", p))
    for _, e in edges.dropna().iterrows():
        a, b = find(("p", e.phone)), find(("n", e.person))
        if a != b:
            parent[a] = b
    groups = defaultdict(list)
    for p in set(edges.phone):
        groups[find(("p", p))].append(p)
    want = {p: (min(g), len(g)) for g in groups.values() for p in g}
    assert len(got) == len(want)
    for _, r in got.iterrows():
        assert (r.cluster, r.phones) == want[r.phone]


def test_pairs_and_itemsets_match_enumeration(sales, lines_pd):
    b = lines_pd[lines_pd["number"].notna()]
    items = b.assign(item=b.brand + " / " + b.name).groupby("number")["item"].apply(lambda s: sorted(set(s)))
    n = len(items)
    pair_count = defaultdict(int)
    single = defaultdict(int)
    for basket in items:
        for i in basket:
            single[i] += 1
        for x, y in itertools.combinations(basket, 2):
            pair_count[(x, y)] += 1
    pairs = baskets.product_pair_counts(sales, 5).toPandas()
    want_pairs = {k: v for k, v in pair_count.items() if v >= 5}
    got_pairs = {(f"{r.brand_a} / {r.name_a}", f"{r.brand_b} / {r.name_b}"): r.bills for _, r in pairs.iterrows()}
    assert got_pairs == want_pairs
    sets, rules, n_bills = baskets.mine(sales, 0.001, 5, 0.2)
    assert n_bills == n
    threshold = max(0.001 * n, 5)
    got_sets = {tuple(r["items"]): r["freq"] for r in sets.collect()}
    want_single = {(i,): c for i, c in single.items() if c >= threshold}
    assert {k: v for k, v in got_sets.items() if len(k) == 1} == want_single
    assert {k: v for k, v in got_sets.items() if len(k) == 2} == {k: v for k, v in pair_count.items() if v >= threshold}
    for r in rules.collect():
        s = tuple(sorted(list(r.antecedent) + [r.consequent]))
        conf = got_sets[s] / got_sets[tuple(r.antecedent)]
        assert math.isclose(r.confidence, conf) and r.confidence >= 0.2
        assert math.isclose(r.lift, conf / (got_sets[(r.consequent,)] / n))
        assert math.isclose(r.support, got_sets[s] / n)


def test_price_history_intervals_tile_time(spark, sf001):
    entries = read_table(spark, sf001, "catalog_entries")
    hist = catalog.catalog_price_history(entries).toPandas().sort_values(["product_id", "valid_from"])
    for _, g in hist.groupby("product_id"):
        assert g["valid_to"].iloc[-1] is pd.NaT or pd.isna(g["valid_to"].iloc[-1])
        assert (g["valid_to"].iloc[:-1].values == g["valid_from"].iloc[1:].values).all()
    cur = catalog.catalog_current_versions(entries).toPandas()
    assert cur["product_id"].is_unique
    assert set(cur.product_id) == set(entries.toPandas().product_id)


def test_price_deviation_by_direct_lookup(spark, sf001):
    got = queries.catalog_price_deviation(spark, sf001).toPandas().set_index("product_id")
    from tillsight.plans.cleaning import clean_sales_with_instant

    lines = clean_sales_with_instant(raw_lines(spark, sf001)).where(F.col("sale_instant").isNotNull()).toPandas()
    entries = read_table(spark, sf001, "catalog_entries")
    skus = catalog.catalog_skus(entries).toPandas()
    hist = catalog.catalog_price_history(entries).toPandas()
    m = lines[lines.sku != ""].merge(skus, on="sku").merge(hist, on="product_id")
    m = m[(m.valid_from <= m.sale_instant) & (m.valid_to.isna() | (m.sale_instant < m.valid_to)) & m.mrp.notna()]
    want = m.groupby("product_id").size()
    assert got["lines"].to_dict() == want.to_dict()
    below = m[m.saleUnitPrice < m.mrp].groupby("product_id").size()
    assert all(got.loc[p, "below"] == c for p, c in below.items())


def test_rolling_and_weekly(sales):
    daily = chain.daily_category_sales(sales)
    d = daily.toPandas()
    roll = chain.rolling_7day_category_sales(daily).toPandas()
    for cat, g in d.groupby("category"):
        s = g.set_index(pd.to_datetime(g.sale_date))["total_sales"].astype(float)
        full = s.reindex(pd.date_range(s.index.min(), s.index.max()), fill_value=0.0)
        want = full.rolling(7, min_periods=1).sum()
        r = roll[roll.category == cat].set_index(pd.to_datetime(roll[roll.category == cat].sale_date))
        assert len(r) == len(full)
        assert all(math.isclose(float(r.loc[t, "sales_7d"]), v, abs_tol=1e-6) for t, v in want.items())
    wow = chain.week_over_week_category_growth(daily).toPandas()
    d["week"] = pd.to_datetime(d.sale_date) - pd.to_timedelta(pd.to_datetime(d.sale_date).dt.weekday, unit="D")
    weekly = d.groupby(["category", "week"])["total_sales"].sum()
    assert len(wow) == len(weekly)
    for _, r in wow.iterrows():
        prev = weekly.get((r.category, pd.Timestamp(r.week_start) - pd.Timedelta(days=7)))
        assert (prev is None and pd.isna(r.prev_sales)) or Decimal(r.prev_sales) == prev


def test_abc_and_monthly_band(sales, lines_pd):
    abc = chain.product_abc_classes(sales).toPandas()
    for cat, g in abc.groupby("category"):
        g = g.sort_values(["total_sales", "brand", "name"], ascending=[False, True, True])
        tot = float(g.total_sales.astype(float).sum())
        cum = g.total_sales.astype(float).cumsum()
        before = (cum - g.total_sales.astype(float)) / tot
        want = ["A" if b < 0.8 else "B" if b < 0.95 else "C" for b in before]
        if tot > 0:
            assert list(g.abc_class) == want
    monthly = chain.monthly_top_price_band(sales).toPandas()
    l = lines_pd[lines_pd.date.notna() & lines_pd.band_lo.notna()].copy()
    l["month"] = pd.to_datetime(l.date).dt.to_period("M")
    per = l.groupby(["month", "category", "band_lo"])["totalAmount"].apply(lambda s: sum(x for x in s if x is not None))
    for (m, c), g in per.groupby(level=[0, 1]):
        top = max(g.items(), key=lambda kv: (kv[1], -kv[0][2]))
        row = monthly[(monthly.category == c) & (pd.to_datetime(monthly.month).dt.to_period("M") == m)].iloc[0]
        assert row.top_price_range == f"[{int(top[0][2])}, {int(top[0][2]) + 50})"


def test_customer_day_queries(sales, lines_pd):
    nvr = customers.new_vs_returning_customers(sales).toPandas()
    c = customers.with_customer(sales).where(F.col("date").isNotNull()).select(
        "customer", F.to_date("date").alias("d")).toPandas()
    first = c.groupby("customer")["d"].min()
    per_day = c.drop_duplicates().groupby("d")["customer"].apply(set)
    assert len(nvr) == len(per_day)
    for _, r in nvr.iterrows():
        cs = per_day[r.sale_date]
        assert r.customers == len(cs) and r.new_customers == sum(first[x] == r.sale_date for x in cs)
    coh = customers.customer_cohort_retention(sales).toPandas()
    assert (coh[coh.months_since == 0].retention == 1.0).all()


def test_rollup_levels_add_up(sales):
    r = chain.sales_rollup_category_brand_daypart(sales).toPandas()
    total = r[r.level == "all"].total_sales.iloc[0]
    assert r[r.level == "category"].total_sales.sum() == total
    assert r[r.level == "brand"].total_sales.sum() == total
    assert r[r.level == "detail"].total_sales.sum() == total


def test_estimates_within_bounds(spark, sf001, sales, lines_pd):
    approx = queries.approx_daily_distinct_customers(spark, sf001).toPandas()
    exact = customers.with_customer(sales).where(F.col("date").isNotNull()).groupBy(
        F.to_date("date").alias("sale_date")).agg(F.count_distinct("customer").alias("n")).toPandas()
    m = approx.merge(exact, on="sale_date")
    assert len(m) == len(exact) == len(approx)
    assert ((m.customers - m.n).abs() <= 0.08 * m.n).all()
    top = queries.approx_top_products(spark, sf001).toPandas()
    n = len(lines_pd)
    counts = lines_pd.groupby(["brand", "name"]).size()
    must = set(counts[counts >= 0.002 * n].index)
    got = set(zip(top.brand, top.name))
    assert must <= got and all(counts[k] >= 0.0015 * n for k in got)
    s1 = queries.sampled_lines(spark, sf001, seed=5).collect()
    s2 = queries.sampled_lines(spark, sf001, seed=5).collect()
    assert sorted(map(repr, s1)) == sorted(map(repr, s2))
    assert abs(len(s1) - 0.01 * n) <= 5 * math.sqrt(n * 0.01 * 0.99)


def test_bill_value_quantiles_by_rank(spark, sf001):
    from tillsight.plans import reports

    q = queries.approx_bill_value_quantiles(spark, sf001).toPandas()
    bills = reports.bill_level(queries._report_lines(spark, sf001, "pks-till-01", "Asia/Kolkata")).toPandas()
    for _, r in q.iterrows():
        v = sorted(float(x) for x in bills[bills.time_segment == r.time_segment].totalAmount)
        n = len(v)
        assert r.bills == n
        for qq, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = min(max(math.floor((qq - 0.01) * n), 1), n)
            hi = min(max(math.ceil((qq + 0.01) * n), 1), n)
            assert v[lo - 1] <= got <= v[hi - 1]


def test_outliers_use_store_quartiles(spark, sf001, raw):
    got = queries.bill_total_outliers(spark, sf001).toPandas()
    bt = current.bill_totals(current.current_lines(raw)).toPandas()
    bt = bt[bt.number.str.contains("/")]
    bt["store"] = bt.number.str.split("/").str[0]
    want = set()
    for s, g in bt.groupby("store"):
        t = g.total.astype(float)
        q1, q3 = t.quantile(0.25), t.quantile(0.75)
        want |= set(g[t > q3 + 3 * (q3 - q1)].number)
    assert set(got.number) == want
