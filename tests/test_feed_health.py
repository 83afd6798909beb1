"""Feed reports and shared lines against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import re
from collections import Counter, defaultdict
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from tillsight import queries
from tillsight.plans import feed_health, sharing
from tillsight.plans.current import current_lines
from tillsight.plans.cleaning import clean_sales_all_cashiers
from tillsight.sources.raw import RAW_SCHEMA

UTC, DAY = dt.timezone.utc, dt.timedelta(days=1)
ROSTER = "cashier_id string, store_code string, time_zone string, opened_on date, closed_on date"


def _raw(spark, rows):
    """Raw lines made up for the test from dictionaries of their values."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in RAW_SCHEMA.fields) for r in rows], RAW_SCHEMA)


def _instant(text):
    """The sale instant of a date text, or None."""
    found = re.fullmatch(r"(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d:\d\d)(Z|[+-](?:0\d|1[0-4]):[0-5]\d)?", text or "", re.ASCII)
    if not found:
        return None
    offset = (found[3] or "Z").replace("Z", "+00:00")
    try:
        return dt.datetime.fromisoformat(f"{found[1]}T{found[2]}{offset}").astimezone(UTC)
    except ValueError:
        return None


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root, spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return f"{data_root}/{request.param}"


def test_restatements_equal_two_runs_a_day(spark, folder):
    """The state of each day, cleaned anew, as the daily run and as a later one see it."""
    raw = queries.raw_lines(spark, folder).where("exported_at < '2025-04-20'")
    expected = {}

    def days(lines):
        sales = clean_sales_all_cashiers(current_lines(lines), table_wide_sku=False).where("date IS NOT NULL")
        sums = sales.groupBy(sales.date.cast("date").alias("d")).agg(F.count("*").alias("n"), F.sum("totalAmount").alias("s"))
        return {r.d: (r.n, r.s) for r in sums.collect()}

    now = days(raw)
    for day in sorted(now):
        cut = dt.datetime.combine(day + DAY, dt.time(0, 30)).isoformat(" ")
        before = days(raw.where(f"exported_at <= '{cut}'")).get(day, (0, None))
        expected[day] = (before[0], now[day][0], before[1] or 0, now[day][1] or 0)
    found = {r.sale_date: tuple(r)[1:5] for r in feed_health.sales_restatements(raw).collect()}
    assert {d: found[d] for d in expected} == expected
    assert all(r[1] == 0 for d, r in found.items() if d not in expected)


def test_a_feed_on_time_is_not_restated(spark):
    line = {"number": "A/1", "line_no": "1", "date": "2025-05-01T06:00:00Z", "billed_by": "t", "category": "Makeup", "brand": "b",
            "name": "n", "saleUnitPrice": "5", "totalAmount": "5", "exported_at": dt.datetime(2025, 5, 1, 6, 5, tzinfo=UTC)}
    (row,) = feed_health.sales_restatements(_raw(spark, [line, line])).collect()
    assert (row.reported_lines, row.current_lines, row.change) == (1, 1, 0)
    late = line | {"totalAmount": "7", "exported_at": dt.datetime(2025, 5, 2, 0, 30, 1, tzinfo=UTC)}
    (row,) = feed_health.sales_restatements(_raw(spark, [line, late, line])).collect()
    assert (row.reported_lines, row.current_lines, row.reported_sales, row.current_sales, row.change) == (1, 1, 5, 7, 2)


def _till_sales(spark, folder):
    roster = {r.cashier_id: r for r in spark.read.parquet(f"{folder}/cashier_roster.parquet").collect()}
    sales = defaultdict(list)
    for r in spark.read.parquet(f"{folder}/pos_lines.parquet").select("billed_by", "date", "number").collect():
        if r.billed_by in roster and (at := _instant(r.date)):
            sales[r.billed_by].append((at, r.number or ""))
    return roster, sales


def test_gaps_equal_a_calendar(spark, folder):
    roster, sales = _till_sales(spark, folder)
    days = {t: {at.astimezone(ZoneInfo(roster[t].time_zone)).date() for at, _ in s} for t, s in sales.items()}
    first, last = min(map(min, days.values())), max(map(max, days.values()))
    expected = []
    for till, r in roster.items():
        run = []
        day = max(first, r.opened_on)
        end = min(last, r.closed_on or last)
        while day <= end + DAY:
            if day <= end and day not in days.get(till, ()):
                run.append(day)
            elif run:
                expected.append((till, r.store_code, run[0], run[-1], len(run)))
                run = []
            day += DAY
    assert sorted(tuple(r) for r in queries.till_feed_gaps(spark, folder).collect()) == sorted(expected)


def test_a_till_that_never_sold_has_one_gap(spark):
    d = dt.date
    roster = spark.createDataFrame([
        ("sold", "S", "UTC", d(2025, 1, 1), None), ("silent", "S", "UTC", d(2025, 1, 2), d(2025, 1, 3)),
        ("later", "S", "UTC", d(2026, 1, 1), None)], ROSTER)
    lines = [{"billed_by": "sold", "date": f"2025-01-0{i} 10:00:00", "line_no": "1"} for i in (1, 4)]
    found = sorted(tuple(r) for r in feed_health.till_feed_gaps(_raw(spark, lines), roster).collect())
    assert found == [("silent", "S", d(2025, 1, 2), d(2025, 1, 3), 2), ("sold", "S", d(2025, 1, 2), d(2025, 1, 3), 2)]


def _sessions(sales, store, pause):
    out, session = [], []
    for at, number in sorted(sales):
        if session and at - session[-1][0] >= pause:
            out.append(session)
            session = []
        session.append((at, number))
    return [(store, s[0][0], s[-1][0], len({n for _, n in s} - {""})) for s in [*out, session] if s]


@pytest.mark.parametrize("minutes", [30, 600])
def test_sessions_equal_a_pass_per_till(spark, folder, minutes):
    """With ten hours, sessions run over midnight."""
    roster, sales = _till_sales(spark, folder)
    pause = dt.timedelta(minutes=minutes)
    expected = sorted((till, *s) for till, rows in sales.items() for s in _sessions(rows, roster[till].store_code, pause))
    found = queries.till_trading_sessions(spark, folder, pause).collect()
    assert sorted((r[0], r[1], r[2].replace(tzinfo=UTC), r[3].replace(tzinfo=UTC), r[4]) for r in found) == expected


def test_a_pause_of_exactly_the_limit_ends_a_session(spark):
    roster = spark.createDataFrame([("t", "S", "UTC", dt.date(2025, 1, 1), None)], ROSTER)
    times = ["2025-01-01 23:40:00", "2025-01-02 00:09:59", "2025-01-02 00:39:59", "2025-01-05 00:00:00"]
    lines = [{"billed_by": "t", "date": t, "number": n, "line_no": "1"} for t in times for n in ("A", None, "")]
    found = feed_health.till_trading_sessions(_raw(spark, lines), roster).orderBy("started_at").collect()
    assert [str(r.started_at)[5:16] for r in found] == ["01-01 23:40", "01-02 00:39", "01-05 00:00"]
    assert [r.bills for r in found] == [1, 1, 1]


def test_export_quality(spark, folder):
    found = queries.export_quality_by_day(spark, folder)
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    expected = Counter()
    india, number = ZoneInfo("Asia/Kolkata"), re.compile(r"-?[0-9]+(\.[0-9]+)?")
    for r in spark.read.parquet(f"{folder}/pos_lines.parquet").collect():
        day = r.exported_at.replace(tzinfo=UTC).astimezone(india).date()
        for name in RAW_SCHEMA.names[:-1]:
            value = r[name]
            expected[day, name, "lines"] += 1
            expected[day, name, "missing"] += not value
            if value and name == "date":
                expected[day, name, "unreadable"] += _instant(value) is None
            elif value and name in ("saleUnitPrice", "quantity", "totalAmount"):
                expected[day, name, "unreadable"] += not number.fullmatch(value)
    rows = found.collect()
    assert len(rows) == 14 * len({day for day, _, _ in expected})
    for r in rows:
        assert (r.lines, r.missing, r.unreadable) == tuple(expected[r.export_date, r.column_name, k] for k in ("lines", "missing", "unreadable"))


@pytest.mark.parametrize("secret", ["Jefe", "k" * 64, "a secret longer than one block of the hash " * 3])
def test_tokens_are_keyed_hashes(spark, secret):
    text = "what do ya want for nothing?"
    row = spark.range(1).select(sharing.hmac_sha256(F.lit(text), secret).alias("h")).first()
    assert row.h == hmac.new(secret.encode(), text.encode(), "sha256").hexdigest()


def test_tokens_tell_customers_apart(spark, scratch):
    people = [("Asha", "+91 9000000001"), ("x", " 9000000001"), ("Asha  Rao", None), (" asha rao", ""), ("unknown", "0000000000"), ("9000000001", None)]
    raw = _raw(spark, [{"line_no": str(i), "customerName": n, "customerMobile": p} for i, (n, p) in enumerate(people)])
    shared = sharing.shareable_sales_lines(raw, "s")
    assert not {"customerName", "customerMobile"} & set(shared.columns)
    a, b, c, d, e, f = [r.customer_token for r in shared.orderBy("line_no").collect()]
    assert a == b and c == d and e is None and len({a, c, f}) == 3
    assert hashlib.sha256(b"9000000001").hexdigest() != a
    assert sharing.shareable_sales_lines(raw, "other").orderBy("line_no").first().customer_token != a
    with pytest.raises(ValueError):
        sharing.shareable_sales_lines(raw, "")
