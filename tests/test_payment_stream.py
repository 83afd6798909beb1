"""Payment matches equal a batch comparison, however the feeds are cut and resumed."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tillsight.sources.raw import RAW_SCHEMA
from tillsight.streaming.payments import PAYMENT_SCHEMA, run_payment_matches

START = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)


def _feeds():
    """Lines and payments made up for the test: (number, hour) in order of time."""
    pick = random.Random(9)
    lines = sorted([(f"A/{pick.randrange(60)}", pick.randrange(400)) for _ in range(150)] + [("", 5), (None, 6), ("X/1", 100), ("X/1", 100)], key=lambda x: x[1])
    payments = sorted([(f"A/{pick.randrange(90)}", pick.randrange(400)) for _ in range(120)]
                      + [("", 5), (None, 6), ("X/1", 52), ("X/1", 148), ("X/1", 51), ("X/1", 149)], key=lambda x: x[1])
    return lines, payments


def _land_lines(spark, folder, name, lines):
    rows = [tuple({"number": n, "line_no": "1", "exported_at": START + h * HOUR}.get(f.name) for f in RAW_SCHEMA.fields) for n, h in lines]
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.parquet(f"{folder}/lines/{name}")


def _land_payments(spark, folder, name, payments):
    rows = [(i, n, "UPI", None, START + h * HOUR) for i, n, h in payments]
    spark.createDataFrame(rows, PAYMENT_SCHEMA).coalesce(1).write.parquet(f"{folder}/payments/{name}")


@pytest.mark.parametrize("ahead", ["lines", "payments"])
def test_matches_equal_the_batch_join(spark, scratch, ahead):
    lines, payments = _feeds()
    numbered = [(i, n, h) for i, (n, h) in enumerate(payments)]
    expected = {i: bool(n) and any(n == m and abs(h - g) <= 48 for m, g in lines) for i, n, h in numbered}

    def run():
        return {r.payment_id: r.matched for r in run_payment_matches(
            spark, f"{scratch}/lines/*", f"{scratch}/payments/*", f"{scratch}/out", f"{scratch}/ckpt", files_per_batch=1).collect()}

    # One feed is complete before the second half of the other arrives.
    first_lines, first_payments = (len(lines), 60) if ahead == "lines" else (70, len(payments))
    _land_lines(spark, scratch, "a", lines[:first_lines])
    _land_payments(spark, scratch, "a", numbered[:first_payments])
    early = run()
    assert all(expected[i] == m for i, m in early.items())
    _land_lines(spark, scratch, "b", lines[first_lines:] + [(None, 1000)])
    _land_payments(spark, scratch, "b", numbered[first_payments:] + [(-1, None, 1000)])
    assert run() == expected
    assert run() == expected
