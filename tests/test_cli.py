"""The command-line runner: daily job and single queries."""

from __future__ import annotations

import os

from tillsight.__main__ import main


def test_daily_job_from_the_command_line(spark, sf0001, scratch):
    out = f"{scratch}/reports"
    code = main(["daily", "--data", sf0001, "--out", out, "--run-at", "2025-10-01 00:30:00"])
    assert code == 0
    assert spark.read.parquet(f"{out}/RunMetadata").count() == 13
    assert os.path.isdir(f"{out}/Time_Analysis_Bill_Level")


def test_daily_job_fails_for_a_cashier_without_lines(sf0001, scratch):
    assert main(["daily", "--data", sf0001, "--out", f"{scratch}/r", "--cashier", "no-such-till"]) == 1


def test_single_query(spark, sf0001, scratch):
    out = f"{scratch}/cpr"
    assert main(["query", "category_price_range", "--data", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).columns[-1] == "top_price_range"
    assert main(["query", "no_such_query", "--data", sf0001, "--out", out]) == 2
