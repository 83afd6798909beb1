"""Each query with reference SQL returns exactly the rows DuckDB computes."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pytest

from tillsight import queries
from tillsight.plans.reference import reference_sql

TABLES = ["pos_lines", "cashier_roster", "bill_payments", "catalog_entries", "category_labels"]
SQL = reference_sql()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, duck, name):
    folder, con = duck
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    expected = con.sql(SQL[name])
    got = getattr(queries, name)(spark, folder)
    assert got.columns == expected.columns
    assert _rows(got.collect()) == _rows(expected.fetchall())
