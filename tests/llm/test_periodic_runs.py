"""Periodic runs and collapsed texts equal a comparison of all words at all distances."""

from __future__ import annotations

import random

import pytest

from tillsight.llm import periodic_runs
from tillsight.llm.periodic_runs import collapse_runs, z_function


def _brute_runs(words: list[str], exponent: int, shortest: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // exponent + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i + q == len(words) or words[i] != words[i + q]:
                length = i - start + q
                if length >= max(shortest, exponent * q):
                    found.setdefault((start, length), q)
                start = i + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def _brute_kept(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def _texts() -> list[str | None]:
    pick = random.Random(11)
    texts: list[str | None] = [None, "", " \t\n", "a", "a a a a a", "a a a a a a", "a\xa0a a\x1ca", "x y x y x y x y z"]
    for size in [8, 30, 100, 400, 1500] * 12:
        words = [f"w{pick.randrange(pick.choice([2, 5, 500]))}" for _ in range(size)]
        for _ in range(pick.randrange(4)):
            a, q = pick.randrange(size), pick.randint(1, size // 5 + 1)
            for i in range(a + q, min(size, a + q * pick.randint(3, 9) + pick.randrange(q))):
                words[i] = words[i - q]
        texts.append(pick.choice([" ", "\n ", "\t"]).join(words))
    return [*texts, texts[-1], "again and again " * 9000]


def _compare(spark, texts, exponent, shortest):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("text", "body")
    docs = docs.selectExpr("doc_id", "body", "doc_id AS runs", "'x' AS text")  # columns whose names clash
    found = {r.doc_id: r for r in collapse_runs(docs, exponent, shortest, text_col="body").collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(0, 27000, 3)] if i == len(texts) - 1 else _brute_runs(words, exponent, shortest)
        assert [tuple(r) for r in found[i].runs] == runs, i
        assert found[i].kept == _brute_kept(words, runs)


@pytest.mark.parametrize("exponent, shortest", [(4, 6), (3, 2)])
def test_runs_equal_brute_force(spark, exponent, shortest):
    _compare(spark, _texts(), exponent, shortest)


def test_runs_over_many_small_tiles(spark, monkeypatch):
    """Runs that reach over several tiles are put together again."""
    monkeypatch.setattr(periodic_runs, "DIRECT_TILE", 32)
    monkeypatch.setattr(periodic_runs, "TILE_WIDTHS", 2)
    search = periodic_runs.RunSearch(4, 6)
    for text in _texts()[:-1]:
        words = (text or "").encode().split()
        pieces = sorted(
            (q, begin + lo, begin + hi)
            for width, begin, at, codes in search.tiles(words) for q, lo, hi in search.solve(width, at, codes))
        whole: list[list[int]] = []
        for q, lo, hi in pieces:
            if whole and whole[-1][0] == q and lo <= whole[-1][2]:
                whole[-1][2] = max(hi, whole[-1][2])
            else:
                whole.append([q, lo, hi])
        found: dict[tuple[int, int], int] = {}
        for q, lo, hi in whole:
            if hi - lo >= search.least_equal(q):
                found.setdefault((lo, hi - lo + q), q)
        assert sorted((a, n, q) for (a, n), q in found.items()) == _brute_runs(words, 4, 6)


def test_empty_tables_and_repeated_ids(spark):
    rows = [(1, "b b b b b b"), (1, "b b b b b b"), (None, "c")]
    found = collapse_runs(spark.createDataFrame(rows, "doc_id int, text string"))
    assert sorted((r.kept, len(r.runs)) for r in found.collect()) == [("b", 1), ("b", 1), ("c", 0)]
    assert collapse_runs(spark.createDataFrame([], "doc_id int, text string")).collect() == []


def test_z_function():
    assert z_function(list("aabaab")).tolist() == [6, 1, 0, 3, 1, 0]
