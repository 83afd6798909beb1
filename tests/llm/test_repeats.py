"""Repeated strings and passages against a count of every window, on texts made
up for the test: copies, overlaps, runs of one word, short periods, odd rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tillsight.llm.passage_dedup import drop_repeated_passages
from tillsight.llm.repeats import counted_repeats, rows_among
from tillsight.llm.substring_dedup import drop_repeated_strings


def _texts() -> list[str | None]:
    r = random.Random(4)
    word = lambda: r.choice(["aa", "b", "ü", "cc"]) + str(r.randrange(40))
    text = lambda n: " ".join(word() for _ in range(n))
    shared, other = text(60), text(9)
    runs = ["x " * n for n in (5, 12, 13, 40)] + ["a b " * 20, "a b c " * 15 + shared]
    return [None, "", " ", "one", shared, shared, text(30) + " " + shared + "\t" + text(5), f"{other} q {other} {other}",
            shared[40:200], shared[:150] + text(30), *runs, "y " * 12, text(400), text(3) + "\n\n" + other]


def _kept(texts: list, length: int) -> list:
    """What stays of each text when every repeated window is taken out."""
    seen = Counter(tuple(t[i : i + length]) for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = {j for i in range(len(t) - length + 1) if seen[tuple(t[i : i + length])] > 1 for j in range(i, i + length)}
        out.append([x for j, x in enumerate(t) if j not in gone])
    return out


@pytest.mark.parametrize("length", [12, 20])
def test_passages(spark, length):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "extra", 1) for i, t in enumerate(texts)], "doc_id long, text string, kept string, key int")
    got = {r["doc_id"]: r for r in drop_repeated_passages(docs, length).collect()}
    want = _kept([(t or "").encode().split() for t in texts], length)
    assert {i: r["kept"].encode() for i, r in got.items()} == {i: b" ".join(w) for i, w in enumerate(want)}
    assert sum(r["n_removed"] for r in got.values()) > 0


@pytest.mark.parametrize("length", [30, 64])
def test_strings(spark, length):
    texts = _texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in drop_repeated_strings(docs, length).collect()}
    want = _kept([(t or "").encode() for t in texts], length)
    assert {i: bytes(r["kept"]) for i, r in got.items()} == {i: bytes(w) for i, w in enumerate(want)}
    for r in got.values():
        assert r["n_removed"] == sum(s["end"] - s["first"] for s in r["spans"])


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_passages(docs).count() == drop_repeated_strings(docs).count() == 0


def test_rows_of_frequent_and_rare_keys(spark):
    """Half of the counted rows share one key; pairs share the others."""
    rows = spark.range(8000).selectExpr("CASE WHEN id < 3000 THEN -1 WHEN id < 6000 THEN id DIV 2 ELSE id END AS k", "id")
    counts = counted_repeats(rows, "k")
    assert counts.count() == 1501
    assert sorted(r.id for r in rows_among(rows, counts, "k").collect()) == list(range(6000))
    assert rows_among(rows.where("id >= 6000"), counts.limit(0), "k").count() == 0
