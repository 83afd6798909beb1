"""Collocations equal a count of every phrase of every text."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tillsight.llm import collocations as module
from tillsight.llm.collocations import collocations


def _brute(rows, limit, least, share):
    count: dict[str, Counter] = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(rb"[.,;:!?\x0a-\x0d]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", piece)
            for k in (1, 2, 3):
                count[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, f in count.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        replaced = {q for p, a in phrases.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= share * f[q]}
        ranked = []
        for p in phrases.keys() - replaced:
            a = f[p]
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, b" ".join(p), f[p[:k]], f[p[k:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        found += [(lang, i, p.decode(), -a, l, r, n, -score) for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:limit], 1)]
    return sorted(found)


def _texts() -> list[tuple[str | None, str | None]]:
    """Made-up texts of few words, some pairs and triples of which keep together."""
    pick = random.Random(4)
    words = ["The", "the", "é", "a", "b", "c", "d", "x\x1cy", "中文", "Zz", "q"]
    bound = ["new york", "new york city", "out of order", "new"]
    rows: list[tuple[str | None, str | None]] = [("en", None), ("en", ""), (None, "..."), ("xx", "alone")]
    for i in range(300):
        parts = [pick.choice(bound if pick.random() < 0.3 else words) for _ in range(pick.randrange(40))]
        rows.append((pick.choice(["en", "en", "de", None]), "".join(p + pick.choice([" ", " ", "\t", "  ", ". ", "\n"]) for p in parts)))
    return rows + rows[-20:]


@pytest.mark.parametrize("limit, least, share, held", [(2000, 10, 50, 1 << 22), (3, 4, 50, 500), (1, 2, 90, 500), (5, 3, 10, 1 << 22)])
def test_equal_to_brute_force(spark, monkeypatch, limit, least, share, held):
    """Small limits need several rounds; small shares of words need several counts a task."""
    monkeypatch.setattr(module, "HELD_WORDS", held)
    rows = _texts()
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 AS n", "'w' AS phrase")
    found = collocations(docs, limit, least, share)
    assert sorted(tuple(r) for r in found.collect()) == _brute(rows, limit, least, share)


def test_tables_without_phrases(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
    assert collocations(spark.createDataFrame([("en", "one two")], "lang string, text string")).collect() == []


def test_scores_are_exact_beyond_64_bits(spark):
    big = spark.createDataFrame([(10**12, 10**12 + 1, 10**12 + 3)], "a long, l long, r long")
    row = big.select(module._score(big.a, big.l, big.r).alias("s")).first()
    assert row.s == 10**6 * 10**24 // ((10**12 + 1) * (10**12 + 3))
