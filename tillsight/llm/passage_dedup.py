"""Remove passages of words that occur more than once in a corpus.

Texts are recompressed: a round names neighbouring pairs of symbols, after runs
of one word have been named, and puts the name in their place. A name depends
on the content alone, so it is the same in every task and text. Which pairs are
named depends on the two symbols alone, so equal passages get equal symbols
except at their ends, where a neighbour outside may join in. The symbols that
are sure to be equal anchor the search for repeats (see ``repeats``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.repeats import Anchors, join_gathered, repeated_spans, runs_of

ROUNDS = 4
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * _MIX
    return (x ^ x >> np.uint64(29)) * _MIX


def _name(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Name of the pair (a, b)."""
    return _mix(a + _mix(b ^ np.uint64(0x9E3779B97F4A7C15)))


def word_codes(text: str) -> np.ndarray:
    """A 64-bit hash of each word; words are split at ASCII white space."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text.encode().split()), np.uint64)


class PassageAnchors:
    """Anchors of all windows of ``length`` words: the high-level symbol that
    stands for most words (of equal ones, that with the least hash), among those
    surely equal in every occurrence of the window. Windows within a run of one
    word have that word as anchor, and any other window without such a symbol
    is its own."""

    def __init__(self, length: int):
        self.length = length

    def symbols(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """High-level symbols, the word each starts at, and for each window the
        symbols (from, to) that no word outside it can change."""
        n = len(words) - self.length + 1
        low, high = np.arange(n), np.arange(n) + self.length
        # Name runs. Those at a window's ends may go on outside it.
        head = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
        run = np.cumsum(np.bincount(head, minlength=len(words))) - 1
        size = np.diff(np.append(head, len(words))).astype(np.uint64)
        sym, start = np.where(size > 1, _name(words[head], size), words[head]), head
        low, high = run[low] + 1, run[high - 1]
        for level in range(ROUNDS):
            # Pairs of an opening and a closing symbol are named; no two overlap.
            opens = _mix(sym + np.uint64(level)) >> np.uint64(63) == 1
            joined = np.append(opens[:-1] & ~opens[1:], False)
            stay = np.append(True, ~joined[:-1])
            index = np.append(np.cumsum(stay) - 1, np.count_nonzero(stay))
            full = high > low
            low = low + (full & ~opens[np.minimum(low, len(sym) - 1)])
            high = high - (full & opens[high - 1])
            high = np.maximum(high, low)
            low, high = index[low], index[high]
            sym = np.where(joined, _name(sym, np.append(sym[1:], sym[:1])), sym)[stay]
            start = start[stay]
        return sym, start, low, high

    def __call__(self, text: str) -> Anchors:
        words = word_codes(text)
        if len(words) < self.length:
            return Anchors(*[np.empty(0, np.uint64)] * 4)
        sym, start, low, high = self.symbols(words)
        span = np.minimum(np.diff(np.append(start, len(words))), 255).astype(np.uint64)
        order = (np.uint64(255) - span) << np.uint64(56) | _mix(sym) >> np.uint64(8)
        count = high - low  # of symbols within
        owner = np.where(count > 0, low, -1 - np.arange(len(low)))
        # The end of the run that a window starts in, if it covers the window.
        ends = np.append(np.flatnonzero(words[1:] != words[:-1]) + 1, len(words))
        end = ends[np.searchsorted(ends, np.arange(len(low)), side="right")]
        in_run = end >= np.arange(len(low)) + self.length
        owner[in_run] = -1 - len(words) - end[in_run]
        best = order[np.minimum(low, len(sym) - 1)]
        for step in range(1, int(count.max(initial=0))):
            value = order[np.minimum(low + step, len(sym) - 1)]
            better = (step < count) & (value < best)
            best, owner = np.where(better, value, best), np.where(better, low + step, owner)
        first, last = runs_of(owner)
        anchor, data = owner[first], words.tobytes()
        at = np.where(anchor >= 0, start[np.maximum(anchor, 0)], first)
        whole = [xxhash.xxh3_64_intdigest(data[8 * a : 8 * (b + self.length)], p - a)
                 for a, b, p in zip(first.tolist(), last.tolist(), at.tolist())]
        whole = np.array(whole, np.uint64)
        core = np.where(anchor >= 0, sym[np.maximum(anchor, 0)], whole)
        core = np.where(in_run[first], _mix(words[first]), core)
        # A run's windows repeat each other: it counts twice if it has several.
        twice = np.repeat(np.arange(len(first)), 1 + (in_run[first] & (last > first)))
        return Anchors(first[twice], last[twice], core[twice], whole[twice])


def repeated_passages(docs: DataFrame, length: int) -> DataFrame:
    """Runs of words (see ``repeated_spans``) in passages of ``length`` words that
    also start elsewhere, for ``docs`` (key, text)."""

    def windows(text: str, ranges: list[tuple[int, int]]) -> Iterator[np.ndarray]:
        data = word_codes(text).tobytes()
        for a, b in ranges:
            yield np.array([xxhash.xxh3_64_intdigest(data[8 * i : 8 * (i + length)]) for i in range(a, b + 1)], np.uint64)

    return repeated_spans(docs.where(F.octet_length("text") >= 2 * length - 1), length, PassageAnchors(length), windows)


def _cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
    rows = []
    for text, spans in zip(texts, found):
        words = text.encode().split()
        edges = [0, *(x for s in (() if spans is None else spans) for x in (s["first"], s["end"])), len(words)]
        kept = [w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]] if len(edges) > 2 else words
        rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])


def drop_repeated_passages(docs: DataFrame, length: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by a passage of ``length`` words that also starts
    anywhere else in the corpus, the same text included.

    The rows and columns of ``docs`` with ``n_words``, ``n_removed`` and
    ``kept`` (the remaining words, joined by one space), which replace columns
    of those names. Passages do not cross texts and are judged on the input.
    NULL and empty texts have no words; repeated rows are copies of each other.
    """
    added = {"n_words", "n_removed", "kept"}
    own = F.struct(*[F.col(c) for c in docs.columns if c.lower() not in added]).alias("own")
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.xxhash64(id_col, text).alias("key")
    spans = repeated_passages(docs.select(key, text.alias("text")), length)
    cut = F.pandas_udf(_cut, "n_words long, n_removed long, kept string")
    found = join_gathered(docs.select(own, key), spans, "left", "spans").withColumn(
        "cut", cut(F.coalesce(F.col("own")[text_col], F.lit("")), F.col("spans")))
    return found.select("own.*", "cut.*")
