"""Remove byte strings that occur more than once in a corpus.

Repeated strings are found with content-defined anchors (see ``repeats``): of
the shorter strings inside a window, the one with the least hash is its anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.repeats import Anchors, join_gathered, repeated_spans, runs_of

CHUNK = 1 << 20
PLACE = np.uint64(CHUNK - 1)
_CODES = np.random.default_rng(5).integers(0, 1 << 64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    out = np.full(CHUNK + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


class ByteAnchors:
    """Anchors of all windows of ``length`` bytes: the least of the hashes of
    the ``core``-byte strings in a window, the first of equal ones."""

    def __init__(self, length: int, core: int):
        self.length, self.core = length, core
        self.power, self.inverse = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))

    def _least(self, values: np.ndarray) -> np.ndarray:
        """Minimum of each stretch of ``length - core + 1`` values."""
        width = self.length - self.core + 1
        n = len(values) - width + 1
        rows = np.append(values, np.full(-len(values) % width, ~np.uint64(0))).reshape(-1, width)
        before = np.minimum.accumulate(rows, axis=1).ravel()
        after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        return np.minimum(after[:n], before[width - 1 : width - 1 + n])

    def __call__(self, text: str) -> Anchors:
        data, parts = text.encode(), []
        for at in range(0, len(data) - self.length + 1, CHUNK - self.length + 1):
            part = data[at : at + CHUNK]
            codes = _CODES[np.frombuffer(part, np.uint8)] * self.power[: len(part)]
            total = np.append(np.uint64(0), np.cumsum(codes, dtype=np.uint64))
            core = (total[self.core :] - total[: -self.core]) * self.inverse[: len(part) - self.core + 1]
            order = (core ^ core >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
            keyed = (order & ~PLACE) | np.arange(len(order), dtype=np.uint64)
            owner = (self._least(keyed) & PLACE).astype(np.int64)
            first, last = runs_of(owner)
            place = owner[first]
            whole = [xxhash.xxh3_64_intdigest(part[a : b + self.length], p - a)
                     for a, b, p in zip(first.tolist(), last.tolist(), place.tolist())]
            parts.append((first + at, last + at, core[place], np.array(whole, np.uint64)))
        return Anchors(*(np.concatenate(x) for x in zip(*parts))) if parts else Anchors(*[np.empty(0, np.uint64)] * 4)


def drop_repeated_strings(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts
    anywhere else in the corpus, the same text included.

    One row per row of ``docs``: its id, ``n_bytes`` (UTF-8), ``n_removed``,
    ``spans`` (maximal removed runs as first byte and end) and ``kept``, the
    remaining bytes, which a cut inside a character can leave invalid as UTF-8.
    Strings do not cross texts and are judged on the input. NULL is an empty
    text; repeated rows are copies of each other; other columns are left out.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col), F.xxhash64(id_col, text).alias("key"), text.alias("text"))

    def windows(text: str, ranges: list[tuple[int, int]]) -> Iterator[np.ndarray]:
        data = text.encode()
        for a, b in ranges:
            yield np.array([xxhash.xxh3_64_intdigest(data[i : i + length]) for i in range(a, b + 1)], np.uint64)

    long_texts = keyed.select("key", "text").where(F.octet_length("text") >= length)
    spans = repeated_spans(long_texts, length, ByteAnchors(length, length // 2), windows)

    @F.pandas_udf("kept binary, spans array<struct<first:long,end:long>>")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(texts, found):
            data, runs = text.encode(), [(s["first"], s["end"]) for s in spans]
            edges = [0, *(x for run in runs for x in run), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((kept, [{"first": a, "end": b} for a, b in runs]))
        return pd.DataFrame(rows, columns=["kept", "spans"])

    marked = join_gathered(keyed, spans, "left", "spans")
    none = F.struct(F.col("text").cast("binary").alias("kept"), F.array().cast("array<struct<first:bigint,end:bigint>>").alias("spans"))
    hit = marked.where("spans IS NOT NULL").select(id_col, "text", cut("text", "spans").alias("r"))
    clean = marked.where("spans IS NULL").select(id_col, "text", none.alias("r"))
    n_bytes = F.octet_length("text").cast("long")
    return hit.union(clean).select(
        id_col, n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("r.kept")).alias("n_removed"), "r.spans", "r.kept")
