"""Find and collapse stretches of text that repeat the same words over and over.

A run is a stretch of consecutive words in which every word equals the one
``period`` words before it, for at least ``exponent`` periods, and which no
neighbouring word extends. Periods are searched scale by scale. A document is cut
into overlapping tiles whose length grows with the scale, each tile is solved on its
own, and the pieces of a run that several tiles found are stitched by document and
period.

With ``equal(q)`` for the positions whose word recurs ``q`` words later, a run of
period q is a stretch of ``equal(q)`` at least ``exponent - 1`` periods long. Periods
of one scale lie between a width and twice that width, so such a stretch crosses
several boundaries set one width apart. Z-functions at a boundary, one to each side,
give how far ``equal(q)`` reaches from it for all periods of the scale at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillsight.sources.storage import fresh_dir

FIRST_WIDTH = 16  # shorter periods are compared word by word
DIRECT_TILE = 4096  # words of a tile for these short periods
TILE_WIDTHS = 8  # boundaries of a tile for longer periods
RUN = "struct<start: long, length: long, period: long>"
FACTORS = np.random.default_rng(7).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


class RunSearch:
    """The tiles of a document that may hold a part of a run, and their solution."""

    def __init__(self, exponent: int, shortest: int):
        if exponent < 3 or shortest < 2:
            raise ValueError("runs need at least three periods and two words")
        self.exponent, self.shortest = exponent, shortest
        # Every run repeats a block of this many words one period later.
        self.block = min(64, *(self.least_equal(q) for q in range(1, FIRST_WIDTH)))

    def least_equal(self, period: int) -> int:
        """The fewest positions of ``equal(period)`` that make a run."""
        return max(self.shortest, self.exponent * period) - period

    def tiles(self, words: list[bytes]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Width, first word, boundaries (from the tile's start) and word codes of
        every tile in which some block of words recurs at a distance of its scale."""
        size = len(words) - self.block + 1
        if size < 2 or len(words) < self.shortest:
            return
        first: dict[bytes, int] = {}
        codes = np.fromiter(map(first.setdefault, words, count()), np.int32, len(words))
        if len(first) == len(words):
            return
        wide = codes.astype(np.uint64)
        with np.errstate(over="ignore"):
            block = sum(wide[i : i + size] * FACTORS[i] for i in range(self.block))
        found = [np.flatnonzero(block[:-q] == block[q:]) for q in range(1, min(FIRST_WIDTH, size))]
        hit = np.concatenate(found)
        for tile in np.unique(np.r_[hit, hit + self.block - 1] // DIRECT_TILE).tolist():
            begin = tile * DIRECT_TILE
            yield 0, begin, np.empty(0, np.int32), codes[begin : begin + DIRECT_TILE + FIRST_WIDTH]
        width = FIRST_WIDTH
        while width * self.exponent <= len(words):
            rows = -(-size // width)
            padded = np.zeros((rows + 2) * width, np.uint64)
            padded[:size] = block
            recurs = (padded[width : (rows + 1) * width].reshape(rows, width) == padded[: rows * width : width, None]).any(axis=1)
            # The last boundary of a run may lie too near its end to repeat a block.
            near = np.flatnonzero(recurs | np.r_[False, recurs[:-1]])
            for tile in np.unique(near // TILE_WIDTHS).tolist():
                begin = max(tile * TILE_WIDTHS - 1, 0) * width
                at = near[near // TILE_WIDTHS == tile] * width - begin
                yield width, begin, at.astype(np.int32), codes[begin : (tile + 1) * TILE_WIDTHS * width + 3 * width]
            width *= 2

    def solve(self, width: int, boundaries: np.ndarray, codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Period, first and end position of the stretches of ``equal(period)`` in a
        tile that are long enough for a run or may go on in a neighbouring tile."""
        if width:
            yield from self._solve_boundaries(width, boundaries.tolist(), codes.tolist())
            return
        for q in range(1, min(FIRST_WIDTH, len(codes))):
            equal = (codes[:-q] == codes[q:])[:DIRECT_TILE]
            edge = np.flatnonzero(np.diff(np.r_[False, equal, False]))
            for lo, hi in edge.reshape(-1, 2).tolist():
                if hi - lo >= self.least_equal(q) or lo == 0 or hi == DIRECT_TILE:
                    yield q, lo, hi

    def _solve_boundaries(self, width: int, boundaries: list[int], codes: list[int]) -> Iterator[tuple[int, int, int]]:
        for c in boundaries:
            ahead = codes[c : c + 3 * width]
            periods = np.arange(width, min(2 * width, len(ahead)))
            if not len(periods):
                continue
            after = z_function(ahead)
            right = np.minimum(after[periods], width)
            behind = codes[max(c - width, 0) : c][::-1]
            both = behind + codes[max(c - width, 0) : c + 2 * width][::-1]
            left = np.minimum(z_function(both)[len(both) - len(behind) - periods], len(behind)) if behind else np.zeros_like(right)
            long = (left == width) | (right == width)
            # A period that is a multiple of the shortest one here is no run's own.
            reach = np.maximum.accumulate(after[1:] + np.arange(1, len(after)))
            least = np.searchsorted(reach, periods) + 1
            own = (least == periods) | (periods % least != 0)
            for q, a, b in zip(*(x[long & own].tolist() for x in (periods, left, right))):
                yield q, c - a, c + b


def z_function(codes: list[int]) -> np.ndarray:
    """For each position, how many codes from there on equal those at the start."""
    size = len(codes)
    same = [size] + [0] * (size - 1)
    start = end = 0  # the stretch reaching furthest that equals the start
    for i in range(1, size):
        n = 0
        if i < end:
            n = same[i - start]
            if n < end - i:
                same[i] = n
                continue
            n = end - i
        while i + n < size and codes[n] == codes[i + n]:
            n += 1
        same[i], start, end = n, i, i + n
    return np.array(same, np.int64)


def _tile_table(docs: DataFrame, search: RunSearch, text: int) -> DataFrame:
    """The documents that may hold runs, one row each, and their tiles."""
    fields = "_row long, _text string, width int, begin long, boundaries binary, codes binary"
    schema = StructType([docs.schema[0], *StructType.fromDDL(fields)])

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, rows = [], []
            for i, body in enumerate(batch.column(text).to_pylist()):
                at = len(rows)
                for width, begin, boundaries, codes in search.tiles((body or "").encode().split()):
                    rows.append((None, width, begin, boundaries.tobytes(), codes.tobytes()))
                if len(rows) > at:
                    rows.append((body, None, None, None, None))
                    owner += [i] * (len(rows) - at)
            take = pa.array(owner, pa.int64())
            columns = [batch.column(0).take(take), batch.column(1).take(take)]
            kinds = (pa.string(), pa.int32(), pa.int64(), pa.binary(), pa.binary())
            columns += [pa.array([r[j] for r in rows], kind) for j, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.mapInArrow(explode, schema)


def _texts_without_runs(docs: DataFrame, search: RunSearch) -> DataFrame:
    """The documents in which no tile may hold a run, their words joined by spaces."""
    schema = StructType([docs.schema[0], StructField("kept", StringType())])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(body or "").encode().split() for body in batch.column(1).to_pylist()]
            plain = [i for i, words in enumerate(texts) if next(search.tiles(words), None) is None]
            kept = pa.array([b" ".join(texts[i]).decode() for i in plain], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(plain, pa.int64())), kept], schema.names)

    return docs.mapInArrow(join, schema)


def _stitched_runs(tiles: DataFrame, search: RunSearch) -> DataFrame:
    """``_row`` with its ``runs``, from all tiles of each document."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (row, q, begin + lo, begin + hi)
                for row, width, begin, boundaries, codes in zip(*(c.to_pylist() for c in batch.columns))
                for q, lo, hi in search.solve(width, np.frombuffer(boundaries, np.int32), np.frombuffer(codes, np.int32))]
            columns = np.array(found, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["_row", "period", "lo", "hi"])

    pieces = tiles.select("_row", "width", "begin", "boundaries", "codes").mapInArrow(
        solve, "_row long, period long, lo long, hi long")
    along = Window.partitionBy("_row", "period").orderBy("lo", "hi")
    before = F.max("hi").over(along.rowsBetween(Window.unboundedPreceding, -1))
    apart = pieces.withColumn("_new", F.when(F.col("lo") <= before, 0).otherwise(1))
    stretch = apart.withColumn("_stretch", F.sum("_new").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    whole = stretch.groupBy("_row", "period", "_stretch").agg(F.min("lo").alias("start"), F.max("hi").alias("hi")).select(
        "_row", "period", "start", (F.col("hi") - F.col("start") + F.col("period")).alias("length"))
    enough = F.col("length") >= F.greatest(F.lit(search.shortest), F.col("period") * search.exponent)
    runs = whole.where(enough).groupBy("_row", "start", "length").agg(F.min("period").alias("period"))
    return runs.groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))


@F.pandas_udf(StringType())
def _drop_words(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    """The words of each text outside the given stretches, joined by spaces."""
    kept = []
    for text, lo, hi in zip(texts, starts, ends):
        words = text.encode().split()
        edge = np.zeros(len(words) + 1, np.int64)
        np.add.at(edge, np.asarray(lo, np.int64), 1)
        np.add.at(edge, np.asarray(hi, np.int64), -1)
        kept.append(b" ".join(words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist()).decode())
    return pd.Series(kept, dtype=object)


def longest_run(runs: Column) -> Column:
    """The run with the greatest length, then the smallest start and period; NULL without runs."""
    keyed = F.transform(runs, lambda r: F.struct(-r["length"], r["start"], r["period"], r.alias("run")))
    return F.array_min(keyed)["run"]


def collapse_runs(docs: DataFrame, exponent: int = 4, shortest: int = 6,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, its ``runs`` (``start``, ``length`` and
    ``period`` in words, by start and period) and ``kept``, the text without the
    words that repeat a run's first period, joined by single spaces.

    Words are split at ASCII white space. A run has at least ``exponent`` periods
    (3 or more) and ``shortest`` words, and its period is its smallest. NULL and
    empty texts have no run and keep the empty text; repeated rows are treated each
    on their own; other columns are left out. Tiles and the texts they come from are
    written to the checkpoint folder; texts without repetition are only read.
    """
    search = RunSearch(exponent, shortest)
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    folder = fresh_dir(docs.sparkSession, "run_tiles")
    _tile_table(rows.select("_id", F.monotonically_increasing_id().alias("_row"), "_text"), search, 2).write.parquet(folder)
    written = docs.sparkSession.read.parquet(folder)
    runs = _stitched_runs(written.where("width IS NOT NULL"), search)
    repetitive = written.where("width IS NULL").select("_id", "_row", "_text").join(runs, "_row", "left").select(
        "_id", "_text", F.coalesce("runs", F.array().cast(f"array<{RUN}>")).alias("runs"))
    starts = F.transform("runs", lambda r: r["start"] + r["period"])
    ends = F.transform("runs", lambda r: r["start"] + r["length"])
    collapsed = repetitive.select("_id", "runs", _drop_words("_text", starts, ends).alias("kept"))
    plain = _texts_without_runs(rows, search).select("_id", F.array().cast(f"array<{RUN}>").alias("runs"), "kept")
    return collapsed.unionByName(plain).withColumnRenamed("_id", id_col)
