"""Find every fixed-length stretch of a text that occurs more than once.

Comparing all windows of all texts would move many times the corpus. Instead,
each window belongs to an anchor: a place inside it that its own content
determines, so equal windows have their anchors at the same place. Windows next
to each other mostly share an anchor. Then

* windows whose anchor's content occurs nowhere else are not repeated;
* where all that an anchor's windows span occurs elsewhere, all are repeated;
* the windows of the few other anchors, at the edges of repeated passages, are
  compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.sources.storage import fresh_dir


class Anchors:
    """Runs of windows with a common anchor, in one text: ``first`` and ``last``
    window, ``core`` (content of the anchor) and ``whole`` (all that the windows
    span, with the anchor's place in it), both hashed."""

    def __init__(self, first: np.ndarray, last: np.ndarray, core: np.ndarray, whole: np.ndarray):
        self.first, self.last, self.core, self.whole = first, last, core, whole


def runs_of(owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of equal values."""
    first = np.flatnonzero(np.diff(owner, prepend=owner[0] - 1 if len(owner) else 0))
    return first, np.append(first[1:] - 1, len(owner) - 1) if len(first) else first


class WorkTables:
    """Tables that one job writes to new folders of the shared root, for itself,
    and deletes once nothing reads them again."""

    def __init__(self, spark: SparkSession):
        self.spark, self._paths = spark, {}

    def write(self, df: DataFrame, label: str) -> DataFrame:
        """``df`` written once and read from there."""
        path = fresh_dir(self.spark, label)
        df.write.parquet(path)
        self._paths[label] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *labels: str) -> None:
        """Delete tables that this object wrote."""
        for label in labels:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self._paths.pop(label))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder, to stay there, and read from it."""
    return WorkTables(df.sparkSession).write(df, label)


def join_gathered(docs: DataFrame, rows: DataFrame, how: str, name: str) -> DataFrame:
    """``docs`` joined on ``key`` with all ``rows`` of the key as one sorted array."""
    rest = [c for c in rows.columns if c != "key"]
    return docs.join(rows.groupBy("key").agg(F.sort_array(F.collect_list(F.struct(*rest))).alias(name)), "key", how)


def counted_repeats(rows: DataFrame, *keys: str) -> DataFrame:
    """Each value of ``keys`` that several rows share, and their number ``n``."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1")


def rows_among(rows: DataFrame, counts: DataFrame, *keys: str) -> DataFrame:
    """The ``rows`` whose ``keys`` are in ``counts``, a stored table of keys and ``n``.

    Keys that a thousandth of the counted rows share, so at most a thousand keys, are
    broadcast, and their rows stay where they are. Only the others are shuffled.
    """
    total = counts.agg(F.sum("n")).first()[0] or 0
    hot = F.broadcast(counts.where(F.col("n") * 1000 >= total).select(*keys))
    others = rows.join(hot, list(keys), "left_anti").join(counts.select(*keys), list(keys), "left_semi")
    return rows.join(hot, list(keys), "left_semi").unionByName(others)


def repeated_spans(docs: DataFrame, length: int, anchors: Callable[[str], Anchors],
                   windows: Callable[[str, list[tuple[int, int]]], Iterator[np.ndarray]]) -> DataFrame:
    """Maximal runs of units (bytes or words) covered by repeated windows of
    ``length``: ``key`` of ``docs`` (key, text), ``first`` unit and ``end``. Rows
    of ``docs`` may repeat; each counts as an occurrence.

    ``anchors`` gives a text's anchors and ``windows`` the hashes of its windows
    in the given ranges of first and last.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(k, anchors(t)) for k, t in zip(batch["key"], batch["text"])]
            found = [(k, a) for k, a in found if len(a.first)] or [(0, Anchors(*[np.empty(0, np.uint64)] * 4))]
            yield pd.DataFrame({
                "key": np.repeat(np.array([k for k, _ in found], np.int64), [len(a.first) for _, a in found]),
                **{n: np.concatenate([getattr(a, n) for _, a in found]).astype(np.int32) for n in ("first", "last")},
                **{n: np.concatenate([getattr(a, n) for _, a in found]).view(np.int64) for n in ("core", "whole")}})

    work = WorkTables(docs.sparkSession)
    every = work.write(docs.mapInPandas(find, "key long, first int, last int, core long, whole long"), "anchors")
    cores = work.write(counted_repeats(every, "core"), "cores")
    shared = work.write(rows_among(every, cores, "core"), "shared-anchors")
    work.drop("anchors", "cores")

    # All that an anchor's windows span, once each. What occurs again is repeated whole.
    contexts = work.write(shared.groupBy("core", "whole").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "first", "last")).alias("one")), "contexts")
    whole = rows_among(shared, contexts.where("n > 1"), "core", "whole").select("key", "first", "last")

    # Where one core has several contexts, compare their windows one by one. Equal
    # windows have equal cores, so core and hash together tell windows apart.
    mixed = work.write(counted_repeats(contexts, "core"), "mixed-cores")
    ranges = rows_among(contexts, mixed, "core").select("one.key", "one.first", "one.last", "core")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k, text, asked in zip(batch["key"], batch["text"], batch["ranges"]):
                cores = np.array([r["core"] for r in asked], np.int64)
                asked = [(r["first"], r["last"]) for r in asked]
                hashes = list(windows(text, asked))
                yield pd.DataFrame({
                    "key": np.int64(k), "first": np.concatenate([np.arange(a, b + 1, dtype=np.int32) for a, b in asked]),
                    "core": np.repeat(cores, [len(h) for h in hashes]), "hash": np.concatenate(hashes).view(np.int64)})

    asked = join_gathered(docs, ranges, "inner", "ranges")
    single = work.write(asked.mapInPandas(compare, "key long, first int, core long, hash long"), "windows")
    again = work.write(counted_repeats(single, "core", "hash"), "repeated-windows")
    edges = rows_among(single, again, "core", "hash").select("key", "first", F.col("first").alias("last"))
    by_first = Window.partitionBy("key").orderBy("first", "last")
    reached = F.max("last").over(by_first.rowsBetween(Window.unboundedPreceding, -1)) + length
    runs = whole.unionByName(edges).withColumn("new", F.coalesce(F.col("first") > reached, F.lit(True)).cast("int"))
    runs = runs.withColumn("run", F.sum("new").over(by_first.rowsBetween(Window.unboundedPreceding, 0)))
    spans = stored(runs.groupBy("key", "run").agg(
        F.min("first").alias("first"), (F.max("last") + length).alias("end")).drop("run"), "spans")
    work.drop("shared-anchors", "contexts", "mixed-cores", "windows", "repeated-windows")
    return spans
