"""Stored tables that change block by block and survive a stop at any moment.

Rows lie in ``rows/run=<id>/block=<n>/``. Each change writes the blocks it
touches to a new run, then a new numbered table under ``index/`` that names the
runs in force for every block. Nothing stored is overwritten: until the index is
complete, readers see the table as it was. Runs that no index in use names can be
removed by whoever owns the folder. A table takes one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class BlockTable:
    """The table at ``path``. ``columns`` is its schema text without ``block``,
    the bigint that every row written must carry."""

    def __init__(self, spark: SparkSession, path: str, columns: str):
        self.spark, self.path, self.columns = spark, path, f"{columns}, block long"

    def _index(self) -> tuple[DataFrame | None, int]:
        """Blocks with their runs, if any were ever written, and the next number."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/index")
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        found = files.listStatus(folder) if files.exists(folder) else []
        numbers = sorted((int(f.getPath().getName()) for f in found), reverse=True)
        for n in numbers:
            done = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/index/{n}/_SUCCESS")
            if files.exists(done):
                return self.spark.read.schema("block long, run string").parquet(f"{self.path}/index/{n}"), numbers[0] + 1
        return None, numbers[0] + 1 if numbers else 0

    def _rows(self, folders: list[str]) -> DataFrame:
        """The rows in some of the table's folders, and only these are listed and read."""
        reader = self.spark.read.schema(f"{self.columns}, run string").option("basePath", f"{self.path}/rows")
        return reader.parquet(*[f"{self.path}/rows/{folder}" for folder in folders])

    def read(self, blocks: DataFrame | None = None) -> DataFrame:
        """The current rows with their ``block``, of all blocks or of those that
        ``blocks`` names; none before the first change. The driver sees one name per
        block read."""
        index, _ = self._index()
        if index is not None and blocks is not None:
            index = index.join(blocks.select("block").distinct(), "block", "left_semi")
        live = [] if index is None else [f"run={r.run}/block={r.block}" for r in index.collect()]
        return self._rows(live).drop("run") if live else self._empty()

    def _empty(self) -> DataFrame:
        # The filter lets Spark drop the table from a plan instead of starting tasks for it.
        return self.spark.createDataFrame([], self.columns).where("false")

    def _store(self, rows: DataFrame, kept: DataFrame | None = None) -> None:
        """Write ``rows`` as a new run, in place of what their blocks hold or, in the
        blocks that ``kept`` names, beside it."""
        run = uuid.uuid4().hex
        rows.hint("rebalance", F.col("block")).write.partitionBy("block").parquet(f"{self.path}/rows/run={run}")
        new = self._rows([f"run={run}"]).select("block", "run").distinct()
        index, number = self._index()
        if index is not None:
            replaced = new if kept is None else new.join(kept, "block", "left_anti")
            new = index.join(replaced, "block", "left_anti").unionByName(new)
        new.write.parquet(f"{self.path}/index/{number}")

    def replace(self, rows: DataFrame) -> None:
        """Put ``rows`` in place of everything stored in their blocks."""
        self._store(rows)

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame], runs: int = 1) -> None:
        """Replace the blocks of ``rows`` by ``combine(stored rows of these blocks, rows)``.

        With more ``runs``, a block takes that many before they are combined into one;
        until then new rows lie beside the stored ones, and readers combine them.
        """
        index, _ = self._index()
        if index is None or runs == 1:
            self._store(combine(self.read(rows), rows))
            return
        held = index.groupBy("block").count()
        full = held.where(F.col("count") >= runs).select("block")
        stored = self._empty() if full.isEmpty() else self.read(full.join(rows.select("block").distinct(), "block", "left_semi"))
        self._store(combine(stored, rows), held.where(F.col("count") < runs).select("block"))
