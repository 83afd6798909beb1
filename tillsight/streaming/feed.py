"""The live till feed as a stream.

Export batches land as Parquet files in a folder; the stream picks them up in
arrival order. Every job keeps its progress in a checkpoint folder, so a
restarted job resumes after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillsight.sources.raw import RAW_SCHEMA, as_raw_lines


def read_feed(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming raw lines from the Parquet batches in ``landing``, with
    empty text as NULL."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return as_raw_lines(reader.parquet(landing))


# Partitions of state on a small cluster; a larger one uses as many as it has cores.
STATE_PARTITIONS = 16


@contextmanager
def few_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Start a stateful query inside this block to bound the partitions of its state.

    Each partition writes its own files in every batch, however few rows it holds. A
    query that resumes keeps the number that its checkpoint was made with.
    """
    name = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(name)
    spark.conf.set(name, str(min(int(usual), max(STATE_PARTITIONS, spark.sparkContext.defaultParallelism))))
    try:
        yield
    finally:
        spark.conf.set(name, usual)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything, re-raising its error."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
