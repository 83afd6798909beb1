"""A SparkSession configured the way the jobs expect to run."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(app: str = "tillsight", master: str | None = None,
                  checkpoint_dir: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """Get or create a session with adaptive execution, skew-join splitting
    and partition coalescing on, and the web UI off.

    ``checkpoint_dir`` must be a folder every executor can reach (HDFS, S3,
    a shared mount); jobs keep intermediate tables and streaming state there.
    """
    b = (
        SparkSession.builder.appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if master:
        b = b.master(master)
    if checkpoint_dir:
        b = b.config("spark.checkpoint.dir", checkpoint_dir)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()
