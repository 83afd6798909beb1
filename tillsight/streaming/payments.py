"""Payments matched with bill lines while both feeds arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.streaming.feed import few_state_partitions, read_feed, run_to_end

PAYMENT_SCHEMA = "payment_id long, number string, tender string, amount decimal(14,2), paid_at timestamp"


def match_payments(payments: DataFrame, lines: DataFrame, wait: dt.timedelta, late: dt.timedelta) -> DataFrame:
    """Streaming rows of ``payments`` with ``matched``, several for a payment whose bill
    was exported at several times."""
    tolerance = f"{int(late.total_seconds())} seconds"

    def bill(own: str) -> Column:
        # Rows without a number match nothing, but they tell how far their feed has come.
        # A key of their own keeps them in the stream and spreads them out.
        return F.coalesce(F.nullif("number", F.lit("")), F.concat(F.lit(f"\0{own}"), F.col(own).cast("string")))

    paid = payments.withColumn("_bill", bill("payment_id")).withWatermark("paid_at", tolerance)
    seen = lines.select(bill("exported_at").alias("_number"), "exported_at").withWatermark("exported_at", tolerance)
    seen = seen.dropDuplicates(["_number", "exported_at"])
    near = (F.col("_bill") == F.col("_number")) & F.col("exported_at").between(F.col("paid_at") - F.lit(wait), F.col("paid_at") + F.lit(wait))
    return paid.join(seen, near, "left_outer").select(*payments.columns, F.col("_number").isNotNull().alias("matched"))


def run_payment_matches(spark: SparkSession, lines: str, payments: str, out: str, checkpoint: str,
                        wait: dt.timedelta = dt.timedelta(hours=48), late: dt.timedelta = dt.timedelta(hours=1),
                        files_per_batch: int | None = None) -> DataFrame:
    """One row per payment decided so far: whether a line of its bill was exported at
    most ``wait`` before or after it was paid.

    A match is known at once. A payment counts as unmatched when both feeds have passed
    the last moment at which a line could match it, so one feed may run ahead of the
    other; payments and lines are then forgotten. Rows that come more than ``late``
    after newer ones of their feed may be missed. The job resumes from ``checkpoint``.
    """
    reader = spark.readStream.schema(PAYMENT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    found = match_payments(reader.parquet(payments), read_feed(spark, lines, files_per_batch), wait, late)
    with few_state_partitions(spark):
        query = (found.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
                 .outputMode("append").trigger(availableNow=True).start())
    run_to_end(query)
    return spark.read.parquet(out).distinct()
