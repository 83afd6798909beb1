"""Structured Streaming jobs over the live till feed.

Each ``run_*`` function starts its query with an available-now trigger
(process what has landed, then stop), waits for it and returns the output
table read back as a batch DataFrame. Called again with the same
``checkpoint`` folder it resumes after the last committed batch, which is how
a scheduled or restarted job continues without losing or repeating lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions import hour_start, instant_to_local, sale_instant
from tillsight.operators import sum0
from tillsight.plans.chain import daily_category_sales
from tillsight.plans.cleaning import clean_sales, clean_sales_with_instant
from tillsight.plans.current import bill_table, merge_batch_into_table, read_current_table, refresh_bill_table
from tillsight.settings import DEFAULT_CASHIER, DEFAULT_ZONE, RAW_COLUMNS
from tillsight.sources.blocks import BlockTable
from tillsight.sources.raw import select_raw
from tillsight.streaming.feed import few_state_partitions, read_feed, run_to_end


def _append(df: DataFrame, out: str, checkpoint: str):
    return (
        df.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def run_ingest(spark: SparkSession, landing: str, out: str, checkpoint: str,
               files_per_batch: int | None = None) -> DataFrame:
    """Append every landed batch to the raw lines table. The file sink
    commits each batch atomically in its log, so readers never see a partial
    batch and a restart never writes one twice."""
    run_to_end(_append(select_raw(read_feed(spark, landing, files_per_batch)), out, checkpoint))
    return spark.read.parquet(out)


def run_clean(spark: SparkSession, landing: str, out: str, checkpoint: str,
              cashier: str = DEFAULT_CASHIER, zone: str = DEFAULT_ZONE,
              files_per_batch: int | None = None) -> DataFrame:
    """Clean one cashier's lines as they arrive. Each line keeps its own
    product code, since the table-wide fallback cannot be decided early."""
    cleaned = clean_sales(read_feed(spark, landing, files_per_batch), cashier, zone, table_wide_sku=False)
    run_to_end(_append(cleaned, out, checkpoint))
    return spark.read.parquet(out)


def late_lines(feed: DataFrame, zone: str = DEFAULT_ZONE, min_hours: float = 24.0) -> DataFrame:
    """Lines exported more than ``min_hours`` after their sale instant."""
    inst = sale_instant("date")
    delay_h = (F.unix_micros("exported_at") - F.unix_micros("_inst")).cast("double") / 3.6e9
    return (
        feed.withColumn("_inst", inst)
        .where(F.col("_inst").isNotNull())
        .withColumn("delay_hours", delay_h)
        .where(F.col("delay_hours") > min_hours)
        .select("number", "line_no", "billed_by",
                F.to_date(instant_to_local("_inst", zone)).alias("sale_date"),
                "exported_at", "delay_hours")
    )


def run_late_alerts(spark: SparkSession, landing: str, out: str, checkpoint: str,
                    zone: str = DEFAULT_ZONE, files_per_batch: int | None = None) -> DataFrame:
    """Emit each line that reaches the feed more than a day after its sale as
    soon as its batch is processed."""
    run_to_end(_append(late_lines(read_feed(spark, landing, files_per_batch), zone), out, checkpoint))
    return spark.read.parquet(out)


def run_dedup(spark: SparkSession, landing: str, out: str, checkpoint: str,
              files_per_batch: int | None = None) -> DataFrame:
    """Pass each distinct raw line once, however late it is sent again.

    An exact re-send repeats ``exported_at``, so a batch is compared with the
    stored lines of its own export days only. A batch that runs again after a
    restart is not compared with what it wrote itself, and replaces that.
    """
    day = F.floor(F.unix_micros("exported_at") / 86_400_000_000)
    parts = ["exported_day", "_batch"]

    def process(batch: DataFrame, batch_id: int) -> None:
        new = select_raw(batch).withColumns({"exported_day": F.coalesce(day, F.lit(-1)), "_batch": F.lit(batch_id).cast("long")})
        # Makes the table on the first batch and leaves a stored one alone.
        new.limit(0).write.mode("ignore").partitionBy(*parts).parquet(out)
        days = [r["exported_day"] for r in new.select("exported_day").distinct().collect()]
        stored = spark.read.schema(new.schema).parquet(out).where(
            F.col("exported_day").isin(days) & (F.col("_batch") != batch_id))
        seen = new.unionByName(stored).groupBy(*RAW_COLUMNS, "exported_day").agg(
            F.count(F.when(F.col("_batch") != batch_id, 1)).alias("before"))
        fresh = seen.where("before = 0").drop("before").withColumn("_batch", F.lit(batch_id).cast("long"))
        # Each day is put together first, else every task would write a file for every day.
        fresh = fresh.hint("rebalance", F.col("exported_day"))
        fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(out)

    run_to_end(
        read_feed(spark, landing, files_per_batch).writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(process).trigger(availableNow=True).start())
    return spark.read.parquet(out).select(*RAW_COLUMNS)


# --------------------------------------------------------------- live tables

HOURLY_COLUMNS = "hour_start timestamp_ntz, category string, lines long, total_sales decimal(28,4), units_sold decimal(28,4), late_lines long"


def hourly_updates(spark: SparkSession, landing: str, zone: str = DEFAULT_ZONE,
                   max_delay_hours: float = 48.0, files_per_batch: int | None = None) -> DataFrame:
    """Streaming per (local hour, category) sums of accepted lines and the
    count of lines dropped as too late."""
    lines = clean_sales_with_instant(read_feed(spark, landing, files_per_batch), zone, table_wide_sku=False)
    lines = lines.where(F.col("date").isNotNull())
    delay = (F.unix_micros("exported_at") - F.unix_micros("sale_instant")).cast("double") / 3.6e9
    ok = delay <= max_delay_hours
    return lines.groupBy(hour_start("date").alias("hour_start"), "category").agg(
        F.count(F.when(ok, 1)).alias("lines"),
        sum0(F.when(ok, F.col("totalAmount"))).alias("total_sales"),
        sum0(F.when(ok, F.col("quantity"))).alias("units_sold"),
        F.count(F.when(~ok, 1)).alias("late_lines"),
    )


def run_hourly_category_sales(spark: SparkSession, landing: str, out: str, checkpoint: str,
                              zone: str = DEFAULT_ZONE, files_per_batch: int | None = None) -> DataFrame:
    """Maintain hourly sales per category from the live feed, accepting lines
    up to 48 hours late and counting the ones dropped.

    The running sums live in Spark's checkpointed state store, keyed by
    (hour, category), so state grows with hours x categories, never with
    lines. Each micro-batch emits only the rows it changed, which replace
    theirs in the stored table, month by month.
    """
    table = BlockTable(spark, out, HOURLY_COLUMNS)

    def process(batch: DataFrame, _batch_id: int) -> None:
        month = F.year("hour_start") * 12 + F.month("hour_start")
        # Computed once: each further reading would update and store the running sums again.
        rows = batch.withColumn("block", month.cast("long")).localCheckpoint()
        table.merge(rows, lambda stored, new: stored.join(new, ["hour_start", "category"], "left_anti").unionByName(new))

    with few_state_partitions(spark):
        q = (
            hourly_updates(spark, landing, zone, files_per_batch=files_per_batch)
            .writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(process)
            .trigger(availableNow=True)
            .start()
        )
    run_to_end(q)
    return hourly_table(spark, out)


def hourly_table(spark: SparkSession, out: str) -> DataFrame:
    cur = BlockTable(spark, out, HOURLY_COLUMNS).read()
    return cur.where(F.col("lines") > 0).select("hour_start", "category", "lines", "total_sales", "units_sold")


def late_line_counts(spark: SparkSession, out: str) -> DataFrame:
    """Lines dropped as too late, per hour and category."""
    cur = BlockTable(spark, out, HOURLY_COLUMNS).read()
    return cur.where(F.col("late_lines") > 0).select("hour_start", "category", "late_lines")


def run_bill_totals(spark: SparkSession, landing: str, out: str, checkpoint: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Keep a table of bill totals that applies line corrections as they arrive.

    Each batch is merged into the stored current lines, so a correction replaces
    its line, and the bills stored with the lines it touched are totalled anew.
    Both steps give the same tables when a restarted job repeats its last batch.
    """
    lines, bills = f"{out}/lines", f"{out}/bills"

    def process(batch: DataFrame, _batch_id: int) -> None:
        merge_batch_into_table(spark, batch, lines, runs=1)
        refresh_bill_table(spark, batch, lines, bills)

    run_to_end(
        read_feed(spark, landing, files_per_batch).writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(process).trigger(availableNow=True).start())
    return bill_table(spark, bills).read().drop("block")


# --------------------------------------------------------------- incremental daily table

def run_incremental_daily(spark: SparkSession, landing: str, out: str, checkpoint: str,
                          zone: str = DEFAULT_ZONE, files_per_batch: int | None = None) -> DataFrame:
    """Keep the daily category sales table current, recomputing only the sale
    days that each new export batch touches.

    Cleaned lines are stored partitioned by sale day and batch; for each
    batch the touched days are re-aggregated from their stored lines (the
    read is pruned to those day partitions) and only those day partitions of
    the table are replaced. Re-running a batch after a restart rewrites the
    same partitions with the same content.
    """
    lines_root, table_root = f"{out}/lines", f"{out}/daily"

    def process(batch: DataFrame, batch_id: int) -> None:
        cleaned = clean_sales(batch, None, zone, table_wide_sku=False).where(F.col("date").isNotNull())
        cleaned = cleaned.withColumn("sale_day", F.to_date("date")).withColumn("_batch", F.lit(batch_id))
        (
            # Each day is put together first, else every task would write a file for every day.
            cleaned.hint("rebalance", F.col("sale_day"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("sale_day", "_batch").parquet(lines_root)
        )
        lines = spark.read.schema(cleaned.schema).parquet(lines_root)
        touched = [r.sale_day for r in lines.where(F.col("_batch") == batch_id).select("sale_day").distinct().collect()]
        if not touched:
            return
        stored = lines.where(F.col("sale_day").isin(touched))
        daily = daily_category_sales(stored.drop("sale_day", "_batch")).withColumn("sale_day", F.col("sale_date"))
        (
            daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("sale_day").parquet(table_root)
        )

    q = (
        read_feed(spark, landing, files_per_batch).writeStream
        .option("checkpointLocation", checkpoint)
        .foreachBatch(process)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    return spark.read.parquet(table_root).select(
        "sale_date", "category", "lines", "bills", "total_sales", "units_sold"
    )


def run_upsert_current(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Merge each landed export batch into the stored current table, keeping
    the latest version of every bill line. A storage block is rewritten only once
    it has taken several batches; replaying a batch after a restart leaves the
    result unchanged."""
    q = (
        read_feed(spark, landing, files_per_batch).writeStream
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _id: merge_batch_into_table(spark, batch, table))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    return read_current_table(spark, table)
