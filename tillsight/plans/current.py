"""The current version of every bill line, and bills built from it.

The export can deliver a line twice (an exact repeat) or deliver a
correction later with the same bill number and line number and a later
``exported_at``. The current table keeps, per (number, line_no), the row
with the latest ``exported_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions import parse_decimal, sale_instant
from tillsight.operators import latest_per_key, sum0
from tillsight.settings import RAW_COLUMNS
from tillsight.sources.blocks import BlockTable

LINE_KEY = ["number", "line_no"]


def mergeable(raw: DataFrame) -> DataFrame:
    """Lines with a bill number; others cannot be merged and are left out."""
    return raw.where(F.col("number").isNotNull() & (F.col("number") != ""))


def current_lines(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest version of every (number, line_no). The result does not depend
    on how the input was split into batches or in which order they came.

    ``columns`` names what to carry beside the key and ``exported_at``; a report
    that needs few columns reads and shuffles only those.
    """
    wanted = RAW_COLUMNS if columns is None else [*LINE_KEY, *columns, "exported_at"]
    return latest_per_key(mergeable(raw).select(*wanted), LINE_KEY, "exported_at")


def merge_batch(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge one export batch into a current table: a later exported_at
    replaces the stored row, an earlier one never does."""
    return current_lines(current.select(*RAW_COLUMNS).unionByName(mergeable(batch).select(*RAW_COLUMNS)))


def bill_totals(current: DataFrame) -> DataFrame:
    """One row per bill of the current lines: line count, total (unparseable
    amounts count 0), first sale instant and latest export time."""
    return current.groupBy("number").agg(
        F.count(F.lit(1)).alias("lines"),
        sum0(F.coalesce(parse_decimal("totalAmount"), F.lit(0))).alias("total"),
        F.min(sale_instant("date")).alias("first_sale"),
        F.max("exported_at").alias("last_export"),
    )


# Bill numbers run in sequence per store, so a block of consecutive numbers is
# stored together. Stores share 256 groups of at most 2^17 blocks each.
BLOCK_SIZE = 10_000
STORE_GROUPS = 256
GROUP_BLOCKS = 1 << 17


def storage_block(number: str = "number") -> Column:
    """Block of a bill in the stored tables, from its store and the last nine
    digits of its number: new bills land in few recent blocks. Numbers without a
    '/' or digits at the end share one block per group."""
    group = F.pmod(F.xxhash64(F.substring_index(number, "/", 1)), F.lit(STORE_GROUPS))
    digits = F.regexp_extract(number, r"/.*?([0-9]{1,9})\s*\z", 1).try_cast("bigint")
    block = F.coalesce(F.floor(digits / BLOCK_SIZE), F.lit(GROUP_BLOCKS - 1))
    return (group * GROUP_BLOCKS + block).cast("bigint")


# A stored table keeps this many neighbouring blocks in one folder, over a million
# bills of a store, so that its files stay large and few.
FOLDER_BLOCKS = 128

# Export batches that a block takes before its lines are merged into one run. Late lines
# and corrections touch old blocks in every batch; rewriting these each time would cost
# far more than the batch itself.
MERGED_RUNS = 4


def storage_folder() -> Column:
    """The ``block`` under which the stored tables keep a bill."""
    return F.floor(storage_block() / FOLDER_BLOCKS).cast("bigint")


def current_table(spark: SparkSession, table: str) -> BlockTable:
    """The stored lines at ``table``, some of them in several versions."""
    return BlockTable(spark, table, ", ".join(
        f"{c} {'timestamp' if c == 'exported_at' else 'string'}" for c in RAW_COLUMNS))


def _latest(lines: DataFrame) -> DataFrame:
    return latest_per_key(lines, [*LINE_KEY, "block"], "exported_at")


def merge_batch_into_table(spark: SparkSession, batch: DataFrame, table: str, runs: int = MERGED_RUNS) -> None:
    """Merge one export batch into the stored current table at ``table``.

    The batch is stored by block. Blocks that already hold ``runs`` runs are
    merged with it and replaced; the others are merged when they are read. A later
    exported_at replaces a stored line and an earlier one never does, so a restarted
    job may repeat its last batch.
    """
    lines = mergeable(batch).select(*RAW_COLUMNS).withColumn("block", storage_folder())
    current_table(spark, table).merge(lines, lambda stored, new: _latest(stored.unionByName(new)), runs)


def read_current_table(spark: SparkSession, table: str) -> DataFrame:
    """The latest version of every stored line, without its storage column."""
    return _latest(current_table(spark, table).read()).select(*RAW_COLUMNS)


def bill_table(spark: SparkSession, table: str) -> BlockTable:
    """The stored totals of ``bill_totals`` at ``table``."""
    return BlockTable(spark, table, "number string, lines long, total decimal(28,4), first_sale timestamp, last_export timestamp")


def refresh_bill_table(spark: SparkSession, batch: DataFrame, lines: str, table: str) -> None:
    """Total anew, from the stored lines at ``lines``, the bills in the blocks
    that a batch touched, and replace these blocks of the bill table. The batch must
    have been merged with ``runs=1``, which leaves one version of each line there."""
    touched = mergeable(batch).select(storage_folder().alias("block")).distinct()
    stored = current_table(spark, lines).read(touched)
    bill_table(spark, table).replace(bill_totals(stored).withColumn("block", storage_folder()))
