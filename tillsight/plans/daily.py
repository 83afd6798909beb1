"""The scheduled daily job and its run manifest.

The job cleans one cashier's raw lines once, keeps them cached for the
reports, replaces every named output and describes the run in a manifest.
A report that fails does not stop the others; the job raises at the end,
naming every failure, so that a partial run never looks complete.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.plans import reports
from tillsight.plans.cleaning import clean_sales
from tillsight.settings import DEFAULT_CASHIER, DEFAULT_RUN_AT, DEFAULT_ZONE, FOCUS_CATEGORIES
from tillsight.sources.raw import select_raw
from tillsight.sources.sinks import write_table, write_text_report

MANIFEST = "RunMetadata"

# How many report outputs are computed and written at the same time.
CONCURRENT_WRITES = 4

class ReportFailure(RuntimeError):
    """Raised after a daily run in which some reports or writes failed."""


def _top(category: str, measure: str) -> Callable[[DataFrame], DataFrame]:
    return lambda sales: reports.top_customers(reports.customer_keys(sales.where(F.col("category") == category)), measure)


CUSTOMER = ("customerName", "customerMobile")


class Output(NamedTuple):
    """One named result of the daily job.

    ``order`` is its row order in exports for people to read, ``-`` for descending and
    ``_lo`` for the lower edge of its price band. ``needs`` names raw columns and
    ``focus`` says that a focus category must have lines; without them the output is
    empty. ``small`` ones are bounded by categories, bands, segments or k, and are
    exported as one file.
    """

    name: str
    build: Callable[[DataFrame], DataFrame]
    order: tuple[str, ...] = ()
    needs: tuple[str, ...] = ()
    focus: bool = False
    small: bool = False
    band: str = "price_range"


# In the order of the manifest.
OUTPUTS = [
    Output("Product_PriceRange", lambda s: reports.product_price_range(s), ("category", "brand", "name")),
    Output("Category_PriceRange", lambda s: reports.category_price_range(s), ("category", "_lo"), small=True),
    Output("Brand_PriceRange", lambda s: reports.brand_price_range(s), ("category", "brand", "_lo")),
    Output("Cat_DayNight_PriceRange", lambda s: reports.category_day_night(s), ("category", "_lo"), small=True),
    Output("Brand_DayNight_PriceRange", lambda s: reports.brand_day_night(s), ("category", "brand", "_lo")),
    *[Output(f"Top5_{category}_{kind}", _top(category, measure), (f"-{measure}", "customer_display"), CUSTOMER, focus=True, small=True)
      for category in FOCUS_CATEGORIES for kind, measure in (("Value", "total_value"), ("Volume", "total_units"))],
    Output("Time_Analysis_Summary", lambda s: reports.time_segment_summary(s), ("time_segment",), ("number",), small=True),
    Output("Time_Analysis_Bill_Level", lambda s: reports.bill_level(s), needs=("number",)),
    Output("Cosmetics_PriceBands", lambda s: reports.focus_price_bands(s), ("category", "_lo"), focus=True, small=True,
           band="price_band_100"),
]
OUTPUT_ORDER = [o.name for o in OUTPUTS]
BY_NAME = {o.name: o for o in OUTPUTS}


def _focus_lines(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("category").isin(*FOCUS_CATEGORIES))


def compute_outputs(sales: DataFrame, raw_columns: list[str], focus_present: bool) -> tuple[
        dict[str, DataFrame], list[str], dict[str, str]]:
    """The lazy outputs by name, the names of those without the lines or columns they
    need, and the error text of those that could not be built."""
    usable = {o.name for o in OUTPUTS if set(o.needs) <= set(raw_columns) and (focus_present or not o.focus)}
    built: dict[str, DataFrame] = {}
    failed: dict[str, str] = {}
    for name in filter(usable.__contains__, OUTPUT_ORDER):
        try:
            built[name] = BY_NAME[name].build(sales)
        except Exception as exc:  # the others are still written
            failed[name] = f"{type(exc).__name__}: {exc}"
    return built, [name for name in OUTPUT_ORDER if name not in usable], failed


def format_run_at(run_at: dt.datetime) -> str:
    return run_at.strftime("%Y-%m-%d %H:%M:%S")


MANIFEST_SCHEMA = T.StructType([
    T.StructField("tab", T.StringType()),
    T.StructField("run_at", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("cols", T.IntegerType()),
])


def run_manifest(spark: SparkSession, raw: DataFrame, cashier: str = DEFAULT_CASHIER,
                 zone: str = DEFAULT_ZONE, run_at: dt.datetime = DEFAULT_RUN_AT) -> DataFrame:
    """The manifest a daily run would write, without writing the reports.

    The cleaned lines are persisted once and every output is computed from
    them, so the input is scanned once however many outputs there are. Outputs
    that fail are absent.
    """
    columns = [c.strip() for c in raw.columns]
    sales = clean_sales(select_raw(raw), cashier, zone, table_wide_sku=False)
    sales = sales.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        has_focus = not _focus_lines(sales).isEmpty()
        outputs, _, _ = compute_outputs(sales, columns, has_focus)
        stamp = format_run_at(run_at)
        with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
            sizes = list(pool.map(_computed_rows, outputs.values()))
        rows = [(MANIFEST, stamp, None, None)] + [
            (name, stamp, size, len(df.columns)) for (name, df), size in zip(outputs.items(), sizes) if size is not None
        ]
    finally:
        sales.unpersist()
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def export_view(name: str, df: DataFrame, single_file: bool = False) -> DataFrame:
    """An output in reading order, bands in numeric order.

    Small outputs become one partition sorted inside its task; larger ones
    are sorted across the cluster by a range-partitioned sort. The bill-level
    output stays unsorted.
    """
    output = BY_NAME.get(name)
    if output is None or not output.order:
        return df.coalesce(1) if single_file else df
    keys = [F.desc(k[1:]) if k.startswith("-") else F.asc(k) for k in output.order]
    if "_lo" in output.order:
        df = df.withColumn("_lo", F.regexp_extract(output.band, r"^\[(-?[0-9]+),", 1).cast("bigint"))
    out = df.coalesce(1).sortWithinPartitions(*keys) if single_file else df.orderBy(*keys)
    return out.drop("_lo") if "_lo" in output.order else out


def run_daily_reports(spark: SparkSession, raw: DataFrame, out_root: str,
                      cashier: str = DEFAULT_CASHIER, zone: str = DEFAULT_ZONE,
                      run_at: dt.datetime | None = None, fmt: str = "parquet") -> DataFrame:
    """Clean once, compute every report, replace each output under
    ``out_root/<name>`` and write the manifest as ``out_root/RunMetadata``.

    ``fmt`` is ``parquet`` (typed) or ``csv`` (spreadsheet text). Each
    output's row count is observed while it is written, so no report is
    computed twice. Returns the manifest as read back from storage. Raises
    before writing anything when no line survives cleaning, and after writing
    when any analysis or write failed.
    """
    run_at = run_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    columns = [c.strip() for c in raw.columns]
    sales = clean_sales(select_raw(raw), cashier, zone, table_wide_sku=False)
    sales = sales.persist(StorageLevel.MEMORY_AND_DISK)
    root = out_root.rstrip("/")

    def write(name: str, df: DataFrame) -> None:
        path = f"{root}/{name}"
        if fmt == "csv":
            write_text_report(export_view(name, df, name == MANIFEST or BY_NAME[name].small), path)
        else:
            write_table(df, path)

    try:
        if sales.isEmpty():
            raise ReportFailure("no sales line survived cleaning; nothing was written")
        has_focus = not _focus_lines(sales).isEmpty()
        outputs, skipped, failed = compute_outputs(sales, columns, has_focus)
        write_failed: dict[str, str] = {}
        counts: dict[str, int | None] = {}

        def write_counted(name: str, df: DataFrame) -> tuple[str, int | None, str | None]:
            seen = Observation(f"rows of {name}")
            try:
                write(name, df.observe(seen, F.count(F.lit(1)).alias("rows")))
                return name, seen.get["rows"], None
            except Exception as exc:  # keep writing the other outputs
                return name, None, f"{type(exc).__name__}: {exc}"

        # The outputs are independent Spark jobs over the cached lines; a few
        # run at once so that small reports do not leave the cluster idle.
        with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
            for name, rows_written, error in pool.map(lambda kv: write_counted(*kv), outputs.items()):
                counts[name] = rows_written
                if error:
                    write_failed[name] = error
        for name in skipped:
            # A skipped report replaces its old output with an empty table so
            # that stale numbers do not look current.
            try:
                write(name, spark.createDataFrame([], BY_NAME[name].build(sales).schema))
            except Exception as exc:
                write_failed[name] = f"{type(exc).__name__}: {exc}"
        stamp = format_run_at(run_at)
        rows = [(MANIFEST, stamp, None, None)] + [
            (name, stamp, counts[name], len(df.columns)) for name, df in outputs.items() if name not in write_failed
        ]
        # One small file, so the manifest reads back in production order.
        write(MANIFEST, spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1))
        problems = {**failed, **write_failed}
        if problems:
            raise ReportFailure("daily run incomplete: " + "; ".join(f"{k}: {v}" for k, v in problems.items()))
    finally:
        sales.unpersist()
    path = f"{root}/{MANIFEST}"
    if fmt == "csv":
        return spark.read.option("header", True).csv(path)
    return spark.read.parquet(path)


def _computed_rows(df: DataFrame) -> int | None:
    """Rows of an output with every column computed; None if that fails."""
    seen = Observation()
    try:
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
        return seen.get["rows"]
    except Exception:  # the output is left out of the manifest
        return None
