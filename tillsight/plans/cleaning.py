"""From raw till lines to typed, filtered sales lines.

The rules, in order: keep one cashier's lines (or every cashier's); require
brand, category and name and a price that parses; label the category and keep
only labelled lines; type the numbers; show the sale time in local time; put
the price into its 50-rupee band; canonicalise the product code; derive the
day part. Every step is a column expression, so cleaning is one scan with no
shuffle. The only table-wide decision, whether product codes come from
``sku`` or from ``code``, is taken before the plan is built by looking for
one kept line that has a code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions import (
    MONEY,
    band_label,
    band_lo,
    canonical_sku,
    category_key,
    category_label,
    day_part,
    parse_decimal,
    sale_instant,
    sale_local_time,
)
from tillsight.functions.categories import has_label, label_of_key
from tillsight.sources.raw import as_raw_lines
from tillsight.settings import BAND_WIDTH, DEFAULT_CASHIER, DEFAULT_ZONE, RAW_COLUMNS

CLEAN_COLUMNS = RAW_COLUMNS + ["revenue", "band_lo", "price_range", "day_night"]

# Reasons a cashier's line is rejected, in the order they are tested.
REJECT_REASONS = ["missing_brand", "missing_category", "missing_name", "bad_price", "unknown_category"]


def _present(name: str) -> Column:
    # Exactly empty text counts as missing; white space alone is a value.
    c = F.col(name)
    return c.isNotNull() & (c != "")


def cashier_filter(cashier: str | None) -> Column:
    """Rows of one cashier by exact text, or of every named cashier when None."""
    if cashier is None:
        return _present("billed_by")
    return _present("billed_by") & (F.col("billed_by") == F.lit(cashier))


def required_filter() -> Column:
    """Brand, category and name present and a price that parses."""
    return (
        _present("brand")
        & _present("category")
        & _present("name")
        & parse_decimal("saleUnitPrice").isNotNull()
    )


def keep_rule(cashier: str | None = None) -> Column:
    """Whether cleaning keeps a raw line of the cashier (of any named one when None)."""
    return cashier_filter(cashier) & required_filter() & has_label("category")


def kept_lines(raw: DataFrame, cashier: str | None = DEFAULT_CASHIER) -> DataFrame:
    """Raw lines that survive cleaning, still as text, with empty text as NULL.

    The filters give the same answer on raw text and on text whose empty
    cells were turned into NULL, so they are applied to the scanned columns
    first: the cashier and presence tests then reach the Parquet reader as
    pushed filters, and only surviving rows are normalised. The label test is
    a single regular expression over the category key.
    """
    return as_raw_lines(raw.where(keep_rule(cashier)))


def typed_lines(kept: DataFrame, zone: str | Column = DEFAULT_ZONE, sku: Column | None = None,
                extra: list[str] | None = None) -> DataFrame:
    """Type and enrich kept lines. ``zone`` may be a column of zone names.

    ``sku`` gives the source text of the product code; by default the line's
    own ``sku``. ``extra`` names input columns to carry along at the end.
    Values used more than once (local time, price, category key) are computed
    in a first projection and reused by the second, so each is evaluated once
    per row.
    """
    extra = list(extra or [])
    sku_src = F.col("sku") if sku is None else sku
    stage = kept.select(
        F.col("number"),
        F.col("line_no"),
        sale_local_time("date", zone).alias("_local"),
        F.col("billed_by"),
        category_key("category").alias("_key"),
        F.col("brand"),
        F.col("name"),
        parse_decimal("saleUnitPrice").alias("_price"),
        parse_decimal("quantity").alias("_qty"),
        parse_decimal("totalAmount").alias("totalAmount"),
        canonical_sku(sku_src).alias("sku"),
        F.col("code"),
        F.col("customerName"),
        F.col("customerMobile"),
        F.col("exported_at"),
        *[F.col(c) for c in extra],
    )
    lo = band_lo("_price", BAND_WIDTH)
    stage = stage.withColumn("_lo", lo)
    return stage.select(
        F.col("number"),
        F.col("line_no"),
        F.col("_local").alias("date"),
        F.col("billed_by"),
        label_of_key("_key").alias("category"),
        F.col("brand"),
        F.col("name"),
        F.col("_price").alias("saleUnitPrice"),
        F.col("_qty").alias("quantity"),
        F.col("totalAmount"),
        F.col("sku"),
        F.col("code"),
        F.col("customerName"),
        F.col("customerMobile"),
        F.col("exported_at"),
        (F.col("_price") * F.col("_qty")).alias("revenue"),
        F.col("_lo").alias("band_lo"),
        band_label("_lo", BAND_WIDTH).alias("price_range"),
        day_part("_local").alias("day_night"),
        *[F.col(c) for c in extra],
    )


def sku_source(kept: DataFrame) -> Column:
    """The product code text: ``sku``, unless no kept line has one, in which
    case ``code`` for every line.

    The table-wide decision is taken once, before the plan is built, by
    looking for a single kept line with a code; Spark stops at the first
    partition that has one, so in the usual case this reads one partition.
    The cleaning plan then refers to a plain column, with no subquery that
    could be re-executed wherever the code is used.
    """
    has_sku = not kept.where(F.col("sku").isNotNull()).select("sku").isEmpty()
    return F.col("sku") if has_sku else F.col("code")


def clean_sales(raw: DataFrame, cashier: str | None = DEFAULT_CASHIER,
                zone: str | Column = DEFAULT_ZONE, table_wide_sku: bool = True) -> DataFrame:
    """Typed sales lines of one cashier (all cashiers when ``cashier`` is None).

    With ``table_wide_sku`` off, each line keeps its own ``sku``; jobs that
    never read the product code use that to skip the extra pass.
    """
    kept = kept_lines(raw, cashier)
    return typed_lines(kept, zone, sku_source(kept) if table_wide_sku else None)


def clean_sales_all_cashiers(raw: DataFrame, zone: str | Column = DEFAULT_ZONE,
                             table_wide_sku: bool = True) -> DataFrame:
    """Every named cashier's lines cleaned at once, billed_by kept as given."""
    return clean_sales(raw, None, zone, table_wide_sku)


def clean_sales_with_instant(raw: DataFrame, zone: str | Column = DEFAULT_ZONE,
                             table_wide_sku: bool = True) -> DataFrame:
    """All-cashier cleaned lines plus ``sale_instant``, the absolute time of
    the sale, for joins against data stamped in absolute time."""
    kept = kept_lines(raw, None).withColumn("sale_instant", sale_instant("date"))
    sku = sku_source(kept) if table_wide_sku else None
    return typed_lines(kept, zone, sku, extra=["sale_instant"])


def clean_with_store_zone(raw: DataFrame, roster: DataFrame, table_wide_sku: bool = True) -> DataFrame:
    """Clean the lines of roster cashiers, each in its store's own time zone,
    adding the till's ``store_code``.

    The roster is one row per till, so the join is a many-to-one lookup that
    adaptive execution turns into a broadcast once it has measured the roster.
    """
    tills = roster.select(F.col("cashier_id").alias("billed_by"), "store_code", "time_zone")
    kept = kept_lines(raw, None).join(tills, "billed_by")
    sku = sku_source(kept) if table_wide_sku else None
    return typed_lines(kept, F.col("time_zone"), sku, extra=["store_code"])


def rejection_reason() -> Column:
    """First failing rule of a cashier's line, or NULL when the line is kept."""
    return (
        F.when(~_present("brand"), "missing_brand")
        .when(~_present("category"), "missing_category")
        .when(~_present("name"), "missing_name")
        .when(parse_decimal("saleUnitPrice").isNull(), "bad_price")
        .when(~has_label("category"), "unknown_category")
    )


def quarantine(raw: DataFrame, cashier: str = DEFAULT_CASHIER) -> DataFrame:
    """The cashier's lines that cleaning drops, each with its first reason."""
    return as_raw_lines(
        raw.where(cashier_filter(cashier))
        .withColumn("reason", rejection_reason())
        .where(F.col("reason").isNotNull())
    )


def stage_counts(raw: DataFrame, cashier: str = DEFAULT_CASHIER) -> DataFrame:
    """Rows left after each cleaning stage, counted in one pass over the input."""
    mine = cashier_filter(cashier)
    req = mine & required_filter()
    labelled = req & has_label("category")
    counts = raw.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count(F.when(mine, 1)).alias("cashier"),
        F.count(F.when(req, 1)).alias("required"),
        F.count(F.when(labelled, 1)).alias("category"),
    )
    return counts.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(s).alias("stage"), F.col(s).cast("bigint").alias("rows"))
                for s in ["raw", "cashier", "required", "category"]
            ])
        ).alias("s")
    ).select("s.stage", "s.rows")


def category_map(raw: DataFrame) -> DataFrame:
    """Every distinct non-empty category text with its label (or NULL) and
    its line count. The label is computed once per distinct text, after the
    aggregate has reduced the lines."""
    return (
        raw.where(_present("category"))
        .groupBy(F.col("category").alias("raw_category"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("raw_category", category_label("raw_category").alias("label"), "lines")
    )


def sku_map(raw: DataFrame, cashier: str | None = DEFAULT_CASHIER) -> DataFrame:
    """How each product code on the kept lines becomes its canonical form,
    including the table-wide fallback to ``code``."""
    kept = kept_lines(raw, cashier)
    src = sku_source(kept)
    return (
        kept.groupBy(src.alias("raw_sku"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("raw_sku", canonical_sku("raw_sku").alias("sku"), "lines")
    )


__all__ = [
    "CLEAN_COLUMNS",
    "MONEY",
    "REJECT_REASONS",
    "category_map",
    "clean_sales",
    "clean_sales_all_cashiers",
    "clean_sales_with_instant",
    "clean_with_store_zone",
    "kept_lines",
    "quarantine",
    "sku_map",
    "stage_counts",
    "typed_lines",
]
