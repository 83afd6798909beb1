"""Writing report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillsight.functions.export import cell_text


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Create or fully replace a Parquet table."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_text_report(df: DataFrame, path: str) -> None:
    """Create or fully replace header-first delimited text for spreadsheet users.

    Cells are stripped text, and missing values or NaN-like words are blank.
    One file is written per partition of ``df``, so a large report is written
    by many tasks and a small one, coalesced by the caller, as one file.
    """
    out = df.select(*[cell_text(c).alias(c.strip()) for c in df.columns])
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("emptyValue", "")
        .option("escape", '"')
        .csv(path)
    )
