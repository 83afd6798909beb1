"""Reading raw till exports.

A raw export has a header row and one row per bill line. Every column but
``exported_at`` is kept as the exact text typed at the till: no type
inference, so ``00120.0`` and ``1,299`` keep their characters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions.text import empty_to_null
from tillsight.settings import RAW_COLUMNS, RAW_TEXT_COLUMNS

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_TEXT_COLUMNS]
    + [T.StructField("exported_at", T.TimestampType())]
)


class RawInputError(ValueError):
    """The raw export cannot be used: no data rows or a required column missing."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def strip_headers(df: DataFrame) -> DataFrame:
    """Header names lose surrounding white space and keep their case."""
    return df.toDF(*[c.strip() for c in df.columns])


def as_raw_lines(df: DataFrame) -> DataFrame:
    """Normalise a frame of raw lines: stripped headers, text columns as text
    with exact empty strings as NULL, exported_at as a timestamp."""
    df = strip_headers(df)
    cols = []
    for name in df.columns:
        if name == "exported_at":
            c = F.col(name)
            if not isinstance(df.schema[name].dataType, T.TimestampType):
                c = empty_to_null(c.cast("string")).try_cast("timestamp")
            cols.append(c.alias(name))
        else:
            cols.append(empty_to_null(F.col(name).cast("string")).alias(name))
    return df.select(*cols)


def raw_lines(spark: SparkSession, data_dir: str, table: str = "pos_lines") -> DataFrame:
    """The raw lines table of a data folder, with empty text as NULL."""
    return as_raw_lines(read_table(spark, data_dir, table))


def read_export(spark: SparkSession, path: str, fmt: str = "parquet", multiline: bool = True) -> DataFrame:
    """Read a raw export file or folder, Parquet or header-first delimited text.

    Delimited text is read with every column as text. Quoted cells may hold
    line breaks, so a file is read by one task. For exports known to have none,
    ``multiline=False`` lets Spark split large files.
    """
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt == "csv":
        df = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("escape", '"')
            .option("multiLine", multiline)
            .option("nullValue", None)
            .option("emptyValue", "")
            .csv(path)
        )
    else:
        raise ValueError(f"unsupported export format {fmt!r}")
    return as_raw_lines(df)


def validate_raw(df: DataFrame) -> DataFrame:
    """Reject an export without a billed_by column or without data rows."""
    if "billed_by" not in df.columns:
        raise RawInputError(f"column 'billed_by' not found; columns are {df.columns}")
    if df.isEmpty():
        raise RawInputError("the raw export has no data rows")
    return df


def select_raw(df: DataFrame) -> DataFrame:
    """The standard raw columns in export order (missing ones as NULL text).
    Header names are stripped before columns are looked up."""
    df = strip_headers(df)
    cols = [
        (F.col(c) if c in df.columns else F.lit(None).cast("string")).alias(c)
        for c in RAW_TEXT_COLUMNS
    ]
    ts = F.col("exported_at") if "exported_at" in df.columns else F.lit(None).cast("timestamp")
    return df.select(*cols, ts.alias("exported_at"))


__all__ = [
    "RAW_COLUMNS",
    "RAW_SCHEMA",
    "RawInputError",
    "as_raw_lines",
    "raw_lines",
    "read_export",
    "read_table",
    "select_raw",
    "strip_headers",
    "table_path",
    "validate_raw",
]
