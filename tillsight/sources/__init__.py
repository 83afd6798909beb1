"""Reading raw till exports and writing report tables."""

from tillsight.sources.raw import (
    RAW_SCHEMA,
    RawInputError,
    as_raw_lines,
    raw_lines,
    read_export,
    read_table,
    select_raw,
    table_path,
    validate_raw,
)
from tillsight.sources.sinks import write_table, write_text_report
from tillsight.sources.storage import fresh_dir, shared_root

__all__ = [
    "RAW_SCHEMA",
    "RawInputError",
    "as_raw_lines",
    "fresh_dir",
    "raw_lines",
    "read_export",
    "read_table",
    "select_raw",
    "shared_root",
    "table_path",
    "validate_raw",
    "write_table",
    "write_text_report",
]
