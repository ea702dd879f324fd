"""Raw sources and sinks: declared tables, checked readers, stored tables and histories."""

from clinrisk.sources.catalog import EXTRACT_TIME, KEY, PATIENT_ID, RAW_COLUMNS, RAW_TABLES, declared_columns
from clinrisk.sources.reader import (
    MissingColumnsError,
    check_declared,
    extract_times,
    latest_extract,
    read_source,
    read_table,
    source_path,
)

__all__ = [
    "EXTRACT_TIME",
    "KEY",
    "PATIENT_ID",
    "RAW_COLUMNS",
    "RAW_TABLES",
    "MissingColumnsError",
    "check_declared",
    "declared_columns",
    "extract_times",
    "latest_extract",
    "read_source",
    "read_table",
    "source_path",
]
