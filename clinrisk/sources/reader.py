"""Readers for the raw extract tables.

A raw root is a folder with one Parquet dataset per raw table, named
``<table>.parquet``. Tables can also be read from the session catalog by a
qualified name. Either way the declared columns are checked before any data is
read, and only they are selected, so Parquet column pruning applies.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinrisk.functions.dates import instant
from clinrisk.sources.catalog import EXTRACT_TIME, declared_columns, resolve_table


class MissingColumnsError(ValueError):
    """A raw table lacks a declared column."""


def source_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def check_declared(df: DataFrame, table: str) -> DataFrame:
    """Declared columns of ``table`` in declared order; raise if any is missing."""
    wanted = declared_columns(table)
    present = {c.lower(): c for c in df.columns}
    missing = [c for c in wanted if c.lower() not in present]
    if missing:
        raise MissingColumnsError(f"{table} lacks declared column(s): {', '.join(missing)}")
    return df.select(*[F.col(present[c.lower()]).alias(c) for c in wanted])


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Every row of a raw table, with exactly its declared columns, values unchanged."""
    table = resolve_table(name)
    return check_declared(spark.read.parquet(source_path(root, table)), table)


def read_table(spark: SparkSession, qualified_name: str, table: str) -> DataFrame:
    """A raw table registered in the catalog under ``qualified_name``, checked as ``table``."""
    return check_declared(spark.table(qualified_name), resolve_table(table))


def extract_times(df: DataFrame) -> list[dt.datetime]:
    """Distinct extract times of a raw or staged table, oldest first.

    This brings one value per extract to the driver: the number of extracts
    grows with the calendar, not with the data, so it stays small.
    """
    rows = df.select(EXTRACT_TIME).where(F.col(EXTRACT_TIME).isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)


def extract_times_by_table(tables: Mapping[str, DataFrame]) -> dict[str, list[dt.datetime]]:
    """Distinct extract times of several tables at once, oldest first, in one job."""
    parts = [df.select(F.lit(name).alias("_t"), F.col(EXTRACT_TIME)).where(F.col(EXTRACT_TIME).isNotNull())
             .distinct() for name, df in tables.items()]
    out: dict[str, list[dt.datetime]] = {name: [] for name in tables}
    if not parts:
        return out
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    for row in union.collect():
        out[row[0]].append(row[1])
    return {k: sorted(v) for k, v in out.items()}


def latest_extract(df: DataFrame, times: list[dt.datetime] | None = None) -> DataFrame:
    """Rows of the latest extract (greatest ``extracted_at``).

    The time is resolved first and applied as a literal, so the filter reaches
    the Parquet scan (and prunes partitions when extracts are partitioned).
    """
    times = extract_times(df) if times is None else times
    if not times:
        return df.where(F.lit(False))
    return df.where(F.col(EXTRACT_TIME) == instant(times[-1]))
