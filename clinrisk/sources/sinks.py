"""Sinks: publish a relation as a view or a stored table, keep histories, route to namespaces.

Stored tables and histories go through the write-once :class:`TableStore`, so
replacing a table is a new version plus a commit, never an overwrite in place.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame

from clinrisk.sources.store import TableStore


def publish_view(df: DataFrame, name: str) -> None:
    """Make ``df`` queryable by ``name`` in this session (a temporary view, evaluated per read)."""
    df.createOrReplaceTempView(name)


def publish_table(store: TableStore, df: DataFrame, name: str, kind: str = "gold") -> DataFrame:
    """Replace stored table ``name`` in full with ``df``; return the stored rows."""
    path = store.write(df, kind, name)
    store.commit([(kind, name, None, path)])
    return store.spark.read.parquet(path)


def save_history(store: TableStore, history: DataFrame, name: str, run_ts: dt.datetime) -> None:
    """Store a history as it stands after run ``run_ts``."""
    store.commit([("history", name, run_ts, store.write(history, "history", name, run_ts))])


def load_history(store: TableStore, name: str) -> DataFrame | None:
    """The history after the latest applied run, or None when none was applied."""
    return store.read("history", name)


def publish_layers(store: TableStore, relations: Mapping[str, Mapping[str, DataFrame]]) -> None:
    """Store relations by layer and register each layer as a catalog namespace.

    ``relations`` maps a namespace to its relations by name; each relation is
    stored in full and registered as an external table of that namespace.
    """
    spark = store.spark
    for namespace, rels in relations.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{store.root}/catalog/{namespace}'")
        for name, df in rels.items():
            path = store.write(df, namespace, name)
            store.commit([(namespace, name, None, path)])
            spark.sql(f"DROP TABLE IF EXISTS {namespace}.{name}")
            spark.sql(f"CREATE TABLE {namespace}.{name} USING parquet LOCATION '{path}'")
