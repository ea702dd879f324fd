"""Histories kept from a stream of extract rows.

The raw table is read as a Structured Streaming file source. Each micro-batch
is handed to ``foreachBatch``, which applies every extract in it, oldest first,
as one history run through the same stored, write-once merge as the batch
pipeline. The stream's own checkpoint records which input has been consumed;
the store's commit log records which runs have been applied. A batch that is
replayed after a stop therefore skips the runs it had already applied, so every
extract is applied exactly once. The source is expected to deliver each
extract whole (within one micro-batch).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinrisk.functions.dates import instant
from clinrisk.plans import staging
from clinrisk.plans.stored_histories import apply_history_run, stored_history
from clinrisk.sources.catalog import EXTRACT_TIME, resolve_table
from clinrisk.sources.reader import check_declared, extract_times, source_path
from clinrisk.sources.store import TableStore

STREAM_STORE = "clinrisk-streams"


def raw_stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A raw table read as a stream, with its declared columns checked.

    File streams need a schema up front; it is taken from the table itself.
    """
    table = resolve_table(table)
    path = source_path(root, table)
    static = spark.read.parquet(path)
    first = static.select("_metadata.file_path").first()
    reader = spark.readStream.schema(static.schema)
    if first is not None and first[0].endswith(path.rstrip("/").rsplit("/", 1)[1]):
        # The table is one file: stream its folder, keeping only that file name.
        reader = reader.option("pathGlobFilter", path.rstrip("/").rsplit("/", 1)[1])
        path = path.rstrip("/").rsplit("/", 1)[0]
    return check_declared(reader.parquet(path), table)


def _apply_batch(store: TableStore, name: str, to_source: Callable[[DataFrame], DataFrame]) -> Callable:
    def apply(batch: DataFrame, epoch_id: int) -> None:
        for run_ts in extract_times(batch):
            rows = to_source(batch.where(F.col(EXTRACT_TIME) == instant(run_ts))).drop(EXTRACT_TIME)
            apply_history_run(store, name, rows, run_ts)
    return apply


def keep_history(spark: SparkSession, root: str, table: str, name: str,
                 to_source: Callable[[DataFrame], DataFrame], store: TableStore | None = None,
                 timeout_s: float | None = None) -> DataFrame:
    """Run the stream over everything available, then return the stored history ``name``, empty before any extract."""
    store = store or TableStore.for_source(spark, root, STREAM_STORE)
    query = (raw_stream(spark, root, table).writeStream
             .foreachBatch(_apply_batch(store, name, to_source))
             .option("checkpointLocation", f"{store.root}/streams/{name}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return stored_history(store, name)


def _last_visit_source(rows: DataFrame) -> DataFrame:
    return staging.stg_patient_last_visit(staging.base(rows, "raw_extra_information"))


def _drug_catalog_source(rows: DataFrame) -> DataFrame:
    return staging.stg_drugs(staging.base(rows, "raw_medications"))


def last_visit_history(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Last-visit history kept from the extra-information stream (closing missing patients)."""
    return keep_history(spark, root, "raw_extra_information", "patient_last_visit_snapshot",
                        _last_visit_source, store)


def drug_catalog_history(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Drug-catalogue history kept from the medication stream."""
    return keep_history(spark, root, "raw_medications", "drugs_snapshot", _drug_catalog_source, store)
