"""Running count of distinct visits and patients per visit month, from a stream.

A visit is a distinct pair of patient number and visit time. Every micro-batch
writes its distinct visits to the store under its batch id; a batch replayed
after a stop finds its id committed and writes nothing. A visit restated by a
later extract is stored again and counted once: repeats are removed when
counting, so the stream keeps no state however long it runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinrisk.sources.catalog import KEY
from clinrisk.sources.store import TableStore
from clinrisk.streaming.histories import STREAM_STORE, raw_stream

VISITS = "distinct_visits"


def _store_new_visits(store: TableStore) -> Callable[[DataFrame, int], None]:
    def store_batch(batch: DataFrame, epoch_id: int) -> None:
        name = f"{VISITS}-{epoch_id}"
        if store.entries("visits", name):
            return
        store.commit([("visits", name, None, store.write(batch.distinct(), "visits", name))])
    return store_batch


def stored_visits(store: TableStore) -> DataFrame:
    """Every distinct visit the stream has committed."""
    paths = [e.path for e in store.entries("visits")]
    if not paths:
        raise RuntimeError("the stream has committed no visits yet")
    return store.spark.read.parquet(*paths).distinct()


def monthly_counts(visits: DataFrame) -> DataFrame:
    """Per calendar month of the visit: distinct visits and distinct patients."""
    return visits.groupBy(F.trunc(F.col("ultima_visita").cast("date"), "month").alias("visit_month")).agg(
        F.count(F.lit(1)).alias("visits"), F.countDistinct(KEY).alias("patients"))


def monthly_visits(spark: SparkSession, root: str, store: TableStore | None = None,
                   timeout_s: float | None = None) -> DataFrame:
    """Run the visit stream over everything available; return the monthly counts so far."""
    store = store or TableStore.for_source(spark, root, STREAM_STORE)
    visits = raw_stream(spark, root, "raw_extra_information") \
        .where(F.col(KEY).isNotNull() & F.col("ultima_visita").isNotNull()) \
        .select(KEY, "ultima_visita")
    query = (visits.writeStream
             .outputMode("append")
             .foreachBatch(_store_new_visits(store))
             .option("checkpointLocation", f"{store.root}/streams/{VISITS}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return monthly_counts(stored_visits(store))
