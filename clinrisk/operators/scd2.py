"""Type-2 slowly changing dimensions (change history) on plain DataFrames.

A history row is a source row plus four columns: ``dbt_scd_id`` (opaque version
id), ``dbt_updated_at``, ``dbt_valid_from`` and ``dbt_valid_to`` (NULL while the
version is open). Two strategies decide when a key gets a new version:

* ``check``: a tracked column differs from the open version (NULL against a
  value differs); the new version starts at the run time.
* ``timestamp``: the source row's own time is strictly later than the open
  version's start; the new version starts at that time. A NULL time, or an open
  version with a NULL start, never versions again.

With ``close_deleted`` an open version whose key is missing from a run is closed
at that run's time, and a key that returns later opens a new version.

Per run, source rows with a NULL key are ignored, identical rows count once,
and a key that still has several different rows is skipped for that run: its
history is left untouched (it is present, so it is not closed as deleted).

Two ways to compute the same histories are provided:

* :func:`replay` computes the final history of a whole series of runs in one
  declarative pass: the source rows of every run are collapsed per key and run,
  and window functions over each key's runs (at most one row per run) find the
  versions. One shuffle of the collapsed rows, no loop, no stored state. This is
  the backfill path.
* :func:`apply_run` applies a single run to a stored history: the open versions
  are full-outer-joined with the run's rows. Closed versions are never read or
  rewritten. This is the incremental path used by the stored pipeline.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampNTZType

from clinrisk.functions.dates import instant
from clinrisk.functions.keys import version_id

SCD_ID = "dbt_scd_id"
UPDATED_AT = "dbt_updated_at"
VALID_FROM = "dbt_valid_from"
VALID_TO = "dbt_valid_to"
HISTORY_COLUMNS = (SCD_ID, UPDATED_AT, VALID_FROM, VALID_TO)
# When a stored history learned of a version, and of its end.
OPENED_RUN = "_opened_run"
CLOSED_RUN = "_closed_run"

# Internal column names; they never reach a result.
_ROW, _USABLE, _RUN, _RUN_NO, _NEXT_RUN = "_row", "_usable", "_run", "_run_no", "_next_run"


@dataclass(frozen=True)
class HistorySpec:
    """How one history is kept: key, strategy, tracked columns and deletes."""

    key: str
    strategy: str = "check"
    check_cols: tuple[str, ...] = ()
    updated_at: str | None = None
    close_deleted: bool = False
    payload: tuple[str, ...] = field(default=())

    def __post_init__(self) -> None:
        if self.strategy not in ("check", "timestamp"):
            raise ValueError(f"unknown strategy {self.strategy!r}")
        if self.strategy == "check" and not self.check_cols:
            raise ValueError("the check strategy needs tracked columns")
        if self.strategy == "timestamp" and not self.updated_at:
            raise ValueError("the timestamp strategy needs an updated_at column")


def history_schema(source_schema: StructType) -> StructType:
    """Schema of a history kept over a source with ``source_schema``."""
    return StructType(list(source_schema.fields) + [
        StructField(SCD_ID, StringType(), True),
        StructField(UPDATED_AT, TimestampNTZType(), True),
        StructField(VALID_FROM, TimestampNTZType(), True),
        StructField(VALID_TO, TimestampNTZType(), True),
    ])


def empty_history(spark: SparkSession, source_schema: StructType) -> DataFrame:
    return spark.createDataFrame([], history_schema(source_schema))


def current(history: DataFrame) -> DataFrame:
    """The open version of every key: rows whose ``dbt_valid_to`` is NULL."""
    return history.where(F.col(VALID_TO).isNull())


def _payload_cols(source: DataFrame, spec: HistorySpec, exclude: Sequence[str] = ()) -> list[str]:
    cols = list(spec.payload) if spec.payload else [c for c in source.columns if c != spec.key and c not in exclude]
    missing = [c for c in [*cols, *spec.check_cols, *([spec.updated_at] if spec.updated_at else [])] if c not in source.columns]
    if missing:
        raise ValueError(f"source lacks column(s) {missing}")
    return cols


def collapse(source: DataFrame, spec: HistorySpec, payload: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """One row per key (and ``by`` columns): whether its rows agree, and the row.

    NULL keys are dropped. ``_usable`` is true when every row of the group is
    identical; ``_row`` holds the payload as a struct. Minimum and maximum are
    combined map-side, so a key holding a large share of all rows does not load
    one task with them.
    """
    row = F.struct(*[F.col(c) for c in payload])
    grouped = source.where(F.col(spec.key).isNotNull()).groupBy(spec.key, *by) \
        .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return grouped.select(spec.key, *by, F.col("_lo").eqNullSafe(F.col("_hi")).alias(_USABLE), F.col("_lo").alias(_ROW))


def _runs_frame(spark: SparkSession, runs: Sequence[dt.datetime]) -> DataFrame:
    """Small table of run times with their order number and the next run time."""
    ordered = sorted(set(runs))
    rows = [(t, i, ordered[i + 1] if i + 1 < len(ordered) else None) for i, t in enumerate(ordered)]
    schema = StructType([
        StructField(_RUN, TimestampNTZType(), False),
        StructField(_RUN_NO, IntegerType(), False),
        StructField(_NEXT_RUN, TimestampNTZType(), True),
    ])
    return spark.createDataFrame(rows, schema)


def replay(source: DataFrame, spec: HistorySpec, run_col: str, runs: Sequence[dt.datetime],
           with_run_columns: bool = False) -> DataFrame:
    """Final history after applying every run in ``runs``, oldest first, to an empty history.

    ``source`` holds the rows of all runs, tagged with their run time in
    ``run_col``; a run sees only its own rows. ``runs`` lists every run time,
    including runs in which a key is absent, which matters for deletes.
    With ``with_run_columns`` the result also carries ``_opened_run`` and
    ``_closed_run``: the run that inserted and the run that closed each version.
    """
    spark = source.sparkSession
    payload = _payload_cols(source, spec, exclude=[run_col])
    collapsed = collapse(source.withColumnRenamed(run_col, _RUN), spec, payload, by=[_RUN])
    # One row per run: bounded by the number of extracts, so a broadcast is safe.
    runs_frame = F.broadcast(_runs_frame(spark, runs))
    rows = collapsed.join(runs_frame, _RUN, "inner")
    # Single columns, so that those nobody asks for are dropped before the rows are brought together by key.
    named = {c: f"_p{i}" for i, c in enumerate(payload)}
    rows = rows.select(spec.key, _RUN, _RUN_NO, _NEXT_RUN, _USABLE, *[F.col(_ROW)[c].alias(n) for c, n in named.items()]).repartition(spec.key)

    # Everything is found in one order of a key's runs, so the rows are sorted once. A stretch is a
    # row of runs that the key is not missing from; without deletes all runs of a key are one.
    key = spec.key
    by_key = Window.partitionBy(key).orderBy(_RUN_NO)
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)
    usable = F.col(_USABLE)
    if spec.close_deleted:
        begins = F.coalesce(F.lag(_RUN_NO).over(by_key) != F.col(_RUN_NO) - 1, F.lit(True))
        ends = F.coalesce(F.lead(_RUN_NO).over(by_key) != F.col(_RUN_NO) + 1, F.lit(True))
        rows = rows.withColumns({"_begins": begins.cast("int"), "_ends": ends})
        rows = rows.withColumn("_stretch", F.sum("_begins").over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
    else:
        rows = rows.withColumns({"_ends": F.lit(False), "_stretch": F.lit(1)})

    if spec.strategy == "check":
        tracked = F.struct("_stretch", *[named[c] for c in spec.check_cols])
        insert = usable & ~tracked.eqNullSafe(F.last(F.when(usable, tracked), ignorenulls=True).over(before))
        starts = F.col(_RUN)
    else:
        starts = F.col(named[spec.updated_at])
        rows = rows.withColumn("_latest", F.max(F.when(usable, F.struct("_stretch", starts.alias("t")))).over(before))
        rows = rows.withColumn("_opens", usable & ~F.col("_stretch").eqNullSafe(F.col("_latest._stretch")))
        opened = F.last(F.when(F.col("_opens"), F.struct(starts.alias("t"))), ignorenulls=True).over(before)
        insert = F.col("_opens") | (usable & opened["t"].isNotNull() & (starts > F.col("_latest.t")))

    # A version ends with the next one of its stretch, or at the run after the stretch.
    def end(valid_to: Column, closed: Column) -> Column:
        return F.struct(valid_to.alias("valid_to"), closed.alias("closed"))

    missed = end(F.col(_NEXT_RUN), F.col(_NEXT_RUN))
    marked = rows.withColumn("_insert", F.coalesce(insert, F.lit(False))).where("_insert or _ends")
    following = F.lead(F.when(F.col("_insert"), end(starts, F.col(_RUN))).otherwise(missed)).over(by_key)
    out = marked.withColumn("_end", F.when(F.col("_ends"), missed).otherwise(following)).where("_insert")
    cols = [F.col(key), *[F.col(n).alias(c) for c, n in named.items()],
            version_id(F.col(key), starts).alias(SCD_ID), starts.alias(UPDATED_AT), starts.alias(VALID_FROM),
            F.col("_end.valid_to").alias(VALID_TO)]
    if with_run_columns:
        cols += [F.col(_RUN).alias(OPENED_RUN), F.col("_end.closed").alias(CLOSED_RUN)]
    return out.select(*cols)


def apply_run(history: DataFrame, source: DataFrame, spec: HistorySpec, run_ts: dt.datetime) -> DataFrame:
    """Apply one run to ``history``: the versions open before it as they stand now, and the new ones.

    The history after the run is the earlier closed versions plus these rows. Only open versions
    are read: closed ones never change. Where ``history`` has the columns ``_opened_run`` and
    ``_closed_run``, they are kept up: the run that inserted and the run that closed each version.
    """
    payload = _payload_cols(source, spec)
    key = spec.key
    with_runs = OPENED_RUN in history.columns
    hist_cols = [key, *payload, *HISTORY_COLUMNS, *((OPENED_RUN, CLOSED_RUN) if with_runs else ())]
    src = collapse(source, spec, payload).select(
        F.col(key).alias("_skey"), F.col(_USABLE).alias("_susable"), F.col(_ROW).alias("_srow"))
    # An id that follows from the row is made again after the join: it is the widest column and hardly compresses.
    follows = F.col(SCD_ID).eqNullSafe(version_id(F.col(key), F.col(VALID_FROM)))
    open_rows = current(history).select(
        F.col(key).alias("_okey"), follows.alias("_ofollows"),
        F.struct(*[F.when(~follows, F.col(c)).alias(c) if c == SCD_ID else F.col(c) for c in hist_cols]).alias("_orow"))
    joined = open_rows.join(src, F.col("_okey") == F.col("_skey"), "full_outer")

    has_open = F.col("_okey").isNotNull()
    in_source = F.col("_skey").isNotNull()
    usable = in_source & F.col("_susable")
    run_lit = instant(run_ts)
    if spec.strategy == "check":
        changed = ~F.struct(*[F.col(f"_orow.{c}") for c in spec.check_cols]).eqNullSafe(
            F.struct(*[F.col(f"_srow.{c}") for c in spec.check_cols]))
        t = run_lit
    else:
        t = F.col(f"_srow.{spec.updated_at}")
        open_from = F.col(f"_orow.{VALID_FROM}")
        changed = open_from.isNotNull() & t.isNotNull() & (t > open_from)
    insert = usable & (~has_open | changed)
    close_at = F.when(usable & has_open & changed, t)
    if spec.close_deleted:
        close_at = F.when(has_open & ~in_source, run_lit).otherwise(close_at)

    never = F.lit(None).cast("timestamp_ntz")
    new_row = [F.col("_skey").alias(key), *[F.col(f"_srow.{c}").alias(c) for c in payload],
               version_id(F.col("_skey"), t).alias(SCD_ID), t.alias(UPDATED_AT), t.alias(VALID_FROM), never.alias(VALID_TO)]
    old_id = F.when(F.col("_ofollows"), version_id(F.col("_okey"), F.col(f"_orow.{VALID_FROM}"))).otherwise(F.col(f"_orow.{SCD_ID}"))
    old_row = [*[F.col(f"_orow.{c}").alias(c) for c in (key, *payload)], old_id.alias(SCD_ID),
               *[F.col(f"_orow.{c}").alias(c) for c in (UPDATED_AT, VALID_FROM)], close_at.alias(VALID_TO)]
    if with_runs:
        new_row += [run_lit.alias(OPENED_RUN), never.alias(CLOSED_RUN)]
        old_row += [F.col(f"_orow.{OPENED_RUN}").alias(OPENED_RUN), F.when(close_at.isNotNull(), run_lit).alias(CLOSED_RUN)]
    return joined.select(F.inline(F.filter(
        F.array(F.when(has_open, F.struct(*old_row)), F.when(insert, F.struct(*new_row))), lambda x: x.isNotNull())))


def merge(history: DataFrame, source: DataFrame, spec: HistorySpec, run_ts: dt.datetime) -> DataFrame:
    """Whole history after one run: the versions closed before it and those the run saw or made."""
    return history.where(F.col(VALID_TO).isNotNull()).unionByName(apply_run(history, source, spec, run_ts))
