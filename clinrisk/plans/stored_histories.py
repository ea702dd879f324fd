"""The five change histories as a store keeps them: run by run, restated, erased and compacted.

Every run writes one part: the versions that were open before it or that it opened, split into
folders of open and of closed ones. A history is the closed versions of all its parts and the
open ones of the last. Each version carries the runs that opened and closed it, so the history
can be read as it stood after any run, and rewound to any run.

Version ids are digests, which no codec makes smaller, so only those that don't follow from key and start are stored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampNTZType

from clinrisk.functions.dates import instant
from clinrisk.operators import scd2
from clinrisk.operators.scd2 import CLOSED_RUN, OPENED_RUN, SCD_ID, VALID_FROM, VALID_TO
from clinrisk.plans.snapshots import SNAPSHOT_RAW_TABLE, SNAPSHOT_SPECS, SNAPSHOTS, snapshot_source
from clinrisk.plans.staging import Staged, untyped
from clinrisk.sources.catalog import EXTRACT_TIME
from clinrisk.sources.store import Entry, TableStore

PATIENT_SNAPSHOTS = tuple(s for s in SNAPSHOTS if SNAPSHOT_SPECS[s].key == "patient_id")
# Folder columns of a part: the part's own name, and whether its versions are open.
PART, STATE = "part", "state"
# Digest of a run whose versions came from another warehouse, with all runs before it.
IMPORTED = "imported"
FILE_BYTES = 128 << 20  # of a compacted history
# Stands for a version id that follows from the row; ids that begin with it are stored with one more.
FOLLOWS = "="


class RunOrderError(ValueError):
    """A history run is older than the last run already applied."""


class ChangedExtractError(ValueError):
    """An extract that is stored already has come again with other rows."""


class EmptyRunError(ValueError):
    """A run without any row would close every version of a history."""


class ImportRefusedError(ValueError):
    """An exported history can't be taken over as it is."""


def together(tasks: Sequence[Callable]) -> list:
    """Results of independent tasks, whose Spark jobs run side by side; the first error is raised."""
    with ThreadPoolExecutor(8) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def _schema(store: TableStore, name: str) -> StructType:
    """Columns of a history and the runs that opened and closed each version."""
    table = SNAPSHOT_RAW_TABLE[name]
    source = snapshot_source(Staged({table: untyped(store.spark, table)}), name).drop(EXTRACT_TIME)
    return scd2.history_schema(source.schema).add(OPENED_RUN, TimestampNTZType()).add(CLOSED_RUN, TimestampNTZType())


def _following_id(name: str) -> str:
    """SQL of the version id that a row's key and start give, in any time zone."""
    start = f"CAST({VALID_FROM} AS STRING)"
    start = f"rpad(CASE WHEN instr({start}, '.') > 0 THEN {start} ELSE concat({start}, '.') END, 26, '0')"
    return f"md5(concat_ws('|', coalesce({SNAPSHOT_SPECS[name].key}, ''), coalesce({start}, '')))"


def version_id_read(name: str) -> str:
    """SQL of a version's id in a stored history."""
    return (f"CASE WHEN {SCD_ID} = '{FOLLOWS}' THEN {_following_id(name)} "
            f"WHEN startswith({SCD_ID}, '{FOLLOWS}') THEN substring({SCD_ID}, 2) ELSE {SCD_ID} END")


def _version_id_written(name: str) -> Column:
    return F.expr(f"CASE WHEN {SCD_ID} = {_following_id(name)} THEN '{FOLLOWS}' "
                  f"WHEN startswith({SCD_ID}, '{FOLLOWS}') THEN concat('{FOLLOWS}', {SCD_ID}) ELSE {SCD_ID} END")


def part_filters(entries: Sequence[Entry]) -> dict[str, str]:
    """Per folder that holds parts of a history: the rows that belong to it, as a SQL condition."""
    folders: dict[str, set[str]] = {}
    for e in entries:
        folders.setdefault(e.path.rsplit("/", 1)[0], set()).add(e.path.rsplit(f"{PART}=", 1)[1])
    last = entries[-1].path.rsplit(f"{PART}=", 1)[1]
    return {folder: f"{PART} IN ({', '.join(repr(p) for p in sorted(parts))}) AND ({STATE} = 'closed' OR {PART} = '{last}')"
            for folder, parts in folders.items()}


def _folders(store: TableStore, name: str, entries: Sequence[Entry]) -> list[DataFrame]:
    """Per folder, the versions in the parts of these runs, the last of them taken as the last run."""
    schema = StructType([*_schema(store, name).fields]).add(PART, StringType()).add(STATE, StringType())
    kept = []
    for folder, rows in part_filters(entries).items():
        paths = sorted({e.path for e in entries if e.path.startswith(f"{folder}/")})
        kept.append(store.spark.read.schema(schema).option("basePath", folder).parquet(*paths).where(rows).withColumn(SCD_ID, F.expr(version_id_read(name))))
    return kept


def _parts(store: TableStore, name: str, entries: Sequence[Entry], open_only: bool = False) -> DataFrame:
    """Versions in the parts of these runs, the last of them taken as the last run."""
    if not entries:
        return store.spark.createDataFrame([], _schema(store, name))
    return reduce(DataFrame.unionByName, [df.where(f"{STATE} = 'open' OR NOT {open_only}").drop(PART, STATE)
                                          for df in _folders(store, name, entries)])


def _as_of(versions: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Versions as they stood after a run: later ones are absent, and those closed later are open."""
    run = instant(run_ts)
    closed = F.col(CLOSED_RUN) <= run
    return versions.where(F.col(OPENED_RUN) <= run).withColumns(
        {VALID_TO: F.when(closed, F.col(VALID_TO)), CLOSED_RUN: F.when(closed, F.col(CLOSED_RUN))})


def applied_runs(store: TableStore, name: str) -> list[dt.datetime]:
    """Runs applied to a stored history so far, oldest first."""
    return [e.run_ts for e in store.entries("history", name)]


def stored_history(store: TableStore, name: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """A history exactly as it stood after a given applied run, the last by default."""
    entries = store.entries("history", name)
    if run_ts is not None and run_ts not in [e.run_ts for e in entries]:
        raise LookupError(f"{name}: run {run_ts} was never applied")
    versions = _parts(store, name, entries)
    if run_ts is not None and run_ts != entries[-1].run_ts:
        versions = _as_of(versions, run_ts)
    return versions.drop(OPENED_RUN, CLOSED_RUN)


def stored_histories(store: TableStore) -> dict[str, DataFrame]:
    """All five histories after their last run; empty ones where no run was applied."""
    return {name: stored_history(store, name) for name in SNAPSHOTS}


def _write(store: TableStore, versions: DataFrame, name: str, run_ts: dt.datetime) -> str:
    state = F.when(F.col(VALID_TO).isNull(), "open").otherwise("closed")
    versions = versions.withColumns({STATE: state, SCD_ID: _version_id_written(name)})
    return store.write(versions, "history", name, run_ts, partition_by=[STATE])


# ---------------------------------------------------------------- runs

def _repeated_keys(source: DataFrame, key: str) -> DataFrame:
    return source.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(key)


def rows_set_aside(source: DataFrame, key: str, run_ts: dt.datetime, often: DataFrame | None = None) -> DataFrame:
    """Rows of one run set aside: NULL keys, and the distinct rows of keys with several.

    Keys are counted first, so that only rows of keys with several rows are compared. ``often``
    gives these keys where they are known.
    """
    often = _repeated_keys(source, key) if often is None else often
    distinct = source.join(often, key, "left_semi").dropDuplicates()
    repeated = distinct.join(_repeated_keys(distinct, key), key, "left_semi").withColumn("reason", F.lit("repeated_key"))
    nulls = source.where(F.col(key).isNull()).withColumn("reason", F.lit("null_key"))
    return nulls.unionByName(repeated).withColumn(EXTRACT_TIME, instant(run_ts))


def _write_set_aside(store: TableStore, name: str, source: DataFrame, run_ts: dt.datetime) -> str:
    """Write the rows that a run sets aside.

    The repeated keys are kept meanwhile. Spark then knows how few they are and sends them to the
    run's rows, where it would otherwise shuffle all rows to find those of a few keys.
    """
    key = SNAPSHOT_SPECS[name].key
    often = _repeated_keys(source, key).persist()
    try:
        often.count()
        return store.write(rows_set_aside(source, key, run_ts, often), "quarantine", name, run_ts)
    finally:
        often.unpersist()


def _run(store: TableStore, name: str, before: DataFrame, source: DataFrame, run_ts: dt.datetime, digest: str) -> list[tuple]:
    """Write one run's part and the rows it set aside; the entries that make them visible."""
    spec = SNAPSHOT_SPECS[name]
    if spec.close_deleted and source.isEmpty():
        raise EmptyRunError(f"{name}: run {run_ts} has no rows")
    tasks = [lambda: ("history", name, run_ts, _write(store, scd2.apply_run(before, source, spec, run_ts), name, run_ts), digest)]
    if name in PATIENT_SNAPSHOTS:
        tasks.append(lambda: ("quarantine", name, run_ts, _write_set_aside(store, name, source, run_ts)))
    return together(tasks)


def apply_history_run(store: TableStore, name: str, source: DataFrame, run_ts: dt.datetime) -> bool:
    """Apply one run to a stored history; False when it was already applied with the same rows.

    Other rows for an applied run, an earlier run, and an empty run that would close every
    version are refused.
    """
    number, total = source.agg(F.count("*"), F.sum(F.xxhash64(*source.columns).cast("decimal(38,0)"))).first()
    digest = f"{number} rows, hash {total}"
    entries = store.entries("history", name)
    applied = {e.run_ts: e.digest for e in entries}
    if run_ts in applied:
        if applied[run_ts] != digest:
            raise ChangedExtractError(f"{name}: run {run_ts} was applied with {applied[run_ts]}, and {digest} came")
        return False
    if applied and run_ts < max(applied):
        raise RunOrderError(f"{name}: run {run_ts} is earlier than the last applied run {max(applied)}")
    store.commit(_run(store, name, _parts(store, name, entries[-1:], open_only=True), source, run_ts, digest))
    return True


def capture(store: TableStore, extracts: Mapping[str, Mapping[dt.datetime, str]], source: Callable[[str, dt.datetime], DataFrame]) -> None:
    """Apply the extracts that are not applied yet, oldest first, to all their histories before the next one.

    ``extracts`` holds a digest of every extract by raw table and time; ``source`` gives a
    history's rows of an extract. A run's histories are built side by side and committed together.
    Extracts that an imported history covers are left out of it.
    """
    done = {name: set(applied_runs(store, name)) for name in SNAPSHOTS}
    covered = {name: max((e.run_ts for e in store.entries("history", name) if e.digest == IMPORTED), default=dt.datetime.min) for name in SNAPSHOTS}
    for run_ts in sorted({t for times in extracts.values() for t in times}):
        due = [n for n in SNAPSHOTS if run_ts in extracts.get(SNAPSHOT_RAW_TABLE[n], {}) and run_ts not in done[n] and run_ts > covered[n]]
        for name in due:
            if done[name] and run_ts < max(done[name]):
                raise RunOrderError(f"{name}: run {run_ts} is earlier than the last applied run {max(done[name])}")
        entries = together([lambda n=n: _run(store, n, _parts(store, n, store.entries("history", n)[-1:], open_only=True), source(n, run_ts),
                                             run_ts, extracts[SNAPSHOT_RAW_TABLE[n]][run_ts]) for n in due])
        if due:
            store.commit([e for own in entries for e in own])
            for name in due:
                done[name].add(run_ts)


# ---------------------------------------------------------------- corrections

def replay_from(store: TableStore, name: str, run_ts: dt.datetime, digests: Mapping[dt.datetime, str],
                source: Callable[[str, dt.datetime], DataFrame]) -> list[tuple]:
    """Apply a run and all later ones again, on the history as it stood before; nothing is visible until committed.

    Returns the entries to commit, those of earlier runs included where they shared a part with
    the runs applied again.
    """
    entries = store.entries("history", name)
    earlier, again = [e for e in entries if e.run_ts < run_ts], [e for e in entries if e.run_ts >= run_ts]
    if any(e.digest == IMPORTED for e in again):
        raise RunOrderError(f"{name}: run {run_ts} is part of an imported history and can't be applied again")
    out = []
    before = _parts(store, name, [])
    if earlier:
        versions = _as_of(_parts(store, name, entries), earlier[-1].run_ts)
        if {e.path for e in earlier} & {e.path for e in again}:
            path = _write(store, versions, name, earlier[-1].run_ts)
            out = [("history", name, e.run_ts, path, e.digest) for e in earlier]
            versions = _parts(store, name, [Entry(*out[-1][:4], 0, None)])
        before = versions
    for e in again:
        own = _run(store, name, before, source(name, e.run_ts), e.run_ts, digests[e.run_ts])
        out += own
        before = _parts(store, name, [Entry(*own[0][:4], 0, None)], open_only=True)
    return out


def rewrite(store: TableStore, name: str, change: Callable[[DataFrame], DataFrame] = lambda df: df) -> list[tuple]:
    """Gather all parts of a history in one, changed by ``change``; the entries to commit.

    Every applied run then points to the new part, which answers for each of them.
    """
    entries = store.entries("history", name)
    if not entries:
        return []
    path = _write(store, change(_parts(store, name, entries)), name, entries[-1].run_ts)
    return [("history", name, e.run_ts, path, e.digest) for e in entries]


def compact(store: TableStore, name: str) -> tuple[int, int, int, int]:
    """Gather a history in as few files as its size needs: versions and files that a read opens, before and after.

    It is left alone where that would not save a file. The new files become visible in one
    commit, so a stop midway leaves the history as it was.
    """
    def read() -> tuple[int, int, int]:
        entries = store.entries("history", name)
        if not entries:
            return 0, 0, 0
        files = reduce(DataFrame.union, [df.groupBy("_metadata.file_path", "_metadata.file_size").count() for df in _folders(store, name, entries)])
        return tuple(files.agg(*[F.coalesce(x, F.lit(0)) for x in (F.sum("count"), F.count("*"), F.sum("file_size"))]).first())

    versions, files, size = read()
    parts = max(1, -(-size // FILE_BYTES))
    if files <= parts + 1:  # one file more, since open and closed versions lie apart
        return versions, versions, files, files
    key = SNAPSHOT_SPECS[name].key
    store.commit(rewrite(store, name, lambda df: df.repartitionByRange(parts, F.col(VALID_TO).isNull(), F.col(key))))
    after = read()
    return versions, after[0], files, after[1]


def import_history(store: TableStore, name: str, versions: DataFrame, covered: dt.datetime) -> None:
    """Take over a history that another warehouse kept, up to and with the run ``covered``; later extracts continue it.

    Versions keep the ids they came with. An export with a NULL key or several open versions of one
    key is refused, and so is one for a history that holds versions already: nothing is stored then.
    How the history stood after runs before ``covered`` can't be told from an export.
    """
    if store.entries("history", name):
        raise ImportRefusedError(f"{name} holds versions already")
    key = SNAPSHOT_SPECS[name].key
    schema = _schema(store, name)
    versions = versions.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema if f.name not in (OPENED_RUN, CLOSED_RUN)])
    open_ones = versions.groupBy(key).agg(F.count(F.when(F.col(VALID_TO).isNull(), 1)).alias("open"))
    nulls, repeated = open_ones.agg(F.count(F.when(F.col(key).isNull(), 1)), F.count(F.when(F.col("open") > 1, 1))).first()
    if nulls or repeated:
        raise ImportRefusedError(f"{name}: the export has {'rows without a key' if nulls else f'{repeated} keys with several open versions'}")
    run = instant(covered)
    versions = versions.withColumns({OPENED_RUN: run, CLOSED_RUN: F.when(F.col(VALID_TO).isNotNull(), run)})
    store.commit([("history", name, covered, _write(store, versions, name, covered), IMPORTED)])


def version_counts(histories: Mapping[str, DataFrame]) -> DataFrame:
    """Per history: versions, open and closed versions, distinct keys."""
    return reduce(DataFrame.unionByName, [h.agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.col(VALID_TO).isNull(), F.lit(1))).alias("open_versions"),
        F.count(VALID_TO).alias("closed_versions"),
        F.countDistinct(SNAPSHOT_SPECS[name].key).alias("keys"),
    ).select(F.lit(name).alias("snapshot"), "versions", "open_versions", "closed_versions", "keys") for name, h in histories.items()])


def set_aside(store: TableStore) -> DataFrame:
    """Stored rows that the patient histories set aside, with history, run and reason."""
    parts = []
    for name in PATIENT_SNAPSHOTS:
        paths = [e.path for e in store.entries("quarantine", name)]
        if paths:
            parts.append(store.spark.read.parquet(*paths).withColumn("snapshot", F.lit(name)))
    if not parts:
        raise RuntimeError(f"no run has been applied in {store.root}")
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    first = ["snapshot", EXTRACT_TIME, "reason", "patient_id"]
    return out.select(*first, *[c for c in out.columns if c not in first])
