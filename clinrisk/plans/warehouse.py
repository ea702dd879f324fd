"""The stored clinical pipeline: ingest, capture history run by run, build gold, check, publish.

Unlike :class:`clinrisk.plans.model.ClinicalModel`, which computes everything
lazily from the raw tables, these jobs write their results to a
:class:`~clinrisk.sources.store.TableStore`, and write only what is new:

* an extract is typed and stored once. Its files are known by name, size and time; only an extract
  whose files are new is read again, and one whose rows changed is refused unless :func:`restate`
  is called;
* a history run reads the open versions and writes them once
  (see :mod:`clinrisk.plans.stored_histories`);
* gold tables are built again only after a new run or for another run date;
* every check report is kept.

Every step can be stopped and started again with the same inputs and ends in the same state.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinrisk.functions.dates import instant
from clinrisk.functions.keys import NULL_MARKER, surrogate_key
from clinrisk.operators import scd2
from clinrisk.operators.joins import KeySet
from clinrisk.operators.quality import run_checks
from clinrisk.plans import gold, identities, staging
from clinrisk.plans.checks import DECLARED_CHECKS, checked_columns
from clinrisk.plans.model import next_day
from clinrisk.plans.snapshots import SNAPSHOT_RAW_TABLE, SNAPSHOT_SPECS, SNAPSHOTS, snapshot_source
from clinrisk.plans.stored_histories import (
    IMPORTED,
    PATIENT_SNAPSHOTS,
    ChangedExtractError,
    RunOrderError,
    applied_runs,
    capture,
    part_filters,
    replay_from,
    rewrite,
    rows_set_aside,
    stored_histories,
    stored_history,
    together,
    version_counts,
    version_id_read,
)
from clinrisk.sources.catalog import EXTRACT_TIME, KEY, RAW_TABLES
from clinrisk.sources.reader import extract_times, read_source, source_path
from clinrisk.sources.store import TableStore

LOADS = ("loads", "extracts")
MERGES = ("merges", "patients")
LOAD_COUNTS = ("source", EXTRACT_TIME, "rows_read", "rows_null_key", "patients")


# ---------------------------------------------------------------- ingest

def _file(source: str = "_metadata") -> Column:
    return F.xxhash64(f"{source}.file_path", f"{source}.file_size", f"{source}.file_modification_time").cast("decimal(38,0)")


def listed_files(spark: SparkSession, raw_root: str) -> str:
    """A digest of the names, sizes and times of all raw files; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load([source_path(raw_root, t) for t in RAW_TABLES])
    number, total = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return f"{number} files, hash {total}"


def extract_files(spark: SparkSession, raw_root: str, table: str) -> DataFrame:
    """Per extract of a raw table, a digest of the files that hold it; reads the extract times only."""
    rows = spark.read.parquet(source_path(raw_root, table)).where(F.col(EXTRACT_TIME).isNotNull())
    return rows.select(EXTRACT_TIME, _file().alias("file")).distinct().groupBy(EXTRACT_TIME).agg(
        F.sum("file").cast("string").alias("files")).select(F.lit(table).alias("source"), EXTRACT_TIME, "files")


def load_counts(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw table and extract: rows read, rows with a NULL key, distinct patients and a digest of all values.

    Patients are counted apart from the rest, whose sums would otherwise be shuffled once per patient.
    """
    def part(t: str, df: DataFrame, rows: Column, nulls: Column, patients: Column, content: Column) -> DataFrame:
        return df.groupBy(EXTRACT_TIME).agg(rows.alias("rows_read"), nulls.alias("rows_null_key"), patients.alias("patients"),
                                            content.cast("decimal(38,0)").alias("content")).withColumn("source", F.lit(t))

    none, parts = F.sum(F.lit(0)), []
    for t, df in raw.items():
        df = df.where(F.col(EXTRACT_TIME).isNotNull())
        parts.append(part(t, df, F.count(F.lit(1)), F.count(F.when(F.col(KEY).isNull(), F.lit(1))), none,
                          F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))))
        parts.append(part(t, df.select(EXTRACT_TIME, KEY).distinct(), none, none, F.count(KEY), none))
    return reduce(DataFrame.unionByName, parts).groupBy("source", EXTRACT_TIME).agg(
        *[F.sum(c).alias(c) for c in LOAD_COUNTS[2:]], F.sum("content").cast("decimal(38,0)").cast("string").alias("content"))


def _loads(store: TableStore) -> dict[tuple[str, dt.datetime], dict]:
    """What is known of every stored extract: one row each, so few."""
    rows = store.read(*LOADS)
    return {} if rows is None else {(r.source, r[EXTRACT_TIME]): r.asDict() for r in rows.collect()}


def _load_entry(store: TableStore, loads: Mapping[tuple, dict], digest: str | None = None) -> tuple:
    schema = f"source string, {EXTRACT_TIME} timestamp_ntz, rows_read long, rows_null_key long, patients long, content string, files string"
    rows = [tuple(r[c.split()[0]] for c in schema.split(", ")) for r in loads.values()]
    return (*LOADS, None, store.write(store.spark.createDataFrame(rows, schema).coalesce(1), *LOADS), digest)


def _extract_label(at: dt.datetime) -> str:
    """The digits of an extract's time, as Spark writes it."""
    return f"{at:%Y%m%d%H%M%S}" + (f"{at:%f}".rstrip("0") if at.microsecond else "")


def _store_extracts(store: TableStore, raw: DataFrame, table: str, contents: Mapping[dt.datetime, str]) -> list[tuple]:
    """Type the given extracts of a raw table and write them, with merged patients under one number."""
    rows = staging.base(raw.where(F.col(EXTRACT_TIME).isin([instant(t) for t in contents])), table)
    pairs = store.read(*MERGES)
    return _write_extracts(store, rows if pairs is None else identities.unite(rows, pairs, table), table, contents)


def _write_extracts(store: TableStore, rows: DataFrame, table: str, contents: Mapping[dt.datetime, str]) -> list[tuple]:
    """Write typed extracts, each to a folder of its own; the entries to commit."""
    label = F.regexp_replace(F.col(EXTRACT_TIME).cast("string"), "[^0-9]", "")
    path = store.write(rows.withColumn("extract", label), "staging", table, partition_by=["extract"])
    return [("staging", table, t, f"{path}/extract={_extract_label(t)}", content) for t, content in contents.items()]


def ingest(store: TableStore, raw: Mapping[str, DataFrame], until: dt.datetime | None = None,
           files: Mapping[tuple[str, dt.datetime], str] | None = None, listing: str | None = None) -> None:
    """Type and store the extracts of some raw tables that are not stored yet.

    ``files`` tells which files hold each extract; those of known files are not read. An extract
    that is stored already and comes with other rows is refused. All are written before any is
    committed, so an overflowing cast publishes nothing. ``until`` leaves out later extracts.
    """
    held = _loads(store)
    if files is not None:
        new = {t: [at for (table, at), own in files.items() if table == t and (until is None or at <= until)
                   and held.get((t, at), {}).get("files") != own] for t in raw}
        raw = {t: df.where(F.col(EXTRACT_TIME).isin([instant(at) for at in new[t]])) for t, df in raw.items() if new[t]}
    elif until is not None:
        raw = {t: df.where(F.col(EXTRACT_TIME) <= instant(until)) for t, df in raw.items()}
    came = {(r.source, r[EXTRACT_TIME]): r.asDict() | {"files": (files or {}).get((r.source, r[EXTRACT_TIME]))}
            for r in (load_counts(raw).collect() if raw else [])}
    for (table, at), r in came.items():
        if (table, at) in held and held[table, at]["content"] != r["content"]:
            raise ChangedExtractError(f"{table} of {at} is stored with {held[table, at]['rows_read']} rows, and other values came in "
                                      f"{r['rows_read']} rows: restate it to replace what is stored")
    due = {t: {at: r["content"] for (table, at), r in came.items() if table == t and (t, at) not in held} for t in raw}
    written = together([lambda t=t, own=own: _store_extracts(store, raw[t], t, own) for t, own in due.items() if own])
    if came or listing is not None:
        store.commit([e for own in written for e in own] + [_load_entry(store, held | came, listing)])


def ingest_root(spark: SparkSession, raw_root: str, store: TableStore, until: dt.datetime | None = None) -> None:
    """Store the new extracts of a raw folder. A folder whose files are all known is only listed."""
    listing = f"{listed_files(spark, raw_root)} until {until}"
    last = store.latest(*LOADS)
    if last is None or last.digest != listing:
        raw = {t: read_source(spark, raw_root, t) for t in RAW_TABLES}
        files = reduce(DataFrame.unionByName, [extract_files(spark, raw_root, t) for t in RAW_TABLES]).collect()
        ingest(store, raw, until, {(r.source, r[EXTRACT_TIME]): r.files for r in files}, listing)


class Stored:
    """The typed extracts of a store, read by extract."""

    def __init__(self, store: TableStore):
        self.store = store

    def times(self, table: str) -> list[dt.datetime]:
        return [e.run_ts for e in self.store.entries("staging", table)]

    def rows(self, table: str, times: Sequence[dt.datetime]) -> staging.Staged:
        """Staging relations over the given extracts of one table."""
        none = staging.Staged({table: staging.untyped(self.store.spark, table)}).base(table)
        paths = [e.path for e in self.store.entries("staging", table) if e.run_ts in times]
        return staging.Staged({table: self.store.spark.read.schema(none.schema).parquet(*paths) if paths else none}, typed=True)

    def latest(self, table: str) -> staging.Staged:
        return self.rows(table, self.times(table)[-1:])

    def source(self, name: str, run_ts: dt.datetime) -> DataFrame:
        """Rows of one extract as a history takes them."""
        return snapshot_source(self.rows(SNAPSHOT_RAW_TABLE[name], [run_ts]), name).drop(EXTRACT_TIME)

    def as_of(self) -> dt.date:
        """The day after the latest extract of any table."""
        times = [t for table in RAW_TABLES for t in self.times(table)]
        if not times:
            raise ValueError("no extracts found and no run date given")
        return next_day(max(times))


def _contents(store: TableStore) -> dict[str, dict[dt.datetime, str]]:
    """A digest of the rows of every stored extract, by raw table and time."""
    return {t: {e.run_ts: e.digest for e in store.entries("staging", t)} for t in RAW_TABLES}


def keep_histories(store: TableStore, raw: Mapping[str, DataFrame]) -> None:
    """Store the extracts of some raw tables and apply them to the histories kept over these tables."""
    ingest(store, raw)
    capture(store, _contents(store), Stored(store).source)


# ---------------------------------------------------------------- corrections

def restate(store: TableStore, table: str, extract: DataFrame) -> bool:
    """Replace a stored extract by its corrected delivery; False when it holds the same rows.

    ``extract`` holds the raw rows of one extract. The histories over the table are rewound to the
    run before it and replayed from there; later extracts stay as they are stored. Everything
    becomes visible in one commit, so a stop midway leaves the store as it was. Gold tables are
    built again at the next refresh.
    """
    times = extract_times(extract)
    if len(times) != 1:
        raise ValueError(f"a corrected delivery holds one extract, not {len(times)}")
    at, held = times[0], _loads(store)
    if (table, at) not in held:
        raise LookupError(f"{table} of {at} was never stored, so there is nothing to correct")
    came = load_counts({table: extract}).first().asDict() | {"files": None}
    if came["content"] == held[table, at]["content"]:
        return False
    entries = _store_extracts(store, extract, table, {at: came["content"]})
    corrected = staging.Staged({table: store.spark.read.parquet(entries[0][3])}, typed=True)
    stored, digests = Stored(store), _contents(store)[table] | {at: came["content"]}

    def source(name: str, run_ts: dt.datetime) -> DataFrame:
        return snapshot_source(corrected, name).drop(EXTRACT_TIME) if run_ts == at else stored.source(name, run_ts)

    own = [n for n in SNAPSHOTS if SNAPSHOT_RAW_TABLE[n] == table and any(e.run_ts == at for e in store.entries("history", n))]
    replayed = together([lambda n=n: replay_from(store, n, at, digests, source) for n in own])
    store.commit(entries + [e for r in replayed for e in r] + [_load_entry(store, held | {(table, at): came})])
    return True


#: Per relation that holds patients: its kind and name in the store, and how it names a patient.
PATIENT_RELATIONS = {
    **{t: ("staging", t, "patient_id") for t in RAW_TABLES},
    **{n: ("history", n, "patient_id") for n in PATIENT_SNAPSHOTS},
    "dim_patient": ("gold", "dim_patient", "patient_id_natural"),
    "fact_patient_clinical": ("gold", "fact_patient_clinical", "patient_sk"),
}


def erase(store: TableStore, patients: DataFrame) -> DataFrame:
    """Erase the patients of a column ``patient_id`` from every stored relation; what was removed from each.

    Typed extracts, histories with all their earlier states, set-aside rows and gold tables are
    written anew without them and replaced in one commit. The folders that held them are listed by
    :meth:`~clinrisk.sources.store.TableStore.retired`, for the storage's own tools to delete.
    Rows without a patient id stay.
    """
    spark = store.spark
    erased = patients.select("patient_id").where("patient_id is not null").distinct().persist()
    # The same patients by every name that a relation has for them.
    sets = {key: KeySet(erased.select(name.alias(key)), key) for key, name in {
        **{k: F.col("patient_id") for k in ("patient_id", "patient_id_natural", "retired", "survivor")},
        "patient_sk": surrogate_key(F.col("patient_id"))}.items()}

    def without(df: DataFrame, key: str = "patient_id") -> DataFrame:
        return sets[key].without(df)

    def counted(df: DataFrame, key: str, relation: str) -> DataFrame:
        none = F.lit(0).cast("long")
        every = df.agg(F.count(F.lit(1)).alias("rows_before"), none.alias("rows_removed"), none.alias("patients_removed"))
        gone = sets[key].within(df.select(key)).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        gone = gone.agg(none.alias("rows_before"), F.coalesce(F.sum("_n"), none).alias("rows_removed"), F.count(F.lit(1)).alias("patients_removed"))
        return every.union(gone).agg(*[F.sum(c).alias(c) for c in every.columns]).select(
            F.lit(relation).alias("relation"), "rows_before", "rows_removed",
            (F.col("rows_before") - F.col("rows_removed")).alias("rows_left"), "patients_removed")

    stored, histories = Stored(store), stored_histories(store)

    def relation(kind: str, name: str) -> DataFrame:
        if kind == "staging":
            return stored.rows(name, stored.times(name)).base(name)
        return histories[name] if kind == "history" else store.read(kind, name)

    report = reduce(DataFrame.unionByName, [counted(relation(kind, name), key, label)
                                            for label, (kind, name, key) in PATIENT_RELATIONS.items()]).collect()  # twelve rows

    def again(entry, key: str) -> tuple:
        rows = without(spark.read.parquet(entry.path), key)
        return entry.kind, entry.name, entry.run_ts, store.write(rows, entry.kind, entry.name, entry.run_ts), entry.digest

    removed = {r.relation for r in report if r.rows_removed}
    tasks = [lambda e=e, key=key: [again(e, key)] for label, (kind, name, key) in PATIENT_RELATIONS.items()
             if kind != "history" and label in removed for e in store.entries(kind, name)]
    tasks += [lambda n=n: rewrite(store, n, without) for n in PATIENT_SNAPSHOTS if n in removed]
    tasks += [lambda e=e: [again(e, "patient_id")] for n in PATIENT_SNAPSHOTS for e in store.entries("quarantine", n)]
    pairs = store.latest(*MERGES)
    if pairs is not None:
        tasks.append(lambda: [(*MERGES, None, store.write(without(without(store.read(*MERGES), "retired"), "survivor"), *MERGES), pairs.digest)])
    store.commit([e for own in together(tasks) for e in own])
    for own in sets.values():
        own.forget()
    erased.unpersist()
    if _published(store) is not None:
        publish(store)
    return spark.createDataFrame(report, "relation string, rows_before long, rows_removed long, rows_left long, patients_removed long")


def merge(store: TableStore, pairs: DataFrame, as_of: dt.date | None = None) -> bool:
    """Join the records of patients who turned out to be one person; False when all pairs were known.

    ``pairs`` has the columns ``retired`` and ``survivor``, patient numbers as text. Afterwards the
    store is as if every row of a retired number had come with its survivor's (see
    :func:`clinrisk.plans.identities.unite` for rows of several numbers): typed extracts are written
    anew, and the histories of these people alone are replayed. The pairs are kept, so later extracts
    follow them. All this becomes visible in one commit; the gold tables are built after it, by the
    next call or refresh if this one is stopped. Later merges start from the merged extracts.
    """
    spark = store.spark
    known = store.read(*MERGES)
    new, every = identities.settle(pairs, known if known is not None else spark.createDataFrame([], identities.PAIRS))
    new = new.persist()
    found = not new.isEmpty()
    if found:
        store.commit(_merged(store, new, every))
    new.unpersist()
    stored = Stored(store)
    build_gold(store, stored, as_of or stored.as_of())
    publish(store)
    return found


def _merged(store: TableStore, new: DataFrame, every: DataFrame) -> list[tuple]:
    """Write extracts, histories and set-aside rows with new pairs merged; the entries to commit."""
    imported = [n for n in PATIENT_SNAPSHOTS if any(e.digest == IMPORTED for e in store.entries("history", n))]
    if imported:
        raise RunOrderError(f"{', '.join(imported)}: imported runs can't be applied again for merged patients")
    stored, contents = Stored(store), _contents(store)
    people = new.select(F.col("survivor").alias("patient_id")).distinct()
    numbers = people.union(new.select("retired"))

    def extracts(table: str) -> list[tuple]:
        rows = stored.rows(table, stored.times(table)).base(table)
        return _write_extracts(store, identities.unite(rows, new, table), table, contents[table])

    written = dict(zip(RAW_TABLES, together([lambda t=t: extracts(t) if contents[t] else [] for t in RAW_TABLES]), strict=True))

    def others(rows: DataFrame) -> DataFrame:
        return rows.join(numbers, "patient_id", "left_anti").select(rows.columns)

    def history(name: str) -> list[tuple]:
        table, runs = SNAPSHOT_RAW_TABLE[name], applied_runs(store, name)
        if not runs:
            return []
        rows = staging.Staged({table: store.spark.read.parquet(*[e[3] for e in written[table]])}, typed=True)
        source = snapshot_source(rows, name).join(people, "patient_id", "left_semi")
        replayed = scd2.replay(source, SNAPSHOT_SPECS[name], EXTRACT_TIME, runs, with_run_columns=True)
        entries = rewrite(store, name, lambda versions: others(versions).unionByName(replayed))
        for e in store.entries("quarantine", name):
            own = rows_set_aside(source.where(F.col(EXTRACT_TIME) == instant(e.run_ts)).drop(EXTRACT_TIME), "patient_id", e.run_ts)
            path = store.write(others(store.spark.read.parquet(e.path)).unionByName(own), "quarantine", name, e.run_ts)
            entries.append(("quarantine", name, e.run_ts, path, e.digest))
        return entries

    histories = together([lambda n=n: history(n) for n in PATIENT_SNAPSHOTS])
    path = store.write(every, *MERGES)
    number, total = store.spark.read.parquet(path).agg(F.count("*"), F.sum(F.xxhash64("retired", "survivor").cast("decimal(38,0)"))).first()
    return [e for own in (*written.values(), *histories) for e in own] + [(*MERGES, None, path, f"{number} pairs, hash {total}")]


# ---------------------------------------------------------------- gold

GOLD = ("dim_date", "dim_patient", "fact_patient_clinical")


def clinical_profile(stored: Stored, dim_patient: DataFrame, as_of: dt.date) -> DataFrame:
    """The clinical profile of a stored patient dimension, with the measurements of the latest extracts."""
    return gold.clinical_profile(dim_patient, stored.latest("raw_examination").vitals, stored.latest("raw_labs").labs,
                                 stored.latest("raw_medications").medications, as_of)


def build_gold(store: TableStore, stored: Stored, as_of: dt.date) -> dict[str, DataFrame]:
    """Calendar, patient dimension and fact, read from the store; replaced in full when a run or the date is new."""
    spark = store.spark
    runs = sorted((e.name, str(e.run_ts), e.digest) for kind in ("staging", "history", "merges") for e in store.entries(kind))
    state = hashlib.md5(repr((as_of, runs)).encode()).hexdigest()
    last = {name: store.latest("gold", name) for name in GOLD}
    if any(e is None or e.digest != state for e in last.values()):
        h = stored_histories(store)
        written = {"dim_date": store.write(gold.dim_date(spark, as_of), "gold", "dim_date")}
        dim_patient = gold.dim_patient(h["patients_snapshot"], h["patient_conditions_snapshot"],
                                       h["patient_oncology_snapshot"], h["patient_last_visit_snapshot"])
        written["dim_patient"] = store.write(dim_patient, "gold", "dim_patient")
        # The fact reads the stored dimension, so the dimension is computed once.
        profile = clinical_profile(stored, spark.read.parquet(written["dim_patient"]), as_of)
        fact = gold.fact_patient_clinical(profile, spark.read.parquet(written["dim_date"]), as_of)
        written["fact_patient_clinical"] = store.write(fact, "gold", "fact_patient_clinical")
        store.commit([("gold", name, None, path, state) for name, path in written.items()])
    return {name: spark.read.parquet(store.latest("gold", name).path) for name in GOLD}


# ---------------------------------------------------------------- catalog

def namespace(store: TableStore, layer: str) -> str:
    """Catalog namespace of a layer: staging, snapshots or marts. Every store has its own."""
    return f"clinrisk_{hashlib.md5(store.root.encode()).hexdigest()[:8]}_{layer}"


STAGING_VIEWS = {
    "stg_patients": "SELECT patient_id, CASE sexo_biologico_codigo WHEN 1 THEN 'M' WHEN 2 THEN 'F' END AS sexo, "
                    "edad_anios, nivel_educativo_codigo, estado_civil_codigo, embarazo_estado_codigo, "
                    "idioma_entrevista_codigo, extracted_at FROM {db}.base_demographic",
    "stg_patient_vitals": "SELECT * FROM {db}.base_examination",
    "stg_patient_labs": "SELECT * FROM {db}.base_labs",
    "stg_patient_conditions": "SELECT * FROM {db}.base_questionnaire",
    "stg_patient_last_visit": "SELECT patient_id, ultima_visita_ts AS fecha_ultima_visita, extracted_at "
                              "FROM {db}.base_raw_extra_information",
    "stg_patient_oncology_status": "SELECT patient_id, es_paciente_oncologico, extracted_at "
                                   "FROM {db}.base_raw_extra_information",
    "stg_patient_medications": "SELECT patient_id, codigo_medicamento, indicador_uso_medicamento_codigo, "
                               "dias_uso_reportados, extracted_at FROM {db}.base_medications "
                               "WHERE codigo_medicamento IS NOT NULL",
    "stg_drugs": "SELECT codigo_medicamento, MIN(nombre_medicamento) AS nombre_medicamento, extracted_at "
                 "FROM {db}.base_medications WHERE codigo_medicamento IS NOT NULL "
                 "GROUP BY codigo_medicamento, extracted_at",
}

def _key_of(*parts: str) -> str:
    """SQL of :func:`~clinrisk.functions.keys.surrogate_key`."""
    return f"md5(concat_ws('-', {', '.join(f"coalesce(CAST({p} AS STRING), '{NULL_MARKER}')" for p in parts)}))"


# Surrogate keys that follow from other columns are made where they are needed: they are long, and
# would be most of what a join has to shuffle.
STAR = f"""FROM {{db}}.fact_patient_clinical f JOIN {{db}}.dim_patient p ON f.patient_sk = {_key_of("p.patient_id_natural")}
          JOIN {{db}}.dim_date d ON f.date_sk = d.date_sk"""


def _columns(alias: str, names: Sequence[str]) -> str:
    return ", ".join(f"{alias}.{n}" for n in names)


# The marts over the stored gold tables: reading them joins and filters, it never scores again.
# Rows of one patient and day have the same fact key, so it can't decide between them.
MART_VIEWS = {
    "mart_patient_history_with_risk": f"""
        SELECT {_key_of("f.patient_sk", "f.date_sk")} AS fact_patient_clinical_sk, f.date_sk, d.full_date AS fecha_referencia, f.patient_sk,
               {_columns("p", gold.RECORD_PATIENT)}, {_columns("f", gold.RECORD_FACT)} {STAR}""",
    "mart_patient_risk_main_condition": f"""
        SELECT patient_sk, patient_id_natural, fecha_referencia, edad_anios, sexo, {", ".join(gold.PRIORITY_FACT)}
        FROM (SELECT f.patient_sk, d.full_date AS fecha_referencia, {_columns("p", gold.PRIORITY_PATIENT)},
                     {_columns("f", gold.PRIORITY_FACT)},
                     row_number() OVER (PARTITION BY f.patient_sk ORDER BY d.full_date DESC, f.indice_riesgo DESC,
                                        f.condicion_principal_riesgo ASC) AS rn
              {STAR}) WHERE rn = 1""",
}


def _views(store: TableStore) -> dict[str, dict[str, str]]:
    """The view texts of the relations in force, by layer and name."""

    def rows(source: str, where: str = "") -> str:
        return f"SELECT * FROM parquet.`{source}`{where}"

    staged, views = {}, {"staging": {}, "snapshots": {}, "marts": {}}
    for t in RAW_TABLES:
        paths = [e.path for e in store.entries("staging", t)]
        if paths:
            staged[t] = " UNION ALL ".join(rows(p) for p in paths)
            views["staging"]["base_raw_extra_information" if t == "raw_extra_information" else f"base_{t.removeprefix('raw_')}"] = staged[t]
    if len(staged) == len(RAW_TABLES):
        views["staging"] |= {name: sql.format(db=namespace(store, "staging")) for name, sql in STAGING_VIEWS.items()}
    for name in SNAPSHOTS:
        entries = store.entries("history", name)
        if entries:
            columns = ", ".join(f"{version_id_read(name)} AS {c}" if c == scd2.SCD_ID else c for c in stored_history(store, name).columns)
            views["snapshots"][name] = " UNION ALL ".join(
                f"SELECT {columns} FROM parquet.`{folder}` WHERE {where}" for folder, where in part_filters(entries).items())
    if store.latest("gold", "fact_patient_clinical") is not None:
        views["marts"] = {name: rows(store.latest("gold", name).path) for name in GOLD}
        views["marts"] |= {name: sql.format(db=namespace(store, "marts")) for name, sql in MART_VIEWS.items()}
    return views


def _published(store: TableStore) -> str | None:
    """The number of the commit that the catalog shows, or None."""
    name = f"{namespace(store, 'snapshots')}.patients_snapshot"
    if not store.spark.catalog.tableExists(name):
        return None
    return store.spark.sql(f"SHOW TBLPROPERTIES {name} ('commit')").first()[1]


def publish(store: TableStore) -> None:
    """Show the relations in force in three catalog namespaces, unless the catalog shows them already.

    All are views, which are replaced in one step, so a reader finds the old one or the new one.
    """
    spark = store.spark
    number = str(max((e.number for e in store.log() if e.kind != "checks"), default=0))
    if _published(store) == number:
        return
    for layer, views in _views(store).items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace(store, layer)} LOCATION '{store.root}/catalog/{layer}'")
        for ready in (True, False):  # views over stored files first, then those over other views
            together([lambda name=name, sql=sql: spark.sql(
                f"CREATE OR REPLACE VIEW {namespace(store, layer)}.{name} TBLPROPERTIES ('commit' = '{number}') AS {sql}")
                for name, sql in views.items() if ("parquet.`" in sql) == ready])


# ---------------------------------------------------------------- jobs

def ingest_raw_extracts(spark: SparkSession, raw_root: str, store: TableStore | None = None) -> DataFrame:
    """Store the new extracts; load counts of every stored one."""
    store = store or TableStore.for_source(spark, raw_root)
    ingest_root(spark, raw_root, store)
    publish(store)
    return store.read(*LOADS).select(*LOAD_COUNTS)


def captured(spark: SparkSession, raw_root: str, store: TableStore | None = None,
             until: dt.datetime | None = None) -> tuple[TableStore, Stored]:
    """The store of a raw root with every extract ingested and applied to the histories."""
    store = store or TableStore.for_source(spark, raw_root)
    ingest_root(spark, raw_root, store, until)
    stored = Stored(store)
    capture(store, _contents(store), stored.source)
    return store, stored


def capture_history(spark: SparkSession, raw_root: str, store: TableStore | None = None) -> DataFrame:
    """Apply every extract to the stored histories; version counts per history."""
    store, _ = captured(spark, raw_root, store)
    publish(store)
    return version_counts(stored_histories(store))


def refresh(spark: SparkSession, raw_root: str, store: TableStore | None = None, as_of: dt.date | None = None,
            until: dt.datetime | None = None) -> tuple[TableStore, Stored, dict[str, DataFrame]]:
    """Bring store, histories and gold tables up to date and publish them; the gold tables and marts by name."""
    store, stored = captured(spark, raw_root, store, until)
    tables = build_gold(store, stored, as_of or stored.as_of())
    publish(store)
    return store, stored, tables | {name: spark.table(f"{namespace(store, 'marts')}.{name}") for name in MART_VIEWS}


def gold_build(spark: SparkSession, raw_root: str, store: TableStore | None = None,
               as_of: dt.date | None = None) -> DataFrame:
    """Store the gold tables and publish the marts; return the stored fact."""
    return refresh(spark, raw_root, store, as_of)[2]["fact_patient_clinical"]


def check(store: TableStore, stored: Stored, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The report of the declared checks over the stored relations, whatever it finds.

    It is kept with the state it was made from, and made again only for another state.
    """
    run_ts = max((t for table in RAW_TABLES for t in stored.times(table)), default=None)
    state = store.latest("gold", "fact_patient_clinical").digest
    if not any(e.run_ts == run_ts and e.digest == state for e in store.entries("checks", "dq_suite")):
        extra, medications = stored.latest("raw_extra_information"), stored.latest("raw_medications")
        # Several checks read each mart, so the columns that they check are computed once and kept on the executors' disks meanwhile.
        marts = {name: tables[name].select(checked_columns(name)).persist(StorageLevel.DISK_ONLY) for name in MART_VIEWS}
        relations = {
            "stg_patients": stored.latest("raw_demographic").patients,
            "stg_patient_vitals": stored.latest("raw_examination").vitals,
            "stg_patient_labs": stored.latest("raw_labs").labs,
            "stg_patient_conditions": stored.latest("raw_questionnaire").conditions,
            "stg_drugs": medications.drugs,
            "stg_patient_medications": medications.medications,
            "stg_patient_last_visit": extra.last_visit,
            "stg_patient_oncology_status": extra.oncology,
            **stored_histories(store), **tables, **marts,
        }
        report = run_checks(store.spark, relations, DECLARED_CHECKS)
        store.commit([("checks", "dq_suite", run_ts, store.write(report, "checks", "dq_suite", run_ts), state)])
        for mart in marts.values():
            mart.unpersist()
    return store.read("checks", "dq_suite")


def nightly_refresh(spark: SparkSession, raw_root: str, store: TableStore | None = None,
                    as_of: dt.date | None = None) -> DataFrame:
    """Ingest, capture history, build gold, store the 50-check report; return the priority list."""
    store, stored, tables = refresh(spark, raw_root, store, as_of)
    check(store, stored, tables)
    return tables["mart_patient_risk_main_condition"]


def check_reports(store: TableStore) -> DataFrame:
    """The report of every extract's refresh, with the extract's time."""
    entries = [e for e in store.entries("checks", "dq_suite") if e.run_ts is not None]
    if not entries:
        raise RuntimeError(f"no refresh has been checked in {store.root}")
    return reduce(DataFrame.unionByName, [store.spark.read.parquet(e.path).select(instant(e.run_ts).alias(EXTRACT_TIME), "*") for e in entries])
