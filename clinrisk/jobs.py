"""Runnable jobs: each takes ``(spark, root)`` and returns a lazy DataFrame.

``root`` is a folder holding the six raw extract tables (``<table>.parquet``).
Jobs that score patients use the day after the latest extract as the run date
unless ``as_of`` is given. Jobs that store tables write under the session's
``spark.checkpoint.dir`` (see :mod:`clinrisk.plans.warehouse`).
"""

from __future__ import annotations

import datetime as dt
import secrets
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinrisk.functions.dates import calendar_columns, instant, month_diff, reference_date
from clinrisk.functions.keys import surrogate_key
from clinrisk.operators import quality
from clinrisk.operators.aggregates import medication_summary, one_per_key
from clinrisk.operators.scd2 import HistorySpec, current, replay
from clinrisk.operators.scoring import (
    amended,
    band,
    bands_from_config,
    main_factor,
    peak,
    rules_from_config,
    score,
    total,
    with_points,
)
from clinrisk.plans import emergency_model, gold, reports, staging, stored_histories, timeline, warehouse
from clinrisk.plans.model import ClinicalModel
from clinrisk.plans.rules import (
    DEFAULT_PRIORITY,
    NONE_LABEL,
    OTHER_LABEL,
    PRIORITY_BANDS,
    clinical_rules,
)
from clinrisk.plans.snapshots import SNAPSHOT_RAW_TABLE, SNAPSHOTS
from clinrisk.sources.catalog import EXTRACT_TIME, RAW_TABLES
from clinrisk.streaming import histories as stream_histories
from clinrisk.streaming import visits
from clinrisk.sources import sinks
from clinrisk.sources.reader import extract_times, latest_extract, read_source, read_table, source_path
from clinrisk.sources.store import TableStore

# Raw table read by the source scan job when no name is given.
DEFAULT_SCAN_TABLE = "raw_extra_information"


# ---------------------------------------------------------------- sources and typing

def source_scan(spark: SparkSession, root: str, name: str = DEFAULT_SCAN_TABLE) -> DataFrame:
    """Every row of one raw table with exactly its declared columns."""
    return read_source(spark, root, name)


def base_demographic(spark: SparkSession, root: str) -> DataFrame:
    return staging.read_base(spark, root, "raw_demographic")


def base_examination(spark: SparkSession, root: str) -> DataFrame:
    return staging.read_base(spark, root, "raw_examination")


def base_labs(spark: SparkSession, root: str) -> DataFrame:
    return staging.read_base(spark, root, "raw_labs")


def base_questionnaire(spark: SparkSession, root: str) -> DataFrame:
    return staging.read_base(spark, root, "raw_questionnaire")


def base_medications(spark: SparkSession, root: str) -> DataFrame:
    return staging.read_base(spark, root, "raw_medications")


def base_raw_extra_information(spark: SparkSession, root: str) -> DataFrame:
    return staging.read_base(spark, root, "raw_extra_information")


def stg_patients(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_patients(base_demographic(spark, root))


def stg_patient_vitals(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_patient_vitals(base_examination(spark, root))


def stg_patient_labs(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_patient_labs(base_labs(spark, root))


def stg_patient_conditions(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_patient_conditions(base_questionnaire(spark, root))


def stg_patient_last_visit(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_patient_last_visit(base_raw_extra_information(spark, root))


def stg_patient_oncology_status(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_patient_oncology_status(base_raw_extra_information(spark, root))


def stg_patient_medications(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_patient_medications(base_medications(spark, root))


def stg_drugs(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_drugs(base_medications(spark, root))


def _latest_base(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Typed rows of the latest extract of ``table``; the extract filter reaches the scan."""
    raw = read_source(spark, root, table)
    return staging.base(latest_extract(raw), table)


# ---------------------------------------------------------------- generic histories

def _replay_job(spark: SparkSession, root: str, table: str, source: DataFrame, spec: HistorySpec) -> DataFrame:
    runs = extract_times(read_source(spark, root, table))
    return replay(source, spec, EXTRACT_TIME, runs)


def scd2_check(spark: SparkSession, root: str) -> DataFrame:
    """Lab history versioned when HbA1c or LDL changes."""
    spec = HistorySpec(key="patient_id", strategy="check", check_cols=("hba1c_porcentaje", "colesterol_ldl_mg_dl"))
    return _replay_job(spark, root, "raw_labs", stg_patient_labs(spark, root), spec)


def scd2_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Extra-information history versioned by visit time; missing keys stay open."""
    spec = HistorySpec(key="patient_id", strategy="timestamp", updated_at="ultima_visita_ts")
    return _replay_job(spark, root, "raw_extra_information", base_raw_extra_information(spark, root), spec)


def scd2_hard_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Demographic history on marital status that closes patients missing from an extract."""
    spec = HistorySpec(key="patient_id", strategy="check", check_cols=("estado_civil_codigo",), close_deleted=True)
    return _replay_job(spark, root, "raw_demographic", stg_patients(spark, root), spec)


def scd2_current(spark: SparkSession, root: str) -> DataFrame:
    """Open versions of the demographic history."""
    return current(ClinicalModel.from_root(spark, root).history("patients_snapshot"))


# ---------------------------------------------------------------- clinical histories

def patients_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return ClinicalModel.from_root(spark, root).history("patients_snapshot")


def patient_conditions_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return ClinicalModel.from_root(spark, root).history("patient_conditions_snapshot")


def patient_oncology_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return ClinicalModel.from_root(spark, root).history("patient_oncology_snapshot")


def drugs_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return ClinicalModel.from_root(spark, root).history("drugs_snapshot")


def patient_last_visit_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return ClinicalModel.from_root(spark, root).history("patient_last_visit_snapshot")


# ---------------------------------------------------------------- joins, aggregates, windows

def join_patient_360(spark: SparkSession, root: str) -> DataFrame:
    h = ClinicalModel.from_root(spark, root).histories
    return gold.patient_360(h["patients_snapshot"], h["patient_conditions_snapshot"],
                            h["patient_oncology_snapshot"], h["patient_last_visit_snapshot"])


def join_clinical_profile(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    return ClinicalModel.from_root(spark, root, as_of).profile


def join_date_key(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    m = ClinicalModel.from_root(spark, root, as_of)
    keyed = gold.with_date_key(m.profile.select("patient_sk", "fecha_referencia"), m.calendar)
    return keyed.select("patient_sk", "fecha_referencia", "date_sk")


def _gold(spark: SparkSession, root: str, as_of: dt.date | None = None) -> dict[str, DataFrame]:
    """The stored gold tables and published marts, brought up to date first."""
    return warehouse.refresh(spark, root, as_of=as_of)[2]


def join_star(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    t = _gold(spark, root, as_of)
    return gold.join_star(t["fact_patient_clinical"], t["dim_patient"], t["dim_date"])


def agg_medications(spark: SparkSession, root: str) -> DataFrame:
    """Per patient coded medication rows and mean days, latest extract."""
    meds = staging.stg_patient_medications(_latest_base(spark, root, "raw_medications"))
    return medication_summary(meds)


def agg_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One repeatable name per drug code over all extracts."""
    return one_per_key(base_medications(spark, root), "codigo_medicamento", ["nombre_medicamento"])


def window_latest_per_key(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    t = _gold(spark, root, as_of)
    latest = gold.latest_scores(t["fact_patient_clinical"], t["dim_patient"], t["dim_date"])
    return latest.select("patient_sk", "fact_patient_clinical_sk", "fecha_referencia", "indice_riesgo",
                         "condicion_principal_riesgo")


# ---------------------------------------------------------------- scalar functions

def fn_date_parts(spark: SparkSession, root: str) -> DataFrame:
    """Calendar attributes of every distinct last-visit date, all extracts."""
    visits = base_raw_extra_information(spark, root)
    days = visits.where(F.col("ultima_visita_ts").isNotNull()) \
        .select(F.col("ultima_visita_ts").cast("date").alias("full_date")).distinct()
    return days.select("full_date", *calendar_columns(F.col("full_date")))


def _latest_last_visit(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_patient_last_visit(_latest_base(spark, root, "raw_extra_information"))


def _run_date(spark: SparkSession, root: str, as_of: dt.date | None) -> dt.date:
    return as_of if as_of is not None else ClinicalModel.from_root(spark, root).as_of


def fn_reference_date(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    as_of = _run_date(spark, root, as_of)
    visits = _latest_last_visit(spark, root)
    return visits.select("patient_id", reference_date(F.col("fecha_ultima_visita"), as_of).alias("fecha_referencia"))


def fn_month_diff(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    as_of = _run_date(spark, root, as_of)
    visits = _latest_last_visit(spark, root)
    return visits.select("patient_id", "fecha_ultima_visita",
                         month_diff(F.col("fecha_ultima_visita").cast("date"), F.lit(as_of)).alias("meses_desde_visita"))


def fn_surrogate_key(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    m = ClinicalModel.from_root(spark, root, as_of)
    keyed = gold.with_date_key(m.profile.select("patient_id_natural", "fecha_referencia"), m.calendar)
    with_patient = keyed.select("patient_id_natural", "date_sk",
                                surrogate_key(F.col("patient_id_natural")).alias("patient_sk"))
    return with_patient.select("patient_id_natural", "date_sk", "patient_sk",
                               surrogate_key(F.col("patient_sk"), F.col("date_sk")).alias("fact_patient_clinical_sk"))


# ---------------------------------------------------------------- scoring

def _points(spark: SparkSession, root: str, as_of: dt.date | None):
    m = ClinicalModel.from_root(spark, root, as_of)
    rules = clinical_rules(m.as_of)
    return with_points(m.profile, rules), rules


def risk_factor_points(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    scored, rules = _points(spark, root, as_of)
    return scored.select("patient_sk", *[r.name for r in rules])


def risk_index(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    scored, rules = _points(spark, root, as_of)
    return scored.select("patient_sk", total(rules).alias("indice_riesgo"))


def risk_max_factor(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    scored, rules = _points(spark, root, as_of)
    return scored.select("patient_sk", peak(rules).alias("max_puntos_factor"))


def risk_traffic_light(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    scored, rules = _points(spark, root, as_of)
    indexed = scored.select("patient_sk", total(rules).alias("indice_riesgo"))
    return indexed.select("patient_sk", "indice_riesgo",
                          band(F.col("indice_riesgo"), PRIORITY_BANDS, DEFAULT_PRIORITY).alias("prioridad_semaforo"))


def risk_main_condition(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    scored, rules = _points(spark, root, as_of)
    return scored.select("patient_sk", main_factor(rules, NONE_LABEL, OTHER_LABEL).alias("condicion_principal_riesgo"))


# ---------------------------------------------------------------- dimensions, fact and marts

def dim_patient(spark: SparkSession, root: str) -> DataFrame:
    """The current patient dimension, stored in full."""
    return _gold(spark, root)["dim_patient"]


def fact_patient_clinical(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """The clinical fact, stored in full."""
    return _gold(spark, root, as_of)["fact_patient_clinical"]


def mart_patient_history_with_risk(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """The wide clinical record, a view over the stored tables."""
    return _gold(spark, root, as_of)["mart_patient_history_with_risk"]


def mart_patient_risk_main_condition(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """The patient priority list, a view over the stored tables."""
    return _gold(spark, root, as_of)["mart_patient_risk_main_condition"]


# ---------------------------------------------------------------- data quality

def _latest_stg_patients(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_patients(_latest_base(spark, root, "raw_demographic"))


def dq_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Staged patients of the latest extract without a decoded sex."""
    return quality.not_null(_latest_stg_patients(spark, root), "sexo")


def dq_unique(spark: SparkSession, root: str) -> DataFrame:
    """Patient ids repeated in the latest demographic extract."""
    return quality.unique(_latest_stg_patients(spark, root), "patient_id")


def dq_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Vitals of the latest extract whose patient is not a staged patient of the latest extract."""
    vitals = staging.stg_patient_vitals(_latest_base(spark, root, "raw_examination"))
    return quality.relationships(vitals, "patient_id", _latest_stg_patients(spark, root), "patient_id")


def dq_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Raw sex codes other than 1 and 2 in the latest demographic extract, with counts."""
    demo = _latest_base(spark, root, "raw_demographic")
    return quality.accepted_values(demo, "sexo_biologico_codigo", [1, 2])


def dq_suite(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """The 50 declared checks over the stored relations; the report is kept."""
    return warehouse.check(*warehouse.refresh(spark, root, as_of=as_of))


# ---------------------------------------------------------------- reports

def priority_distribution(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    return reports.priority_distribution(mart_patient_risk_main_condition(spark, root, as_of))


def main_condition_distribution(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    return reports.main_condition_distribution(mart_patient_risk_main_condition(spark, root, as_of))


def risk_factor_prevalence(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    return reports.risk_factor_prevalence(spark, fact_patient_clinical(spark, root, as_of), _run_date(spark, root, as_of))


def overdue_visit_worklist(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    t = _gold(spark, root, as_of)
    return reports.overdue_visit_worklist(t["mart_patient_risk_main_condition"], t["dim_patient"], _run_date(spark, root, as_of))


def approx_lab_quantiles_by_priority(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    return reports.approx_lab_quantiles_by_priority(fact_patient_clinical(spark, root, as_of))


def drug_usage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per drug code in the latest medication extract: name, rows, patients, mean days."""
    latest = _latest_base(spark, root, "raw_medications")
    return reports.drug_usage_summary(staging.stg_patient_medications(latest), staging.stg_drugs(latest))


def drug_rename_log(spark: SparkSession, root: str) -> DataFrame:
    return reports.drug_rename_log(ClinicalModel.from_root(spark, root).history("drugs_snapshot"))


def approx_patients_per_drug(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_patients_per_drug(base_medications(spark, root))


def duplicate_measurement_report(spark: SparkSession, root: str) -> DataFrame:
    vitals = staging.stg_patient_vitals(_latest_base(spark, root, "raw_examination"))
    labs = staging.stg_patient_labs(_latest_base(spark, root, "raw_labs"))
    return reports.duplicate_measurement_report(vitals, labs)


def lab_value_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.lab_value_profile(staging.stg_patient_labs(_latest_base(spark, root, "raw_labs")))


def stale_dimension_values(spark: SparkSession, root: str) -> DataFrame:
    return reports.stale_dimension_values(dim_patient(spark, root), _latest_stg_patients(spark, root))


# Instant of the default point-in-time patient record.
DEFAULT_POINT_IN_TIME = dt.datetime(2025, 7, 20)


def patient_as_of(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_POINT_IN_TIME) -> DataFrame:
    """Demographic and condition values valid at ``at``."""
    m = ClinicalModel.from_root(spark, root)
    return reports.patient_as_of(m.history("patients_snapshot"), m.history("patient_conditions_snapshot"), at)


def patient_dimension_history(spark: SparkSession, root: str) -> DataFrame:
    """The patient dimension through time: a row per patient and period without a change."""
    h = ClinicalModel.from_root(spark, root).histories
    return gold.patient_dimension_history(h["patients_snapshot"], h["patient_conditions_snapshot"], h["patient_oncology_snapshot"])


def history_change_audit(spark: SparkSession, root: str) -> DataFrame:
    return reports.history_change_audit(ClinicalModel.from_root(spark, root))


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Per patient history and run, how many stored rows were set aside and why."""
    store, stored = warehouse.captured(spark, root)
    runs = {name: stored.times(SNAPSHOT_RAW_TABLE[name]) for name in stored_histories.PATIENT_SNAPSHOTS}
    return reports.quarantine_report(spark, stored_histories.set_aside(store), runs)


def quarantined_rows(spark: SparkSession, root: str) -> DataFrame:
    """The stored rows that each patient history set aside, with run and reason."""
    return stored_histories.set_aside(warehouse.captured(spark, root)[0])


def stored_history_as_of_run(spark: SparkSession, root: str, name: str = "patient_last_visit_snapshot",
                             run_ts: dt.datetime = dt.datetime(2025, 7, 15, 2)) -> DataFrame:
    """A stored history exactly as it stood after a given applied run."""
    return stored_histories.stored_history(warehouse.captured(spark, root)[0], name, run_ts)


def check_report_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored check report of a refresh after every extract, in a store of its own."""
    store = TableStore.for_source(spark, root, "clinrisk-check-reports")
    reported = {e.run_ts for e in store.entries("checks")}
    for run_ts in sorted({t for ts in ClinicalModel.from_root(spark, root).times.values() for t in ts}):
        if run_ts not in reported:
            warehouse.check(*warehouse.refresh(spark, root, store, until=run_ts))
    return warehouse.check_reports(store)


def history_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    return reports.history_integrity_check(spark, ClinicalModel.from_root(spark, root).histories)


# ---------------------------------------------------------------- stored pipeline

def ingest_raw_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Type and store the six raw tables; load counts per table and extract."""
    return warehouse.ingest_raw_extracts(spark, root)


def capture_history(spark: SparkSession, root: str) -> DataFrame:
    """Apply every extract to the five stored histories; version counts per history."""
    return warehouse.capture_history(spark, root)


def compact_store(spark: SparkSession, root: str) -> DataFrame:
    """Gather each stored history in as few files as its size needs; versions and files before and after."""
    store, _ = warehouse.captured(spark, root)
    counts = [(name, *stored_histories.compact(store, name)) for name in SNAPSHOTS]
    warehouse.publish(store)
    return spark.createDataFrame(counts, "snapshot string, versions_before long, versions_after long, files_before long, files_after long")


def gold_build(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Store calendar, patient dimension and fact; publish the marts; the stored fact."""
    return warehouse.gold_build(spark, root, as_of=as_of)


def nightly_refresh(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Full stored refresh with the check report; the patient priority list."""
    return warehouse.nightly_refresh(spark, root, as_of=as_of)


def erase_patients(spark: SparkSession, root: str, patients: DataFrame | None = None, as_of: dt.date | None = None) -> DataFrame:
    """Rehearse an erasure: the stored warehouse branched and rid of some patients; what went from each relation.

    By default these are the patients who have left the demographic source. The warehouse itself
    stays as it is; :func:`clinrisk.plans.warehouse.erase` erases in place.
    """
    store = warehouse.refresh(spark, root, as_of=as_of)[0]
    if patients is None:
        known = warehouse.Stored(store)
        times = known.times("raw_demographic")
        now = known.latest("raw_demographic").patients.select("patient_id")
        patients = known.rows("raw_demographic", times).patients.select("patient_id").join(now, "patient_id", "left_anti")
    return warehouse.erase(store.branch(f"{store.root}-erasure-{uuid.uuid4().hex}"), patients)


# ---------------------------------------------------------------- scores over time

def risk_history_by_extract(spark: SparkSession, root: str) -> DataFrame:
    """Every patient's priority list row as of each extract (run date: the day after it)."""
    return timeline.scores_by_extract(ClinicalModel.from_root(spark, root))


def priority_change_between_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Patients whose priority changed between the last two extracts."""
    model = ClinicalModel.from_root(spark, root)
    times = sorted({t for ts in model.times.values() for t in ts})
    return timeline.priority_changes(timeline.scores_by_extract(model, times[-2:]), times[-2:])


def patient_risk_trend(spark: SparkSession, root: str) -> DataFrame:
    """Every patient's score at every extract, with the change from the previous one."""
    return reports.patient_risk_trend(risk_history_by_extract(spark, root))


def fact_patient_utilization(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Emergency visits, missed appointments and clinicians of the last twelve months, stored in full."""
    counts = reports.patient_utilization(dim_patient(spark, root), latest_extract(_encounters(spark, root)), _run_date(spark, root, as_of))
    return sinks.publish_table(TableStore.for_source(spark, root, "clinrisk-utilization"), counts, "fact_patient_utilization")


def _encounters(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(source_path(root, "raw_encounters"))


def clinician_call_list(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """For every listed patient, the clinician who has seen them most and the next booked appointment."""
    return reports.clinician_call_list(mart_patient_risk_main_condition(spark, root, as_of), latest_extract(_encounters(spark, root)),
                                       _run_date(spark, root, as_of))


FOLLOW_UP = dt.timedelta(days=30)


def risk_score_validation(spark: SparkSession, root: str) -> DataFrame:
    """How many patients of each priority needed emergency care in the 30 days after they were scored."""
    model, encounters = ClinicalModel.from_root(spark, root), _encounters(spark, root)
    delivered = extract_times(encounters)
    every = sorted({t for ts in model.times.values() for t in ts})
    times = [t for t in every if delivered and t + FOLLOW_UP <= delivered[-1]]
    outcomes = reports.emergencies_after(timeline.scores_by_extract(model, times or every[:1]), _latest_stg_patients(spark, root),
                                         latest_extract(encounters, delivered), times or every[:1])
    return reports.risk_score_validation(outcomes.where(F.lit(bool(times))))


def emergency_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """The chance of emergency care within 30 days for every patient scored at the last extract that has been followed up.

    The model is stored and can score later extracts; see :mod:`clinrisk.plans.emergency_model`.
    """
    model, encounters = ClinicalModel.from_root(spark, root), _encounters(spark, root)
    delivered = extract_times(encounters)
    every = sorted({t for ts in model.times.values() for t in ts})
    at = max((t for t in every if t + FOLLOW_UP <= delivered[-1]), default=None)
    if at is None:
        raise LookupError("no extract has been followed for long enough")
    earlier = [t for t in every if t + FOLLOW_UP <= at]
    if not earlier:
        raise LookupError("no earlier extract to learn from")
    # Learning and predicting read these rows several times, so the scoring behind them runs once.
    known = emergency_model.known_at_extract(timeline.scores_by_extract(model, [*earlier, at]), encounters).checkpoint()

    def outcomes(times: list[dt.datetime], seen_at: dt.datetime) -> DataFrame:
        """What had become of the patients by a later extract."""
        patients = model.staged.patients.where(F.col(EXTRACT_TIME) == instant(max(t for t in model.times["raw_demographic"] if t <= seen_at)))
        seen = encounters.where(F.col(EXTRACT_TIME) == instant(max(t for t in delivered if t <= seen_at)))
        return reports.emergencies_after(known, patients, seen, times)

    learned = emergency_model.learn(outcomes(earlier, at))
    store = TableStore.for_source(spark, root, "clinrisk-models")
    path = store.new_path("model", "emergency", at)
    learned.save(path)
    store.commit([("model", "emergency", at, path)])
    return emergency_model.predict(learned, outcomes([at], max(every))).select(
        "patient_sk", "patient_id_natural", "indice_riesgo", "probabilidad", F.when(F.col("followed"), F.col("emergency")).alias("hubo_urgencia"))


def research_release(spark: SparkSession, root: str, secret: str | None = None, smallest_group: int = 10,
                     as_of: dt.date | None = None) -> DataFrame:
    """Scored patients under pseudonyms, rare combinations of traits withheld; stored in full.

    The same secret gives a patient the same pseudonym in every release. Without one, a random
    secret is used and forgotten, so the release can't be linked with any other.
    """
    t = _gold(spark, root, as_of)
    release = reports.research_release(t["mart_patient_risk_main_condition"], t["dim_patient"], secret or secrets.token_hex(32), smallest_group)
    return sinks.publish_table(TableStore.for_source(spark, root, "clinrisk-research"), release, "research_release")


def drug_combinations(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of drugs taken together in the latest extract."""
    return reports.drug_combinations(staging.stg_patient_medications(_latest_base(spark, root, "raw_medications")))


def priority_list_gaps(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Known patients missing from the priority list, and why."""
    t = _gold(spark, root, as_of)
    ids = {table: staging.read_base(spark, root, table).select("patient_id") for table in RAW_TABLES}
    demographic = ids.pop("raw_demographic")
    return reports.priority_list_gaps(reduce(DataFrame.union, ids.values()), demographic, t["mart_patient_risk_main_condition"], t["dim_patient"],
                                      t["fact_patient_clinical"], _run_date(spark, root, as_of))


#: A short rule set for heart and vessel disease, as a caller would write their own.
CARDIOVASCULAR_RULES = [
    {"name": "systolic_140", "condition": "tension_sistolica_media >= 140", "points": 3, "rank": 2, "label": "High blood pressure"},
    {"name": "ldl_160", "condition": "colesterol_ldl_mg_dl >= 160", "points": 2, "rank": 3, "label": "High LDL cholesterol"},
    {"name": "heart_disease", "condition": "cardiopatia_diagnosticada_codigo = 1", "points": 4, "rank": 1, "label": "Heart disease"},
    {"name": "no_visit_in_a_year", "condition": "fecha_ultima_visita < add_months(DATE'{as_of}', -12)", "points": 1},
]
CARDIOVASCULAR_BANDS = [(6, "high"), (3, "medium")]


def configurable_rule_scoring(spark: SparkSession, root: str, rules: list[dict] = CARDIOVASCULAR_RULES,
                              bands: list[tuple[int, str]] = CARDIOVASCULAR_BANDS, default_band: str = "low",
                              none_label: str = "None", other_label: str = "Other",
                              as_of: dt.date | None = None) -> DataFrame:
    """Score the clinical profile with a rule set given as data (SQL conditions, points, ranks, labels, bands).

    Output: patient key, one points column per rule, score, band and main factor.
    """
    m = ClinicalModel.from_root(spark, root, as_of)
    rule_set = rules_from_config(rules, as_of=m.as_of.isoformat())
    scored = score(m.profile, rule_set, bands_from_config(bands), default_band, none_label, other_label)
    return scored.select("patient_sk", *[r.name for r in rule_set], "score", "band", "main_factor")


#: The built-in rules without their upper limits, which leave the worst values without points.
WITHOUT_UPPER_LIMITS = {
    "puntos_imc_35_40": "imc >= 35",
    "puntos_ldl_130_159": "colesterol_ldl_mg_dl >= 130",
    "puntos_hba1c_6_6_4": "hba1c_porcentaje >= 6.0",
    "puntos_col_total_200_240": "colesterol_total_mg_dl >= 200",
}


def rule_change_impact(spark: SparkSession, root: str, conditions: dict[str, str] = WITHOUT_UPPER_LIMITS,
                       as_of: dt.date | None = None) -> DataFrame:
    """Listed patients who would score differently if some rules had other conditions."""
    _, stored, tables = warehouse.refresh(spark, root, as_of=as_of)
    as_of = as_of or stored.as_of()
    # The refresh has just stored the patient dimension, so the histories behind it are not replayed for the profile.
    profile = warehouse.clinical_profile(stored, tables["dim_patient"], as_of)
    return reports.rule_change_impact(profile, tables["mart_patient_risk_main_condition"], amended(clinical_rules(as_of), conditions))


# ---------------------------------------------------------------- streams

def stream_last_visit_history(spark: SparkSession, root: str) -> DataFrame:
    """Last-visit history kept from the extra-information stream, one run per extract."""
    return stream_histories.last_visit_history(spark, root)


def stream_drug_catalog_history(spark: SparkSession, root: str) -> DataFrame:
    """Drug-catalogue history kept from the medication stream, one run per extract."""
    return stream_histories.drug_catalog_history(spark, root)


def stream_monthly_visits(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visits and patients per visit month, from the extra-information stream."""
    return visits.monthly_visits(spark, root)


# ---------------------------------------------------------------- catalog reads and sinks

def source_catalog_scan(spark: SparkSession, root: str, table: str = DEFAULT_SCAN_TABLE) -> DataFrame:
    """A raw table read back by its catalog name after registering it there, declared columns checked."""
    sinks.publish_view(read_source(spark, root, table), table)
    return read_table(spark, table, table)


def sink_view(spark: SparkSession, root: str) -> DataFrame:
    """The priority list published as a session view and read back by name."""
    sinks.publish_view(mart_patient_risk_main_condition(spark, root), "mart_patient_risk_main_condition")
    return spark.table("mart_patient_risk_main_condition")


def sink_table(spark: SparkSession, root: str) -> DataFrame:
    """The patient dimension stored in full, in a store of its own, and read back."""
    return sinks.publish_table(TableStore.for_source(spark, root, "clinrisk-sinks"), dim_patient(spark, root), "dim_patient")


def sink_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The drug-catalogue history stored after the latest run and loaded back."""
    m = ClinicalModel.from_root(spark, root)
    store = TableStore.for_source(spark, root, "clinrisk-sinks")
    sinks.save_history(store, m.history("drugs_snapshot"), "drugs_snapshot", m.times["raw_medications"][-1])
    return sinks.load_history(store, "drugs_snapshot")


def sink_layers(spark: SparkSession, root: str) -> DataFrame:
    """Staging, history and mart relations stored under three catalog namespaces; the mart read back."""
    m = ClinicalModel.from_root(spark, root)
    store = TableStore.for_source(spark, root, "clinrisk-layers")
    sinks.publish_layers(store, {
        "clinrisk_layer_staging": {"stg_patients": m.latest("raw_demographic").patients},
        "clinrisk_layer_snapshots": {"patients_snapshot": m.history("patients_snapshot")},
        "clinrisk_layer_marts": {"mart_patient_risk_main_condition": m.priority_list},
    })
    return spark.table("clinrisk_layer_marts.mart_patient_risk_main_condition")
