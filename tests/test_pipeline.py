"""Stored pipeline, empty inputs, failing casts and plan shape."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from clinrisk import jobs
from clinrisk.plans import stored_histories, warehouse
from clinrisk.plans.model import ClinicalModel
from clinrisk.sources.catalog import RAW_TABLES
from clinrisk.sources.store import TableStore

AS_OF = dt.date(2025, 8, 15)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_stored_refresh_equals_lazy_model_and_restarts(spark, small_root):
    store = TableStore(spark, tempfile.mkdtemp(prefix="clinrisk-wh-test-"))
    stored = warehouse.nightly_refresh(spark, small_root, store)
    lazy = ClinicalModel.from_root(spark, small_root).priority_list
    assert _rows(stored) == _rows(lazy)
    view = spark.table(f"{warehouse.namespace(store, 'marts')}.mart_patient_risk_main_condition")
    assert _rows(view) == _rows(lazy)
    report = store.read("checks", "dq_suite")
    assert report.count() == 50
    runs = [e.run_ts for e in store.entries("history", "patients_snapshot")]
    again = warehouse.nightly_refresh(spark, small_root, TableStore(spark, store.root))
    assert _rows(again) == _rows(lazy)
    assert [e.run_ts for e in TableStore(spark, store.root).entries("history", "patients_snapshot")] == runs


def test_earlier_run_is_refused(spark, small_root):
    store = TableStore(spark, tempfile.mkdtemp(prefix="clinrisk-wh-test-"))
    warehouse.capture_history(spark, small_root, store)
    source = ClinicalModel.from_root(spark, small_root).staged.patients.drop("extracted_at")
    with pytest.raises(stored_histories.RunOrderError):
        stored_histories.apply_history_run(store, "patients_snapshot", source, dt.datetime(2025, 1, 1))


def test_overflowing_cast_publishes_nothing(spark, small_root):
    raw_dir = tempfile.mkdtemp(prefix="clinrisk-raw-")
    for t in RAW_TABLES:
        df = spark.read.parquet(f"{small_root}/{t}.parquet")
        if t == "raw_demographic":
            # Made-up bad value for the test: an age that does not fit decimal(3,0).
            df = df.withColumn("ridageyr", F.when(F.col("seqn") == F.lit(df.first()["seqn"]), F.lit(1000.0))
                               .otherwise(F.col("ridageyr")))
        df.write.parquet(f"{raw_dir}/{t}.parquet")
    store = TableStore(spark, tempfile.mkdtemp(prefix="clinrisk-wh-test-"))
    with pytest.raises(Exception, match="does not fit"):
        warehouse.ingest_root(spark, raw_dir, store)
    assert store.entries("staging") == []


def test_empty_inputs_give_full_schemas_and_passing_checks(spark, small_root):
    raw_dir = tempfile.mkdtemp(prefix="clinrisk-empty-")
    for t in RAW_TABLES:
        spark.read.parquet(f"{small_root}/{t}.parquet").where(F.lit(False)).write.parquet(f"{raw_dir}/{t}.parquet")
    model = ClinicalModel.from_root(spark, raw_dir, as_of=AS_OF)
    assert model.calendar.count() == 7531
    assert model.fact.count() == 0 and len(model.fact.columns) == 43
    assert jobs.fact_patient_clinical(spark, raw_dir, as_of=AS_OF).dtypes == model.fact.dtypes
    report = jobs.dq_suite(spark, raw_dir, as_of=AS_OF).collect()
    assert len(report) == 50 and all(r.passed for r in report)


def test_plan_shape(spark, small_root):
    plan = jobs.fact_patient_clinical(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan
    latest = jobs.agg_medications(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(extracted_at), EqualTo(extracted_at" in latest


def test_dq_suite_flags_dirty_rows(spark, small_root):
    failing = {(r.relation, r.column_name, r.check_name) for r in jobs.dq_suite(spark, small_root).collect()
               if not r.passed}
    assert ("stg_patient_vitals", "patient_id", "relationships") in failing
    assert ("patients_snapshot", "patient_id", "unique") in failing
    assert ("dim_patient", "patient_sk", "unique") not in failing


def test_sinks_round_trip(spark, small_root):
    from clinrisk.sources import sinks

    store = TableStore(spark, tempfile.mkdtemp(prefix="clinrisk-sink-test-"))
    model = ClinicalModel.from_root(spark, small_root)
    stored = sinks.publish_table(store, model.calendar, "dim_date")
    assert _rows(stored) == _rows(model.calendar)
    history = model.history("drugs_snapshot")
    sinks.save_history(store, history, "drugs_snapshot", dt.datetime(2025, 8, 14, 2))
    assert _rows(sinks.load_history(store, "drugs_snapshot")) == _rows(history)
    sinks.publish_view(model.calendar, "calendar_view")
    assert spark.table("calendar_view").count() == 7531
    sinks.publish_layers(store, {"clinrisk_test_layer": {"dim_date": model.calendar}})
    assert spark.table("clinrisk_test_layer.dim_date").count() == 7531


def _written(store):
    return {(e.kind, e.name, e.run_ts) for e in store.entries() if e.run_ts is not None}


def test_only_new_extracts_are_written(spark, small_root):
    store = TableStore(spark, tempfile.mkdtemp(prefix="clinrisk-wh-test-"))
    first, last = dt.datetime(2025, 6, 14, 2), dt.datetime(2025, 8, 14, 2)
    warehouse.captured(spark, small_root, store, until=dt.datetime(2025, 7, 15, 2))
    before = _written(store)
    warehouse.captured(spark, small_root, store, until=dt.datetime(2025, 7, 15, 2))
    assert _written(store) == before and all(run < last for _, _, run in before)
    warehouse.captured(spark, small_root, store)
    assert {run for _, _, run in _written(store) - before} == {last}
    as_of_first = stored_histories.stored_history(store, "patients_snapshot", first)
    assert as_of_first.where("dbt_valid_to is not null").count() == 0
    with pytest.raises(LookupError):
        stored_histories.stored_history(store, "patients_snapshot", dt.datetime(2025, 1, 1))


@pytest.mark.parametrize("stop_at", [3, 8, 20])
def test_stopped_between_a_write_and_its_commit(spark, small_root, monkeypatch, stop_at):
    """A capture that stops at any commit goes on from there and ends in the same state."""
    store = TableStore(spark, tempfile.mkdtemp(prefix="clinrisk-wh-test-"))
    commit, calls = TableStore.commit, []

    def failing(self, entries):
        calls.append(1)
        if len(calls) == stop_at:
            raise KeyboardInterrupt
        commit(self, entries)

    monkeypatch.setattr(TableStore, "commit", failing)
    try:
        warehouse.captured(spark, small_root, store)
    except KeyboardInterrupt:
        pass
    monkeypatch.setattr(TableStore, "commit", commit)
    store = TableStore(spark, store.root)
    warehouse.captured(spark, small_root, store)
    model = ClinicalModel.from_root(spark, small_root)
    for name in ("patient_last_visit_snapshot", "patients_snapshot"):
        assert _rows(stored_histories.stored_history(store, name)) == _rows(model.history(name))


def test_changed_and_empty_runs_are_refused(spark, small_root):
    store = TableStore(spark, tempfile.mkdtemp(prefix="clinrisk-wh-test-"))
    visits = ClinicalModel.from_root(spark, small_root).latest("raw_extra_information").last_visit.drop("extracted_at")
    run = dt.datetime(2025, 8, 14, 2)
    assert stored_histories.apply_history_run(store, "patient_last_visit_snapshot", visits, run)
    assert not stored_histories.apply_history_run(store, "patient_last_visit_snapshot", visits, run)
    with pytest.raises(stored_histories.ChangedExtractError):
        stored_histories.apply_history_run(store, "patient_last_visit_snapshot", visits.limit(5), run)
    with pytest.raises(stored_histories.EmptyRunError):
        stored_histories.apply_history_run(store, "patient_last_visit_snapshot", visits.where("false"), dt.datetime(2025, 9, 1))


def test_marts_read_only_stored_tables(spark, small_root):
    plan = jobs.mart_patient_risk_main_condition(spark, small_root)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == 3


def test_check_reports_and_quarantine_are_kept(spark, small_root):
    reports = jobs.check_report_history(spark, small_root).collect()
    assert len(reports) == 150 and len({r.extracted_at for r in reports}) == 3
    last = {(r.relation, r.column_name, r.check_name): r.failures for r in reports if r.extracted_at == dt.datetime(2025, 8, 14, 2)}
    assert last == {(r.relation, r.column_name, r.check_name): r.failures for r in jobs.dq_suite(spark, small_root).collect()}
    rows = jobs.quarantined_rows(spark, small_root)
    counts = {(r.snapshot, r.extracted_at): (r.null_key_rows, r.repeated_rows) for r in jobs.quarantine_report(spark, small_root).collect()}
    found = {}
    for r in rows.collect():
        null, repeated = found.get((r.snapshot, r.extracted_at), (0, 0))
        found[r.snapshot, r.extracted_at] = (null + (r.reason == "null_key"), repeated + (r.reason == "repeated_key"))
    assert len(counts) == 12 and {k: v for k, v in counts.items() if v != (0, 0)} == found
