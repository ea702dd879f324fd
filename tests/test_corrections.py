"""Corrected extracts, erased patients and compacted histories in a store, on small tables made up for the tests."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from clinrisk.plans import stored_histories, warehouse
from clinrisk.plans.model import ClinicalModel
from clinrisk.plans.staging import untyped
from clinrisk.sources.store import TableStore

RUNS = [dt.datetime(2025, 1, 1, 2), dt.datetime(2025, 2, 1, 2), dt.datetime(2025, 3, 1, 2)]
NAME = "patients_snapshot"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture()
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="clinrisk-correct-test-"))


@pytest.fixture()
def demographic(spark):
    # patient, age, marital status at each run; None: absent. Patient 4 is set aside in the second run.
    people = {1: [(30, 1), (31, 1), (32, 2)], 2: [(50, 1), (51, 5), (52, 1)], 3: [None, (19, 3), (20, 3)], 4: [(40, 2), (41, 2), (42, 4)],
              5: [(60, 1), None, None], None: [(1, 1), (1, 1), None]}
    rows = [(k, 1.0, float(v[0]), 3.0, float(v[1]), None, 1.0, RUNS[i]) for k, own in people.items() for i, v in enumerate(own) if v]
    rows.append((4, 1.0, 99.0, 3.0, 2.0, None, 1.0, RUNS[1]))
    return spark.createDataFrame(rows, untyped(spark, "raw_demographic").schema).cache()


def _expected(spark, raw):
    return _rows(ClinicalModel(spark, {"raw_demographic": raw}).history(NAME))


def _faulty(raw, run):
    return raw.withColumn("dmdmartl", F.when(F.col("extracted_at") != F.lit(run), F.col("dmdmartl")))


@pytest.mark.parametrize(("run", "compacted"), [(RUNS[0], False), (RUNS[1], True), (RUNS[2], False)])
def test_restated_extract_equals_a_clean_start(spark, store, demographic, run, compacted):
    warehouse.keep_histories(store, {"raw_demographic": _faulty(demographic, run)})
    if compacted:
        store.commit(stored_histories.rewrite(store, NAME))
    with pytest.raises(stored_histories.ChangedExtractError):
        warehouse.keep_histories(store, {"raw_demographic": demographic})
    assert _rows(stored_histories.stored_history(store, NAME)) != _expected(spark, demographic)
    correction = demographic.where(F.col("extracted_at") == F.lit(run))
    assert warehouse.restate(store, "raw_demographic", correction)
    store = TableStore(spark, store.root)
    assert _rows(stored_histories.stored_history(store, NAME)) == _expected(spark, demographic)
    for k, at in enumerate(RUNS):
        seen = demographic.where(F.col("extracted_at") <= F.lit(at))
        assert _rows(stored_histories.stored_history(store, NAME, at)) == _expected(spark, seen), k
    entries = len(store.log())
    assert not warehouse.restate(store, "raw_demographic", correction) and len(store.log()) == entries
    warehouse.keep_histories(store, {"raw_demographic": demographic})


def test_restatement_stopped_before_its_commit_changes_nothing(spark, store, demographic, monkeypatch):
    warehouse.keep_histories(store, {"raw_demographic": _faulty(demographic, RUNS[1])})
    before = _rows(stored_histories.stored_history(store, NAME))
    correction = demographic.where(F.col("extracted_at") == F.lit(RUNS[1]))

    def stop(self, entries):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(TableStore, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            warehouse.restate(store, "raw_demographic", correction)
    store = TableStore(spark, store.root)
    assert _rows(stored_histories.stored_history(store, NAME)) == before
    warehouse.restate(store, "raw_demographic", correction)
    assert _rows(stored_histories.stored_history(store, NAME)) == _expected(spark, demographic)


def test_only_a_stored_extract_can_be_restated(store, demographic):
    with pytest.raises(LookupError):
        warehouse.restate(store, "raw_demographic", demographic.where(F.col("extracted_at") == F.lit(RUNS[0])))
    with pytest.raises(ValueError, match="one extract"):
        warehouse.restate(store, "raw_demographic", demographic)


def test_erased_patients_are_in_no_stored_version(spark, small_root, store):
    store, stored, tables = warehouse.refresh(spark, small_root, store)
    ids = [r.patient_id for r in stored.latest("raw_demographic").patients.where("patient_id is not null").select("patient_id").distinct().orderBy("patient_id").limit(7).collect()]
    ids += [r.patient_id for r in stored_histories.set_aside(store).where("reason = 'repeated_key'").select("patient_id").limit(1).collect()]
    before = {n: _rows(df) for n, df in stored_histories.stored_histories(store).items()}
    dim = _rows(tables["dim_patient"])
    request = spark.createDataFrame([(i,) for i in [*ids, None, "no such patient"]], "patient_id string")
    report = {r.relation: r for r in warehouse.erase(store, request).collect()}
    assert len(report) == 12 and report["dim_patient"].patients_removed == len(set(ids)) and report["patients_snapshot"].rows_removed >= 7
    assert all(r.rows_before - r.rows_removed == r.rows_left for r in report.values())
    for entry in store.entries():
        df = spark.read.parquet(entry.path)
        key = next((c for c in ("patient_id", "patient_id_natural") if c in df.columns), None)
        if key:
            assert df.where(F.col(key).isin(ids)).isEmpty(), entry
    assert store.retired()
    for name in stored_histories.SNAPSHOTS:
        own = name != "drugs_snapshot"
        assert _rows(stored_histories.stored_history(store, name)) == [r for r in before[name] if not (own and r[0] in ids)]
    store, _, tables = warehouse.refresh(spark, small_root, TableStore(spark, store.root))
    assert _rows(tables["dim_patient"]) == [r for r in dim if r[1] not in ids]
    assert tables["mart_patient_risk_main_condition"].where(F.col("patient_id_natural").isin(ids)).isEmpty()
    assert all(r.rows_removed == r.patients_removed == 0 for r in warehouse.erase(store, request).collect())
