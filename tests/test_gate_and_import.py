"""Extract gate, imported histories and compaction in a store, on small tables made up for the tests."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from clinrisk.plans import stored_histories, warehouse
from clinrisk.plans.gate import apply_accepted
from clinrisk.plans.model import ClinicalModel
from clinrisk.plans.staging import untyped
from clinrisk.sources.store import TableStore

RUNS = [dt.datetime(2025, m, 1, 2) for m in (1, 2, 3, 4)]
NAME, TABLE = "patients_snapshot", "raw_demographic"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture()
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="clinrisk-gate-test-"))


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(k, 1.0, 30.0 + i, 3.0, float((k + i * (k % 3 == 0)) % 5 + 1), None, 1.0, at) for i, at in enumerate(RUNS) for k in range(20) if (k + i) % 19]
    return spark.createDataFrame(rows, untyped(spark, TABLE).schema).cache()


def _at(*runs):
    return F.col("extracted_at").isin([F.lit(r) for r in runs])


def _history(spark, raw):
    return _rows(ClinicalModel(spark, {TABLE: raw}).history(NAME))


def test_damaged_extracts_stay_out(spark, store, raw):
    nan = F.when(_at(RUNS[1]) & (F.col("seqn") < 3), F.lit(float("nan"))).otherwise(F.col("dmdmartl"))
    damaged = raw.withColumn("dmdmartl", nan).where(~_at(RUNS[2]) | (F.col("seqn") < 14))
    report = apply_accepted(store, {TABLE: damaged.where(~_at(RUNS[3]))}).collect()
    assert {(r.extracted_at, r.compared_with, r.accepted) for r in report} == {(RUNS[0], None, True), (RUNS[1], RUNS[0], False), (RUNS[2], RUNS[0], False)}
    status = next(r for r in report if r.extracted_at == RUNS[1] and r.column_name == "dmdmartl")
    assert status.filled_before == 1 and status.filled_now == pytest.approx(1 - 3 / status.rows_now) and len(report) == 3 * 7
    assert _rows(stored_histories.stored_history(store, NAME)) == _history(spark, raw.where(_at(RUNS[0])))
    # The third extract comes again, whole, and the fourth with it; the first is not delivered any more.
    report = apply_accepted(TableStore(spark, store.root), {TABLE: raw.where(_at(*RUNS[2:]))}).collect()
    assert {(r.extracted_at, r.compared_with, r.accepted) for r in report} == {
        (RUNS[0], None, True), (RUNS[1], RUNS[0], False), (RUNS[2], RUNS[0], True), (RUNS[3], RUNS[2], True)}
    assert _rows(stored_histories.stored_history(TableStore(spark, store.root), NAME)) == _history(spark, raw.where(_at(RUNS[0], *RUNS[2:])))


def test_import_goes_on_with_new_extracts(spark, store, raw):
    export = ClinicalModel(spark, {TABLE: raw.where(~_at(RUNS[3]))}).history(NAME).withColumn("dbt_scd_id", F.concat(F.lit("old-"), "dbt_scd_id"))
    for wrong in (export.withColumn("patient_id", F.when(F.col("patient_id") != "3", F.col("patient_id"))), export.union(export)):
        with pytest.raises(stored_histories.ImportRefusedError):
            stored_histories.import_history(store, NAME, wrong, RUNS[2])
    assert not store.log()
    stored_histories.import_history(store, NAME, export, RUNS[2])
    with pytest.raises(stored_histories.ImportRefusedError):
        stored_histories.import_history(store, NAME, export, RUNS[2])
    source = raw.where(_at(RUNS[1]))
    with pytest.raises(stored_histories.RunOrderError):
        stored_histories.apply_history_run(store, NAME, warehouse.snapshot_source(ClinicalModel(spark, {TABLE: source}).staged, NAME).drop("extracted_at"), RUNS[1])
    warehouse.keep_histories(store, {TABLE: raw})  # holds the covered extracts as well
    got = stored_histories.stored_history(store, NAME)
    assert _rows(got.withColumn("dbt_scd_id", F.regexp_replace("dbt_scd_id", "^old-", ""))) == _history(spark, raw)
    assert {r[0] for r in got.where("dbt_scd_id like 'old-%'").select("dbt_valid_from").distinct().collect()} <= set(RUNS[:3])
    assert got.where(~F.col("dbt_scd_id").like("old-%")).where(F.col("dbt_valid_from") != F.lit(RUNS[3])).isEmpty()


def test_compaction_changes_no_answer(spark, store, raw):
    warehouse.keep_histories(store, {TABLE: raw.where(~_at(RUNS[3]))})
    before = [_rows(stored_histories.stored_history(store, NAME, at)) for at in RUNS[:3]]
    versions, same, files, fewer = stored_histories.compact(store, NAME)
    assert versions == same == len(before[2]) and fewer == 2 < files
    assert stored_histories.compact(store, NAME) == (versions, versions, 2, 2)
    assert [_rows(stored_histories.stored_history(store, NAME, at)) for at in RUNS[:3]] == before
    assert stored_histories.compact(store, "drugs_snapshot") == (0, 0, 0, 0)
    warehouse.keep_histories(store, {TABLE: raw})
    assert _rows(stored_histories.stored_history(store, NAME)) == _history(spark, raw)
