"""Streams: histories equal the batch replay, restarts apply nothing twice, monthly counts are exact."""

import tempfile

import duckdb
import pytest

from clinrisk.plans.model import ClinicalModel
from clinrisk.plans.stored_histories import applied_runs
from clinrisk.sources.store import TableStore
from clinrisk.streaming import histories, visits


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture()
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="clinrisk-stream-test-"))


def test_last_visit_stream_equals_replay_and_survives_restart(spark, small_root, store):
    streamed = histories.last_visit_history(spark, small_root, store)
    expected = ClinicalModel.from_root(spark, small_root).history("patient_last_visit_snapshot")
    assert _rows(streamed) == _rows(expected)
    runs = applied_runs(store, "patient_last_visit_snapshot")
    again = histories.last_visit_history(spark, small_root, TableStore(spark, store.root))
    assert _rows(again) == _rows(expected)
    assert applied_runs(TableStore(spark, store.root), "patient_last_visit_snapshot") == runs


def test_drug_catalog_stream_equals_replay(spark, small_root, store):
    streamed = histories.drug_catalog_history(spark, small_root, store)
    expected = ClinicalModel.from_root(spark, small_root).history("drugs_snapshot")
    assert _rows(streamed) == _rows(expected)


def test_monthly_visits_exact_and_not_double_counted(spark, odd_root, store):
    got = _rows(visits.monthly_visits(spark, odd_root, store))
    again = _rows(visits.monthly_visits(spark, odd_root, TableStore(spark, store.root)))
    con = duckdb.connect()
    expected = con.execute(f"""
        SELECT CAST(date_trunc('month', ultima_visita) AS DATE) AS visit_month, COUNT(*) AS visits,
               COUNT(DISTINCT seqn) AS patients
        FROM (SELECT DISTINCT seqn, ultima_visita FROM read_parquet('{odd_root}/raw_extra_information.parquet')
              WHERE seqn IS NOT NULL AND ultima_visita IS NOT NULL)
        GROUP BY 1""").fetchall()
    assert got == sorted(map(tuple, expected), key=str)
    assert again == got
