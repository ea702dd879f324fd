"""Type-2 history: hand-derived transitions and agreement of the windowed replay,
the incremental merge and a plain-Python model on the sample extracts."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from brute import replay as brute_replay
from brute import scd_id
from clinrisk.operators import scd2
from clinrisk.operators.scd2 import HistorySpec
from clinrisk.plans.model import ClinicalModel
from clinrisk.plans.snapshots import SNAPSHOT_RAW_TABLE, SNAPSHOT_SPECS, snapshot_source
from clinrisk.sources.catalog import EXTRACT_TIME

T1, T2, T3 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1), dt.datetime(2025, 3, 1)
V1, V2 = dt.datetime(2024, 5, 1, 10, 30), dt.datetime(2024, 9, 1, 8, 0)


def _order(v):
    return tuple("" if x is None else str(x) for x in v)


def _versions(df, key, value):
    return sorted(((r[key], r[value], r["dbt_valid_from"], r["dbt_valid_to"]) for r in df.collect()), key=_order)


def _incremental(spark, source, spec, runs, schema):
    history = scd2.empty_history(spark, schema)
    for t in runs:
        history = scd2.merge(history, source.where(F.col(EXTRACT_TIME) == t).drop(EXTRACT_TIME), spec, t)
        history = spark.createDataFrame(history.collect(), history.schema)
    return history


CHECK_ROWS = [
    # key, marital status (tracked), age (untracked), run
    ("1", 1, 74, T1), ("1", 1, 75, T2), ("1", 1, 76, T3),
    ("2", 1, 40, T1), ("2", 2, 41, T2), ("2", 1, 42, T3),
    ("3", None, 19, T1), ("3", None, 20, T2), ("3", 5, 21, T3),
    ("4", 1, 50, T1),
    ("5", 3, 30, T2), ("5", None, 30, T3),
]
CHECK_EXPECTED = [
    ("1", 1, T1, None),
    ("2", 1, T1, T2), ("2", 2, T2, T3), ("2", 1, T3, None),
    ("3", None, T1, T3), ("3", 5, T3, None),
    ("4", 1, T1, None),
    ("5", 3, T2, T3), ("5", None, T3, None),
]


def _check_source(spark):
    return spark.createDataFrame(CHECK_ROWS, "patient_id string, estado int, edad int, extracted_at timestamp_ntz")


def test_check_strategy_by_hand(spark):
    spec = HistorySpec(key="patient_id", strategy="check", check_cols=("estado",))
    src = _check_source(spark)
    replayed = scd2.replay(src, spec, EXTRACT_TIME, [T1, T2, T3])
    assert _versions(replayed, "patient_id", "estado") == sorted(CHECK_EXPECTED, key=_order)
    # Untracked age keeps its first-seen value while the tracked value holds.
    ages = {(r.patient_id, r.dbt_valid_from): r.edad for r in replayed.collect()}
    assert ages[("1", T1)] == 74
    schema = src.drop(EXTRACT_TIME).schema
    incremental = _incremental(spark, src, spec, [T1, T2, T3], schema)
    assert _versions(incremental, "patient_id", "estado") == sorted(CHECK_EXPECTED, key=_order)


TS_ROWS = [
    ("1", V1, T1), ("1", V2, T2), ("1", V2, T3),
    ("2", V2, T1), ("2", V1, T2), ("2", None, T3),
    ("3", V1, T1),
    ("4", V1, T1), ("4", V2, T3),
    ("5", None, T1), ("5", V1, T2), ("5", V2, T3),
    ("6", V1, T1), ("6", V1, T3),
]
TS_EXPECTED = [
    ("1", V1, V1, V2), ("1", V2, V2, None),
    ("2", V2, V2, None),
    ("3", V1, V1, T2),
    ("4", V1, V1, T2), ("4", V2, V2, None),
    ("5", None, None, None),
    ("6", V1, V1, T2), ("6", V1, V1, None),
]


def test_timestamp_strategy_with_deletes_by_hand(spark):
    spec = HistorySpec(key="patient_id", strategy="timestamp", updated_at="visit", close_deleted=True)
    src = spark.createDataFrame(TS_ROWS, "patient_id string, visit timestamp_ntz, extracted_at timestamp_ntz")
    replayed = scd2.replay(src, spec, EXTRACT_TIME, [T1, T2, T3])
    assert _versions(replayed, "patient_id", "visit") == sorted(TS_EXPECTED, key=_order)
    incremental = _incremental(spark, src, spec, [T1, T2, T3], src.drop(EXTRACT_TIME).schema)
    assert _versions(incremental, "patient_id", "visit") == sorted(TS_EXPECTED, key=_order)


def test_skipped_and_null_keys(spark):
    """A key with two different rows in a run is skipped (not closed); NULL keys are ignored."""
    rows = [("1", 1, T1), ("1", 2, T2), ("1", 3, T2), (None, 9, T2), ("1", 1, T3), ("1", 1, T3)]
    src = spark.createDataFrame(rows, "patient_id string, estado int, extracted_at timestamp_ntz")
    spec = HistorySpec(key="patient_id", strategy="check", check_cols=("estado",), close_deleted=True)
    got = _versions(scd2.replay(src, spec, EXTRACT_TIME, [T1, T2, T3]), "patient_id", "estado")
    assert got == [("1", 1, T1, None)]


def test_repeating_a_run_changes_nothing(spark):
    spec = HistorySpec(key="patient_id", strategy="check", check_cols=("estado",))
    src = _check_source(spark)
    schema = src.drop(EXTRACT_TIME).schema
    once = _incremental(spark, src, spec, [T1, T2], schema)
    again = scd2.merge(once, src.where(F.col(EXTRACT_TIME) == T2).drop(EXTRACT_TIME), spec, T2)
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, again.collect()))


def _as_tuples(rows, cols):
    return Counter(tuple(r[c] for c in cols) for r in rows)


@pytest.mark.parametrize("name", list(SNAPSHOT_SPECS))
def test_snapshots_match_plain_python_on_odd_rows(spark, odd_root, name):
    model = ClinicalModel.from_root(spark, odd_root)
    spec = SNAPSHOT_SPECS[name]
    source = snapshot_source(model.staged, name)
    runs = model.times[SNAPSHOT_RAW_TABLE[name]]
    rows_by_run = {t: [] for t in runs}
    for r in source.collect():
        d = r.asDict()
        rows_by_run[d.pop(EXTRACT_TIME)].append(d)
    expected = brute_replay(rows_by_run, spec.key, strategy=spec.strategy, check_cols=spec.check_cols,
                            updated_at=spec.updated_at, close_deleted=spec.close_deleted)
    cols = [c for c in source.columns if c != EXTRACT_TIME] + ["dbt_updated_at", "dbt_valid_from", "dbt_valid_to"]
    replayed = model.history(name).collect()
    assert _as_tuples(replayed, cols) == _as_tuples(expected, cols)
    assert all(r["dbt_scd_id"] == scd_id(r[spec.key], r["dbt_valid_from"]) for r in replayed)
    incremental = _incremental(spark, source, spec, runs, source.drop(EXTRACT_TIME).schema).collect()
    assert _as_tuples(incremental, cols) == _as_tuples(expected, cols)


def test_current_keeps_open_versions(spark):
    spec = HistorySpec(key="patient_id", strategy="check", check_cols=("estado",))
    history = scd2.replay(_check_source(spark), spec, EXTRACT_TIME, [T1, T2, T3])
    got = sorted((r.patient_id, r.estado) for r in scd2.current(history).collect())
    assert got == [("1", 1), ("2", 1), ("3", 5), ("4", 1), ("5", None)]
