"""Scores replayed as of each extract equal the model rebuilt from the extracts up to it."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clinrisk.plans import timeline
from clinrisk.plans.model import ClinicalModel, next_day
from clinrisk.plans.staging import read_raw
from clinrisk.sources.catalog import EXTRACT_TIME

COLS = ["patient_sk", "patient_id_natural", "fecha_referencia", "edad_anios", "sexo", "indice_riesgo",
        "prioridad_semaforo", "condicion_principal_riesgo"]


@pytest.fixture(scope="module")
def by_extract(spark, odd_root):
    model = ClinicalModel.from_root(spark, odd_root)
    rows = timeline.scores_by_extract(model).collect()
    return model, rows


def test_each_extract_matches_a_rebuild(spark, odd_root, by_extract):
    model, rows = by_extract
    times = sorted({t for ts in model.times.values() for t in ts})
    assert len(times) == 3
    for k in times:
        raw = {t: df.where(F.col(EXTRACT_TIME) <= F.lit(k)) for t, df in read_raw(spark, odd_root).items()}
        rebuilt = ClinicalModel(spark, raw, as_of=next_day(k)).priority_list
        expected = sorted(tuple(r[c] for c in COLS) for r in rebuilt.collect())
        got = sorted(tuple(r[c] for c in COLS) for r in rows if r[EXTRACT_TIME] == k)
        assert got == expected, k


def test_priority_changes(spark, by_extract):
    model, rows = by_extract
    df = spark.createDataFrame(rows)
    times = sorted({r[EXTRACT_TIME] for r in rows})
    changes = timeline.priority_changes(df, times[-2:]).collect()
    before = {r.patient_sk: r for r in rows if r[EXTRACT_TIME] == times[-2]}
    after = {r.patient_sk: r for r in rows if r[EXTRACT_TIME] == times[-1]}
    expected = {k for k in after if k in before and after[k].prioridad_semaforo != before[k].prioridad_semaforo}
    assert {c.patient_sk for c in changes} == expected
    assert all(c.empeora == (c.indice_actual > c.indice_anterior) for c in changes)
    assert isinstance(times[-1], dt.datetime)
