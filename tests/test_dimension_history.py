"""The patient dimension through time, by hand and against the point-in-time record."""

import datetime as dt

from pyspark.sql import functions as F

from clinrisk import jobs
from clinrisk.plans import gold, reports
from clinrisk.plans.model import ClinicalModel

D = [dt.datetime(2025, m, 1) for m in range(1, 8)]


def test_periods_by_hand(spark):
    def history(rows, columns):
        typed = ", ".join(f"{c} {'string' if c == 'sexo' else 'boolean' if c == 'es_paciente_oncologico' else 'int'}" for c in columns)
        full = [(k, *[v] * len(columns), f"{k}-{i}", a, b) for i, (k, v, a, b) in enumerate(rows)]
        return spark.createDataFrame(full, f"patient_id string, {typed}, dbt_scd_id string, dbt_valid_from timestamp_ntz, dbt_valid_to timestamp_ntz")

    demo = history([("a", None, D[1], D[3]), ("a", None, D[3], None), ("b", None, D[0], D[2]), ("b", None, D[4], None), (None, None, D[0], None)],
                   gold.DEMOGRAPHIC_COLUMNS)
    cond = history([("a", 1, D[0], D[2]), ("a", 2, D[2], None), ("c", 1, D[0], None)], gold.CONDITION_CODES)
    onc = history([("a", True, D[3], None), ("b", False, D[1], D[5])], ["es_paciente_oncologico"])
    got = gold.patient_dimension_history(demo, cond, onc).select(
        "patient_id_natural", "valido_desde", "valido_hasta", "hta_diagnosticada_codigo", "es_paciente_oncologico")
    assert sorted(map(tuple, got.collect())) == [
        ("a", D[1], D[2], 1, None), ("a", D[2], D[3], 2, None), ("a", D[3], None, 2, True),
        ("b", D[0], D[1], None, None), ("b", D[1], D[2], None, False), ("b", D[4], D[5], None, False), ("b", D[5], None, None, None)]


def test_periods_agree_with_the_record_at_any_instant(spark, odd_root):
    model = ClinicalModel.from_root(spark, odd_root)
    periods = jobs.patient_dimension_history(spark, odd_root).cache()
    for at in (dt.datetime(2025, 6, 14, 2), dt.datetime(2025, 7, 20), dt.datetime(2025, 8, 14, 2)):
        then = periods.where((F.col("valido_desde") <= F.lit(at)) & (F.col("valido_hasta").isNull() | (F.col("valido_hasta") > F.lit(at))))
        record = reports.patient_as_of(model.history("patients_snapshot"), model.history("patient_conditions_snapshot"), at)
        columns = ["patient_id_natural", *record.columns[1:]]
        assert sorted(map(tuple, then.select(columns).collect()), key=str) == sorted(map(tuple, record.collect()), key=str)
    now = periods.where("valido_hasta is null").drop("valido_desde", "valido_hasta")
    assert sorted(map(tuple, now.collect()), key=str) == sorted(map(tuple, model.dim_patient.select(now.columns).collect()), key=str)
