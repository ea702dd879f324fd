"""Reports on small tables made up for the tests, with the rows they must give."""

import datetime as dt
from decimal import Decimal

from clinrisk.plans import reports

D = dt.datetime
LIST = ("patient_sk string, patient_id_natural string, sexo string, indice_riesgo int, prioridad_semaforo string, "
        "condicion_principal_riesgo string")
ROWS = [("a", "1", "M", 12, "R", "X"), ("b", "2", "M", 8, "N", "X"), ("c", "3", None, 20, "R", "Y"), ("d", "4", "F", 0, "B", "Z"),
        ("e", "5", "M", 14, "R", "X")]


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_priority_list_summaries(spark):
    listed = spark.createDataFrame(ROWS, LIST)
    assert rows(reports.priority_distribution(listed)) == rows(spark.createDataFrame(
        [("R", "M", 2, 13.0), ("N", "M", 1, 8.0), ("R", None, 1, 20.0), ("B", "F", 1, 0.0)], "p string, s string, n long, m double"))
    assert rows(reports.main_condition_distribution(listed)) == [("X", 3, 2, 1, 0, 0, 0), ("Y", 1, 1, 0, 0, 0, 0), ("Z", 1, 0, 0, 0, 0, 1)]


def test_overdue_visits(spark):
    visits = spark.createDataFrame([("a", D(2024, 7, 31)), ("b", D(2024, 8, 1)), ("c", None), ("d", None)],
                                   "patient_sk string, fecha_ultima_visita timestamp_ntz")
    found = reports.overdue_visit_worklist(spark.createDataFrame(ROWS, LIST), visits, dt.date(2025, 8, 15)).collect()
    assert {r.patient_sk: r.meses_desde_visita for r in found} == {"a": 13, "c": None, "e": None}


def test_approximate_reports(spark):
    drugs = spark.createDataFrame([("d1", str(i % 50)) for i in range(500)] + [("d2", "1"), ("d2", None), ("d3", None), (None, "1")],
                                  "codigo_medicamento string, patient_id string")
    assert rows(reports.approx_patients_per_drug(drugs)) == [("d1", 50.0), ("d2", 1.0), ("d3", 0.0)]


HISTORY = "codigo_medicamento string, nombre_medicamento string, dbt_valid_from timestamp_ntz, dbt_valid_to timestamp_ntz"


def test_drug_renames(spark):
    history = spark.createDataFrame([("d", "old", D(2025, 1, 1), D(2025, 2, 1)), ("d", "new", D(2025, 2, 1), None), ("e", "same", D(2025, 1, 1), None)],
                                    HISTORY)
    assert rows(reports.drug_rename_log(history)) == [("d", "old", "new", D(2025, 2, 1))]


def test_overlapping_versions(spark):
    history = spark.createDataFrame([("k", D(2025, 1, 1), D(2025, 3, 1)), ("k", D(2025, 2, 1), None), ("k", D(2025, 2, 15), D(2025, 2, 20)),
                                     ("m", D(2025, 1, 1), D(2025, 2, 1)), ("m", D(2025, 2, 1), None)],
                                    "key string, dbt_valid_from timestamp_ntz, dbt_valid_to timestamp_ntz")
    assert rows(reports.overlapping_pairs(history, "key")) == [("k", 3), ("m", 0)]


def test_risk_trend(spark):
    scores = spark.createDataFrame([(D(2025, 6, 1), "a", "1", 5, "A"), (D(2025, 8, 1), "a", "1", 2, "V"), (D(2025, 7, 1), "b", "2", 3, "A")],
                                   "extracted_at timestamp_ntz, patient_sk string, patient_id_natural string, indice_riesgo int, prioridad_semaforo string")
    assert [r[1:] for r in rows(reports.patient_risk_trend(scores))] == [
        ("a", "1", 5, "A", None, None, None), ("b", "2", 3, "A", None, None, None), ("a", "1", 2, "V", 5, "A", -3)]


def test_utilization(spark):
    dim = spark.createDataFrame([("a", "1"), ("b", "2")], "patient_sk string, patient_id_natural string")
    day = D(2025, 1, 5)
    encounters = [(1, day, " Emergency ", True, 7), (1, day, " Emergency ", True, 7), (1, D(2024, 8, 15), "emergency", True, 8),
                  (1, D(2024, 8, 14, 23), "emergency", True, 9), (1, D(2025, 8, 15), "emergency", True, 9), (1, day, "scheduled", False, 9),
                  (1, day, "scheduled", None, 9), (1, None, "scheduled", False, 9), (None, day, "emergency", True, 9), (3, day, "emergency", True, 9)]
    encounters = spark.createDataFrame(encounters, "seqn long, encounter_at timestamp_ntz, kind string, attended boolean, clinician_id long")
    assert rows(reports.patient_utilization(dim, encounters, dt.date(2025, 8, 15))) == [
        ("a", "1", Decimal(2), Decimal(1), Decimal(2)), ("b", "2", Decimal(0), Decimal(0), Decimal(0))]


def test_drug_combinations(spark):
    taken = [("1", "b"), ("1", "a"), ("1", "a"), ("2", "a"), ("2", "b"), ("2", ""), ("3", "a"), (None, "b"), (None, "c")]
    got = reports.drug_combinations(spark.createDataFrame(taken, "patient_id string, codigo_medicamento string"))
    assert rows(got) == [("", "a", 1, 1, 3), ("", "b", 1, 1, 2), ("a", "b", 2, 3, 2)]


def test_every_known_patient_is_listed_or_explained(spark, odd_root):
    from clinrisk import jobs

    gaps = jobs.priority_list_gaps(spark, odd_root).collect()
    listed = {r.patient_id_natural for r in jobs.mart_patient_risk_main_condition(spark, odd_root).collect()}
    missing = {r.patient_id for r in gaps}
    assert len(missing) == len(gaps) and not missing & listed
    assert {r.motivo for r in gaps} <= {"no_demographics", "set_aside", "outside_calendar"}
    assert all((r.indice_riesgo is not None) == (r.motivo == "outside_calendar") for r in gaps)
