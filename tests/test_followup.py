"""Call list, follow-up of scores and research release on small tables made up for the tests."""

import datetime as dt
import hmac

from pyspark.sql import functions as F

from clinrisk.plans import emergency_model, reports

D = dt.datetime
LIST = "patient_sk string, patient_id_natural string, sexo string, edad_anios int, indice_riesgo int, prioridad_semaforo string, condicion_principal_riesgo string"
ENCOUNTERS = "seqn long, encounter_at timestamp_ntz, kind string, attended boolean, clinician_id long, extracted_at timestamp_ntz"
K = D(2025, 6, 1, 2)


def test_call_list(spark):
    listed = spark.createDataFrame([(c, str(i), "M", 40, 9, "N", "X") for i, c in enumerate("abcd", 1)], LIST)
    day = [D(2025, 1, i) for i in range(1, 9)]
    rows = [(1, day[0], "x", True, 7), (1, day[0], "x", True, 7), (1, day[1], "x", True, 7), (1, day[5], "x", True, 8), (1, day[6], "x", False, 8),
            (1, D(2025, 3, 2), "x", None, 9), (1, D(2025, 3, 1), "x", None, None), (1, D(2025, 2, 28, 23), "x", None, 9),
            (2, day[3], "x", True, 5), (2, day[3], "y", True, 4), (2, day[2], "x", True, 3), (2, None, "x", True, 3), (2, None, "y", True, 3),
            (3, day[0], "x", True, None), (None, day[0], "x", True, 1), (9, day[0], "x", True, 1)]
    encounters = spark.createDataFrame([(*r, K) for r in rows], ENCOUNTERS)
    got = {r.patient_sk: tuple(r)[4:] for r in reports.clinician_call_list(listed, encounters, dt.date(2025, 3, 1)).collect()}
    assert got == {"a": (7, 2, day[1], D(2025, 3, 1)), "b": (4, 1, day[3], None), "c": (None, 0, None, None), "d": (None, 0, None, None)}
    assert reports.clinician_call_list(listed, encounters.where("false"), dt.date(2025, 3, 1)).count() == 4


def _outcomes(spark):
    scores = [(K, "1", 5, "A"), (K, "2", 5, "A"), (K, "3", 9, "N"), (K, "4", 1, "A"), (K, "5", 20, "R"), (D(2025, 7, 1), "1", 5, "A")]
    scores = spark.createDataFrame(scores, "extracted_at timestamp_ntz, patient_id_natural string, indice_riesgo int, prioridad_semaforo string")
    known = spark.createDataFrame([("1",), ("1",), ("2",), ("3",), ("4",), (None,)], "patient_id string")
    encounters = [(1, K, " EMERGENCY", True, 1), (1, K, "emergency", True, 2), (2, K + dt.timedelta(30), "emergency", True, 1), (3, K, "scheduled", True, 1),
                  (3, K, "emergency", False, 1), (3, K, "emergency", None, 1), (4, K - dt.timedelta(0, 1), "emergency", True, 1), (5, K, "emergency", True, 1)]
    return reports.emergencies_after(scores, known, spark.createDataFrame([(*e, K) for e in encounters], ENCOUNTERS), [K])


def test_risk_score_validation(spark):
    got = {r.prioridad_semaforo: tuple(r)[2:] for r in reports.risk_score_validation(_outcomes(spark)).collect()}
    share = (0.5 + 0 + 1) / 3  # patient 1 against 2 (equal), 3 (higher) and 4 (lower)
    assert got == {"A": (3, 0, 1, 1 / 3, share), "N": (1, 0, 0, 0.0, share), "R": (0, 1, 0, None, share)}
    nobody = reports.risk_score_validation(_outcomes(spark).withColumn("emergency", F.lit(False))).collect()
    assert {r.concordancia for r in nobody} == {None}


def test_pseudonyms_are_hmacs(spark):
    ids = spark.createDataFrame([("101",), ("é",), ("",)], "id string")
    for secret in ("a secret", "long " * 30):
        got = {r.id: r.h for r in ids.select("id", reports.keyed_hash(F.col("id"), secret).alias("h")).collect()}
        assert got == {i: hmac.digest(secret.encode(), i.encode(), "sha256").hex() for i in ("101", "é", "")}


def test_rare_combinations_are_withheld(spark):
    people = [("M", 40 + i, 1) for i in range(3)] + [("M", 50, 1), ("F", 41, None), ("F", 42, None), ("F", 43, 1), (None, None, None), (None, None, None)]
    listed = spark.createDataFrame([(f"k{i}", str(i), s, a, 1, "A", "X") for i, (s, a, _) in enumerate(people)], LIST)
    status = spark.createDataFrame([(f"k{i}", m) for i, (*_, m) in enumerate(people)], "patient_sk string, estado_civil_codigo int")
    got = reports.research_release(listed, status, "s", smallest_group=2).collect()
    assert sorted(((r.sexo, r.franja_edad, r.estado_civil_codigo) for r in got), key=str) == sorted(
        3 * [("M", 40, 1)] + 2 * [("F", 40, None)] + 2 * [(None, None, None)], key=str)
    assert len({r.seudonimo for r in got}) == 7


def test_model_knows_only_the_past(spark):
    scores = spark.createDataFrame([(K, str(i), i % 7, 40, i % 5 != 0, i % 4 == 0) for i in range(80)],
                                   "extracted_at timestamp_ntz, patient_id_natural string, indice_riesgo int, edad_anios int, followed boolean, emergency boolean")
    past = [(i, K - dt.timedelta(9), "emergency", True, 1, K) for i in range(0, 80, 4)]
    later = [(i, K + dt.timedelta(1), "emergency", True, 1, K) for i in range(80)] + [(i, K - dt.timedelta(9), "emergency", True, 1, K + dt.timedelta(9)) for i in range(80)]
    known = emergency_model.known_at_extract(scores, spark.createDataFrame(past, ENCOUNTERS))
    assert sorted(known.collect()) == sorted(emergency_model.known_at_extract(scores, spark.createDataFrame(past + later, ENCOUNTERS)).collect())
    got = emergency_model.predict(emergency_model.learn(known), known).collect()
    assert min(r.probabilidad for r in got if r.emergency) > 0.5 > max(r.probabilidad for r in got if not r.emergency)
