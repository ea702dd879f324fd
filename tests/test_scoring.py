"""Risk scoring: hand-derived cases at the rule bounds, ties and labels (run date 2025-08-15)."""

import datetime as dt
from decimal import Decimal

import pytest

from clinrisk.operators.scoring import Band, Rule, bands_from_config, rules_from_config, score
from clinrisk.plans.rules import DEFAULT_PRIORITY, NONE_LABEL, OTHER_LABEL, PRIORITY_BANDS, clinical_rules

AS_OF = dt.date(2025, 8, 15)
SCHEMA = (
    "tension_sistolica_media decimal(3,0), tension_diastolica_media decimal(3,0), edad_anios decimal(3,0), "
    "imc decimal(5,2), num_medicamentos_activos bigint, hba1c_porcentaje decimal(4,2), "
    "colesterol_ldl_mg_dl decimal(5,1), colesterol_total_mg_dl decimal(5,1), hta_diagnosticada_codigo decimal(3,0), "
    "diabetes_diagnosticada_codigo decimal(3,0), cardiopatia_diagnosticada_codigo decimal(3,0), "
    "epoc_u_otro_pulmonar_cronico_codigo decimal(3,0), tabaquismo_actual_codigo decimal(3,0), "
    "es_paciente_oncologico boolean, fecha_ultima_visita timestamp_ntz, case string"
)
FIELDS = ["sys", "dia", "age", "bmi", "meds", "a1c", "ldl", "chol", "htn", "dm", "heart", "copd", "smoke", "onc", "visit"]
DEFAULT = {"age": 40, "visit": dt.datetime(2025, 8, 1), "meds": 0}

D = Decimal
CASES = [
    ("G1", dict(sys=139, dia=89, age=59, bmi=D("29.99"), meds=4, a1c=D("5.99"), ldl=D("129.9"), chol=D("199.9"),
                visit=dt.datetime(2025, 3, 1)), 0, "B", NONE_LABEL),
    ("G2", dict(bmi=D("40.01"), a1c=D("6.41"), ldl=D("159.1"), chol=D("240.1")), 0, "B", NONE_LABEL),
    ("G3", dict(htn=2, dm=3, heart=9, copd=2, smoke=0, onc=False), 0, "B", NONE_LABEL),
    ("G4", dict(age=None, visit=None), 0, "B", NONE_LABEL),
    ("G5", dict(visit=dt.datetime(2026, 12, 1)), 0, "B", NONE_LABEL),
    ("G6", dict(sys=140), 6, "N", "Hipertensión no controlada"),
    ("G7", dict(dia=90, copd=1), 12, "R", "Hipertensión no controlada"),
    ("G8", dict(htn=1), 5, "A", OTHER_LABEL),
    ("G9", dict(htn=1, smoke=1), 8, "N", OTHER_LABEL),
    ("G10", dict(heart=1, dm=1), 12, "R", "Cardiopatía diagnosticada"),
    ("G11", dict(dm=1, sys=150), 12, "R", "Diabetes diagnosticada"),
    ("G12", dict(copd=1, age=75), 10, "R", "EPOC / enfermedad pulmonar crónica"),
    ("G13", dict(copd=1, smoke=2), 9, "N", "EPOC / enfermedad pulmonar crónica"),
    ("G14", dict(smoke=3), 3, "A", "Fumador activo"),
    ("G15", dict(age=60), 2, "V", OTHER_LABEL),
    ("G16", dict(age=74, bmi=D("35")), 4, "A", "Obesidad severa (IMC 35–40)"),
    ("G17", dict(age=75, smoke=1), 7, "N", "Edad avanzada (≥ 75 años)"),
    ("G18", dict(visit=dt.datetime(2025, 2, 28)), 2, "V", OTHER_LABEL),
    ("G19", dict(visit=dt.datetime(2024, 8, 1)), 2, "V", OTHER_LABEL),
    ("G20", dict(visit=dt.datetime(2024, 7, 31), age=75), 8, "N", "Sin revisión en > 12 meses"),
    ("G21", dict(bmi=D("34.99")), 1, "V", OTHER_LABEL),
    ("G22", dict(bmi=D("40")), 2, "V", "Obesidad severa (IMC 35–40)"),
    ("G23", dict(meds=5, a1c=D("6.0"), ldl=D("130"), chol=D("200")), 4, "A", "Polimedicación"),
    ("G24", dict(a1c=D("6.4"), ldl=D("159")), 2, "V", "Prediabetes (HbA1c 6.0–6.4 %)"),
    ("G25", dict(ldl=D("159"), chol=D("240")), 2, "V", "LDL elevado (130–159 mg/dL)"),
    ("G26", dict(chol=D("240"), bmi=D("30")), 2, "V", "Colesterol total alto (200–240 mg/dL)"),
    ("G27", dict(sys=180, htn=1, dm=1, heart=1, copd=1, onc=True, age=80, visit=dt.datetime(2020, 1, 1), smoke=1,
                 bmi=D("38"), meds=9, a1c=D("6.2"), ldl=D("140"), chol=D("220")), 52, "R", "Paciente oncológico"),
]


def _row(name, diff):
    values = {**DEFAULT, **diff}
    out = []
    for f in FIELDS:
        v = values.get(f)
        if f in ("sys", "dia", "age", "htn", "dm", "heart", "copd", "smoke") and v is not None:
            v = D(v)
        out.append(v)
    return tuple(out) + (name,)


@pytest.fixture(scope="module")
def scored(spark):
    df = spark.createDataFrame([_row(c[0], c[1]) for c in CASES], SCHEMA)
    out = score(df, clinical_rules(AS_OF), PRIORITY_BANDS, DEFAULT_PRIORITY, NONE_LABEL, OTHER_LABEL,
                names=("indice_riesgo", "prioridad_semaforo", "condicion_principal_riesgo"))
    return {r["case"]: r for r in out.collect()}


@pytest.mark.parametrize("case,diff,index,priority,label", CASES, ids=[c[0] for c in CASES])
def test_case(scored, case, diff, index, priority, label):
    row = scored[case]
    assert (row["indice_riesgo"], row["prioridad_semaforo"], row["condicion_principal_riesgo"]) == (index, priority, label)
    points = [row[r] for r in row.asDict() if r.startswith("puntos_")]
    assert len(points) == 18 and sum(points) == row["indice_riesgo"]


def test_configurable_rules(spark):
    """Any table, any rules: the operators do not depend on the clinical schema."""
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(1, 5.0), (2, 50.0), (3, None)], "id int, x double")
    rules = [Rule("p_big", F.col("x") > 10, 3, 1, "big"), Rule("p_any", F.col("x").isNotNull(), 1)]
    out = score(df, rules, [Band(3, "hi"), Band(1, "lo")], "none", "nothing", "other",
                names=("s", "b", "m"))
    got = {r.id: (r.s, r.b, r.m) for r in out.collect()}
    assert got == {1: (1, "lo", "other"), 2: (4, "hi", "big"), 3: (0, "none", "nothing")}


def test_rules_as_data(spark, small_root):
    """A rule set of one's own, with bands in any order."""
    from clinrisk import jobs

    rules = [{"name": "adult", "condition": "edad_anios >= 18", "points": 2, "rank": 1, "label": "Adult"},
             {"name": "old", "condition": "edad_anios >= 75", "points": 3}]
    got = jobs.configurable_rule_scoring(spark, small_root, rules, [(2, "b"), (5, "a")], "c").groupBy("adult", "old", "score", "band", "main_factor").count()
    assert {tuple(r)[:5] for r in got.collect()} == {(0, 0, 0, "c", "None"), (2, 0, 2, "b", "Adult"), (2, 3, 5, "a", "Other")}
    assert jobs.configurable_rule_scoring(spark, small_root).columns == [
        "patient_sk", "systolic_140", "ldl_160", "heart_disease", "no_visit_in_a_year", "score", "band", "main_factor"]


def test_fractional_points_are_refused():
    with pytest.raises(ValueError, match="whole number"):
        rules_from_config([{"name": "half", "condition": "true", "points": 1.5}])
    with pytest.raises(ValueError, match="whole number"):
        bands_from_config([(2.5, "x")])
