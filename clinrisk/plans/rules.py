"""The clinical risk rules, priority bands and main-condition labels.

The scores reproduce the source model as it is, including choices that look
odd clinically: the worst BMI, LDL, HbA1c and cholesterol values score 0; any
positive smoking code counts as active smoking; asthma never scores; the first
blood-pressure reading is used even when it is missing. This is not a
validated clinical score; callers who want another one pass their own rules to
:func:`clinrisk.operators.scoring.score`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinrisk.functions.dates import month_diff
from clinrisk.operators.scoring import Band, Rule

NONE_LABEL = "Sin factores de riesgo relevantes"
OTHER_LABEL = "Otro factor de riesgo"

# Traffic-light bands of the risk index: red, orange, yellow, green; blue below.
PRIORITY_BANDS = (Band(10, "R"), Band(6, "N"), Band(3, "A"), Band(1, "V"))
DEFAULT_PRIORITY = "B"
PRIORITIES = ("R", "N", "A", "V", "B")


def months_since_visit(as_of: dt.date | Column) -> Column:
    """Calendar-month boundaries from the last visit to ``as_of``; NULL without a visit."""
    run_date = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return month_diff(F.col("fecha_ultima_visita").cast("date"), run_date)


def clinical_rules(as_of: dt.date | Column) -> list[Rule]:
    """The 18 rules in output order, with points, main-condition rank and label.

    ``as_of`` is the run date, or a date column when rows are scored as of
    different dates.
    """
    c = F.col
    m = months_since_visit(as_of)
    return [
        Rule("puntos_hta_no_controlada", (c("tension_sistolica_media") >= 140) | (c("tension_diastolica_media") >= 90),
             6, 4, "Hipertensión no controlada"),
        Rule("puntos_hta_diagnosticada", c("hta_diagnosticada_codigo") == 1, 5),
        Rule("puntos_diabetes_diagnosticada", c("diabetes_diagnosticada_codigo") == 1, 6, 3, "Diabetes diagnosticada"),
        Rule("puntos_cardiopatia_diagnosticada", c("cardiopatia_diagnosticada_codigo") == 1,
             6, 2, "Cardiopatía diagnosticada"),
        Rule("puntos_asma_diagnosticada", F.lit(False), 0),
        Rule("puntos_epoc_diagnosticada", c("epoc_u_otro_pulmonar_cronico_codigo") == 1,
             6, 5, "EPOC / enfermedad pulmonar crónica"),
        Rule("puntos_oncologico", c("es_paciente_oncologico"), 6, 1, "Paciente oncológico"),
        Rule("puntos_edad_75_o_mas", c("edad_anios") >= 75, 4, 9, "Edad avanzada (≥ 75 años)"),
        Rule("puntos_visita_mas_12m", m > 12, 4, 6, "Sin revisión en > 12 meses"),
        Rule("puntos_fumador_activo", F.coalesce(c("tabaquismo_actual_codigo"), F.lit(0)) > 0, 3, 7, "Fumador activo"),
        Rule("puntos_edad_60_74", c("edad_anios").between(60, 74), 2),
        Rule("puntos_visita_6_12m", m.between(6, 12), 2),
        Rule("puntos_imc_35_40", c("imc").between(35, 40), 2, 8, "Obesidad severa (IMC 35–40)"),
        Rule("puntos_imc_30_35", (c("imc") >= 30) & (c("imc") < 35), 1),
        Rule("puntos_polimedicacion", c("num_medicamentos_activos") >= 5, 1, 10, "Polimedicación"),
        Rule("puntos_ldl_130_159", c("colesterol_ldl_mg_dl").between(130, 159), 1, 12, "LDL elevado (130–159 mg/dL)"),
        Rule("puntos_hba1c_6_6_4", c("hba1c_porcentaje").between(F.lit(6.0).cast("decimal(4,2)"),
                                                                F.lit(6.4).cast("decimal(4,2)")),
             1, 11, "Prediabetes (HbA1c 6.0–6.4 %)"),
        Rule("puntos_col_total_200_240", c("colesterol_total_mg_dl").between(200, 240),
             1, 13, "Colesterol total alto (200–240 mg/dL)"),
    ]


def point_columns() -> list[str]:
    """Names of the 18 points columns, in output order."""
    return [r.name for r in clinical_rules(dt.date(2000, 1, 1))]
