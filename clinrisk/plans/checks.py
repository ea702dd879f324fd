"""The 50 declared data checks of the clinical model.

28 not-null, 14 unique, 7 relationship and 1 accepted-values checks over
staging, histories, dimensions, fact and marts. Uniqueness on the three
histories keyed by patient or drug code is checked over all versions, as
declared, so it fails as soon as any key has changed once; the useful check is
uniqueness over the open versions, which the integrity report covers.
"""

from __future__ import annotations

from clinrisk.operators.quality import Check
from clinrisk.plans.rules import PRIORITIES


def _nn(rel: str, *cols: str) -> list[Check]:
    return [Check(rel, c, "not_null") for c in cols]


def _un(rel: str, *cols: str) -> list[Check]:
    return [Check(rel, c, "unique") for c in cols]


def _rel(rel: str, col: str, parent: str) -> Check:
    return Check(rel, col, "relationships", (parent, col))


DECLARED_CHECKS: tuple[Check, ...] = tuple(
    _nn("stg_patients", "patient_id", "sexo") + _un("stg_patients", "patient_id")
    + _nn("stg_patient_vitals", "patient_id") + [_rel("stg_patient_vitals", "patient_id", "stg_patients")]
    + _nn("stg_patient_labs", "patient_id") + [_rel("stg_patient_labs", "patient_id", "stg_patients")]
    + _nn("stg_patient_conditions", "patient_id")
    + _nn("stg_drugs", "codigo_medicamento") + _un("stg_drugs", "codigo_medicamento")
    + _nn("stg_patient_medications", "patient_id")
    + _nn("stg_patient_last_visit", "patient_id") + _un("stg_patient_last_visit", "patient_id")
    + _nn("stg_patient_oncology_status", "patient_id") + _un("stg_patient_oncology_status", "patient_id")
    + _nn("patients_snapshot", "patient_id") + _un("patients_snapshot", "patient_id")
    + _nn("patient_conditions_snapshot", "patient_id") + _un("patient_conditions_snapshot", "patient_id")
    + _nn("drugs_snapshot", "codigo_medicamento") + _un("drugs_snapshot", "codigo_medicamento")
    + _nn("patient_last_visit_snapshot", "patient_id")
    + _nn("patient_oncology_snapshot", "patient_id")
    + _nn("dim_patient", "patient_sk", "patient_id_natural") + _un("dim_patient", "patient_sk", "patient_id_natural")
    + _nn("dim_date", "date_sk", "full_date") + _un("dim_date", "date_sk", "full_date")
    + _nn("fact_patient_clinical", "fact_patient_clinical_sk", "date_sk", "patient_sk", "prioridad_semaforo")
    + _un("fact_patient_clinical", "fact_patient_clinical_sk")
    + [_rel("fact_patient_clinical", "date_sk", "dim_date"), _rel("fact_patient_clinical", "patient_sk", "dim_patient"),
       Check("fact_patient_clinical", "prioridad_semaforo", "accepted_values", list(PRIORITIES))]
    + _nn("mart_patient_history_with_risk", "fact_patient_clinical_sk", "patient_sk", "date_sk", "fecha_referencia")
    + _un("mart_patient_history_with_risk", "fact_patient_clinical_sk")
    + [_rel("mart_patient_history_with_risk", "patient_sk", "dim_patient"),
       _rel("mart_patient_history_with_risk", "date_sk", "dim_date")]
    + _nn("mart_patient_risk_main_condition", "patient_sk", "fecha_referencia")
    + _un("mart_patient_risk_main_condition", "patient_sk")
    + [_rel("mart_patient_risk_main_condition", "patient_sk", "dim_patient")]
)


def checked_columns(relation: str) -> list[str]:
    """The columns of a relation that the declared checks read, as their own or as a parent's."""
    own = [c.column for c in DECLARED_CHECKS if c.relation == relation]
    asked = [c.arg[1] for c in DECLARED_CHECKS if c.kind == "relationships" and c.arg[0] == relation]
    return list(dict.fromkeys(own + asked))
