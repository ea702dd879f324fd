"""The five clinical change histories: what each one keys, tracks and closes.

A history's runs are the distinct extract times of its raw table, oldest
first; each run sees only the rows of its own extract.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from clinrisk.operators.scd2 import HistorySpec, replay
from clinrisk.plans.staging import Staged
from clinrisk.sources.catalog import EXTRACT_TIME

SNAPSHOT_SPECS: dict[str, HistorySpec] = {
    # Demographics: versioned on education, marital status and interview language.
    # Sex, age and pregnancy are untracked and keep their first-seen values.
    "patients_snapshot": HistorySpec(
        key="patient_id", strategy="check",
        check_cols=("nivel_educativo_codigo", "estado_civil_codigo", "idioma_entrevista_codigo")),
    # Conditions: versioned on five diagnosis and smoking codes.
    "patient_conditions_snapshot": HistorySpec(
        key="patient_id", strategy="check",
        check_cols=("hta_diagnosticada_codigo", "diabetes_diagnosticada_codigo", "tabaquismo_actual_codigo",
                    "cardiopatia_diagnosticada_codigo", "epoc_u_otro_pulmonar_cronico_codigo")),
    "patient_oncology_snapshot": HistorySpec(
        key="patient_id", strategy="check", check_cols=("es_paciente_oncologico",)),
    # Drug catalogue: versioned when a code's chosen name changes (exact text).
    "drugs_snapshot": HistorySpec(
        key="codigo_medicamento", strategy="check", check_cols=("nombre_medicamento",)),
    # Last visit: versioned by the visit time itself; patients missing from an
    # extract are closed at that extract's time.
    "patient_last_visit_snapshot": HistorySpec(
        key="patient_id", strategy="timestamp", updated_at="fecha_ultima_visita", close_deleted=True),
}

# Raw table whose extracts drive each history's runs.
SNAPSHOT_RAW_TABLE = {
    "patients_snapshot": "raw_demographic",
    "patient_conditions_snapshot": "raw_questionnaire",
    "patient_oncology_snapshot": "raw_extra_information",
    "drugs_snapshot": "raw_medications",
    "patient_last_visit_snapshot": "raw_extra_information",
}

SNAPSHOTS = tuple(SNAPSHOT_SPECS)


def snapshot_source(staged: Staged, name: str) -> DataFrame:
    """Source rows of a history over all extracts, tagged with ``extracted_at``."""
    return getattr(staged, {
        "patients_snapshot": "patients",
        "patient_conditions_snapshot": "conditions",
        "patient_oncology_snapshot": "oncology",
        "drugs_snapshot": "drugs",
        "patient_last_visit_snapshot": "last_visit",
    }[name])


def replay_snapshot(staged: Staged, name: str, runs: list[dt.datetime], with_run_columns: bool = False) -> DataFrame:
    """Final history of ``name`` after every run in ``runs``."""
    return replay(snapshot_source(staged, name), SNAPSHOT_SPECS[name], EXTRACT_TIME, runs, with_run_columns)
