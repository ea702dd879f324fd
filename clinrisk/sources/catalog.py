"""Declared raw extract tables and how each raw column is typed and renamed.

Each raw table is a landing area of full extracts: every extract restates the
whole source at its ``extracted_at`` time. The column maps below are the
interface between the survey extracts and the rest of the model: raw survey name,
model name and model type. They are stated in the order the typed tables use.
"""

from __future__ import annotations

from dataclasses import dataclass

KEY = "seqn"
EXTRACT_TIME = "extracted_at"
PATIENT_ID = "patient_id"


@dataclass(frozen=True)
class ColumnMap:
    """One raw column: its raw name, its model name and its model type."""

    raw: str
    name: str
    type: str


def _m(raw: str, name: str, type_: str) -> ColumnMap:
    return ColumnMap(raw, name, type_)


# raw name, model name, model type, per raw table, in model order.
RAW_COLUMNS: dict[str, tuple[ColumnMap, ...]] = {
    "raw_demographic": (
        _m("riagendr", "sexo_biologico_codigo", "decimal(3,0)"),
        _m("ridageyr", "edad_anios", "decimal(3,0)"),
        _m("dmdeduc2", "nivel_educativo_codigo", "decimal(3,0)"),
        _m("dmdmartl", "estado_civil_codigo", "decimal(3,0)"),
        _m("ridexprg", "embarazo_estado_codigo", "decimal(3,0)"),
        _m("sialang", "idioma_entrevista_codigo", "decimal(3,0)"),
    ),
    "raw_examination": (
        _m("bpxsy1", "tension_sistolica_1_mm_hg", "decimal(3,0)"),
        _m("bpxsy2", "tension_sistolica_2_mm_hg", "decimal(3,0)"),
        _m("bpxsy3", "tension_sistolica_3_mm_hg", "decimal(3,0)"),
        _m("bpxsy4", "tension_sistolica_4_mm_hg", "decimal(3,0)"),
        _m("bpxdi1", "tension_diastolica_1_mm_hg", "decimal(3,0)"),
        _m("bpxdi2", "tension_diastolica_2_mm_hg", "decimal(3,0)"),
        _m("bpxdi3", "tension_diastolica_3_mm_hg", "decimal(3,0)"),
        _m("bmxwt", "peso_kg", "decimal(6,2)"),
        _m("bmxht", "talla_cm", "decimal(5,2)"),
        _m("bmxbmi", "imc", "decimal(5,2)"),
        _m("bmxwaist", "cintura_cm", "decimal(5,2)"),
    ),
    "raw_labs": (
        _m("lbxglt", "glucosa_plasmatica_mg_dl", "decimal(6,1)"),
        _m("lbxgh", "hba1c_porcentaje", "decimal(4,2)"),
        _m("lbxscr", "creatinina_mg_dl", "decimal(5,2)"),
        _m("lbxsbu", "urea_mg_dl", "decimal(5,1)"),
        _m("lbxtc", "colesterol_total_mg_dl", "decimal(5,1)"),
        _m("lbdhdd", "colesterol_hdl_mg_dl", "decimal(5,1)"),
        _m("lbdldl", "colesterol_ldl_mg_dl", "decimal(5,1)"),
        _m("lbxsnasi", "sodio_mmol_l", "decimal(5,1)"),
        _m("lbxsksi", "potasio_mmol_l", "decimal(5,1)"),
        _m("lbxhgb", "hemoglobina_g_dl", "decimal(4,1)"),
        _m("lbxhct", "hematocrito_porcentaje", "decimal(5,1)"),
    ),
    "raw_questionnaire": (
        _m("bpq020", "hta_diagnosticada_codigo", "decimal(3,0)"),
        _m("bpq050a", "hta_tratamiento_farmaco_codigo", "decimal(3,0)"),
        _m("diq010", "diabetes_diagnosticada_codigo", "decimal(3,0)"),
        _m("diq050", "diabetes_tratamiento_farmaco_codigo", "decimal(3,0)"),
        _m("smq020", "tabaquismo_vida_codigo", "decimal(3,0)"),
        _m("smq040", "tabaquismo_actual_codigo", "decimal(3,0)"),
        _m("alq160", "consumo_alcohol_frecuencia_codigo", "decimal(3,0)"),
        _m("mcq010", "cardiopatia_diagnosticada_codigo", "decimal(3,0)"),
        _m("mcq050", "asma_diagnosticada_codigo", "decimal(3,0)"),
        _m("mcq160a", "epoc_u_otro_pulmonar_cronico_codigo", "decimal(3,0)"),
    ),
    "raw_medications": (
        _m("rxduse", "indicador_uso_medicamento_codigo", "decimal(3,0)"),
        _m("rxddrug", "nombre_medicamento", "string"),
        _m("rxddrgid", "codigo_medicamento", "string"),
        _m("rxddays", "dias_uso_reportados", "decimal(6,0)"),
    ),
    "raw_extra_information": (
        _m("ultima_visita", "ultima_visita_ts", "timestamp_ntz"),
        _m("estado_oncologico", "es_paciente_oncologico", "boolean"),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_COLUMNS)


def declared_columns(table: str) -> list[str]:
    """Raw column names a table must carry, in declared order."""
    return [KEY, *(m.raw for m in RAW_COLUMNS[table]), EXTRACT_TIME]


def resolve_table(name: str) -> str:
    """Canonical raw table name; case does not matter. Unknown names raise."""
    canonical = name.strip().lower()
    if canonical not in RAW_COLUMNS:
        raise ValueError(f"unknown raw table {name!r}; expected one of {', '.join(RAW_TABLES)}")
    return canonical
