"""Star schema and marts: calendar, patient dimension, clinical fact, history and priority list.

Each builder is a lazy function of DataFrames, so it works both on freshly
replayed histories and on stored tables. ``as_of`` is the run date; it is
passed in and never read from the clock.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinrisk.functions.dates import CALENDAR_START, calendar_columns, calendar_days, date_key, reference_date
from clinrisk.functions.keys import surrogate_key
from clinrisk.operators.aggregates import latest_per_key, medication_summary
from clinrisk.operators.joins import enrich, lookup, star_join
from clinrisk.operators.scd2 import SCD_ID, VALID_FROM, VALID_TO, current
from clinrisk.operators.scoring import score
from clinrisk.plans.rules import (
    DEFAULT_PRIORITY,
    NONE_LABEL,
    OTHER_LABEL,
    PRIORITY_BANDS,
    clinical_rules,
)

CONDITION_CODES = (
    "hta_diagnosticada_codigo", "diabetes_diagnosticada_codigo", "tabaquismo_actual_codigo",
    "cardiopatia_diagnosticada_codigo", "epoc_u_otro_pulmonar_cronico_codigo",
)
DEMOGRAPHIC_COLUMNS = (
    "sexo", "edad_anios", "nivel_educativo_codigo", "estado_civil_codigo",
    "embarazo_estado_codigo", "idioma_entrevista_codigo",
)
LAB_COLUMNS = (
    "glucosa_plasmatica_mg_dl", "hba1c_porcentaje", "creatinina_mg_dl", "urea_mg_dl",
    "colesterol_total_mg_dl", "colesterol_hdl_mg_dl", "colesterol_ldl_mg_dl", "sodio_mmol_l",
    "potasio_mmol_l", "hemoglobina_g_dl", "hematocrito_porcentaje",
)
USAGE_PLACEHOLDERS = ("num_urgencias_12m", "num_no_show_12m", "num_medicos_distintos_12m")


# ---------------------------------------------------------------- calendar

def dim_date(spark: SparkSession, as_of: dt.date, start: dt.date = CALENDAR_START) -> DataFrame:
    """Daily calendar from ``start`` until ``as_of`` plus five years, end excluded; 9 columns.

    ``date_sk`` numbers the days from 1. It is computed from the date, which
    equals a row number over this gapless spine without a single-partition window.
    """
    n = calendar_days(as_of, start)
    days = spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))
    return days.select(date_key(F.col("full_date"), start).alias("date_sk"), "full_date",
                       *calendar_columns(F.col("full_date")))


# ---------------------------------------------------------------- patient dimension

def patient_360(patients: DataFrame, conditions: DataFrame, oncology: DataFrame, last_visit: DataFrame) -> DataFrame:
    """Open demographic versions with the open condition, oncology and last-visit versions attached.

    Patients with no open demographic version are dropped; a history without an
    open version for a patient leaves its columns NULL.
    """
    demo = current(patients).select(F.col("patient_id").alias("patient_id_natural"), *DEMOGRAPHIC_COLUMNS)
    cond = current(conditions).select("patient_id", *CONDITION_CODES)
    onc = current(oncology).select("patient_id", "es_paciente_oncologico")
    visit = current(last_visit).select("patient_id", "fecha_ultima_visita")
    return enrich(demo, [(cond, "patient_id"), (onc, "patient_id"), (visit, "patient_id")], "patient_id_natural")


def dim_patient(patients: DataFrame, conditions: DataFrame, oncology: DataFrame, last_visit: DataFrame) -> DataFrame:
    """Current patient record with ``patient_sk``, an MD5 of the natural id, in front; 15 columns."""
    joined = patient_360(patients, conditions, oncology, last_visit)
    return joined.select(surrogate_key(F.col("patient_id_natural")).alias("patient_sk"), *joined.columns)


def patient_dimension_history(patients: DataFrame, conditions: DataFrame, oncology: DataFrame) -> DataFrame:
    """The patient dimension through time: a row per patient and longest period without a change.

    The versions of one history never overlap, so their bounds, walked in order, tell which version
    of each history is in force after each bound. A patient costs one sort over their own bounds,
    and no history is joined with another. Periods without a demographic version give no row.
    """
    key = "patient_id"
    sources = {"demo": (patients, DEMOGRAPHIC_COLUMNS), "cond": (conditions, CONDITION_CODES), "onc": (oncology, ("es_paciente_oncologico",))}
    bounds = []
    for name, (history, columns) in sources.items():
        row = F.struct(F.col(SCD_ID).alias("version"), *[F.col(c) for c in columns])
        own = history.where(F.col(key).isNotNull() & (F.col(VALID_TO).isNull() | (F.col(VALID_TO) > F.col(VALID_FROM))))
        # a version takes over where it begins; where it ends without a successor, nothing is in force
        begin = own.select(key, F.col(VALID_FROM).alias("at"), F.struct(F.lit(1).alias("began"), row.alias("row")).alias(name))
        end = own.where(F.col(VALID_TO).isNotNull()).select(
            key, F.col(VALID_TO).alias("at"), F.struct(F.lit(0).alias("began"), F.lit(None).cast(history.select(row.alias("row")).schema["row"].dataType).alias("row")).alias(name))
        bounds.append(begin.unionByName(end))
    changes = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), bounds)
    moments = changes.groupBy(key, "at").agg(*[F.max(name).alias(name) for name in sources])
    walked = Window.partitionBy(key).orderBy("at")
    held = moments.select(key, "at", *[F.last(name, ignorenulls=True).over(walked)["row"].alias(name) for name in sources])
    same = reduce(lambda a, b: a & b, [F.col(f"{n}.version").eqNullSafe(F.lag(f"{n}.version").over(walked)) for n in sources])
    kept = held.withColumn("same", same & (F.row_number().over(walked) > 1)).where("not same")
    periods = kept.withColumn("until", F.lead("at").over(walked)).where("demo is not null")
    return periods.select(
        surrogate_key(F.col(key)).alias("patient_sk"), F.col(key).alias("patient_id_natural"),
        F.col("at").alias("valido_desde"), F.col("until").alias("valido_hasta"),
        *[F.col(f"{name}.{c}").alias(c) for name, (_, columns) in sources.items() for c in columns])


# ---------------------------------------------------------------- clinical fact

def clinical_profile(dim_patient_df: DataFrame, vitals: DataFrame, labs: DataFrame, medications: DataFrame,
                     as_of: dt.date) -> DataFrame:
    """One row per patient and matching vitals row and labs row (repeats multiply rows).

    ``vitals``, ``labs`` and ``medications`` are staged rows of the extract to
    score. Blood pressure is the first reading of each kind; the medication
    count is 0 and the mean NULL for patients without coded medication rows. ``patient_sk`` is made
    after the joins, which would shuffle it as their widest column.
    """
    p = dim_patient_df.select(
        "patient_id_natural", "edad_anios", "hta_diagnosticada_codigo",
        "diabetes_diagnosticada_codigo", "cardiopatia_diagnosticada_codigo",
        "epoc_u_otro_pulmonar_cronico_codigo", "es_paciente_oncologico", "tabaquismo_actual_codigo",
        "fecha_ultima_visita")
    v = vitals.select("patient_id", F.col("tension_sistolica_1_mm_hg").alias("tension_sistolica_media"),
                      F.col("tension_diastolica_1_mm_hg").alias("tension_diastolica_media"), "imc")
    lab = labs.select("patient_id", *LAB_COLUMNS)
    meds = medication_summary(medications.select("patient_id", "dias_uso_reportados"))
    joined = enrich(p, [(v, "patient_id"), (lab, "patient_id"), (meds, "patient_id")], "patient_id_natural")
    return joined.select(
        surrogate_key(F.col("patient_id_natural")).alias("patient_sk"),
        *[c for c in joined.columns if c not in ("num_medicamentos_activos", "dias_medios_uso_reportados")],
        F.coalesce(F.col("num_medicamentos_activos"), F.lit(0)).cast("bigint").alias("num_medicamentos_activos"),
        F.col("dias_medios_uso_reportados"),
        reference_date(F.col("fecha_ultima_visita"), as_of).alias("fecha_referencia"),
    )


def with_date_key(profile: DataFrame, calendar: DataFrame) -> DataFrame:
    """Attach ``date_sk`` of each row's ``fecha_referencia``; NULL outside the calendar.

    The calendar has a fixed, known size (days from 2010 to five years after the
    run date), so it is broadcast and the profile is not shuffled.
    """
    return lookup(profile, F.broadcast(calendar), ("fecha_referencia", "full_date"), ["date_sk"])


FACT_MEASURES = ("tension_sistolica_media", "tension_diastolica_media", "imc", *LAB_COLUMNS,
                 "num_medicamentos_activos", "dias_medios_uso_reportados")


def fact_patient_clinical(profile: DataFrame, calendar: DataFrame, as_of: dt.date) -> DataFrame:
    """Clinical fact: measures, medication summary, 18 points, index, priority and main condition; 43 columns."""
    rules = clinical_rules(as_of)
    keyed = with_date_key(profile, calendar)
    scored = score(keyed, rules, PRIORITY_BANDS, DEFAULT_PRIORITY, NONE_LABEL, OTHER_LABEL,
                   names=("indice_riesgo", "prioridad_semaforo", "condicion_principal_riesgo"))
    return scored.select(
        surrogate_key(F.col("patient_sk"), F.col("date_sk")).alias("fact_patient_clinical_sk"),
        "date_sk", "patient_sk", *FACT_MEASURES,
        *[F.lit(None).cast("decimal(38,0)").alias(c) for c in USAGE_PLACEHOLDERS],
        *[r.name for r in rules],
        "indice_riesgo", "prioridad_semaforo", "condicion_principal_riesgo",
    )


# ---------------------------------------------------------------- marts

def star(fact: DataFrame, dim_patient_df: DataFrame, calendar: DataFrame, patient_cols: list[str]) -> DataFrame:
    """Fact rows found in both dimensions, with the asked patient columns and ``fecha_referencia``.

    The calendar has one row per day, so it is broadcast.
    """
    cal = calendar.select("date_sk", F.col("full_date").alias("fecha_referencia"))
    return star_join(fact, [
        (dim_patient_df, "patient_sk", patient_cols),
        (F.broadcast(cal), "date_sk", ["fecha_referencia"]),
    ])


def join_star(fact: DataFrame, dim_patient_df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fact keys with patient id, sex and age from the patient dimension and the calendar date."""
    joined = star(fact.select("fact_patient_clinical_sk", "patient_sk", "date_sk"), dim_patient_df, calendar,
                  ["patient_id_natural", "sexo", "edad_anios"])
    return joined.select("fact_patient_clinical_sk", "patient_sk", "date_sk", "patient_id_natural", "sexo",
                         "edad_anios", "fecha_referencia")


#: Columns of the wide clinical record: from the patient dimension, and from the fact.
RECORD_PATIENT = ["patient_id_natural", "edad_anios", "sexo", "hta_diagnosticada_codigo", "diabetes_diagnosticada_codigo",
                  "cardiopatia_diagnosticada_codigo", "epoc_u_otro_pulmonar_cronico_codigo", "es_paciente_oncologico",
                  "tabaquismo_actual_codigo", "fecha_ultima_visita"]
RECORD_FACT = ["tension_sistolica_media", "tension_diastolica_media", "imc", *LAB_COLUMNS[:7], "num_medicamentos_activos",
               *USAGE_PLACEHOLDERS, "indice_riesgo", "prioridad_semaforo"]
#: Columns of the priority list that the fact and the patient dimension give.
PRIORITY_PATIENT = ["patient_id_natural", "edad_anios", "sexo"]
PRIORITY_FACT = ["indice_riesgo", "prioridad_semaforo", "condicion_principal_riesgo"]


def mart_patient_history_with_risk(fact: DataFrame, dim_patient_df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Wide clinical record per fact row found in both dimensions; no points or main condition; 30 columns."""
    f = fact.select("fact_patient_clinical_sk", "date_sk", "patient_sk", *RECORD_FACT)
    return star(f, dim_patient_df, calendar, RECORD_PATIENT).select(
        "fact_patient_clinical_sk", "date_sk", "fecha_referencia", "patient_sk", *RECORD_PATIENT, *RECORD_FACT)


def latest_scores(fact: DataFrame, dim_patient_df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per patient in the star schema, the fact row with the latest reference date.

    Ties go to the higher risk index, then to the smaller main-condition label,
    then to the smaller fact key, so the choice is repeatable.
    """
    f = fact.select("fact_patient_clinical_sk", "patient_sk", "date_sk", "indice_riesgo", "prioridad_semaforo",
                    "condicion_principal_riesgo")
    joined = star(f, dim_patient_df, calendar, ["patient_id_natural", "sexo", "edad_anios"])
    return latest_per_key(joined, "patient_sk", [
        F.col("fecha_referencia").desc(), F.col("indice_riesgo").desc(),
        F.col("condicion_principal_riesgo").asc(), F.col("fact_patient_clinical_sk").asc(),
    ])


def mart_patient_risk_main_condition(fact: DataFrame, dim_patient_df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Patient priority list: latest risk index, priority and main condition per patient; 8 columns."""
    latest = latest_scores(fact, dim_patient_df, calendar)
    return latest.select("patient_sk", "patient_id_natural", "fecha_referencia", "edad_anios", "sexo", *PRIORITY_FACT)
