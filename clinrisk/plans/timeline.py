"""The clinical scoring replayed as of every extract, in one pass.

Rebuilding the model once per extract would read every earlier extract again
for each one. Instead, each history is replayed once with the runs that opened
and closed each version, and every version is expanded to the extracts at
which it was open. From there the usual joins, scoring and latest-row window
run with the extract time as one more key, so each extract's scores come out
of the same shuffles. Each extract's run date is the day after it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinrisk.functions.dates import CALENDAR_MONTHS_AHEAD, CALENDAR_START, instant, reference_date
from clinrisk.functions.keys import surrogate_key
from clinrisk.operators.aggregates import latest_per_key, medication_summary
from clinrisk.operators.scoring import score
from clinrisk.plans.gold import CONDITION_CODES, DEMOGRAPHIC_COLUMNS, LAB_COLUMNS
from clinrisk.plans.model import ClinicalModel
from clinrisk.plans.staging import stage
from clinrisk.plans.rules import DEFAULT_PRIORITY, NONE_LABEL, OTHER_LABEL, PRIORITY_BANDS, clinical_rules
from clinrisk.sources.catalog import EXTRACT_TIME

AT = "_at"


def open_at(history: DataFrame, times: Sequence[dt.datetime]) -> DataFrame:
    """Each version once per extract time at which it was open (needs the replay's run columns).

    The list of extract times is small (one per extract) and travels as a literal.
    """
    ks = F.array(*[instant(t) for t in times])
    at = F.filter(ks, lambda k: (k >= F.col("_opened_run"))
                  & (F.col("_closed_run").isNull() | (k < F.col("_closed_run"))))
    return history.select("*", F.explode(at).alias(AT)).drop("_opened_run", "_closed_run")


def _left(spine: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    return spine.join(other, keys, "left")


def run_date(at: Column) -> Column:
    """The day after an extract time."""
    return F.date_add(at.cast("date"), 1)


def scores_by_extract(model: ClinicalModel, times: Sequence[dt.datetime] | None = None) -> DataFrame:
    """Per extract and patient in the star schema, the latest risk, priority and main condition.

    ``times`` are the extracts to score, all by default.
    """
    every = sorted({t for ts in model.times.values() for t in ts})
    times = every if times is None else sorted(times)
    h = {name: open_at(model.history(name, with_run_columns=True), times)
         for name in ("patients_snapshot", "patient_conditions_snapshot", "patient_oncology_snapshot",
                      "patient_last_visit_snapshot")}
    keys = [AT, "patient_id"]
    dim = h["patients_snapshot"].select(AT, "patient_id", *DEMOGRAPHIC_COLUMNS)
    dim = _left(dim, h["patient_conditions_snapshot"].select(AT, "patient_id", *CONDITION_CODES), keys)
    dim = _left(dim, h["patient_oncology_snapshot"].select(AT, "patient_id", "es_paciente_oncologico"), keys)
    dim = _left(dim, h["patient_last_visit_snapshot"].select(AT, "patient_id", "fecha_ultima_visita"), keys)

    staged = model.staged if times == every else stage({
        t: df.where(F.col(EXTRACT_TIME).isin([instant(x) for x in times])) for t, df in model.raw.items()})
    vitals = staged.vitals.select(F.col(EXTRACT_TIME).alias(AT), "patient_id",
                                  F.col("tension_sistolica_1_mm_hg").alias("tension_sistolica_media"),
                                  F.col("tension_diastolica_1_mm_hg").alias("tension_diastolica_media"), "imc")
    labs = staged.labs.select(F.col(EXTRACT_TIME).alias(AT), "patient_id", *LAB_COLUMNS)
    meds = medication_summary(staged.medications.select(
        F.col(EXTRACT_TIME).alias(AT), "patient_id", "dias_uso_reportados"), key=keys)
    profile = _left(_left(_left(dim, vitals, keys), labs, keys), meds, keys)

    as_of = run_date(F.col(AT))
    profile = profile.select(
        "*", surrogate_key(F.col("patient_id")).alias("patient_sk"),
        F.coalesce(F.col("num_medicamentos_activos"), F.lit(0)).alias("_meds"),
    ).drop("num_medicamentos_activos").withColumnRenamed("_meds", "num_medicamentos_activos")
    profile = profile.withColumn("fecha_referencia", reference_date(F.col("fecha_ultima_visita"), as_of))
    in_calendar = (F.col("fecha_referencia") >= F.lit(CALENDAR_START)) & \
        (F.col("fecha_referencia") < F.add_months(as_of, CALENDAR_MONTHS_AHEAD))
    profile = profile.withColumn("date_sk", F.when(
        in_calendar, (F.datediff(F.col("fecha_referencia"), F.lit(CALENDAR_START)) + 1).cast("int")))
    scored = score(profile, clinical_rules(as_of), PRIORITY_BANDS, DEFAULT_PRIORITY, NONE_LABEL, OTHER_LABEL,
                   names=("indice_riesgo", "prioridad_semaforo", "condicion_principal_riesgo"), keep_points=False)
    # Patients whose reference date falls outside that extract's calendar are not in the star schema.
    starred = scored.where(F.col("date_sk").isNotNull()).select(
        AT, "patient_sk", F.col("patient_id").alias("patient_id_natural"), "fecha_referencia", "edad_anios", "sexo",
        "indice_riesgo", "prioridad_semaforo", "condicion_principal_riesgo",
        surrogate_key(F.col("patient_sk"), F.col("date_sk")).alias("_fact_sk"))
    latest = latest_per_key(starred.withColumn("_pk", F.struct(AT, "patient_sk")), "_pk", [
        F.col("fecha_referencia").desc(), F.col("indice_riesgo").desc(),
        F.col("condicion_principal_riesgo").asc(), F.col("_fact_sk").asc()])
    return latest.select(F.col(AT).alias(EXTRACT_TIME), "patient_sk", "patient_id_natural", "fecha_referencia",
                         "edad_anios", "sexo", "indice_riesgo", "prioridad_semaforo", "condicion_principal_riesgo")


def priority_changes(by_extract: DataFrame, times: Sequence[dt.datetime]) -> DataFrame:
    """Patients in both of two extracts whose priority changed, with before and after scores.

    A patient has one row per extract at most, so both are met in one grouping. With fewer than
    two extracts nothing has changed.
    """
    columns = ("patient_id_natural", "prioridad_semaforo", "indice_riesgo", "condicion_principal_riesgo")
    earlier, later = (times[0], times[-1])
    row = F.struct(*columns)
    both = by_extract.groupBy("patient_sk").agg(
        F.max(F.when(F.col(EXTRACT_TIME) == instant(earlier), row)).alias("before"),
        F.max(F.when(F.col(EXTRACT_TIME) == instant(later), row)).alias("after"))
    return both.where(F.col("before.prioridad_semaforo") != F.col("after.prioridad_semaforo")).select(
        "patient_sk", "after.patient_id_natural", F.col("before.prioridad_semaforo").alias("prioridad_anterior"),
        F.col("before.indice_riesgo").alias("indice_anterior"), F.col("after.prioridad_semaforo").alias("prioridad_actual"),
        F.col("after.indice_riesgo").alias("indice_actual"), F.col("after.condicion_principal_riesgo").alias("condicion_actual"),
        (F.col("after.indice_riesgo") > F.col("before.indice_riesgo")).alias("empeora"))
