"""Reports over the clinical model: distributions, audits and profiles.

Every report is an aggregate or a join over model relations; none gathers
rows on the driver. Reports that need "zero" rows for things that never
occur (rules that never fire, runs that change nothing) join their counts to a
small table of the possible values, whose size is fixed by the rule set or by
the number of extracts.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampNTZType

from clinrisk.functions.dates import instant, month_diff, reference_date
from clinrisk.functions.keys import surrogate_key
from clinrisk.operators.scd2 import VALID_FROM, VALID_TO, collapse
from clinrisk.plans.gold import LAB_COLUMNS
from clinrisk.operators.scoring import Rule, band, total, with_points
from clinrisk.plans.rules import DEFAULT_PRIORITY, PRIORITY_BANDS, clinical_rules
from clinrisk.plans.snapshots import SNAPSHOT_RAW_TABLE, SNAPSHOT_SPECS, SNAPSHOTS
from clinrisk.sources.catalog import EXTRACT_TIME


# ---------------------------------------------------------------- priority list summaries

def priority_distribution(priority_list: DataFrame) -> DataFrame:
    """Patients and mean risk index per priority and sex (NULL sex is its own group)."""
    return priority_list.groupBy("prioridad_semaforo", "sexo").agg(
        F.count(F.lit(1)).alias("patients"),
        F.avg(F.col("indice_riesgo").cast("double")).alias("mean_indice"),
    )


def main_condition_distribution(priority_list: DataFrame) -> DataFrame:
    """Patients per main risk condition with their priority mix."""
    p = F.col("prioridad_semaforo")
    return priority_list.groupBy("condicion_principal_riesgo").agg(
        F.count(F.lit(1)).alias("patients"),
        *[F.count(F.when(p == code, F.lit(1))).alias(name)
          for code, name in (("R", "red"), ("N", "orange"), ("A", "yellow"), ("V", "green"), ("B", "blue"))],
    )


def overdue_visit_worklist(priority_list: DataFrame, dim_patient: DataFrame, as_of: dt.date) -> DataFrame:
    """Red and orange patients with no visit, or none in more than twelve calendar months."""
    visits = dim_patient.select(F.col("patient_sk").alias("_psk"), "fecha_ultima_visita")
    urgent = priority_list.where(F.col("prioridad_semaforo").isin("R", "N"))
    joined = urgent.join(visits, urgent["patient_sk"] == visits["_psk"], "left")
    months = month_diff(F.col("fecha_ultima_visita").cast("date"), F.lit(as_of))
    return joined.select(
        "patient_sk", "patient_id_natural", "prioridad_semaforo", "indice_riesgo", "condicion_principal_riesgo",
        "fecha_ultima_visita", months.alias("meses_desde_visita"),
    ).where(F.col("fecha_ultima_visita").isNull() | (F.col("meses_desde_visita") > 12))


# ---------------------------------------------------------------- rules

def risk_factor_prevalence(spark: SparkSession, fact: DataFrame, as_of: dt.date) -> DataFrame:
    """Per rule: its points, fact rows where it fires and distinct patients among them."""
    rules = clinical_rules(as_of)
    fired = fact.select("patient_sk", F.explode(F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.col(r.name).alias("pts")) for r in rules])).alias("_r")) \
        .where(F.col("_r.pts") > 0).select(F.col("_r.rule").alias("rule"), "patient_sk")
    counts = fired.groupBy("rule").agg(F.count(F.lit(1)).alias("fact_rows"),
                                       F.countDistinct("patient_sk").alias("patients"))
    # One row per rule: the rule set's own size.
    rule_rows = spark.createDataFrame([(r.name, r.points) for r in rules],
                                      StructType([StructField("rule", StringType(), False),
                                                  StructField("points", IntegerType(), False)]))
    return F.broadcast(rule_rows).join(counts, "rule", "left").select(
        "rule", "points",
        F.coalesce(F.col("fact_rows"), F.lit(0)).cast("long").alias("fact_rows"),
        F.coalesce(F.col("patients"), F.lit(0)).cast("long").alias("patients"),
    )


def approx_lab_quantiles_by_priority(fact: DataFrame, labs: Sequence[str] = (
        "hba1c_porcentaje", "colesterol_ldl_mg_dl", "colesterol_total_mg_dl", "glucosa_plasmatica_mg_dl"),
        accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of lab values per priority.

    ``percentile_approx`` keeps a mergeable sketch per group, combined map-side;
    with ``accuracy`` 10,000 the rank error is at most 1/10,000 of the values.
    """
    long = fact.select("prioridad_semaforo", F.explode(F.array(*[
        F.struct(F.lit(c).alias("lab"), F.col(c).cast("double").alias("v")) for c in labs])).alias("_l")) \
        .select("prioridad_semaforo", F.col("_l.lab").alias("lab"), F.col("_l.v").alias("v"))
    agg = long.groupBy("prioridad_semaforo", "lab").agg(
        F.count("v").alias("n_values"),
        F.percentile_approx("v", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select("prioridad_semaforo", "lab", "n_values",
                      F.col("_q")[0].cast("double").alias("p50"), F.col("_q")[1].cast("double").alias("p90"))


# ---------------------------------------------------------------- drugs

def drug_usage_summary(medications: DataFrame, drugs: DataFrame) -> DataFrame:
    """Per drug code of one extract: catalogue name, rows, distinct patients and mean days."""
    usage = medications.groupBy("codigo_medicamento").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("patient_id").alias("patients"),
        F.avg(F.col("dias_uso_reportados").cast("double")).alias("dias_medios"),
    )
    names = drugs.select(F.col("codigo_medicamento").alias("_code"), "nombre_medicamento")
    joined = usage.join(names, usage["codigo_medicamento"] == names["_code"], "left")
    return joined.select("codigo_medicamento", "nombre_medicamento", "n_rows", "patients", "dias_medios")


def drug_rename_log(drugs_history: DataFrame) -> DataFrame:
    """Every closed catalogue version with the name that replaced it and when.

    Versions of one code are at most one per run, so the window per code is small.
    """
    w = Window.partitionBy("codigo_medicamento").orderBy(VALID_FROM)
    ordered = drugs_history.select(
        "codigo_medicamento", F.col("nombre_medicamento").alias("nombre_anterior"), VALID_FROM, VALID_TO,
        F.lead("nombre_medicamento").over(w).alias("_next_name"), F.lead(VALID_FROM).over(w).alias("_next_from"),
    )
    closed = ordered.where(F.col(VALID_TO).isNotNull())
    return closed.select(
        "codigo_medicamento", "nombre_anterior",
        F.when(F.col("_next_from") == F.col(VALID_TO), F.col("_next_name")).alias("nombre_nuevo"),
        F.col(VALID_TO).alias("changed_at"),
    )


def approx_patients_per_drug(base_medications: DataFrame, precision: int = 14) -> DataFrame:
    """Estimated distinct patients per drug code over all extracts.

    Each code gets one HyperLogLog sketch of ``2 ** precision`` registers at most, an error of
    under 1%. Sketches merge before the shuffle, so a code holding a tenth of all rows costs no
    more than any other, and small groups are kept as plain lists of hashes, which are exact.
    """
    coded = base_medications.where(F.col("codigo_medicamento").isNotNull()).select("codigo_medicamento", "patient_id")
    return coded.groupBy("codigo_medicamento").agg(F.coalesce(
        F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", precision)), F.lit(0)).cast("double").alias("patients_est"))


# ---------------------------------------------------------------- measurements

def duplicate_measurement_report(vitals: DataFrame, labs: DataFrame) -> DataFrame:
    """Patients with several vitals or lab rows in one extract: rows and distinct rows."""
    def one(df: DataFrame, source: str) -> DataFrame:
        cols = [c for c in df.columns if c != EXTRACT_TIME]
        return df.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct(F.struct(*[F.col(c) for c in cols])).alias("n_distinct"),
        ).where(F.col("n_rows") > 1).select(F.lit(source).alias("source"), "patient_id", "n_rows", "n_distinct")
    return one(vitals, "vitals").unionByName(one(labs, "labs"))


def lab_value_profile(labs: DataFrame) -> DataFrame:
    """Filled and missing counts, minimum, maximum and mean of each lab value, in one pass."""
    aggs = []
    for c in LAB_COLUMNS:
        v = F.col(c).cast("double")
        aggs += [F.count(c).alias(f"{c}__f"), F.count(F.lit(1)).alias(f"{c}__n"),
                 F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"), F.avg(v).alias(f"{c}__avg")]
    wide = labs.agg(*aggs)
    long = wide.select(F.explode(F.array(*[F.struct(
        F.lit(c).alias("lab"), F.col(f"{c}__f").alias("n_filled"),
        (F.col(f"{c}__n") - F.col(f"{c}__f")).alias("n_null"),
        F.col(f"{c}__min").alias("min_value"), F.col(f"{c}__max").alias("max_value"),
        F.col(f"{c}__avg").alias("mean_value")) for c in LAB_COLUMNS])).alias("_p"))
    return long.select("_p.lab", F.col("_p.n_filled").cast("long").alias("n_filled"),
                       F.col("_p.n_null").cast("long").alias("n_null"), "_p.min_value", "_p.max_value",
                       "_p.mean_value")


def stale_dimension_values(dim_patient: DataFrame, latest_patients: DataFrame) -> DataFrame:
    """Dimension patients whose age differs from the latest extract, or who left it.

    Patients with several distinct rows in the extract are left out.
    """
    spec = SNAPSHOT_SPECS["patients_snapshot"]
    payload = [c for c in latest_patients.columns if c not in ("patient_id", EXTRACT_TIME)]
    src = collapse(latest_patients.drop(EXTRACT_TIME), spec, payload).select(
        F.col("patient_id").alias("_pid"), F.col("_usable"), F.col("_row.edad_anios").alias("edad_anios_fuente"))
    joined = dim_patient.select("patient_id_natural", F.col("edad_anios").alias("edad_anios_dim")) \
        .join(src, F.col("patient_id_natural") == F.col("_pid"), "left")
    left = F.col("_pid").isNull()
    differs = F.col("_usable") & ~F.col("edad_anios_dim").eqNullSafe(F.col("edad_anios_fuente"))
    return joined.where(left | differs).select(
        "patient_id_natural", "edad_anios_dim",
        F.when(~left, F.col("edad_anios_fuente")).alias("edad_anios_fuente"),
        (~left).alias("en_fuente"),
    )


# ---------------------------------------------------------------- histories

def patient_as_of(patients_history: DataFrame, conditions_history: DataFrame, at: dt.datetime) -> DataFrame:
    """Demographic and condition values valid at ``at``, read from the histories."""
    t = instant(at)

    def valid(h: DataFrame) -> DataFrame:
        return h.where((F.col(VALID_FROM) <= t) & (F.col(VALID_TO).isNull() | (F.col(VALID_TO) > t)))

    codes = ["hta_diagnosticada_codigo", "diabetes_diagnosticada_codigo", "tabaquismo_actual_codigo",
             "cardiopatia_diagnosticada_codigo", "epoc_u_otro_pulmonar_cronico_codigo"]
    demo = valid(patients_history).select(
        "patient_id", "sexo", "edad_anios", "nivel_educativo_codigo", "estado_civil_codigo",
        "embarazo_estado_codigo", "idioma_entrevista_codigo")
    cond = valid(conditions_history).select(F.col("patient_id").alias("_cid"), *codes)
    return demo.join(cond, demo["patient_id"] == cond["_cid"], "left").drop("_cid")


def _runs_table(spark: SparkSession, runs_by_snapshot: Mapping[str, Sequence[dt.datetime]]) -> DataFrame:
    """(snapshot, extracted_at) for every history and run: one row per extract per history."""
    rows = [(name, t) for name, runs in runs_by_snapshot.items() for t in runs]
    return spark.createDataFrame(rows, StructType([StructField("snapshot", StringType(), False),
                                                   StructField(EXTRACT_TIME, TimestampNTZType(), False)]))


def history_change_audit(model) -> DataFrame:
    """Per history and run: versions opened, versions closed and versions open after the run."""
    spark = model.spark
    parts = []
    for name in SNAPSHOTS:
        h = model.history(name, with_run_columns=True)
        events = h.select(F.explode(F.array(
            F.struct(F.col("_opened_run").alias("run"), F.lit(1).alias("o"), F.lit(0).alias("c")),
            F.struct(F.col("_closed_run").alias("run"), F.lit(0).alias("o"), F.lit(1).alias("c")),
        )).alias("_e")).where(F.col("_e.run").isNotNull())
        parts.append(events.groupBy(F.col("_e.run").alias(EXTRACT_TIME)).agg(
            F.sum("_e.o").alias("opened"), F.sum("_e.c").alias("closed")).withColumn("snapshot", F.lit(name)))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    runs = _runs_table(spark, {n: model.times[SNAPSHOT_RAW_TABLE[n]] for n in SNAPSHOTS})
    # Both sides hold one row per history and run at most.
    filled = runs.join(counts, ["snapshot", EXTRACT_TIME], "left").select(
        "snapshot", EXTRACT_TIME,
        F.coalesce(F.col("opened"), F.lit(0)).cast("long").alias("opened"),
        F.coalesce(F.col("closed"), F.lit(0)).cast("long").alias("closed"))
    w = Window.partitionBy("snapshot").orderBy(EXTRACT_TIME).rowsBetween(Window.unboundedPreceding, 0)
    return filled.select("snapshot", EXTRACT_TIME, "opened", "closed",
                         F.sum(F.col("opened") - F.col("closed")).over(w).cast("long").alias("open_after"))


def quarantine_report(spark: SparkSession, rows: DataFrame, runs_by_snapshot: Mapping[str, Sequence[dt.datetime]]) -> DataFrame:
    """Per patient history and run: NULL-key rows, repeated keys and their distinct rows, from the rows set aside."""
    null, repeated = F.col("reason") == "null_key", F.col("reason") == "repeated_key"
    counts = rows.groupBy("snapshot", EXTRACT_TIME).agg(
        F.count(F.when(null, 1)).alias("null_key_rows"),
        F.countDistinct(F.when(repeated, F.col("patient_id"))).alias("repeated_keys"),
        F.count(F.when(repeated, 1)).alias("repeated_rows"))
    return _runs_table(spark, runs_by_snapshot).join(counts, ["snapshot", EXTRACT_TIME], "left").select(
        "snapshot", EXTRACT_TIME, *[F.coalesce(F.col(c), F.lit(0)).alias(c)
                                    for c in ("null_key_rows", "repeated_keys", "repeated_rows")])


def overlapping_pairs(history: DataFrame, key: str) -> DataFrame:
    """Per key, the number of version pairs whose ``[from, to)`` intervals overlap (open end infinite).

    A sweep over interval ends and starts, ends first on ties: each start meets
    as many overlaps as intervals are still active. No pairs are formed.
    Empty or inverted intervals overlap nothing and are left out.
    """
    far = instant(dt.datetime(9999, 12, 31))
    end = F.coalesce(F.col(VALID_TO), far)
    valid = history.where(F.col(VALID_FROM).isNotNull() & (end > F.col(VALID_FROM)))
    events = valid.select(key, F.explode(F.array(
        F.struct(F.col(VALID_FROM).alias("at"), F.lit(1).alias("kind"), F.lit(1).alias("delta")),
        F.struct(end.alias("at"), F.lit(0).alias("kind"), F.lit(-1).alias("delta")),
    )).alias("_e")).select(key, "_e.at", "_e.kind", "_e.delta")
    w = Window.partitionBy(key).orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, -1)
    active = events.select(key, "kind", F.coalesce(F.sum("delta").over(w), F.lit(0)).alias("active"))
    return active.where(F.col("kind") == 1).groupBy(key).agg(F.sum("active").alias("pairs"))


def history_integrity_check(spark: SparkSession, histories: Mapping[str, DataFrame]) -> DataFrame:
    """Per history: keys with several open versions, overlapping version pairs, inverted versions.

    Overlaps are not counted for the last-visit history, where a returning
    patient may legitimately overlap an earlier version.
    """
    parts = []
    for name in SNAPSHOTS:
        h = histories[name]
        key = SNAPSHOT_SPECS[name].key
        inverted = (F.col(VALID_TO).isNotNull() & (F.col(VALID_TO) <= F.col(VALID_FROM))) \
            | (F.col(VALID_FROM).isNull() & F.col(VALID_TO).isNotNull())
        per_key = h.groupBy(key).agg(
            F.count(F.when(F.col(VALID_TO).isNull(), F.lit(1))).alias("_open"),
            F.count(F.when(inverted, F.lit(1))).alias("_inverted"))
        counts_overlaps = name != "patient_last_visit_snapshot"
        if counts_overlaps:
            per_key = per_key.join(overlapping_pairs(h, key), key, "left")
        summary = per_key.agg(
            F.count(F.when(F.col("_open") > 1, F.lit(1))).cast("long").alias("multi_open_keys"),
            (F.coalesce(F.sum("pairs"), F.lit(0)) if counts_overlaps else F.lit(None)).cast("long")
            .alias("overlapping_pairs"),
            F.coalesce(F.sum("_inverted"), F.lit(0)).cast("long").alias("inverted_versions"))
        parts.append(summary.select(F.lit(name).alias("snapshot"), "multi_open_keys", "overlapping_pairs",
                                    "inverted_versions"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out



# ---------------------------------------------------------------- patients over time and outside the list

def patient_risk_trend(scores: DataFrame) -> DataFrame:
    """Each score with the patient's previous one, from the nearest earlier extract that has one."""
    before = Window.partitionBy("patient_sk").orderBy(EXTRACT_TIME)
    return scores.select(
        EXTRACT_TIME, "patient_sk", "patient_id_natural", "indice_riesgo", "prioridad_semaforo",
        F.lag("indice_riesgo").over(before).alias("indice_anterior"),
        F.lag("prioridad_semaforo").over(before).alias("prioridad_anterior"),
        (F.col("indice_riesgo") - F.lag("indice_riesgo").over(before)).alias("cambio_indice"))


def patient_utilization(dim_patient: DataFrame, encounters: DataFrame, as_of: dt.date) -> DataFrame:
    """Emergency visits, missed appointments and distinct clinicians per patient in the year before ``as_of``.

    ``encounters`` are the raw rows of one extract; equal rows count once.
    """
    end = instant(dt.datetime.combine(as_of, dt.time()))
    year = encounters.distinct().where((F.col("encounter_at") >= F.add_months(F.lit(as_of), -12).cast("timestamp_ntz"))
                                       & (F.col("encounter_at") < end) & F.col("seqn").isNotNull())
    emergency = F.lower(F.trim("kind")) == "emergency"
    counts = year.groupBy(F.col("seqn").cast("string").alias("patient_id_natural")).agg(
        F.count(F.when(F.col("attended") & emergency, 1)).alias("num_urgencias_12m"),
        F.count(F.when(~F.col("attended"), 1)).alias("num_no_show_12m"),
        F.countDistinct(F.when(F.col("attended"), F.col("clinician_id"))).alias("num_medicos_distintos_12m"))
    return dim_patient.select("patient_sk", "patient_id_natural").join(counts, "patient_id_natural", "left").select(
        "patient_sk", "patient_id_natural", *[F.coalesce(c, F.lit(0)).cast("decimal(38,0)").alias(c) for c in counts.columns[1:]])


def drug_combinations(medications: DataFrame) -> DataFrame:
    """For every pair of drug codes that a patient takes together, the patients taking both and each."""
    taken = medications.where("patient_id is not null").select("patient_id", "codigo_medicamento").distinct()
    per_code = taken.groupBy("codigo_medicamento").agg(F.count("*").alias("n"))
    one, other = taken.toDF("patient_id", "codigo_a"), taken.toDF("patient_id", "codigo_b")
    pairs = one.join(other, "patient_id").where("codigo_a < codigo_b").groupBy("codigo_a", "codigo_b").agg(
        F.count("*").alias("pacientes_ambos"))
    return pairs.join(per_code.toDF("codigo_a", "pacientes_a"), "codigo_a").join(
        per_code.toDF("codigo_b", "pacientes_b"), "codigo_b").select(
        "codigo_a", "codigo_b", "pacientes_ambos", "pacientes_a", "pacientes_b")


def priority_list_gaps(known: DataFrame, demographic: DataFrame, priority_list: DataFrame, dim_patient: DataFrame,
                       fact: DataFrame, as_of: dt.date) -> DataFrame:
    """Known patients without a row in the priority list, with the reason and any score computed.

    ``demographic`` holds the patient ids of the demographic table, ``known`` those of all others.
    Scores are looked up for the missing patients only.
    """
    listed = priority_list.select(F.col("patient_id_natural").alias("patient_id"))
    every = known.withColumn("present", F.lit(False)).union(demographic.withColumn("present", F.lit(True)))
    missing = every.where("patient_id is not null").groupBy("patient_id").agg(F.max("present").alias("present")).join(listed, "patient_id", "left_anti")
    patients = dim_patient.select(F.col("patient_id_natural").alias("patient_id"), reference_date(F.col("fecha_ultima_visita"), as_of).alias("fecha"))
    scores = fact.groupBy("patient_sk").agg(F.max("indice_riesgo").alias("indice_riesgo"))
    missing = missing.join(patients, "patient_id", "left").join(scores, surrogate_key(F.col("patient_id")) == F.col("patient_sk"), "left")
    scored = F.col("patient_sk").isNotNull()
    reason = F.when(~F.col("present"), "no_demographics").when(F.col("indice_riesgo").isNull(), "set_aside")
    return missing.select("patient_id", reason.otherwise("outside_calendar").alias("motivo"), F.when(scored, F.col("fecha")).alias("fecha_referencia"),
                          "indice_riesgo", F.when(scored, band(F.col("indice_riesgo"), PRIORITY_BANDS, DEFAULT_PRIORITY)).alias("prioridad_semaforo"))


def rule_change_impact(profile: DataFrame, priority_list: DataFrame, proposed: Sequence[Rule]) -> DataFrame:
    """Listed patients whose risk index would differ under other rules, with index and priority before and after.

    A patient with several profile rows takes the highest index of them.
    """
    best = with_points(profile, proposed).select("patient_sk", total(proposed).alias("_index")) \
        .groupBy("patient_sk").agg(F.max("_index").alias("indice_propuesto"))
    now = priority_list.select("patient_sk", "patient_id_natural", F.col("indice_riesgo").alias("indice_actual"),
                               F.col("prioridad_semaforo").alias("prioridad_actual"))
    then = band(F.col("indice_propuesto"), PRIORITY_BANDS, DEFAULT_PRIORITY)
    changed = now.join(best, "patient_sk").where(F.col("indice_actual") != F.col("indice_propuesto"))
    return changed.select("patient_sk", "patient_id_natural", "indice_actual", "prioridad_actual", "indice_propuesto",
                          then.alias("prioridad_propuesta"), (then != F.col("prioridad_actual")).alias("cambia_prioridad"))


# ---------------------------------------------------------------- follow-up of scored patients

def clinician_call_list(priority_list: DataFrame, encounters: DataFrame, as_of: dt.date) -> DataFrame:
    """Every listed patient with the clinician who has seen them most and their next booked appointment.

    ``encounters`` are the raw rows of one extract; equal rows count once. Of clinicians who saw a
    patient equally often, the one of the latest encounter counts, then the smaller id.
    """
    at, clinician = F.col("encounter_at"), F.col("clinician_id")
    seen = F.col("attended") & clinician.isNotNull()
    booked = F.col("attended").isNull() & (at >= instant(dt.datetime.combine(as_of, dt.time())))
    known = encounters.where(at.isNotNull() & F.col("seqn").isNotNull()).distinct()
    each = known.groupBy(F.col("seqn").cast("string").alias("patient_id_natural"), clinician).agg(
        F.count(F.when(seen, 1)).alias("n"), F.max(F.when(seen, at)).alias("last"), F.min(F.when(booked, at)).alias("next"))
    # The complement of an id turns its order round, so the greatest struct has the smallest id.
    best = F.max(F.when(F.col("n") > 0, F.struct("n", "last", F.bitwise_not(clinician).alias("id"))))
    usual = each.groupBy("patient_id_natural").agg(best.alias("best"), F.min("next").alias("proxima_cita"))
    return priority_list.join(usual, "patient_id_natural", "left").select(
        "patient_sk", "patient_id_natural", "prioridad_semaforo", "indice_riesgo", F.bitwise_not("best.id").alias("clinician_id"),
        F.coalesce("best.n", F.lit(0)).cast("long").alias("encuentros"), F.col("best.last").alias("ultimo_encuentro"), "proxima_cita")


def emergencies_after(scores: DataFrame, patients: DataFrame, encounters: DataFrame, times: Sequence[dt.datetime],
                      days: int = 30) -> DataFrame:
    """Scores of the given extracts with ``followed`` and ``emergency``: still known, and in emergency care within ``days``.

    ``patients`` has the column ``patient_id`` of those known now; ``encounters`` are raw rows.
    """
    after = dt.timedelta(days=days)
    at = F.col("encounter_at")
    # One element per extract in which the encounter counts: extracts are few.
    due = F.array_compact(F.array(*[F.when((at >= instant(t)) & (at < instant(t + after)), instant(t)) for t in times]))
    urgent = encounters.where(F.col("attended") & (F.lower(F.trim("kind")) == "emergency") & F.col("seqn").isNotNull())
    urgent = urgent.select(F.col("seqn").cast("string").alias("patient_id_natural"), F.explode(due).alias(EXTRACT_TIME)).distinct()
    known = patients.where("patient_id is not null").select(F.col("patient_id").alias("patient_id_natural")).distinct()
    scored = scores.where(F.col(EXTRACT_TIME).isin([instant(t) for t in times]))
    return scored.join(known.withColumn("followed", F.lit(True)), "patient_id_natural", "left").join(
        urgent.withColumn("emergency", F.lit(True)), [EXTRACT_TIME, "patient_id_natural"], "left").withColumns(
        {c: F.coalesce(c, F.lit(False)) for c in ("followed", "emergency")})


def concordance(outcomes: DataFrame, score: str, by: str = EXTRACT_TIME) -> DataFrame:
    """Per group, the share of pairs of a followed patient with and one without an emergency in which the former scored higher.

    Equal scores count half. No pairs are formed: for each value of the score it is enough to know
    how many patients without an emergency have it or a smaller one.
    """
    counts = outcomes.where("followed").groupBy(by, score).agg(
        F.count(F.when(F.col("emergency"), 1)).cast("double").alias("ill"), F.count(F.when(~F.col("emergency"), 1)).cast("double").alias("well"))
    below = F.sum("well").over(Window.partitionBy(by).orderBy(score)) - F.col("well") / 2
    won = counts.select(by, "ill", "well", (F.col("ill") * below).alias("won"))
    pairs = F.sum("ill") * F.sum("well")
    return won.groupBy(by).agg(F.when(pairs > 0, F.sum("won") / pairs).alias("concordancia"))


def risk_score_validation(outcomes: DataFrame) -> DataFrame:
    """Per extract and priority, how many scored patients needed emergency care afterwards, and how well the index foretold it."""
    followed = F.col("followed")
    counts = outcomes.groupBy(EXTRACT_TIME, "prioridad_semaforo").agg(
        F.count(F.when(followed, 1)).alias("seguidos"), F.count(F.when(~followed, 1)).alias("perdidos"),
        F.count(F.when(followed & F.col("emergency"), 1)).alias("con_urgencia"))
    rate = F.when(F.col("seguidos") > 0, F.col("con_urgencia") / F.col("seguidos"))
    return counts.join(concordance(outcomes, "indice_riesgo"), EXTRACT_TIME, "left").select(
        EXTRACT_TIME, "prioridad_semaforo", "seguidos", "perdidos", "con_urgencia", rate.alias("tasa"), "concordancia")


# ---------------------------------------------------------------- release for research

def keyed_hash(value: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text under a secret, in hexadecimal, from Spark's own functions.

    Spark shows literals in query plans and event logs, and whoever reads this one can compute the
    hashes: keep such logs as safe as the secret.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def research_release(priority_list: DataFrame, dim_patient: DataFrame, secret: str, smallest_group: int = 10) -> DataFrame:
    """Scored patients under pseudonyms, without those whose sex, age band and marital status fewer than ``smallest_group`` share."""
    status = dim_patient.select("patient_sk", "estado_civil_codigo")
    rows = priority_list.join(status, "patient_sk", "left").select(
        keyed_hash(F.col("patient_id_natural"), secret).alias("seudonimo"), "sexo",
        (F.floor(F.col("edad_anios") / 10) * 10).cast("int").alias("franja_edad"), "estado_civil_codigo",
        "indice_riesgo", "prioridad_semaforo", "condicion_principal_riesgo")
    traits = ["sexo", "franja_edad", "estado_civil_codigo"]
    # A few hundred combinations at most; counted apart, since one may hold a large share of all patients.
    common = rows.groupBy(*traits).count().where(F.col("count") >= smallest_group).select(*[F.col(c).alias(f"_{c}") for c in traits])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in traits]
    return rows.join(common, same, "left_semi")
