"""The chance that a scored patient needs emergency care within 30 days, learned from past extracts.

What is known of a patient at an extract is their risk index, age and past encounters. A logistic
regression learns from the extracts whose 30 days had passed by the extract to predict for, so a
prediction never depends on anything delivered later.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinrisk.sources.catalog import EXTRACT_TIME

COUNTED = {"urgencias_30": ("emergency", 30), "urgencias_90": ("emergency", 90), "urgencias": ("emergency", 10_000),
           "visitas_365": ("attended", 365), "ausencias_365": ("missed", 365)}
FEATURES = ["indice_riesgo", "edad_anios", *COUNTED]


def known_at_extract(scores: DataFrame, encounters: DataFrame) -> DataFrame:
    """Scores with what the encounters of the same extract tell of each patient's past; counts on a logarithmic scale.

    ``encounters`` are raw rows of any extracts; equal rows count once.
    """
    past = encounters.where((F.col("encounter_at") < F.col(EXTRACT_TIME)) & F.col("seqn").isNotNull()).distinct()
    kinds = {"emergency": F.col("attended") & (F.lower(F.trim("kind")) == "emergency"), "attended": F.col("attended"), "missed": ~F.col("attended")}
    ago = F.date_diff(F.col(EXTRACT_TIME), F.col("encounter_at"))
    counts = past.groupBy(EXTRACT_TIME, F.col("seqn").cast("string").alias("patient_id_natural")).agg(
        *[F.log1p(F.count(F.when(kinds[kind] & (ago <= days), 1))).alias(name) for name, (kind, days) in COUNTED.items()])
    return scores.join(counts, [EXTRACT_TIME, "patient_id_natural"], "left").withColumns(
        {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in ("edad_anios", *COUNTED)})


def learn(outcomes: DataFrame) -> PipelineModel:
    """A model of ``emergency`` from followed patients; without any there is nothing to learn from."""
    known = outcomes.where("followed").withColumn("label", F.col("emergency").cast("double"))
    if known.isEmpty():
        raise LookupError("no earlier extract whose patients have been followed for long enough")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(regParam=0.001)]).fit(known)


def predict(model: PipelineModel, known: DataFrame) -> DataFrame:
    """``known`` with ``probabilidad``, the chance of emergency care."""
    scored = model.transform(known).withColumn("probabilidad", vector_to_array("probability")[1])
    return scored.select(*known.columns, "probabilidad")
