"""Typed and staged clinical relations.

``base_*`` relations type and rename the raw extracts row by row. Staging
relations (``stg_*``) are thin projections and filters over them. All keep
``extracted_at``, so any of them can be cut to one extract, and all are lazy.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinrisk.functions.codes import decode
from clinrisk.operators.aggregates import one_per_key
from clinrisk.operators.conform import conform
from clinrisk.sources.catalog import EXTRACT_TIME, KEY, RAW_COLUMNS, RAW_TABLES, resolve_table
from clinrisk.sources.reader import read_source

# Sex codes of the demographic survey and their labels.
SEX_LABELS = {1: "M", 2: "F"}


def base(raw: DataFrame, table: str) -> DataFrame:
    """Typed rows of a raw table: ``patient_id`` text, mapped columns, ``extracted_at``."""
    table = resolve_table(table)
    return conform(raw, RAW_COLUMNS[table], table)


def stg_patients(base_demographic: DataFrame) -> DataFrame:
    """Base demographics with the sex code decoded to M or F (other codes NULL)."""
    return base_demographic.select(
        "patient_id",
        decode(F.col("sexo_biologico_codigo"), SEX_LABELS).alias("sexo"),
        "edad_anios", "nivel_educativo_codigo", "estado_civil_codigo",
        "embarazo_estado_codigo", "idioma_entrevista_codigo", EXTRACT_TIME,
    )


def stg_patient_vitals(base_examination: DataFrame) -> DataFrame:
    """Every typed examination row, unchanged."""
    return base_examination


def stg_patient_labs(base_labs: DataFrame) -> DataFrame:
    """Every typed lab row, unchanged."""
    return base_labs


def stg_patient_conditions(base_questionnaire: DataFrame) -> DataFrame:
    """Every typed questionnaire row, unchanged; codes are not decoded."""
    return base_questionnaire


def stg_patient_last_visit(base_extra: DataFrame) -> DataFrame:
    """Patient id and last-visit time, renamed ``fecha_ultima_visita``."""
    return base_extra.select("patient_id", F.col("ultima_visita_ts").alias("fecha_ultima_visita"), EXTRACT_TIME)


def stg_patient_oncology_status(base_extra: DataFrame) -> DataFrame:
    """Patient id and oncology flag."""
    return base_extra.select("patient_id", "es_paciente_oncologico", EXTRACT_TIME)


def stg_patient_medications(base_medications: DataFrame) -> DataFrame:
    """Patient-to-drug bridge: rows with a drug code (the empty string counts), without the name."""
    return base_medications.where(F.col("codigo_medicamento").isNotNull()).select(
        "patient_id", "codigo_medicamento", "indicador_uso_medicamento_codigo", "dias_uso_reportados", EXTRACT_TIME)


def stg_drugs(base_medications: DataFrame) -> DataFrame:
    """Drug catalogue per extract: the smallest non-NULL name of each code in that extract."""
    catalogue = one_per_key(base_medications, ["codigo_medicamento", EXTRACT_TIME], ["nombre_medicamento"])
    return catalogue.select("codigo_medicamento", "nombre_medicamento", EXTRACT_TIME)


class Staged:
    """The eight staging relations over one set of raw tables, each built on first use.

    ``tables`` holds raw tables by name, or typed (base) tables when ``typed``.
    """

    def __init__(self, tables: Mapping[str, DataFrame], typed: bool = False):
        self._tables = dict(tables)
        self._typed = typed
        self._bases: dict[str, DataFrame] = {}

    def base(self, table: str) -> DataFrame:
        if table not in self._bases:
            df = self._tables[table]
            self._bases[table] = df if self._typed else base(df, table)
        return self._bases[table]

    @cached_property
    def patients(self) -> DataFrame:
        return stg_patients(self.base("raw_demographic"))

    @cached_property
    def vitals(self) -> DataFrame:
        return stg_patient_vitals(self.base("raw_examination"))

    @cached_property
    def labs(self) -> DataFrame:
        return stg_patient_labs(self.base("raw_labs"))

    @cached_property
    def conditions(self) -> DataFrame:
        return stg_patient_conditions(self.base("raw_questionnaire"))

    @cached_property
    def last_visit(self) -> DataFrame:
        return stg_patient_last_visit(self.base("raw_extra_information"))

    @cached_property
    def oncology(self) -> DataFrame:
        return stg_patient_oncology_status(self.base("raw_extra_information"))

    @cached_property
    def medications(self) -> DataFrame:
        return stg_patient_medications(self.base("raw_medications"))

    @cached_property
    def drugs(self) -> DataFrame:
        return stg_drugs(self.base("raw_medications"))


def read_base(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Typed rows of one raw table under ``root``."""
    return base(read_source(spark, root, table), table)


def untyped(spark: SparkSession, table: str) -> DataFrame:
    """A raw table without rows, with its declared columns."""
    raw = {"string": "string", "boolean": "boolean", "timestamp_ntz": "timestamp_ntz"}
    columns = [f"{m.raw} {raw.get(m.type, 'double')}" for m in RAW_COLUMNS[table]]
    return spark.createDataFrame([], f"{KEY} long, {', '.join(columns)}, {EXTRACT_TIME} timestamp_ntz")


def stage(raw: Mapping[str, DataFrame]) -> Staged:
    """Staging relations from raw tables keyed by raw table name (built lazily)."""
    return Staged(raw)


def read_raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All six raw tables under ``root``, declared columns checked."""
    return {t: read_source(spark, root, t) for t in RAW_TABLES}
