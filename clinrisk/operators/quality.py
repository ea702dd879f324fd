"""Data-quality checks as DataFrame operators.

Each check returns its violations and passes when they are empty. The suite
runner evaluates many checks and returns one summary row per check, so only
the summary reaches the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType


def not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL, all columns, repeats kept."""
    return df.where(F.col(col).isNull())


def _counted(df: DataFrame, col: str, count_name: str) -> DataFrame:
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))


def unique(df: DataFrame, col: str, count_name: str = "n_records") -> DataFrame:
    """One row per non-NULL value of ``col`` seen more than once, with its row count."""
    return _counted(df, col, count_name).where(F.col(count_name) > 1)


def relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` equals no ``parent[field]``; repeats kept.

    The parent side is reduced to its distinct keys first (combined map-side),
    so a parent key repeated many times costs one row in the anti join. They are counted as
    :func:`unique` counts them, so a suite with both checks shuffles the parent's keys once.
    """
    keys = _counted(parent, field, "_n").where("_n > 0").select(F.col(field).alias("_pk"))
    return child.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_pk"), "left_anti")


def accepted_values(df: DataFrame, col: str, values: Sequence[object], value_name: str = "value",
                    count_name: str = "n_records") -> DataFrame:
    """One row per distinct non-NULL value of ``col`` outside ``values``, with its row count."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values))) \
        .groupBy(F.col(col).alias(value_name)).agg(F.count(F.lit(1)).alias(count_name))


@dataclass(frozen=True)
class Check:
    """A declared check: relation, column, kind and, for some kinds, an argument.

    ``arg`` is ``(parent relation, parent column)`` for relationships and the
    list of allowed values for accepted values.
    """

    relation: str
    column: str
    kind: str
    arg: object = None


REPORT_SCHEMA = StructType([
    StructField("relation", StringType(), False),
    StructField("column_name", StringType(), False),
    StructField("check_name", StringType(), False),
    StructField("failures", LongType(), False),
    StructField("passed", BooleanType(), False),
])


def _failures(relations: Mapping[str, DataFrame], check: Check) -> DataFrame:
    df = relations[check.relation]
    c = check.column
    if check.kind == "not_null":
        return df.agg(F.count(F.when(F.col(c).isNull(), F.lit(1))).alias("failures"))
    if check.kind == "unique":
        return unique(df, c).agg(F.count(F.lit(1)).alias("failures"))
    if check.kind == "relationships":
        parent_rel, parent_col = check.arg
        return relationships(df, c, relations[parent_rel], parent_col).agg(F.count(F.lit(1)).alias("failures"))
    if check.kind == "accepted_values":
        return accepted_values(df, c, check.arg).agg(F.count(F.lit(1)).alias("failures"))
    raise ValueError(f"unknown check kind {check.kind!r}")


def run_checks(spark: SparkSession, relations: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """One report row per check: relation, column_name, check_name, failures, passed.

    Not-null checks on one relation share a single aggregate pass over it; the
    others each run their own aggregate. The result is a union of one-row
    aggregates, so nothing but the report is gathered.
    """
    parts: list[DataFrame] = []
    by_relation: dict[str, list[Check]] = {}
    for check in checks:
        if check.kind == "not_null":
            by_relation.setdefault(check.relation, []).append(check)
    for rel, group in by_relation.items():
        counts = relations[rel].agg(*[
            F.count(F.when(F.col(ch.column).isNull(), F.lit(1))).alias(f"_f{i}") for i, ch in enumerate(group)])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(ch.column).alias("column_name"), F.col(f"_f{i}").alias("failures"))
            for i, ch in enumerate(group)])).alias("_s"))
        parts.append(stacked.select(
            F.lit(rel).alias("relation"), F.col("_s.column_name"), F.lit("not_null").alias("check_name"),
            F.col("_s.failures").cast("long").alias("failures")))
    for check in checks:
        if check.kind == "not_null":
            continue
        parts.append(_failures(relations, check).select(
            F.lit(check.relation).alias("relation"), F.lit(check.column).alias("column_name"),
            F.lit(check.kind).alias("check_name"), F.col("failures").cast("long").alias("failures")))
    if not parts:
        return spark.createDataFrame([], REPORT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("relation", "column_name", "check_name", "failures", (F.col("failures") == 0).alias("passed"))
