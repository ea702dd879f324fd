"""Grouping operators: one value per key, medication summary and latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def one_per_key(df: DataFrame, key: str | Sequence[str], cols: Sequence[str]) -> DataFrame:
    """One row per non-NULL key with the smallest non-NULL value of each column.

    The minimum is a repeatable choice: it does not depend on row order or
    repeats, so a history tracking the chosen value sees no false changes.
    Strings compare by code point. Combined map-side before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    not_null = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        not_null = not_null & F.col(k).isNotNull()
    return df.where(not_null).groupBy(*keys).agg(*[F.min(c).alias(c) for c in cols])


def medication_summary(meds: DataFrame, key: str | Sequence[str] = "patient_id",
                       days: str = "dias_uso_reportados") -> DataFrame:
    """Per key: coded row count and mean reported days (``decimal(12,6)``, NULL when none).

    Rows are counted whatever their use flag, repeats included. The mean is
    taken over ``decimal(8,2)`` so it keeps six decimals, rounded half away
    from zero. NULL keys form one group.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return meds.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("num_medicamentos_activos"),
        F.avg(F.col(days).cast("decimal(8,2)")).cast("decimal(12,6)").alias("dias_medios_uso_reportados"),
    )


def latest_per_key(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """The first row of each key under ``order`` (put the latest first, then tie-breaks).

    A row-number filter that Spark turns into a per-partition group limit
    before the shuffle, so each task sends at most one row per key.
    """
    rn = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("_rn", rn).where(F.col("_rn") == 1).drop("_rn")
