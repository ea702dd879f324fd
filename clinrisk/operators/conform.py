"""Typed projection of a raw table: cast and rename every declared column in one select."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import ByteType, DataType, IntegerType, LongType, ShortType, StringType

from clinrisk.functions.casts import strict_cast_sql
from clinrisk.sources.catalog import EXTRACT_TIME, KEY, PATIENT_ID, ColumnMap

#: A date, with a time or without, and no offset.
ISO_TIME = "^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?)?$"

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)


def _q(name: str) -> str:
    return f"`{name}`"


def _id_sql(source_type: DataType) -> str:
    if isinstance(source_type, _INTEGRAL):
        return f"CAST({_q(KEY)} AS STRING)"
    if isinstance(source_type, StringType):
        return _q(KEY)
    return f"CAST({strict_cast_sql(_q(KEY), 'decimal(38,0)', KEY)} AS STRING)"


def _typed_sql(source_type: DataType, m: ColumnMap, label: str) -> str:
    col = _q(m.raw)
    if m.type == "string":
        return col if isinstance(source_type, StringType) else f"CAST({col} AS STRING)"
    if m.type == "boolean" and isinstance(source_type, StringType):
        text = f"lower({col})"
        return (f"CASE WHEN {col} IS NULL THEN CAST(NULL AS BOOLEAN) WHEN {text} = 'true' THEN true "
                f"WHEN {text} = 'false' THEN false "
                f"ELSE CAST(raise_error(concat('not a boolean in {label}: ', {col})) AS BOOLEAN) END")
    if m.type == "timestamp_ntz":
        if source_type.typeName() == "timestamp_ntz":
            return col
        if isinstance(source_type, StringType):
            # other text, such as a time with an offset, becomes a value that no cast accepts
            col = f"IF({col} IS NULL OR {col} RLIKE '{ISO_TIME}', {col}, concat('not ISO: ', {col}))"
        return strict_cast_sql(col, "timestamp_ntz", label)
    return strict_cast_sql(col, m.type, label)


def conform(df: DataFrame, maps: Iterable[ColumnMap], table: str = "", keep_extract_time: bool = True) -> DataFrame:
    """Rename and type ``df``: ``seqn`` becomes the text ``patient_id``, then each mapped column.

    Rows are neither added nor dropped. A value that does not fit its type
    fails the query, whatever the session's ANSI setting. Doubles reach
    decimals through their shortest text and round half away from zero.
    ``extracted_at`` is kept when present and asked for. The projection is
    built as one SQL select list, so building it costs one call into Spark.
    """
    schema = {f.name: f.dataType for f in df.schema.fields}
    exprs = [f"{_id_sql(schema[KEY])} AS {PATIENT_ID}"]
    exprs += [f"{_typed_sql(schema[m.raw], m, f'{table}.{m.raw}')} AS {_q(m.name)}" for m in maps]
    if keep_extract_time and EXTRACT_TIME in schema:
        exprs.append(_q(EXTRACT_TIME))
    return df.selectExpr(*exprs)
