"""Carry a table's own columns through an operator, and store intermediate results."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinrisk.sources.store import checkpoint_root

KEPT = "kept"
NOTHING = "no other columns"


def column(name: str) -> Column:
    """A column by its exact name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def pack(df: DataFrame, without: str = "", **named: str) -> DataFrame:
    """All columns but one in a struct, ``kept``, next to some under the names an operator uses."""
    kept = [column(c) for c in df.columns if c != without] or [F.lit(0).alias(NOTHING)]
    return df.select(F.struct(*kept).alias(KEPT), *[column(c).alias(n) for n, c in named.items()])


def unpack(df: DataFrame, new: dict[str, Column]) -> DataFrame:
    """The packed columns followed by new ones; a new column replaces one of the same name."""
    names = [f.name for f in df.schema[KEPT].dataType.fields if f.name not in (*new, NOTHING)]
    return df.select(*[F.col(KEPT).getField(n).alias(n) for n in names], *[c.alias(n) for n, c in new.items()])


#: Tables that the innermost ``temporary_tables`` block has stored, or None outside of one.
_stored: ContextVar[list[str] | None] = ContextVar("stored", default=None)


def store(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder and read back: a compressed checkpoint."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/text/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    if _stored.get() is not None:
        _stored.get().append(path)
    free_shuffles(spark)
    return spark.read.schema(df.schema).parquet(path)


def free_shuffles(spark: SparkSession) -> None:
    """Have the shuffle files of finished queries deleted.

    Spark deletes them when the driver's JVM collects garbage, which may take half an hour by itself;
    the executors' disks would hold every step of a long job until then.
    """
    spark.sparkContext._jvm.System.gc()


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``store`` writes in this block when it ends; results must be written before."""
    own: list[str] = []
    token = _stored.set(own)
    try:
        yield
    finally:
        _stored.reset(token)
        for path in own:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        free_shuffles(spark)
