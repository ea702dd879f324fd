"""Join operators of the star schema: enrich a spine, look up a date key, join facts to dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def enrich(spine: DataFrame, others: Sequence[tuple[DataFrame, str]], key: str) -> DataFrame:
    """Left-join each ``(other, other_key)`` onto ``spine`` by ``spine[key] = other[other_key]``.

    Every spine row is kept; a missing match gives NULLs. The joins share one
    key, so Spark keeps the spine's hash partitioning from one join to the next.
    ``other_key`` is dropped from the result.
    """
    out = spine
    for other, other_key in others:
        right = other.withColumnRenamed(other_key, "_jk")
        out = out.join(right, out[key] == right["_jk"], "left").drop("_jk")
    return out


def lookup(df: DataFrame, dim: DataFrame, on: tuple[str, str], take: Sequence[str]) -> DataFrame:
    """Left lookup of ``take`` columns from a dimension by ``df[on[0]] = dim[on[1]]``."""
    left_col, dim_col = on
    right = dim.select(F.col(dim_col).alias("_lk"), *take)
    return df.join(right, df[left_col] == right["_lk"], "left").drop("_lk")


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, str, Sequence[str]]]) -> DataFrame:
    """Inner-join a fact to dimensions by surrogate key; rows missing from any dimension vanish.

    Each entry is ``(dim, key, columns to take)``. A NULL key never matches.
    """
    out = fact
    for dim, key, take in dims:
        right = dim.select(F.col(key).alias("_sk"), *take)
        out = out.join(right, out[key] == right["_sk"], "inner").drop("_sk")
    return out


FILTER_BITS = 1 << 25


class KeySet:
    """Keys of any number, told apart from others by a filter of fixed size first.

    The filter has ``FILTER_BITS`` bits, one of them set for each key, and is sent to all tasks. Most rows
    with other keys are recognised by it where they are, so only the rest is shuffled for the exact
    join. A larger set lets more rows through; results stay the same.
    """

    def __init__(self, keys: DataFrame, key: str):
        """``keys`` has the one column ``key``, without NULLs and repeats."""
        self.keys, self.key = keys, key
        hashed = keys.select(self._place().alias("_place"))
        self._words = hashed.groupBy(F.shiftright("_place", 6).alias("_word")).agg(
            F.expr("bit_or(shiftleft(1L, cast(_place & 63 AS int)))").alias("_bits")).persist()

    def _place(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(FILTER_BITS))

    def _marked(self, df: DataFrame) -> DataFrame:
        placed = df.withColumn("_place", self._place()).withColumn("_word", F.shiftright("_place", 6))
        bit = F.getbit("_bits", F.col("_place").bitwiseAND(63).cast("int"))
        return placed.join(F.broadcast(self._words), "_word", "left").withColumn(
            "_maybe", F.col(self.key).isNotNull() & F.coalesce(bit == 1, F.lit(False)))

    def within(self, df: DataFrame) -> DataFrame:
        """The rows whose key is in the set."""
        return self._marked(df).where("_maybe").select(df.columns).join(self.keys, self.key, "left_semi").select(df.columns)

    def without(self, df: DataFrame) -> DataFrame:
        """The rows whose key is not in the set, or NULL."""
        marked = self._marked(df)
        rest = marked.where("_maybe").select(df.columns).join(self.keys, self.key, "left_anti").select(df.columns)
        return marked.where("NOT _maybe").select(df.columns).union(rest)

    def forget(self) -> None:
        """Free the stored filter."""
        self._words.unpersist()
