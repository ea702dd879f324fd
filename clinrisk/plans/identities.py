"""Patient numbers that belong to one person: which of them survives, and whose rows count."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinrisk.sources.catalog import EXTRACT_TIME

PAIRS = "retired string, survivor string"
#: Tables in which a person's rows under all numbers count: one may take drugs under each.
ALL_ROWS_COUNT = ("raw_medications",)


class PairError(ValueError):
    """Pairs of patient numbers that contradict each other or earlier ones."""


def settle(pairs: DataFrame, known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pairs that are new beside the known ones, and all pairs, each with its last survivor.

    Rows with a NULL and pairs of equal numbers are ignored. A number can retire only once, and a
    survivor can't retire in the same request.
    """
    asked = pairs.select("retired", "survivor").where("retired != survivor").distinct()
    earlier = known.select(F.col("retired").alias("_number"), F.col("survivor").alias("_person"))
    asked = asked.join(earlier, F.col("survivor") == F.col("_number"), "left").select("retired", F.coalesce("_person", "survivor").alias("survivor"))
    asked = asked.join(earlier, F.col("retired") == F.col("_number"), "left").where("retired != survivor").persist()
    twice = asked.groupBy("retired").agg(F.count_distinct("survivor").alias("n")).where("n > 1").select("retired")
    chained = asked.join(asked.select(F.col("survivor").alias("retired")), "retired", "left_semi").where("_person is null").select("retired")
    moved = asked.where("_person != survivor").select("retired")
    wrong = twice.union(chained).union(moved).first()
    if wrong is not None:
        raise PairError(f"patient {wrong.retired} has several survivors, or is one itself")
    new = asked.where("_person is null").select("retired", "survivor").distinct()
    later = new.select(F.col("retired").alias("_number"), F.col("survivor").alias("_person"))
    every = known.join(later, F.col("survivor") == F.col("_number"), "left").select("retired", F.coalesce("_person", "survivor").alias("survivor"))
    return new, every.union(new)


def unite(rows: DataFrame, pairs: DataFrame, table: str) -> DataFrame:
    """Typed rows of a raw table with every retired number replaced by its survivor.

    Where several numbers of one person have rows in an extract, only the survivor's count or, if
    it has none, those of the greatest retired number; of medications, all do. Which numbers lose
    in which extracts is worked out for the people in ``pairs`` alone, so all other rows are joined once.
    """
    def numbers(name: str, survives: bool) -> DataFrame:
        rank = F.struct(F.lit(survives).alias("survives"), F.col(name).cast("decimal(38,0)").alias("number"), F.col(name).alias("text"))
        return pairs.select(F.col(name).alias("patient_id"), F.col("survivor").alias("_person"), rank.alias("_rank")).distinct()

    known = numbers("retired", False).union(numbers("survivor", True))
    if table in ALL_ROWS_COUNT:
        named = rows.join(known, "patient_id", "left")
    else:
        held = rows.select("patient_id", EXTRACT_TIME).join(known, "patient_id").distinct()
        best = F.max("_rank").over(Window.partitionBy("_person", EXTRACT_TIME))
        lost = held.withColumn("_best", best).where("not (_rank <=> _best)").groupBy("patient_id").agg(F.collect_set(EXTRACT_TIME).alias("_lost"))
        named = rows.join(known.join(lost, "patient_id", "left"), "patient_id", "left").where(
            F.col("_lost").isNull() | ~F.array_contains("_lost", F.col(EXTRACT_TIME)))
    return named.withColumn("patient_id", F.coalesce("_person", "patient_id")).select(rows.columns)
