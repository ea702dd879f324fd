"""Phrases whose words occur together far more often than their parts would suggest.

A text's words have hashes, and prefix sums of these as polynomials give the fingerprint of any run
of words at once. Spark adds up the fingerprints of one length at a time: a phrase is only
counted where both its shorter halves are frequent. Every fingerprint goes with that of the
phrase without its last word, which tells colliding phrases apart and leads to the counts of the
parts. Only the best phrases are written out: a last pass over the texts finds where they stand,
reads them there and counts them again by their text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinrisk.llm.rows import column, store
from clinrisk.llm.words import BASE, FILTER_BITS, _powers, byte_set, find_words, id_filter, mix, text_blocks

SEPARATOR = byte_set((0x0A, 0x0D), (0x21, 0x21), (0x2C, 0x2C), (0x2E, 0x2E), (0x3A, 0x3B), (0x3F, 0x3F))
WORD = ~(SEPARATOR | byte_set((0x20, 0x20), (0x09, 0x09)))
BLOCK = 4 << 20
INVERSE = pow(BASE, -1, 1 << 64)
SALTS = 64
COUNTS = "print long, start long, count long"


class Phrases(NamedTuple):
    """The phrases of one length in some texts: fingerprint, that without the last word, first word and text."""

    print: np.ndarray
    start: np.ndarray
    word: np.ndarray
    doc: np.ndarray


def _phrases(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, size: int, frequent: np.ndarray | None) -> tuple[Phrases, object]:
    """All phrases of ``size`` words that stay within a piece and whose two shorter halves may be frequent.

    Words of different languages have different hashes.
    """
    found = find_words(data, offsets, WORD)
    number = np.diff(found.first)
    doc = np.repeat(np.arange(rows.num_rows), number)
    word = mix(found.hash ^ np.asarray(rows.column("seed")).astype(np.int64).view(np.uint64)[doc])
    up, down = _powers(1 << max(int(len(word) + 1).bit_length(), 20))
    sums = np.zeros(len(word) + 1, np.uint64)
    np.cumsum(word * up[:len(word)], out=sums[1:])

    def prints(at: np.ndarray, words: int) -> np.ndarray:
        return (sums[at + words] - sums[at]) * down[at]

    at = np.arange(max(len(word) - size + 1, 0))
    if size > 1:
        piece = np.cumsum(SEPARATOR[data])[found.start]
        at = at[(doc[at] == doc[at + size - 1]) & (piece[at] == piece[at + size - 1])]
    start = prints(at, size - 1)
    if frequent is not None:
        bit = (np.column_stack([start, prints(at + 1, size - 1)]) & np.uint64(FILTER_BITS - 1)).astype(np.int64)
        keep = ((frequent[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1).all(axis=1)
        at, start = at[keep], start[keep]
    return Phrases(prints(at, size), start, at, doc[at]), found


def _distinct(p: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Where each phrase occurs first in sorted order, and how often; colliding ones may come several times."""
    order = np.argsort(p.print, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = (p.print[order[1:]] != p.print[order[:-1]]) | (p.start[order[1:]] != p.start[order[:-1]])
    first = np.flatnonzero(new)
    return order[first], np.diff(np.append(first, len(order)))


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _count(batches: Iterable[pa.RecordBatch], size: int, frequent: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches, "text", BLOCK):
        p, _ = _phrases(rows, data, offsets, size, frequent)
        at, number = _distinct(p)
        out = {"print": _signed(p.print[at]), "start": _signed(p.start[at]), "count": pa.array(number)}
        if size == 1:
            out["lang"] = rows.column("lang").take(pa.array(p.doc[at]))
        yield pa.RecordBatch.from_pydict(out)


def _read(batches: Iterable[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The text and number of every phrase whose fingerprint may be wanted, one row a block."""
    for rows, data, offsets in text_blocks(batches, "text", BLOCK):
        for size in (2, 3):
            p, found = _phrases(rows, data, offsets, size, None)
            bit = (p.print & np.uint64(FILTER_BITS - 1)).astype(np.int64)
            p = Phrases(*[x[(wanted[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1] for x in p])
            at, number = _distinct(p)
            text = data.tobytes() if len(at) else b""
            phrase = [b" ".join(text[found.start[w]:found.end[w]] for w in range(first, first + size)).lower() for first in p.word[at].tolist()]
            yield pa.RecordBatch.from_pydict({"print": _signed(p.print[at]), "start": _signed(p.start[at]), "found": pa.array(number),
                                              "phrase": pa.array(phrase, pa.binary()).cast(pa.string()),
                                              "lang": rows.column("lang").take(pa.array(p.doc[at]))})


def _parts(batches: Iterable[pa.RecordBatch], known: str, words: int) -> Iterator[pa.RecordBatch]:
    """Add ``rest``: the fingerprint of a phrase without its first words, whose own fingerprint is in ``known``."""
    for rows in batches:
        whole, first = (np.asarray(rows.column(c)).astype(np.int64).view(np.uint64) for c in ("print", known))
        rest = (whole - first) * np.uint64(pow(INVERSE, words, 1 << 64))
        yield pa.RecordBatch.from_arrays([*rows.columns, _signed(rest)], names=[*rows.schema.names, "rest"])


def _rest(df: DataFrame, known: str, words: int) -> DataFrame:
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    return df.mapInArrow(partial(_parts, known=known, words=words), f"{schema}, rest long")


def _score(left: str, right: str) -> Column:
    return F.expr(f"(cast(1000000 as decimal(38,0)) * a * a) div (cast({left} as decimal(38,0)) * {right})")


def collocations(docs: DataFrame, at_least: int = 10, covered_percent: int = 50, best: int = 2000,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``best`` phrases of two or three words per language, by how they exceed their parts.

    A phrase that occurs ``a`` times, and whose parts after some cut occur ``l`` and ``r`` times,
    scores the whole part of 1,000,000 a a / (l r); the cut of the lowest score counts, the first
    of equal ones. ``n`` counts the language's words. Phrases of two words are left out where one
    of three words covers ``covered_percent`` of them. Texts are cut at punctuation and line ends,
    and no phrase crosses a cut. A null language is ``und``; null and empty texts have no words.
    """
    lang_ = F.coalesce(column(lang), F.lit("und"))
    docs = docs.select(column(text).alias("text"), lang_.alias("lang"), F.xxhash64(lang_).alias("seed"))

    def counted(size: int, frequent: np.ndarray | None) -> DataFrame:
        more = ["lang"] if size == 1 else []
        rows = docs.mapInArrow(partial(_count, size=size, frequent=frequent), COUNTS + ", lang string" * (size == 1))
        return rows.groupBy("print", "start", *more).agg(F.sum("count").alias("a"))

    def bits(df: DataFrame) -> np.ndarray:
        return id_filter(df, F.col("print").bitwiseAND(FILTER_BITS - 1))

    all_words = store(counted(1, None))
    totals = all_words.groupBy("lang").agg(F.sum("a").alias("n"))
    words = all_words.where(F.col("a") >= at_least)
    pairs = store(_rest(counted(2, bits(words)).where(F.col("a") >= at_least), "start", 1))
    triples = store(counted(3, bits(pairs)).where(F.col("a") >= at_least))

    def named(df: DataFrame, key: str, count: str, *more: str) -> DataFrame:
        return df.select(F.col("print").alias(key), F.col("a").alias(count), *more)

    # a pair is one word and another
    two = pairs.join(named(words, "start", "l", "lang"), "start").join(named(words, "rest", "r"), "rest")
    two = two.select("print", "start", "lang", "a", "l", "r", _score("l", "r").alias("score"))
    # a triple is a word and a pair, or a pair and a word
    three = triples.join(pairs.select(F.col("print").alias("start"), F.col("a").alias("l2"), F.col("start").alias("first")), "start")
    three = _rest(three, "start", 2).withColumnRenamed("rest", "last")
    three = store(_rest(three, "first", 1))
    covering = three.select("start", "a").union(three.select("rest", "a")).groupBy("start").agg(F.max("a").alias("longer"))
    two = two.join(covering.withColumnRenamed("start", "print"), "print", "left").where(
        F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True))).drop("longer")
    three = three.join(named(words, "first", "l1", "lang"), "first").join(named(pairs, "rest", "r1"), "rest").join(named(words, "last", "r2"), "last")
    three = three.withColumns({"s1": _score("l1", "r1"), "s2": _score("l2", "r2")})
    later = F.col("s2") < F.col("s1")
    three = three.select("print", "start", "lang", "a", F.when(later, F.col("l2")).otherwise(F.col("l1")).alias("l"),
                         F.when(later, F.col("r2")).otherwise(F.col("r1")).alias("r"), F.least("s1", "s2").alias("score"))

    def leading(df: DataFrame, *by: Column) -> DataFrame:
        order = Window.partitionBy("lang", *by).orderBy(F.desc("score"), F.desc("a"))
        return df.withColumn("place", F.rank().over(order)).where(F.col("place") <= best).drop("place")

    # ranked in parts first, so that no task meets all phrases of a language; ties stay for the text to decide
    chosen = store(leading(leading(two.union(three), F.pmod("print", F.lit(SALTS)))))
    read = docs.mapInArrow(partial(_read, wanted=bits(chosen)), "print long, start long, found long, phrase string, lang string")
    read = read.groupBy("lang", "print", "start", "phrase").agg(F.sum("found").alias("found"))
    # phrases that shared both fingerprints would show here, as texts with fewer occurrences
    read = chosen.join(read, ["lang", "print", "start"]).where("found = a").join(totals, "lang")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = read.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
