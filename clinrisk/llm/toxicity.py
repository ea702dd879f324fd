"""Toxicity scores from gradient-boosted trees over dense text features.

The features are densities of a lexicon of abusive words, how close those words stand to
second-person words, and the rates of capitals, punctuation and obfuscated spellings. The
lexicon is learned from labelled texts: every word, and every beginning of longer words, has
the numbers of toxic and of clean texts that hold it. Training rows leave themselves out of these numbers, so the trees meet
the same evidence as on new texts. Isotonic regression on texts that the trees have not
seen turns their output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from clinrisk.llm.rows import pack, unpack
from clinrisk.llm.words import ALPHANUMERIC, Words, byte_set, find_words, lists, text_blocks

#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = ["you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
                 "tu", "toi", "ton", "ta", "tes", "vous", "votre", "vos", "tú", "ti", "tus", "usted", "ustedes", "vosotros"]
SAMPLE_ROWS = 20_000
LEXICON_WORDS = 20_000
NEAR_WORDS = 5
STEM_BYTES = 4
FEATURES = 11

CAPITAL = byte_set((0x41, 0x5A))
LETTER = byte_set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
PUNCTUATION = byte_set((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
DISGUISE = byte_set((0x30, 0x39), (0x24, 0x24), (0x2A, 0x2A), (0x40, 0x40))


class Lexicon:
    """Word hashes with the numbers of toxic and clean texts that hold them."""

    def __init__(self, rows: list, toxic: int, clean: int):
        order = np.argsort(np.array([r.word for r in rows], np.int64).view(np.uint64))
        self.hash = np.array([r.word for r in rows], np.int64).view(np.uint64)[order]
        self.toxic = np.array([r.toxic for r in rows], np.int64)[order]
        self.clean = np.array([r.clean for r in rows], np.int64)[order]
        self.share = toxic / (toxic + clean)

    def weight(self, word: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
        """Log ratio of toxic texts among those with the word to those among all, drawn to 0 for rare words.

        ``toxic`` and ``clean`` are subtracted first: the text's own part in the numbers.
        """
        t, c = self.toxic[word] - toxic, self.clean[word] - clean
        return np.log((t + 5 * self.share) / (t + c + 5) / self.share)


def _entries(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """What is looked up in the lexicon: words and the first bytes of longer ones, each with its word's number."""
    long = np.flatnonzero(found.end - found.start > STEM_BYTES)
    stem = found.parts.hash(found.start[long], found.start[long] + STEM_BYTES) ^ np.uint64(1)
    return np.concatenate([found.hash, stem]), np.concatenate([np.arange(len(found.hash)), long])


def _distinct_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches, "text"):
        found = find_words(data, offsets, ALPHANUMERIC)
        word, at = _entries(found)
        doc = np.searchsorted(found.first, at, "right") - 1
        order = np.lexsort((word, doc))
        doc, word = doc[order], word[order]
        new = np.ones(len(doc), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (word[1:] != word[:-1])
        yield pa.RecordBatch.from_pydict({"word": pa.array(word[new].view(np.int64)),
                                          "label": rows.column("label").take(pa.array(doc[new]))})


def _features(batches: Iterable[pa.RecordBatch], lexicon: Lexicon, keep_text: bool) -> Iterator[pa.RecordBatch]:
    readers = "\n".join(SECOND_PERSON).encode()
    second = find_words(np.frombuffer(readers, np.uint8), np.array([0, len(readers)]), ALPHANUMERIC).hash
    for rows, data, offsets in text_blocks(batches, "text"):
        n = rows.num_rows
        found = find_words(data, offsets, ALPHANUMERIC)
        words = np.maximum(np.diff(found.first), 1)
        entry, at = _entries(found)
        word = np.minimum(np.searchsorted(lexicon.hash, entry), max(len(lexicon.hash) - 1, 0))
        known = np.flatnonzero(lexicon.hash[word] == entry) if len(lexicon.hash) else np.zeros(0, np.int64)
        at, word = at[known], word[known]
        doc = np.searchsorted(found.first, at, "right") - 1
        own = np.asarray(rows.column("label")).astype(np.int64)[doc] if "label" in rows.schema.names else None
        weight = lexicon.weight(word, 0 if own is None else own, 0 if own is None else 1 - own)
        strong = weight > 0.7
        near = np.concatenate([[0], np.cumsum(np.isin(found.hash, second))])
        close = near[np.minimum(at + NEAR_WORDS + 1, found.first[doc + 1])] > near[np.maximum(at - NEAR_WORDS, found.first[doc])]
        columns = [np.bincount(doc, strong, n) / words, np.bincount(doc, np.maximum(weight, 0), n) / words,
                   np.bincount(doc, strong & close, n) / np.maximum(np.bincount(doc, strong, n), 1)]
        pair, first = np.unique(doc * max(len(lexicon.hash), 1) + word, return_index=True)
        doc, weight = doc[first], weight[first]
        order = np.lexsort((-weight, doc))
        doc, weight = doc[order], weight[order]
        place = np.arange(len(doc)) - np.searchsorted(doc, doc)
        for k in range(3):
            best = np.zeros(n)
            best[doc[place == k]] = weight[place == k]
            columns.append(best)
        size = np.maximum(np.diff(offsets), 1)
        letters = LETTER[data]
        hidden = np.zeros(len(data), bool)
        hidden[1:-1] = DISGUISE[data[1:-1]] & letters[:-2] & letters[2:]
        filled = offsets[1:] > offsets[:-1]  # a text's first and last byte have no neighbour on one side
        hidden[offsets[:-1][filled]] = hidden[offsets[1:][filled] - 1] = False
        for flags in (CAPITAL[data], PUNCTUATION[data], data == 0x21, hidden):
            total = np.concatenate([[0], np.cumsum(flags)])
            columns.append((total[offsets[1:]] - total[offsets[:-1]]) / size)
        columns.append(np.log(words))
        values = pa.array(np.column_stack(columns).ravel())
        kept = {x: rows.column(x) for x in rows.schema.names if keep_text or x != "text"}
        yield pa.RecordBatch.from_pydict(kept | {"features": lists(np.full(n, FEATURES), values)})


def _with_features(df: DataFrame, lexicon: Lexicon, keep_text: bool = False) -> DataFrame:
    schema = StructType([f for f in df.schema.fields if keep_text or f.name != "text"] + [StructField("features", ArrayType(DoubleType()))])
    out = df.mapInArrow(partial(_features, lexicon=lexicon, keep_text=keep_text), schema)
    return out.withColumn("features", array_to_vector("features"))


def score_toxicity(docs: DataFrame, labelled: DataFrame, text: str = "text", label: str = "toxic",
                   sample_rows: int = SAMPLE_ROWS, keep_text: bool = False) -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1 in place of the text, or before it: the likelihood of label 1.

    ``labelled`` has texts with labels 0 and 1. About ``sample_rows`` of them, chosen by a hash
    of the text, train the model; copies count once. Every text of ``docs`` is scored whole.

    Null labels are left out. Null and empty texts are scored by their features, which are all
    0. If the labels are not of both kinds, every score is their mean, or 0 without labels. A column
    ``score`` of ``docs`` is replaced.
    """
    known = labelled.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(label).cast("int").alias("label"))
    known = known.where("label in (0, 1)")
    share = sample_rows / max(known.count(), 1)
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * share))
    known = known.groupBy("text").agg(F.max("label").alias("label")).checkpoint()
    number = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    toxic, clean = number.get(1, 0), number.get(0, 0)
    if not toxic or not clean:
        return (docs if keep_text else docs.drop(text)).withColumn("score", F.lit(float(bool(toxic))))
    docs = pack(docs, without=text, text=text)
    words = known.mapInArrow(_distinct_words, "word long, label int").groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    ratio = (F.col("toxic") + 5 * toxic / (toxic + clean)) / (F.col("toxic") + F.col("clean") + 5)
    words = words.where("toxic >= 2").where(ratio > 1.3 * toxic / (toxic + clean))
    lexicon = Lexicon(words.orderBy(ratio.desc(), "word").limit(LEXICON_WORDS).collect(), toxic, clean)
    train = _with_features(known.withColumn("fit", F.pmod(F.xxhash64("text", F.lit(1)), F.lit(4)) > 0), lexicon)
    train = train.withColumn("label", F.col("label").cast("double")).checkpoint()
    fit = train.where("fit")
    if fit.agg(F.countDistinct("label")).first()[0] < 2:
        fit = train
    trees = GBTClassifier(maxIter=20, maxDepth=3, minInstancesPerNode=2, seed=1).fit(fit.coalesce(4))

    def raised(df: DataFrame) -> DataFrame:
        return trees.transform(df).withColumn("raw", vector_to_array("probability")[1])

    unseen = raised(train.where("not fit"))
    if unseen.agg(F.countDistinct("label")).first()[0] < 2:
        unseen = raised(train)
    steps = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="calibrated").fit(unseen.select("raw", "label"))
    out = steps.transform(raised(_with_features(docs, lexicon, keep_text)))
    score = 0.95 * F.col("calibrated") + 0.05 * F.col("raw")  # keeps the order inside a step
    return unpack(out, {"score": F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0))} | ({text: F.col("text")} if keep_text else {}))
