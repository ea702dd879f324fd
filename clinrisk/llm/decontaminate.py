"""Benchmark decontamination: find every test phrase in a corpus with FM-indexes.

Each shard of documents gets an index of its word sequences: the Burrows-Wheeler transform
in a wavelet tree. All phrases are searched backwards at once, occurrences are located by
sampled suffix positions, and overlapping ones merge into spans to remove. Word runs that
lie between words of no phrase, and are shorter than any phrase, cannot hold one and stay
out of the index.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from clinrisk.llm.rows import pack, unpack
from clinrisk.llm.suffixes import sort_by_doubling
from clinrisk.llm.words import (ALPHANUMERIC, covered, find_words, lists, runs, strings, text_blocks,
                                without)

BENCHMARK_BLOCK_CHARS = 8_000_000
SHARD_BYTES = 2 << 20
SPANS = ArrayType(StructType([StructField(n, IntegerType()) for n in ("first_word", "end_word", "start_byte", "end_byte")]))


class WaveletTree:
    """Symbol counts before any position of a sequence, one bit of the symbols per level."""

    def __init__(self, symbols: np.ndarray):
        self.ones, self.zeros = [], []
        self.bits = max(1, int(symbols.max()).bit_length())
        for level in reversed(range(self.bits)):
            bit = (symbols >> level) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]))
            self.zeros.append(len(bit) - int(bit.sum()))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the position paired with it."""
        begin = np.zeros_like(at)
        for level, (ones, zeros) in enumerate(zip(self.ones, self.zeros, strict=True)):
            one = (symbol >> (self.bits - 1 - level)) & 1 == 1
            at = np.where(one, zeros + ones[at], at - ones[at])
            begin = np.where(one, zeros + ones[begin], begin - ones[begin])
        return at - begin


class FMIndex:
    """Search and location of phrases in a sequence of symbols from 2 on, where 1 separates parts."""

    SAMPLE = 8

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0)
        order = sort_by_doubling(text)
        self.last = text[order - 1]
        self.tree = WaveletTree(self.last)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.position = np.where(order % self.SAMPLE == 0, order, -1)

    def search(self, phrases: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of index rows that begin with each phrase; phrases are right-aligned rows."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        for k in range(phrases.shape[1]):
            active = np.flatnonzero((k < length) & (low < high))
            symbol = phrases[active, -1 - k]
            known = symbol < len(self.before) - 1
            high[active[~known]] = low[active[~known]]
            active, symbol = active[known], symbol[known]
            low[active] = self.before[symbol] + self.tree.rank(symbol, low[active])
            high[active] = self.before[symbol] + self.tree.rank(symbol, high[active])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of index rows, stepping left until a sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(active := np.flatnonzero(self.position[rows] < 0)):
            symbol = self.last[rows[active]]
            rows[active] = self.before[symbol] + self.tree.rank(symbol, rows[active])
            steps[active] += 1
        return self.position[rows] + steps


class Phrases:
    """The distinct word windows of benchmark items, and the items that hold each."""

    def __init__(self, ids: list[str], texts: list[str], window: int):
        data = [t.encode("utf-8", "surrogatepass") for t in texts]
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in data])]).astype(np.int64)
        found = find_words(np.frombuffer(b"".join(data), np.uint8), offsets, ALPHANUMERIC)
        self.ids = sorted(set(ids))
        number = {x: i for i, x in enumerate(self.ids)}
        self.vocabulary, symbol = np.unique(found.hash, return_inverse=True)
        holders: dict[tuple[int, ...], set[int]] = {}
        for i, item in enumerate(ids):
            own = (symbol[found.first[i]:found.first[i + 1]] + 2).tolist()
            for k in range(max(min(1, len(own)), len(own) - window + 1)):
                holders.setdefault(tuple(own[k:k + window]), set()).add(number[item])
        self.length = np.array([len(p) for p in holders], np.int64)
        self.rows = np.zeros((len(holders), window), np.int64)
        for i, p in enumerate(holders):
            self.rows[i, window - len(p):] = p
        self.count = np.array([len(x) for x in holders.values()], np.int64)
        self.items = np.array([i for x in holders.values() for i in sorted(x)], np.int64)


def _search(batches: Iterable[pa.RecordBatch], phrases: Phrases, name: str, keep: bool,
            cut: bool) -> Iterator[pa.RecordBatch]:
    """Add the passages and items found; passages of an earlier block of items are in ``spans`` already."""
    for rows, data, offsets in text_blocks(batches, "text", SHARD_BYTES):
        found = find_words(data, offsets, ALPHANUMERIC)
        n = len(found.hash)
        docs = rows.num_rows
        hit, pairs = np.zeros(n, bool), np.zeros(0, np.int64)
        if n and len(phrases.rows):
            symbol = np.searchsorted(phrases.vocabulary, found.hash)
            symbol[symbol == len(phrases.vocabulary)] = 0
            start, end, _ = runs(phrases.vocabulary[symbol] == found.hash, found.first)
            long = end - start >= phrases.length.min()
            start, size = start[long], (end - start)[long]
            if len(start):
                begin = np.cumsum(size + 1) - size - 1
                word = np.repeat(start - begin, size + 1) + np.arange((size + 1).sum())
                symbols = symbol[np.minimum(word, n - 1)] + 2
                symbols[begin + size] = 1
                index = FMIndex(symbols)
                low, high = index.search(phrases.rows, phrases.length)
                times = high - low
                which = np.repeat(np.arange(len(low)), times)
                at = np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times) + low[which]
                at = word[index.locate(at)]
                hit = covered(n, at, at + phrases.length[which])
                doc = np.searchsorted(found.first, at, "right") - 1
                pairs = np.unique(doc * len(low) + which)
                doc, which = pairs // len(low), pairs % len(low)
                first = np.cumsum(phrases.count) - phrases.count
                many = phrases.count[which]
                held = np.repeat(first[which], many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                pairs = np.unique(np.repeat(doc, many) * len(phrases.ids) + phrases.items[held])
        if "spans" in rows.schema.names:
            earlier = rows.column("spans")
            base = np.repeat(found.first[:-1], np.asarray(earlier.value_lengths().fill_null(0)))
            earlier = earlier.flatten()
            hit |= covered(n, base + np.asarray(earlier.field("first_word")), base + np.asarray(earlier.field("end_word")))
        start, end, count = runs(hit, found.first)
        doc = np.repeat(np.arange(docs), count)
        first_byte, end_byte = found.start[start], found.end[end - 1]
        spans = pa.StructArray.from_arrays(
            [pa.array(x, pa.int32()) for x in (start - found.first[doc], end - found.first[doc],
                                               first_byte - offsets[doc], end_byte - offsets[doc])],
            ["first_word", "end_word", "start_byte", "end_byte"])
        items = pa.array(phrases.ids, pa.string()).take(pa.array(pairs % max(1, len(phrases.ids))))
        held = np.bincount(pairs // max(1, len(phrases.ids)), minlength=docs)
        out = {x: rows.column(x) for x in rows.schema.names if x not in ("n_words", "spans") and (keep or x != "text")}
        if cut and len(start):
            cut_text = strings(*without(data, offsets, covered(len(data), first_byte, end_byte)))
            out["text"] = pc.if_else(rows.column("text").is_valid(), cut_text, pa.scalar(None, pa.string()))
        yield pa.RecordBatch.from_pydict(out | {"n_words": pa.array(np.diff(found.first), pa.int64()),
                                                "spans": lists(count, spans), name: lists(held, items)})


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                            item_text: str = "text", window: int = 10, cut: bool = False) -> DataFrame:
    """Every row of ``docs`` with the passages it shares with benchmark items.

    A passage is ``window`` consecutive words of an item, or the whole of a shorter item. The
    text column gives way to ``n_words``, ``spans`` (merged runs of hit words, with their
    bytes) and ``items`` (ids of the items found, as text); with ``cut`` it stays, without the
    passages. The benchmark is searched in blocks of bounded size, one pass over ``docs`` each.

    Null and empty texts have no words and no hits; an empty benchmark hits nothing. A null
    item id counts as the text ``null``, and rows that share an id are one item. Repeated
    documents are judged row by row. Columns of ``docs`` with the new names are replaced.
    """
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("null")).alias("id"),
                             F.col(item_text).alias("text")).where("length(text) > 0")
    chars = items.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / BENCHMARK_BLOCK_CHARS))
    out = pack(docs, without=text, text=text)
    own_fields = list(out.schema.fields)
    found = [f"items_{block}" for block in range(blocks)]
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        phrases = Phrases([r.id for r in own], [r.text for r in own], window)
        last = block == blocks - 1
        fields = [f for f in own_fields if f.name != "text" or cut or not last]
        names = [StructField(name, ArrayType(StringType())) for name in found[:block + 1]]
        fields += [*names[:-1], StructField("n_words", LongType()), StructField("spans", SPANS), names[-1]]
        out = out.mapInArrow(partial(_search, phrases=phrases, name=found[block], keep=cut or not last, cut=cut and last),
                             StructType(fields))
    new = {text: F.col("text")} if cut else {}
    new |= {"n_words": F.col("n_words"), "spans": F.col("spans"), "items": F.array_sort(F.array_distinct(F.concat(*found)))}
    return unpack(out, new)
