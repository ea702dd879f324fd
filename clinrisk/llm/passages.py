"""Near-duplicate passages across documents, found with compact windows.

The tokens of a document are its word shingles. Under a hash function every stretch of
tokens has a smallest one, and the stretches that share it form a compact window: a token
with the range in which no other is smaller, a node of the Cartesian tree over the hashes.
Only windows that hold a passage of the minimum length count. Windows of different documents
whose token, and smallest neighbour under a second hash, agree are joined; the ranges they
agree on are gathered over all hash functions and verified on the tokens themselves.

Every window is first joined with the first document that has its key. That settles most
passages, also those of many documents. Windows with words that no verified passage covers
are then joined with the next documents under their key, with more in every round, until
all words are covered or all earlier documents compared. Keys without such a window are
left out of further rounds. Frequent tokens count as larger
than all others, so lines that many documents have don't bring these together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinrisk.llm.rows import column, pack, store, unpack
from clinrisk.llm.signature_join import COUNTERS, shingle_counts
from clinrisk.llm.words import (FILTER_BITS, NOT_SPACE, covered, find_words, id_filter, mix, pick, runs, shingles, strings, text_blocks,
                                text_pairs, whole_groups, without)

HASHES = 5
PART = ("source", "low", "high", "source_low", "source_high")
RANGES = pa.schema([("id", pa.int64()), ("parts", pa.list_(pa.struct([(name, pa.int64()) for name in PART])))])
PARTS_AT_ONCE = 500  # of a document, sent with its text
BESIDE = 5  # tokens on either side whose smallest completes a window's signature
FREQUENT = 32  # occurrences above the average from which a token counts as frequent
PAIRS_AT_ONCE = 1 << 18
GROWTH = 8  # of the number of documents that a round compares
SHARED = "key long, id long, place long, source long, there long, rank long"
OPEN = "(free >> 16 <= (place >> 16 & 65535) or (free & 65535) < (place & 65535))"  # has a word that no passage covers
AGREEING = "id long, source long, low long, high long, shift long"


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:len(values) - (width - done)], values[width - done:]) if width > done else values


def compact_windows(order: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows ``low <= at < high`` of at least ``width`` tokens in which token ``at`` is smallest.

    ``order`` gives every token a value of its own; ``first`` is where the documents begin.
    """
    if len(order) < width:
        return (np.zeros(0, np.int64),) * 3
    ends = first[1:-1]  # stretches across two documents don't count
    inside = ~covered(len(order), np.maximum(ends - width + 1, 0), ends)[:len(order) - width + 1]
    lowest = np.full(len(order) + width - 1, np.iinfo(order.dtype).max)
    lowest[width - 1:len(order)][inside] = ~smallest(order, width)[inside]
    at = np.flatnonzero(~smallest(lowest, width) == order)  # the largest of the minima around a token is the token itself
    doc = np.searchsorted(first, at, "right") - 1
    new = np.append(True, doc[1:] != doc[:-1])[:len(at)]
    before = _next_smaller(order[at], np.where(new, len(at), np.arange(len(at)) - 1))
    after = _next_smaller(order[at], np.where(np.append(new[1:], True)[:len(at)], len(at), np.arange(len(at)) + 1))
    edge = np.append(at, 0)
    return np.where(before < len(at), edge[before] + 1, first[doc]), at, np.where(after < len(at), edge[after], first[doc + 1])


def _next_smaller(value: np.ndarray, towards: np.ndarray) -> np.ndarray:
    """The nearest smaller value on one side of each, or ``len(value)``; ``towards`` holds the neighbours on that side."""
    value, towards = np.append(value, value.dtype.type(0)), np.append(towards, len(value))
    left = np.arange(len(value) - 1)
    while len(left):
        left = left[value[towards[left]] > value[left]]
        towards[left] = towards[towards[left]]  # all that is passed over is larger
    return towards[:-1]


def _windows(batches: Iterable[pa.RecordBatch], words: int, width: int, late: np.ndarray) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches, "text"):
        tokens, first = shingles(find_words(data, offsets, NOT_SPACE), words)
        beside = np.concatenate([mix(tokens ^ np.uint64(99)), np.full(2 * BESIDE, 2**64 - 1, np.uint64)])
        beside = smallest(np.roll(beside, BESIDE), 2 * BESIDE + 1)
        rank = late[(tokens % np.uint64(COUNTERS)).astype(np.int64)] << np.uint64(60)
        place = np.uint64((1 << len(tokens).bit_length()) - 1)  # of equal tokens the first counts as smaller
        for k in range(HASHES):
            value = mix(tokens + np.uint64(k * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(4) | rank
            low, at, high = compact_windows(value & ~place | np.arange(len(value), dtype=np.uint64), first, width)
            doc = np.searchsorted(first, at, "right") - 1
            near = np.minimum(at - low, 0xFFFF) << 16 | np.minimum(high - at, 0xFFFF)
            yield pa.RecordBatch.from_pydict({"key": pa.array(mix(value[at] ^ beside[at]).view(np.int64)),
                                              "id": rows.column("id").take(pa.array(doc)),
                                              "place": pa.array((at - first[doc]) << 32 | near)})


def _shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows whose key an earlier document has, with the first such document's window; rows come sorted.

    ``rank`` counts the windows before each under its key.
    """
    last, number = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        key, doc, place = (np.asarray(batch.column(c)) for c in ("key", "id", "place"))
        first = np.searchsorted(key, key)
        source, there = doc[first], place[first]
        same = first == 0 if last is not None and last[0] == key[0] else np.zeros(len(key), bool)
        if same[0]:
            source[same], there[same] = last[1:]
        last = key[-1], source[-1], there[-1]
        other = source != doc
        before = np.cumsum(other) - other
        rank = before - before[first] + same * number
        number = int(rank[-1] + other[-1])
        yield pa.RecordBatch.from_pydict({name: pa.array(c[other]) for name, c in
                                          zip(("key", "id", "place", "source", "there", "rank"), (key, doc, place, source, there, rank), strict=True)})


def _agreed(doc: np.ndarray, here: np.ndarray, source: np.ndarray, there: np.ndarray, free: np.ndarray | None = None,
            least: int = 0) -> pa.RecordBatch:
    """The ranges two windows agree on; with ``free``, those of ``least`` tokens that reach a word not covered yet."""
    before = np.minimum(here >> 16 & 0xFFFF, there >> 16 & 0xFFFF)
    after = np.minimum(here & 0xFFFF, there & 0xFFFF)
    rows = pa.RecordBatch.from_pydict({
        "id": pa.array(doc), "source": pa.array(source), "low": pa.array((here >> 32) - before),
        "high": pa.array((here >> 32) + after), "shift": pa.array((there >> 32) - (here >> 32))})
    return rows if free is None else rows.filter(pa.array((before + after >= least) & ((free >> 16 <= before) | ((free & 0xFFFF) < after))))


def _agreeing(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _agreed(*(np.asarray(batch.column(c)) for c in ("id", "place", "source", "there")))


def _open(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows with ``free``: how far the next words to the left and right are that no passage covers.

    Rows come sorted by document. Those without a key are passages, from ``place`` to ``there``.
    """
    for ready in whole_groups(batches, "id", 50_000):
        passage = np.asarray(ready.column("key").is_null())
        doc, place = np.asarray(ready.column("id")), np.asarray(ready.column("place"))
        end = np.where(passage, np.asarray(ready.column("there").fill_null(0)), (place >> 32) + (place & 0xFFFF))
        first = np.flatnonzero(np.append(True, doc[1:] != doc[:-1]))
        size = np.maximum.reduceat(end, first)
        base = np.repeat(np.cumsum(size) - size, np.diff(np.append(first, len(doc))))
        done = covered(size.sum(), (base + place)[passage], (base + end)[passage])
        words = np.arange(len(done))
        left = np.maximum.accumulate(np.where(done, -0xFFFF, words))
        right = np.minimum.accumulate(np.where(done, len(done) + 0xFFFF, words)[::-1])[::-1]
        at = (base + (place >> 32))[~passage]
        free = np.minimum(at - left[at], 0xFFFF) << 16 | np.minimum(right[at] - at, 0xFFFF)
        rows = ready.filter(pa.array(~passage))
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(free)], [*rows.schema.names, "free"])


def _others(batches: Iterable[pa.RecordBatch], begin: int, end: int, least: int) -> Iterator[pa.RecordBatch]:
    """Join windows with words not covered yet with those of earlier documents, from the ``begin``-th to the ``end``-th under the key.

    Rows come sorted by key and rank: all from ``begin`` to ``end``, later ones if not covered. A passage makes windows agree on ``least`` tokens or more.
    """
    for ready in whole_groups(batches, "key", 50_000):
        key, doc, place, source, there, rank, free = (
            np.asarray(ready.column(c)) for c in ("key", "id", "place", "source", "there", "rank", "free"))
        new = np.append(True, (key[1:] != key[:-1]) | (doc[1:] != doc[:-1]))
        group, own = np.searchsorted(key, key), np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
        if not begin:  # the first document of all may have been passed over
            yield _agreed(doc, place, source, there, free, least)
        number = np.minimum(end, rank[own]) - begin
        left = np.flatnonzero((number > 0) & ((free >> 16 <= (place >> 16 & 0xFFFF)) | ((free & 0xFFFF) < (place & 0xFFFF))))
        for part in np.split(left, np.flatnonzero(np.diff(np.cumsum(number[left]) // PAIRS_AT_ONCE)) + 1):
            count = number[part]
            row = np.repeat(part, count)
            other = np.arange(len(row)) - np.repeat(np.cumsum(count) - count - group[part], count)
            yield _agreed(doc[row], place[row], doc[other], place[other], free[row], least)


def _ranges(batches: Iterable[pa.RecordBatch], width: int, every: bool) -> Iterator[pa.RecordBatch]:
    """Per document, ranges of at least ``width`` tokens to compare with its sources; rows come sorted by document.

    Sources that agree most come first, and others, unless ``every`` one is wanted, only where those have not been joined.
    """
    for ready in whole_groups(batches, "id", 50_000):
        doc, source, low, high, shift = (np.asarray(ready.column(c)) for c in ("id", "source", "low", "high", "shift"))
        out: dict[str, list] = {"id": [], "parts": []}
        begin = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]]))
        for i, j in zip(begin, np.append(begin[1:], len(doc)), strict=True):
            sources, number = np.unique(source[i:j], return_counts=True)
            done = np.zeros(high[i:j].max() + 1, bool)
            parts = []
            for s in sources[np.argsort(-number, kind="stable")]:
                own = i + np.flatnonzero(source[i:j] == s)
                missing = np.concatenate([[0], np.cumsum(~done)])
                own = own[missing[high[own]] > missing[low[own]]]
                own = own[np.argsort(low[own], kind="stable")]
                if not len(own):
                    continue
                reach = np.maximum.accumulate(high[own])
                first = np.flatnonzero(np.concatenate([[True], low[own][1:] > reach[:-1]]))
                for a, b in zip(first, np.append(first[1:], len(own)), strict=True):
                    part = own[a:b]
                    done[low[part[0]]:reach[b - 1]] = not every
                    if reach[b - 1] - low[part[0]] >= width:
                        parts.append({"source": s, "low": low[part[0]], "high": reach[b - 1], "source_low": max(0, (low[part] + shift[part]).min()),
                                      "source_high": (high[part] + shift[part]).max()})
            for k in range(0, len(parts), PARTS_AT_ONCE):
                out["id"].append(doc[i])
                out["parts"].append(parts[k:k + PARTS_AT_ONCE])
        if out["id"]:
            yield pa.RecordBatch.from_pydict(out, RANGES)


def _needed(width: int, percent: int) -> int:
    """How many of ``width`` tokens must be common."""
    return -(-2 * width * percent // (100 + percent))


def _pieces(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """The text of every range to compare, so that only that goes to the source's text."""
    for rows, data, offsets in text_blocks(batches, "text"):
        found, text = find_words(data, offsets, NOT_SPACE), data.tobytes()
        parts = rows.column("parts")
        doc = np.repeat(np.arange(rows.num_rows), np.asarray(parts.value_lengths()))
        source, low, high, source_low, source_high = (np.asarray(parts.flatten().field(c)) for c in PART)
        high = np.minimum(high, np.diff(found.first)[doc] - words + 1)
        full = np.flatnonzero(high > low)
        start, end = found.start[(found.first[doc] + low)[full]], found.end[(found.first[doc] + high + words - 2)[full]]
        here = pa.array([text[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)], pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_pydict({"id": rows.column("id").take(pa.array(doc[full])), "source": pa.array(source[full]), "low": pa.array(low[full]),
                                          "source_low": pa.array(source_low[full]), "source_high": pa.array(source_high[full]), "here": here})


def _verify(batches: Iterable[pa.RecordBatch], words: int, width: int, percent: int) -> Iterator[pa.RecordBatch]:
    needed = _needed(width, percent)
    for rows, *texts in text_pairs(batches, "here", "there"):
        (here, first), (there, begin) = (shingles(find_words(*t, NOT_SPACE), words) for t in texts)
        low, source_low, source_high = (np.asarray(rows.column(c)) for c in ("low", "source_low", "source_high"))
        pair, other = (np.repeat(np.arange(rows.num_rows), np.diff(f)) for f in (first, begin))
        at = np.arange(len(there)) - begin[other]
        near = (at >= source_low[other]) & (at < source_high[other])
        own = mix(np.arange(rows.num_rows, dtype=np.uint64) + np.uint64(1))  # tokens of different pairs must not meet
        common = np.asarray(pc.is_in(pa.array(here ^ own[pair]), pa.array(there[near] ^ own[other[near]])))
        total = np.concatenate([[0], np.cumsum(common)])
        enough = np.flatnonzero(total[width:] - total[:-width] >= needed)
        enough = enough[enough + width <= first[pair[enough] + 1]]
        start, end, _ = runs(covered(len(here), enough, enough + width), first)
        if len(start):
            hits, pair = np.flatnonzero(common), pair[start]
            start, end = hits[np.searchsorted(hits, start)], hits[np.searchsorted(hits, end) - 1]
            yield pa.RecordBatch.from_pydict({
                "id": rows.column("id").take(pa.array(pair)), "start_word": pa.array(low[pair] + start - first[pair]),
                "end_word": pa.array(low[pair] + end - first[pair] + words), "source": rows.column("source").take(pa.array(pair))})


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80,
                      min_words: int = 50) -> DataFrame:
    """Passages that an earlier document, by id, also has: ``doc_id``, ``start_word``, ``end_word``, ``source_id``.

    Every ``min_words`` words of a passage share at least ``percent`` / 100 of their
    ``words``-word shingles with the source, by Jaccard similarity. Words are split at white
    space. Ids are whole numbers; rows that share one are one document, and rows without one
    take no part. Null, empty and shorter texts have no passages. A passage that several
    earlier documents have can come with more than one of them.
    """
    width = min_words - words + 1
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    counts = shingle_counts(docs, words)
    late = np.clip(np.ceil(np.log2(np.maximum(counts, 1) / (counts.mean() + FREQUENT))), 0, 15).astype(np.uint64)
    windows = docs.mapInArrow(partial(_windows, words=words, width=width, late=late), "key long, id long, place long")
    shared = store(windows.repartition("key").sortWithinPartitions("key", "id", "place").mapInArrow(_shared, SHARED))
    compare = partial(_compare, docs=docs, words=words, width=width, percent=percent)
    found = store(compare(shared.mapInArrow(_agreeing, AGREEING), every=False))
    begin, end = 0, GROWTH
    bit = F.pmod(F.xxhash64("key"), F.lit(FILTER_BITS))
    while True:
        done = found.select(F.lit(None).cast("long"), "id", "start_word", "source", F.col("end_word") - (words - 1), F.lit(0).cast("long"))
        left = store(shared.union(done).repartition("id").sortWithinPartitions("id").mapInArrow(_open, f"{SHARED}, free long"))
        keys = id_filter(left.where(OPEN).where((F.col("rank") > begin) | F.lit(begin == 0)).select("key"), bit)
        if not keys.any():
            break
        left = left.withColumn("bit", bit)
        wanted = partial(pick, wanted=keys, inside=True)
        near = left.where((F.col("rank") < end) | F.expr(OPEN)).mapInArrow(wanted, f"{SHARED}, free long")
        near = near.repartition("key").sortWithinPartitions("key", "rank")
        others = near.mapInArrow(partial(_others, begin=begin, end=end, least=_needed(width, percent)), AGREEING)
        found = found.union(store(compare(others, every=True)))
        shared = left.where(F.col("rank") >= end).drop("free").mapInArrow(wanted, SHARED)
        begin, end = end, end * GROWTH
    return found.distinct().withColumnsRenamed({"id": doc_id, "source": "source_id"})


def _compare(agreeing: DataFrame, docs: DataFrame, words: int, width: int, percent: int, every: bool) -> DataFrame:
    """Passages in the ranges on which windows agree, verified on the texts."""
    part = ", ".join(f"{name}: long" for name in PART)
    ranges = store(agreeing.repartition("id").sortWithinPartitions("id").mapInArrow(
        partial(_ranges, width=width, every=every), f"id long, parts array<struct<{part}>>"))
    bit = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))

    def texts(ids: DataFrame) -> DataFrame:
        return docs.withColumn("bit", bit).mapInArrow(partial(pick, wanted=id_filter(ids, bit), inside=True), "id long, text string")

    pieces = ranges.join(texts(ranges.select("id")), "id").select("id", "parts", "text").mapInArrow(
        partial(_pieces, words=words), "id long, source long, low long, source_low long, source_high long, here string")
    sources = texts(ranges.select(F.explode("parts.source").alias("id"))).toDF("source", "there")
    return pieces.join(sources, "source").select("id", "source", "low", "source_low", "source_high", "here", "there").mapInArrow(
        partial(_verify, words=words, width=width, percent=percent), "id long, start_word long, end_word long, source long")


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches, "text"):
        spans = rows.column("spans")
        found = find_words(data, offsets, NOT_SPACE)
        base = np.repeat(found.first[:-1], np.asarray(spans.value_lengths().fill_null(0)))
        spans = spans.flatten()
        start, end = (base + np.asarray(spans.field(c)) for c in ("start_word", "end_word"))
        out = {name: rows.column(name) for name in rows.schema.names if name != "spans"}
        if len(start):
            text = strings(*without(data, offsets, covered(len(data), found.start[start], found.end[end - 1])))
            out["text"] = pc.if_else(rows.column("text").is_valid(), text, pa.scalar(None, pa.string()))
        yield pa.RecordBatch.from_pydict(out)


def remove_passages(docs: DataFrame, passages: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the words of the given passages; documents with none stay as they are."""
    spans = store(passages.groupBy(F.col(doc_id).alias("id")).agg(F.collect_list(F.struct("start_word", "end_word")).alias("spans")))
    bit = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    packed = pack(docs, without=text, id=doc_id, text=text)
    picked = partial(pick, wanted=id_filter(spans.select(F.col("id").cast(packed.schema["id"].dataType)), bit))
    rest, some = (packed.withColumn("bit", bit).mapInArrow(partial(picked, inside=x), packed.schema) for x in (False, True))
    cut = some.join(spans, "id", "left").select("kept", "text", "spans").mapInArrow(
        _cut, StructType([packed.schema["kept"], packed.schema["text"]]))
    both = rest.select("kept", "text").union(cut)
    return unpack(both, {text: F.col("text")}).select([column(c) for c in docs.columns])
