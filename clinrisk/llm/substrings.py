"""Exact removal of long repeated substrings, with suffix arrays.

Every string of ``length`` bytes is filed under the smallest hash of the short grams in it, so
equal strings meet wherever they are. Neighbouring strings under one hash form a stretch, and
equal stretches are kept once, with their number. Each task sorts the suffixes of its
stretches by induction, and strings whose common prefixes are long enough are repeats.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinrisk.llm.passages import smallest
from clinrisk.llm.rows import store
from clinrisk.llm.suffixes import common_prefixes, suffix_array
from clinrisk.llm.words import (FILTER_BITS, Substrings, covered, id_filter, lists, pick, runs, strings, text_blocks,
                                whole_groups, without)

GRAM = 32
LONGEST = 512  # starts in a stretch
TASK_BYTES = 1 << 20
MANY = 4_096  # different stretches under one hash, beyond which their strings are counted one by one
SEPARATOR = 0xFF  # in no UTF-8 text


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts with the same smallest gram.

    Returns the gram's hash, the first start, the end of the last string, and whether the gram
    occurs more than once there, so that the stretch may repeat itself.
    """
    if len(data) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    gram = min(GRAM, length)
    at = np.arange(len(data) - gram + 1)
    place = np.uint64(0xFFFFFF)
    lowest = smallest(Substrings(data).hash(at, at + gram) & ~place | at.astype(np.uint64) & place, length - gram + 1)
    moved = np.concatenate([[0], np.cumsum(lowest[1:] != lowest[:-1])])
    lowest &= ~place
    ends = offsets[1:-1]  # strings don't cross texts
    inside = ~covered(len(data), np.maximum(ends - length + 1, 0), ends)[:len(lowest)]
    new = np.ones(len(lowest), bool)
    new[1:] = (lowest[1:] != lowest[:-1]) | ~inside[:-1]
    new |= ~inside
    first = np.flatnonzero(new)
    new[(np.arange(len(new)) - np.repeat(first, np.diff(np.append(first, len(new))))) % LONGEST == 0] = True
    first = np.flatnonzero(new)
    end = np.append(first[1:], len(new)) + length - 1
    kept = inside[first]
    first, end = first[kept], end[kept]
    return lowest[first], first, end, moved[end - length] > moved[first]


def _file(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches, "text"):
        key, start, end, own = stretches(data, offsets, length)
        text = np.searchsorted(offsets, start, "right") - 1
        yield pa.RecordBatch.from_pydict({
            "key": pa.array(key.view(np.int64)), "content": pa.array(Substrings(data).hash(start, end).view(np.int64)),
            "row": rows.column("row").take(pa.array(text)), "place": pa.array((start - offsets[text]) << 24 | (end - start)), "own": pa.array(own)})


def _shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose key is not theirs alone, or that may repeat themselves; rows come sorted by key."""
    for batch in whole_groups(batches, "key", 50_000):
        key = np.asarray(batch.column("key"))
        same = key[1:] == key[:-1]
        yield batch.filter(pa.array(np.append(same, False) | np.append(False, same) | np.asarray(batch.column("own"))))


def _fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches listed for each text."""
    for rows, data, offsets in text_blocks(batches, "text"):
        parts = rows.column("parts")
        text = np.repeat(np.arange(rows.num_rows), np.asarray(parts.value_lengths()))
        parts = parts.flatten()
        place = np.asarray(parts.field("place"))
        start = offsets[text] + (place >> 24)
        end = start + (place & 0xFFFFFF)
        out = {c: parts.field(c) for c in ("key", "content", "times")}
        yield pa.RecordBatch.from_pydict(out | {"bytes": pa.array([data[a:b].tobytes() for a, b in zip(start, end, strict=True)], pa.binary())})


def repeats(parts: list[bytes], times: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which positions of the parts, joined by separators, start a string that occurs more than once.

    ``times`` is how often each part occurs. Also returns where the parts begin.
    """
    size = np.array([len(p) + 1 for p in parts])
    first = np.concatenate([[0], np.cumsum(size)])
    text = np.frombuffer(bytes([SEPARATOR]).join([*parts, b""]), np.uint8)
    part = np.repeat(np.arange(len(parts)), size)
    left = first[part + 1] - 1 - np.arange(len(text))
    order = suffix_array(text)
    new = common_prefixes(text, order, left)[order] < length
    new[0] = True
    group = np.cumsum(new) - 1
    number = np.bincount(group, times[part[order]] * (left[order] >= length))
    out = np.zeros(len(text), bool)
    out[order] = (number[group] > 1) & (left[order] >= length)
    return out, first


def _tasks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole keys with about ``TASK_BYTES`` of stretches, each stretch once."""
    for batch in whole_groups(batches, "key", 1_000):
        key, content = np.asarray(batch.column("key")), np.asarray(batch.column("content"))
        once = np.append(True, (key[1:] != key[:-1]) | (content[1:] != content[:-1]))  # equal texts fetch a stretch twice
        batch, key = batch.filter(pa.array(once)), key[once]
        size = np.cumsum(np.asarray(pc.binary_length(batch.column("bytes"))).astype(np.int64))
        task = (size // TASK_BYTES)[np.searchsorted(key, key)]
        begin = np.flatnonzero(np.append(True, task[1:] != task[:-1]))
        for i, j in zip(begin, np.append(begin[1:], len(key)), strict=True):
            yield batch.slice(i, j - i)


def _sort(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Per stretch, the spans covered by repeated strings; rows come sorted by key and content."""
    for batch in _tasks(batches):
        found, first = repeats(batch.column("bytes").to_pylist(), np.asarray(batch.column("times")), length)
        at = np.flatnonzero(found)
        start, end, count = runs(covered(len(found), at, at + length), first)
        part = np.repeat(np.arange(len(first) - 1), count)
        yield pa.RecordBatch.from_pydict({"key": batch.column("key").take(pa.array(part)), "content": batch.column("content").take(pa.array(part)),
                                          "low": pa.array(start - first[part]), "high": pa.array(end - first[part])})


def _strings(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Every string of each stretch by its hash."""
    for batch in batches:
        for k in range(batch.num_rows):
            data = np.frombuffer(batch.column("bytes")[k].as_buffer(), np.uint8)
            low = np.arange(len(data) - length + 1)
            same = pa.array(np.full(len(low), k))
            yield pa.RecordBatch.from_pydict({"string": pa.array(Substrings(data).hash(low, low + length).view(np.int64)), "low": pa.array(low)}
                                             | {c: batch.column(c).take(same) for c in ("key", "content", "times")})


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Maximal spans per text; rows come sorted by text and start."""
    for batch in whole_groups(batches, "row", 50_000):
        row, start, end = (np.asarray(batch.column(c)) for c in ("row", "start", "end"))
        text = np.searchsorted(row, row)
        reach = np.maximum.accumulate(end + (text << 32)) - (text << 32)
        new = np.append(True, (row[1:] != row[:-1]) | (start[1:] > reach[:-1]))
        first = np.flatnonzero(new)
        spans = pa.StructArray.from_arrays([pa.array(start[first]), pa.array(reach[np.append(first[1:], len(row)) - 1])], ["start", "end"])
        rows = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
        count = np.diff(np.searchsorted(first, np.append(rows, len(row))))
        yield pa.RecordBatch.from_pydict({"row": pa.array(row[rows]), "spans": lists(count, spans)})


def _keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches, "text"):
        removed = np.zeros(len(data), bool)
        if "spans" in rows.schema.names:
            spans = rows.column("spans")
            base = np.repeat(offsets[:-1], np.asarray(spans.value_lengths().fill_null(0)))
            flat = spans.flatten()
            removed = covered(len(data), base + np.asarray(flat.field("start")), base + np.asarray(flat.field("end")))
        else:
            spans = pa.nulls(rows.num_rows, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        data, kept = without(data, offsets, removed)
        yield pa.RecordBatch.from_pydict({"id": rows.column("id"), "n_bytes": pa.array(np.diff(offsets)), "spans": spans,
                                          "kept": strings(data, kept).view(pa.binary())})


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """Every text without the bytes covered by a ``length``-byte string that also starts anywhere else.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed runs, or null) and ``kept``,
    the remaining bytes. Texts count as UTF-8, strings never cross texts, and overlapping
    repeats inside one text count. All is judged on the texts as they came.

    Null and empty texts keep nothing and lose nothing. Rows that share an id, or have none, are
    texts of their own, so repeated rows of ``length`` bytes or more are removed whole.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    docs = docs.select("id", F.xxhash64("id", "text").alias("row"), "text").withColumn("bit", F.pmod("row", F.lit(FILTER_BITS)))
    filed = docs.select("row", "text").mapInArrow(partial(_file, length=length), "key long, content long, row long, place long, own boolean")
    shared = store(filed.repartition("key").sortWithinPartitions("key").mapInArrow(_shared, filed.schema))
    contents = shared.groupBy("key", "content").agg(F.count("*").alias("times"), F.min(F.struct("row", "place")).alias("first"))
    kinds = contents.groupBy("key").agg(F.count("*").alias("kinds"), F.sum("times").alias("all")).checkpoint()
    # if all stretches under a hash are equal, two at least, every string in them is a repeat; the others are sorted
    unclear = store(contents.join(kinds, "key").where("kinds > 1 or times = 1"))
    wanted = unclear.groupBy("first.row").agg(F.collect_list(F.struct("first.place", "key", "content", "times")).alias("parts"))
    bits = id_filter(unclear.select("first.row"), F.pmod("row", F.lit(FILTER_BITS)))
    some = docs.select("row", "text", "bit").mapInArrow(partial(pick, wanted=bits, inside=True), "row long, text string")
    parts = some.join(wanted, "row").mapInArrow(_fetch, "key long, content long, times long, bytes binary")
    many = kinds.where(F.col("kinds") > MANY).select("key")
    spans = "key long, content long, low long, high long"
    if many.isEmpty():
        found = parts.repartition("key").sortWithinPartitions("key", "content").mapInArrow(partial(_sort, length=length), spans)
    else:
        parts = parts.checkpoint()
        few = parts.join(many, "key", "left_anti").repartition("key").sortWithinPartitions("key", "content")
        each = parts.join(many, "key").dropDuplicates(["key", "content"]).mapInArrow(
            partial(_strings, length=length), "string long, low long, key long, content long, times long")
        often = each.groupBy("string").agg(F.sum("times").alias("n")).where("n > 1").select("string")
        found = few.mapInArrow(partial(_sort, length=length), spans).union(
            each.join(often, "string").select("key", "content", "low", (F.col("low") + length).alias("high")))
    start, size = F.shiftright("place", 24), F.col("place").bitwiseAND(0xFFFFFF)
    whole = shared.join(kinds.where("kinds = 1 and all > 1"), "key").select("row", start.alias("start"), (start + size).alias("end"))
    part = shared.join(found, ["key", "content"]).select("row", (start + F.col("low")).alias("start"), (start + F.col("high")).alias("end"))
    spans = whole.union(part).repartition("row").sortWithinPartitions("row", "start").mapInArrow(
        _merge, "row long, spans array<struct<start: long, end: long>>").checkpoint()
    bits = id_filter(spans, F.pmod("row", F.lit(FILTER_BITS)))
    kind = docs.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    picked = f"id {kind}, row long, text string"
    rest = docs.mapInArrow(partial(pick, wanted=bits, inside=False), picked).mapInArrow(_keep, schema)
    cut = docs.mapInArrow(partial(pick, wanted=bits, inside=True), picked).join(spans, "row", "left").mapInArrow(_keep, schema)
    return rest.union(cut).withColumnRenamed("id", doc_id)
