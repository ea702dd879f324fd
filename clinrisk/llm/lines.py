"""Lines that several documents share, kept up while documents come and go.

An index stores an exact table of references, one row per document and distinct line with a
count of +1 where the document came and -1 where it went, so lines regain their rights when the
documents that had them before are deleted. Lines are filed in shards by hash. Each shard has a
cuckoo filter of the lines that two or more documents hold now; only lines that it knows are looked
up in the exact table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from clinrisk.llm.cuckoo import CuckooFilter
from clinrisk.llm.rows import pack, store, unpack
from clinrisk.llm.words import strings, text_blocks
from clinrisk.sources.store import TableStore

SPACE = b" \t\n\x0b\f\r"
SHORTEST = 10
SHARD_LINES = 200_000
HOT_SHARE = 1000
SALTS = 16
REFERENCES = "key binary, doc_id long, change int"
FILTERS = "shard long, tables array<binary>"


def _line_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of every line that can be shared: its text without outer white space, A-Z as a-z."""
    for rows, data, offsets in text_blocks(batches, "text"):
        text, doc, at, key = data.tobytes(), [], [], []
        for i in range(rows.num_rows):
            for k, line in enumerate(text[offsets[i]:offsets[i + 1]].split(b"\n")):
                line = line.strip(SPACE)
                # a character takes at most four bytes
                if len(line) >= 4 * SHORTEST or len(line) >= SHORTEST and len(line.decode(errors="replace")) >= SHORTEST:
                    doc.append(i)
                    at.append(k)
                    key.append(md5(line.lower(), usedforsecurity=False).digest())  # bytes: only A-Z change
        doc = pa.array(doc, pa.int32())
        yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id").take(doc), "version": rows.column("version").take(doc),
                                          "at": pa.array(at, pa.int32()), "key": pa.array(key, pa.binary())})


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``version`` (a hash of the text), ``at`` and ``key`` of every line that can be shared."""
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("version"))
    return texts.mapInArrow(_line_keys, "doc_id long, version long, at int, key binary")


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard")


def _hashes(rows: pa.Table) -> np.ndarray:
    return np.asarray(rows.column("hash")).astype(np.int64).view(np.uint64)


def _filter(rows: pa.Table) -> CuckooFilter:
    return CuckooFilter(rows.column("tables")[0].as_py() if rows.num_rows else None)


def _changed_filter(changes: pa.Table, filters: pa.Table) -> pa.Table:
    """A shard's filter after lines became shared (``now``) or stopped being so."""
    own, now = _filter(filters), np.asarray(changes.column("now")).astype(bool)
    shard = (changes if changes.num_rows else filters).column("shard")[0].as_py()
    own.remove(_hashes(changes)[~now])
    own.add(_hashes(changes)[now])
    return pa.table({"shard": pa.array([shard], pa.int64()), "tables": pa.array([own.to_bytes()], pa.list_(pa.binary()))})


def _known(keys: pa.Table, filters: pa.Table) -> pa.Table:
    return keys.select(["key"]).filter(pa.array(_filter(filters).contains(_hashes(keys))))


def _without_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the lines whose numbers are listed in ``cut``, with one line break each."""
    for rows, data, offsets in text_blocks(batches, "text"):
        # every line ends at a break or at the end of its text; the text's own end takes no room
        breaks = np.flatnonzero(data == 0x0A)
        inner = np.diff(np.searchsorted(breaks, offsets))
        first = np.concatenate([[0], np.cumsum(inner + 1)])
        end = np.empty(first[-1], np.int64)
        last = first[1:] - 1
        end[last] = offsets[1:]
        is_break = np.ones(first[-1], bool)
        is_break[last] = False
        end[is_break] = breaks + 1
        start = np.empty(first[-1], np.int64)
        start[first[:-1]] = offsets[:-1]
        start[np.flatnonzero(is_break) + 1] = breaks + 1
        cut = rows.column("cut")
        number = np.asarray(cut.value_lengths().fill_null(0))
        dropped = np.zeros(first[-1], bool)
        dropped[np.asarray(cut.flatten()).astype(np.int64) + np.repeat(first[:-1], number)] = True
        change = np.bincount(start[dropped], minlength=len(data) + 1) - np.bincount(end[dropped], minlength=len(data) + 1)
        removed = np.cumsum(change[:len(data)]) > 0
        # where a text's last lines go, so does the break before them
        doc = np.repeat(np.arange(rows.num_rows), np.diff(first))
        kept_last = np.full(rows.num_rows, -1)
        np.maximum.at(kept_last, doc[~dropped], np.flatnonzero(~dropped))
        stray = kept_last[(kept_last >= 0) & (kept_last != last)]
        removed[end[stray] - 1] = True
        kept = np.concatenate([[0], np.cumsum(~removed)])
        yield pa.RecordBatch.from_arrays(
            [rows.column("kept"), strings(data[~removed], kept[offsets]), pa.array(np.diff(first)), pa.array(number.astype(np.int64))],
            names=["kept", "text", "n_lines", "n_dropped"])


def _of_lines(references: DataFrame, keys: DataFrame) -> DataFrame:
    """References of some lines. Those of one line are dealt over several tasks, to each of which its key is sent."""
    salted = keys.select("key", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    own = references.withColumn("salt", F.pmod("doc_id", F.lit(SALTS)).cast("int"))
    return own.join(salted, ["key", "salt"], "left_semi").drop("salt")


class LineIndex:
    """An index of shared lines in a table store."""

    def __init__(self, tables: TableStore):
        self.tables, self.spark = tables, tables.spark

    def _references(self, steps: int | None = None) -> DataFrame:
        """Changes of references up to a step, all by default."""
        entries = [e for e in self.tables.entries("lines") if e.name.startswith("references-")]
        entries = sorted(entries, key=lambda e: e.number)[:steps]
        return self.spark.read.schema(REFERENCES).parquet(*[e.path for e in entries]) if entries else self.spark.createDataFrame([], REFERENCES)

    def _filters(self) -> tuple[DataFrame, int]:
        """The filters of all shards and the number of shards, 0 before the first document."""
        entry = self.tables.latest("lines", "filters")
        if entry is None:
            return self.spark.createDataFrame([], FILTERS), 0
        return self.spark.read.schema(FILTERS).parquet(entry.path), int(entry.digest)

    def add(self, docs: DataFrame) -> None:
        """Take in documents (``doc_id``, ``text``); one that is there already is replaced.

        Documents without an id stay outside, and rows of the same id are one document.
        """
        new = _lines(docs).select("key", "doc_id").distinct().withColumn("change", F.lit(1))
        self._change(new, docs.select("doc_id"))

    def remove(self, ids: DataFrame) -> None:
        """Forget the documents of a column ``doc_id``."""
        self._change(None, ids)

    def _change(self, new: DataFrame | None, ids: DataFrame) -> None:
        before = len([e for e in self.tables.entries("lines") if e.name.startswith("references-")])
        parts = [] if new is None else [new]
        if before:
            held = self._references().groupBy("key", "doc_id").agg(F.sum("change").alias("change")).where("change > 0")
            gone = held.join(ids.select("doc_id").distinct(), "doc_id", "left_semi")
            parts.append(gone.select("key", "doc_id", F.lit(-1).alias("change")))
        if not parts:
            return
        path = self.tables.write(reduce(DataFrame.union, parts), "lines", f"references-{before}")
        made = self.spark.read.schema(REFERENCES).parquet(path)
        changes = made.withColumn("old", F.lit(0))
        if before:
            touched = _of_lines(self._references(), made.select("key").distinct())
            changes = changes.union(touched.withColumn("old", F.col("change")))
        held = changes.groupBy("key", "doc_id").agg(F.sum("change").alias("after"), F.sum("old").alias("before"))
        shared = held.groupBy("key").agg((F.count_if(F.col("after") > 0) > 1).alias("now"), (F.count_if(F.col("before") > 0) > 1).alias("was"))
        turned = store(shared.where("now != was").select("key", F.xxhash64("key").alias("hash"), "now"))
        filters, shards = self._filters()
        if not shards:
            shards = 8
            while shards * SHARD_LINES < turned.count():
                shards *= 2
        rows = turned.withColumn("shard", F.pmod("hash", F.lit(shards))).drop("key")
        filters = rows.groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(_changed_filter, FILTERS)
        self.tables.commit([("lines", f"references-{before}", None, path),
                            ("lines", "filters", None, self.tables.write(filters, "lines", "filters"), str(shards))])

    def shared_lines(self, keys: DataFrame) -> DataFrame:
        """``key``, ``docs`` and ``first`` (the smallest id) of those lines that two or more documents hold now."""
        filters, shards = self._filters()
        if not shards:
            return self.spark.createDataFrame([], "key binary, docs long, first long")
        asked = keys.select("key").distinct().select("key", F.xxhash64("key").alias("hash"), _shard(shards))
        known = asked.groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(_known, "key binary")
        held = _of_lines(self._references(), known).groupBy("key", "doc_id").agg(F.sum("change").alias("change"))
        return held.where("change > 0").groupBy("key").agg(F.count("*").alias("docs"), F.min("doc_id").alias("first")).where("docs > 1")

    def clean(self, docs: DataFrame) -> DataFrame:
        """``docs`` without the lines that an indexed document of a smaller id holds, ``n_lines`` and ``n_dropped``.

        The documents must be in the index. A null text is one empty line. A document without an
        id keeps all its lines. Other columns stay as they are.
        """
        lines = store(_lines(docs.select("doc_id", "text")))
        shared = store(self.shared_lines(lines))
        # At most HOT_SHARE lines are in more than that part of the documents; only these are sent to all tasks.
        hot = F.broadcast(shared.join(shared.agg((F.sum("docs") / HOT_SHARE).alias("many"))).where("docs > many").select("key", "first"))
        rest = shared.join(hot, "key", "left_anti").select("key", "first")
        late = F.col("doc_id") > F.col("first")
        cut = lines.join(hot, "key").where(late).union(lines.join(hot, "key", "left_anti").join(rest, "key").where(late).select("key", *lines.columns[:3], "first"))
        cut = cut.groupBy("doc_id", "version").agg(F.collect_set("at").alias("cut"))
        rows = pack(docs, without="text", text="text", id="doc_id").withColumn("hash", F.xxhash64("text"))
        rows = rows.join(cut, (F.col("id") == F.col("doc_id")) & (F.col("hash") == F.col("version")), "left").select("kept", "text", "cut")
        schema = StructType([rows.schema["kept"], StructField("text", StringType()), StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
        return unpack(rows.mapInArrow(_without_lines, schema), {c: F.col(c) for c in ("text", "n_lines", "n_dropped")})


def drop_shared_lines(docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that one of a smaller id has; the index is built in ``folder``."""
    index = LineIndex(TableStore(docs.sparkSession, folder))
    index.add(docs)
    return index.clean(docs)
