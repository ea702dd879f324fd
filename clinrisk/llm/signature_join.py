"""Similarity join on word n-grams with signature trees.

Two documents link when the Jaccard similarity of their shingle sets reaches a limit. Linked
sets share one of the first few shingles of each in any common order, so documents meet under
those shingles; an order that puts frequent shingles last keeps the groups small. In each
group a tree over the members holds OR-combined bitmaps and size ranges, and a traversal of
the tree against itself drops every pair of nodes whose largest possible overlap is too small.
What is left is decided on the whole sets.

Copies and near copies would fill groups with pairs, so equal sets are one member, and every
member is first compared with one leader per group. Members that these links already connect
need no further comparison with each other; no component is lost by that.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinrisk.llm.components import connected_components
from clinrisk.llm.rows import store
from clinrisk.llm.words import FILTER_BITS, NOT_SPACE, find_words, id_filter, lists, mix, pick, shingles, text_blocks, text_pairs, whole_groups

COUNTERS = 1 << 18  # of shingle frequencies; their number is fixed, whatever the corpus
PARTS = 64
CELLS, COARSE = 256, 64
FAN_OUT = 8
PAIRS_AT_ONCE = 1 << 16
KNOWN_KEYS = 16


def _frequencies(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(COUNTERS, np.int64)
    for _, data, offsets in text_blocks(batches, "text"):
        found, _ = shingles(find_words(data, offsets, NOT_SPACE), words)
        total += np.bincount((found % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
    yield pa.RecordBatch.from_pydict({"part": pa.array(range(PARTS), pa.int32()),
                                      "counts": pa.array([x.tobytes() for x in np.split(total, PARTS)], pa.binary())})


def _add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch["part"].to_pylist(), batch["counts"], strict=True):
            total[part] = total.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int64)
    if total:
        yield pa.RecordBatch.from_pydict({"part": pa.array(list(total), pa.int32()),
                                          "counts": pa.array([x.tobytes() for x in total.values()], pa.binary())})


def shingle_counts(docs: DataFrame, words: int) -> np.ndarray:
    """How often the shingles of column ``text`` occur, by their hash modulo ``COUNTERS``."""
    counts = docs.mapInArrow(partial(_frequencies, words=words), "part int, counts binary")
    counts = counts.repartition(PARTS, "part").mapInArrow(_add, "part int, counts binary").orderBy("part").collect()
    return np.concatenate([np.frombuffer(r.counts, np.int64) for r in counts]) if counts else np.zeros(COUNTERS)


def _sets(found: np.ndarray, first: np.ndarray, late: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, frequent ones last, and where each text's begin."""
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    key = (found >> np.uint64(4)) | (late[(found % np.uint64(COUNTERS)).astype(np.int64)] << np.uint64(60))
    order = np.lexsort((key, doc))
    found, doc = found[order], doc[order]
    new = np.ones(len(doc), bool)
    new[1:] = (found[1:] != found[:-1]) | (doc[1:] != doc[:-1])
    return found[new], np.searchsorted(doc[new], np.arange(len(first)))


def _names(found: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each set, whatever the order of its shingles."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)])
    return mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _members(batches: Iterable[pa.RecordBatch], words: int, percent: int, late: np.ndarray) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches, "text"):
        n = rows.num_rows
        found, first = _sets(*shingles(find_words(data, offsets, NOT_SPACE), words), late)
        size = np.diff(first)
        doc = np.repeat(np.arange(n), size)
        cells = np.bincount(doc * CELLS + (found >> np.uint64(20)).astype(np.int64) % CELLS, minlength=n * CELLS)
        coarse = np.minimum(cells.reshape(-1, CELLS // COARSE).sum(1), 255).astype(np.uint8).tobytes()
        cells = np.minimum(cells, 255).astype(np.uint8).tobytes()
        needed = np.where(size > 0, size - (percent * size + 99) // 100 + 1, 0)
        early = np.arange(len(found)) - first[doc] < needed[doc]
        yield pa.RecordBatch.from_pydict({
            "id": rows.column("id"), "member": pa.array(_names(found, first), mask=size == 0), "size": pa.array(size, pa.int64()),
            "cells": pa.array([cells[i * CELLS:(i + 1) * CELLS] for i in range(n)], pa.binary()),
            "coarse": pa.array([coarse[i * COARSE:(i + 1) * COARSE] for i in range(n)], pa.binary()),
            "keys": lists(needed, pa.array(found[early].view(np.int64)))})


def _similar(batches: Iterable[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose texts have similar enough shingle sets."""
    late = np.zeros(COUNTERS, np.uint64)
    for rows, *texts in text_pairs(batches, "left", "right"):
        (left, first), (right, begin) = (_sets(*shingles(find_words(*t, NOT_SPACE), words), late) for t in texts)
        size, other = np.diff(first), np.diff(begin)
        pair = np.repeat(np.tile(np.arange(len(size)), 2), np.concatenate([size, other]))
        both = np.concatenate([left, right])
        order = np.lexsort((both, pair))
        both, pair = both[order], pair[order]
        common = np.bincount(pair[1:][(both[1:] == both[:-1]) & (pair[1:] == pair[:-1])], minlength=len(size))
        yield rows.select(["a", "b"]).filter(pa.array(100 * common >= percent * (size + other - common)))


def _leaders(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Keys that several members share: each member with the group's first, and whether their sizes allow a link."""
    for batch in whole_groups(batches, "key", 50_000):
        key, member, size = (np.asarray(batch.column(c)) for c in ("key", "member", "size"))
        once = np.append(True, (key[1:] != key[:-1]) | (member[1:] != member[:-1]))
        key, member, size = key[once], member[once], size[once]
        first = np.searchsorted(key, key)
        many = np.searchsorted(key, key, "right") - first > 2
        near = 100 * np.minimum(size, size[first]) >= percent * np.maximum(size, size[first])
        near &= member != member[first]
        kept = many | near  # in a group of two, only the pair matters
        yield pa.RecordBatch.from_pydict({"key": pa.array(key[kept]), "member": pa.array(member[kept]), "leader": pa.array(member[first][kept]),
                                          "near": pa.array(near[kept]), "many": pa.array(many[kept])})


def _with_partner(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Rows whose group has another member of a size that allows a link; rows come sorted by key and size."""
    for batch in whole_groups(batches, "key", 50_000):
        key, size = np.asarray(batch.column("key")), np.asarray(batch.column("size"))
        near = (key[1:] == key[:-1]) & (100 * size[:-1] >= percent * size[1:])
        yield batch.select(["key", "member", "component"]).filter(pa.array(np.append(near, False) | np.append(False, near)))


def _signature_tree(group: np.ndarray, size: np.ndarray, cells: np.ndarray, component: np.ndarray) -> list[dict]:
    """Levels of a forest, leaves first, with a tree for every group of consecutive rows."""
    bits = np.packbits(cells > 0, axis=1).view(np.uint64)
    levels = [{"group": group, "low": size, "high": size, "bits": bits, "ones": np.bitwise_count(bits).sum(1).astype(np.int64),
               "component": component}]
    while True:
        below = levels[-1]
        begin = np.searchsorted(below["group"], below["group"])
        first = np.flatnonzero((np.arange(len(begin)) - begin) % FAN_OUT == 0)
        component = np.where(np.minimum.reduceat(below["component"], first) == np.maximum.reduceat(below["component"], first),
                             below["component"][first], -1)
        levels.append({"group": below["group"][first], "first": first, "count": np.diff(np.append(first, len(begin))),
                       "low": np.minimum.reduceat(below["low"], first), "high": np.maximum.reduceat(below["high"], first),
                       "bits": np.bitwise_or.reduceat(below["bits"], first), "ones": np.minimum.reduceat(below["ones"], first),
                       "component": component})
        if len(np.unique(levels[-1]["group"])) == len(first):
            return levels


def _similar_pairs(levels: list[dict], cells: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of leaves of different components whose overlap may suffice."""
    roots = np.arange(len(levels[-1]["group"]))
    stack = [(len(levels) - 1, roots, roots)]
    while stack:
        depth, a, b = stack.pop()
        if len(a) > PAIRS_AT_ONCE:
            half = len(a) // 2
            stack += [(depth, a[:half], b[:half]), (depth, a[half:], b[half:])]
            continue
        level = levels[depth]
        common = np.bitwise_count(level["bits"][a] & level["bits"][b]).sum(1).astype(np.int64)
        largest = np.minimum(level["high"][a] - np.maximum(level["ones"][a] - common, 0),
                             level["high"][b] - np.maximum(level["ones"][b] - common, 0))
        # a union is at least the larger set, and at least both sets less their overlap
        union = np.maximum(np.maximum(level["low"][a], level["low"][b]), level["low"][a] + level["low"][b] - largest)
        keep = (100 * largest >= percent * union) & ((level["component"][a] != level["component"][b]) | (level["component"][a] < 0))
        a, b = a[keep], b[keep]
        if not depth:
            apart = np.abs(cells[a].astype(np.int16) - cells[b]).sum(1)
            both = level["low"][a] + level["low"][b]
            near = (100 + percent) * apart <= (100 - percent) * both
            yield a[near], b[near]
        elif len(a):
            wide = level["count"][b]
            number = level["count"][a] * wide
            pair = np.repeat(np.arange(len(a)), number)
            k = np.arange(len(pair)) - np.repeat(np.cumsum(number) - number, number)
            left, right = level["first"][a][pair] + k // wide[pair], level["first"][b][pair] + k % wide[pair]
            once = (left < right) | ((left == right) & (depth > 1))
            stack.append((depth - 1, left[once], right[once]))


def _met_before(a: np.ndarray, b: np.ndarray, key: np.ndarray, keys: pa.ListArray) -> np.ndarray:
    """Whether two rows also share a smaller key, under which they are paired already."""
    count = np.asarray(keys.value_lengths()).astype(np.int64)
    first = np.cumsum(count) - count
    known, number = np.unique(np.asarray(keys.flatten()), return_inverse=True)
    held = np.repeat(np.arange(len(count)), count) * len(known) + number
    pair = np.repeat(np.arange(len(a)), count[a])
    at = np.arange(len(pair)) - np.repeat(np.cumsum(count[a]) - count[a], count[a]) + first[a][pair]
    smaller = known[number[at]] < key[a][pair]
    pair, wanted = pair[smaller], b[pair[smaller]] * len(known) + number[at[smaller]]
    found = held[np.minimum(np.searchsorted(held, wanted), len(held) - 1)] == wanted
    return np.bincount(pair[found], minlength=len(a)) > 0


def _tree_join(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in whole_groups(batches, "key", 50_000):
        key, size = np.asarray(batch.column("key")), np.asarray(batch.column("size"))
        order = np.lexsort((size, key))
        member = np.asarray(batch.column("member"))[order]
        cells = np.frombuffer(b"".join(batch.column("cells").to_pylist()), np.uint8).reshape(-1, CELLS)[order]
        component = np.unique(np.asarray(batch.column("component")), return_inverse=True)[1][order]
        keys, key = batch.column("keys").take(pa.array(order)), key[order]
        group = np.searchsorted(key, key)
        for a, b in _similar_pairs(_signature_tree(group, size[order], cells, component), cells, percent):
            new = ~_met_before(a, b, key, keys)
            a, b = a[new], b[new]
            pairs = np.unique(np.column_stack([np.minimum(member[a], member[b]), np.maximum(member[a], member[b])]), axis=0)
            yield pa.RecordBatch.from_pydict({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})


def _decide(pairs: DataFrame, members: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs of members that are similar enough, by their whole texts."""
    ends = pairs.select("a").union(pairs.select("b")).distinct()
    wanted = members.select("member", "id").join(ends, F.col("member") == F.col("a")).select("member", "id").checkpoint()
    bit = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    texts = docs.withColumn("bit", bit).mapInArrow(partial(pick, wanted=id_filter(wanted, bit), inside=True), "id long, text string")
    texts = wanted.join(texts, "id").select("member", "text")
    whole = pairs.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b")
    return whole.select("a", "b", "left", "right").mapInArrow(partial(_similar, words=words, percent=percent), "a long, b long")


def link_similar(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5,
                 percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Documents link when their sets of ``words``-word shingles have a Jaccard similarity of at
    least ``percent`` / 100; ``component_id`` is the smallest id reachable by links. A text of
    fewer words is one shingle. Null and empty texts have no shingles and are alone, as are
    rows with a null id. Ids are whole numbers; equal sets always link. Rows that share an id
    are compared by the text of any of them.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    counts = shingle_counts(docs, words)
    late = np.clip(np.log2(np.maximum(counts, 1) / max(counts.mean(), 1)), 0, 15).astype(np.uint64)
    found = store(docs.mapInArrow(partial(_members, words=words, percent=percent, late=late),
                                  "id long, member long, size long, cells binary, coarse binary, keys array<long>"))
    members = store(found.where("member is not null and id is not null").groupBy("member").agg(
        F.min("id").alias("id"), F.first("size").alias("size"), F.first("cells").alias("cells"), F.first("coarse").alias("coarse")))
    keys = found.where("id is not null").select("member", "size", F.explode("keys").alias("key")).repartition("key")
    shared = store(keys.sortWithinPartitions("key", "member").mapInArrow(
        partial(_leaders, percent=percent), "key long, member long, leader long, near boolean, many boolean"))
    signature = members.select("member", "size", "cells")
    pairs = shared.where("near").select(F.col("leader").alias("a"), F.col("member").alias("b")).distinct()
    coarse = members.select("member", "size", "coarse")
    pairs = pairs.join(coarse.toDF("a", "size_a", "cells_a"), "a").join(coarse.toDF("b", "size_b", "cells_b"), "b")
    pairs = pairs.mapInArrow(partial(_possible, percent=percent), "a long, b long").checkpoint()
    links = _decide(pairs, members, docs, words, percent).checkpoint()
    known = connected_components(links)
    grouped = shared.where("many").select("key", "member").join(known, F.col("member") == F.col("node"), "left").select(
        "key", "member", F.coalesce("component", "member").alias("component"))
    mixed = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    mixed = grouped.join(mixed.select("key"), "key").join(members.select("member", "size"), "member")
    mixed = store(mixed.select("key", "member", "component", "size").repartition("key").sortWithinPartitions("key", "size").mapInArrow(
        partial(_with_partner, percent=percent), "key long, member long, component long"))
    keys = mixed.groupBy("member").agg(F.slice(F.sort_array(F.collect_list("key")), 1, KNOWN_KEYS).alias("keys"))
    mixed = mixed.join(signature.join(keys, "member"), "member")
    more = mixed.repartition("key").sortWithinPartitions("key").select("key", "member", "size", "cells", "component", "keys")
    more = more.mapInArrow(partial(_tree_join, percent=percent), "a long, b long").distinct()
    more = more.join(pairs, ["a", "b"], "left_anti").checkpoint()
    links = links.union(_decide(more, members, docs, words, percent))
    joined = connected_components(links)
    first = members.select("member", "id").join(joined, F.col("member") == F.col("node"), "left")
    first = first.select("member", "id", F.coalesce("component", "member").alias("component"))
    smallest = first.groupBy("component").agg(F.min("id").alias("component_id"))
    first = first.join(smallest, "component").select("member", "component_id")
    return found.join(first, "member", "left").select(
        F.col("id").alias(doc_id), F.col("size").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))


def _possible(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures allow enough overlap."""
    for batch in batches:
        if not batch.num_rows:
            continue
        left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, COARSE) for c in ("cells_a", "cells_b"))
        apart = np.abs(left.astype(np.int16) - right).sum(1)
        both = np.asarray(batch.column("size_a")) + np.asarray(batch.column("size_b"))
        near = pa.array((100 + percent) * apart <= (100 - percent) * both)
        yield batch.select(["a", "b"]).filter(near)
