"""Words of many texts at once: spans and 64-bit hashes, found with array operations.

Texts stay UTF-8 bytes in Arrow buffers. A word is a maximal run of the bytes that a
table of 256 flags allows, so any word rule over ASCII characters can be stated, with
all other characters on one side. A-Z count as a-z in the hashes.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 4096
FILTER_BITS = 1 << 24


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Flags of 256 byte values, true inside the inclusive ranges."""
    flags = np.zeros(256, bool)
    for low, high in ranges:
        flags[low:high + 1] = True
    return flags


ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))


class Words(NamedTuple):
    """Words in text order; ``first[i]:first[i + 1]`` are those of text i."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    parts: "Substrings"


def release_memory() -> None:
    """Give freed memory back to the system: Python workers live on between tasks and stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def text_blocks(batches: Iterable[pa.RecordBatch], column: str,
                block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut Arrow batches into runs of at most 4096 rows with about ``block_bytes`` of text.

    Yields the rows, the text bytes and the offset of each text in them. A longer text is a
    block of its own, and a null text is empty.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column(column)
        if not (pa.types.is_string(text.type) or pa.types.is_binary(text.type)):
            text = text.cast(pa.string())
        _, offsets, data = text.buffers()
        offsets = np.frombuffer(offsets, np.int32)[text.offset:text.offset + len(text) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + block_bytes, "right")) - 1)
            j = min(j, i + BLOCK_ROWS, batch.num_rows)
            yield batch.slice(i, j - i), data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
            i = j
    release_memory()


def text_pairs(batches: Iterable[pa.RecordBatch], left: str, right: str) -> Iterator[tuple]:
    """Cut Arrow batches so that the texts of neither of two columns exceed a block by more than one text.

    Yields the rows, and the bytes and offsets of each column.
    """
    for rows, _, _ in text_blocks(batches, left):
        for part, other, other_offsets in text_blocks([rows], right):
            ((_, data, offsets),) = text_blocks([part], left, 1 << 40)
            yield part, (data, offsets), (other, other_offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=2)
def _letters(fold_case: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[0x41:0x5B] += np.uint64(32)
    return mix((codes + np.uint64(1)) * np.uint64(0xD1342543DE82EF95))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, BASE, np.uint64), np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class Substrings:
    """Hashes of any substrings of one byte array, each in constant time."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        size = 1 << max(BLOCK_BYTES.bit_length(), int(len(data) + 1).bit_length())
        up, self.down = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_letters(fold_case)[data] * up[:len(data)], out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Words of the texts ``data[offsets[i]:offsets[i + 1]]``; they never cross texts."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    parts = Substrings(data, fold_case=True)
    return Words(parts.hash(start, end), start, end, np.searchsorted(start, offsets), parts)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of each text, and where each text's begin.

    A text of fewer words, but not none, has its whole word sequence as its only shingle.
    """
    count = np.diff(words.first)
    number = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    first = np.concatenate([[0], np.cumsum(number)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], number)
    out = np.full(max(0, len(words.hash) - size + 1), size, np.uint64)
    for k in range(size):
        out = out * np.uint64(BASE) + words.hash[k:k + len(out)]
    short = np.flatnonzero(np.repeat(count < size, number))
    out = np.append(out, np.zeros(size, np.uint64))[at]
    length = np.repeat(count, number)[short]
    out[short] = length
    for k in range(size - 1):
        more = short[k < length]
        out[more] = out[more] * np.uint64(BASE) + words.hash[at[more] + k]
    return mix(out), first


def covered(size: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Flags of the positions that lie in any of the spans ``[start, end)``."""
    change = np.bincount(start, minlength=size + 1) - np.bincount(end, minlength=size + 1)
    return np.cumsum(change[:size]) > 0


def runs(flags: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of true flags that don't cross the starts in ``first``, and their number per part."""
    inside = np.zeros(len(flags) + 2, bool)
    inside[1:-1] = flags
    edge = np.zeros(len(flags) + 1, bool)
    edge[first] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return start, end, np.diff(np.searchsorted(start, first))


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow string column of the texts in a byte array."""
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32).tobytes()),
                                       pa.py_buffer(np.ascontiguousarray(data)))


def without(data: np.ndarray, offsets: np.ndarray, removed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts without the flagged bytes."""
    kept = np.concatenate([[0], np.cumsum(~removed)])
    return data[~removed], kept[offsets]


def lists(counts: np.ndarray, values: pa.Array) -> pa.Array:
    """An Arrow list column whose lists have these lengths and take the values in order."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)


def whole_groups(batches: Iterable[pa.RecordBatch], column: str, rows: int) -> Iterator[pa.RecordBatch]:
    """Join sorted batches and cut them between groups, into pieces of about ``rows`` rows."""
    held: list[pa.RecordBatch] = []
    number = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        number += batch.num_rows
        last = batch.column(column)[-1].as_py()
        if number >= rows and held[0].column(column)[0].as_py() != last:
            whole = pa.concat_batches(held)
            cut = int(np.searchsorted(np.asarray(whole.column(column)), last))
            yield whole.slice(0, cut)
            held, number = [whole.slice(cut)], whole.num_rows - cut
    if held:
        yield pa.concat_batches(held)
    release_memory()


def id_filter(ids: DataFrame, bit: Column) -> np.ndarray:
    """Bits of the given ids, 2 MB however many there are; other ids may share them."""
    parts = ids.groupBy(F.bitmap_bucket_number(bit + 1).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit + 1)).alias("bits")).collect()
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for part in parts:
        own = np.frombuffer(part.bits, np.uint8)
        bits[(part.part - 1) * len(own):part.part * len(own)] = own
    return bits


def pick(batches: Iterable[pa.RecordBatch], wanted: np.ndarray, inside: bool) -> Iterator[pa.RecordBatch]:
    """Rows whose bit is in the filter, or those whose bit is not."""
    for batch in batches:
        at = np.asarray(batch.column("bit"))
        yield batch.select([c for c in batch.schema.names if c != "bit"]).filter(pa.array((wanted[at >> 3] >> (at & 7) & 1 == 1) == inside))
