"""Packing of documents into training sequences by lexical retrieval.

Documents are dealt to shards by content: each is filed under one of its rare words, the one of
smallest hash, which related documents are likely to share. A shard holds an inverted index of its
words with BM25 weights. A document opens a sequence, and its best unused neighbours follow until
the sequence is full; what does not fit of the last one opens the next sequence. So related
texts share a context, however large the corpus, and only the last sequence of a shard can be short.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinrisk.llm.signature_join import COUNTERS, shingle_counts
from clinrisk.llm.words import ALPHANUMERIC, NOT_SPACE, find_words, shingles, text_blocks

SEQUENCE = 2048
END_OF_TEXT = 1
SHARD_BYTES = 4 << 20
RARE = 256  # occurrences up to which a word counts as rare, and documents that stay together at least
#: How byte-level BPE splits text before merging: contractions, words, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """A byte-level BPE encoder from a ``tokenizers`` JSON file."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    hidden = [b for b in range(256) if b not in shown]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class Neighbours:
    """A BM25 inverted index over the documents of a shard."""

    def __init__(self, word: np.ndarray, doc: np.ndarray, docs: int):
        order = np.argsort(word, kind="stable")  # documents come in order
        word, doc = word[order], doc[order]
        first = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (doc[1:] != doc[:-1])]) if len(word) else [])
        times = np.diff(np.append(first, len(word)))
        word, self.doc = word[first], doc[first]
        size = np.bincount(doc, minlength=docs)
        begin = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]) if len(word) else [])
        held = np.diff(np.append(begin, len(word)))
        rarity = np.repeat(np.log((docs - held + 0.5) / (held + 0.5)), held)
        self.weight = rarity * times * 2.2 / (times + 1.2 * (0.25 + 0.75 * size[self.doc] / max(size.mean(), 1)))
        term = np.repeat(np.arange(len(begin)), held)
        # words in half of the documents or more have no weight, and those of one document no neighbours
        useful = (rarity > 0) & np.repeat(held > 1, held)
        self.doc, self.weight, term = self.doc[useful], self.weight[useful], term[useful]
        self.begin = np.searchsorted(term, np.arange(len(begin) + 1))
        by_doc = np.argsort(self.doc, kind="stable")
        self.terms, self.of = term[by_doc], np.searchsorted(self.doc[by_doc], np.arange(docs + 1))
        self.docs = docs

    def ranked(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share words with the seed, best first."""
        terms = self.terms[self.of[seed]:self.of[seed + 1]]
        begin, number = self.begin[terms], self.begin[terms + 1] - self.begin[terms]
        at = np.repeat(begin - np.cumsum(number) + number, number) + np.arange(number.sum())
        score = np.bincount(self.doc[at], self.weight[at], self.docs) * unused
        found = np.flatnonzero(score > 0)
        return found[np.argsort(-score[found], kind="stable")]


def fill_sequences(length: np.ndarray, index: Neighbours, size: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` that cover every token once."""
    pieces, sequence = [], 0
    start = np.zeros(len(length), np.int64)
    for doc in np.flatnonzero(length >= size).tolist():
        for k in range(int(length[doc]) // size):
            pieces.append((doc, k * size, size, sequence, 0))
            sequence += 1
        start[doc] = length[doc] // size * size
    unused = start < length
    next_doc, seed = 0, -1
    while True:
        if seed < 0:
            while next_doc < len(length) and not unused[next_doc]:
                next_doc += 1
            if next_doc == len(length):
                return pieces
            seed = next_doc
        offset, ahead = 0, iter([seed])
        ranked, first = None, seed
        seed = -1
        while offset < size:
            doc = next(ahead, -1)
            if doc < 0 and ranked is None:
                ranked = index.ranked(first, unused)
                ahead = iter(ranked.tolist())
                continue
            if doc < 0:  # nothing related is left
                while next_doc < len(length) and not unused[next_doc]:
                    next_doc += 1
                if next_doc == len(length):
                    break
                doc = next_doc
            if not unused[doc]:
                continue
            take = min(size - offset, int(length[doc] - start[doc]))
            pieces.append((doc, int(start[doc]), take, sequence, offset))
            start[doc] += take
            offset += take
            if start[doc] < length[doc]:
                seed = doc
            else:
                unused[doc] = False
        sequence += 1


def _file(batches: Iterable[pa.RecordBatch], counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows with the rare word that files them, and over how many parts the rows of that word are spread.

    ``counts`` tells how often words occur, by their hash. Words that occur once bring no documents
    together and count last; without rare words the least frequent ones serve.
    """
    late = np.where(counts > 1, np.clip(np.ceil(np.log2(np.maximum(counts, 1) / RARE)), 0, 14), 15).astype(np.uint64)
    for rows, data, offsets in text_blocks(batches, "text"):
        found, first = shingles(find_words(data, offsets, NOT_SPACE), 1)
        order = late[(found % np.uint64(COUNTERS)).astype(np.int64)] << np.uint64(60) | found & np.uint64(2**60 - 1)
        some = np.flatnonzero(np.diff(first))
        word, parts = np.zeros(rows.num_rows, np.uint64), np.full(rows.num_rows, 1 << 30)  # texts without words go anywhere
        if len(some):
            word[some] = np.minimum.reduceat(order, first[some])
            parts[some] = np.maximum(1, counts[(word[some] % np.uint64(COUNTERS)).astype(np.int64)] // RARE)
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(word.view(np.int64)), pa.array(parts, pa.int64())],
                                         [*rows.schema.names, "word", "parts"])


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join rows to shards of up to twice the usual size; a longer text is a shard of its own."""
    held, size = [], 0
    for rows, data, _ in text_blocks(batches, "text", SHARD_BYTES):
        if held and size + len(data) > 2 * SHARD_BYTES:
            yield pa.concat_batches(held)
            held, size = [], 0
        held.append(rows)
        size += len(data)
    if held:
        yield pa.concat_batches(held)


def _pack(batches: Iterable[pa.RecordBatch], tokenizer: str, size: int) -> Iterator[pa.RecordBatch]:
    sequence = TaskContext.get().partitionId() << 32
    for rows in _shards(batches):
        for pieces in _pack_shard(rows, tokenizer, size, sequence):
            yield pieces
        sequence = pieces.column("sequence_id")[-1].as_py() + 1


def _pack_shard(rows: pa.RecordBatch, tokenizer: str, size: int, shard: int) -> Iterator[pa.RecordBatch]:
    encoder = load_tokenizer(tokenizer)
    special = encoder.special_tokens_set
    ids, words, docs, seen = [], [], [], 0
    for block, data, offsets in text_blocks([rows], "text"):
        for text in block.column("text").to_pylist():
            ids.append(encoder.encode_to_numpy(text or "", allowed_special=special, disallowed_special=()))
        found = find_words(data, offsets, ALPHANUMERIC)
        words.append(found.hash)
        docs.append(seen + np.repeat(np.arange(block.num_rows), np.diff(found.first)))
        seen += block.num_rows
    length = np.array([len(x) + 1 for x in ids])
    first = np.cumsum(length) - length
    end = np.array([END_OF_TEXT], np.uint32)
    tokens = np.concatenate([part for x in ids for part in (x, end)]).astype("<u4")
    pieces = np.array(fill_sequences(length, Neighbours(np.concatenate(words), np.concatenate(docs), len(ids)), size))
    pieces = pieces[np.argsort(pieces[:, 3], kind="stable")]
    for k in range(0, len(pieces), 1000):
        doc, start, count, sequence, offset = pieces[k:k + 1000].T
        begin = first[doc] + start
        yield pa.RecordBatch.from_pydict({
            "id": rows.column("id").take(pa.array(doc)), "start": pa.array(start), "length": pa.array(count),
            "ids": pa.array([tokens[b:b + n].tobytes() for b, n in zip(begin, count, strict=True)], pa.binary()),
            "doc_tokens": pa.array(length[doc]), "sequence_id": pa.array(shard + sequence), "offset": pa.array(offset)})


def pack_documents(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                   size: int = SEQUENCE) -> DataFrame:
    """Pieces of documents that fill sequences of ``size`` tokens.

    Every piece has its document's id, ``start`` (tokens of the document before it), ``length``,
    ``ids`` (unsigned 32-bit little-endian), ``doc_tokens``, ``sequence_id`` and ``offset`` in the
    sequence. ``tokenizer`` is the path of a byte-level BPE file of the ``tokenizers`` library.

    A document ends with token 1, so a null or empty text is that token alone. Rows that share
    an id, or have none, are separate documents. No rows give no pieces.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    total = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    kind = docs.schema["id"].dataType.simpleString()
    filed = docs.mapInArrow(partial(_file, counts=shingle_counts(docs, 1)), f"id {kind}, text string, word long, parts long")
    part = F.pmod(F.xxhash64("id", "text"), "parts")  # documents of a frequent word, or copies, are spread
    shards = filed.repartition(max(1, math.ceil(total / SHARD_BYTES)), "word", part).sortWithinPartitions("word", "id").select("id", "text")
    schema = f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return shards.mapInArrow(partial(_pack, tokenizer=tokenizer, size=size), schema).withColumnRenamed("id", doc_id)
