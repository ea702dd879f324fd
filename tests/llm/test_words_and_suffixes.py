"""Array helpers against plain Python."""

import random
import re

import numpy as np
import pyarrow as pa

from clinrisk.llm.suffixes import common_prefixes, sort_by_doubling, suffix_array
from clinrisk.llm.words import ALPHANUMERIC, NOT_SPACE, find_words, shingles, text_blocks


def blocks(texts, size=1 << 20):
    return list(text_blocks([pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})], "text", size))


def test_words_match_a_regular_expression():
    texts = ["One two  ONE", None, "", "a-b_c\tÉté 12", "x" * 5000, "  "]
    for size in (10, 1 << 20):
        for flags, pattern in ((ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), (NOT_SPACE, r"[^\x20\x09-\x0D]+")):
            hashes = {}
            for rows, data, offsets in blocks(texts, size):
                found = find_words(data, offsets, flags)
                for i, text in enumerate(rows.column("text").to_pylist()):
                    words = re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
                    own = found.hash[found.first[i]:found.first[i + 1]].tolist()
                    assert len(own) == len(words)
                    for word, value in zip(words, own, strict=True):
                        assert hashes.setdefault(word, value) == value
            assert len(set(hashes.values())) == len(hashes)


def test_short_texts_are_one_shingle():
    ((_, data, offsets),) = blocks(["a b c d", "a b", "", "b a", "a b c d e"])
    found, first = shingles(find_words(data, offsets, NOT_SPACE), 4)
    assert np.diff(first).tolist() == [1, 1, 0, 1, 2]
    assert found[0] == found[3] and len(set(found.tolist())) == 4


def test_suffixes_and_common_prefixes():
    rng = random.Random(3)
    cases = [bytes(rng.choices(b"abc"[:k], k=n)) for n in (1, 2, 3, 9, 40, 80) for k in (1, 2, 3) for _ in range(15)]
    for text in [*cases, b"banana", b"a" * 300 + b"b", b"ab" * 100]:
        data = np.frombuffer(text, np.uint8)
        expected = sorted(range(len(text)), key=lambda i: text[i:])
        order = suffix_array(data)
        assert order.tolist() == expected == sort_by_doubling(data.astype(np.int64)).tolist()
        shared = common_prefixes(data, order, len(text) - np.arange(len(text)))
        for a, b in zip(expected, expected[1:], strict=False):
            n = next((k for k, (x, y) in enumerate(zip(text[a:], text[b:], strict=False)) if x != y), len(text) - max(a, b))
            assert shared[b] == n
