"""Removal of repeated substrings against a plain count of all strings."""

import random
from collections import Counter

import pytest

from clinrisk.llm import substrings

SCHEMA = "doc_id long, text string, row string, spans int"


def plain(docs, length):
    data = [(d, (t or "").encode()) for d, t in docs]
    count = Counter(b[k:k + length] for _, b in data for k in range(len(b) - length + 1))
    out = []
    for doc, b in data:
        gone = {i for k in range(len(b) - length + 1) if count[b[k:k + length]] > 1 for i in range(k, k + length)}
        runs = sum(i - 1 not in gone for i in gone)
        out.append((doc, len(b), runs, bytes(c for i, c in enumerate(b) if i not in gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("many", [4096, 1])
def test_matches_a_plain_count(table, monkeypatch, many):
    monkeypatch.setattr(substrings, "MANY", many)
    rng = random.Random(2)
    noise = lambda n: "".join(rng.choices("abcdefgh äé", k=n))
    passage, edge = noise(120), noise(60)
    docs = [(1, None), (2, ""), (3, "short"), (4, passage), (5, noise(50) + passage + noise(80)), (6, noise(90) + passage[10:100]),
            (7, "ab" * 200), (8, "x" * 500), (9, edge), (9, edge), (None, edge + "!"), (10, noise(300)), (11, noise(40) + passage + passage)]
    docs += [(100 + i, noise(70) + passage + noise(70)) for i in range(12)]
    got = substrings.remove_repeats(table([(*d, "x", 1) for d in docs], SCHEMA), length=50).collect()
    assert sorted(((r.doc_id, r.n_bytes, len(r.spans or []), bytes(r.kept)) for r in got), key=str) == plain(docs, 50)


def test_empty_table(table):
    assert substrings.remove_repeats(table([], SCHEMA)).count() == 0
