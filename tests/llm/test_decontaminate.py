"""Benchmark passages against a plain search."""

import re

import pytest

from clinrisk.llm import decontaminate

ITEMS = "item_id long, text string"
FILLER = " ".join(f"w{i}" for i in range(30))
LONG = " ".join(f"q{i}" for i in range(14))


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())


def plain(docs, items, window):
    out = {}
    for doc, text in docs:
        own = words(text)
        hit, found = set(), set()
        for item, phrase in items:
            phrase = words(phrase)
            for k in range(max(min(1, len(phrase)), len(phrase) - window + 1)):
                part = phrase[k:k + window]
                for i in range(len(own) - len(part) + 1):
                    if own[i:i + len(part)] == part:
                        hit |= set(range(i, i + len(part)))
                        found.add(str(item))
        out[doc] = (len(own), sorted(hit), sorted(found))
    return out


@pytest.mark.parametrize("block", [8_000_000, 20])
def test_matches_a_plain_search(table, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BENCHMARK_BLOCK_CHARS", block)
    items = [(1, LONG), (2, "Short, phrase"), (2, "Short, phrase"), (3, None), (4, ""), (5, " ".join(f"q{i}" for i in range(2, 13)))]
    docs = [(1, f"{FILLER} {LONG.upper()}! {FILLER}"), (2, None), (3, ""), (4, "short phrase short"), (5, FILLER), (6, "phrase"),
            (7, " ".join(f"q{i}" for i in range(9))), (8, f"{LONG} {LONG}"), (9, f"{FILLER} " * 3000 + LONG), (10, "short"), (11, "phrase")]
    found = decontaminate.find_benchmark_passages(table([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, spans string, kept int"),
                                                  table(items, ITEMS))
    assert found.columns == ["doc_id", "kept", "n_words", "spans", "items"]
    got = {r.doc_id: (r.n_words, [i for s in r.spans for i in range(s.first_word, s.end_word)], r["items"]) for r in found.collect()}
    assert got == plain(docs, items, 10)


def test_cut_and_empty_tables(table):
    docs = table([(1, f"before {LONG} after"), (2, "Nothing here.")], "doc_id long, text string")
    cut = decontaminate.find_benchmark_passages(docs, table([(1, LONG)], ITEMS), cut=True)
    assert {r.doc_id: r.text for r in cut.collect()} == {1: "before  after", 2: "Nothing here."}
    assert all(not r.spans for r in decontaminate.find_benchmark_passages(docs, table([], ITEMS)).collect())
    assert decontaminate.find_benchmark_passages(docs.where("false"), table([(1, LONG)], ITEMS)).count() == 0
