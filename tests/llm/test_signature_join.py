"""Similar documents against all pairs."""

import random

from clinrisk.llm.signature_join import link_similar

SCHEMA = "doc_id long, text string, key string, member int"


def plain(docs, words, percent):
    sets = {}
    for doc, text in docs:
        own = (text or "").lower().split()
        sets[doc] = {tuple(own[k:k + words]) for k in range(max(min(1, len(own)), len(own) - words + 1))}
    group = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d]) for d in sets}


def test_matches_all_pairs(table):
    rng = random.Random(5)
    common = [f"line{i}" for i in range(12)]  # many documents have it
    docs = [(1000, None), (1001, ""), (1002, "two words"), (1003, "Two  WORDS"), (1004, "three")]
    for family in range(6):
        base = [f"f{family}w{i}" for i in range(rng.choice([30, 80, 300]))]
        for copy in range(14):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 4])):
                text[rng.randrange(len(text))] = f"edit{rng.random()}"
            docs.append((family * 100 + copy, " ".join(common * (copy % 2) + text)))
    for words, percent in ((4, 85), (5, 80)):
        got = link_similar(table([(*d, "x", 1) for d in docs], SCHEMA), words=words, percent=percent)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == plain(docs, words, percent)


def test_odd_rows(table):
    rows = [(None, "a b c d e f", "", 0), (7, "a b c d e f", "", 0), (7, "a b c d e f", "", 0), (9, "a b c d e f", "", 0)]
    got = sorted(((r.doc_id, r.component_id) for r in link_similar(table(rows, SCHEMA)).collect()), key=str)
    assert got == [(7, 7), (7, 7), (9, 7), (None, None)]
    assert link_similar(table([], SCHEMA)).count() == 0
