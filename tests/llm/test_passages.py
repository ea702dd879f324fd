"""Near-duplicate passages that the tests plant, and texts to leave alone."""

import random
import sys

import numpy as np
import pyarrow as pa

from clinrisk.llm.passages import _verify, compact_windows, remove_passages, repeated_passages

SCHEMA = "doc_id long, text string, spans string, id int"


def text(rng, n):
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


def test_compact_windows_cover_every_stretch_once():
    rng = np.random.default_rng(1)
    for _ in range(30):
        first = np.cumsum([0, *rng.integers(0, 12, 5)])
        order = rng.permutation(first[-1])
        low, at, high = compact_windows(order, first, 4)
        windows = {int(c): (int(a), int(b)) for a, c, b in zip(low, at, high, strict=True)}
        expected = {}
        for a, b in zip(first, first[1:], strict=False):
            for i in range(a, b):
                for j in range(i + 4, b + 1):
                    c = i + int(order[i:j].argmin())
                    x, y = expected.get(c, (i, j))
                    expected[c] = (min(x, i), max(y, j))
        assert windows == expected


def calls(job):
    """How many functions a job calls."""
    events = []
    sys.setprofile(lambda frame, event, arg: events.append(event))
    try:
        job()
    finally:
        sys.setprofile(None)
    return sum(e in ("call", "c_call") for e in events)


def test_windows_take_no_call_per_token():
    few, many = (np.random.default_rng(2).permutation(n) for n in (100, 10_000))
    assert calls(lambda: compact_windows(many, np.array([0, 10_000]), 4)) < 3 * calls(lambda: compact_windows(few, np.array([0, 100]), 4))


def test_pairs_are_verified_together():
    rng = random.Random(3)

    def pairs(number):
        passages, column = [" ".join(text(rng, 60)) for _ in range(number)], np.arange(number)
        return pa.RecordBatch.from_pydict({
            "id": column + 1000, "source": column, "low": column, "source_low": np.full(number, 5), "source_high": np.full(number, 61),
            "here": passages, "there": [" ".join(text(rng, 5)) + " " + p for p in passages]})

    few, many = pairs(3), pairs(300)
    found = [r for batch in _verify([few], 5, 46, 80) for r in batch.to_pylist()]
    assert found == [{"id": 1000 + i, "start_word": i, "end_word": i + 60, "source": i} for i in range(3)]
    assert calls(lambda: list(_verify([many], 5, 46, 80))) < 3 * calls(lambda: list(_verify([few], 5, 46, 80)))


def test_planted_passages(table):
    rng = random.Random(8)
    passage, other = text(rng, 70), text(rng, 90)
    near = list(other)
    near[40] = "changed"
    docs = {1: text(rng, 100) + passage + text(rng, 20), 2: text(rng, 30) + passage, 3: text(rng, 400), 4: other + text(rng, 9),
            5: text(rng, 60) + near + text(rng, 60), 6: text(rng, 45), 7: passage[:40] + text(rng, 80)}
    docs |= {i: text(rng, 25) + passage + text(rng, 25) for i in range(20, 60)}
    rows = [(i, " ".join(w), "x", 1) for i, w in docs.items()] + [(8, None, "x", 1), (9, "", "x", 1), (None, " ".join(passage), "x", 1)]
    df = table(rows, SCHEMA)
    found = repeated_passages(df).collect()
    spans = {r.doc_id: (r.start_word, r.end_word, r.source_id) for r in found}
    assert set(spans) == {2, 5, *range(20, 60)}
    assert spans[2] == (30, 100, 1) and spans[5][2] == 4
    assert spans[5][0] == 60 and spans[5][1] == 150
    assert all(s == (25, 95, 1) for d, s in spans.items() if d >= 20)
    cut = remove_passages(df, repeated_passages(df))
    assert cut.columns == df.columns and cut.count() == len(rows)
    kept = {r.doc_id: r.text for r in cut.collect()}
    assert kept[2].split() == docs[2][:30] and kept[3] == " ".join(docs[3]) and kept[8] is None


def test_first_document_has_only_part_of_a_passage(table):
    rng = random.Random(3)
    rows = []
    for i in range(0, 240, 3):
        passage = text(rng, 59)
        rows += [(i, " ".join(text(rng, 60) + passage[7:51] + text(rng, 60)), "x", 1), (i + 1, " ".join(text(rng, 60) + passage + text(rng, 60)), "x", 1),
                 (i + 2, " ".join(text(rng, 20) + passage + text(rng, 90)), "x", 1)]
    found = {(r.doc_id, r.source_id) for r in repeated_passages(table(rows, SCHEMA)).collect()}
    assert found == {(i + 2, i + 1) for i in range(0, 240, 3)}


def test_passage_between_lines_of_another_document(table):
    rng = random.Random(5)
    rows = []
    for i in range(0, 240, 3):
        line, passage, other = text(rng, 44), text(rng, 52), text(rng, 44)
        rows += [(i, " ".join(line + text(rng, 52) + other), "x", 1), (i + 1, " ".join(text(rng, 60) + passage + text(rng, 60)), "x", 1),
                 (i + 2, " ".join(line + passage + other), "x", 1)]
    found = {(r.doc_id, r.source_id) for r in repeated_passages(table(rows, SCHEMA)).collect()}
    assert found == {(i + 2, i + 1) for i in range(0, 240, 3)}


def test_empty_table(table):
    assert repeated_passages(table([], SCHEMA)).count() == 0
