"""Shared lines against a plain count, and an index that documents join and leave. All texts are made up."""

import random
import tempfile

import numpy as np
import pytest

from clinrisk.llm.cuckoo import CuckooFilter
from clinrisk.llm.lines import SPACE, LineIndex, drop_shared_lines
from clinrisk.sources.store import TableStore

DOCS = "doc_id long, n_lines string, text string, kept int"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def expected(docs):
    """Per document: kept text, lines and dropped lines, by counting."""
    def key(line):
        line = lower(line.strip(SPACE.decode()))
        return line if len(line) >= 10 else None

    holders = {}
    for i, text in docs:
        for line in (text or "").split("\n"):
            if i is not None and key(line):
                holders.setdefault(key(line), set()).add(i)
    out = []
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or not key(x) or min(holders[key(x)]) == i]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def cases():
    rng = random.Random(3)
    pool = [f"a common line number {i}" for i in range(40)] + ["short", "", "  ", "ÄÖ ünïcode line", "x" * 3000]
    docs = [(i, "\n".join(rng.choice([str.upper, str.title, lambda s: f" \t{s} "])(rng.choice(pool)) if rng.random() < 0.7 else f"own {i} {rng.random()}"
                          for _ in range(rng.randrange(1, 9)))) for i in rng.sample(range(-20, 400), 200)]
    docs += [(900, None), (901, ""), (902, "\n"), (903, "\n\n"), (None, pool[0]), (904, "\n".join([pool[0]] * 5000)), (905, f"{pool[0]}\n\n"),
             (906, f"\n{pool[0]}"), (907, pool[0]), (907, pool[0]), (907, f"other text\n{pool[1]}"), (908, "under ten\nunder ten"), (909, "exactly 10\n"), (910, "EXACTLY 10")]
    return docs


def found(df):
    return sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in df.collect()), key=str)


def test_lines_kept_equal_a_count(table, tmp_path):
    docs = cases()
    got = drop_shared_lines(table([(i, "old", t, 1) for i, t in docs], DOCS), str(tmp_path))
    assert got.columns == ["doc_id", "kept", "text", "n_lines", "n_dropped"]
    assert found(got) == expected(docs)
    assert drop_shared_lines(table([], DOCS), str(tmp_path / "empty")).count() == 0


def test_documents_come_and_go(spark, table):
    docs = [d for d in dict(cases()).items() if d[0] is not None]
    index = LineIndex(TableStore(spark, tempfile.mkdtemp(prefix="lines-test-")))
    frame = lambda rows: table([(i, "", t, 0) for i, t in rows], DOCS)
    index.add(frame(docs[:120]))
    index.add(frame(docs[120:]))
    assert found(index.clean(frame(docs))) == expected(docs)
    index.remove(frame(docs[::2]))
    left = docs[1::2]
    assert found(index.clean(frame(left))) == expected(left)
    index.add(frame([(left[0][0], "a common line number 1\nchanged"), docs[0]]))
    left = [(left[0][0], "a common line number 1\nchanged"), docs[0], *left[1:]]
    assert found(index.clean(frame(left))) == expected(left)


@pytest.mark.parametrize("number", [0, 5, 5000])
def test_cuckoo_filter_forgets_what_is_removed(number):
    hashes = np.random.default_rng(1).integers(0, 1 << 64, 2 * number, np.uint64, endpoint=False)
    own = CuckooFilter()
    for part in np.array_split(hashes[:number], 7):
        own.add(part)
    own = CuckooFilter(own.to_bytes())
    assert own.contains(hashes[:number]).all() and own.contains(hashes[number:]).mean() < 0.01 if number else True
    own.remove(hashes[:number // 2])
    assert own.contains(hashes[number // 2:number]).all() and own.contains(hashes[:number // 2]).sum() <= number // 100
    own.remove(hashes[number // 2:number])
    assert not any(t.any() for t in own.tables)
