"""The Merkle tree against one built in plain Python. The rows are made up."""

import hashlib
import random
import zlib

import pytest

from clinrisk.llm.queries import proven_documents

DOCS = "doc_id long, text string, lang string, source string, n_chars long, root int"


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(d, small=False):
    i, text, lang, source, n, _ = d
    if small and text:
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    return H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, lang, n, text)])


def climb(nodes):
    """The last node, and the siblings (left, right) of every node on its way up."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        up, above = [], []
        for k in range(0, len(nodes), 8):
            run = nodes[k:k + 8]
            for j, own in enumerate(owners[k:k + 8]):
                for i in own:
                    paths[i].append(("".join(run[:j]), "".join(run[j + 1:])))
            up.append(H(*run))
            above.append([i for own in owners[k:k + 8] for i in own])
        nodes, owners = up, above
    return nodes[0], paths


def expected(docs):
    groups = {}
    for d in sorted(docs, key=lambda d: (d[0], leaf(d))):
        groups.setdefault(d[2], []).append(d)
    langs = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: climb([leaf(d) for d in groups[x]]) for x in langs}
    root, tops = climb([trees[x][0] for x in langs])
    out = []
    for x, top in zip(langs, tops):
        for d, path in zip(groups[x], trees[x][1]):
            now = leaf(d, small=zlib.crc32(str(d[0]).encode()) % 3 == 0)
            for left, right in path + top:
                now = H(left, now, right)
            out.append((d[0], leaf(d), trees[x][0], root, H(*[s for step in path + top for s in step]), now, now == root))
    return sorted(out)


@pytest.mark.parametrize("langs", [{"en": 700, None: 1, "de": 8, "": 9, "é": 65, "zz": 2}, {"en": 1}, {"en": 70}, {None: 3}, {f"l{i}": 1 + i % 2 for i in range(20)}, {}])
def test_proofs_equal_a_plain_tree(table, tmp_path, langs):
    rng = random.Random(5)
    ids = rng.sample(range(-500, 5000), 1000)
    docs = [(ids.pop(), rng.choice(["Text", "small", "", None, "ÄB c"]), x, rng.choice(["s", None]), rng.choice([4, None]), 1) for x, n in langs.items() for _ in range(n)]
    table(docs, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    got = proven_documents(table([], DOCS).sparkSession, str(tmp_path))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, got.collect())) == (expected(docs) if docs else [])
