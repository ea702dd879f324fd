"""Toxicity scores on held-out texts, and exact search against all products. The words are invented."""

import random

import numpy as np
import pyarrow as pa

from clinrisk.llm.topk import top_k
from clinrisk.llm.toxicity import Lexicon, _features, score_toxicity

DOCS = "doc_id long, text string, score string, label int, kept string"


def test_toxicity_on_held_out_texts(table):
    rng = random.Random(6)
    words, bad = [f"w{i}" for i in range(300)], ["grunk", "blarfo", "snerd", "plook"]

    def text(toxic):
        own = rng.choices(words, k=rng.choice([8, 40, 90]))
        for _ in range(3 * toxic):
            own.insert(rng.randrange(len(own)), rng.choice(bad))
        return " ".join(own)

    known = [(text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)] + [(None, 0), ("", None)]
    held = [(i, text(i % 3 == 0), "old", 1, "k") for i in range(150)] + [(900, None, "", 0, ""), (901, "", "", 0, ""), (None, "x " * 50_000, "", 0, "")]
    got = score_toxicity(table(held, DOCS), table(known, "text string, toxic int"))
    assert got.columns == ["doc_id", "label", "kept", "score"] and got.count() == len(held)
    scores = {r.doc_id: r.score for r in got.collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    right = sum((scores[i] >= 0.7) == (i % 3 == 0) for i in range(150))
    assert right >= 145 and scores[900] < 0.7 and scores[900] == scores[901]
    one_kind = score_toxicity(table(held, DOCS), table([("a", 0)], "text string, toxic int"))
    assert {r.score for r in one_kind.collect()} == {0.0}
    assert score_toxicity(table([], DOCS), table(known, "text string, toxic int")).count() == 0


def test_features_of_a_text_do_not_depend_on_its_neighbours():
    texts = ["hello abc5", "begins with a letter", "", "4x", "a$b c5d", None, "5", "x"]
    lexicon = Lexicon([], 1, 1)

    def features(order):
        batch = pa.RecordBatch.from_pydict({"doc_id": pa.array(order), "text": pa.array([texts[i] for i in order], pa.string())})
        return {r["doc_id"]: r["features"] for out in _features([batch], lexicon, False) for r in out.to_pylist()}

    alone = {i: features([i])[i] for i in range(len(texts))}
    assert features(list(range(8))) == features([3, 7, 0, 1, 6, 5, 4, 2]) == alone
    assert alone[0][9] == 0 and alone[4][9] == 2 / 7


def test_search_equals_all_products(table):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(5, 16))
    vectors = [(i, (centres[i % 5] + 0.3 * rng.normal(size=16)).tolist(), 1) for i in range(700)]
    vectors += [(1000, vectors[0][1], 1), (1001, vectors[0][1], 1), (1002, None, 1), (1003, [None] * 16, 1), (1004, [float("nan")] * 16, 1),
                (1005, [float("inf")] * 16, 1), (1006, [], 1), (1007, [1.0], 1), (None, [1.0] * 16, 1)]
    df = table(vectors, "vec_id long, embedding array<double>, rank int")
    usable = {i: np.floor(256 * np.array([*v, *[0.0] * (16 - len(v))])) for i, v, _ in vectors[:702] + vectors[706:708]}
    got = {}
    for r in top_k(df, df.where("vec_id % 50 = 0 or vec_id > 1000"), 5).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    asked = [i for i in usable if i % 50 == 0 or i > 1000]
    assert sorted(got) == sorted(asked)
    for q in asked:
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:5]
        assert sorted(got[q]) == [(k + 1, i, -s) for k, (s, i) in enumerate(best)]
    few = table([(50, [1.0], 0), (2, [2.0], 0)], "vec_id long, embedding array<double>, rank int")
    assert [tuple(r) for r in top_k(few, few.where("vec_id = 50"), 5).collect()] == [(50, 1, 2, 131072)]
    assert top_k(few.where("false"), few, 5).count() == 0
