"""Packing: every token once, in full sequences, related texts together."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from clinrisk.llm.packing import load_tokenizer, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, ids string, id int"
ODD = ["a  b\n\n c <|endoftext|>x <|endoftext|> y", "  ", "\t\n x y 12½ Ⅷ ²3", "don't I'LL it's", "日本語", "\x00\x1c\x85  z", " trailing ", ""]


def test_token_ids_equal_those_of_the_tokenizers_library():
    theirs, ours = Tokenizer.from_file(PATH), load_tokenizer(PATH)
    for text in ODD:
        ids = ours.encode_to_numpy(text, allowed_special=ours.special_tokens_set, disallowed_special=())
        assert ids.tolist() == theirs.encode(text, add_special_tokens=False).ids


def test_round_trip(table):
    rng = random.Random(4)
    topics = [[f"{t}{i}" for i in range(40)] for t in ("star", "fish", "road")]
    docs = [(i, " ".join(rng.choices(topics[i % 3], k=rng.choice([3, 20, 60])))) for i in range(90)]
    docs += [(200 + i, t) for i, t in enumerate(ODD)] + [(300, None), (301, "long text " * 800), (5, "again"), (None, "no id")]
    rows = pack_documents(table([(*d, "x", 1) for d in docs], SCHEMA), PATH, size=256).toPandas()
    theirs = Tokenizer.from_file(PATH)
    expected = sorted((theirs.encode(t or "", add_special_tokens=False).ids + [1] for _, t in docs))
    whole = []
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 256
    assert (rows.groupby("sequence_id").length.sum() < 256).sum() <= 1  # all in one shard here
    open_piece = {}
    for r in rows.sort_values(["doc_id", "doc_tokens", "start"]).itertuples():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        if r.doc_id == r.doc_id and r.doc_id != 5:
            open_piece.setdefault(r.doc_id, []).extend(ids)
        else:
            whole.append(ids)
    assert sorted([*open_piece.values(), *whole]) == expected


def test_related_documents_meet_in_a_shard(table, monkeypatch):
    """Pairs with common rare words among many frequent ones; a third of all rows are copies of one text."""
    monkeypatch.setattr("clinrisk.llm.packing.SHARD_BYTES", 1 << 14)  # about 20 shards
    rng, pairs = random.Random(5), 600
    texts = [" ".join(rng.sample([f"q{t}x{i}" for i in range(12)], 10) + rng.choices([f"w{i}" for i in range(60)], k=30))
             for t in range(pairs) for _ in range(2)]
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)] + [(10_000 + i, "the same copy " * 12, "x", 1) for i in range(pairs)]
    got = pack_documents(table(rows, SCHEMA), PATH, size=512).toPandas()
    assert (got.groupby("doc_id").length.sum() == got.groupby("doc_id").doc_tokens.first()).all() and got.doc_id.nunique() == len(rows)
    assert got.groupby("sequence_id").length.sum().max() <= 512
    shards = got.assign(shard=got.sequence_id.map(lambda s: s >> 32)).groupby("doc_id").shard.agg(set)
    assert len(set.union(*shards[shards.index >= 10_000])) > 5  # the copies are spread
    assert sum(bool(shards[2 * t] & shards[2 * t + 1]) for t in range(pairs)) > 0.6 * pairs


def test_empty_table(table):
    assert pack_documents(table([], SCHEMA), PATH).count() == 0
