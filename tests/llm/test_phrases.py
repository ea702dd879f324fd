"""Phrases against a plain count. The texts are made up."""

import random
import re
from collections import Counter

from clinrisk.llm.phrases import collocations

DOCS = "doc_id long, text string, lang string, score string"


def expected(docs, at_least, best):
    words, count = Counter(), {}
    for _, text, lang, _ in docs:
        own = count.setdefault(lang or "und", Counter())
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            found = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(found)
            own.update(tuple(found[i:i + k]) for k in (1, 2, 3) for i in range(len(found) - k + 1))
    out = []
    for lang, own in count.items():
        rows = []
        for phrase, a in own.items():
            if len(phrase) > 1 and a >= at_least:
                if any(len(t) == 3 and b >= at_least and phrase in (t[:2], t[1:]) and 100 * b >= 50 * a for t, b in own.items()) and len(phrase) == 2:
                    continue
                score, _, left, right = min((1_000_000 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k, own[phrase[:k]], own[phrase[k:]])
                                            for k in range(1, len(phrase)))
                rows.append((score, a, " ".join(phrase), left, right))
        rows.sort(key=lambda r: (-r[0], -r[1], r[2].encode()))
        out += [(lang, i + 1, phrase, a, left, right, words[lang], score) for i, (score, a, phrase, left, right) in enumerate(rows[:best])]
    return sorted(out)


def test_phrases_equal_a_count(table):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(30)] + ["ÄB", "é", "don't", "x y"]
    fixed = ["New York", "new  york City", "ice\tcream", "one two three", "a a a a"]
    def text():
        return "".join(rng.choice([*vocabulary, *fixed, *fixed]) + rng.choice([" ", " ", " ", ", ", ".", "\n", "\t"]) for _ in range(rng.randrange(60)))
    docs = [(i, text(), rng.choice(["en", "en", "de", None]), "s") for i in range(150)] + [(900, None, "en", ""), (901, "", "xx", ""), (902, "new york " * 3000, "de", "")]
    for best in (2000, 7):
        got = collocations(table(docs, DOCS), best=best)
        assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, got.collect())) == expected(docs, 10, best)
    assert collocations(table([], DOCS)).count() == 0
