"""Wrappers: union-free regular expressions that the pages of a site have in common.

A wrapper is a sequence of parts. A part is an element with a sequence of its own, a group of
parts, or text, and may be optional or repeated. Two sequences are aligned at the elements that they
share; what only one has becomes optional, and neighbours that say the same become one repeated part.
Aligning is associative enough to merge wrappers of pages in any order and in parallel.

Text that differs between pages is a slot. Text that all pages have in the same place is fixed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from difflib import SequenceMatcher

TEXT, GROUP = "#", "()"
#: Parts of a sequence; a longer one is taken as a repeated group of optional parts.
WIDTH = 40
LONGEST_REPEAT = 4


@dataclass(slots=True)
class Part:
    """One part of a wrapper; ``texts`` are codes of the text that every page has here."""

    label: str
    parts: list["Part"] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    texts: frozenset[int] = frozenset()
    chars: int = 0
    linked: int = 0

    def kind(self) -> str:
        return self.label if self.label != GROUP else GROUP + " ".join(p.kind() for p in self.parts)


def merge(a: Part, b: Part, pages: bool) -> Part:
    """One part for two of the same kind, from different ``pages`` or from the same."""
    texts = a.texts & b.texts if pages else a.texts | b.texts
    return Part(a.label, align(a.parts, b.parts, pages) if a.parts or b.parts else [], a.optional or b.optional,
                a.repeated or b.repeated, texts, a.chars + b.chars, a.linked + b.linked)


def _codes(p: Part) -> frozenset[int]:
    return p.texts.union(*map(_codes, p.parts)) if p.parts else p.texts


def _matches(a: list[Part], b: list[Part]) -> Iterator[tuple[int, int]]:
    """Places of parts that belong together, in order: first those with a text in common, between them those of one kind."""
    left, right = [p.kind() for p in a], [p.kind() for p in b]
    own, other = [_codes(p) for p in a], [_codes(p) for p in b]
    shared = frozenset().union(*own) & frozenset().union(*other)
    bounds = [(len(a), len(b))]
    if shared:
        keys = [[(kind, min(c & shared)) if c & shared else (side, k) for k, (kind, c) in enumerate(zip(kinds, codes, strict=True))]
                for side, (kinds, codes) in enumerate(((left, own), (right, other)))]
        blocks = SequenceMatcher(None, *keys, autojunk=False).get_matching_blocks()
        bounds = [(m.a + k, m.b + k) for m in blocks for k in range(m.size)] + bounds
    i = j = 0
    for x, y in bounds:
        for m in SequenceMatcher(None, left[i:x], right[j:y], autojunk=False).get_matching_blocks():
            yield from ((i + m.a + k, j + m.b + k) for k in range(m.size))
        yield x, y
        i, j = x + 1, y + 1


def align(a: list[Part], b: list[Part], pages: bool = True) -> list[Part]:
    """One sequence for two: shared parts merged in order, the others optional."""
    if [p.kind() for p in a] == [p.kind() for p in b]:
        return [merge(x, y, pages) for x, y in zip(a, b, strict=True)]
    out, i, j = [], 0, 0
    for x, y in _matches(a, b):
        out += [replace(_varied(p) if pages else p, optional=True) for p in (*a[i:x], *b[j:y])]
        if x < len(a):
            out.append(merge(a[x], b[y], pages))
        i, j = x + 1, y + 1
    return fold(out)


def _varied(p: Part) -> Part:
    """A part that some pages lack has no text that all of them share."""
    return replace(p, texts=frozenset(), parts=[_varied(q) for q in p.parts])


def fold(parts: list[Part]) -> list[Part]:
    """Make one repeated part or group of what follows itself."""
    for size in range(1, LONGEST_REPEAT + 1):
        if len(parts) < 2 * size:
            break
        kinds, out, i = [p.kind() for p in parts], [], 0
        while i < len(parts):
            own, j = parts[i:i + size], i + size
            while len(own) == size and kinds[j:j + size] == kinds[i:i + size]:
                own = [merge(x, y, pages=False) for x, y in zip(own, parts[j:j + size], strict=True)]
                j += size
            if j == i + size:
                out.append(parts[i])
                i += 1
            else:
                out.append(replace(own[0], repeated=True) if size == 1 else Part(GROUP, own, repeated=True))
                i = j
        parts = out
    if len(parts) > WIDTH:
        by_kind: dict[str, Part] = {}
        for p in (q for part in parts for q in (part.parts if part.label == GROUP else [part])):
            label = p.label.partition(".")[0]
            own = replace(p, label=label, optional=True)
            by_kind[label] = merge(by_kind[label], own, pages=False) if label in by_kind else own
        parts = [Part(GROUP, list(by_kind.values()), repeated=True)]
    return parts


def of_page(blocks: Iterable[tuple[tuple[str, ...], tuple[int, ...], int | None, int, int]]) -> list[Part]:
    """The wrapper of one page, from its blocks of text: labels and numbers of the elements around it, code, length, linked length.

    Text without a code always counts as a slot.
    """
    root, elements = Part(""), {}
    for labels, numbers, code, chars, linked in blocks:
        part = root
        for label, number in zip(labels, numbers, strict=True):
            if number not in elements:
                elements[number] = Part(label)
                part.parts.append(elements[number])
            part = elements[number]
        part.parts.append(Part(TEXT, texts=frozenset() if code is None else frozenset([code]), chars=chars, linked=linked))

    def folded(parts: list[Part]) -> list[Part]:
        for p in parts:
            p.parts = folded(p.parts)
        return fold(parts)

    return folded(root.parts)


def write(parts: list[Part]) -> str:
    """The wrapper in writing: ``( )?`` is optional, ``( )+`` repeated, ``#`` a text slot and ``=`` fixed text."""
    out = []
    for p in parts:
        text = "=" if p.texts and not p.repeated else TEXT
        inner = text if p.label == TEXT else write(p.parts) if p.label == GROUP else f"<{p.label}>{write(p.parts)}</>"
        mark = "*" if p.optional and p.repeated else "?" * p.optional + "+" * p.repeated
        out.append(f"({inner}){mark}" if mark else inner)
    return "".join(out)


def texts(parts: list[Part], above: tuple[str, ...] = (), repeated: bool = False) -> Iterable[tuple[tuple[str, ...], bool, Part]]:
    """Every text of a wrapper, with the elements around it and whether it is repeated."""
    for p in parts:
        if p.label == TEXT:
            yield above, repeated or p.repeated, p
        else:
            yield from texts(p.parts, above if p.label == GROUP else (*above, p.label), repeated or p.repeated)
