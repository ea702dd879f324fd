"""Cuckoo filters: sets of 64-bit hashes in two bytes an entry, which also forget entries.

Each hash has two buckets of four places and a 16-bit tag. A test may be wrong about an absent
hash (about one in 8,000), never about a present one. A full filter grows by another, larger table.
"""

from __future__ import annotations

import numpy as np

PLACES = 4
MOVES = 200
SMALLEST = 1 << 8


def _tag(hashes: np.ndarray) -> np.ndarray:
    return ((hashes >> np.uint64(48)) % np.uint64(0xFFFF) + np.uint64(1)).astype(np.uint16)  # 0 marks a free place


class CuckooFilter:
    """Tables of ``buckets x 4`` tags, a power of two of buckets each."""

    def __init__(self, tables: list[bytes] | None = None):
        self.tables = [np.frombuffer(t, np.uint16).reshape(-1, PLACES).copy() for t in tables or []]

    def to_bytes(self) -> list[bytes]:
        return [t.tobytes() for t in self.tables]

    @staticmethod
    def _buckets(table: np.ndarray, hashes: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = (hashes & np.uint64(len(table) - 1)).astype(np.int64)
        return first, first ^ CuckooFilter._step(table, tags)

    @staticmethod
    def _step(table: np.ndarray, tags: np.ndarray) -> np.ndarray:
        """What leads from either bucket of a tag to the other."""
        return (tags.astype(np.int64) * 0x5BD1E995) & (len(table) - 1)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        tags, found = _tag(hashes), np.zeros(len(hashes), bool)
        for table in self.tables:
            a, b = self._buckets(table, hashes, tags)
            found |= ((table[a] == tags[:, None]) | (table[b] == tags[:, None])).any(axis=1)
        return found

    def add(self, hashes: np.ndarray) -> None:
        """Insert hashes that are not in the filter yet."""
        tags = _tag(hashes)
        table = self.tables[-1] if self.tables else self._grow(len(hashes))
        for k in range(len(hashes)):
            bucket, tag = int(self._buckets(table, hashes[k:k + 1], tags[k:k + 1])[k % 2][0]), int(tags[k])
            for move in range(MOVES):
                free = np.flatnonzero(table[bucket] == 0)
                if len(free):
                    table[bucket, free[0]] = tag
                    break
                place = (move + k) % PLACES  # put out an entry, which goes on to its other bucket
                tag, table[bucket, place] = int(table[bucket, place]), tag
                bucket ^= int(self._step(table, np.array([tag]))[0])
            else:
                # The entry put out last fits nowhere. Its hash is lost but for this table's bits, so the
                # moves are undone and the new hash starts a larger table.
                for move in reversed(range(MOVES)):
                    bucket ^= int(self._step(table, np.array([tag]))[0])
                    place = (move + k) % PLACES
                    tag, table[bucket, place] = int(table[bucket, place]), tag
                self._grow(max(len(hashes) - k, table.size))
                return self.add(hashes[k:])
        return None

    def remove(self, hashes: np.ndarray) -> None:
        """Take out hashes that were inserted before."""
        tags = _tag(hashes)
        for k in range(len(hashes)):
            for table in self.tables:
                places = [(int(b[0]), p) for b in self._buckets(table, hashes[k:k + 1], tags[k:k + 1])
                          for p in np.flatnonzero(table[int(b[0])] == tags[k])]
                if places:
                    table[places[0]] = 0
                    break

    def _grow(self, entries: int) -> np.ndarray:
        size = SMALLEST
        while size * PLACES * 0.9 < entries:
            size *= 2
        self.tables.append(np.zeros((size, PLACES), np.uint16))
        return self.tables[-1]
