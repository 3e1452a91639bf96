"""A cuckoo filter over 64-bit keys: a compact set with insertion and deletion.

A key's 16-bit fingerprint lies in one of two buckets of four slots. A test
never misses a key that is in the set; about one in 8,000 others passes too.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4
_U = np.uint64


class CuckooFilter:
    def __init__(self, table: np.ndarray):
        self.table = table.reshape(-1, SLOTS)
        self.mask = _U(len(self.table) - 1)

    @classmethod
    def sized_for(cls, keys: int) -> CuckooFilter:
        """An empty filter with room for about twice ``keys`` keys."""
        buckets = 1 << max(4, int(keys * 2 / SLOTS).bit_length())
        return cls(np.zeros(buckets * SLOTS, dtype=np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, dtype=np.uint16).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = keys.view(np.uint64) * _U(0x9FB21C651E98DF25)
        return (keys >> _U(48)).astype(np.uint16) | np.uint16(1), (keys >> _U(8)) & self.mask

    def _other(self, marks: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ ((marks.astype(np.uint64) * _U(0x5BD1E995)) & self.mask)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, buckets = self._places(keys)
        either = (self.table[buckets] == marks[:, None]).any(axis=1)
        return either | (self.table[self._other(marks, buckets)] == marks[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Add the keys; False if there is no room, after which the filter must be built anew."""
        marks, buckets = self._places(keys)
        draw = np.random.default_rng(len(keys))
        for turn in range(600):
            for slot in range(SLOTS):
                _, first = np.unique(buckets, return_index=True)
                first = first[self.table[buckets[first], slot] == 0]
                self.table[buckets[first], slot] = marks[first]
                marks, buckets = np.delete(marks, first), np.delete(buckets, first)
            if not len(marks):
                return True
            if turn:  # both buckets are full: put one fingerprint for each bucket in place of another
                _, first = np.unique(buckets, return_index=True)
                slot = draw.integers(0, SLOTS, len(first))
                marks[first], self.table[buckets[first], slot] = self.table[buckets[first], slot], marks[first].copy()
            buckets = self._other(marks, buckets)
        return False

    def delete(self, keys: np.ndarray) -> None:
        """Take out keys that were put in before, one entry for each."""
        marks, buckets = self._places(keys)
        for _ in range(2):
            while len(marks):
                hits = self.table[buckets] == marks[:, None]
                found = np.flatnonzero(hits.any(axis=1))
                place = buckets[found] * _U(SLOTS) + hits[found].argmax(axis=1).astype(np.uint64)
                place, first = np.unique(place, return_index=True)
                if not len(place):
                    break
                self.table.reshape(-1)[place] = 0
                marks, buckets = np.delete(marks, found[first]), np.delete(buckets, found[first])
            buckets = self._other(marks, buckets)
