"""A trie of word ids that counts phrases in bounded memory.

Its first levels are nodes that branch on the next byte of a word id. Below them,
containers count the rests of phrases in a hash table. A container that grows too large
bursts into a node with a container for each next byte. When the whole trie is full, its
largest subtrees leave it as sorted runs.

A phrase is a string of bytes, ``ID`` for each word.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

ID = 8
BRANCH = 1


class Container:
    """Counts of the rests of phrases with one beginning."""

    __slots__ = ("counts",)

    def __init__(self):
        self.counts: dict[bytes, int] = {}


class PhraseTrie:
    def __init__(self, burst: int = 16_384, room: int = 400_000):
        self.burst, self.room = burst, room
        self.root: dict[bytes, dict | Container] = {}
        self.size = 0

    def add(self, counts: Mapping[bytes, int]) -> None:
        root = self.root
        for phrase, n in counts.items():
            at, node, key = BRANCH, root, phrase[:BRANCH]
            child = node.get(key)
            while type(child) is dict:
                node, key = child, phrase[at : at + BRANCH]
                at += BRANCH
                child = node.get(key)
            if child is None:
                child = node[key] = Container()
            found, rest = child.counts, phrase[at:]
            if rest in found:
                found[rest] += n
            else:
                found[rest] = n
                self.size += 1
                if len(found) > self.burst and key:
                    node[key] = self._burst(found)

    @staticmethod
    def _burst(counts: dict[bytes, int]) -> dict[bytes, Container]:
        """One container for each next byte; a phrase that ends here has none and gets its own."""
        node: dict[bytes, Container] = {}
        for rest, n in counts.items():
            node.setdefault(rest[:BRANCH], Container()).counts[rest[BRANCH:]] = n
        return node

    def _subtrees(self, node: dict, before: bytes = b"") -> Iterator[tuple[dict, bytes, bytes]]:
        for key, child in node.items():
            if type(child) is dict:
                yield from self._subtrees(child, before + key)
            else:
                yield node, key, before

    def spill(self, keep: int = 0) -> Iterator[tuple[list[bytes], list[int]]]:
        """Take out the largest subtrees, each as a sorted run of phrases and their counts, until ``keep`` phrases are left."""
        subtrees = sorted(self._subtrees(self.root), key=lambda x: -len(x[0][x[1]].counts))
        for node, key, before in subtrees:
            if self.size <= keep:
                return
            counts = node.pop(key).counts
            self.size -= len(counts)
            first, rests = before + key, sorted(counts)
            yield [first + rest for rest in rests], [counts[rest] for rest in rests]
