"""Packing tokenised documents into fixed-length training rows.

Documents become token ids with an end mark after each. Those longer than a row
are cut into pieces without loss. Each task packs its documents in groups of a
bounded number of tokens: longest piece first, each into the fullest row that
still has room. A segment tree over the free lengths finds that row.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# How the text is split before byte pairs are merged, as the rank files were trained.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP_TOKENS = 2_000_000
# The split pattern can't take runs of some hundred thousand blanks at once.
LONG_BLANK = re.compile(r"\s{10000}")


@cache
def load_encoding(path: str):
    """The tokenizer of a file of ranks; its end mark is the first free id."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def encode_whole(encoding, text: str) -> np.ndarray:
    """The token ids of a text of any kind and length; they decode to it.

    Very long runs of white space are encoded piece by piece.
    """
    cuts = [0, *(m.end() for m in LONG_BLANK.finditer(text)), len(text)]
    return np.concatenate([encoding.encode_to_numpy(text[a:b], disallowed_special=()) for a, b in zip(cuts, cuts[1:])])


class FreeLengths:
    """The rows with each free length, and a segment tree that finds the least one that suffices."""

    def __init__(self, longest: int):
        self.leaves = 1 << longest.bit_length()
        self.any = [False] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(longest + 1)]

    def put(self, row: int, free: int) -> None:
        self.rows[free].append(row)
        node = self.leaves + free
        while node and not self.any[node]:
            self.any[node] = True
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the row with the least free length of at least ``length``, and that length."""
        node = self.leaves + length
        while not self.any[node]:
            while node & 1:  # a right child: what follows it lies beside its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        free = node - self.leaves
        row = self.rows[free].pop()
        if not self.rows[free]:
            self.any[node] = False
            while node > 1:
                node >>= 1
                self.any[node] = self.any[2 * node] or self.any[2 * node + 1]
        return row, free


def best_fit(lengths: list[int], longest: int) -> list[list[int]]:
    """The pieces of each row, by place in ``lengths``."""
    free, rows = FreeLengths(longest), []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = free.take(lengths[piece])
        if found is None:
            rows.append([])
            found = len(rows) - 1, longest
        rows[found[0]].append(piece)
        if found[1] > lengths[piece]:
            free.put(found[0], found[1] - lengths[piece])
    return rows


def pack_tokens(docs: DataFrame, tokenizer: str, length: int = 2048) -> DataFrame:
    """One row for each packed row of ``length`` token ids.

    ``doc_ids`` and ``offsets`` say which document each piece comes from and at
    which of its tokens it starts; ``lengths`` are the cumulative lengths of the
    pieces, from 0. ``input_ids`` and ``position_ids`` hold ``length`` 32-bit
    little-endian numbers each: positions start at 0 again with each piece, and
    what is free at the end is filled with the end mark. ``tokenizer`` is the path
    of a rank file that every executor has.

    A null or empty text is an end mark alone, so every document is in a row.
    Repeated rows are each packed; an empty table gives none. Only ``doc_id`` and
    ``text`` are read.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def rows_of(pieces: list[tuple[object, int, np.ndarray]], end: int) -> pa.RecordBatch:
        out: dict[str, list] = {c: [] for c in ("doc_ids", "offsets", "lengths", "input_ids", "position_ids")}
        for row in best_fit([len(x[2]) for x in pieces], length):
            ids, places = np.full(length, end, dtype="<i4"), np.zeros(length, dtype="<i4")
            cuts = [0]
            for i in row:
                n = len(pieces[i][2])
                ids[cuts[-1] : cuts[-1] + n] = pieces[i][2]
                places[cuts[-1] : cuts[-1] + n] = np.arange(n)
                cuts.append(cuts[-1] + n)
            places[cuts[-1] :] = np.arange(length - cuts[-1])
            for name, value in zip(out, ([pieces[i][0] for i in row], [pieces[i][1] for i in row], cuts, ids.tobytes(), places.tobytes())):
                out[name].append(value)
        kinds = [pa.list_(ids_type), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(out.values(), kinds)], list(out))

    ids_type = {"bigint": pa.int64(), "int": pa.int32()}.get(id_type, pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer)
        end = encoding.max_token_value + 1
        pieces, size = [], 0
        for batch in batches:
            for name, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                found = np.append(encode_whole(encoding, text.as_py() or ""), end)
                pieces += [(name, i, found[i : i + length]) for i in range(0, len(found), length)]
                size += len(found)
                if size >= GROUP_TOKENS:
                    yield rows_of(pieces, end)
                    pieces, size = [], 0
        if pieces:
            yield rows_of(pieces, end)

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_ids array<{id_type}>, offsets array<long>, lengths array<int>, input_ids binary, position_ids binary"
    )
