"""Hashes of all words of a batch of texts, without a Python loop over words.

A word's hash is the difference of two running sums over the bytes of the
batch, so one pass of array operations serves any number of words. Hashes have
64 bits; letters A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes handled at once: the working arrays take about 40 times as much.
PIECE = 1 << 18
_U = np.uint64
_BASE = 0x9E3779B97F4A7C13 | 3
_MASK = (1 << 64) - 1


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_VALUES = _byte_values()


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & _MASK, dtype=_U)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, PIECE)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), PIECE)

#: Bytes of words that end at white space.
NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes of words made of ASCII letters and digits and of all other scripts' characters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> _U(33))) * _U(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> _U(33))) * _U(0xC4CEB9FE1A85EC53)
    return x ^ (x >> _U(33))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the n + 1 borders of its texts; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    borders = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[borders[0] : borders[-1]], borders - borders[0]


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts have about ``PIECE`` bytes together."""
    if not batch.num_rows:
        return
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(size, dtype=np.int64) // PIECE
    cuts = np.flatnonzero(np.diff(part)) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
        yield batch.slice(start, end - start)


def word_spans(data: np.ndarray, borders: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends in ``data``; words end at the borders of texts."""
    inside = word_bytes[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = borders[(borders > 0) & (borders < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span; spans are in order and don't overlap."""
    out = np.empty(len(starts), dtype=_U)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + PIECE, "right")))
        if ends[at] - low > PIECE:  # one word longer than a piece
            value = 0
            for i in range(low, ends[at], PIECE):
                part = _VALUES[data[i : min(i + PIECE, ends[at])]]
                value = (value * 31 + int((part * _UP[: len(part)]).sum(dtype=_U))) & _MASK
            out[at] = value
            at += 1
            continue
        values = _VALUES[data[low : ends[to - 1]]]
        sums = np.zeros(len(values) + 1, dtype=_U)
        np.cumsum(values * _UP[: len(values)], out=sums[1:])
        s, e = starts[at:to] - low, ends[at:to] - low
        out[at:to] = (sums[e] - sums[s]) * _DOWN[s]
        at = to
    return mixed(out)


def words_of(column: pa.Array, word_bytes: np.ndarray = NOT_BLANK) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, and the n + 1 borders of its texts among them."""
    data, borders = text_bytes(column)
    starts, ends = word_spans(data, borders, word_bytes)
    return span_hashes(data, starts, ends), np.searchsorted(starts, borders)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words; shorter texts are one run, empty ones none."""
    size = min(size, len(words))
    if not size:
        return words
    out = words[: len(words) - size + 1]
    for i in range(1, size):
        out = mixed(out + _U(i)) + words[i : len(words) - size + 1 + i]
    return mixed(out)
