"""The words of a batch of texts as ids of a public tokenizer's subword pieces."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from idweave.llm.packing import encode_whole, load_encoding
from idweave.llm.word_hashes import NOT_BLANK, span_hashes, text_bytes, word_spans

#: The name of the mark that ends each text, among the hashes of words.
END = 0
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_LONG = 4096
KNOWN = 500_000


@dataclass
class TokenPieces:
    """All tokens of some texts: their words in lower case (A-Z only), then one end mark for each text."""

    hashes: np.ndarray  # of each token; END for end marks
    texts: np.ndarray  # n + 1 borders of the texts among the tokens
    pieces: np.ndarray  # ids of all pieces in order; an end mark is one piece
    tokens: np.ndarray  # borders of the tokens among the pieces

    def text_pieces(self) -> np.ndarray:
        """n + 1 borders of the texts among the pieces."""
        return self.tokens[self.texts]


class PieceReader:
    """Encodes words, each with a space before it, and keeps those it has met up to ``KNOWN`` words."""

    def __init__(self, tokenizer: str):
        self.encoding = load_encoding(tokenizer)
        self.end = self.encoding.max_token_value + 1
        self.sizes = np.zeros(self.end, np.int64)  # bytes of each piece
        for rank, piece in enumerate(self.encoding.token_byte_values()):
            self.sizes[self.encoding.encode_single_token(piece)] = len(piece)
        self.forget()

    def forget(self) -> None:
        """Start anew with the end mark as the only known word."""
        self.known = np.array([END], np.uint64)  # sorted hashes; their pieces lie in ``store``
        self.starts, self.counts = np.zeros(1, np.int64), np.ones(1, np.int64)
        self.store = np.array([self.end], np.int64)

    def learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        pieces, cuts = self.encode(words)
        order = np.argsort(known := np.concatenate([self.known, hashes]), kind="stable")
        self.known = known[order]
        self.starts = np.concatenate([self.starts, cuts[:-1] + len(self.store)])[order]
        self.counts = np.concatenate([self.counts, np.diff(cuts)])[order]
        self.store = np.concatenate([self.store, pieces])

    def is_known(self, hashes: np.ndarray) -> np.ndarray:
        return self.known[np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)] == hashes

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of all words, and the n + 1 borders of the words among them."""
        if not words:
            return np.zeros(0, np.int64), np.zeros(1, np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        if sizes.max() > _LONG:
            each = [encode_whole(self.encoding, " " + w.decode()) for w in words]
            return np.concatenate(each).astype(np.int64), np.cumsum([0, *map(len, each)])
        pieces = self.encoding.encode_to_numpy(" " + b" ".join(words).decode(), disallowed_special=()).astype(np.int64)
        ends = np.cumsum(self.sizes[pieces])
        return pieces, np.concatenate([[0], np.searchsorted(ends, np.cumsum(sizes + 1), "left") + 1])

    def read(self, column: pa.Array) -> TokenPieces:
        data, borders = text_bytes(column)
        starts, ends = word_spans(data, borders, NOT_BLANK)
        hashes = span_hashes(data, starts, ends)
        words, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > KNOWN:
            self.forget()
        new = ~self.is_known(words)
        low, at = _LOWER[data].tobytes(), first[new]
        self.learn(words[new], [low[s:e] for s, e in zip(starts[at].tolist(), ends[at].tolist())])
        last = np.searchsorted(starts, borders[1:])  # an end mark follows the last word of each text
        which = np.insert(np.searchsorted(self.known, words)[which], last, 0)  # the end mark is the first of the known
        sizes = self.counts[which]
        tokens = np.concatenate([[0], np.cumsum(sizes)])
        places = np.arange(tokens[-1]) + np.repeat(self.starts[which] - tokens[:-1], sizes)
        return TokenPieces(self.known[which], np.concatenate([[0], last + np.arange(1, len(last) + 1)]), self.store[places], tokens)
