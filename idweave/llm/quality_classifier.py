"""A quality classifier from supervised subword embeddings.

Words, pairs of words and runs of bytes are hashed to slots, each slot has a
learned vector, and a text is the average of its vectors with a softmax on top.
Stochastic gradient descent fits vectors and output together. As the output is
linear, scoring needs one number for each slot and class, so a text costs a few
array lookups for each byte.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.llm.sampling import labelled_sample
from idweave.llm.word_hashes import NOT_BLANK, mixed, slices, span_hashes, text_bytes, word_spans

BITS = 17
SAME_WORD = 1  # the slot of a word that follows itself
_U = np.uint64


def features(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Slots of words, pairs of words, and runs of 2 and 4 bytes, each with the n + 1 borders of the texts."""
    data, borders = text_bytes(column)
    starts, ends = word_spans(data, borders, NOT_BLANK)
    words, cuts = span_hashes(data, starts, ends), np.searchsorted(starts, borders)
    slot = lambda x: (x >> _U(64 - BITS)).astype(np.int32)
    pairs = np.where(words[:-1] == words[1:], _U(SAME_WORD << (64 - BITS)), mixed(words[:-1] * _U(3) + words[1:]))
    out = [(slot(words), cuts, 0), (slot(pairs), cuts, 1)]
    wide = data.astype(np.uint32)
    two = wide[:-1] << np.uint32(8) | wide[1:]
    four = two[:-2] << np.uint32(16) | two[2:]
    for runs, n in ((two, 2), (four, 4)):
        runs = (runs + np.uint32(n)) * np.uint32(0x9E3779B1)
        runs = (runs ^ (runs >> np.uint32(15))) * np.uint32(0x85EBCA6B)
        out.append(((runs >> np.uint32(32 - BITS)).astype(np.int32), borders, n - 1))
    return out


def _ranges(cuts: np.ndarray, over: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last + 1 of each text's features; runs that reach into the next text don't count."""
    return cuts[:-1], np.maximum(cuts[1:] - over, cuts[:-1])


@dataclass
class EmbeddingClassifier:
    classes: list[object]
    slots: np.ndarray  # slots x classes: each slot's vector times the output weights
    bias: np.ndarray

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """texts x classes; a text without features gets the classes' shares in the training sample."""
        total, count = np.zeros((len(column), len(self.classes))), np.zeros((len(column), 1))
        for slots, cuts, over in features(column):
            first, last = _ranges(cuts, over)
            for k in range(len(self.classes)):
                sums = np.zeros(len(slots) + 1)
                np.cumsum(self.slots[:, k][slots], out=sums[1:], dtype=float)
                total[:, k] += sums[np.minimum(last, len(slots))] - sums[np.minimum(first, len(slots))]
            count[:, 0] += np.maximum(np.minimum(last, len(slots)) - first, 0)
        logits = total / np.maximum(count, 1) + self.bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def fit_embeddings(
    pairs: Sequence[tuple[str, object]], size: int = 12, epochs: int = 6, rate: float = 3.0, seed: int = 5
) -> EmbeddingClassifier | None:
    """Fit on (text, class) pairs; None if there are none."""
    if not pairs:
        return None
    classes = sorted({label for _, label in pairs})
    draw = np.random.default_rng(seed)
    vectors = draw.uniform(-1, 1, (1 << BITS, size)).astype(np.float32) / size
    output = np.zeros((size, len(classes)), dtype=np.float32)
    shares = np.array([sum(label == c for _, label in pairs) for c in classes], dtype=np.float32)
    bias = np.log(shares / shares.sum())
    bags = []
    for text, label in pairs:
        found = [slots[slice(*(x[0] for x in _ranges(cuts, over)))] for slots, cuts, over in features(pa.array([text]))]
        slots, n = np.unique(np.concatenate(found), return_counts=True)
        bags.append((slots, (n / max(1, n.sum())).astype(np.float32), classes.index(label)))
    steps, step = epochs * len(bags), 0
    for _ in range(epochs):
        for i in draw.permutation(len(bags)):
            slots, share, label = bags[i]
            pace, step = rate * (1 - step / steps), step + 1
            found = vectors[slots]
            hidden = share @ found
            odds = np.exp(hidden @ output + bias)
            error = -odds / odds.sum()
            error[label] += 1
            back = output @ error
            output += pace * 0.3 * np.outer(hidden, error)
            vectors[slots] = found + pace * share[:, None] * back
    return EmbeddingClassifier(classes, (vectors @ output).astype(np.float32), bias)


def score_quality(
    docs: DataFrame, labels: DataFrame, training: Column | None = None, label: str = "quality",
    per_label: int = 3000, longest: int = 50_000, column: str = "score",
) -> DataFrame:
    """Add ``column``, the probability that ``label`` is 1, to every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and the label.
    At most ``per_label`` documents of each label, of up to ``longest``
    characters, among those where ``training`` (a condition on doc_id) holds,
    are learned from. A null text counts as empty, and an empty text gets the
    share of label 1 in the sample; without any label, every score is 0.5.
    Repeated rows score alike; an empty table gives none.
    """
    docs = docs.drop(column)
    known = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("_label"))
    known = (known.where(training) if training is not None else known).distinct()
    texts = docs.select("doc_id", "text").join(known, "doc_id")
    model = fit_embeddings(labelled_sample(texts, "_label", per_label, longest))
    if model is None:
        return docs.withColumn(column, F.lit(0.5))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    best = [c == 1 for c in model.classes]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                odds = shared.value.probabilities(part.column("text"))
                yield part.append_column(column, pa.array(odds[:, best].sum(axis=1)))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, {column} double")


def drop_low_quality(docs: DataFrame, labels: DataFrame, least: float = 0.3, **options) -> DataFrame:
    """The documents whose score is ``least`` or more, with their columns; see :func:`score_quality`."""
    scored = score_quality(docs, labels, column="_quality", **options)
    return scored.where(F.col("_quality") >= least).select(*docs.columns)
