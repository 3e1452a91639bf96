"""Language identification with string kernels.

Two texts are as similar as the character n-grams of several lengths that both
contain (a blended spectrum, counting presence only), over the geometric mean of
how many each contains. The kernel is approximated by its values at some
landmark texts (Nystroem), and kernel ridge regression learns one score per
language against the rest. A batch is scored as matrix products: presence of
n-grams, times the landmarks', times the weights. The n-grams are those of the
landmarks, so a text's row has a fixed width however long the text is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.llm.sampling import labelled_sample
from idweave.llm.word_hashes import slices

UNKNOWN = "und"
SLOTS = 1 << 18


def _slots(text: str, lengths: Sequence[int]) -> np.ndarray:
    """A number below ``SLOTS`` for each n-gram of the lower-cased text, all lengths together."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    found, run = [], codes * np.uint32(0x9E3779B1)
    for n in range(1, max(lengths) + 1):
        if n > 1:
            run = (run[:-1] ^ (run[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + codes[n - 1 :] * np.uint32(0x9E3779B1)
        if n in lengths:
            found.append((run ^ (run >> np.uint32(13))) * np.uint32(0xC2B2AE35) >> np.uint32(14))
    return np.concatenate(found)


@dataclass
class StringKernelModel:
    """Fitted weights; small enough to travel with each task."""

    lengths: tuple[int, ...]
    column: np.ndarray  # of each slot: the place of its n-gram, or the last, which is ignored
    landmarks: np.ndarray  # n-grams x landmarks, each landmark divided by its norm
    weights: np.ndarray  # landmarks x languages
    languages: list[str]

    def presence(self, texts: Sequence[str]) -> np.ndarray:
        out = np.zeros((len(texts), len(self.landmarks) + 1), dtype=np.float32)
        for row, text in zip(out, texts):
            row[self.column[_slots(text, self.lengths)]] = 1
        return out[:, :-1]

    def kernel(self, texts: Sequence[str]) -> np.ndarray:
        found = self.presence(texts)
        return found @ self.landmarks / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))

    def predict(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The place of the best language of each text, and its share of a softmax over the scores."""
        scores = self.kernel(texts) @ self.weights
        odds = np.exp(4 * (scores - scores.max(axis=1, keepdims=True)))
        return scores.argmax(axis=1), 1 / odds.sum(axis=1)


def fit_string_kernel(
    pairs: Sequence[tuple[str, str]], lengths: Sequence[int] = (1, 2, 3), landmarks: int = 160, ridge: float = 0.01
) -> StringKernelModel | None:
    """Fit on (text, language) pairs; None if there are none."""
    if not pairs:
        return None
    languages = sorted({label for _, label in pairs})
    order = np.random.default_rng(3).permutation(len(pairs))
    by_label = [[pairs[i][0] for i in order if pairs[i][1] == label] for label in languages]
    chosen = [text for group in by_label for text in group[: max(1, landmarks // len(languages))]]
    grams = np.unique(np.concatenate([_slots(text, lengths) for text in chosen]))
    column = np.full(SLOTS, len(grams), dtype=np.int32)
    column[grams] = np.arange(len(grams))
    model = StringKernelModel(tuple(lengths), column, np.zeros((len(grams), 0), np.float32), np.zeros((0, 0)), languages)
    marks = model.presence(chosen)
    model.landmarks = (marks / np.sqrt(np.maximum(marks.sum(axis=1, keepdims=True), 1))).T.copy()
    texts = [text for text, _ in pairs]
    features = np.concatenate([model.kernel(texts[i : i + 256]) for i in range(0, len(texts), 256)]).astype(float)
    wanted = np.array([[1.0 if label == x else -1.0 for x in languages] for _, label in pairs])
    balance = np.array([1 / sum(y == label for _, y in pairs) for _, label in pairs])[:, None] * len(pairs)
    between = model.kernel(chosen).astype(float)
    left = features.T @ (features * balance) + ridge * len(pairs) * (between + 1e-6 * np.eye(len(chosen)))
    model.weights = np.linalg.lstsq(left, features.T @ (wanted * balance), rcond=None)[0].astype(np.float32)
    return model


def identify_languages(
    docs: DataFrame, training: Column | None = None, per_language: int = 400, longest: int = 50_000
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), worked out from each whole text.

    ``docs`` has ``doc_id``, ``text`` and ``lang``. The model learns from at most
    ``per_language`` documents of each language of up to ``longest`` characters,
    among the rows where ``training`` holds. Texts without a letter, null ones
    included, are ``und`` with score 0, as are all texts if nothing has a
    language. Repeated rows get equal results; an empty table gives none.
    """
    docs = docs.drop("lang_pred", "score")
    known = docs.where(training) if training is not None else docs
    known = known.where(F.col("text").rlike(r"\p{L}"))
    model = fit_string_kernel(labelled_sample(known.select("doc_id", "text", "lang"), "lang", per_language, longest))
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c != "text"]
    has_letters = max(docs.columns, key=len) + "_"  # no column has this name

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for whole in slices(batch):
                for start in range(0, whole.num_rows, 512):
                    part = whole.slice(start, 512)
                    best, share = model.predict([x or "" for x in part.column("text").to_pylist()])
                    none = ~part.column(has_letters).to_numpy(zero_copy_only=False).astype(bool)
                    best[none], share[none] = len(names) - 1, 0
                    yield pa.RecordBatch.from_arrays(
                        [*(part.column(c) for c in kept), pa.array(names[best], pa.string()), pa.array(share.astype(float))],
                        [*kept, "lang_pred", "score"],
                    )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn(has_letters, letters).mapInArrow(score, f"{fields}, lang_pred string, score double")
