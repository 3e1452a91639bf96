"""Scoring texts with a language model that is learned from the corpus.

The model mixes two views of each word: how often the training texts hold it, and
how likely a causal self-attention model finds its subword pieces after those before
it. Each text is scored with several weights for the two, and its probability is the
mean over them, so that a text which one view suits better is judged mostly by that one.
As in the plain word counts, all unknown words together count as one.

Word and piece counts cover every training text, and the attention model learns from
all windows of them, in each round from others. Each task improves its own copy of the
weights, and Spark averages the copies after every round.

Words that make up more than one in ``RARE`` tokens are at most ``RARE`` in number:
their counts go to every task. The other words of each text meet their counts in a
join, in which no word is frequent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.llm.attention import BEFORE, GROUPS, MEMBERS, STEP, SYMBOLS, Scorer, Weights, new_weights, train, windows
from idweave.llm.tables import saved
from idweave.llm.word_hashes import mixed, slices
from idweave.llm.word_pieces import PieceReader

RARE = 1 << 18
ROUNDS, BATCH, LEAST_STEPS, MOST_PASSES = 3, 32, 256, 24
#: Parts of a word's probability that come from its count; the rest comes from the attention model.
FROM_COUNTS = (1.0, 0.9, 0.6, 0.3)
_WORDS, _PIECES, _TEXTS = 0, 1, 2
_COUNTED = 1 << 20  # tokens that a task counts before it passes the counts on


@dataclass
class Corpus:
    """What the training texts hold."""

    words: DataFrame  # word (hash), c
    tokens: int
    distinct: int
    texts: DataFrame  # pieces: those of a text, four bytes each


def _counts(hashes: list[np.ndarray], kind: int) -> pa.RecordBatch:
    values, n = np.unique(np.concatenate(hashes), return_counts=True)
    return _found(kind, values.astype(np.uint64).view(np.int64), n, pa.nulls(len(values), pa.binary()))


def _found(kind: int, values: np.ndarray, n: np.ndarray, pieces: pa.Array) -> pa.RecordBatch:
    columns = [pa.array(np.full(len(values), kind, np.int32)), pa.array(values), pa.array(n.astype(np.int64)), pieces]
    return pa.RecordBatch.from_arrays(columns, ["kind", "value", "n", "pieces"])


def read_corpus(docs: DataFrame, tokenizer: str) -> tuple[Corpus, np.ndarray]:
    """Count all words and pieces of the texts and keep the pieces of each text.

    The second result is the count of each piece, of which the tokenizer bounds the number.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, words, pieces, size = PieceReader(tokenizer), [], [], 0
        for batch in batches:
            for part in slices(batch):
                found = reader.read(part.column("text"))
                words.append(found.hashes)
                pieces.append(found.pieces)
                size += len(found.hashes)
                read, cuts = found.pieces.astype("<i4"), found.text_pieces()
                each = pa.array([read[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
                yield _found(_TEXTS, np.zeros(len(each), np.int64), np.ones(len(each)), each)
                if size >= _COUNTED:
                    yield _counts(words, _WORDS)
                    yield _counts(pieces, _PIECES)
                    words, pieces, size = [], [], 0
        if size:
            yield _counts(words, _WORDS)
            yield _counts(pieces, _PIECES)

    found = saved(docs.select("text").mapInArrow(run, "kind int, value long, n long, pieces binary"), "corpus")
    counted = lambda kind: found.where(F.col("kind") == kind).groupBy("value").agg(F.sum("n").alias("c"))
    words = saved(counted(_WORDS).withColumnRenamed("value", "word"), "corpus-words")
    total = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    pieces = np.zeros(PieceReader(tokenizer).end + 1)
    for row in counted(_PIECES).collect():
        pieces[row["value"]] = row["c"]
    return Corpus(words, total[0], total[1], found.where(F.col("kind") == _TEXTS).select("pieces")), pieces


@dataclass
class PieceSymbols:
    """Pieces as symbols of the attention model: frequent ones on their own, rare ones share one."""

    symbols: np.ndarray  # of each piece
    within: np.ndarray  # log share of each piece among those of its symbol
    shares: np.ndarray  # of each symbol in the corpus

    @classmethod
    def of(cls, counts: np.ndarray) -> PieceSymbols:
        place = np.empty(len(counts), np.int64)
        place[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
        place = np.minimum(place, SYMBOLS - 1)
        symbols = place % GROUPS * MEMBERS + place // GROUPS  # deal frequent pieces out to all groups
        counts = counts + 0.01
        size = np.bincount(symbols, counts, SYMBOLS)
        return cls(symbols, np.log(counts / size[symbols]), size / size.sum())


def lessons(batches: Iterator[pa.RecordBatch], symbol: np.ndarray, turn: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """What the windows of round ``turn`` read and predict, in shuffled batches.

    ``symbol`` gives the symbol of each piece, the end mark last. Each window comes once,
    but those of a task that has few come several times.
    """

    def read() -> Iterator[np.ndarray]:
        met = 0
        for batch in batches:
            for part in slices(batch, "pieces"):
                texts = part.column("pieces").to_pylist()
                symbols = symbol[np.frombuffer(b"".join(texts), "<i4")]
                seen, places = windows(symbols, np.cumsum([0, *(len(x) // 4 for x in texts)]), symbol[-1])
                both = np.hstack([seen, np.where(places >= 0, symbols[places], -1)])
                yield both[(turn - met) % ROUNDS :: ROUNDS]
                met += len(both)

    def dealt(rows: np.ndarray, passes: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        order = np.random.default_rng(len(rows)).permutation(len(rows))
        for i in [*range(0, len(rows), BATCH)] * passes:
            both = rows[order[i : i + BATCH]]
            yield both[:, : BEFORE + STEP], both[:, BEFORE + STEP :]

    enough, kept, full = LEAST_STEPS * BATCH, [], False
    for rows in read():
        kept.append(rows)
        if sum(map(len, kept)) >= enough:
            yield from dealt(np.concatenate(kept), 1)
            kept, full = [], True
    rest = sum(map(len, kept))
    if rest:
        yield from dealt(np.concatenate(kept), 1 if full else min(MOST_PASSES, max(1, enough // rest)))


def fit(texts: DataFrame, symbols: PieceSymbols) -> Weights:
    """Attention weights after some rounds, each on its own part of all windows of the texts.

    A round averages the copies of the weights that the tasks improved.
    """
    weights = new_weights(symbols.shares)
    names, shapes = list(weights), [x.shape for x in weights.values()]
    cuts = np.cumsum([x.size for x in weights.values()])

    def unpack(flat: np.ndarray) -> Weights:
        return {k: x.reshape(s) for k, s, x in zip(names, shapes, np.split(flat.astype(np.float32), cuts[:-1]))}

    def improve(start: Weights, turn: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            steps = 0

            def counted() -> Iterator[tuple[np.ndarray, np.ndarray]]:
                nonlocal steps
                for lesson in lessons(batches, symbols.symbols, turn):
                    steps += 1
                    yield lesson

            better = train(start, counted(), 3e-3 / 2**turn)
            if not steps:
                return
            flat = np.concatenate([x.ravel() for x in better.values()]).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(flat))), pa.array(flat * steps), pa.array(np.full(len(flat), steps))], ["i", "w", "n"]
            )
        return run

    for turn in range(ROUNDS):
        copies = texts.mapInArrow(improve(weights, turn), "i long, w double, n long")
        means = copies.groupBy("i").agg((F.sum("w") / F.sum("n")).alias("w")).orderBy("i").toPandas()["w"].to_numpy()
        if len(means):
            weights = unpack(means)
    return weights


def score_texts(docs: DataFrame, tokenizer: str, training: Column) -> DataFrame:
    """The log10 probability of each text under a model of the texts where ``training`` holds.

    Words end at ASCII white space; letters A-Z count as a-z. Each text ends with a mark
    that counts as a token. Returns one row for each row of ``docs``: doc_id,
    n_tokens, n_known (tokens that occur in training texts), train_tokens, base_score
    (from smoothed word counts alone) and score. ``tokenizer`` is the path of a rank
    file that every executor has.

    A null or empty text is an end mark alone. Repeated rows are each counted and
    scored. Without training texts every word is unknown. Only ``doc_id`` and ``text``
    of ``docs`` are read, besides the columns of ``training``.
    """
    corpus, piece_counts = read_corpus(docs.where(training), tokenizer)
    symbols = PieceSymbols.of(piece_counts)
    scorer = Scorer(fit(corpus.texts, symbols))
    common = corpus.words.where(F.col("c") * F.lit(RARE) > F.lit(corpus.tokens)).toPandas()
    hashes = common["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    # One more row, of no word, so that a search always ends at one.
    hashes = np.append(hashes[order], np.uint64(2**64 - 1))
    counts = np.append(common["c"].to_numpy(np.int64)[order], 0)
    total = corpus.tokens + 0.5 * (corpus.distinct + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = PieceReader(tokenizer)
        for batch in batches:
            for part in slices(batch):
                found = reader.read(part.column("text"))
                logs = scorer.log_shares(symbols.symbols[found.pieces], found.text_pieces(), symbols.symbols[reader.end])
                spelt = np.add.reduceat(logs + symbols.within[found.pieces], found.tokens[:-1])
                at = np.searchsorted(hashes, found.hashes)
                c = np.where(hashes[at] == found.hashes, counts[at], 0)
                rare = c == 0
                add = lambda x: np.add.reduceat(np.where(rare, 0, x), found.texts[:-1])
                counted, spelt = (c + 0.5) / total, np.exp(spelt.astype(np.float64))
                scores = [add(np.log10(part * counted + (1 - part) * spelt)) for part in FROM_COUNTS]
                text = np.repeat(np.arange(part.num_rows), np.diff(found.texts))[rare]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("row"), part.column("doc_id"), pa.array(mixed(part.column("row").to_numpy().astype(np.uint64)).view(np.int64)),
                        pa.nulls(part.num_rows, pa.float64()), pa.array(np.diff(found.texts)), pa.array(add(np.ones(len(c), np.int64))),
                        *map(pa.array, scores),
                    ], names,
                )
                none = lambda kind: pa.nulls(len(text), kind)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("row").take(pa.array(text)), none(part.schema.field("doc_id").type), pa.array(found.hashes[rare].view(np.int64)),
                        pa.array(spelt[rare]), none(pa.int64()), none(pa.int64()), *(none(pa.float64()) for _ in FROM_COUNTS),
                    ], names,
                )

    sums = [f"score_{i}" for i in range(len(FROM_COUNTS))]
    names = ["row", "doc_id", "word", "spelt", "n_tokens", "n_known", *sums]
    kind = docs.schema["doc_id"].dataType.simpleString()
    # A text's totals, and a row for each of its rare words; the name of a total is no word.
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        run, f"row long, doc_id {kind}, word long, spelt double, n_tokens long, n_known long, " + ", ".join(f"{x} double" for x in sums)
    )
    c, rare = F.coalesce("c", F.lit(0)), F.col("spelt").isNotNull()
    mix = lambda part: F.log10(F.lit(part) * (c + 0.5) / F.lit(total) + F.lit(1 - part) * F.col("spelt"))
    best = F.greatest(*sums)
    mean = sum((F.pow(F.lit(10.0), F.col(x) - best) for x in sums), F.lit(0.0)) / len(sums)
    return (
        rows.join(corpus.words, "word", "left")
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.when(rare, (c > 0).cast("long")).otherwise(F.col("n_known"))).alias("n_known"),
            *(F.sum(F.when(rare, mix(part)).otherwise(F.col(x))).alias(x) for part, x in zip(FROM_COUNTS, sums)),
        )
        .select(
            "doc_id", "n_tokens", "n_known", F.lit(corpus.tokens).cast("long").alias("train_tokens"),
            F.col(sums[0]).alias("base_score"), (best + F.log10(mean)).alias("score"),
        )
    )
