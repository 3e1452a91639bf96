"""Grouping the spelling variants of a corpus's words by reduced-alphabet generation.

Letters are hashed to a few symbols, which leaves each word a reduced word. Words that
differ by one letter have reduced words that are equal or differ by one symbol. So each
word is looked up under its reduced word and everything one edit away from it, and what
is found there is compared letter by letter.

Of a pair of words of one length only the one whose differing symbol is lower generates
the other's reduced word, and of two lengths only the longer one, by leaving a symbol
out. Every pair is found once, and no insertion has to be tried.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.llm.tables import saved
from idweave.llm.word_hashes import mixed

SYMBOLS = 8
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_UNDO = _U(pow(_BASE, -1, 1 << 64))
#: A number for each symbol; a reduced word's name is a sum of these times powers of the base.
_VALUES = np.random.default_rng(5).integers(1, 1 << 63, SYMBOLS, dtype=np.uint64)
ITSELF, NEIGHBOUR = 0, 1


def reduced_names(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of each word's reduced word and of those one edit away from it.

    Returns the names, the place of the word that each belongs to, and ITSELF or NEIGHBOUR.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(_U)
    symbols = (mixed(letters) % _U(SYMBOLS)).astype(np.int64)
    owner = np.repeat(np.arange(len(words)), sizes)
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(letters)) - starts[owner]
    powers = np.full(int(sizes.max(initial=0)) + 1, _BASE, _U)
    powers[0] = 1
    power = np.multiply.accumulate(powers)[place]
    sums = np.concatenate([np.zeros(1, _U), np.cumsum(_VALUES[symbols] * power, dtype=_U)])
    before = sums[:-1] - sums[starts][owner]
    whole = sums[starts + sizes] - sums[starts]
    first = place == 0
    first[1:] |= symbols[1:] != symbols[:-1]  # leaving out any of several equal symbols gives one word
    after = whole[owner] - before - _VALUES[symbols] * power
    at, other = np.nonzero(np.arange(SYMBOLS) > symbols[:, None])
    named = lambda sums, sizes: mixed(sums + mixed(sizes.astype(_U)))
    names = [
        named(whole, sizes),
        named((before + after * _UNDO)[first], sizes[owner][first] - 1),
        named(whole[owner[at]] + (_VALUES[other] - _VALUES[symbols[at]]) * power[at], sizes[owner[at]]),
    ]
    kinds = np.repeat([ITSELF, NEIGHBOUR], [len(words), len(names[1]) + len(names[2])])
    return np.concatenate(names), np.concatenate([np.arange(len(words)), owner[first], owner[at]]), kinds


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (id, word, n) one edit apart, once each: a and b with id, word and n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                names, owners, kinds = reduced_names(part.column("word").to_pylist())
                ids = part.column("id").to_numpy()[owners]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names.view(np.int64)), pa.array(ids), pa.array(kinds.astype(np.int8))], ["name", "id", "kind"]
                )

    names = words.select("id", "word").mapInArrow(run, "name long, id long, kind byte")
    own = names.where(F.col("kind") == ITSELF).select("name", F.col("id").alias("b_id"))
    candidates = names.withColumnRenamed("id", "a_id").join(own, "name").where((F.col("kind") == NEIGHBOUR) | (F.col("a_id") < F.col("b_id")))
    side = lambda x: words.select(F.col("id").alias(f"{x}_id"), F.struct("word", "n").alias(x))
    return candidates.join(side("a"), "a_id").join(side("b"), "b_id").where(F.levenshtein("a.word", "b.word", 1) == 1).select("a", "b")


def last_forms(forms: DataFrame) -> DataFrame:
    """word and root: where the steps from each word to its form end.

    A form is more frequent than its word, so steps end. Each turn doubles their length.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = saved(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "roots")
        if longer.where("further IS NOT NULL").isEmpty():
            return roots
        roots = longer.select("word", "root")


def spelling_variants(occurrences: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """The likely right form of each word of a corpus.

    ``occurrences`` has one row for each occurrence of a ``word``. Words of at least
    ``shortest`` letters that occur ``least`` times take part. Two are near if one
    letter more, less or replaced makes one of the other. A word's ``form`` is its most
    frequent near word (the first in code-point order of equally frequent ones) if that
    is ``ratio`` times as frequent as the word; ``root`` follows forms to the last.

    Returns word, form (null if none), root (the word itself if none), n, n_near and
    form_n. Null words don't count; repeated rows do. Words are compared as they are,
    upper and lower case apart. Very long words take part like others. An empty table
    gives no row. Other columns are not read.
    """
    words = occurrences.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    words = saved(words.select(F.monotonically_increasing_id().alias("id"), "word", "n"), "vocabulary")
    near = near_words(words).select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
    ranked = near.select("a.word", "a.n", F.struct((-F.col("b.n")).alias("less"), F.col("b.word").alias("word")).alias("other"))
    alone = words.select("word", "n", F.lit(None).cast(ranked.schema["other"].dataType).alias("other"))
    best = ranked.unionByName(alone).groupBy("word", "n").agg(F.count("other").alias("n_near"), F.min("other").alias("best"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    found = saved(
        best.select("word", "n", "n_near", F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")), "forms"
    )
    return found.join(last_forms(found.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
