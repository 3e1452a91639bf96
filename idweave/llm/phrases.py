"""Mining the phrases of each language whose words occur together more than apart.

Tasks count phrases in tries (see ``phrase_trie``), whose sorted runs meet by phrase. A
phrase is frequent only if all its parts are. So words are counted first, then pairs of
frequent words, then phrases of three and four words whose pairs are all frequent. What
is frequent is passed on as a bitmap of hashes of a fixed size: a few phrases more are
counted where hashes meet, and none is missed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idweave.llm.phrase_trie import ID, PhraseTrie
from idweave.llm.tables import saved
from idweave.llm.word_hashes import mixed, slices, span_hashes, text_bytes, word_spans, words_of

LONGEST = 4
SLOTS = 1 << 26
#: Tasks pass on so many counted phrases at once.
SENT = 20_000
_U = np.uint64
_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[*b".,;:!?\n\x0b\x0c\r"]] = True
_WORD = ~_BREAKS
_WORD[[0x20, 0x09]] = False
#: The borders of pieces, and the words in them.
PIECE_BORDER, PIECE_WORD = r"[.,;:!?\x0A-\x0D]", r"[^\x20\x09.,;:!?\x0A-\x0D]+"


def _language_hashes(column: pa.Array) -> np.ndarray:
    """A hash for each row's language; the mark before a name keeps empty ones apart from none."""
    return words_of(pa.array([f"={x}" for x in column.to_pylist()], pa.string()), np.ones(256, dtype=bool))[0]


def _slots(languages: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    return (mixed(languages + phrases) & _U(SLOTS - 1)).astype(np.int64)


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mixed(first + _U(1)) + second


def slot_bitmap(slots: DataFrame) -> np.ndarray:
    """Which of all slots occur in ``slots`` (slot), as packed bits of a fixed size."""
    place = F.col("slot") + 1  # Spark's bitmaps count from 1
    parts = slots.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros(SLOTS // 8, np.uint8)
    for part, bits in parts.collect():
        start = (part - 1) * len(bits)
        out[start : start + len(bits)] = np.frombuffer(bytes(bits), np.uint8)
    return out


def _set(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def count_phrases(docs: DataFrame, words: np.ndarray, pairs: np.ndarray | None, least: int) -> DataFrame:
    """lang, phrase (bytes of word ids) and a, its count, of phrases that occur ``least`` times.

    Without ``pairs``, all pairs of words that are set in the bitmap ``words``; with it,
    phrases of three and four words whose pairs are set too.
    """
    longest = 2 if pairs is None else LONGEST
    shortest = longest if pairs is None else 3

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, PhraseTrie] = {}

        def spilled(keep: float) -> Iterator[pa.RecordBatch]:
            for lang, trie in tries.items():
                for phrases, counts in _joined(trie.spill(int(trie.size * keep))):
                    langs = pa.array([lang], pa.string()).take(pa.array(np.zeros(len(counts), np.int64)))
                    yield pa.RecordBatch.from_arrays([langs, pa.array(phrases, pa.binary()), pa.array(counts, pa.int64())], ["lang", "phrase", "a"])

        for batch in batches:
            for part in slices(batch):
                data, borders = text_bytes(part.column("text"))
                starts, ends = word_spans(data, borders, _WORD)
                if not len(starts):
                    continue
                ids = span_hashes(data, starts, ends)
                text = np.searchsorted(borders, starts, "right") - 1
                langs = _language_hashes(part.column("lang"))[text]
                breaks = np.cumsum(_BREAKS[data])[starts]
                usable = _set(words, _slots(langs, ids))
                linked = usable[:-1] & usable[1:] & (text[1:] == text[:-1]) & (breaks[1:] == breaks[:-1])
                if pairs is not None:
                    linked[linked] = _set(pairs, _slots(langs[:-1], _pair(ids[:-1], ids[1:]))[linked])
                # How many words a phrase may have from each place on, up to the longest.
                reach = np.ones(len(ids), np.int64)
                for _ in range(longest - 1):
                    reach[:-1] = np.where(linked, np.minimum(reach[1:] + 1, longest), 1)
                names = part.column("lang").to_pylist()
                raw = ids.astype(">u8").tobytes()
                places = np.flatnonzero(reach >= shortest)
                for i, first, last in _runs(text[places]):
                    at = places[first:last]
                    trie = tries.setdefault(names[i], PhraseTrie())
                    trie.add(Counter([raw[a:b] for a, b in zip((at * ID).tolist(), ((at + reach[at]) * ID).tolist())]))
                if sum(t.size for t in tries.values()) > PhraseTrie().room:
                    yield from spilled(0.5)
        yield from spilled(0)

    found = docs.select("lang", "text").mapInArrow(run, "lang string, phrase binary, a long")
    if longest > shortest:  # a phrase of four words is also one of three
        found = found.groupBy("lang", "phrase").agg(F.sum("a").alias("a")).select(
            "lang", F.explode(F.array_distinct(F.array(first_words("phrase", shortest), "phrase"))).alias("phrase"), "a"
        )
    return found.groupBy("lang", "phrase").agg(F.sum("a").alias("a")).where(F.col("a") >= least)


def _joined(runs: Iterable[tuple[list[bytes], list[int]]]) -> Iterator[tuple[list[bytes], list[int]]]:
    """Sorted runs, joined into some of at least ``SENT`` phrases."""
    phrases, counts = [], []
    for more, n in runs:
        phrases += more
        counts += n
        if len(counts) >= SENT:
            yield phrases, counts
            phrases, counts = [], []
    if counts:
        yield phrases, counts


def _runs(values: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Each run of equal values, with its first place and the one after its last."""
    cuts = np.flatnonzero(np.diff(values)) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(values)]):
        if b > a:
            yield int(values[a]), a, b


def n_words(phrase: str) -> Column:
    return (F.octet_length(phrase) / ID).cast("int")


def first_words(phrase: str, n: int) -> Column:
    return F.substring(phrase, 1, n * ID)


def word_counts(docs: DataFrame) -> DataFrame:
    """lang, word and n: how often each word occurs."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = F.regexp_extract_all("text", F.lit(PIECE_WORD), F.lit(0))
    return docs.select("lang", F.explode(words).alias("word")).select("lang", F.translate("word", upper, upper.lower()).alias("word")).groupBy(
        "lang", "word"
    ).agg(F.count("*").alias("n"))


def with_ids(words: DataFrame) -> DataFrame:
    """Frequent words with their ids and bitmap slots."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = words_of(batch.column("word"), _WORD)[0]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(ids.astype(">u8").view("V8").tolist(), pa.binary()), pa.array(_slots(_language_hashes(batch.column("lang")), ids))],
                ["lang", "word", "n", "phrase", "slot"],
            )

    return words.mapInArrow(run, "lang string, word string, n long, phrase binary, slot long")


def pair_slots(pairs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.frombuffer(b"".join(batch.column("phrase").to_pylist()), ">u8").astype(_U).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(_slots(_language_hashes(batch.column("lang")), _pair(ids[:, 0], ids[:, 1])))], ["slot"])

    return pairs.select("lang", "phrase").mapInArrow(run, "slot long")


def without_parts(phrases: DataFrame) -> DataFrame:
    """Drop phrases that occur four times in five within one longer phrase."""
    size, part = n_words("phrase"), lambda start, n: F.substring("phrase", 1 + start * ID, n * ID)
    parts = F.when(size == 4, F.array(part(0, 3), part(1, 3), part(0, 2), part(1, 2), part(2, 2))).otherwise(F.array(part(0, 2), part(1, 2)))
    longer = phrases.where(size > 2).select("lang", F.explode(parts).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    return phrases.join(longer, ["lang", "phrase"], "left").where(F.coalesce(5 * F.col("within") < 4 * F.col("a"), F.lit(True))).select("lang", "phrase", "a")


def scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Add l, r and score of the cut at which a phrase holds together least."""
    cuts = F.transform(F.sequence(F.lit(1), n_words("phrase") - 1), lambda k: F.struct(
        k.alias("k"), F.substring(F.col("phrase"), F.lit(1), k * ID).alias("first"), F.substring(F.col("phrase"), k * ID + 1, F.lit(LONGEST * ID)).alias("rest")
    ))
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    score = F.call_function("div", F.lit(2_000_000).cast("decimal(10,0)") * exact("a"), exact("l") + exact("r"))
    cut = phrases.select("lang", "phrase", "a", F.inline(cuts)).join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    least = cut.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return least.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def spelt(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Turn word ids into words, space-joined."""
    each = F.transform(F.sequence(F.lit(0), n_words("phrase") - 1), lambda i: F.struct(i.alias("i"), F.substring(F.col("phrase"), i * ID + 1, F.lit(ID)).alias("id")))
    found = phrases.select("lang", "phrase", F.inline(each)).join(words.select("lang", F.col("phrase").alias("id"), "word"), ["lang", "id"])
    names = found.groupBy("lang", "phrase").agg(F.array_sort(F.collect_list(F.struct("i", "word"))).alias("w"))
    return phrases.join(names.select("lang", "phrase", F.array_join("w.word", " ").alias("name")), ["lang", "phrase"]).drop("phrase").withColumnRenamed("name", "phrase")


def mine_collocations(docs: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words of each language.

    ``docs`` has lang and text. Letters A-Z count as a-z. Phrases don't reach over
    punctuation marks or line ends and occur at least ``least`` times. A phrase is cut
    into a first part (l occurrences) and a rest (r) where 2000000 * a / (l + r) is
    least; this is its score, rounded down. A phrase that mostly occurs within a longer
    one is left out.

    Returns lang, rank (from 1; ties by count, then by phrase), phrase, a, l, r, n (all
    words of the language) and score. A null text has no words and a null language
    counts as ``und``; repeated rows count each time. A text of any length is read whole.
    An empty table gives no row. Other columns are not read.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    all_words = saved(word_counts(docs), "words")
    words = saved(with_ids(all_words.where(F.col("n") >= least)), "frequent-words")
    word_bits = slot_bitmap(words)
    pairs = saved(count_phrases(docs, word_bits, None, least), "pairs")
    longer = saved(count_phrases(docs, word_bits, slot_bitmap(pair_slots(pairs)), least), "longer-phrases")
    phrases = pairs.unionByName(longer)
    counts = words.select("lang", "phrase", F.col("n").alias("a")).unionByName(phrases)
    ranked = saved(spelt(scored(without_parts(phrases), counts), words), "scored-phrases")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First within parts of a language, so that no task sorts all phrases of a large one.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    first = ranked.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    best = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = all_words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
