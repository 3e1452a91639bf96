"""Removing benchmark passages from training documents.

The words of benchmark items form generalised suffix automata, one for each block of
items. A document's words run through them while the length of the longest match that
ends at each word is tracked. Where the match is at least a window long, its words are
leaked. Items shorter than a window leak as a whole.

Most words need no automaton: a match as long as the shortest window is a stretch of
word pairs that the benchmark has. A table of ``2 ** BITS`` bits, however large the
benchmark is, tells every task which pairs may be such. Documents without a stretch are
done. Equal stretches of the others are scanned once, by the tasks of those blocks that
share a window with them; each task builds the automaton of its block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from idweave.llm.tables import narrowed, saved, widened
from idweave.llm.word_hashes import ALPHANUMERIC, mixed, shingles, slices, text_bytes, word_spans, words_of
from idweave.operators.components import splittable_join

BITS = 22
BLOCK_WORDS = 50_000  # words of the items in one automaton, at about 1 KB each
TASK_WORDS = 1_000_000  # words that one task runs through an automaton
_U = np.uint64


class SuffixAutomaton:
    """All runs of words of several items, with the items that hold each run of ``window`` words."""

    def __init__(self, items: Iterable[tuple[object, list[int]]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[set] = [set()]
        whole: dict[int, list[tuple[int, object]]] = {}
        for name, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word, ends)
                ends[last].add(name)
            if 0 < len(words) < window:
                whole.setdefault(last, []).append((len(words), name))
        order = sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True)
        for state in order:  # an item that has a run has its suffixes
            if self.length[self.link[state]] >= window:
                ends[self.link[state]] |= ends[state]
        # For each state: the items with the last ``window`` words of its runs, and the short items that end there.
        self.items: list[frozenset] = [frozenset()] * len(self.link)
        self.short: list[tuple] = [()] * len(self.link)
        gathered: dict[int, set] = {}
        for state in order:
            if self.length[state] >= window > self.length[self.link[state]]:
                gathered[state] = ends[state]
        for state in reversed(order):
            parent = self.link[state]
            self.short[state] = (*whole.get(state, ()), *self.short[parent])
            if self.length[parent] >= window:
                self.items[state] = self.items[parent]
            elif state in gathered:
                self.items[state] = frozenset(gathered[state])

    def _new(self, length: int, link: int, after: dict[int, int], ends: list[set]) -> int:
        self.next.append(after)
        self.length.append(length)
        self.link.append(link)
        ends.append(set())
        return len(self.link) - 1

    def _split(self, state: int, word: int, ends: list[set]) -> int:
        """The state of exactly the run at ``state`` and then ``word``."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, self.link[target], dict(self.next[target]), ends)
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int, ends: list[set]) -> int:
        if word in self.next[last]:
            return self._split(last, word, ends)
        made = self._new(self.length[last] + 1, 0, {}, ends)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = made
            last = self.link[last]
        if last >= 0:
            self.link[made] = self._split(last, word, ends)
        return made

    def scan(self, words: list[int], hit: np.ndarray, found: set) -> None:
        """Mark in ``hit`` the words that lie in a window of an item, and add those items to ``found``."""
        state = matched = 0
        left = upto = 0  # the leaked stretch that ended last
        for i, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            run = matched if matched >= self.window else 0
            if run:
                found |= self.items[state]
            for length, name in self.short[state]:
                if length <= matched:
                    found.add(name)
                    run = max(run, length)
            if run:
                if left <= i - run <= upto:
                    hit[upto:i] = True
                else:
                    left = i - run
                    hit[left:i] = True
                upto = i


@dataclass
class Marks:
    """Which words or pairs of neighbouring words the benchmark may have."""

    least: int  # words in the shortest window
    known: np.ndarray  # by a hash of one or two words

    def stretches(self, words: np.ndarray, cuts: np.ndarray) -> dict[int, list[tuple[int, int]]]:
        """For each text (between two cuts) where a window may occur: the stretches of words that can hold one."""
        need = max(1, self.least - 1)
        sums = np.concatenate([[0], np.cumsum(self.known[_slots(words, self.least)])])
        full = np.flatnonzero(sums[need:] - sums[:-need] == need)
        out: dict[int, list[tuple[int, int]]] = {}
        if not len(full):
            return out
        breaks = np.flatnonzero(np.diff(full) > 1) + 1
        firsts, lasts = full[np.concatenate([[0], breaks])], full[np.concatenate([breaks - 1, [len(full) - 1]])]
        for first, last in zip(firsts.tolist(), (lasts + self.least).tolist()):
            text = int(np.searchsorted(cuts, first, "right")) - 1
            while first < last:  # a stretch may reach over the end of a text
                end = min(last, int(cuts[text + 1]))
                if end - first >= self.least:
                    out.setdefault(text, []).append((first, end))
                first, text = end, text + 1
        return out


def _slots(words: np.ndarray, least: int) -> np.ndarray:
    """A slot for each word if a window may be one word long, else for each pair of neighbours."""
    return ((words if least == 1 else mixed(words[:-1] * _U(3) + words[1:])) >> _U(64 - BITS)).astype(np.int64)


def _hashes(words: pa.Scalar) -> np.ndarray:
    return np.frombuffer(words.as_py(), _U)


def item_words(benchmark: DataFrame, window: int) -> DataFrame:
    """The words of all items that have some: item_id, words (hashes) and n (their number).

    Long items come in several rows, which overlap so that each window lies in one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, cuts = words_of(part.column("text"), ALPHANUMERIC)
                rows = [
                    (i, words[at : min(at + BLOCK_WORDS + window - 1, end)])
                    for i, (start, end) in enumerate(zip(cuts, cuts[1:]))
                    for at in range(start, max(end - window + 1, start + (end > start)), BLOCK_WORDS)
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("item_id").take(pa.array([i for i, _ in rows], pa.int64())),
                        pa.array([x.tobytes() for _, x in rows], pa.binary()), pa.array([len(x) for _, x in rows], pa.int64()),
                    ], ["item_id", "words", "n"],
                )

    kind = StructField("item_id", benchmark.schema["item_id"].dataType)
    return benchmark.select("item_id", "text").mapInArrow(run, StructType([kind, StructField("words", BinaryType()), StructField("n", LongType())]))


def _from_words(rows: DataFrame, values, name: str, *others: str) -> DataFrame:
    """The distinct ``values(words)`` of each row as column ``name``, with its ``others``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(values(_hashes(x))).astype(np.int64) for x in batch.column("words")]
            at = pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([*found, np.zeros(0, np.int64)])), *(batch.column(c).take(at) for c in others)], [name, *others]
            )

    return rows.mapInArrow(run, StructType([StructField(name, LongType()), *(rows.schema[c] for c in others)]))


def _scan_stretches(stretches: DataFrame, items: DataFrame, window: int, least: int) -> DataFrame:
    """The leaks in distinct stretches (stretch, words): stretch, hit (a byte for each word) and items."""
    blocks = max(1, -(-(items.agg(F.sum("n")).first()[0] or 0) // BLOCK_WORDS))
    items = items.withColumn("block", F.pmod(F.xxhash64("words"), F.lit(blocks)))
    windows_of = lambda words: shingles(words, least).view(np.int64)
    held = _from_words(items, windows_of, "gram", "block").distinct()
    sized = stretches.withColumn("n", (F.length("words") / 8).cast("long"))
    routes = saved(
        splittable_join(_from_words(sized, windows_of, "gram", "stretch", "n"), held, "gram").select("stretch", "block", "n").distinct(),
        "routes",
    )
    tasks = routes.groupBy("block").agg(F.ceil(F.sum("n") / TASK_WORDS).alias("tasks"))
    task = F.pmod(F.xxhash64("stretch"), F.col("tasks")).alias("task")
    sent = splittable_join(routes.drop("n"), tasks, "block").select("stretch", "block", task).join(stretches, "stretch")
    needed = items.join(tasks, "block").withColumn("task", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1)))

    def run(texts: pa.Table, known: pa.Table) -> pa.Table:
        names = known.column("item_id").to_pylist()
        automaton = SuffixAutomaton(((name, _hashes(x).tolist()) for name, x in zip(names, known.column("words"))), window)
        out = []
        for stretch, words in zip(texts.column("stretch").to_pylist(), texts.column("words")):
            words = _hashes(words).tolist()
            hit, found = np.zeros(len(words), bool), set()
            automaton.scan(words, hit, found)
            if found:
                out.append((stretch, hit.tobytes(), list(found)))
        kinds = [pa.string(), pa.binary(), pa.list_(known.schema.field("item_id").type)]
        return pa.table([pa.array([x[i] for x in out], kind) for i, kind in enumerate(kinds)], names=["stretch", "hit", "items"])

    schema = StructType([StructField("stretch", StringType()), StructField("hit", BinaryType()), StructField("items", ArrayType(items.schema["item_id"].dataType))])
    return sent.groupBy("block", "task").cogroup(needed.groupBy("block", "task")).applyInArrow(run, schema)


def _split(rows: DataFrame, marks: Marks | None, suspected: bool, with_text: bool) -> DataFrame:
    """The rows with stretches that may be leaked, or those without: others, n_words, stretches (and text)."""
    kept = ["others", *(["text"] if with_text else [])]
    kind = pa.list_(pa.struct([("first", pa.int64()), ("words", pa.binary())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, cuts = words_of(part.column("text"), ALPHANUMERIC)
                found = marks.stretches(words, cuts) if marks and len(words) >= marks.least else {}
                chosen = np.full(part.num_rows, not suspected)
                chosen[list(found)] = suspected
                lists = [
                    [{"first": a - int(cuts[i]), "words": words[a:b].tobytes()} for a, b in found.get(i, ())]
                    for i in np.flatnonzero(chosen).tolist()
                ]
                own = part.filter(pa.array(chosen))
                yield pa.RecordBatch.from_arrays(
                    [*(own.column(c) for c in kept), pa.array(np.diff(cuts)[chosen]), pa.array(lists, kind)], [*kept, "n_words", "stretches"]
                )

    stretch = StructType([StructField("first", LongType()), StructField("words", BinaryType())])
    return rows.mapInArrow(
        run, StructType([*(rows.schema[c] for c in kept), StructField("n_words", LongType()), StructField("stretches", ArrayType(stretch))])
    )


def _scan(docs: DataFrame, benchmark: DataFrame, window: int, clean: bool, coverage: float) -> DataFrame:
    """All documents with their leaks counted, or those that stay, without their leaks (``clean``)."""
    items = saved(item_words(benchmark, window), "benchmark-words")
    shortest, rows, marks = items.agg(F.min("n")).first()[0], narrowed(docs, "text"), None
    if shortest:
        least = min(shortest, window)
        known = np.zeros(1 << BITS, dtype=bool)
        # At most 2 ** BITS different slots come to the driver.
        known[_from_words(items, lambda words: _slots(words, least), "slot").distinct().toPandas()["slot"].to_numpy(np.int64)] = True
        marks = Marks(least, known)
    item = StructField("items", ArrayType(benchmark.schema["item_id"].dataType))
    counts = [StructField("n_words", LongType()), StructField("n_hit", LongType()), item]
    clear = _split(rows, marks, False, clean)
    back = widened(docs, "text") if clean else [F.col("others")[c].alias(c) for c in docs.columns if c != "text"]
    added = [] if clean else ["n_words", "n_hit", "items"]
    if not clean:
        clear = clear.withColumn("n_hit", F.lit(0).cast("long")).withColumn("items", F.array().cast(item.dataType))
    if marks is None:
        return clear.select(*back, *added)

    suspects = saved(_split(rows, marks, True, clean).withColumn("row", F.monotonically_increasing_id()), "suspects")
    each = suspects.select("row", F.explode("stretches").alias("s")).select("row", "s.first", "s.words", F.md5("s.words").alias("stretch"))
    distinct = saved(each.groupBy("stretch").agg(F.first("words").alias("words")), "stretches")
    leaks = saved(_scan_stretches(distinct, items, window, marks.least), "leaks")
    hits = splittable_join(each.drop("words"), leaks, "stretch").groupBy("row").agg(F.collect_list(F.struct("first", "hit", "items")).alias("hits"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[int, tuple[np.ndarray, set]] = {}
            sizes = batch.column("n_words").to_pylist()
            for i, leaked in enumerate(batch.column("hits").to_pylist()):
                if leaked:
                    found[i] = np.zeros(sizes[i], bool), set()
                for leak in leaked or ():
                    found[i][0][leak["first"] :][: len(leak["hit"])] |= np.frombuffer(leak["hit"], bool)
                    found[i][1].update(leak["items"])
            if clean:
                data, borders = text_bytes(batch.column("text"))
                starts, ends = word_spans(data, borders, ALPHANUMERIC)
                part = batch.select(["others", "text"])
                yield _cleaned(part, found, data, borders, starts, ends, np.searchsorted(starts, borders), coverage)
                continue
            hit, names = np.zeros(batch.num_rows, np.int64), [[]] * batch.num_rows
            for i, (which, own) in found.items():
                hit[i], names[i] = which.sum(), sorted(own, key=lambda x: (x is None, x))
            kind = batch.schema.field("hits").type.value_type.field("items").type
            yield pa.RecordBatch.from_arrays(
                [batch.column("others"), batch.column("n_words"), pa.array(hit), pa.array(names, kind)], ["others", "n_words", "n_hit", "items"]
            )

    shape = [rows.schema["others"], *([rows.schema["text"]] if clean else counts)]
    done = suspects.drop("stretches").join(hits, "row", "left").mapInArrow(finish, StructType(shape))
    return clear.select(*back, *added).unionByName(done.select(*back, *added))


def _cleaned(part, found, data, borders, starts, ends, cuts, coverage) -> pa.RecordBatch:
    """The rows without their leaked spans, and without the texts that are mostly leaked."""
    texts, keep = {}, np.ones(part.num_rows, dtype=bool)
    for i, (hit, _) in found.items():
        keep[i] = hit.mean() <= coverage
        at = np.flatnonzero(hit)
        runs = np.split(at, np.flatnonzero(np.diff(at) > 1) + 1)
        left, pieces = borders[i], []
        for run in runs:
            pieces.append(data[left : starts[cuts[i] + run[0]]].tobytes())
            left = ends[cuts[i] + run[-1]]
        texts[i] = b"".join([*pieces, data[left : borders[i + 1]].tobytes()]).decode()
    if texts:
        column = part.column("text").to_pylist()
        for i, text in texts.items():
            column[i] = text
        part = part.set_column(part.schema.get_field_index("text"), "text", pa.array(column, part.column("text").type))
    return part.filter(pa.array(keep))


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (leaked words) and ``items`` to every document, instead of its text.

    Words are runs of ASCII letters, digits and characters of other scripts;
    A-Z count as a-z. A word is leaked if it lies in ``window`` consecutive
    words of an item, or in a whole item that is shorter. Null texts have no
    words. Repeated rows, and items with equal text, count each. Without items
    nothing is leaked; an empty table gives none.
    """
    return _scan(docs.drop("n_words", "n_hit", "items"), benchmark, window, False, 1.0)


def remove_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10, coverage: float = 0.5) -> DataFrame:
    """The documents without their leaked spans, and without those of which more than ``coverage`` is leaked.

    All columns stay; see :func:`find_leaks` for what is leaked.
    """
    return _scan(docs, benchmark, window, True, coverage)
