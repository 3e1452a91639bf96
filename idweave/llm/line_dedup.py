"""Removing lines that many documents share, reversibly.

An index keeps every long line of every document as a 128-bit key, and for each
key an exact count of its holders with the least and greatest document id. Lines
held by two documents or more are shared: only the document with the least id
keeps them. Cuckoo filters, one for each shard of the keys, hold the shared
keys. They sort out most lines before the exact counts are joined. Adding
documents inserts keys that become shared; removing documents deletes those that
no longer are, so the lines come back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.llm.cuckoo import CuckooFilter
from idweave.llm.tables import BLANKS, saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHARD_KEYS = 250_000
#: Each shard's lines go to so many tasks, each with a copy of its filter, as one line may fill a third of a shard.
COPIES = 32
KEY = ["hi", "lo"]


@dataclass
class LineIndex:
    lines: DataFrame  # doc_row, doc_id, place, hi, lo: every long line
    counts: DataFrame  # hi, lo, holders, least, greatest
    filters: DataFrame  # shard, keys, filter: the shared keys
    shards: int


def line_key(line: Column) -> Column:
    """What makes lines equal: no blanks at the ends, and A-Z as a-z."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def row_key() -> Column:
    """Tells apart rows that repeat an id with another text."""
    return F.xxhash64("doc_id", "text")


def long_lines(docs: DataFrame, shortest: int) -> DataFrame:
    # The key is worked out before the text is split, not again for each line.
    lines = docs.select(row_key().alias("doc_row"), "doc_id", F.split("text", "\n").alias("lines"))
    lines = lines.select("doc_row", "doc_id", F.posexplode("lines").alias("place", "line"))
    lines = lines.withColumn("line", line_key("line")).where(F.length("line") >= shortest)
    return lines.select("doc_row", "doc_id", "place", F.xxhash64("line").alias("hi"), F.xxhash64(F.lit(1), "line").alias("lo"))


def _count(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*KEY).agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("least"), F.max("doc_id").alias("greatest")
    )


def _shard(shards: int) -> Column:
    return F.pmod("lo", F.lit(shards)).cast("int")


def _build_filters(shared: DataFrame, shards: int) -> DataFrame:
    def build(keys: pd.DataFrame) -> pd.DataFrame:
        values, room = keys["hi"].to_numpy(), len(keys)
        while True:
            made = CuckooFilter.sized_for(room)
            if made.insert(values):
                return pd.DataFrame({"shard": keys["shard"].iloc[:1], "keys": [len(values)], "filter": [made.to_bytes()]})
            room *= 2

    return shared.select(_shard(shards).alias("shard"), "hi").groupBy("shard").applyInPandas(build, "shard int, keys long, filter binary")


def index_lines(docs: DataFrame, shortest: int = 10) -> LineIndex:
    """Index the lines of ``shortest`` characters or more of ``docs`` (doc_id, text)."""
    lines = saved(long_lines(docs, shortest), "lines")
    counts = saved(_count(lines), "line-counts")
    shared = counts.where("least < greatest")
    shards = max(1, -(-shared.count() // SHARD_KEYS))
    return LineIndex(lines, counts, saved(_build_filters(shared, shards), "line-filters"), shards)


def _refresh(index: LineIndex, lines: DataFrame, counts: DataFrame, touched: DataFrame) -> LineIndex:
    """The index with new tables, its filters changed by the touched keys that became or ceased to be shared."""
    shared = lambda df, name: df.join(touched, KEY, "left_semi").where("least < greatest").select(*KEY, F.lit(True).alias(name))
    changes = (
        shared(counts, "now").join(shared(index.counts, "before"), KEY, "full")
        .where("now IS NULL OR before IS NULL")
        .select(_shard(index.shards).alias("shard"), "hi", F.col("now").isNotNull().alias("add"))
    )

    def change(old: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
        add = keys.loc[keys["add"], "hi"].to_numpy(np.int64)
        gone = keys.loc[~keys["add"], "hi"].to_numpy(np.int64)
        made = CuckooFilter.from_bytes(old["filter"].iloc[0]) if len(old) else CuckooFilter.sized_for(len(add))
        made.delete(gone)
        fits = made.insert(add)
        shard = (old if len(old) else keys)["shard"].iloc[:1].to_numpy()
        n = (int(old["keys"].iloc[0]) if len(old) else 0) + len(add) - len(gone)
        return pd.DataFrame({"shard": shard, "keys": [n], "filter": [made.to_bytes() if fits else None]})

    filters = saved(
        index.filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(change, index.filters.schema), "line-filters"
    )
    full = filters.where("filter IS NULL").select("shard")
    again = counts.where("least < greatest").withColumn("shard", _shard(index.shards)).join(full, "shard", "left_semi")
    filters = filters.where("filter IS NOT NULL").unionByName(_build_filters(again.drop("shard"), index.shards))
    return LineIndex(lines, counts, saved(filters, "line-filters"), index.shards)


def add_documents(index: LineIndex, docs: DataFrame, shortest: int = 10) -> LineIndex:
    """The index with more documents; ``index`` stays valid as it was."""
    new = saved(long_lines(docs, shortest), "lines")
    more = saved(_count(new), "line-counts")
    counts = index.counts.unionByName(more).groupBy(*KEY).agg(
        F.sum("holders").alias("holders"), F.min("least").alias("least"), F.max("greatest").alias("greatest")
    )
    return _refresh(index, saved(index.lines.unionByName(new), "lines"), saved(counts, "line-counts"), more.select(*KEY))


def remove_documents(index: LineIndex, ids: DataFrame) -> LineIndex:
    """The index without the documents whose ``doc_id`` is in ``ids``; lines that only they repeated are free again."""
    ids = ids.select("doc_id").distinct()
    touched = saved(index.lines.join(ids, "doc_id", "left_semi").select(*KEY).distinct(), "line-touched")
    lines = saved(index.lines.join(ids, "doc_id", "left_anti"), "lines")
    counts = index.counts.join(touched, KEY, "left_anti").unionByName(_count(lines.join(touched, KEY, "left_semi")))
    return _refresh(index, lines, saved(counts, "line-counts"), touched)


def _maybe_shared(index: LineIndex) -> DataFrame:
    """The lines that pass the filters: all shared ones and a few others.

    Each task gets the lines of some shards, in order, with each shard's filter before
    its lines, so it holds one filter at a time.
    """
    lines = index.lines.select("*", _shard(index.shards).alias("shard"), F.pmod("doc_row", F.lit(COPIES)).cast("int").alias("copy"))
    copies = F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))).alias("copy")
    both = lines.unionByName(index.filters.select("shard", "filter", copies), allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, known = None, None
        for batch in batches:
            shards, filters = batch.column("shard").to_numpy(), batch.column("filter")
            cuts = np.flatnonzero(np.diff(shards, prepend=shards[0] - 1)).tolist() if len(shards) else []
            for start, end in zip(cuts, [*cuts[1:], len(shards)]):
                if shards[start] != shard:
                    shard, known = shards[start], None
                while start < end and filters[start].is_valid:
                    known = CuckooFilter.from_bytes(filters[start].as_py())
                    start += 1
                if known is not None and start < end:
                    part = batch.slice(start, end - start).select(names)
                    yield part.filter(pa.array(known.contains(part.column("hi").to_numpy())))

    names = index.lines.columns
    sorted_ = both.repartition("shard", "copy").sortWithinPartitions("shard", F.col("filter").isNull())
    return sorted_.mapInArrow(run, index.lines.schema)


def drop_shared_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """``docs`` with shared lines only in the document with the least id.

    Adds ``n_lines`` (before) and ``n_dropped``. A null or empty text is one
    empty line. Rows that repeat an id count as one document: a line they share
    stays in both. Documents with a null id lose lines that two others share.
    """
    docs = docs.drop("n_lines", "n_dropped")
    shared = index.counts.where("least < greatest").select(*KEY, "least")
    gone = (
        _maybe_shared(index).join(shared, KEY).where("NOT doc_id <=> least")
        .groupBy("doc_row").agg(F.collect_set("place").alias("gone"))
    )
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.coalesce("gone", F.array().cast("array<int>")))
    text = F.when(F.col("gone").isNull(), F.coalesce("text", F.lit(""))).otherwise(
        F.transform(F.array("_lines"), lambda all_: F.array_join(F.transform(stay, lambda i: F.get(all_, i)), "\n"))[0]
    )
    return (
        docs.withColumn("doc_row", row_key())
        .join(gone, "doc_row", "left")
        .withColumn("_lines", lines)
        .withColumns({
            "text": text,
            "n_lines": F.size("_lines").cast("long"),
            "n_dropped": F.coalesce(F.size("gone"), F.lit(0)).cast("long"),
        })
        .select(*docs.columns, "n_lines", "n_dropped")
    )
