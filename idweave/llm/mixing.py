"""Mixing sources to target weights.

Each source's documents are dealt into blocks by a hash of their ids. A source
takes whole passes over its blocks and then as many blocks, in a random order,
as its target still needs; of the last block it takes the documents that fill
the rest best. A splitting tree deals the drawn blocks to the output shards:
each node halves its shards and splits its block counts per source by a
multivariate hypergeometric draw, so every shard is a fair sample of the mix
and all counts add up exactly. A node's draw depends on its place and the seed
alone, so any task can repeat it and nothing but block counts is kept.

The driver holds one row per source, as it holds their weights. A source of n
documents has about as many blocks as a block has documents, the square root of n: one
task adds up the blocks of a source, and one fills the last block, and both stay small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idweave.llm.tables import WORD, narrowed, saved, widened

TEXT = ("doc_id", "text", "source")


def target_sizes(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight; what a source can't take beyond ``most`` times its size goes to the others."""
    limit = np.asarray(sizes, dtype=float) * most
    weight = np.asarray(weights, dtype=float)
    out, open_ = np.zeros(len(limit)), limit > 0
    while open_.any():
        left = max(0.0, total - out[~open_].sum())
        share = left * weight / weight[open_].sum()
        above = open_ & (share > limit)
        if not above.any():
            out[open_] = share[open_]
            break
        out[above] = limit[above]
        open_ &= ~above
    return out.tolist()


def split_counts(counts: np.ndarray, shards: int, seed: int, shard: int) -> tuple[np.ndarray, np.ndarray]:
    """Walk the splitting tree to ``shard``: the first draw and the number of draws it gets per source."""
    first, low, high = np.zeros_like(counts), 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        total = int(counts.sum())
        draw = np.random.default_rng([seed, low, high])
        take = round(total * (middle - low) / (high - low))
        left = draw.multivariate_hypergeometric(counts, take, method="marginals") if total else counts * 0
        if shard < middle:
            counts, high = left, middle
        else:
            first, counts, low = first + left, counts - left, middle
    return first, counts


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """Of one block, take the largest documents that still fit, in order of size."""
    rows = rows.groupby("pick", as_index=False).agg({"size": "sum", "rest": "first"})
    rows = rows.sort_values(["size", "pick"], ascending=False)
    rest, taken = float(rows["rest"].iloc[0]), []
    for size in rows["size"]:
        taken.append(size <= rest)
        rest -= size * taken[-1]
    return rows.loc[taken, ["pick"]]


def draw_mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    shards: int = 64,
    seed: int = 7,
) -> DataFrame:
    """Add to each document how often, and into which shards, the mix takes it.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns stay. The
    sources, in code-point order with null last, weigh ``weights``, repeating.
    The mix has ``share`` times all words, and no document comes more than
    ``most`` times. Adds ``size`` (words; null text: 0), ``source_size``,
    ``target`` (words the mix wants of the source), ``copies`` and ``shards``
    (one entry for each copy). Documents without words are taken with their
    block. Rows equal in id and text are taken alike; an empty table gives none.
    """
    spark = docs.sparkSession
    added = ("size", "source_size", "target", "copies", "shards")
    given = docs.drop(*added)
    docs = narrowed(given, *TEXT)
    sized = docs.withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        "pick": F.xxhash64(F.lit(seed), "doc_id", F.length("text")),
    })
    small = saved(sized.select("source", "size", "pick"), "mix-sizes")
    found = small.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in found]
    cycle = [weights[i % len(weights)] for i in range(len(found))]
    targets = target_sizes(sizes, cycle, share * sum(sizes), most)
    sources = spark.createDataFrame(
        [
            (i, r["source"], r["size"], t, math.isqrt(r["docs"]),
             int(t // r["size"]) if r["size"] else 0)
            for i, (r, t) in enumerate(zip(found, targets))
        ],
        "source_no int, name string, source_size long, target double, blocks int, passes int",
    )

    def placed(rows: DataFrame) -> DataFrame:
        rows = rows.join(sources, rows["source"].eqNullSafe(sources["name"])).drop("name")
        return rows.withColumn("block", F.pmod("pick", F.col("blocks")).cast("int"))

    order = Window.partitionBy("source_no").orderBy(F.xxhash64(F.lit(seed), "source_no", "block"), "block")
    rest = F.col("target") - F.col("passes") * F.col("source_size")
    blocks = (
        placed(small)
        .groupBy("source_no", "block", "passes", "target", "source_size")
        .agg(F.sum("size").alias("words"))
        .withColumns({"place": F.row_number().over(order) - 1, "upto": F.sum("words").over(order)})
        .withColumn("rest", rest - F.col("upto") + F.col("words"))
        .withColumn("whole", (F.col("rest") >= F.col("words")) & (rest > 0))
        .withColumn("part", ~F.col("whole") & (F.col("rest") > 0))
    )
    blocks = saved(blocks.select("source_no", "block", "passes", "place", "rest", "whole", "part"), "mix-blocks")
    # Each pass draws all blocks, the last one those that the target still needs.
    drawn = {
        r["source_no"]: r["n"]
        for r in blocks.groupBy("source_no").agg(
            F.sum(F.col("passes") + (F.col("whole") | F.col("part")).cast("int")).alias("n")
        ).collect()
    }
    counts = np.array([drawn.get(i, 0) for i in range(len(found))], dtype=np.int64)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                first, n = split_counts(counts, shards, seed, int(shard))
                some = np.flatnonzero(n)
                yield pd.DataFrame({"source_no": some, "first": first[some], "n": n[some], "shard": shard})

    dealt = (
        spark.range(shards)
        .mapInPandas(deal, "source_no int, first long, n long, shard int")
        .select("source_no", "shard", F.explode(F.expr("sequence(first, first + n - 1)")).alias("draw"))
    )
    per_source = blocks.groupBy("source_no").agg(F.count("*").alias("all"))
    draws = (
        blocks.join(per_source, "source_no")
        .withColumn("pass", F.explode(F.expr("sequence(0, passes)")))
        .where((F.col("pass") < F.col("passes")) | F.col("whole") | F.col("part"))
        .select("source_no", "block", "part", "pass", "passes", (F.col("pass") * F.col("all") + F.col("place")).alias("draw"))
        .join(dealt, ["source_no", "draw"])
        .groupBy("source_no", "block")
        .agg(
            F.array_sort(F.collect_list(F.when(~F.col("part") | (F.col("pass") < F.col("passes")), F.col("shard")))).alias("sure"),
            F.max(F.when(F.col("part") & (F.col("pass") == F.col("passes")), F.col("shard"))).alias("maybe"),
        )
    )
    draws = saved(draws, "mix-draws")
    last = placed(small).join(blocks.where("part").select("source_no", "block", "rest"), ["source_no", "block"])
    picked = saved(
        last.select("source_no", "pick", "size", "rest").groupBy("source_no").applyInPandas(_fill, "pick long").distinct(),
        "mix-picked",
    ).withColumn("picked", F.lit(True))
    out = placed(sized).join(draws, ["source_no", "block"], "left").join(picked, "pick", "left")
    sure = F.coalesce("sure", F.array().cast("array<int>"))
    return out.withColumn(
        "shards", F.when(F.col("picked") & F.col("maybe").isNotNull(), F.concat(sure, F.array("maybe"))).otherwise(sure)
    ).withColumn("copies", F.size("shards")).select(*widened(given, *TEXT), *added)


def mix_sources(docs: DataFrame, seed: int = 7, **options) -> DataFrame:
    """The mixed training order: each taken document once for each copy, with its ``shard``.

    Rows lie by shard, in a random order within it. Takes the options of
    :func:`draw_mix`, which names the results of odd rows.
    """
    docs = docs.drop("shard")
    drawn = draw_mix(narrowed(docs, *TEXT), seed=seed, **options)
    return (
        drawn.select(*TEXT, "others", F.posexplode("shards").alias("copy", "shard"))
        .withColumn("order", F.xxhash64(F.lit(seed), "doc_id", "copy"))
        .repartition("shard", F.pmod("order", F.lit(4096)))  # the session's settings say how many partitions
        .sortWithinPartitions("shard", "order")
        .select(*widened(docs, *TEXT), "shard")
    )
