"""Estimates that avoid exact distinct counts or a finished clustering.

* Distinct identifiers per group come from one theta sketch each, merged map side,
  so a group ships one small sketch per partition.
* Heavy identifiers are found from per-identifier record counts, combined on
  the map side before the shuffle; only identifiers whose share clears the
  threshold leave the aggregation.
* Entity counts are read off the partial forest of the components loop, as
  soon as few enough of its pieces can still be wrong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.operators import components as C


def approx_distinct_per_group(links: DataFrame, groups: list[str], log_entries: int = 14) -> DataFrame:
    """Estimated distinct identifiers per group, from links with or without repeats.

    A sketch keeps 2 ^ ``log_entries`` hashes. Groups with fewer identifiers are
    exact; for the others the standard error is about 2 ^ (-log_entries / 2).
    """
    sketch = F.theta_sketch_agg("identifier", log_entries)
    return links.groupBy(*groups).agg(
        F.theta_sketch_estimate(sketch).cast("double").alias("identifiers")
    )


def heavy_identifiers(links: DataFrame, min_share: float) -> DataFrame:
    """Identifiers held by at least ``min_share`` of the records with a link: identifier, share."""
    records = links.select("record_id").distinct().count()
    if records == 0:
        return links.select("identifier", F.lit(0.0).alias("share")).where(F.lit(False))
    counts = links.groupBy("identifier").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= F.lit(min_share * records)).select(
        "identifier", (F.col("n") / F.lit(float(records))).alias("share")
    )


def partial_entity_counts(links: DataFrame, cap: int, tolerance: float = 0.001) -> DataFrame:
    """Estimate components, kept entities and their mean size from an unfinished clustering.

    Each vertex is placed under its least known neighbour (or itself); the
    resulting pieces stand in for components. Every neighbour beyond the first,
    and every neighbour that has a lesser one itself, can put at most one piece
    wrong. The loop stops once these are at most ``tolerance`` of the components.
    """
    from idweave.operators.dictionary import encode_links, number_values

    dictionary = number_values(links)
    edges = C.star_edges(encode_links(links, dictionary)).distinct().checkpoint()
    vertices = dictionary.count()
    while not edges.isEmpty():
        after, seen, chained = C.star_round(edges)
        after = after.checkpoint()
        found = seen.get
        wrong = found["edges"] - found["sources"] + chained.get["chained"]
        if wrong <= tolerance * (vertices - found["edges"]):
            break
        edges = after
    parent = edges.groupBy("src").agg(F.min("dst").alias("piece"))
    vertices = dictionary.select("code").join(parent, dictionary["code"] == parent["src"], "left").select(
        F.coalesce("piece", "code").alias("piece")
    )
    sizes = vertices.groupBy("piece").agg(F.count(F.lit(1)).alias("size"))
    return sizes.agg(
        F.count(F.lit(1)).cast("double").alias("components"),
        F.count_if(F.col("size") < F.lit(cap)).cast("double").alias("kept_entities"),
        (F.sum(F.when(F.col("size") < F.lit(cap), F.col("size"))) / F.count_if(F.col("size") < F.lit(cap)))
        .cast("double")
        .alias("mean_size"),
    )
