"""Why two records are one entity: the shortest chain of identifiers between them.

A breadth-first search runs for all pairs at once. Each round holds the
identifiers that a pair's first record reaches in so many steps, each with one
chain that leads there, and ends for the pairs whose second record holds one of
them. Records with the same identifiers count once, so an identifier that very
many records hold doesn't widen the search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.operators.records import record_sets

PAIR = ["record_a", "record_b"]


def shortest_chains(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """record_a, record_b and via: the identifiers of one shortest chain between them.

    ``pairs`` are distinct; ``links`` (record_id, identifier) are distinct and hold
    all records that chains may lead through. Pairs without a chain are left out,
    and a record is linked to itself by an empty one.
    """
    sets = record_sets(links).groupBy("identifiers").agg(F.min("record_id").alias("holder"))
    held = sets.select("holder", F.explode("identifiers").alias("identifier")).checkpoint()

    def ends(record: str) -> DataFrame:
        return apart.join(links.withColumnRenamed("record_id", record), record).select(*PAIR, "identifier")

    apart = pairs.where("record_a != record_b")
    goals = ends("record_b").checkpoint()
    reached = ends("record_a").withColumn("via", F.array("identifier")).checkpoint()
    before = reached.where(F.lit(False))
    found = pairs.where("record_a = record_b").withColumn("via", F.array().cast("array<string>"))
    while not reached.isEmpty():
        arrived = reached.join(goals, [*PAIR, "identifier"]).groupBy(*PAIR).agg(F.min("via").alias("via")).checkpoint()
        found = found.unionByName(arrived)
        following = (
            reached.join(arrived, PAIR, "left_anti")
            .join(held, "identifier")
            .groupBy(*PAIR, "holder")
            .agg(F.min("via").alias("via"))
            .join(held, "holder")
            .groupBy(*PAIR, "identifier")
            .agg(F.min("via").alias("via"))
            .withColumn("via", F.concat("via", F.array("identifier")))
        )
        # One step leads to the round before, to this one or to new identifiers.
        known = before.unionByName(reached).select(*PAIR, "identifier")
        before, reached = reached, following.join(known, [*PAIR, "identifier"], "left_anti").checkpoint()
    return found


def explain_matches(reviews: DataFrame, record_entity: DataFrame, links: DataFrame) -> DataFrame:
    """Each review of two records of one entity, with the chain of identifiers that joins them.

    ``record_entity`` (record_id, entity_id) and ``links`` are read several times.
    """
    side = lambda x: record_entity.select(F.col("record_id").alias(f"record_{x}"), F.col("entity_id").alias(f"entity_{x}"))
    together = (
        reviews.join(side("a"), "record_a")
        .join(side("b"), "record_b")
        .where("entity_a = entity_b")
        .select("review_id", *PAIR, "verdict", F.col("entity_a").alias("entity_id"))
        .checkpoint()
    )
    members = record_entity.join(together.select("entity_id").distinct(), "entity_id", "left_semi")
    nearby = links.join(members, "record_id", "left_semi").checkpoint()
    chains = shortest_chains(together.select(*PAIR).distinct(), nearby)
    return together.join(chains, PAIR).select(
        "review_id", *PAIR, "verdict", "entity_id", F.size("via").cast("long").alias("steps"), "via"
    )
