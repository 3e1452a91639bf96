"""Clerk verdicts as corrections of the resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.operators.components import link_components, splittable_join


def current_verdicts(reviews: DataFrame) -> DataFrame:
    """record_a < record_b and the latest verdict ('same' or 'different') on each pair of records."""
    used = reviews.where("verdict IN ('same', 'different') AND record_a != record_b")
    pair = [F.least("record_a", "record_b").alias("record_a"), F.greatest("record_a", "record_b").alias("record_b")]
    return used.groupBy(*pair).agg(F.max_by("verdict", F.struct("reviewed_at", "review_id")).alias("verdict"))


def apply_verdicts(mapping: DataFrame, record_entity: DataFrame, reviews: DataFrame) -> DataFrame:
    """identifier, entity_id and disputed after the verdicts.

    Entities with records judged 'same' unite, transitively and at any size, under the
    least of their ids. ``disputed`` marks entities that then hold two records judged
    'different'. Verdicts on records without an entity don't count.
    """
    side = lambda x: record_entity.select(F.col("record_id").alias(f"record_{x}"), F.col("entity_id").alias(x))
    judged = current_verdicts(reviews)
    # Only a record at a time meets its entity: a pair whose second record has none is lost here.
    judged = judged.join(side("a"), "record_a").join(side("b"), "record_b").select("a", "b", "verdict").distinct().checkpoint()
    same = judged.where("verdict = 'same' AND a != b").select(F.struct("a", "b").alias("pair"), F.explode(F.array("a", "b")).alias("identifier"))
    united = link_components(same, "pair")
    names = united.identifier_roots().join(united.root_names(), "root").select(F.col("identifier").alias("entity"), "component_id").checkpoint()

    def renamed(rows: DataFrame, column: str) -> DataFrame:
        joined = splittable_join(rows.withColumnRenamed(column, "entity"), names, "entity", "left")
        return joined.withColumn(column, F.coalesce("component_id", "entity")).drop("entity", "component_id")

    disputes = renamed(renamed(judged.where("verdict = 'different'"), "a"), "b").where("a = b").select(F.col("a").alias("entity_id")).distinct()
    disputes = disputes.withColumn("disputed", F.lit(True))
    return splittable_join(renamed(mapping, "entity_id"), disputes, "entity_id", "left").select(
        "identifier", "entity_id", F.coalesce("disputed", F.lit(False)).alias("disputed")
    )
