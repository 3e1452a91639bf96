"""Reports over resolved entities and links across sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.functions.presence import is_present
from idweave.operators import records as R
from idweave.plans.resolution import BatchResolution


def entity_profile(batch: BatchResolution, rows: DataFrame) -> DataFrame:
    """Per entity: records, identifiers, first and last acceptance date, distinct offices.

    Dates and offices are taken over all rows of the entity's records.
    """
    from idweave.operators.entities import record_entities

    rec = record_entities(batch.components, batch.cap)
    records = rec.groupBy("entity_id").agg(F.count(F.lit(1)).alias("records"))
    identifiers = batch.mapping.groupBy("entity_id").agg(F.count(F.lit(1)).alias("identifiers"))
    seen = (
        rows.select("record_id", "accepted_on", "office_code")
        .join(rec, "record_id")
        .groupBy("entity_id")
        .agg(
            F.min("accepted_on").alias("first_accepted"),
            F.max("accepted_on").alias("last_accepted"),
            F.count_distinct("office_code").alias("offices"),
        )
    )
    return records.join(identifiers, "entity_id").join(seen, "entity_id").select(
        "entity_id", "records", "identifiers", "first_accepted", "last_accepted", "offices"
    )


def crossings_per_entity(mapping: DataFrame, crossings: DataFrame) -> DataFrame:
    """Crossings whose document number is an entity's identifier, counted per entity.

    Copies of a crossing (same record_id) count once.
    """
    unique = crossings.dropDuplicates(["record_id"]).where(F.col("doc_number").isNotNull())
    matched = unique.join(
        mapping.select("entity_id", F.col("identifier").alias("doc_number")), "doc_number"
    )
    return matched.groupBy("entity_id").agg(
        F.count_if(F.col("direction") == F.lit("O")).alias("exits"),
        F.count_if(F.col("direction") == F.lit("I")).alias("entries"),
        F.count(F.lit(1)).alias("crossings"),
        F.max("crossed_at").alias("last_crossed"),
    )


def residents_without_applications(residents: DataFrame, rows: DataFrame, columns: list[str]) -> DataFrame:
    """Residents whose present national id is no present identifier value of any application row."""
    # Distinct first: a placeholder value repeated on many rows is shipped
    # once (combined map side), so the anti-join has no hot key.
    values = reduce(
        DataFrame.unionByName,
        [rows.select(F.col(c).alias("national_id")).where(is_present(F.col(c))) for c in columns],
    ).distinct()
    people = residents.dropDuplicates(["record_id"]).where(is_present(F.col("national_id")))
    return people.join(values, "national_id", "left_anti").select("record_id", "person_ref", "national_id")


def review_agreement(record_entity: DataFrame, reviews: DataFrame) -> DataFrame:
    """Counts of (verdict, predicted) where predicted is 'same' when both records share an entity."""
    ent = record_entity.select("record_id", "entity_id")
    a = ent.select(F.col("record_id").alias("record_a"), F.col("entity_id").alias("entity_a"))
    b = ent.select(F.col("record_id").alias("record_b"), F.col("entity_id").alias("entity_b"))
    judged = reviews.where(F.col("verdict").isNotNull()).join(a, "record_a", "left").join(b, "record_b", "left")
    same = F.coalesce(F.col("entity_a") == F.col("entity_b"), F.lit(False))
    return judged.groupBy(
        "verdict", F.when(same, "same").otherwise("different").alias("predicted")
    ).agg(F.count(F.lit(1)).alias("reviews"))


def cross_source_links(apps: DataFrame, residents: DataFrame, crossings: DataFrame) -> DataFrame:
    """Links of all three sources under prefixed record keys.

    Applications as 'A:<record_id>' with their extracted identifiers,
    residents as 'R:<record_id>' with national id and document number,
    crossings as 'C:<record_id>' with document number; residents and
    crossings with a person reference also hold 'ref:<person_ref>'.
    """
    app_links = R.explode_links(apps).select(
        F.concat(F.lit("A:"), "record_id").alias("record_id"), "identifier"
    )

    def source_links(df, prefix, columns):
        key = F.concat(F.lit(prefix), F.col("record_id").cast("string"))
        ref = F.when(F.col("person_ref").isNotNull(), F.concat(F.lit("ref:"), F.col("person_ref").cast("string")))
        values = F.array(*[F.when(is_present(F.col(c)), F.col(c)) for c in columns], ref)
        return df.select(key.alias("record_id"), F.explode(values).alias("identifier")).where(
            F.col("identifier").isNotNull()
        )

    return (
        app_links.unionByName(source_links(residents, "R:", ["national_id", "doc_number"]))
        .unionByName(source_links(crossings, "C:", ["doc_number"]))
        .distinct()
    )
