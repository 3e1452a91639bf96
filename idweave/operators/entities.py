"""Naming clusters: entity ids, size caps, anchors.

An entity is a kept component. Components with ``cap`` or more identifiers
are dropped whole and reported as rejects: a placeholder document held by
many unrelated persons fuses them into one oversized component, and keeping
any part of it would merge people wrongly. Sizes are counted per component
with partial aggregates before anything is collected, so a giant component
never has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.operators.components import Components, splittable_join


def kept_roots(comp: Components, cap: int | None) -> DataFrame:
    """root, size of components under the cap (all components when cap is None)."""
    sizes = comp.component_sizes()
    return sizes if cap is None else sizes.where(F.col("size") < F.lit(cap))


def rejected_roots(comp: Components, cap: int) -> DataFrame:
    """root, size of components at or over the cap."""
    sizes = comp.joined_sizes() if cap > 1 else comp.component_sizes()
    return sizes.where(F.col("size") >= F.lit(cap))


def rejected_codes(comp: Components, cap: int) -> DataFrame:
    """root, code of every member of the components at or over the cap."""
    roots = rejected_roots(comp, cap).select("root")
    below = comp.parents.select(F.col("dst").alias("root"), F.col("src").alias("code"))
    return splittable_join(below, roots, "root", "left_semi").unionByName(roots.select("root", F.col("root").alias("code")))


def entity_names(comp: Components, cap: int | None) -> DataFrame:
    """root, entity_id: the least group (record) id of each component under the cap."""
    names = comp.group_roots().groupBy("root").agg(F.min(comp.group_col).alias("entity_id"))
    if cap is None:
        return names
    size = F.coalesce("size", F.lit(1))
    return names.join(comp.joined_sizes(), "root", "left").where(size < F.lit(cap)).select("root", "entity_id")


def entity_mapping(comp: Components, cap: int | None) -> DataFrame:
    """(entity_id, identifier) for every identifier of a kept component."""
    return splittable_join(comp.identifier_roots(), entity_names(comp, cap), "root").select("entity_id", "identifier")


def record_entities(comp: Components, cap: int | None) -> DataFrame:
    """(record_id, entity_id) for records in kept components."""
    return splittable_join(comp.group_roots(), entity_names(comp, cap), "root").select(comp.group_col, "entity_id")


def oversized_components(comp: Components, links: DataFrame, cap: int) -> DataFrame:
    """Components with ``cap`` or more identifiers, with their busiest member.

    top_identifier is the member held by the most distinct records (ties go
    to the least identifier).
    """
    codes = rejected_codes(comp, cap).checkpoint()
    members = comp.vertices.join(codes, "code").select("root", "identifier")
    held_by = links.groupBy("identifier").agg(F.count(F.lit(1)).alias("held_by"))
    busiest = members.join(held_by, "identifier").groupBy("root").agg(
        F.min("identifier").alias("component_id"),
        F.count(F.lit(1)).alias("size"),
        F.min(F.struct((-F.col("held_by")).alias("k"), F.col("identifier"))).alias("top"),
    )
    records = comp.groups.join(codes, "code").groupBy("root").agg(F.count(F.lit(1)).alias("records"))
    return busiest.join(records, "root").select(
        "component_id", "size", "records", F.col("top.identifier").alias("top_identifier"), (-F.col("top.k")).alias("top_records")
    )


def rejected_members(comp: Components, cap: int) -> DataFrame:
    """(component_id, identifier) of every member of a rejected component."""
    members = comp.vertices.join(rejected_codes(comp, cap), "code").select("root", "identifier").checkpoint()
    names = members.groupBy("root").agg(F.min("identifier").alias("component_id"))
    return splittable_join(members, names, "root").select("component_id", "identifier")


def join_anchors(members: DataFrame, anchors: DataFrame) -> DataFrame:
    """Attach each member's own anchor; clusters without any anchored member vanish.

    ``members``: identifier, cluster_id. ``anchors``: identifier, anchor_id
    (one row per identifier). Returns identifier, cluster_id, anchor_id with
    a null anchor for unanchored members of anchored clusters.
    """
    tagged = members.join(anchors, "identifier", "left")
    anchored = tagged.where(F.col("anchor_id").isNotNull()).select("cluster_id").distinct()
    return tagged.join(anchored, "cluster_id", "left_semi").select(
        "identifier", "cluster_id", "anchor_id"
    )


def assign_entity_ids(members: DataFrame, anchors: DataFrame) -> DataFrame:
    """Name each cluster after the least anchor of its members: (entity_id, identifier)."""
    joined = join_anchors(members, anchors)
    names = joined.groupBy("cluster_id").agg(F.min("anchor_id").alias("entity_id"))
    return joined.join(names, "cluster_id").select("entity_id", "identifier")
