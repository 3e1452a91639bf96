"""Whole resolution jobs composed from the operators.

* :func:`resolve_batch`: application rows to entities, no history.
* :func:`cluster_lines`: old identifier-set lines to capped clusters.
* :func:`prepare_records_job`, :func:`cluster_identifiers_job`,
  :func:`assign_entity_ids_job`, :func:`merge_incremental_job`,
  :func:`publish_mapping_job`: the steps of the daily run with their text
  and table outputs.
* :func:`resolve_entities_job`: the daily run in one session: restore the
  latest earlier snapshot, resolve, merge, guard, save and publish.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idweave.operators import components as C
from idweave.operators import entities as E
from idweave.operators import history as H
from idweave.operators import records as R
from idweave.operators.dictionary import build_dictionary, decode_codes, dictionary_lines, number_values
from idweave.sources import lines as L
from idweave.sources import snapshots as S
from idweave.sources.jdbc import JdbcTarget, write_table

log = logging.getLogger(__name__)

DEFAULT_CAP = 1000


@dataclass
class BatchResolution:
    """Links, components and the kept (entity_id, identifier) mapping of one batch."""

    links: DataFrame
    components: C.Components
    mapping: DataFrame
    cap: int


def resolve_links(links: DataFrame, cap: int = DEFAULT_CAP, max_rounds: int | None = None) -> BatchResolution:
    """Cluster links (record_id, identifier); drop components of ``cap`` or more identifiers."""
    comp = C.link_components(links, "record_id", max_rounds)
    return BatchResolution(links, comp, E.entity_mapping(comp, cap), cap)


def resolve_batch(rows: DataFrame, cap: int = DEFAULT_CAP, rules=None) -> BatchResolution:
    """Application rows to entities named after their least record id."""
    return resolve_links(R.present_identifiers(rows, rules), cap)


def resolve_apart(links: DataFrame, parts: list[str], cap: int = DEFAULT_CAP) -> DataFrame:
    """Resolve each part of the links on its own: <parts>, entity_id, identifier.

    ``parts`` are columns of ``links``. Records and identifiers are named together
    with their part, so one clustering covers all parts and links none of them.
    """
    tagged = links.select(
        F.struct(*parts, "record_id").alias("record_id"),
        F.struct(*parts, "identifier").alias("identifier"),
    )
    return resolve_links(tagged, cap).mapping.select(
        *[F.col("identifier")[p].alias(p) for p in parts],
        F.col("entity_id")["record_id"].alias("entity_id"),
        F.col("identifier")["identifier"].alias("identifier"),
    )


def resolve_runs(rows: DataFrame, run_dates: list, cap: int = DEFAULT_CAP) -> Iterator[tuple[dt.date, DataFrame]]:
    """Resolve the rows that each run had: its date and the mapping (entity_id, identifier).

    A run has the rows loaded by the end of its date, the last one all rows, so each
    has those of the run before. Only what joined since is clustered, with every
    component of the run before as a single vertex.
    """
    links = R.present_identifiers(H.first_runs(rows, run_dates), keep=("run_date",)).persist()
    dictionary = number_values(links)
    coded = links.join(dictionary, "identifier").select("record_id", "run_date", "code").checkpoint()
    links.unpersist()
    # A record's links meet at its first one, which every run has that has any of them.
    order = Window.partitionBy("record_id").orderBy("run_date", "code")
    first = F.first("code").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    stars = coded.select(
        F.when(F.row_number().over(order) == 1, F.col("record_id")).alias("record_id"),
        F.col("code").alias("src"), first.alias("dst"), "run_date",
    ).where("record_id IS NOT NULL OR src != dst").checkpoint()
    members = dictionary.join(coded.groupBy("code").agg(F.min("run_date").alias("run_date")), "code").checkpoint()
    records = stars.where("record_id IS NOT NULL").select("record_id", F.col("dst").alias("code"), "run_date")
    parents = None
    for day in run_dates:
        edges = stars.where((F.col("run_date") == F.lit(day)) & (F.col("src") != F.col("dst"))).select("src", "dst")
        parents = C.star_components(edges)[0] if parents is None else C.joined_components(parents, edges)
        had = F.col("run_date") <= F.lit(day)
        vertices = members.where(had).select("identifier", "code")
        comp = C.Components(vertices, records.where(had), parents, 0)
        yield day, E.entity_mapping(comp, cap)


def consolidate_history(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Unite historical entities that share identifiers, transitively and without a cap.

    Returns ``(mapping, replaced)``: identifier with its surviving entity_id (the
    least one united), and replaced_id with the entity_id that took its place.
    """
    comp = C.link_components(history.select(F.col("entity_id").alias("owner"), "identifier"), "owner")
    survivors = E.record_entities(comp, None).where(F.col("owner") != F.col("entity_id"))
    return (
        E.entity_mapping(comp, None).select("identifier", "entity_id"),
        survivors.select(F.col("owner").alias("replaced_id"), "entity_id"),
    )


def recover_rejected(links: DataFrame, cap: int, hub_records: int) -> tuple[DataFrame, DataFrame]:
    """Resolve the components over the cap again, without their hubs.

    Hubs are identifiers held by ``hub_records`` or more records. Returns
    ``(mapping, rejects)``: the recovered (entity_id, identifier) rows, and the
    identifiers that stay rejected, hubs included.
    """
    links = links.checkpoint()
    rejected = E.rejected_members(C.link_components(links), cap).select("identifier").checkpoint()
    hubs = links.groupBy("identifier").agg(F.count(F.lit(1)).alias("records")).where(
        F.col("records") >= F.lit(hub_records)
    )
    others = rejected.join(hubs, "identifier", "left_anti")
    freed = C.splittable_join(links, others, "identifier", "left_semi")
    mapping = resolve_links(freed, cap).mapping.checkpoint()
    return mapping, rejected.join(mapping, "identifier", "left_anti")


@dataclass
class LineClusters:
    """Clusters of identifier-set lines under a size cap."""

    records: DataFrame  # line_no, identifiers, size, kept
    dictionary: DataFrame  # identifier, code (dense, all tokens)
    components: C.Components
    members: DataFrame  # identifier, cluster_id, size (kept clusters only)
    cap: int

    def clusters(self) -> DataFrame:
        """cluster_id, identifiers (sorted); a kept cluster has fewer than ``cap`` members."""
        return self.members.groupBy("cluster_id").agg(
            F.array_sort(F.collect_list("identifier")).alias("identifiers")
        )

    def rejected_records(self) -> DataFrame:
        return self.records.where(~F.col("kept")).select("line_no", "identifiers", "size")

    def rejected_clusters(self) -> DataFrame:
        """(component_id, identifier) of clusters at or over the cap."""
        return E.rejected_members(self.components, self.cap)


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Non-blank set lines as records: line_no, identifiers (distinct, sorted)."""
    return L.load_identifier_lines(lines).select(
        F.monotonically_increasing_id().alias("line_no"), "identifiers"
    )


def line_dictionary(lines: DataFrame) -> DataFrame:
    """Dense dictionary of every token of every line, before any cap."""
    tokens = L.load_identifier_lines(lines).select(F.explode("identifiers").alias("identifier"))
    return build_dictionary(tokens)


def cluster_lines(lines: DataFrame, cap: int = DEFAULT_CAP, max_rounds: int | None = None) -> LineClusters:
    """Records of ``cap`` or more identifiers are dropped, then clusters of ``cap`` or more."""
    records = R.cap_record_size(numbered_lines(lines), cap).checkpoint()
    dictionary = line_dictionary(lines)
    links = records.where("kept").select("line_no", F.explode("identifiers").alias("identifier"))
    comp = C.link_components(links, "line_no", max_rounds, dictionary=dictionary)
    kept = E.kept_roots(comp, cap)
    members = (
        comp.identifier_roots()
        .join(kept, "root")
        .join(comp.root_names(), "root")
        .select("identifier", F.col("component_id").alias("cluster_id"), "size")
    )
    return LineClusters(records, dictionary, comp, members, cap)


def numbered_members(sets: DataFrame, array_col: str, member: str) -> DataFrame:
    """One row per member of each set: set_no, copies, ``member``.

    Members find back together by the set's number, so that no row carries the
    whole set. The numbers depend on the task layout and are saved at once.
    """
    return (
        sets.select(F.monotonically_increasing_id().alias("set_no"), "copies", array_col)
        .checkpoint()
        .select("set_no", "copies", F.explode(array_col).alias(member))
    )


def encoded_sets(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Distinct kept sets as ascending code lists with their line counts: codes, copies.

    Identical lines are counted first, so each distinct set is encoded once.
    """
    sets = records.where("kept").groupBy("identifiers").agg(F.count(F.lit(1)).alias("copies"))
    coded = numbered_members(sets, "identifiers", "identifier").join(dictionary, "identifier")
    return coded.groupBy("set_no", "copies").agg(
        F.array_sort(F.collect_list("code")).alias("codes")
    ).select("codes", "copies")


def decoded_sets(encoded: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Code lists back to sorted identifier sets: identifiers, copies.

    A code missing from the dictionary makes the job fail.
    """
    decoded = decode_codes(numbered_members(encoded, "codes", "code"), dictionary)
    return decoded.groupBy("set_no", "copies").agg(
        F.array_sort(F.collect_list("identifier")).alias("identifiers")
    ).select("identifiers", "copies")


# ---------------------------------------------------------------- job steps


def prepare_records_job(rows: DataFrame, out_dir: str) -> DataFrame:
    """Extract records and write set lines, anchors and set-aside records under ``out_dir``.

    Outputs: ``sets/`` (gzip set lines), ``anchors/`` (gzip anchor lines),
    ``set_aside_records/`` and ``set_aside_anchors/`` (Parquet). Returns the
    records (record_id, identifiers).
    """
    links = R.explode_links(rows).checkpoint()
    records = R.record_sets(links).checkpoint()
    lines, set_aside = L.set_lines(records)
    L.write_text(lines, f"{out_dir}/sets")
    set_aside.write.mode("overwrite").parquet(f"{out_dir}/set_aside_records")
    anchors = R.identifier_anchors(links).select("identifier", "anchor_id")
    anchor_lines, bad_anchors = L.anchor_lines(anchors)
    L.write_text(anchor_lines, f"{out_dir}/anchors")
    bad_anchors.write.mode("overwrite").parquet(f"{out_dir}/set_aside_anchors")
    return records


def cluster_identifiers_job(lines: DataFrame, out_dir: str, cap: int = DEFAULT_CAP) -> LineClusters:
    """Cluster set lines and write the dictionary, encoded records, clusters and rejects.

    Outputs under ``out_dir``: ``dictionary/`` (gzip 'identifier code'),
    ``encoded/`` (Parquet codes, copies), ``clusters/`` (gzip set lines),
    ``rejected_records/`` and ``rejected_clusters/`` (Parquet).
    """
    result = cluster_lines(lines, cap)
    L.write_text(dictionary_lines(result.dictionary), f"{out_dir}/dictionary")
    encoded_sets(result.records, result.dictionary).write.mode("overwrite").parquet(f"{out_dir}/encoded")
    L.write_text(
        result.clusters().select(F.array_join("identifiers", " ").alias("value")), f"{out_dir}/clusters"
    )
    result.rejected_records().write.mode("overwrite").parquet(f"{out_dir}/rejected_records")
    result.rejected_clusters().write.mode("overwrite").parquet(f"{out_dir}/rejected_clusters")
    return result


def assign_entity_ids_job(members: DataFrame, anchor_lines: DataFrame, out_dir: str) -> DataFrame:
    """Name clusters after their least anchor and write entity lines under ``out_dir/entities``."""
    mapping = E.assign_entity_ids(
        members.select("identifier", "cluster_id"), L.load_anchor_lines(anchor_lines)
    ).checkpoint()
    lines, set_aside = L.entity_lines(mapping)
    L.write_text(lines, f"{out_dir}/entities")
    set_aside.write.mode("overwrite").parquet(f"{out_dir}/set_aside_entities")
    return mapping


def merge_incremental_job(new: DataFrame, history: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Merge new entities into history; optionally write merged entity lines."""
    merged = H.merge_incremental(new, history).checkpoint()
    if out_dir is not None:
        lines, set_aside = L.entity_lines(merged)
        L.write_text(lines, f"{out_dir}/merged")
        set_aside.write.mode("overwrite").parquet(f"{out_dir}/set_aside_merged")
    return merged


def merge_entity_lines_job(lines: DataFrame, history: DataFrame, out_dir: str) -> DataFrame:
    """Fold an old text export of entities into history and write the merged entity lines.

    Entities that share an identifier with history take over its id, as in a daily
    merge. A non-blank line without a colon makes the job fail.
    """
    return merge_incremental_job(L.flatten_entity_lines(lines).checkpoint(), history, out_dir)


def rebuild_snapshots_job(rows: DataFrame, run_dates: list, store_path: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Make the dated snapshots again from application rows alone.

    Each run resolves the rows loaded by the end of its date (the last run takes
    all) and merges them into the snapshot of the run before. Returns the store.
    """
    spark = rows.sparkSession
    history = spark.createDataFrame([], "entity_id string, identifier string")
    for day, mapping in resolve_runs(rows, run_dates, cap):
        history = H.merge_incremental(mapping.checkpoint(), history).checkpoint()
        S.save_snapshot(history, store_path, day)
    return S.read_store(spark, store_path)


def publish(mapping: DataFrame, target: JdbcTarget | str) -> None:
    """Replace the published mapping: a JDBC table (batches of 4000) or a Parquet path."""
    rows = mapping.select("entity_id", "identifier")
    if isinstance(target, JdbcTarget):
        write_table(rows, target, mode="overwrite", batch_size=4000)
    else:
        rows.write.mode("overwrite").parquet(target)


def publish_mapping_job(entity_lines: DataFrame, target: JdbcTarget | str) -> DataFrame:
    """Flatten entity lines and publish them; a malformed line fails before anything is written."""
    mapping = L.flatten_entity_lines(entity_lines).checkpoint()
    publish(mapping, target)
    return mapping


def resolve_entities_job(
    rows: DataFrame,
    store_path: str,
    run_date,
    publish_to: JdbcTarget | str | None = None,
    cap: int = DEFAULT_CAP,
) -> DataFrame:
    """The daily run. Returns the saved run-date snapshot (entity_id, identifier, snapshot_date).

    History is the newest snapshot before ``run_date``, so a partial snapshot
    left that day by a stopped run is ignored and then replaced. Any failure
    (including the guard) raises before the publication is touched.
    """
    spark = rows.sparkSession
    store = S.read_store(spark, store_path)
    history = S.restore_latest_snapshot(store, run_date).select("entity_id", "identifier").checkpoint()
    batch = resolve_batch(rows, cap)
    # The merge reads the new mapping twice (owner lookup and relabelling).
    merged = H.merge_incremental(batch.mapping.checkpoint(), history)
    saved = S.save_guarded_snapshot(merged, history, store_path, run_date)
    log.info("saved %d rows as the %s snapshot", saved, run_date)
    snapshot = S.read_store(spark, store_path).where(
        F.col("snapshot_date") == F.lit(S.as_date(run_date))
    )
    if publish_to is not None:
        publish(snapshot, publish_to)
    return snapshot
