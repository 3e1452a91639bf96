"""Named queries over a table folder.

Every function takes ``(spark, table_dir)``, reads the tables it needs from
``table_dir`` (``<name>.parquet``) with their declared schemas, and returns a
DataFrame. Side outputs a job must write (text exports, rejects, snapshots,
publications) go to a fresh folder under the session's checkpoint directory.
Parameters default to the values the daily run uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.operators import components as C
from idweave.operators import entities as E
from idweave.operators import quality as Q
from idweave.operators import records as R
from idweave.operators import sets as SETS
from idweave.operators.dictionary import dictionary_lines
from idweave.operators.dictionary import extend_dictionary as extend
from idweave.plans import resolution as P
from idweave.session import new_run_dir
from idweave.sources import lines as L
from idweave.sources import scans
from idweave.sources.tables import read_table

CAP = 1000
RUN_DATE = dt.date(2027, 1, 8)
REBUILD_DATES = (dt.date(2023, 12, 31), dt.date(2024, 12, 31), dt.date(2025, 12, 31), RUN_DATE)


def _apps(spark, d):
    return read_table(spark, d, "applications")


def _links(spark, d):
    return R.explode_links(_apps(spark, d))


# ------------------------------------------------------------ extraction


def extract_identifiers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Identifier columns that count per application row, values unchanged."""
    return R.extract_identifiers(_apps(spark, table_dir))


def drop_missing_identifiers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per identifier column: values seen, missing and present."""
    return R.missing_value_counts(_apps(spark, table_dir), Q.IDENTIFIER_COLUMNS)


def explode_links(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct (record_id, identifier) links after extraction and cleaning."""
    return _links(spark, table_dir)


def identifier_anchors(spark: SparkSession, table_dir: str) -> DataFrame:
    """Least record id (string order) and record count per identifier."""
    return R.identifier_anchors(_links(spark, table_dir))


def prepare_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """Identifier sets per record; writes set lines, anchors and set-asides."""
    out = new_run_dir(spark, "prepare_records")
    return P.prepare_records_job(_apps(spark, table_dir), out)


def hub_identifiers(spark: SparkSession, table_dir: str, min_records: int = 50) -> DataFrame:
    """Identifiers held by at least ``min_records`` records, with offices and load span."""
    apps = _apps(spark, table_dir)
    return R.hub_identifiers(R.explode_links(apps), apps, min_records)


def fingerprint_identifiers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Upper-case MD5 of each record's sorted identifier set."""
    records = R.record_sets(_links(spark, table_dir))
    return records.select("record_id", SETS.set_fingerprint("identifiers").alias("fingerprint"))


# ------------------------------------------------------------ resolution


def connected_components(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every identifier with its component's least identifier, size and record count."""
    comp = C.link_components(_links(spark, table_dir))
    return C.identifier_components(comp)


def resolve_batch(spark: SparkSession, table_dir: str, cap: int = CAP) -> DataFrame:
    """Entity of each identifier of the applications, without history."""
    return P.resolve_batch(_apps(spark, table_dir), cap).mapping


def resolve_by_office_window(spark: SparkSession, table_dir: str, cap: int = CAP) -> DataFrame:
    """Entities of each office and acceptance window, resolved from its own rows only.

    A region can so be run again without a full batch. Windows are the
    acceptance-date ranges of the extraction.
    """
    ranges = scans.extraction_ranges()
    rows = _apps(spark, table_dir).where(~scans.uncovered("accepted_on", ranges)).withColumn(
        "window_start", scans.range_start("accepted_on", ranges)
    )
    region = ["office_code", "window_start"]
    return P.resolve_apart(R.explode_links(rows, keep=tuple(region)), region, cap)


def recover_rejected_entities(spark: SparkSession, table_dir: str, cap: int = CAP,
                              hub_records: int = 50) -> DataFrame:
    """Persons whom junk identifiers fused into components over the cap; writes what stays rejected."""
    mapping, rejects = P.recover_rejected(_links(spark, table_dir), cap, hub_records)
    rejects.write.parquet(new_run_dir(spark, "recover_rejected_entities") + "/rejects")
    return mapping


def oversized_components(spark: SparkSession, table_dir: str, cap: int = CAP) -> DataFrame:
    """Components the cap rejects, with their busiest member; writes the rejected members."""
    links = _links(spark, table_dir).checkpoint()
    comp = C.link_components(links)
    E.rejected_members(comp, cap).write.mode("overwrite").parquet(
        new_run_dir(spark, "oversized_components") + "/rejected_members"
    )
    return E.oversized_components(comp, links, cap)


def entity_size_distribution(spark: SparkSession, table_dir: str, cap: int = CAP) -> DataFrame:
    """How many components have each size, and whether the cap rejects that size."""
    comp = C.link_components(_links(spark, table_dir))
    return (
        comp.component_sizes()
        .groupBy("size")
        .agg(F.count(F.lit(1)).alias("components"))
        .select(
            "size",
            "components",
            (F.col("size") * F.col("components")).alias("identifiers"),
            (F.col("size") >= F.lit(cap)).alias("rejected"),
        )
    )


def export_identifier_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Set lines of the records; writes them as gzip text and sets aside unwritable records."""
    out = new_run_dir(spark, "export_identifier_lines")
    records = R.record_sets(_links(spark, table_dir)).checkpoint()
    lines, set_aside = L.set_lines(records)
    L.write_text(lines, f"{out}/sets")
    set_aside.write.mode("overwrite").parquet(f"{out}/set_aside")
    return lines


def export_anchor_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """'identifier record_id' lines; writes them and sets aside unwritable identifiers."""
    out = new_run_dir(spark, "export_anchor_lines")
    anchors = R.identifier_anchors(_links(spark, table_dir)).select("identifier", "anchor_id").checkpoint()
    lines, set_aside = L.anchor_lines(anchors)
    L.write_text(lines, f"{out}/anchors")
    set_aside.write.mode("overwrite").parquet(f"{out}/set_aside")
    return lines


def export_entity_lines(spark: SparkSession, table_dir: str, cap: int = CAP) -> DataFrame:
    """'entity_id:i1 i2 ...' lines of resolved entities; writes them and the set-asides."""
    out = new_run_dir(spark, "export_entity_lines")
    mapping = P.resolve_batch(_apps(spark, table_dir), cap).mapping.checkpoint()
    lines, set_aside = L.entity_lines(mapping)
    L.write_text(lines, f"{out}/entities")
    set_aside.write.mode("overwrite").parquet(f"{out}/set_aside")
    return lines


# ------------------------------------------------------------ old line layouts


def _record_lines(spark, d):
    return read_table(spark, d, "record_lines")


def load_identifier_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Identifier arrays of the non-blank set lines."""
    return L.load_identifier_lines(_record_lines(spark, table_dir))


def load_anchor_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Identifier to least anchor from anchor lines."""
    return L.load_anchor_lines(read_table(spark, table_dir, "anchor_lines"))


def flatten_entity_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct (entity_id, identifier) rows of entity lines."""
    return L.flatten_entity_lines(read_table(spark, table_dir, "entity_lines"))


def cap_record_size(spark: SparkSession, table_dir: str, cap: int = CAP) -> DataFrame:
    """Each set line with its size and whether it is under the cap; writes the rejects."""
    records = R.cap_record_size(L.load_identifier_lines(_record_lines(spark, table_dir)), cap)
    records.where(~F.col("kept")).write.mode("overwrite").parquet(
        new_run_dir(spark, "cap_record_size") + "/rejected"
    )
    return records.select("identifiers", "size", "kept")


def dedupe_sets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct identifier sets of the set lines with their line counts."""
    return SETS.dedupe_sets(L.load_identifier_lines(_record_lines(spark, table_dir)))


def identifier_neighbourhoods(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per identifier, the union of the sets that contain it."""
    return SETS.identifier_neighbourhoods(L.load_identifier_lines(_record_lines(spark, table_dir)))


def build_dictionary_query(spark: SparkSession, table_dir: str) -> DataFrame:
    """Dense codes of every token in identifier order."""
    return P.line_dictionary(_record_lines(spark, table_dir))


def export_dictionary_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """'identifier code' lines of the dictionary; writes them as gzip text."""
    lines = dictionary_lines(P.line_dictionary(_record_lines(spark, table_dir)))
    L.write_text(lines, new_run_dir(spark, "export_dictionary_lines") + "/dictionary")
    return lines


def extend_dictionary(spark: SparkSession, table_dir: str) -> DataFrame:
    """The saved dictionary of the set lines, extended by the identifiers of the entity lines.

    The saved one is written as gzip text and loaded back, as a later run would;
    the extended one is written too.
    """
    out = new_run_dir(spark, "extend_dictionary")
    L.write_text(dictionary_lines(P.line_dictionary(_record_lines(spark, table_dir))), f"{out}/saved")
    saved = L.load_dictionary_lines(L.read_text(spark, f"{out}/saved"))
    extended = extend(saved, flatten_entity_lines(spark, table_dir)).checkpoint()
    L.write_text(dictionary_lines(extended), f"{out}/extended")
    return extended


def encode_records(spark: SparkSession, table_dir: str, cap: int = CAP) -> DataFrame:
    """Distinct kept sets as ascending code lists with their line counts."""
    lines = _record_lines(spark, table_dir)
    records = R.cap_record_size(L.load_identifier_lines(lines), cap)
    return P.encoded_sets(records, P.line_dictionary(lines))


def decode_identifiers(spark: SparkSession, table_dir: str, cap: int = CAP) -> DataFrame:
    """Encoded sets decoded back to identifier sets with their line counts."""
    lines = _record_lines(spark, table_dir)
    dictionary = P.line_dictionary(lines)
    records = R.cap_record_size(L.load_identifier_lines(lines), cap)
    return P.decoded_sets(P.encoded_sets(records, dictionary), dictionary)


def cluster_identifiers(spark: SparkSession, table_dir: str, cap: int = CAP) -> DataFrame:
    """Capped clusters of the set lines; writes dictionary, encoded sets, clusters and rejects."""
    out = new_run_dir(spark, "cluster_identifiers")
    result = P.cluster_identifiers_job(_record_lines(spark, table_dir), out, cap)
    return result.clusters()


def cluster_membership(spark: SparkSession, table_dir: str, cap: int = CAP) -> DataFrame:
    """Each identifier of a kept cluster with the cluster's key and size."""
    return P.cluster_lines(_record_lines(spark, table_dir), cap).members


def join_anchors(spark: SparkSession, table_dir: str, cap: int = CAP) -> DataFrame:
    """Cluster members with their own anchors; unanchored clusters vanish."""
    members = P.cluster_lines(_record_lines(spark, table_dir), cap).members
    anchors = L.load_anchor_lines(read_table(spark, table_dir, "anchor_lines"))
    return E.join_anchors(members.select("identifier", "cluster_id"), anchors)


def assign_entity_ids(spark: SparkSession, table_dir: str, cap: int = CAP) -> DataFrame:
    """Clusters named after their least anchor; writes entity lines."""
    members = P.cluster_lines(_record_lines(spark, table_dir), cap).members
    return P.assign_entity_ids_job(
        members, read_table(spark, table_dir, "anchor_lines"), new_run_dir(spark, "assign_entity_ids")
    )


def label_propagation_components(spark: SparkSession, table_dir: str, cap: int = CAP,
                                 max_rounds: int = 50) -> DataFrame:
    """Exact components of the kept set lines, by a round-limited loop; writes its rounds."""
    lines = _record_lines(spark, table_dir)
    records = R.cap_record_size(P.numbered_lines(lines), cap)
    links = records.where("kept").select("line_no", F.explode("identifiers").alias("identifier"))
    comp = C.link_components(links, "line_no", max_rounds)
    spark.range(1).select(F.lit(comp.rounds).alias("rounds")).write.json(
        new_run_dir(spark, "label_propagation_components") + "/rounds"
    )
    return comp.identifier_roots().join(comp.root_names(), "root").select(
        "identifier", F.col("component_id").alias("label")
    )


# ------------------------------------------------------------ history


def rebuild_snapshots(spark: SparkSession, table_dir: str, run_dates=REBUILD_DATES, cap: int = CAP) -> DataFrame:
    """Dated snapshots made again from the applications alone, run by run."""
    store = new_run_dir(spark, "rebuild_snapshots") + "/snapshots"
    return P.rebuild_snapshots_job(_apps(spark, table_dir), list(run_dates), store, cap).select(
        "snapshot_date", "entity_id", "identifier"
    )


def publish_mapping(spark: SparkSession, table_dir: str) -> DataFrame:
    """Flatten entity lines and publish them as the mapping table."""
    target = new_run_dir(spark, "publish_mapping") + "/mapping"
    return P.publish_mapping_job(read_table(spark, table_dir, "entity_lines"), target)


# ------------------------------------------------------------ scans and quality


def date_range_scan(spark: SparkSession, table_dir: str) -> DataFrame:
    """Application rows in 46 acceptance-date ranges; writes the number of rows no range covers."""
    apps = _apps(spark, table_dir)
    scans.uncovered_count(apps).write.json(new_run_dir(spark, "date_range_scan") + "/uncovered")
    return scans.date_range_scan(apps)


def catch_all_scan(spark: SparkSession, table_dir: str) -> DataFrame:
    """Application rows no date range covers."""
    return scans.catch_all_scan(_apps(spark, table_dir))


def crossing_subquery_scan(spark: SparkSession, table_dir: str,
                           start=dt.datetime(2020, 1, 1),
                           end=dt.datetime(2022, 12, 31, 23, 59, 59, 999999)) -> DataFrame:
    """Exit records in a window at port offices, in 50 record-id ranges."""
    crossings = read_table(spark, table_dir, "crossings")
    exits = scans.crossing_exits(crossings, read_table(spark, table_dir, "offices"), start, end)
    return scans.split_scan(exits, "record_id", scans.id_ranges(crossings, "record_id", 50))


def resident_subquery_scan(spark: SparkSession, table_dir: str) -> DataFrame:
    """Registered residents with required fields, in 50 record-id ranges."""
    residents = read_table(spark, table_dir, "residents")
    ranges = scans.id_ranges(residents, "record_id", 50)
    return scans.split_scan(scans.registered_residents(residents), "record_id", ranges)


def filter_source_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Renamed application columns under the configured predicates."""
    return scans.filter_source_rows(
        _apps(spark, table_dir), dt.date(2018, 1, 1), dt.date(2020, 12, 31), ["211", "212"]
    )


def dedupe_applications(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest-loaded version of each application."""
    return Q.latest_versions(_apps(spark, table_dir))


def validate_applications(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows failing the source rules with their reasons; writes quarantine and passed rows."""
    out = new_run_dir(spark, "validate_applications")
    passed, quarantined = Q.validate(_apps(spark, table_dir), read_table(spark, table_dir, "offices"))
    quarantined.write.mode("overwrite").parquet(f"{out}/quarantine")
    passed.write.mode("overwrite").parquet(f"{out}/passed")
    return quarantined


def late_arrivals(spark: SparkSession, table_dir: str, lag_days: int = 30) -> DataFrame:
    """Late-loaded applications per office and acceptance year."""
    return Q.late_arrivals(_apps(spark, table_dir), lag_days)


def screen_records(spark: SparkSession, table_dir: str, word: str = "lost", bound: str = "5") -> DataFrame:
    """Applications whose remarks mention ``word`` and whose id ranks above ``bound``."""
    return Q.screen_records(_apps(spark, table_dir), word, bound)


def mint_time_ids(spark: SparkSession, table_dir: str, node: int = 0xA1B2C3D4E5F6) -> DataFrame:
    """A distinct time-based key for every application row."""
    return Q.mint_time_ids(_apps(spark, table_dir), node)


def standardise_identifiers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cleaned match keys for every application row."""
    return Q.standardise_identifiers(_apps(spark, table_dir))


# ------------------------------------------------------------ reports across sources


def entity_profile(spark: SparkSession, table_dir: str, cap: int = CAP) -> DataFrame:
    """Per resolved entity: records, identifiers, acceptance span and offices."""
    from idweave.operators.analytics import entity_profile as profile

    apps = _apps(spark, table_dir)
    return profile(P.resolve_batch(apps, cap), apps)


def crossings_per_entity(spark: SparkSession, table_dir: str, cap: int = CAP) -> DataFrame:
    """Border crossings attached to resolved entities through document numbers."""
    from idweave.operators.analytics import crossings_per_entity as per_entity

    mapping = P.resolve_batch(_apps(spark, table_dir), cap).mapping
    return per_entity(mapping, read_table(spark, table_dir, "crossings"))


def residents_without_applications(spark: SparkSession, table_dir: str) -> DataFrame:
    """Registered residents whose national id appears in no application."""
    from idweave.operators.analytics import residents_without_applications as without

    return without(read_table(spark, table_dir, "residents"), _apps(spark, table_dir), Q.IDENTIFIER_COLUMNS)


def review_agreement(spark: SparkSession, table_dir: str, cap: int = CAP) -> DataFrame:
    """How often 'same entity' agrees with the clerks' verdicts."""
    from idweave.operators.analytics import review_agreement as agreement

    batch = P.resolve_batch(_apps(spark, table_dir), cap)
    return agreement(E.record_entities(batch.components, cap), read_table(spark, table_dir, "match_reviews"))


def explain_matches(spark: SparkSession, table_dir: str, cap: int = CAP) -> DataFrame:
    """For clerks: the identifiers that join two reviewed applications of one entity."""
    from idweave.operators.explain import explain_matches as explain

    links = _links(spark, table_dir).checkpoint()
    entities = E.record_entities(P.resolve_links(links, cap).components, cap).checkpoint()
    return explain(read_table(spark, table_dir, "match_reviews"), entities, links)


def resolve_across_sources(spark: SparkSession, table_dir: str, cap: int = CAP) -> DataFrame:
    """One set of entities over applications, residents and crossings."""
    from idweave.operators.analytics import cross_source_links

    links = cross_source_links(
        _apps(spark, table_dir),
        read_table(spark, table_dir, "residents"),
        read_table(spark, table_dir, "crossings"),
    )
    mapping = P.resolve_links(links, cap).mapping
    return mapping.where(~F.col("identifier").startswith("ref:"))


# ------------------------------------------------------------ estimates and learning


def approx_distinct_identifiers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimated distinct identifiers per category and office."""
    from idweave.operators.approx import approx_distinct_per_group

    links = R.present_identifiers(_apps(spark, table_dir), keep=("category", "office_code"))
    return approx_distinct_per_group(links, ["category", "office_code"])


def approx_hub_identifiers(spark: SparkSession, table_dir: str, min_share: float = 0.00075) -> DataFrame:
    """Identifiers held by a large share of the records."""
    from idweave.operators.approx import heavy_identifiers

    return heavy_identifiers(_links(spark, table_dir), min_share)


def approx_entity_count(spark: SparkSession, table_dir: str, cap: int = CAP) -> DataFrame:
    """Estimated components, kept entities and mean entity size from a partial clustering."""
    from idweave.operators.approx import partial_entity_counts

    return partial_entity_counts(_links(spark, table_dir), cap)


def pair_match_classifier(spark: SparkSession, table_dir: str) -> DataFrame:
    """Probability that each reviewed pair of applications is one person."""
    from idweave.operators.classifier import train_and_score

    return train_and_score(read_table(spark, table_dir, "match_reviews"), _apps(spark, table_dir))
