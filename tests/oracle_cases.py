"""Pairs of (query, DuckDB statement) compared by the oracle tests, and the DuckDB runner."""

import os

import duckdb

from idweave.plans import expected_sql as X
from idweave.plans import queries as q
from idweave.plans import upkeep as u
from idweave.streaming import queries as streams

CASES = {
    "extract_identifiers": (q.extract_identifiers, X.EXTRACT_IDENTIFIERS_SQL),
    "drop_missing_identifiers": (q.drop_missing_identifiers, X.DROP_MISSING_IDENTIFIERS_SQL),
    "explode_links": (q.explode_links, X.EXPLODE_LINKS_SQL),
    "identifier_anchors": (q.identifier_anchors, X.IDENTIFIER_ANCHORS_SQL),
    "prepare_records": (q.prepare_records, X.PREPARE_RECORDS_SQL),
    "hub_identifiers": (q.hub_identifiers, X.HUB_IDENTIFIERS_SQL),
    "fingerprint_identifiers": (q.fingerprint_identifiers, X.FINGERPRINT_IDENTIFIERS_SQL),
    "connected_components": (q.connected_components, X.CONNECTED_COMPONENTS_SQL),
    "resolve_batch": (q.resolve_batch, X.RESOLVE_BATCH_SQL),
    "oversized_components": (q.oversized_components, X.OVERSIZED_COMPONENTS_SQL),
    "entity_size_distribution": (q.entity_size_distribution, X.ENTITY_SIZE_DISTRIBUTION_SQL),
    "export_identifier_lines": (q.export_identifier_lines, X.EXPORT_IDENTIFIER_LINES_SQL),
    "export_anchor_lines": (q.export_anchor_lines, X.EXPORT_ANCHOR_LINES_SQL),
    "export_entity_lines": (q.export_entity_lines, X.EXPORT_ENTITY_LINES_SQL),
    "load_identifier_lines": (q.load_identifier_lines, X.LOAD_IDENTIFIER_LINES_SQL),
    "load_anchor_lines": (q.load_anchor_lines, X.LOAD_ANCHOR_LINES_SQL),
    "flatten_entity_lines": (q.flatten_entity_lines, X.FLATTEN_ENTITY_LINES_SQL),
    "publish_mapping": (q.publish_mapping, X.PUBLISH_MAPPING_SQL),
    "cap_record_size": (q.cap_record_size, X.CAP_RECORD_SIZE_SQL),
    "dedupe_sets": (q.dedupe_sets, X.DEDUPE_SETS_SQL),
    "identifier_neighbourhoods": (q.identifier_neighbourhoods, X.IDENTIFIER_NEIGHBOURHOODS_SQL),
    "build_dictionary": (q.build_dictionary_query, X.BUILD_DICTIONARY_SQL),
    "export_dictionary_lines": (q.export_dictionary_lines, X.EXPORT_DICTIONARY_LINES_SQL),
    "encode_records": (q.encode_records, X.ENCODE_RECORDS_SQL),
    "decode_identifiers": (q.decode_identifiers, X.DECODE_IDENTIFIERS_SQL),
    "cluster_identifiers": (q.cluster_identifiers, X.CLUSTER_IDENTIFIERS_SQL),
    "cluster_membership": (q.cluster_membership, X.CLUSTER_MEMBERSHIP_SQL),
    "label_propagation_components": (q.label_propagation_components, X.LABEL_PROPAGATION_COMPONENTS_SQL),
    "join_anchors": (q.join_anchors, X.JOIN_ANCHORS_SQL),
    "assign_entity_ids": (q.assign_entity_ids, X.ASSIGN_ENTITY_IDS_SQL),
    "date_range_scan": (q.date_range_scan, X.DATE_RANGE_SCAN_SQL),
    "catch_all_scan": (q.catch_all_scan, X.CATCH_ALL_SCAN_SQL),
    "crossing_subquery_scan": (q.crossing_subquery_scan, X.CROSSING_SUBQUERY_SCAN_SQL),
    "resident_subquery_scan": (q.resident_subquery_scan, X.RESIDENT_SUBQUERY_SCAN_SQL),
    "filter_source_rows": (q.filter_source_rows, X.FILTER_SOURCE_ROWS_SQL),
    "dedupe_applications": (q.dedupe_applications, X.DEDUPE_APPLICATIONS_SQL),
    "validate_applications": (q.validate_applications, X.VALIDATE_APPLICATIONS_SQL),
    "late_arrivals": (q.late_arrivals, X.LATE_ARRIVALS_SQL),
    "screen_records": (q.screen_records, X.SCREEN_RECORDS_SQL),
    "entity_profile": (q.entity_profile, X.ENTITY_PROFILE_SQL),
    "crossings_per_entity": (q.crossings_per_entity, X.CROSSINGS_PER_ENTITY_SQL),
    "residents_without_applications": (q.residents_without_applications, X.RESIDENTS_WITHOUT_APPLICATIONS_SQL),
    "review_agreement": (q.review_agreement, X.REVIEW_AGREEMENT_SQL),
    "resolve_across_sources": (q.resolve_across_sources, X.RESOLVE_ACROSS_SOURCES_SQL),
    "resolve_by_office_window": (q.resolve_by_office_window, X.RESOLVE_BY_OFFICE_WINDOW_SQL),
    "recover_rejected_entities": (q.recover_rejected_entities, X.RECOVER_REJECTED_ENTITIES_SQL),
    "extend_dictionary": (q.extend_dictionary, X.EXTEND_DICTIONARY_SQL),
    "erase_records": (u.erase_records, u.ERASE_RECORDS_SQL),
    "merge_entity_lines": (u.merge_entity_lines, u.MERGE_ENTITY_LINES_SQL),
    "border_stays": (u.border_stays, u.BORDER_STAYS_SQL),
    "ownership_periods": (u.ownership_periods, u.OWNERSHIP_PERIODS_SQL),
    "office_load_quantiles": (u.office_load_quantiles, u.OFFICE_LOAD_QUANTILES_SQL),
    "exit_alerts": (u.exit_alerts, u.EXIT_ALERTS_SQL),
    "borrowed_documents": (u.borrowed_documents, u.BORROWED_DOCUMENTS_SQL),
}


def normalise(value):
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def as_bag(rows):
    from collections import Counter

    return Counter(tuple(normalise(v) for v in row) for row in rows)


def duck(table_dir, sql):
    """Run ``sql`` in DuckDB with every table of ``table_dir`` as a view."""
    con = duckdb.connect()
    for name in os.listdir(table_dir):
        if name.endswith(".parquet"):
            path = os.path.join(table_dir, name)
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()
