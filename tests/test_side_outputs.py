"""What jobs write beside their result, read back from the run folder."""

import os

from idweave.plans import expected_sql as X
from idweave.plans import queries as q
from idweave.plans import resolution as P
from idweave.session import work_dir
from idweave.sources import lines as L
from idweave.sources.tables import read_table
from oracle_cases import as_bag, duck


def run_folder(spark, name):
    """The folder of the latest run of a job."""
    root = work_dir(spark).removeprefix("file:")
    runs = [os.path.join(root, d) for d in os.listdir(root) if d.rsplit("-", 1)[0] == name]
    return max(runs, key=os.path.getmtime)


def bag(df):
    return as_bag(map(tuple, df.collect()))


def test_prepared_records_and_anchors_are_written(spark, odd):
    q.prepare_records(spark, odd)
    out = run_folder(spark, "prepare_records")
    assert bag(L.read_text(spark, f"{out}/sets")) == as_bag(duck(odd, X.EXPORT_IDENTIFIER_LINES_SQL))
    assert bag(L.read_text(spark, f"{out}/anchors")) == as_bag(duck(odd, X.EXPORT_ANCHOR_LINES_SQL))
    written = L.read_text(spark, f"{out}/sets").count() + spark.read.parquet(f"{out}/set_aside_records").count()
    assert written == len(duck(odd, X.PREPARE_RECORDS_SQL))


def test_clusters_dictionary_and_rejects_are_written(spark, odd):
    clusters = q.cluster_identifiers(spark, odd).collect()
    out = run_folder(spark, "cluster_identifiers")
    assert bag(L.read_text(spark, f"{out}/dictionary")) == as_bag(duck(odd, X.EXPORT_DICTIONARY_LINES_SQL))
    assert bag(spark.read.parquet(f"{out}/encoded")) == as_bag(duck(odd, X.ENCODE_RECORDS_SQL))
    assert bag(L.read_text(spark, f"{out}/clusters")) == as_bag((" ".join(c["identifiers"]),) for c in clusters)
    rejected = duck(odd, f"SELECT identifiers FROM ({X.CAP_RECORD_SIZE_SQL}) WHERE NOT kept")
    assert bag(spark.read.parquet(f"{out}/rejected_records").select("identifiers")) == as_bag(rejected)


def test_rejected_clusters_and_components_are_written(spark, odd, tmp_path):
    lines = spark.createDataFrame([("a b",), ("b c",), ("x",)], "value string")
    P.cluster_identifiers_job(lines, str(tmp_path), cap=3)
    assert bag(spark.read.parquet(f"{tmp_path}/rejected_clusters")) == as_bag([("a", "a"), ("a", "b"), ("a", "c")])
    found = {r["component_id"]: r["size"] for r in q.oversized_components(spark, odd, cap=5).collect()}
    members = spark.read.parquet(run_folder(spark, "oversized_components") + "/rejected_members")
    assert found and {r["component_id"]: r["count"] for r in members.groupBy("component_id").count().collect()} == found


def test_rejected_records_and_quarantine_are_written(spark, odd):
    capped = q.cap_record_size(spark, odd, cap=3)
    rejects = spark.read.parquet(run_folder(spark, "cap_record_size") + "/rejected")
    assert rejects.count() > 0 and bag(rejects.select(capped.columns)) == bag(capped.where("not kept"))
    failed = q.validate_applications(spark, odd).count()
    out = run_folder(spark, "validate_applications")
    assert spark.read.parquet(f"{out}/quarantine").count() == failed > 0
    assert spark.read.parquet(f"{out}/passed").count() == read_table(spark, odd, "applications").count() - failed


def test_counts_of_scans_and_rounds_are_written(spark, odd):
    q.date_range_scan(spark, odd)
    uncovered = spark.read.json(run_folder(spark, "date_range_scan") + "/uncovered").first()
    assert uncovered["uncovered_rows"] == len(duck(odd, X.CATCH_ALL_SCAN_SQL))
    q.label_propagation_components(spark, odd)
    assert spark.read.json(run_folder(spark, "label_propagation_components") + "/rounds").first()["rounds"] >= 1
