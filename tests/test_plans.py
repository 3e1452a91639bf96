"""Physical plans stay in the JVM and read only what they need."""

import re

from idweave.functions.presence import is_present
from idweave.operators.near_misses import near_misses
from idweave.plans import queries as q
from idweave.plans import resolution as P


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_resolution_runs_without_python_functions(spark, sf001):
    plan = plan_of(q.resolve_batch(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_source_filters_reach_the_parquet_reader(spark, sf001):
    plan = plan_of(q.filter_source_rows(spark, sf001))
    assert "PushedFilters: [IsNotNull(" in plan and "IsNotNull(record_id)" in plan
    assert "ReadSchema: struct<record_id:string,accepted_on:date,category:string,held_id:string,outcome:string>" in plan


def test_scans_prune_columns(spark, sf001):
    plan = plan_of(q.late_arrivals(spark, sf001))
    assert "ReadSchema: struct<accepted_on:date,office_code:string,loaded_at:timestamp_ntz>" in plan


def test_split_scans_read_each_table_once(spark, sf001):
    small = {"spark.sql.files.maxPartitionBytes": "16k", "spark.sql.files.openCostInBytes": "1k"}
    old = {k: spark.conf.get(k) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        for query, partitions in [
            (q.date_range_scan, 46), (q.crossing_subquery_scan, 50), (q.resident_subquery_scan, 50)
        ]:
            df = query(spark, sf001)
            tables = 2 if query is q.crossing_subquery_scan else 1
            assert plan_of(df).split("Initial Plan")[0].count("FileScan parquet") == tables
            assert df.rdd.getNumPartitions() == partitions
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_sets_are_encoded_by_number_and_nothing_stays_cached(spark):
    wide = " ".join(f"i{n:03d}" for n in range(999))
    lines = spark.createDataFrame([(wide,), (wide,), ("i001 i000",)], "value string")
    result = P.cluster_lines(lines)
    encoded = P.encoded_sets(result.records, result.dictionary)
    assert "array" not in plan_of(encoded).split("Join")[-1]
    got = {r["copies"]: r["codes"] for r in encoded.collect()}
    assert got == {2: list(range(999)), 1: [0, 1]}
    decoded = {r["copies"]: r["identifiers"] for r in P.decoded_sets(encoded, result.dictionary).collect()}
    assert decoded == {2: wide.split(), 1: ["i000", "i001"]}
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_near_misses_shuffle_their_index_once(spark):
    pairs = near_misses(spark.createDataFrame([("x", "abc"), ("x", "abd"), ("x", "ab")], "kind string, value string"))
    assert len(pairs.collect()) == 3
    final = plan_of(pairs).split("Initial Plan")[0]
    assert re.search("ReusedExchange .*REPARTITION_BY_COL", final)


def test_oversized_components_read_the_applications_once(spark, sf001):
    assert "FileScan" not in plan_of(q.oversized_components(spark, sf001))


def test_visible_values_are_present_whatever_they_begin_with(spark):
    present = ["!", "x ", "nulls", "null ", " null", "nul", "\x7f", "\u00a0", "\u00e9", "\u3000a", "12ab", "\u00e9ab"]
    missing = ["", " ", "\t\n", "\u3000", "null", "NULL", "nUlL", "    ", None]
    rows = spark.createDataFrame([(v,) for v in present + missing], "v string")
    assert [v for (v,) in rows.where(is_present(rows.v)).collect()] == present
