"""Streams with rows out of order and restarts, hot keys in joins, and bounded estimates."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from idweave.operators import approx
from idweave.operators import components as C
from idweave.operators.sets import identifier_neighbourhoods
from idweave.plans import queries


def application(record, held, issued, day):
    loaded = dt.datetime(2026, 5, day)
    return (record, loaded.date(), "213", None, None, held, issued, "1", None, loaded, None)


def test_entity_count_stays_close_on_long_chains(spark):
    for length in (12, 40):
        links = spark.range(500 * length).select(
            F.format_string("p%d-%d", F.expr(f"id div {length}"), F.expr(f"id % {length}")).alias("record_id"),
            F.explode(F.array(
                F.format_string("p%d-%d", F.expr(f"id div {length}"), F.expr(f"id % {length}")),
                F.format_string("p%d-%d", F.expr(f"id div {length}"), F.expr(f"id % {length} + 1")),
            )).alias("identifier"),
        )
        found = approx.partial_entity_counts(links, 1000).first()
        assert abs(found["components"] - 500) <= 10 and abs(found["mean_size"] - length - 1) <= 0.02 * (length + 1)


def test_joins_of_a_hub_are_split(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        # A hub with most of the edges, and a few others.
        edges = spark.range(200_000).select((F.col("id") + 10).alias("src"), F.when(F.col("id") % 50 == 0, F.col("id") % 9 + 1).otherwise(0).alias("dst")).repartition(16)
        grouped = edges.groupBy("dst").agg(F.min("src").alias("m"))
        joined = C.splittable_join(edges, grouped, "dst")
        assert joined.columns == ["dst", "src", "m"] and joined.count() == 200_000
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_repeated_sets_do_not_multiply_neighbours(spark):
    sets = spark.createDataFrame([(["a", "b"],), (["b", "a", "a"],), (["b", "c"],)] * 50, "identifiers array<string>")
    found = {r.identifier: (r.neighbours, r.size) for r in identifier_neighbourhoods(sets).collect()}
    assert found == {"a": (["a", "b"], 2), "b": (["a", "b", "c"], 3), "c": (["b", "c"], 2)}
