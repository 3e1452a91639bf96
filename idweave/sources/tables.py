"""Declared schemas of the source tables and a reader that enforces them.

Tables are Parquet files or folders named ``<table>.parquet`` inside a
table folder. Reading with a declared schema fixes column types up front, so
a file with a different layout fails at read time instead of mid-job, and
the scan reads only the columns a plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
D = T.DateType()
L = T.LongType()
TS = T.TimestampNTZType()

APPLICATIONS = T.StructType(
    [
        T.StructField("record_id", S),
        T.StructField("accepted_on", D),
        T.StructField("category", S),
        T.StructField("id_a", S),
        T.StructField("id_b", S),
        T.StructField("held_id", S),
        T.StructField("issued_id", S),
        T.StructField("outcome", S),
        T.StructField("office_code", S),
        T.StructField("loaded_at", TS),
        T.StructField("remarks", S),
    ]
)

CROSSINGS = T.StructType(
    [
        T.StructField("record_id", L),
        T.StructField("person_ref", L),
        T.StructField("doc_number", S),
        T.StructField("doc_type", S),
        T.StructField("country", S),
        T.StructField("crossed_at", TS),
        T.StructField("transport", S),
        T.StructField("port_code", S),
        T.StructField("direction", S),
    ]
)

RESIDENTS = T.StructType(
    [
        T.StructField("record_id", L),
        T.StructField("person_ref", L),
        T.StructField("doc_number", S),
        T.StructField("doc_type", S),
        T.StructField("country", S),
        T.StructField("national_id", S),
        T.StructField("person_class", S),
    ]
)

ENTITY_SNAPSHOTS = T.StructType(
    [
        T.StructField("entity_id", S),
        T.StructField("identifier", S),
        T.StructField("snapshot_date", D),
    ]
)

LINES = T.StructType([T.StructField("value", S)])

MATCH_REVIEWS = T.StructType(
    [
        T.StructField("review_id", L),
        T.StructField("record_a", S),
        T.StructField("record_b", S),
        T.StructField("verdict", S),
        T.StructField("reviewed_at", TS),
        T.StructField("reviewer", S),
    ]
)

OFFICES = T.StructType(
    [
        T.StructField("office_code", S),
        T.StructField("office_name", S),
        T.StructField("province", S),
        T.StructField("kind", S),
        T.StructField("opened_on", D),
        T.StructField("closed_on", D),
    ]
)

# The published mapping: one row per (entity, identifier).
MAPPING = T.StructType([T.StructField("entity_id", S), T.StructField("identifier", S)])

SCHEMAS = {
    "applications": APPLICATIONS,
    "crossings": CROSSINGS,
    "residents": RESIDENTS,
    "entity_snapshots": ENTITY_SNAPSHOTS,
    "record_lines": LINES,
    "anchor_lines": LINES,
    "entity_lines": LINES,
    "match_reviews": MATCH_REVIEWS,
    "offices": OFFICES,
}


def table_path(table_dir: str, name: str) -> str:
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``table_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(table_dir, name))


def _place(spark: SparkSession, path: str):
    """``path`` and the store that it lies in, which may be any that Spark can read."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder."""
    place, store = _place(spark, path)
    return store.exists(place) and store.getFileStatus(place).isDirectory()


def folder_size(spark: SparkSession, path: str) -> int:
    """The bytes of all files in a folder."""
    place, store = _place(spark, path)
    return store.getContentSummary(place).getLength()
