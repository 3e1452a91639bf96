"""From source rows to records, links and anchors.

A *record* is a record id with the identifiers of all its rows; a *link* is
one (record_id, identifier) pair. Which identifier columns count is decided by
extraction rules: a column and an optional condition over the same row. A
condition that is null (for example a null category) means the rule does not
apply.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.functions.presence import NON_WHITESPACE_CLASS_RE2, is_present


@dataclass(frozen=True)
class ExtractionRule:
    """Take ``column`` as an identifier on rows where ``condition`` holds."""

    column: str
    condition: Column | None = None

    def value(self) -> Column:
        if self.condition is None:
            return F.col(self.column)
        return F.when(F.coalesce(self.condition, F.lit(False)), F.col(self.column))


def default_rules() -> list[ExtractionRule]:
    """The application rules.

    ``id_a`` counts for residents (category '211'), ``id_b`` for foreigners
    (category '212'), the held document always, and the issued document
    unless the application was refused (outcome '2'; a null outcome keeps it).
    Category matching is exact, so '211 ' or '' match nothing.
    """
    return [
        ExtractionRule("id_a", F.col("category") == F.lit("211")),
        ExtractionRule("id_b", F.col("category") == F.lit("212")),
        ExtractionRule("held_id"),
        ExtractionRule("issued_id", ~F.col("outcome").eqNullSafe(F.lit("2"))),
    ]


def extract_identifiers(
    rows: DataFrame,
    rules: list[ExtractionRule] | None = None,
    record_col: str = "record_id",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per source row and counting column with a non-null value.

    Values are unchanged, missing ones included; repeated source rows give
    repeated output rows. Columns: record_id, the ``keep`` columns of the
    source row, source, identifier.
    """
    rules = default_rules() if rules is None else rules
    candidates = F.array(
        *[
            F.struct(F.lit(rule.column).alias("source"), rule.value().alias("identifier"))
            for rule in rules
        ]
    )
    return (
        rows.select(F.col(record_col).alias("record_id"), *keep, F.inline(candidates))
        .where(F.col("identifier").isNotNull())
    )


def present_identifiers(
    rows: DataFrame,
    rules: list[ExtractionRule] | None = None,
    record_col: str = "record_id",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """(record_id, <keep>, identifier) of present identifier values, repeats kept."""
    return (
        extract_identifiers(rows, rules, record_col, keep)
        .where(is_present(F.col("identifier")))
        .select("record_id", *keep, "identifier")
    )


def explode_links(
    rows: DataFrame,
    rules: list[ExtractionRule] | None = None,
    record_col: str = "record_id",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Distinct (record_id, identifier) links of present identifier values.

    With ``keep``, links are distinct per value of those source columns too.
    """
    return present_identifiers(rows, rules, record_col, keep).distinct()


def missing_value_counts(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: non-null values seen, missing values (nulls included), present ones."""
    per_column = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(c).isNotNull().alias("seen"),
            is_present(F.col(c)).alias("present"),
        )
        for c in columns
    ]
    cells = rows.select(F.inline(F.array(*per_column)))
    return cells.groupBy("column_name").agg(
        F.count_if("seen").alias("values"),
        F.count_if(~F.col("present")).alias("missing"),
        F.count_if("present").alias("present"),
    )


def record_sets(links: DataFrame) -> DataFrame:
    """One row per record: its distinct identifiers sorted ascending.

    ``links`` must already be distinct pairs, so a list suffices.
    """
    return links.groupBy("record_id").agg(
        F.array_sort(F.collect_list("identifier")).alias("identifiers")
    )


def cap_record_size(records: DataFrame, cap: int, ids_col: str = "identifiers") -> DataFrame:
    """Add ``size`` and ``kept``: a record is kept when it has fewer than ``cap`` identifiers."""
    return records.withColumn("size", F.size(ids_col).cast("bigint")).withColumn(
        "kept", F.col("size") < F.lit(cap)
    )


def identifier_anchors(links: DataFrame) -> DataFrame:
    """Per identifier its least record id in binary string order, and its record count."""
    return links.groupBy("identifier").agg(
        F.min("record_id").alias("anchor_id"),
        F.count(F.lit(1)).alias("records"),
    )


def hub_identifiers(links: DataFrame, rows: DataFrame, min_records: int) -> DataFrame:
    """Identifiers held by at least ``min_records`` distinct records.

    For each, the distinct non-null offices and the load-time span over all
    rows of the records that hold it. The per-identifier count is a partial
    aggregate, so a placeholder held by a large share of records costs no more
    than any other key; only the hubs are joined back to the rows.
    """
    counts = links.groupBy("identifier").agg(F.count(F.lit(1)).alias("records"))
    hubs = counts.where(F.col("records") >= F.lit(min_records))
    hub_links = links.join(hubs.select("identifier"), "identifier", "left_semi")
    per_record = rows.groupBy("record_id").agg(
        F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded")
    )
    record_offices = rows.where(F.col("office_code").isNotNull()).select(
        "record_id", "office_code"
    ).distinct()
    spans = (
        hub_links.join(per_record, "record_id")
        .groupBy("identifier")
        .agg(F.min("first_loaded").alias("first_loaded"), F.max("last_loaded").alias("last_loaded"))
    )
    offices = (
        hub_links.join(record_offices, "record_id")
        .select("identifier", "office_code")
        .distinct()
        .groupBy("identifier")
        .agg(F.count(F.lit(1)).alias("offices"))
    )
    return (
        hubs.join(spans, "identifier", "left")
        .join(offices, "identifier", "left")
        .select(
            "identifier",
            "records",
            F.coalesce("offices", F.lit(0)).cast("bigint").alias("offices"),
            "first_loaded",
            "last_loaded",
        )
    )


# DuckDB statement of the links, for tests: the same rules over ``applications``.
LINKS_SQL = f"""
SELECT DISTINCT record_id, identifier
FROM (
    SELECT record_id,
           unnest([CASE WHEN category = '211' THEN id_a END,
                   CASE WHEN category = '212' THEN id_b END,
                   held_id,
                   CASE WHEN outcome IS DISTINCT FROM '2' THEN issued_id END]) AS identifier
    FROM applications
)
WHERE identifier IS NOT NULL
  AND regexp_matches(identifier, '{NON_WHITESPACE_CLASS_RE2}')
  AND lower(identifier) <> 'null'
"""

ANCHORS_SQL = f"""
SELECT identifier, min(record_id) AS anchor_id, count(*) AS records
FROM ({LINKS_SQL}) links
GROUP BY identifier
"""

RECORD_SETS_SQL = f"""
SELECT record_id, list_sort(list(identifier)) AS identifiers
FROM ({LINKS_SQL}) links
GROUP BY record_id
"""
