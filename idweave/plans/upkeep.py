"""Named queries that keep resolved entities right over time, and look for what spoils them.

As in :mod:`idweave.plans.queries`, each takes ``(spark, table_dir)``. Its DuckDB
statement, where one can state the result, stands beside it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.functions.presence import is_present
from idweave.operators import documents, erasure, match_weights as weights, near_misses, stays, verdicts, weak_links
from idweave.operators import entities as E
from idweave.operators import incremental as INC
from idweave.operators import load_delays as D
from idweave.operators import periods as PER
from idweave.operators import records as R
from idweave.operators.quality import latest_versions
from idweave.plans import expected_sql as X
from idweave.plans import queries as q
from idweave.plans import resolution as P
from idweave.session import new_run_dir
from idweave.sources import lines as L
from idweave.sources import snapshots as S
from idweave.sources.state_store import StateStore
from idweave.sources.tables import read_table

RETAINED_FROM = dt.date(2017, 1, 1)
COMPARED = ["id_a", "id_b", "held_id", "office_code"]


def _state_tables(state: INC.ComponentState) -> dict[str, DataFrame]:
    return {name: getattr(state, name) for name in INC.STATE_KEYS}


def erase_records(spark: SparkSession, table_dir: str, before=RETAINED_FROM, cap: int = q.CAP) -> DataFrame:
    """Entities after the records dated before ``before`` are erased, beside those of before.

    The components of all applications are stored first; what remains of them takes
    their place, ready for the next erasure.
    """
    apps = read_table(spark, table_dir, "applications")
    store = StateStore(spark, new_run_dir(spark, "erase_records"), INC.STATE_KEYS)
    links = R.explode_links(apps).checkpoint()
    store.replace(_state_tables(INC.state_changes(INC.empty_state(links), links)))
    whole = INC.ComponentState(**store.read())
    store.replace(_state_tables(erasure.erase(whole, links, erasure.expired_records(apps, before))))
    old = INC.member_entities(whole, cap).withColumnRenamed("entity_id", "old_entity_id")
    left = INC.member_entities(INC.ComponentState(**store.read()), cap)
    return left.join(old, "identifier", "left").select("identifier", "entity_id", "old_entity_id")


_RETAINED = f"""
SELECT *, '' AS part FROM applications WHERE record_id NOT IN (
    SELECT record_id FROM applications GROUP BY record_id HAVING max(accepted_on) < DATE '{RETAINED_FROM}')
"""

ERASE_RECORDS_SQL = f"""
SELECT n.identifier, n.entity_id, o.entity_id AS old_entity_id
FROM ({X._apart(X._row_links(_RETAINED))}) n LEFT JOIN ({X.RESOLVE_BATCH_SQL}) o USING (identifier)
"""


def near_miss_identifiers(spark: SparkSession, table_dir: str, cap: int = q.CAP) -> DataFrame:
    """National ids and passport numbers that one typing error turns into each other."""
    apps = read_table(spark, table_dir, "applications")
    given = R.extract_identifiers(apps, R.default_rules()[:2]).where(is_present(F.col("identifier")))
    mapping = P.resolve_batch(apps, cap).mapping.checkpoint()
    return near_misses.near_miss_report(
        given.select(F.col("source").alias("kind"), F.col("identifier").alias("value"), "record_id"), mapping
    )


def match_weights(spark: SparkSession, table_dir: str) -> DataFrame:
    """What agreement in each column says about two reviewed applications, learned without the verdicts."""
    reviews = read_table(spark, table_dir, "match_reviews").where("record_a != record_b")
    pairs = reviews.select(F.least("record_a", "record_b").alias("record_a"), F.greatest("record_a", "record_b").alias("record_b")).distinct()
    current = latest_versions(read_table(spark, table_dir, "applications"))
    return weights.match_weights(weights.agreement_patterns(pairs, current, COMPARED), COMPARED)


def entity_weak_links(spark: SparkSession, table_dir: str, cap: int = q.CAP) -> DataFrame:
    """Identifiers that alone hold an entity together."""
    links = R.explode_links(read_table(spark, table_dir, "applications")).checkpoint()
    return weak_links.weak_links(links, E.record_entities(P.resolve_links(links, cap).components, cap).checkpoint())


def border_stays(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each exit with the entry that ended it."""
    return stays.border_stays(read_table(spark, table_dir, "crossings"))


BORDER_STAYS_SQL = """
WITH c AS (SELECT DISTINCT record_id, person_ref, crossed_at, direction FROM crossings
           WHERE person_ref IS NOT NULL AND crossed_at IS NOT NULL AND direction IN ('O', 'I')),
n AS (SELECT *, lead(direction) OVER w AS d, lead(record_id) OVER w AS r, lead(crossed_at) OVER w AS t
      FROM c WINDOW w AS (PARTITION BY person_ref ORDER BY crossed_at, record_id))
SELECT record_id AS exit_id, person_ref, crossed_at AS exited_at,
       CASE WHEN d = 'I' THEN 'returned' WHEN d = 'O' THEN 'unrecorded' ELSE 'away' END AS state,
       CASE WHEN d = 'I' THEN r END AS entry_id, CASE WHEN d = 'I' THEN t END AS entered_at,
       CASE WHEN d = 'I' THEN date_diff('day', crossed_at::DATE, t::DATE) END::INT AS days
FROM n WHERE direction = 'O'
"""


def ownership_periods(spark: SparkSession, table_dir: str) -> DataFrame:
    """From when to when each identifier belonged to each entity."""
    snapshots = read_table(spark, table_dir, "entity_snapshots")
    return PER.ownership_periods(snapshots, S.snapshot_dates(snapshots))


OWNERSHIP_PERIODS_SQL = """
WITH s AS (SELECT DISTINCT entity_id, identifier, snapshot_date FROM entity_snapshots),
d AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS place,
             snapshot_date = max(snapshot_date) OVER () AS latest
      FROM (SELECT DISTINCT snapshot_date FROM entity_snapshots)),
r AS (SELECT *, place - row_number() OVER (PARTITION BY entity_id, identifier ORDER BY place) AS run
      FROM s JOIN d USING (snapshot_date))
SELECT entity_id, identifier, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
       count(*) AS dates, bool_or(latest) AS current
FROM r GROUP BY entity_id, identifier, run
"""


def office_load_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Median and 99th percentile of the loading delay of each office, by year and overall.

    The summaries are stored; the answer for all years comes from them alone.
    """
    path = new_run_dir(spark, "office_load_quantiles") + "/summaries"
    D.delay_summaries(read_table(spark, table_dir, "applications")).write.parquet(path)
    return D.load_quantiles(spark.read.parquet(path))


# Exact quantiles, which the query meets in groups of up to a few thousand rows.
OFFICE_LOAD_QUANTILES_SQL = """
WITH d AS (SELECT office_code, year(accepted_on)::INT AS y,
                  date_diff('microsecond', accepted_on::TIMESTAMP, loaded_at) / 86400000000 AS delay
           FROM applications WHERE accepted_on IS NOT NULL)
SELECT office_code, y AS "year", count(*) AS "rows", quantile_disc(delay, 0.5) AS median, quantile_disc(delay, 0.99) AS p99
FROM d GROUP BY GROUPING SETS ((office_code, y), (office_code))
"""


def compact_resolution_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """The component of each identifier, and the year whose rows last changed it.

    The rows of each loading year arrive as a batch. A batch stores only what it changes;
    the changes are folded into a new base from time to time, and at the end.
    """
    apps = read_table(spark, table_dir, "applications").withColumn("batch", F.year("loaded_at"))
    links = R.explode_links(apps, keep=("batch",)).checkpoint()
    store = StateStore(spark, new_run_dir(spark, "compact_resolution_state"), INC.STATE_KEYS)
    for (year,) in sorted(links.select("batch").distinct().collect()):
        arrived = links.where(F.col("batch") == year).drop("batch")
        stored = store.read()
        state = INC.ComponentState(**stored) if stored else INC.empty_state(arrived)
        changes = _state_tables(INC.state_changes(state, arrived))
        store.append(year, changes | {"members": changes["members"].withColumn("changed_in", F.lit(year))})
    store.compact()
    stored = store.read()
    return stored["members"] if stored else links.selectExpr("identifier", "identifier AS component_id", "batch AS changed_in")


def apply_clerk_verdicts(spark: SparkSession, table_dir: str, cap: int = q.CAP) -> DataFrame:
    """Entities after the clerks' verdicts, with those marked that verdicts contradict."""
    batch = P.resolve_batch(read_table(spark, table_dir, "applications"), cap)
    reviews = read_table(spark, table_dir, "match_reviews")
    return verdicts.apply_verdicts(batch.mapping, E.record_entities(batch.components, cap).checkpoint(), reviews)


def exit_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Alerts for registered residents who left, appended to the alert table."""
    table = new_run_dir(spark, "exit_alerts") + "/alerts"
    found = documents.exit_alerts(q.crossing_subquery_scan(spark, table_dir), q.resident_subquery_scan(spark, table_dir))
    found.write.mode("append").parquet(table)
    return spark.read.schema(found.schema).parquet(table)


EXIT_ALERTS_SQL = f"""
SELECT DISTINCT e.record_id, r.national_id, e.person_ref, e.doc_number, e.crossed_at, e.port_code, 24 AS alert_code
FROM ({X.CROSSING_SUBQUERY_SCAN_SQL}) e JOIN ({X.RESIDENT_SUBQUERY_SCAN_SQL}) r USING (person_ref)
"""


def borrowed_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Applications that present a document issued to someone else."""
    return documents.borrowed_documents(read_table(spark, table_dir, "applications"))


BORROWED_DOCUMENTS_SQL = f"""
WITH a AS (SELECT *, trim(translate(id_a, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), ' ' || chr(160)) AS national_id
           FROM applications WHERE {X._present('id_a')}),
i AS (SELECT DISTINCT issued_id, national_id FROM a WHERE {X._present('issued_id')} AND outcome IS DISTINCT FROM '2'),
o AS (SELECT issued_id, list_sort(list(national_id)) AS issued_to FROM i GROUP BY issued_id)
SELECT DISTINCT a.record_id, a.national_id, a.held_id, o.issued_to
FROM a JOIN o ON o.issued_id = a.held_id
WHERE {X._present('a.held_id')} AND NOT list_contains(o.issued_to, a.national_id)
"""


def merge_entity_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write entity_lines as a gzip text export, then fold it into the latest earlier snapshot."""
    out = new_run_dir(spark, "merge_entity_lines")
    L.write_text(read_table(spark, table_dir, "entity_lines"), f"{out}/export")
    history = S.restore_latest_snapshot(read_table(spark, table_dir, "entity_snapshots"), q.RUN_DATE)
    return P.merge_entity_lines_job(
        L.read_text(spark, f"{out}/export"), history.select("entity_id", "identifier").checkpoint(), out
    )


_OLD_EXPORT_OWNERS = f"""
SELECT n.entity_id, coalesce(min(h.entity_id), n.entity_id) AS adopted_id
FROM ({X.FLATTEN_ENTITY_LINES_SQL}) n LEFT JOIN ({X.RESTORE_LATEST_SNAPSHOT_SQL}) h USING (identifier) GROUP BY n.entity_id
"""

MERGE_ENTITY_LINES_SQL = f"""
SELECT a.adopted_id AS entity_id, n.identifier
FROM ({X.FLATTEN_ENTITY_LINES_SQL}) n JOIN ({_OLD_EXPORT_OWNERS}) a USING (entity_id)
UNION SELECT entity_id, identifier FROM ({X.RESTORE_LATEST_SNAPSHOT_SQL})
"""
