"""DuckDB statements of what the named queries return, used as test oracles.

Each statement runs over the source tables registered as views under their
own names (``applications``, ``record_lines`` ...). They state results, not
plans: components come from a keyed recursive CTE that lowers each
identifier's label to the least label among its neighbours until nothing
changes. DuckDB compares strings by bytes, as Spark does.
"""

from idweave.functions.presence import NON_WHITESPACE_CLASS_RE2
from idweave.operators.records import LINKS_SQL

T_CAP = 1000
RUN_DATE = "2027-01-08"

# Java whitespace as an RE2 class, negated: a present value holds one character outside it.
_NON_WS = NON_WHITESPACE_CLASS_RE2


def _present(col: str) -> str:
    return f"({col} IS NOT NULL AND regexp_matches({col}, '{_NON_WS}') AND lower({col}) <> 'null')"


# Characters an exported value may not hold.
_UNWRITABLE = r"[ \t\n\r\f\x{3000}]"
# Tokens of a text line.
_TOKENS = r"[^ \t\n\r\f]+"


def _components(links_body: str) -> str:
    """CTEs links, rec, edge, und, lab over links(record_id, identifier)."""
    return f"""
links AS ({links_body}),
rec AS (SELECT record_id, min(identifier) AS least FROM links GROUP BY record_id),
edge AS (SELECT l.identifier AS a, r.least AS b FROM links l JOIN rec r USING (record_id)
         WHERE l.identifier <> r.least),
und AS (SELECT a, b FROM edge UNION SELECT b, a FROM edge),
lab(identifier, label) USING KEY (identifier) AS (
    SELECT identifier, identifier FROM (SELECT DISTINCT identifier FROM links)
    UNION
    SELECT u.a, min(w.label) FROM lab w JOIN und u ON u.b = w.identifier
    JOIN recurring.lab cur ON cur.identifier = u.a
    GROUP BY u.a HAVING min(w.label) < min(cur.label)
),
sizes AS (SELECT label, count(*) AS size FROM lab GROUP BY label)"""


_APP_COMPONENTS = _components(LINKS_SQL)

# Resolved mapping (entity_id, identifier) as a CTE body.
_MAPPING = f"""
WITH RECURSIVE {_APP_COMPONENTS},
names AS (SELECT lab.label, min(links.record_id) AS entity_id
          FROM links JOIN lab USING (identifier) GROUP BY lab.label)
SELECT names.entity_id, lab.identifier
FROM lab JOIN sizes USING (label) JOIN names USING (label)
WHERE sizes.size < {T_CAP}
"""

EXTRACT_IDENTIFIERS_SQL = """
SELECT record_id, 'id_a' AS source, id_a AS identifier FROM applications WHERE category = '211' AND id_a IS NOT NULL
UNION ALL SELECT record_id, 'id_b', id_b FROM applications WHERE category = '212' AND id_b IS NOT NULL
UNION ALL SELECT record_id, 'held_id', held_id FROM applications WHERE held_id IS NOT NULL
UNION ALL SELECT record_id, 'issued_id', issued_id FROM applications
          WHERE outcome IS DISTINCT FROM '2' AND issued_id IS NOT NULL
"""

DROP_MISSING_IDENTIFIERS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS "values",
        count(*) - count_if({_present(c)}) AS missing, count_if({_present(c)}) AS present
        FROM applications"""
    for c in ["id_a", "id_b", "held_id", "issued_id"]
)

EXPLODE_LINKS_SQL = LINKS_SQL

IDENTIFIER_ANCHORS_SQL = f"""
SELECT identifier, min(record_id) AS anchor_id, count(*) AS records
FROM ({LINKS_SQL}) links GROUP BY identifier
"""

PREPARE_RECORDS_SQL = f"""
SELECT record_id, list_sort(list(identifier)) AS identifiers
FROM ({LINKS_SQL}) links GROUP BY record_id
"""

HUB_IDENTIFIERS_SQL = f"""
WITH links AS ({LINKS_SQL}),
hubs AS (SELECT identifier, count(*) AS records FROM links GROUP BY identifier HAVING count(*) >= 50)
SELECT h.identifier, h.records, count(DISTINCT a.office_code) AS offices,
       min(a.loaded_at) AS first_loaded, max(a.loaded_at) AS last_loaded
FROM hubs h JOIN links l USING (identifier) JOIN applications a ON a.record_id = l.record_id
GROUP BY h.identifier, h.records
"""

FINGERPRINT_IDENTIFIERS_SQL = f"""
SELECT record_id, upper(md5(array_to_string(list_sort(list(identifier)), ' '))) AS fingerprint
FROM ({LINKS_SQL}) links GROUP BY record_id
"""

CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE {_APP_COMPONENTS},
recs AS (SELECT lab.label, count(DISTINCT links.record_id) AS records
         FROM links JOIN lab USING (identifier) GROUP BY lab.label)
SELECT lab.identifier, lab.label AS component_id, sizes.size, recs.records
FROM lab JOIN sizes USING (label) JOIN recs USING (label)
"""

RESOLVE_BATCH_SQL = _MAPPING

OVERSIZED_COMPONENTS_SQL = f"""
WITH RECURSIVE {_APP_COMPONENTS},
recs AS (SELECT lab.label, count(DISTINCT links.record_id) AS records
         FROM links JOIN lab USING (identifier) GROUP BY lab.label),
held AS (SELECT identifier, count(*) AS n FROM links GROUP BY identifier),
ranked AS (SELECT lab.label, lab.identifier, held.n,
                  row_number() OVER (PARTITION BY lab.label ORDER BY held.n DESC, lab.identifier) AS rn
           FROM lab JOIN held USING (identifier))
SELECT sizes.label AS component_id, sizes.size, recs.records,
       ranked.identifier AS top_identifier, ranked.n AS top_records
FROM sizes JOIN recs USING (label) JOIN ranked USING (label)
WHERE sizes.size >= {T_CAP} AND ranked.rn = 1
"""

ENTITY_SIZE_DISTRIBUTION_SQL = f"""
WITH RECURSIVE {_APP_COMPONENTS}
SELECT size, count(*) AS components, size * count(*) AS identifiers, size >= {T_CAP} AS rejected
FROM sizes GROUP BY size
"""

EXPORT_IDENTIFIER_LINES_SQL = f"""
SELECT array_to_string(list_sort(list(identifier)), ' ') AS value
FROM ({LINKS_SQL}) links GROUP BY record_id
HAVING NOT bool_or(regexp_matches(identifier, '{_UNWRITABLE}'))
"""

EXPORT_ANCHOR_LINES_SQL = f"""
SELECT identifier || ' ' || min(record_id) AS value
FROM ({LINKS_SQL}) links
WHERE NOT regexp_matches(identifier, '{_UNWRITABLE}')
GROUP BY identifier
"""

EXPORT_ENTITY_LINES_SQL = f"""
WITH m AS ({_MAPPING})
SELECT entity_id || ':' || array_to_string(list_sort(list(identifier)), ' ') AS value
FROM m GROUP BY entity_id
HAVING NOT bool_or(regexp_matches(identifier, '{_UNWRITABLE}')) AND NOT bool_or(contains(entity_id, ':'))
"""

# Set lines: one row per non-blank line with its distinct sorted tokens.
_LINE_SETS = f"""
SELECT row_number() OVER () AS line_no, ids AS identifiers
FROM (SELECT list_sort(list_distinct(regexp_extract_all(value, '{_TOKENS}'))) AS ids FROM record_lines)
WHERE len(ids) > 0
"""

LOAD_IDENTIFIER_LINES_SQL = f"SELECT identifiers FROM ({_LINE_SETS})"

_ANCHORS = """
SELECT split_part(value, ' ', 1) AS identifier, min(substr(value, instr(value, ' ') + 1)) AS anchor_id
FROM anchor_lines WHERE len(regexp_extract_all(value, '[^ \\t\\n\\r\\f]+')) > 0
GROUP BY 1
"""

LOAD_ANCHOR_LINES_SQL = _ANCHORS

_ENTITY_ROWS = f"""
SELECT DISTINCT entity_id, identifier FROM (
  SELECT split_part(value, ':', 1) AS entity_id,
         unnest(regexp_extract_all(substr(value, instr(value, ':') + 1), '{_TOKENS}')) AS identifier
  FROM entity_lines WHERE len(regexp_extract_all(value, '{_TOKENS}')) > 0)
"""

FLATTEN_ENTITY_LINES_SQL = _ENTITY_ROWS
PUBLISH_MAPPING_SQL = _ENTITY_ROWS

CAP_RECORD_SIZE_SQL = f"""
SELECT identifiers, len(identifiers)::BIGINT AS size, len(identifiers) < {T_CAP} AS kept FROM ({_LINE_SETS})
"""

DEDUPE_SETS_SQL = f"SELECT identifiers, count(*) AS lines FROM ({_LINE_SETS}) GROUP BY identifiers"

IDENTIFIER_NEIGHBOURHOODS_SQL = f"""
WITH s AS ({_LINE_SETS}),
l AS (SELECT line_no, unnest(identifiers) AS identifier FROM s),
p AS (SELECT DISTINCT a.identifier, b.identifier AS neighbour FROM l a JOIN l b USING (line_no))
SELECT identifier, list_sort(list(neighbour)) AS neighbours, count(*) AS size FROM p GROUP BY identifier
"""

_DICTIONARY = f"""
SELECT identifier, (row_number() OVER (ORDER BY identifier) - 1)::BIGINT AS code
FROM (SELECT DISTINCT unnest(identifiers) AS identifier FROM ({_LINE_SETS}))
"""

BUILD_DICTIONARY_SQL = _DICTIONARY

EXPORT_DICTIONARY_LINES_SQL = f"SELECT identifier || ' ' || code AS value FROM ({_DICTIONARY})"

ENCODE_RECORDS_SQL = f"""
WITH s AS (SELECT * FROM ({_LINE_SETS}) WHERE len(identifiers) < {T_CAP}),
d AS ({_DICTIONARY}),
c AS (SELECT s.line_no, list_sort(list(d.code)) AS codes
      FROM (SELECT line_no, unnest(identifiers) AS identifier FROM s) s JOIN d USING (identifier)
      GROUP BY s.line_no)
SELECT codes, count(*) AS copies FROM c GROUP BY codes
"""

DECODE_IDENTIFIERS_SQL = f"""
SELECT identifiers, count(*) AS copies FROM ({_LINE_SETS}) WHERE len(identifiers) < {T_CAP} GROUP BY identifiers
"""

_LINE_LINKS = f"""
SELECT line_no AS record_id, unnest(identifiers) AS identifier
FROM ({_LINE_SETS}) WHERE len(identifiers) < {T_CAP}
"""

_LINE_COMPONENTS = _components(_LINE_LINKS)

CLUSTER_MEMBERSHIP_SQL = f"""
WITH RECURSIVE {_LINE_COMPONENTS}
SELECT lab.identifier, lab.label AS cluster_id, sizes.size
FROM lab JOIN sizes USING (label) WHERE sizes.size < {T_CAP}
"""

CLUSTER_IDENTIFIERS_SQL = f"""
WITH RECURSIVE {_LINE_COMPONENTS}
SELECT lab.label AS cluster_id, list_sort(list(lab.identifier)) AS identifiers
FROM lab JOIN sizes USING (label) WHERE sizes.size < {T_CAP} GROUP BY lab.label
"""

LABEL_PROPAGATION_COMPONENTS_SQL = f"""
WITH RECURSIVE {_LINE_COMPONENTS}
SELECT identifier, label FROM lab
"""

JOIN_ANCHORS_SQL = f"""
WITH RECURSIVE {_LINE_COMPONENTS},
m AS (SELECT lab.identifier, lab.label AS cluster_id FROM lab JOIN sizes USING (label) WHERE sizes.size < {T_CAP}),
a AS ({_ANCHORS}),
t AS (SELECT m.identifier, m.cluster_id, a.anchor_id FROM m LEFT JOIN a USING (identifier))
SELECT * FROM t WHERE cluster_id IN (SELECT cluster_id FROM t WHERE anchor_id IS NOT NULL)
"""

ASSIGN_ENTITY_IDS_SQL = f"""
WITH RECURSIVE {_LINE_COMPONENTS},
m AS (SELECT lab.identifier, lab.label AS cluster_id FROM lab JOIN sizes USING (label) WHERE sizes.size < {T_CAP}),
a AS ({_ANCHORS}),
n AS (SELECT m.cluster_id, min(a.anchor_id) AS entity_id FROM m JOIN a USING (identifier) GROUP BY m.cluster_id)
SELECT n.entity_id, m.identifier FROM m JOIN n USING (cluster_id)
"""

_HISTORY = f"""
SELECT DISTINCT entity_id, identifier FROM entity_snapshots
WHERE snapshot_date = (SELECT max(snapshot_date) FROM entity_snapshots WHERE snapshot_date < DATE '{RUN_DATE}')
"""

RESTORE_LATEST_SNAPSHOT_SQL = f"""
SELECT DISTINCT entity_id, identifier, snapshot_date FROM entity_snapshots
WHERE snapshot_date = (SELECT max(snapshot_date) FROM entity_snapshots WHERE snapshot_date < DATE '{RUN_DATE}')
"""

MATCH_HISTORY_SQL = f"""
WITH n AS ({_MAPPING}), h AS ({_HISTORY})
SELECT n.entity_id, n.identifier, h.entity_id AS history_id FROM n LEFT JOIN h USING (identifier)
"""

_ADOPTED = f"""
WITH n AS ({_MAPPING}), h AS ({_HISTORY}),
m AS (SELECT n.entity_id, n.identifier, h.entity_id AS history_id FROM n LEFT JOIN h USING (identifier))
SELECT entity_id, coalesce(min(history_id), entity_id) AS adopted_id, count(DISTINCT history_id) AS matched
FROM m GROUP BY entity_id
"""

ADOPT_HISTORY_ID_SQL = _ADOPTED

_MERGED = f"""
WITH n AS ({_MAPPING}), h AS ({_HISTORY}), a AS ({_ADOPTED})
SELECT a.adopted_id AS entity_id, n.identifier FROM n JOIN a USING (entity_id)
UNION SELECT entity_id, identifier FROM h
"""

MERGE_INCREMENTAL_SQL = _MERGED

UNION_WITH_HISTORY_SQL = f"""
WITH m AS ({_MERGED}), h AS ({_HISTORY})
SELECT m.entity_id, list_sort(list(m.identifier)) AS identifiers,
       count(h.identifier) AS from_history
FROM m LEFT JOIN h USING (entity_id, identifier) GROUP BY m.entity_id
"""

ENTITY_ID_STABILITY_SQL = f"""
WITH m AS ({_MERGED}), h AS ({_HISTORY}),
old AS (SELECT entity_id, count(*) AS identifiers,
               count_if((entity_id, identifier) IN (SELECT (entity_id, identifier) FROM m)) AS kept
        FROM h GROUP BY entity_id),
g AS (SELECT entity_id, count(*) AS gained FROM (SELECT entity_id, identifier FROM m EXCEPT SELECT entity_id, identifier FROM h)
      GROUP BY entity_id)
SELECT old.entity_id, old.identifiers, old.kept, coalesce(g.gained, 0) AS gained
FROM old LEFT JOIN g USING (entity_id)
"""

_SAVED_RUN = f"SELECT entity_id, identifier, DATE '{RUN_DATE}' AS snapshot_date FROM ({_MERGED})"

RESOLVE_ENTITIES_SQL = _SAVED_RUN
RESUME_INTERRUPTED_RUN_SQL = _SAVED_RUN

SAVE_GUARDED_SNAPSHOT_SQL = f"SELECT entity_id, identifier, DATE '{RUN_DATE}' AS snapshot_date FROM ({_HISTORY})"

_SNAP_PAIRS = "SELECT DISTINCT snapshot_date, entity_id, identifier FROM entity_snapshots"

MULTI_OWNER_IDENTIFIERS_SQL = f"""
SELECT snapshot_date, identifier, list_sort(list(entity_id)) AS owners, count(*) AS count
FROM ({_SNAP_PAIRS}) GROUP BY snapshot_date, identifier HAVING count(*) >= 2
"""

SNAPSHOT_CHANGES_SQL = f"""
WITH p AS ({_SNAP_PAIRS}),
o AS (SELECT identifier,
             list_sort(list(entity_id) FILTER (WHERE snapshot_date = DATE '2026-12-30')) AS old_owners,
             list_sort(list(entity_id) FILTER (WHERE snapshot_date = DATE '2026-12-31')) AS new_owners
      FROM p WHERE snapshot_date IN (DATE '2026-12-30', DATE '2026-12-31') GROUP BY identifier)
SELECT identifier,
       CASE WHEN len(coalesce(old_owners, [])) = 0 THEN 'added'
            WHEN len(coalesce(new_owners, [])) = 0 THEN 'removed' ELSE 'moved' END AS change,
       coalesce(old_owners, []) AS old_owners, coalesce(new_owners, []) AS new_owners
FROM o WHERE coalesce(old_owners, []) <> coalesce(new_owners, [])
"""

SNAPSHOT_SUMMARY_SQL = f"""
WITH p AS ({_SNAP_PAIRS}),
r AS (SELECT snapshot_date, count(*) AS rows FROM entity_snapshots GROUP BY snapshot_date),
i AS (SELECT snapshot_date, identifier, count(*) AS owners FROM p GROUP BY ALL),
e AS (SELECT snapshot_date, entity_id, count(*) AS size FROM p GROUP BY ALL)
SELECT r.snapshot_date, r.rows,
       (SELECT count(*) FROM p WHERE p.snapshot_date = r.snapshot_date) AS pairs,
       (SELECT count(*) FROM e WHERE e.snapshot_date = r.snapshot_date) AS entities,
       (SELECT count(*) FROM i WHERE i.snapshot_date = r.snapshot_date) AS identifiers,
       (SELECT count(*) FROM i WHERE i.snapshot_date = r.snapshot_date AND owners >= 2) AS shared,
       (SELECT max(size) FROM e WHERE e.snapshot_date = r.snapshot_date) AS largest
FROM r
"""

IDENTIFIER_OWNER_HISTORY_SQL = f"""
WITH p AS ({_SNAP_PAIRS}),
d AS (SELECT identifier, snapshot_date, list_sort(list(entity_id)) AS owners FROM p GROUP BY ALL),
o AS (SELECT identifier, list_sort(list(DISTINCT entity_id)) AS owners FROM p GROUP BY identifier)
SELECT d.identifier, count(*) AS dates, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
       any_value(o.owners) AS owners, count(DISTINCT d.owners) > 1 AS changed
FROM d JOIN o USING (identifier) GROUP BY d.identifier
"""

DATE_RANGE_SCAN_SQL = """
SELECT * FROM applications WHERE accepted_on >= DATE '1990-01-01' AND accepted_on < DATE '2050-01-01'
"""

CATCH_ALL_SCAN_SQL = """
SELECT * FROM applications
WHERE accepted_on IS NULL OR accepted_on < DATE '1990-01-01' OR accepted_on >= DATE '2050-01-01'
"""

CROSSING_SUBQUERY_SCAN_SQL = """
SELECT record_id, person_ref, doc_number, doc_type, country, crossed_at, transport, port_code
FROM crossings
WHERE doc_number IS NOT NULL AND doc_type IS NOT NULL AND country IS NOT NULL
  AND crossed_at IS NOT NULL AND direction IS NOT NULL
  AND crossed_at BETWEEN TIMESTAMP '2020-01-01 00:00:00' AND TIMESTAMP '2022-12-31 23:59:59.999999'
  AND direction = 'O'
  AND port_code IN (SELECT office_code FROM offices WHERE kind = 'port')
"""

RESIDENT_SUBQUERY_SCAN_SQL = """
SELECT record_id, person_ref, doc_number, doc_type, country, national_id FROM residents
WHERE person_class = 'R' AND national_id IS NOT NULL AND doc_number IS NOT NULL
  AND doc_type IS NOT NULL AND country IS NOT NULL
"""

FILTER_SOURCE_ROWS_SQL = """
SELECT record_id AS application_id, accepted_on, category, held_id AS document FROM applications
WHERE record_id IS NOT NULL AND accepted_on IS NOT NULL AND held_id IS NOT NULL
  AND accepted_on BETWEEN DATE '2018-01-01' AND DATE '2020-12-31'
  AND category IN ('211', '212') AND outcome = '1'
"""

DEDUPE_APPLICATIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC NULLS LAST,
      record_id DESC NULLS LAST, accepted_on DESC NULLS LAST, category DESC NULLS LAST, id_a DESC NULLS LAST,
      id_b DESC NULLS LAST, held_id DESC NULLS LAST, issued_id DESC NULLS LAST, outcome DESC NULLS LAST,
      office_code DESC NULLS LAST, loaded_at DESC NULLS LAST, remarks DESC NULLS LAST) AS rn
  FROM applications) WHERE rn = 1
"""

VALIDATE_APPLICATIONS_SQL = f"""
SELECT record_id, loaded_at, reasons FROM (
  SELECT a.record_id, a.loaded_at, list_filter([
      CASE WHEN category IS NULL OR category NOT IN ('211', '212', '213') THEN 'category' END,
      CASE WHEN accepted_on IS NULL OR accepted_on < DATE '1990-01-01' OR accepted_on >= DATE '2050-01-01'
           THEN 'date' END,
      CASE WHEN NOT ({_present('id_a')} OR {_present('id_b')} OR {_present('held_id')} OR {_present('issued_id')})
           THEN 'no_identifier' END,
      CASE WHEN o.office_code IS NULL THEN 'office' END,
      CASE WHEN outcome IS NOT NULL AND outcome NOT IN ('1', '2', '3') THEN 'outcome' END], lambda x: x IS NOT NULL) AS reasons
  FROM applications a LEFT JOIN (SELECT DISTINCT office_code FROM offices) o ON a.office_code = o.office_code)
WHERE len(reasons) > 0
"""

LATE_ARRIVALS_SQL = """
SELECT office_code, year(accepted_on)::INTEGER AS year,
       count_if(loaded_at >= accepted_on::TIMESTAMP + INTERVAL 30 DAY) AS late, count(*) AS rows
FROM applications WHERE accepted_on IS NOT NULL GROUP BY ALL
HAVING count_if(loaded_at >= accepted_on::TIMESTAMP + INTERVAL 30 DAY) > 0
"""

SCREEN_RECORDS_SQL = """
SELECT record_id, remarks FROM applications
WHERE coalesce(contains(remarks, 'lost'), false) AND record_id > '5'
"""

ENTITY_PROFILE_SQL = f"""
WITH RECURSIVE {_APP_COMPONENTS},
kept AS (SELECT lab.identifier, lab.label FROM lab JOIN sizes USING (label) WHERE sizes.size < {T_CAP}),
rec_ent AS (SELECT DISTINCT links.record_id, kept.label FROM links JOIN kept USING (identifier)),
names AS (SELECT label, min(record_id) AS entity_id, count(*) AS records FROM rec_ent GROUP BY label),
ids AS (SELECT label, count(*) AS identifiers FROM kept GROUP BY label),
seen AS (SELECT rec_ent.label, min(a.accepted_on) AS first_accepted, max(a.accepted_on) AS last_accepted,
                count(DISTINCT a.office_code) AS offices
         FROM rec_ent JOIN applications a USING (record_id) GROUP BY rec_ent.label)
SELECT names.entity_id, names.records, ids.identifiers, seen.first_accepted, seen.last_accepted, seen.offices
FROM names JOIN ids USING (label) JOIN seen USING (label)
"""

CROSSINGS_PER_ENTITY_SQL = f"""
WITH m AS ({_MAPPING}),
c AS (SELECT * FROM crossings QUALIFY row_number() OVER (PARTITION BY record_id) = 1)
SELECT m.entity_id, count(*) FILTER (WHERE c.direction = 'O') AS exits, count(*) FILTER (WHERE c.direction = 'I') AS entries,
       count(*) AS crossings, max(c.crossed_at) AS last_crossed
FROM c JOIN m ON c.doc_number = m.identifier GROUP BY m.entity_id
"""

RESIDENTS_WITHOUT_APPLICATIONS_SQL = f"""
WITH v AS (SELECT id_a AS x FROM applications WHERE {_present('id_a')}
           UNION SELECT id_b FROM applications WHERE {_present('id_b')}
           UNION SELECT held_id FROM applications WHERE {_present('held_id')}
           UNION SELECT issued_id FROM applications WHERE {_present('issued_id')}),
r AS (SELECT * FROM residents QUALIFY row_number() OVER (PARTITION BY record_id) = 1)
SELECT record_id, person_ref, national_id FROM r
WHERE {_present('national_id')} AND national_id NOT IN (SELECT x FROM v)
"""

REVIEW_AGREEMENT_SQL = f"""
WITH RECURSIVE {_APP_COMPONENTS},
kept AS (SELECT lab.identifier, lab.label FROM lab JOIN sizes USING (label) WHERE sizes.size < {T_CAP}),
rec_ent AS (SELECT DISTINCT links.record_id, kept.label FROM links JOIN kept USING (identifier))
SELECT r.verdict,
       CASE WHEN a.label IS NOT NULL AND a.label = b.label THEN 'same' ELSE 'different' END AS predicted,
       count(*) AS reviews
FROM match_reviews r LEFT JOIN rec_ent a ON a.record_id = r.record_a LEFT JOIN rec_ent b ON b.record_id = r.record_b
WHERE r.verdict IS NOT NULL GROUP BY ALL
"""

_PRESENT_REF = "'ref:' || person_ref"

RESOLVE_ACROSS_SOURCES_SQL = f"""
WITH RECURSIVE {_components(f'''
    SELECT 'A:' || record_id AS record_id, identifier FROM ({LINKS_SQL})
    UNION SELECT 'R:' || record_id, national_id FROM residents WHERE {_present('national_id')}
    UNION SELECT 'R:' || record_id, doc_number FROM residents WHERE {_present('doc_number')}
    UNION SELECT 'R:' || record_id, {_PRESENT_REF} FROM residents WHERE person_ref IS NOT NULL
    UNION SELECT 'C:' || record_id, doc_number FROM crossings WHERE {_present('doc_number')}
    UNION SELECT 'C:' || record_id, {_PRESENT_REF} FROM crossings WHERE person_ref IS NOT NULL''')},
names AS (SELECT lab.label, min(links.record_id) AS entity_id FROM links JOIN lab USING (identifier) GROUP BY lab.label)
SELECT names.entity_id, lab.identifier
FROM lab JOIN sizes USING (label) JOIN names USING (label)
WHERE sizes.size < {T_CAP} AND NOT starts_with(lab.identifier, 'ref:')
"""

INCREMENTAL_COMPONENTS_SQL = f"""
WITH RECURSIVE {_APP_COMPONENTS}
SELECT lab.identifier, lab.label AS component_id, sizes.size FROM lab JOIN sizes USING (label)
"""

# Resolution of each part of the links on its own. A part and a value make one key,
# joined by a control character that no value holds.
def _apart(links_body: str) -> str:
    """Statement (part, entity_id, identifier) from links (part, record_id, identifier)."""
    keyed = f"""
SELECT DISTINCT part || chr(1) || record_id AS record_id, part || chr(1) || identifier AS identifier
FROM ({links_body})"""
    return f"""
WITH RECURSIVE {_components(keyed)},
names AS (SELECT lab.label, min(links.record_id) AS entity_id
          FROM links JOIN lab USING (identifier) GROUP BY lab.label)
SELECT split_part(names.entity_id, chr(1), 1) AS part, split_part(names.entity_id, chr(1), 2) AS entity_id,
       split_part(lab.identifier, chr(1), 2) AS identifier
FROM lab JOIN sizes USING (label) JOIN names USING (label) WHERE sizes.size < {T_CAP}
"""


def _row_links(rows: str) -> str:
    """Links (part, record_id, identifier) of application rows with a part."""
    return f"""
SELECT part, record_id, identifier FROM (
    SELECT part, record_id,
           unnest([CASE WHEN category = '211' THEN id_a END, CASE WHEN category = '212' THEN id_b END,
                   held_id, CASE WHEN outcome IS DISTINCT FROM '2' THEN issued_id END]) AS identifier
    FROM ({rows})) WHERE {_present('identifier')}
"""


_REGION_ROWS = """
SELECT *, CASE WHEN accepted_on < DATE '2005-01-01' THEN '1990-01-01'
               ELSE year(accepted_on) || '-01-01' END || coalesce('=' || office_code, '') AS part
FROM applications WHERE accepted_on >= DATE '1990-01-01' AND accepted_on < DATE '2050-01-01'
"""

RESOLVE_BY_OFFICE_WINDOW_SQL = f"""
SELECT CASE WHEN part LIKE '%=%' THEN substr(part, 12) END AS office_code,
       left(part, 10)::DATE AS window_start, entity_id, identifier
FROM ({_apart(_row_links(_REGION_ROWS))})
"""

ENTITY_LINEAGE_SQL = f"""
WITH days AS (SELECT DISTINCT snapshot_date AS d FROM entity_snapshots),
runs AS (SELECT * FROM (SELECT d AS run_date, lag(d) OVER (ORDER BY d) AS before,
                               d = max(d) OVER () AS last FROM days) WHERE before IS NOT NULL),
n AS ({_apart(_row_links("""
    SELECT a.*, r.run_date::VARCHAR AS part FROM applications a
    JOIN runs r ON r.last OR a.loaded_at < r.run_date + INTERVAL 1 DAY"""))}),
h AS (SELECT DISTINCT r.run_date, s.entity_id, s.identifier
      FROM entity_snapshots s JOIN runs r ON s.snapshot_date = r.before),
a AS (SELECT h.run_date, n.entity_id AS adopted_by, min(h.entity_id) AS entity_id
      FROM n JOIN h ON h.run_date = n.part::DATE AND h.identifier = n.identifier GROUP BY ALL)
SELECT e.run_date, e.entity_id, a.adopted_by
FROM (SELECT DISTINCT run_date, entity_id FROM h) e LEFT JOIN a USING (run_date, entity_id)
"""

CONSOLIDATE_HISTORY_SQL = f"""
WITH RECURSIVE {_components(f"SELECT entity_id AS record_id, identifier FROM ({_HISTORY})")},
names AS (SELECT lab.label, min(links.record_id) AS entity_id
          FROM links JOIN lab USING (identifier) GROUP BY lab.label)
SELECT lab.identifier, names.entity_id FROM lab JOIN names USING (label)
"""

# Links of the components over the cap, without identifiers that 50 records hold.
_FREED_LINKS = f"""
WITH RECURSIVE {_APP_COMPONENTS}
SELECT 'all' AS part, links.record_id, links.identifier
FROM links JOIN lab USING (identifier) JOIN sizes USING (label)
WHERE sizes.size >= {T_CAP}
  AND identifier NOT IN (SELECT identifier FROM links GROUP BY identifier HAVING count(*) >= 50)
"""

RECOVER_REJECTED_ENTITIES_SQL = f"SELECT entity_id, identifier FROM ({_apart(_FREED_LINKS)})"

EXTEND_DICTIONARY_SQL = f"""
WITH d AS ({_DICTIONARY}),
n AS (SELECT DISTINCT identifier FROM ({_ENTITY_ROWS}) WHERE identifier NOT IN (SELECT identifier FROM d))
SELECT identifier, code, false AS added FROM d
UNION ALL
SELECT identifier, (SELECT count(*) FROM d) + row_number() OVER (ORDER BY identifier) - 1, true FROM n
"""
