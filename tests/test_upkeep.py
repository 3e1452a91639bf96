"""Jobs that keep entities right over time, compared with plain Python on the tables and on made-up rows."""

import datetime as dt
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from idweave.operators import load_delays, periods, stays, weak_links
from idweave.operators.match_weights import match_weights
from idweave.operators.near_misses import near_misses
from idweave.plans import queries as q
from idweave.plans import upkeep as u
from idweave.sources.tables import CROSSINGS
from oracle_cases import as_bag, duck


def groups(sets):
    """Members of overlapping sets, each with its group's least member."""
    parent = {}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for members in sets:
        for x in members:
            parent.setdefault(x, x)
        roots = sorted({root(x) for x in members})
        for r in roots:
            parent[r] = roots[0]
    return {x: root(x) for x in parent}


def one_error(a, b):
    """Whether one typing error turns ``a`` into ``b``, tried out on all errors."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        wrong = [i for i in range(len(a)) if a[i] != b[i]]
        return len(wrong) == 1 or (len(wrong) == 2 and wrong[1] == wrong[0] + 1 and a[wrong[0]] == b[wrong[1]] and a[wrong[1]] == b[wrong[0]])
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("values", [
    ["abcd", "abdc", "abd", "abcde", "xbcd", "abcd ", "badc", "ABCD", "aabcd", "acbd", "\U0001f600bcd"],
    ["", "a", "b", "ab", "ba", "aa", "aaa", "aba", "bab", "abab"],
    ["a" * 3000, "a" * 3001, "a" * 2999 + "b", "b" + "a" * 2999],
])
def test_near_misses_are_all_pairs_one_error_apart(spark, values):
    rows = spark.createDataFrame([(k, v) for k in ("x", "y") for v in values], "kind string, value string")
    found = Counter(map(tuple, near_misses(rows).collect()))
    pairs = [(a, b) for a in values for b in values if a.encode() < b.encode() and one_error(a, b)]
    assert found == Counter((k, a, b) for k in ("x", "y") for a, b in pairs)


def test_near_miss_identifiers_counts_records_and_looks_up_entities(spark, sf001):
    found = {(r.kind, r.value_a, r.value_b): (r.records_a, r.records_b, r.same_entity) for r in u.near_miss_identifiers(spark, sf001).collect()}
    records = defaultdict(set)
    for r in q.extract_identifiers(spark, sf001).where("source IN ('id_a', 'id_b')").collect():
        if r.identifier.strip() and r.identifier.lower() != "null":
            records[r.source, r.identifier].add(r.record_id)
    entity = {r.identifier: r.entity_id for r in q.resolve_batch(spark, sf001).collect()}
    values = sorted(records)
    wanted = {}
    for i, (kind, a) in enumerate(values):
        for other, b in values[i + 1 :]:
            if other == kind and abs(len(a) - len(b)) < 2 and one_error(a, b):
                same = entity.get(a) is not None and entity.get(a) == entity.get(b)
                wanted[kind, a, b] = len(records[kind, a]), len(records[kind, b]), same
    assert found == wanted and len(found) > 100


def brute_weak_links(sets):
    found = {}
    for taken in {x for s in sets for x in s}:
        rest = groups([s - {taken} for s in sets if s - {taken}])
        sizes = Counter(rest.values())
        if len(sizes) > 1:
            found[taken] = len(sizes), len(rest) - max(sizes.values())
    return found


@pytest.mark.parametrize("seed", range(40))
def test_cut_points_match_taking_each_member_away(seed):
    import random

    draw = random.Random(seed)
    members = [f"i{n}" for n in range(draw.randint(3, 12))]
    sets = [{members[0]}] + [set(draw.sample(members, draw.randint(1, 3))) for _ in range(draw.randint(1, 12))]
    together = groups(sets)
    sets = [s for s in sets if together[min(s)] == together[members[0]]]
    assert {name: rest for name, *rest in weak_links.cut_points([sorted(s) for s in sets])} == {k: list(v) for k, v in brute_weak_links(sets).items()}


def test_entity_weak_links_on_all_applications(spark, odd):
    entity = {r.identifier: r.entity_id for r in q.resolve_batch(spark, odd).collect()}
    sets, holders = defaultdict(set), Counter()
    for r in q.explode_links(spark, odd).collect():
        if r.identifier in entity:
            sets[r.record_id].add(r.identifier)
            holders[r.identifier] += 1
    entities = defaultdict(set)
    for members in sets.values():
        entities[entity[min(members)]].add(frozenset(members))
    wanted = {name: (e, holders[name], *rest) for e, held in entities.items() for name, rest in brute_weak_links(held).items()}
    found = u.entity_weak_links(spark, odd).collect()
    assert {r.identifier: (r.entity_id, r.records, r.parts, r.split_off) for r in found} == wanted
    assert len(found) == len(wanted) > 10


def test_match_weights_find_what_the_pairs_were_drawn_with(spark):
    m, other, share = [0.9, 0.8, 0.7], [0.1, 0.2, 0.05], 0.4
    rows = []
    for pattern in range(8):  # expected counts of each pattern, so the truth is the best fit
        bits = [pattern >> i & 1 for i in range(3)]
        like = lambda p: (p[0] if bits[0] else 1 - p[0]) * (p[1] if bits[1] else 1 - p[1]) * (p[2] if bits[2] else 1 - p[2])
        rows.append((*bits, round(10**7 * (share * like(m) + (1 - share) * like(other)))))
    rows.append((None, None, None, 1000))
    found = match_weights(spark.createDataFrame(rows, "a int, b int, c int, n long"), ["a", "b", "c"]).collect()
    assert [r.column_name for r in found] == ["a", "b", "c"]
    for r, x, y in zip(found, m, other):
        assert r.m == pytest.approx(x, rel=0.002) and r.u == pytest.approx(y, rel=0.005) and r.factor == pytest.approx(x / y, rel=0.01)


def test_match_weights_do_not_depend_on_the_order_of_pairs(spark, odd):
    found = {r.column_name: (r.m, r.u, r.factor) for r in u.match_weights(spark, odd).collect()}
    assert set(found) == {"id_a", "id_b", "held_id", "office_code"}
    assert found["id_a"][0] > found["id_a"][1]
    assert all(0 < m < 1 and 0 < other < 1 and factor == pytest.approx(m / other) for m, other, factor in found.values())


def test_match_weights_without_pairs(spark):
    found = match_weights(spark.createDataFrame([], "a int, n long"), ["a"]).collect()
    assert [(r.m, r.u, r.factor) for r in found] == [(pytest.approx(0.5), pytest.approx(0.5), pytest.approx(1))]


def test_stays_across_months_and_for_a_busy_person(spark):
    at = lambda i: dt.datetime(2020, 1, 1) + dt.timedelta(hours=31 * i)
    rows = [(i, 7, None, None, None, at(i), None, None, "OIOOI"[i % 5]) for i in range(3000)]
    rows += [(9001, 8, None, None, None, at(0), None, None, "O"), (9002, 8, None, None, None, at(1), None, None, None)]
    found = {r.exit_id: r for r in stays.border_stays(spark.createDataFrame(rows + rows[:50], CROSSINGS)).collect()}
    assert len(found) == 1801
    for i in range(3000):
        if "OIOOI"[i % 5] == "O":
            back = "OIOOI"[(i + 1) % 5] == "I"
            assert found[i].state == ("returned" if back else "unrecorded") and found[i].entry_id == (i + 1 if back else None)
            assert found[i].days == ((at(i + 1).date() - at(i).date()).days if back else None)
    assert found[9001].state == "away" and found[9001].days is None


def test_periods_restore_and_extend_snapshots(spark, odd):
    snapshots = spark.read.parquet(f"{odd}/entity_snapshots.parquet")
    days = [r[0] for r in snapshots.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    whole = periods.ownership_periods(snapshots, days).checkpoint()
    grown = periods.ownership_periods(snapshots.where(F.col("snapshot_date") == days[0]), days[:1])
    for day in days[1:]:
        grown = periods.extended_periods(grown, snapshots.where(F.col("snapshot_date") == day), day).checkpoint()
    assert as_bag(map(tuple, grown.collect())) == as_bag(map(tuple, whole.collect()))
    for day in days:
        rows = snapshots.where(F.col("snapshot_date") == day).select("entity_id", "identifier").distinct()
        assert as_bag(map(tuple, periods.restored_snapshot(whole, day).collect())) == as_bag(map(tuple, rows.collect()))


def test_combined_load_summaries_stay_within_their_bounds(spark):
    rows = spark.range(300_000).selectExpr(
        "'x' AS office_code", "date_add(DATE '2020-01-01', CAST(id % 1000 AS INT)) AS accepted_on",
        "timestampadd(SECOND, CAST(pmod(hash(id), 8640000) AS INT), CAST(date_add(DATE '2020-01-01', CAST(id % 1000 AS INT)) AS TIMESTAMP_NTZ)) AS loaded_at",
    ).checkpoint()
    delays = sorted(r[0] for r in rows.selectExpr("timestampdiff(SECOND, CAST(accepted_on AS TIMESTAMP_NTZ), loaded_at) / 86400D").collect())
    found = [r for r in load_delays.load_quantiles(load_delays.delay_summaries(rows)).collect() if r.year is None]
    assert len(found) == 1 and found[0].rows == 300_000
    for share, value in ((0.5, found[0].median), (0.99, found[0].p99)):
        assert sum(x <= value for x in delays) >= (share - 0.005) * len(delays)
        assert sum(x < value for x in delays) <= (share + 0.005) * len(delays)


def test_yearly_batches_leave_the_components_of_all_rows(spark, odd, tmp_path):
    recent = spark.read.parquet(f"{odd}/applications.parquet").where("loaded_at >= '2024-01-01'")
    recent.write.parquet(str(tmp_path / "applications.parquet"))
    found = {r.identifier: (r.component_id, r.changed_in) for r in u.compact_resolution_state(spark, str(tmp_path)).collect()}
    links = duckdb.connect()
    rows = links.execute(f"""
        SELECT DISTINCT year(loaded_at), record_id, unnest([CASE WHEN category = '211' THEN id_a END, CASE WHEN category = '212' THEN id_b END,
               held_id, CASE WHEN outcome IS DISTINCT FROM '2' THEN issued_id END]) FROM '{tmp_path}/applications.parquet/*.parquet'""").fetchall()
    assert len({r[0] for r in rows}) > 2
    rows = [r for r in rows if r[2] is not None and r[2].strip(" \t　") and r[2].lower() != "null"]
    wanted, records = {}, defaultdict(set)
    for year in sorted({r[0] for r in rows}):
        for _, record, identifier in (r for r in rows if r[0] == year):
            records[record].add(identifier)
        for identifier, component in groups(records.values()).items():
            if wanted.get(identifier, (None,))[0] != component:
                wanted[identifier] = component, year
    assert found == wanted


def test_clerk_verdicts_unite_and_dispute(spark, odd):
    found = {r.identifier: (r.entity_id, r.disputed) for r in u.apply_clerk_verdicts(spark, odd).collect()}
    mapping = {r.identifier: r.entity_id for r in q.resolve_batch(spark, odd).collect()}
    entity = {r.record_id: mapping[r.identifier] for r in q.explode_links(spark, odd).collect() if r.identifier in mapping}
    latest = {}
    for a, b, verdict, at, no in duck(odd, "SELECT record_a, record_b, verdict, reviewed_at, review_id FROM match_reviews"):
        if verdict in ("same", "different") and a != b and a in entity and b in entity:
            latest[min(a, b), max(a, b)] = max(latest.get((min(a, b), max(a, b)), (dt.datetime.min, -1, "")), (at, no, verdict))
    united = groups([{e} for e in mapping.values()] + [{entity[a], entity[b]} for (a, b), (*_, v) in latest.items() if v == "same"])
    disputed = {united[entity[a]] for (a, b), (*_, v) in latest.items() if v == "different" and united[entity[a]] == united[entity[b]]}
    assert found == {i: (united[e], united[e] in disputed) for i, e in mapping.items()}
