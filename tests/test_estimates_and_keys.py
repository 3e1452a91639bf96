"""Queries without an exact statement: estimates within their bounds, the
classifier on held-out reviews, and the structure of generated keys."""

import datetime as dt

import pytest

from idweave.plans import expected_sql as X
from idweave.plans import queries as q
from oracle_cases import duck

LINKS_WITH_GROUP = f"""
SELECT DISTINCT record_id, category, office_code, identifier FROM (
    SELECT record_id, category, office_code,
           unnest([CASE WHEN category = '211' THEN id_a END, CASE WHEN category = '212' THEN id_b END,
                   held_id, CASE WHEN outcome IS DISTINCT FROM '2' THEN issued_id END]) AS identifier
    FROM applications)
WHERE {X._present('identifier')}
"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_identifiers_within_bounds(spark, request, folder):
    table_dir = request.getfixturevalue(folder)
    got = {(r["category"], r["office_code"]): r["identifiers"] for r in q.approx_distinct_identifiers(spark, table_dir).collect()}
    exact = {
        (c, o): n
        for c, o, n in duck(table_dir, f"SELECT category, office_code, count(DISTINCT identifier) FROM ({LINKS_WITH_GROUP}) GROUP BY ALL")
    }
    assert set(got) == set(exact)
    errors = [abs(got[k] - n) / n for k, n in exact.items()]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(got[k] == n for k, n in exact.items() if n < 1000)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_hub_identifiers_within_bounds(spark, request, folder):
    table_dir = request.getfixturevalue(folder)
    records = duck(table_dir, f"SELECT count(DISTINCT record_id) FROM ({X.LINKS_SQL})")[0][0]
    share = {i: n / records for i, n in duck(table_dir, f"SELECT identifier, count(*) FROM ({X.LINKS_SQL}) GROUP BY 1")}
    got = {r["identifier"]: r["share"] for r in q.approx_hub_identifiers(spark, table_dir).collect()}
    assert all(i in got for i, s in share.items() if s >= 0.001)
    assert all(share[i] >= 0.0005 for i in got)
    assert all(abs(got[i] - share[i]) <= 0.05 * share[i] for i in got)


def test_approx_entity_count_within_two_percent(spark, odd):
    est = q.approx_entity_count(spark, odd).first()
    comps, kept, mean = duck(
        odd,
        f"""WITH RECURSIVE {X._APP_COMPONENTS}
        SELECT count(*), count_if(size < 1000), sum(size) FILTER (WHERE size < 1000) / count_if(size < 1000) FROM sizes""",
    )[0]
    assert abs(est["components"] - comps) <= 0.02 * comps
    assert abs(est["kept_entities"] - kept) <= 0.02 * kept
    assert abs(est["mean_size"] - mean) <= 0.02 * mean


def test_pair_classifier_agrees_on_held_out_reviews(spark, sf01):
    scored = {r["review_id"]: r for r in q.pair_match_classifier(spark, sf01).collect()}
    reviews = duck(sf01, "SELECT review_id, record_a, record_b, verdict FROM match_reviews")
    assert set(scored) == {r[0] for r in reviews}
    held_out = [(i, v) for i, _, _, v in reviews if v is not None and i % 5 == 0]
    agree = sum(scored[i]["predicted"] == v for i, v in held_out) / len(held_out)
    assert agree >= 0.9
    assert all(0.0 <= r["probability"] <= 1.0 for r in scored.values())
    assert all((r["probability"] >= 0.5) == (r["predicted"] == "same") for r in scored.values())


def test_pair_classifier_is_symmetric(spark, sf001):
    from idweave.operators.classifier import train_and_score
    from idweave.sources.tables import read_table

    reviews = read_table(spark, sf001, "match_reviews")
    swapped = reviews.selectExpr("review_id", "record_b AS record_a", "record_a AS record_b", "verdict", "reviewed_at", "reviewer")
    apps = read_table(spark, sf001, "applications")
    a = {r["review_id"]: r["probability"] for r in train_and_score(reviews, apps).collect()}
    b = {r["review_id"]: r["probability"] for r in train_and_score(swapped, apps).collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) < 1e-9 for k in a)


def test_time_ids_are_distinct_and_built_from_load_time(spark, odd):
    rows = q.mint_time_ids(spark, odd).collect()
    assert len(rows) == duck(odd, "SELECT count(*) FROM applications")[0][0]
    assert len({r["key"] for r in rows}) == len(rows)
    epoch = dt.datetime(1970, 1, 1)
    for r in rows[:500]:
        m = (r["loaded_at"] - epoch) // dt.timedelta(milliseconds=1)
        groups = r["key"].split("-")
        assert [len(g) for g in groups] == [8, 4, 4, 4, 12]
        assert int(groups[0], 16) == m % 2**32
        assert int(groups[1], 16) == (m >> 32) % 2**16
        assert int(groups[2], 16) == 0x1000 + ((m >> 48) % 2**12)
        assert groups[4] == "a1b2c3d4e5f6"


def test_standardised_keys(spark, odd):
    rows = q.standardise_identifiers(spark, odd).collect()
    assert len(rows) == duck(odd, "SELECT count(*) FROM applications")[0][0]
    for r in rows:
        assert len(r["office_key"]) >= 6
        assert len(r["year_key"]) == 4 and r["year_key"].isdigit()
        assert " " not in r["national_key"] and r["national_key"] == r["national_key"].upper()
        assert r["match_key"].count("|") == 2
