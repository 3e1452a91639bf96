"""Chains of shared identifiers between reviewed records, against a plain search."""

from collections import defaultdict

import pytest

from idweave.operators import explain
from idweave.plans import queries as q
from idweave.sources.tables import read_table
from test_resolution_cases import links_df


def fewest_steps(held, holders, start, end):
    if start == end:
        return 0
    steps, reached, seen = 1, held[start], set(held[start])
    while reached and not reached & held[end]:
        reached = {i for x in reached for r in holders[x] for i in held[r]} - seen
        seen |= reached
        steps += 1
    return steps if reached else None


def check_chain(held, holders, start, end, via):
    if via:
        assert via[0] in held[start] and via[-1] in held[end]
        assert all(holders[a] & holders[b] for a, b in zip(via, via[1:]))
    else:
        assert start == end


def test_chains_are_shortest(spark):
    # A long way round from 1 to 5 and a short one; 8 is on its own.
    links = links_df(spark, "1:a h; 2:a b; 3:b c; 4:c d; 5:d k; 6:h j; 7:j k; 8:z")
    pairs = [("1", "5"), ("5", "1"), ("1", "2"), ("3", "3"), ("1", "8"), ("2", "7")]
    found = explain.shortest_chains(spark.createDataFrame(pairs, "record_a string, record_b string"), links)
    assert {(r["record_a"], r["record_b"]): r["via"] for r in found.collect()} == {
        ("1", "5"): ["h", "j", "k"], ("5", "1"): ["k", "j", "h"], ("1", "2"): ["a"], ("3", "3"): [],
        ("2", "7"): ["a", "h", "j"],
    }


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_match_is_explained(spark, request, folder):
    table_dir = request.getfixturevalue(folder)
    held, holders = defaultdict(set), defaultdict(set)
    for record, identifier in q.explode_links(spark, table_dir).collect():
        held[record].add(identifier)
        holders[identifier].add(record)
    entity = {r["identifier"]: r["entity_id"] for r in q.resolve_batch(spark, table_dir).collect()}
    of = lambda record: next((entity.get(i) for i in held.get(record, ())), None)
    expected = [
        (*r[:4], of(r[1]), fewest_steps(held, holders, r[1], r[2]))
        for r in read_table(spark, table_dir, "match_reviews").select("review_id", "record_a", "record_b", "verdict").collect()
        if of(r[1]) is not None and of(r[1]) == of(r[2])
    ]
    rows = q.explain_matches(spark, table_dir).collect()
    assert sorted((tuple(r)[:6] for r in rows), key=str) == sorted(expected, key=str) and expected
    for r in rows:
        check_chain(held, holders, r["record_a"], r["record_b"], r["via"])
