"""Resolution and history on small hand-built records, including the odd cases."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from idweave.operators import components as C
from idweave.operators import records as R
from idweave.plans import resolution as P


def parse(spec):
    """'1:a b; 2:c' -> [(record_id, identifier), ...]."""
    rows = []
    for part in filter(None, (p.strip() for p in spec.split(";"))):
        rid, ids = part.split(":", 1)
        rows += [(rid, i) for i in ids.split()]
    return rows


def links_df(spark, spec):
    return spark.createDataFrame(parse(spec), "record_id string, identifier string").distinct()


def mapping_df(spark, spec):
    return spark.createDataFrame(parse(spec), "entity_id string, identifier string")


def as_spec(df):
    groups = {}
    for row in df.collect():
        groups.setdefault(row["entity_id"], set()).add(row["identifier"])
    return sorted(f"{e}:{' '.join(sorted(ids))}" for e, ids in groups.items())


CASES = [
    ("singleton", 10, "1:a", ["1:a"]),
    ("repeats", 10, "1:a a b; 2:b a", ["1:a b"]),
    ("cycle", 10, "1:a b; 2:b c; 3:c a", ["1:a b c"]),
    ("letter case", 10, "1:a; 2:A", ["1:a", "2:A"]),
    ("just under the cap", 4, "1:a b; 2:b c", ["1:a b c"]),
    ("hub at the cap", 4, "1:h a; 2:h b; 3:h c; 4:z", ["4:z"]),
    ("chain with a spur", 10, "1:a b; 2:b c; 3:c d; 4:d e; 5:e f; 6:c x", ["1:a b c d e f x"]),
    ("string order", 10, "9:a; 10:a", ["10:a"]),
]


@pytest.mark.parametrize("name,cap,records,expected", CASES, ids=[c[0] for c in CASES])
def test_resolution_cases(spark, name, cap, records, expected):
    result = P.resolve_links(links_df(spark, records), cap)
    assert as_spec(result.mapping) == expected


def test_oversized_record_is_dropped_before_clustering(spark):
    lines = spark.createDataFrame([("a b c",), ("a",), ("b",)], "value string")
    clusters = P.cluster_lines(lines, cap=3).clusters().collect()
    assert sorted((r["cluster_id"], tuple(r["identifiers"])) for r in clusters) == [
        ("a", ("a",)),
        ("b", ("b",)),
    ]


HISTORY_CASES = [
    ("first run", "", "5:a b", ["5:a b"]),
    ("no match", "1:a", "5:b", ["1:a", "5:b"]),
    ("history wins over a smaller id", "7:a", "2:a b", ["7:a b"]),
    ("two new, one old", "1:a b", "5:a x; 6:b y", ["1:a b x y"]),
    ("bridge", "1:a; 2:b", "5:a b c", ["1:a b c", "2:b"]),
    ("id collision", "1:a", "1:z", ["1:a z"]),
]


def test_empty_links_give_no_components(spark):
    empty = spark.createDataFrame([], "record_id string, identifier string")
    comp = C.link_components(empty)
    assert C.identifier_components(comp).count() == 0


def test_long_chain_is_one_component(spark):
    n = 500
    rows = [(str(i), f"v{i:04d}") for i in range(n)] + [(str(i), f"v{i + 1:04d}") for i in range(n - 1)]
    links = spark.createDataFrame(rows, "record_id string, identifier string")
    comp = C.link_components(links)
    out = C.identifier_components(comp).select("component_id", "size").distinct().collect()
    assert [(r["component_id"], r["size"]) for r in out] == [("v0000", n)]


def union_find(records):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for ids in records:
        for i in ids:
            find(i)
        for i in ids[1:]:
            a, b = find(ids[0]), find(i)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    return {x: min(members) for members in groups.values() for x in members}


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([f"i{k:02d}" for k in range(30)]), min_size=1, max_size=4),
        min_size=0,
        max_size=25,
    )
)
def test_components_equal_union_find(spark, records):
    rows = [(str(r), i) for r, ids in enumerate(records) for i in ids]
    links = spark.createDataFrame(rows, "record_id string, identifier string").distinct()
    comp = C.link_components(links)
    got = {r["identifier"]: r["component_id"] for r in C.identifier_components(comp).collect()}
    assert got == union_find(records)


def test_result_does_not_depend_on_partitioning(spark):
    spec = "1:a b; 2:b c; 3:d; 4:e f; 5:f g; 6:g a; 7:x y; 8:y z"
    base = as_spec(P.resolve_links(links_df(spark, spec), 10).mapping)
    shuffled = links_df(spark, spec).repartition(7, "identifier")
    assert as_spec(P.resolve_links(shuffled, 10).mapping) == base


def test_round_limit_fails_instead_of_returning_partial_labels(spark):
    rows = [(str(i), f"v{i:03d}") for i in range(64)] + [(str(i), f"v{i + 1:03d}") for i in range(63)]
    links = spark.createDataFrame(rows, "record_id string, identifier string")
    with pytest.raises(C.RoundLimitExceeded):
        C.link_components(links, max_rounds=1)


def test_extraction_rules_on_odd_rows(spark):
    rows = spark.createDataFrame(
        [
            ("r1", None, "A1", "B1", "H1", "I1", None),  # null category: neither id_a nor id_b
            ("r2", "211 ", "A2", "B2", "H2", "I2", "2"),  # '211 ' is not '211'; refused: no issued_id
            ("r3", "211", "A3", "B3", None, "I3", "1"),
            ("r4", "212", "A4", "B4", " null ", "NuLL", None),
            ("r5", "213", "A5", "B5", "　", " ", "3"),
        ],
        "record_id string, category string, id_a string, id_b string, held_id string, "
        "issued_id string, outcome string",
    )
    got = sorted(map(tuple, R.explode_links(rows).collect()))
    assert got == [
        ("r1", "H1"), ("r1", "I1"),
        ("r2", "H2"),
        ("r3", "A3"), ("r3", "I3"),
        ("r4", " null "), ("r4", "B4"),
        ("r5", " "),
    ]


def test_missing_value_rule(spark):
    values = [None, "", " ", "\t", "　", "NuLL", "\u000b", " ", " null ", " ", " ", "x"]
    rows = spark.createDataFrame([(v,) for v in values], "v string")
    counts = R.missing_value_counts(rows, ["v"]).collect()[0]
    assert (counts["values"], counts["missing"], counts["present"]) == (11, 8, 4)


def test_anchor_string_order(spark):
    links = links_df(spark, "9:a; 10:a; 26022:b; 3:b")
    got = {r["identifier"]: r["anchor_id"] for r in R.identifier_anchors(links).collect()}
    assert got == {"a": "10", "b": "26022"}


def test_hub_identifiers_counts_offices_and_load_span(spark):
    import datetime as dt

    rows = spark.createDataFrame(
        [
            ("1", "211", "A", None, "HUB", None, None, "O1", dt.datetime(2020, 1, 1)),
            ("2", "211", "B", None, "HUB", None, None, "O2", dt.datetime(2020, 1, 3)),
            ("2", "211", "B", None, "X", None, None, None, dt.datetime(2020, 1, 5)),
            ("3", "211", "C", None, "Y", None, None, "O1", dt.datetime(2020, 1, 9)),
        ],
        "record_id string, category string, id_a string, id_b string, held_id string, "
        "issued_id string, outcome string, office_code string, loaded_at timestamp_ntz",
    )
    hubs = R.hub_identifiers(R.explode_links(rows), rows, 2).collect()
    assert [(r["identifier"], r["records"], r["offices"], r["first_loaded"], r["last_loaded"]) for r in hubs] == [
        ("HUB", 2, 2, dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 5))
    ]


def test_finished_components_leave_the_clustering_loop(spark):
    pairs = spark.range(1000).selectExpr("2 * id + 1 AS src", "2 * id AS dst")
    picks, left = C.contraction(pairs, 0)
    assert picks.count() == 2000 and picks.select("dst").distinct().count() == 1000 and left.isEmpty()


def test_rounds_and_the_single_task_give_the_same_components(spark):
    edges = spark.range(300).selectExpr("id + 1 + id div 50 AS src", "id + id div 50 AS dst")
    groups = []
    for limit in (None, 50):
        parents, _ = C.star_components(edges, limit)
        found = {}
        for row in parents.collect():
            found.setdefault(row["dst"], {row["dst"]}).add(row["src"])
        groups.append(sorted(map(sorted, found.values())))
    assert groups[0] == groups[1] == [list(range(51 * i, 51 * i + 51)) for i in range(6)]


def test_identifiers_of_a_single_link_stay_out_of_the_clustering_loop(spark, monkeypatch):
    looped = []
    loop = C.star_components

    def counted(edges, max_rounds=None):
        looped.append(edges.count())
        return loop(edges, max_rounds)

    monkeypatch.setattr(C, "star_components", counted)
    comp = C.link_components(links_df(spark, "1:a b c; 2:c d; 3:e f; 4:g; 5:d h"))
    assert looped == [1]  # c and d alone are held twice
    groups = {}
    for row in comp.identifier_roots().collect():
        groups.setdefault(row["root"], []).append(row["identifier"])
    assert sorted(map(sorted, groups.values())) == [["a", "b", "c", "d", "h"], ["e", "f"], ["g"]]
