"""Jobs that resolve parts on their own and repair or rebuild history."""

import datetime as dt
from idweave.operators import records as R
from idweave.operators.dictionary import extend_dictionary
from idweave.plans import queries as q
from idweave.plans import resolution as P
from idweave.sources.tables import read_table
from test_resolution_cases import as_spec, links_df, mapping_df


def test_parts_are_resolved_from_their_own_links_only(spark):
    rows = [("A", "1", "x"), ("A", "2", "x"), ("A", "2", "y"), (None, "3", "x"), (None, "0", "x"), ("B", "2", "y")]
    links = spark.createDataFrame(rows, "part string, record_id string, identifier string")
    got = sorted(map(tuple, P.resolve_apart(links, ["part"]).collect()), key=str)
    assert got == sorted([("A", "1", "x"), ("A", "1", "y"), (None, "0", "x"), ("B", "2", "y")], key=str)


def test_entities_that_share_identifiers_unite_under_the_least_id(spark):
    history = mapping_df(spark, "10:a b; 9:b c; 7:c; 8:z")
    mapping, replaced = P.consolidate_history(history)
    assert as_spec(mapping) == ["10:a b c", "8:z"]
    assert sorted(map(tuple, replaced.collect())) == [("7", "10"), ("9", "10")]
    again, replaced = P.consolidate_history(mapping)
    assert as_spec(again) == ["10:a b c", "8:z"] and replaced.isEmpty()


def test_rejected_components_are_resolved_again_without_hubs(spark):
    # h is held by four records. The chain a-b-c-d-e is over the cap without it, too.
    links = links_df(spark, "1:h a b; 2:b c d; 3:d e h; 4:h x y; 5:y; 6:h; 7:q r")
    mapping, rejects = P.recover_rejected(links, cap=5, hub_records=4)
    assert as_spec(mapping) == ["4:x y"]
    assert sorted(r["identifier"] for r in rejects.collect()) == ["a", "b", "c", "d", "e", "h"]


def test_a_saved_dictionary_keeps_its_codes(spark):
    saved = spark.createDataFrame([("m", 0), ("p", 1)], "identifier string, code long")
    new = spark.createDataFrame([("z",), ("a",), ("p",), ("a",)], "identifier string")
    got = {r["identifier"]: (r["code"], r["added"]) for r in extend_dictionary(saved, new).collect()}
    assert got == {"m": (0, False), "p": (1, False), "a": (2, True), "z": (3, True)}
    first = extend_dictionary(saved.limit(0), new).collect()
    assert sorted(r["code"] for r in first) == [0, 1, 2]


def test_an_old_export_is_folded_into_history(spark, tmp_path):
    history = mapping_df(spark, "10:a b; 20:c; 30:z")
    lines = spark.createDataFrame(
        [("5:a x",), ("6:b c y",), ("30:w",), ("",), ("7:q\tq",), ("7:r:s",)], "value string"
    )
    merged = P.merge_entity_lines_job(lines, history, str(tmp_path))
    # 5 adopts 10; 6 bridges 10 and 20 and takes the least; 30 joins its namesake.
    assert as_spec(merged) == ["10:a b c x y", "20:c", "30:w z", "7:q r:s"]
    written = [r["value"] for r in spark.read.text(f"{tmp_path}/merged").collect()]
    assert sorted(written) == ["10:a b c x y", "20:c", "30:w z", "7:q r:s"]


def test_rebuilt_snapshots_equal_runs_one_after_another(spark, odd):
    apps = read_table(spark, odd, "applications")
    rebuilt = {}
    for row in q.rebuild_snapshots(spark, odd).collect():
        rebuilt.setdefault(row["snapshot_date"], []).append((row["entity_id"], row["identifier"]))
    history = set()
    for day in q.REBUILD_DATES:
        rows = apps if day == q.RUN_DATE else apps.where(apps["loaded_at"] < dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1))
        new = {}
        for row in P.resolve_links(R.explode_links(rows)).mapping.collect():
            new.setdefault(row["entity_id"], set()).add(row["identifier"])
        owners = {}
        for entity, identifier in history:
            owners.setdefault(identifier, set()).add(entity)
        for entity, identifiers in new.items():
            known = set().union(*(owners.get(i, set()) for i in identifiers))
            history |= {(min(known, default=entity), i) for i in identifiers}
        assert sorted(rebuilt[day]) == sorted(history)
