"""Text layouts, snapshots, scans and string helpers on small hand-built rows."""

import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F

from idweave.functions import strings as STR
from idweave.operators import sets as SETS
from idweave.operators.dictionary import build_dictionary, decode_codes
from idweave.plans import resolution as P
from idweave.session import new_run_dir
from idweave.sources import lines as L
from idweave.sources import scans


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


# The three records of a small worked example: two share sfzh10001.
DEMO_LINES = [
    "gazj10001 sbzj10001 sfzh10001 xczj10001",
    "gazj10002 sbzj10002 sfzh10002 xczj10002",
    "gazj10003 sbzj10003 sfzh10001 xczj10003",
]


def test_demo_clusters_and_entities(spark):
    clusters = P.cluster_lines(lines(spark, DEMO_LINES), cap=10)
    got = sorted(tuple(r["identifiers"]) for r in clusters.clusters().collect())
    assert got == [
        ("gazj10001", "gazj10003", "sbzj10001", "sbzj10003", "sfzh10001", "xczj10001", "xczj10003"),
        ("gazj10002", "sbzj10002", "sfzh10002", "xczj10002"),
    ]
    anchors = lines(spark, [f"{i} {i[-5:]}" for line in DEMO_LINES for i in line.split()])
    mapping = P.assign_entity_ids_job(clusters.members, anchors, new_run_dir(spark, "demo"))
    sizes = {r["entity_id"]: r["n"] for r in mapping.groupBy("entity_id").agg(F.count("*").alias("n")).collect()}
    assert sizes == {"10001": 7, "10002": 4}


def test_demo_neighbourhoods(spark):
    sets = L.load_identifier_lines(lines(spark, DEMO_LINES))
    sizes = {r["identifier"]: r["size"] for r in SETS.identifier_neighbourhoods(sets).collect()}
    assert sizes.pop("sfzh10001") == 7
    assert set(sizes.values()) == {4}


def test_demo_fingerprints(spark):
    df = spark.createDataFrame([(["8", "1", "6", "4"],), (["10", "0", "2", "3", "5", "7", "9"],)], "ids array<string>")
    got = [r[0] for r in df.select(SETS.set_fingerprint("ids")).collect()]
    # The second set sorts as strings: 0 10 2 3 5 7 9.
    assert got[0] == "10A0DFC09EE0EA5F87BCF1EF761DA7DA"
    ordered = spark.createDataFrame([("0 2 3 5 7 9 10",)], "s string").select(STR.md5_upper("s")).first()[0]
    assert ordered == "44338040CF307E7F5C0E151960AFDA39"


def test_identifier_lines_split_and_skip_blanks(spark):
    got = [tuple(r["identifiers"]) for r in L.load_identifier_lines(
        lines(spark, ["b  a\tb\r", "", " \t ", "x　y z", "c"])).collect()]
    assert sorted(got) == [("a", "b"), ("c",), ("x　y", "z")]


def test_entity_lines_split_at_first_colon(spark):
    got = sorted(map(tuple, L.flatten_entity_lines(lines(spark, ["e:a:b c", "", "e:c  d", "f:"])).collect()))
    assert got == [("e", "a:b"), ("e", "c"), ("e", "d")]


def test_entity_line_without_colon_fails(spark):
    with pytest.raises(Exception, match="colon"):
        L.flatten_entity_lines(lines(spark, ["e:a", "no colon here"])).collect()


def test_anchor_lines_take_least_and_fail_without_space(spark):
    got = sorted(map(tuple, L.load_anchor_lines(lines(spark, ["a 9", "a 10", "", "b x y"])).collect()))
    assert got == [("a", "10"), ("b", "x y")]
    with pytest.raises(Exception, match="malformed pair line"):
        L.load_anchor_lines(lines(spark, ["a 1", "lonely"])).collect()


def test_dictionary_lines_round_trip(spark):
    from idweave.operators.dictionary import dictionary_lines

    ids = spark.createDataFrame([(v,) for v in ["b", "a", "c:d"]], "identifier string")
    d = build_dictionary(ids)
    back = L.load_dictionary_lines(dictionary_lines(d))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, d.collect()))
    with pytest.raises(Exception, match="dictionary code"):
        L.load_dictionary_lines(lines(spark, ["a 1", "b x"])).collect()


def test_exports_set_aside_values_that_cannot_be_written(spark):
    mapping = spark.createDataFrame(
        [("1", "a"), ("1", "b"), ("2", "E0000000001 "), ("2", "c"), ("x:y", "d")],
        "entity_id string, identifier string",
    )
    written, aside = L.entity_lines(mapping)
    assert [r["value"] for r in written.collect()] == ["1:a b"]
    assert sorted(r["entity_id"] for r in aside.select("entity_id").distinct().collect()) == ["2", "x:y"]


def test_gzip_round_trip(spark):
    out = new_run_dir(spark, "gzip") + "/sets"
    L.write_text(lines(spark, ["a b", "c"]), out)
    local = out.removeprefix("file:")
    names = [n for n in os.listdir(local) if n.endswith(".gz")]
    assert names
    read_back = sorted(r["value"] for r in L.read_text(spark, out).collect())
    assert read_back == ["a b", "c"]
    text = "".join(gzip.open(os.path.join(local, n), "rt").read() for n in names)
    assert sorted(filter(None, text.split("\n"))) == ["a b", "c"]


def test_dictionary_is_dense_ordered_and_decodes(spark):
    ids = spark.createDataFrame([(v,) for v in ["b", "a", "E1", "e1", "a", "10", "9"]], "identifier string")
    d = build_dictionary(ids)
    got = [(r["identifier"], r["code"]) for r in d.orderBy("code").collect()]
    assert got == [("10", 0), ("9", 1), ("E1", 2), ("a", 3), ("b", 4), ("e1", 5)]
    coded = spark.createDataFrame([(0,), (5,)], "code long")
    assert sorted(r["identifier"] for r in decode_codes(coded, d).collect()) == ["10", "e1"]
    with pytest.raises(Exception, match="dictionary"):
        decode_codes(spark.createDataFrame([(99,)], "code long"), d).collect()


def test_encoded_records_keep_identical_records_apart(spark):
    from idweave.operators.dictionary import encode_links, encoded_records

    links = spark.createDataFrame([("1", "b"), ("1", "a"), ("2", "a"), ("2", "b"), ("3", "c")], "record_id string, identifier string")
    d = build_dictionary(links)
    got = sorted((r["record_id"], tuple(r["codes"])) for r in encoded_records(encode_links(links, d)).collect())
    assert got == [("1", (0, 1)), ("2", (0, 1)), ("3", (2,))]


def test_date_ranges_cover_each_row_once(spark):
    ranges = scans.extraction_ranges()
    assert len(ranges) == 46
    assert ranges[0] == (dt.date(1990, 1, 1), dt.date(2005, 1, 1))
    assert ranges[-1] == (dt.date(2049, 1, 1), dt.date(2050, 1, 1))
    days = [dt.date(2005, 1, 1), dt.date(2004, 12, 31), None, dt.date(1989, 12, 31), dt.date(2050, 1, 1), dt.date(2049, 12, 31)]
    rows = spark.createDataFrame([(d,) for d in days], "accepted_on date")
    assert sorted(r[0] for r in scans.date_range_scan(rows).collect()) == [
        dt.date(2004, 12, 31), dt.date(2005, 1, 1), dt.date(2049, 12, 31)
    ]
    assert scans.catch_all_scan(rows).count() == 3
    assert scans.uncovered_count(rows).first()["uncovered_rows"] == 3


def test_id_ranges_cover_nulls_and_bounds(spark):
    rows = spark.createDataFrame([(i,) for i in [1, 2, 50, 99, 100, None]], "record_id long")
    split = scans.split_scan(rows, "record_id", scans.id_ranges(rows, "record_id", 7))
    assert sorted(r[0] for r in split.collect() if r[0] is not None) == [1, 2, 50, 99, 100]
    assert split.count() == 6


def test_string_helpers(spark):
    df = spark.createDataFrame([("abcdef", None, " null ")], "s string, n string, w string")
    r = df.select(
        STR.substring0("s", 1, 3).alias("sub"),
        STR.substring0("s", -2).alias("tail"),
        STR.substring0("n", 0, 2).alias("null_sub"),
        STR.pad_left("s", 3, "0").alias("no_truncate"),
        STR.pad_left(F.lit("7"), 3, "").alias("space_pad"),
        STR.pad_right(F.lit("7"), 3, "x").alias("right_pad"),
        STR.fixed_width_number(F.lit(42), 5).alias("fixed"),
        STR.concat_keep_nulls(["s", "n", "s"], "|").alias("joined"),
        STR.default_string("w", "x").alias("kept"),
        STR.default_string(F.lit("\t"), "x").alias("defaulted"),
        STR.contains_or_false("n", "a").alias("contains_null"),
        STR.replace_all("s", "[ace]", "").alias("replaced"),
    ).first()
    assert r.asDict() == {
        "sub": "bc", "tail": "ef", "null_sub": "", "no_truncate": "abcdef", "space_pad": "  7", "right_pad": "7xx",
        "fixed": "00042", "joined": "abcdef||abcdef", "kept": " null ", "defaulted": "x",
        "contains_null": False, "replaced": "bdf",
    }
    with pytest.raises(Exception, match="too wide"):
        spark.range(1).select(STR.fixed_width_number(F.lit(123456), 3)).collect()


def test_null_ranks_lowest_in_comparisons(spark):
    values = ["", None, "0", "2018-05-08", "2018-05-09", "2018-05-10"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r["v"] for r in df.where(STR.greater_nulls_low("v", F.lit("2018-05-09"))).collect()]
    assert got == ["2018-05-10"]
    lower = [r["v"] for r in df.where(STR.less_nulls_low("v", F.lit(""))).collect()]
    assert lower == [None]


def test_time_keys(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 3, 4, 5, 6, 7, 890000),)], "t timestamp_ntz")
    row = df.select(STR.epoch_millis_utc("t").alias("m")).first()
    assert row["m"] == 1614834367890
    key = df.select(STR.time_key(STR.epoch_millis_utc("t"), F.lit(3), 0xA1B2C3D4E5F6)).first()[0]
    m = 1614834367890
    assert key == f"{m & 0xFFFFFFFF:08x}-{(m >> 32) & 0xFFFF:04x}-{0x1000 + ((m >> 48) & 0xFFF):04x}-0003-a1b2c3d4e5f6"


def test_publish_writes_nothing_when_a_line_is_malformed(spark):
    target = new_run_dir(spark, "publish") + "/mapping"
    with pytest.raises(Exception, match="colon"):
        P.publish_mapping_job(lines(spark, ["e:a b", "broken line"]), target)
    assert not os.path.exists(target.removeprefix("file:"))
    published = P.publish_mapping_job(lines(spark, ["e:a b", "e:b", "f:c"]), target)
    assert sorted(map(tuple, published.collect())) == [("e", "a"), ("e", "b"), ("f", "c")]
    assert sorted(map(tuple, spark.read.parquet(target).collect())) == [("e", "a"), ("e", "b"), ("f", "c")]
