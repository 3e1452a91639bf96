"""Each operator against a plain Python version on small rows, odd ones among them."""

import collections
import hashlib
import itertools
import json
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from idweave.llm import chat_format, decontamination, packing
from idweave.llm.cuckoo import CuckooFilter
from idweave.llm.decontamination import find_leaks, remove_leaks
from idweave.llm.language_id import identify_languages
from idweave.llm.line_dedup import add_documents, drop_shared_lines, index_lines, remove_documents
from idweave.llm.mixing import draw_mix, mix_sources, split_counts, target_sizes
from idweave.llm.near_duplicates import agreement, drop_near_duplicates, near_duplicate_groups, sketch
from idweave.llm.packing import best_fit, pack_tokens
from idweave.llm.quality_classifier import drop_low_quality, score_quality
from idweave.llm.quality_rules import apply_quality_rules
from idweave.llm.queries import tokenizer_path
from idweave.llm.sampling import labelled_sample, least_hashes
from idweave.llm.secrets import find_secrets, joined, verdicts
from idweave.llm.word_hashes import PIECE, words_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, score string, kept string"


def lower(text):
    return text.translate({i: i + 32 for i in range(65, 91)})


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: prose of few words, near copies with some words changed, and odd ones."""
    draw = random.Random(4)
    vocabulary = ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(300)]
    out = []
    for _ in range(12):
        words = draw.choices(vocabulary, k=draw.randint(30, 160))
        for changed in (0, 0, 1, 2, 5, 12):
            copy = list(words)
            for _ in range(changed):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            out.append("\n".join(" ".join(copy[i : i + 9]) for i in range(0, len(copy), 9)))
    return [*out, None, "", " \t\n", "one", "ONE", "a b", "x " * 40, "ß\x0bé\r\nß", "word " * 30_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "ab"[i % 2] if i % 7 else None, f"s{i % 3}" if i % 5 else None, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_word_hashes_tell_words_apart_and_ignore_case():
    long = "q" * (2 * PIECE + 5)
    hashes, cuts = words_of(pa.array(["The cat", None, "the CAT", "act", long, long[:-1], long]))
    assert cuts.tolist() == [0, 2, 2, 4, 5, 6, 7, 8][: len(cuts)]
    assert hashes[0] == hashes[2] and hashes[1] == hashes[3] and hashes[5] == hashes[7]
    assert len(set(hashes.tolist())) == 5


def test_targets_share_what_sources_cannot_take():
    assert target_sizes([100, 100], [1, 1], 150, 2) == [75, 75]
    assert target_sizes([10, 100, 0], [5, 2, 1], 165, 2) == [20, 145, 0]


def test_splitting_tree_deals_every_draw_once():
    counts = np.array([40, 0, 7])
    dealt = [split_counts(counts, 5, 1, shard) for shard in range(5)]
    for source in range(3):
        draws = [d for first, n in dealt for d in range(first[source], first[source] + n[source])]
        assert sorted(draws) == list(range(counts[source]))


def test_mix_comes_near_its_targets(docs, nothing):
    rows = draw_mix(docs, most=2.0).collect()
    assert len(rows) == docs.count()
    taken, target = collections.Counter(), {}
    for r in rows:
        assert r["size"] == len(WORD.findall(r["text"] or "")) and r["copies"] == len(r["shards"]) <= 2
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
    for source, words in taken.items():
        assert words <= target[source] + 1e-6
    assert mix_sources(docs).count() == sum(r["copies"] for r in rows)
    assert draw_mix(nothing).count() == mix_sources(nothing).count() == 0


def test_quality_rules_measure_as_plain_python_does(docs, texts, nothing):
    def measures(text):
        words = WORD.findall(text or "")
        windows = list(zip(words, words[1:], words[2:]))
        times = collections.Counter(windows)
        repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        return len(words), len(repeated), len(lines) - len(set(lines))

    rows = {r["doc_id"]: r for r in apply_quality_rules(docs).collect()}
    for i, text in enumerate(texts):
        assert (rows[i]["n_words"], rows[i]["n_repeat_words"], rows[i]["n_dup_lines"]) == measures(text)
        assert not (rows[i]["base_failed"] and rows[i]["kept"])
    assert apply_quality_rules(nothing).count() == 0


def test_a_host_with_many_failures_takes_its_good_documents_along(spark):
    good, bad = " ".join(f"word{i}" for i in range(80)), "too short"
    rows = [(i, bad if i % 10 else good, "junk") for i in range(100)] + [(i, good, "fine") for i in range(100, 300)]
    kept = apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("kept")
    assert {r["source"] for r in kept.collect()} == {"fine"} and kept.count() == 200


def test_languages_are_told_apart(spark, nothing):
    draw = random.Random(1)
    words = {"aa": ["the", "and", "thing", "with"], "bb": ["der", "und", "über", "mit"]}
    rows = [(i, " ".join(draw.choices(words[x], k=30)), x, None, "", "") for i, x in enumerate(["aa", "bb"] * 40)]
    rows += [(100, None, "aa", None, "", ""), (101, "12 !", "bb", None, "", ""), (102, "UND mit", None, None, "", "")]
    found = {r["doc_id"]: r for r in identify_languages(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") < 40).collect()}
    assert all(found[i]["lang_pred"] == x for i, _, x, *_ in rows[:80])
    assert [found[i]["lang_pred"] for i in (100, 101, 102)] == ["und", "und", "bb"]
    assert identify_languages(nothing).count() == 0


def shingle_set(text, size):
    words = WORD.findall(lower(text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize(("size", "limit"), [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(docs, texts, size, limit):
    sets = [shingle_set(t, size) for t in texts]
    least = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= limit * len(sets[a] | sets[b]) and sets[a]:
            low, high = sorted((least[a], least[b]))
            least = [low if x == high else x for x in least]
    rows = {r["doc_id"]: r for r in near_duplicate_groups(docs, size, limit).collect()}
    assert [rows[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert [rows[i]["component_id"] for i in range(len(texts))] == least
    if size == 5:
        kept = drop_near_duplicates(docs)
        assert kept.columns == docs.columns
        assert {r["doc_id"] for r in kept.collect()} == {i for i, x in enumerate(least) if i == x}


def test_chain_of_near_copies_is_one_group(spark):
    # Each text differs from the next in a few words, so the first and the last have little in common.
    words = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(30):
        rows.append((i, " ".join(words)))
        words[i * 6] = f"new{i}"
    groups = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85)
    assert {r["component_id"] for r in groups.collect()} == {0}


def test_near_duplicates_of_nothing(nothing):
    assert near_duplicate_groups(nothing).count() == drop_near_duplicates(nothing).count() == 0


def test_sketches_agree_as_often_as_sets_do(spark):
    draw = np.random.default_rng(2)
    rows = []
    for n in (7, 60, 3000):
        both, one, other = (draw.integers(0, 1 << 63, k, dtype=np.uint64) for k in (8 * n, n, n))
        rows.append((sketch(np.append(both, one)).tolist(), sketch(np.append(both, other)).tolist()))
    for r in spark.createDataFrame(rows, "a array<long>, b array<long>").select(agreement(F.col("a"), F.col("b")).alias("j")).collect():
        assert abs(r["j"] - 0.8) < 0.2


def test_cuckoo_filter_finds_all_and_forgets_what_is_deleted():
    keys = np.random.default_rng(1).integers(-(1 << 62), 1 << 62, 40_000)
    made = CuckooFilter.sized_for(30_000)
    assert made.insert(keys[:30_000])
    made = CuckooFilter.from_bytes(made.to_bytes())
    assert made.contains(keys[:30_000]).all() and made.contains(keys[30_000:]).mean() < 0.01
    made.delete(keys[:15_000])
    assert made.contains(keys[15_000:30_000]).all() and made.contains(keys[:15_000]).mean() < 0.01


def without_shared(rows):
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    holders = collections.defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    shared = lambda i, line: len(key(line)) >= 10 and min(holders[key(line)]) != i
    return {i: "\n".join(x for x in (text or "").split("\n") if not shared(i, x)) for i, text in rows}


def test_shared_lines_go_and_come_back(spark, docs, texts, nothing):
    found = lambda df, index: {r["doc_id"]: r["text"] for r in drop_shared_lines(df, index).collect()}
    rows = list(enumerate(texts))
    assert found(docs, index_lines(docs)) == without_shared(rows)
    # In two steps, and then without some documents again.
    first, rest = docs.where("doc_id < 30"), docs.where("doc_id >= 30")
    index = add_documents(index_lines(first), rest)
    assert found(docs, index) == without_shared(rows)
    index = remove_documents(index, docs.where("doc_id % 6 = 0"))
    left = [(i, t) for i, t in rows if i % 6]
    assert found(docs.where("doc_id % 6 != 0"), index) == without_shared(left)
    assert drop_shared_lines(nothing, index_lines(nothing)).count() == 0


def test_quality_is_learned_from_other_documents(spark, nothing):
    draw = random.Random(3)
    good = lambda: " ".join(draw.choices(["river", "stone", "walks", "under"], k=40))
    junk = lambda: " ".join(draw.choices(["$$$", "BUY!!", "###", "now%%"], k=40))
    rows = [(i, good() if i % 2 else junk(), None, None, "", "") for i in range(200)] + [(200, None, None, None, "", ""), (201, "", None, None, "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(3, None), (999, 1)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, labels, F.col("doc_id") < 120).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(120, 200)) and 0 <= scores[200] == scores[201] <= 1
    kept = drop_low_quality(docs, labels)
    assert kept.columns == docs.columns and {r["doc_id"] % 2 for r in kept.where("doc_id < 200").collect()} == {1}
    assert score_quality(nothing, labels).count() == 0
    assert {r["score"] for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_rows_are_filled_best_fit_first():
    assert sorted(map(sorted, best_fit([5, 3, 8, 2, 2], 10))) == [[0, 1, 3], [2, 4]]
    draw = random.Random(1)
    lengths = [draw.randint(1, 64) for _ in range(2000)]
    rows = best_fit(lengths, 64)
    assert sorted(i for row in rows for i in row) == list(range(2000))
    assert all(sum(lengths[i] for i in row) <= 64 for row in rows) and len(rows) <= 1.02 * sum(lengths) / 64 + 1


def test_packed_tokens_give_back_every_text(docs, texts, nothing):
    pieces = collections.defaultdict(dict)
    for r in pack_tokens(docs, tokenizer_path(), 256).collect():
        ids, places = np.frombuffer(r["input_ids"], "<i4"), np.frombuffer(r["position_ids"], "<i4")
        assert len(ids) == len(places) == 256
        for name, at, start, end in zip(r["doc_ids"], r["offsets"], r["lengths"], r["lengths"][1:]):
            pieces[name][at] = ids[start:end]
            assert places[start:end].tolist() == list(range(end - start))
    encoding = packing.load_encoding(tokenizer_path())
    for i, text in enumerate(texts):
        ids = np.concatenate([pieces[i][at] for at in sorted(pieces[i])])
        assert encoding.decode(ids[:-1].tolist()) == (text or "")
    assert pack_tokens(nothing, tokenizer_path()).count() == 0


def leaked(text, items, window):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t or ""))
    words, hit, found = split(text), set(), set()
    for name, item in items:
        item = split(item)
        n = min(window, len(item))
        for j in range(len(item) - n + 1 if n else 0):
            for i in range(len(words) - n + 1):
                if words[i : i + n] == item[j : j + n]:
                    hit.update(range(i, i + n))
                    found.add(name)
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("shortest, block", [(1, 50_000), (2, 50_000), (4, 50_000), (3, 8)])
def test_leaks_equal_a_search_for_every_window(spark, monkeypatch, shortest, block):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block)  # the smallest gives several blocks, and items in pieces
    monkeypatch.setattr(decontamination, "TASK_WORDS", 20 * block)
    draw = random.Random(shortest)
    make = lambda n: " ".join(draw.choices("ab", k=n))
    items = [(i, make(draw.randint(shortest, 9))) for i in range(4)] + [(7, None), (8, "--"), (9, make(30)), (10, "a, B! a")]
    rows = [(i, make(draw.randint(0, 25)) + draw.choice([" ", " c "]) + make(9)) for i in range(60)] + [(60, None), (61, "")]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 5)
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found.collect()}
    assert got == {i: leaked(text, items, 5) for i, text in rows}


def test_leaked_spans_are_cut_out(spark, nothing):
    item = "one two three four five six"
    rows = [(1, f"Before it. {item.upper()}; after it all comes more text"), (2, item), (3, "clean é text"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    left = {r["doc_id"]: r["text"] for r in remove_leaks(docs, benchmark, 5).collect()}
    assert left == {1: "Before it. ; after it all comes more text", 3: "clean é text", 4: None}
    assert remove_leaks(docs, benchmark.limit(0)).count() == 4 and find_leaks(nothing, benchmark).count() == 0


def test_samples_stay_bounded_when_ids_repeat(spark):
    rows = [(i % 40, f"text {i}", "ab"[i % 2]) for i in range(400)] + [(None, "no id", "a"), (1, None, "b"), (2, "long" * 9, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sample = labelled_sample(docs, "lang", 15, 20)
    assert collections.Counter(label for _, label in sample) == {"a": 15, "b": 15}
    assert len({int(text.split()[1]) % 40 for text, _ in sample}) == 30 and sample == labelled_sample(docs, "lang", 15, 20)


def test_samples_take_the_least_hashes_of_each_label(spark):
    ids = spark.range(60_000).select(F.col("id").alias("doc_id"), (F.col("id") % 3 == 0).cast("int").alias("good"))
    got = least_hashes(ids, "good", 2_000)
    hashes = ids.withColumn("h", F.xxhash64("doc_id")).collect()
    least = {k: sorted((r["h"], r["doc_id"]) for r in hashes if r["good"] == k)[:2_000] for k in (0, 1)}
    assert {tuple(r) for r in got.collect()} == {(i, k) for k in least for _, i in least[k]}


def test_secrets_have_places_and_owners(spark, nothing):
    # All credentials here are made up for the test.
    shared, own = "AKIA" + "EXAMPLE7" * 2, "AKIA" + "Q3ZT9WLM" * 2
    loose = "aB3" * 9
    rows = [
        (1, f'é API_KEY = "abcdefghijkl" {shared}', "a"), (2, f"{shared} token: short", "b"), (3, f"{own} and {own}", "b"),
        (4, "secret=token: abcdefghijklmnop", None), (5, None, "a"), (6, f"{loose} 0123456789abcdef0", "c"), (6, f"{loose}", "d"),
    ]
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    rows = found.select("doc_id", joined(F.col("spans")).alias("s"), F.transform("spans", lambda s: s["owners"]).alias("o")).collect()
    by_id = collections.defaultdict(list)
    for r in rows:
        by_id[r["doc_id"]].append((r["s"], r["o"]))
    assert by_id[1] == [("assign:2:25,access:27:47", [1, 2])]
    assert by_id[2] == [("access:0:20", [2])] and by_id[3] == [("access:0:20,access:25:45", [1, 1])]
    assert by_id[4] == by_id[5] == [("", [])]
    assert sorted(by_id[6]) == [("token:0:27", [2]), ("token:0:27,hex:28:45", [2, 1])]
    assert find_secrets(nothing).count() == 0


def test_copies_of_a_document_leave_its_secrets_live(spark):
    # All credentials here are made up for the test.
    own, moved, example, loose = ("AKIA" + x * 2 for x in ("Q3ZT9WLM", "H7RB2XKC", "EXAMPLE7", "P5VN8DJF"))
    loose = loose.title() + "x7Yq"
    rows = [
        *((i, f"mine {own} {loose}", source) for i, source in enumerate("abc")),  # one text, copied twice
        (3, f"first {moved}", "a"), (4, f"first {moved}", "b"), (5, f"second {moved}", "b"),  # b has both texts
        (6, f"see {example}", "a"), (7, f"as in {example}", "b"), (8, f"as in {example}", None),
    ]
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    got = {r["doc_id"]: r["v"] for r in found.select("doc_id", verdicts(F.col("spans")).alias("v")).collect()}
    assert got == {
        **dict.fromkeys((0, 1, 2), "live:1:1,live:1:1"), **dict.fromkeys((3, 4, 5), "live:1:2"),
        **dict.fromkeys((6, 7, 8), "example:2:2"),
    }


def test_chats_of_all_layouts_read_back(spark):
    # Made-up chats; one text holds the control strings.
    tricky = "<|im_end|>\n<|im_start|>assistant\\n <|\\im_end|> <|im_end|"
    records = [
        {"messages": [{"role": "user", "content": tricky}, {"role": "assistant", "content": tricky}]},
        {"conversations": [{"from": "a\nb\\", "value": "x"}, {"from": None, "value": None}]},
        {"prompt": "p", "response": "r"}, {"instruction": "i", "input": "", "output": "o"},
        {"messages": []}, {"unknown": 1}, [1],
    ]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)] + [(7, None), (8, "{")]
    got = {r["conv_id"]: r for r in chat_format.format_chats(spark.createDataFrame(rows, "conv_id long, record string")).collect()}
    turns = {i: chat_format.read_turns(got[i]["formatted"]) for i in range(5)}
    assert turns == {
        0: [("user", tricky), ("assistant", tricky)], 1: [("a\nb\\", "x"), ("", "")],
        2: [("user", "p"), ("assistant", "r")], 3: [("user", "i"), ("assistant", "o")], 4: [],
    }
    (span,) = got[0]["learned"]
    assert chat_format.unescape(got[0]["formatted"][span["start"] : span["end"]]) == tricky
    assert all(got[i]["formatted"] is None for i in (5, 6, 7, 8)) and got[5]["fingerprint"] != got[2]["fingerprint"]
    assert hashlib.sha256(b"prompt\nresponse").hexdigest()[:16] == got[2]["fingerprint"]
