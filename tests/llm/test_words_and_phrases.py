"""Spelling variants, collocations and text probabilities against plain Python, and odd columns and lengths for all."""

import collections
import itertools
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from idweave.llm import attention, line_dedup
from idweave.llm.language_id import identify_languages
from idweave.llm.line_dedup import drop_shared_lines, index_lines
from idweave.llm.lm_scoring import FROM_COUNTS, ROUNDS, lessons, score_texts
from idweave.llm.mixing import draw_mix, mix_sources
from idweave.llm.packing import encode_whole, load_encoding
from idweave.llm.phrase_trie import PhraseTrie
from idweave.llm.phrases import mine_collocations
from idweave.llm.quality_rules import apply_quality_rules
from idweave.llm.queries import tokenizer_path
from idweave.llm.secrets import find_secrets, joined
from idweave.llm.spelling import spelling_variants


def lower(text):
    return text.translate({i: i + 32 for i in range(65, 91)})


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_equal_all_pairs(spark):
    draw = random.Random(8)
    counts = collections.Counter({"".join(draw.choices("aabé", k=draw.randint(6, 9))): draw.choice([1, 2, 3, 30, 400]) for _ in range(400)})
    counts.update({"x" * 20_000: 2, "x" * 20_001: 50, "colours": 3})
    words = spark.createDataFrame([(w, n, 0) for w, n in counts.items()], "word string, times int, n int")
    found = {r.word: r for r in spelling_variants(words.select("word", "n", F.explode(F.sequence(F.lit(1), "times")).alias("id"))).collect()}
    usual = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in usual if abs(len(v) - len(w)) < 2 and one_edit(w, v)] for w in usual if len(w) < 99}
    near |= {"x" * 20_000: ["x" * 20_001], "x" * 20_001: ["x" * 20_000]}
    best = {w: min(vs, key=lambda v: (-usual[v], v)) for w, vs in near.items() if vs}
    forms = {w: v for w, v in best.items() if usual[v] >= 10 * usual[w]}
    assert set(found) == set(usual) and any(forms.get(v) for v in forms.values())
    for w, r in found.items():
        root = w
        while root in forms:
            root = forms[root]
        assert (r.n, r.n_near, r.form, r.form_n, r.root) == (usual[w], len(near[w]), forms.get(w), usual.get(forms.get(w)), root)


def test_spelling_variants_of_nothing(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("short",)], "word string")).collect() == []


def test_trie_counts_in_little_room():
    draw = random.Random(2)
    trie, wanted, found = PhraseTrie(burst=20, room=300), collections.Counter(), collections.Counter()
    for _ in range(200):
        some = collections.Counter(b"".join(draw.choice([b"aaaaaaaa", b"aaaaaaab", b"bbbbbbbb"]) for _ in range(draw.randint(1, 4))) for _ in range(40))
        trie.add(some)
        wanted.update(some)
        if trie.size > 50:
            for phrases, counts in trie.spill(20):
                assert phrases == sorted(phrases)
                found.update(dict(zip(phrases, counts)))
            assert trie.size <= 50
    for phrases, counts in trie.spill():
        found.update(dict(zip(phrases, counts)))
    assert found == wanted and trie.size == 0


def brute_collocations(rows, least, top):
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lower(text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = {}
    for lang, c in counts.items():
        usual = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        parts = {p[i : i + k] for p, a in usual.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * c[p[i : i + k]]}
        scored = []
        for p, a in usual.items():
            if p not in parts:
                score, k = min((2_000_000 * a // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out[lang, rank] = phrase.decode(), -a, left, right, totals[lang], -score
    return out


def test_collocations_equal_a_count_of_all_phrases(spark):
    draw = random.Random(5)
    word = lambda: draw.choice(["the", "New", "york", "é", "of", "a", "x y", *"bcdefg"])
    rows = [("en" if i % 5 else None, draw.choice([" ", "\t", "  "]).join(draw.choice([word(), "new York city", "one, two", "a.\nb"]) for _ in range(60))) for i in range(60)]
    rows += [("en", None), ("de", ""), ("de", "New York city hall " * 40_000), *rows[:5]]
    found = mine_collocations(spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, phrase int, n int"), least=10, top=25).collect()
    assert {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in found} == brute_collocations(rows, 10, 25)
    assert mine_collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_attention_has_right_gradients_and_does_not_look_ahead():
    draw = np.random.default_rng(1)
    symbols, borders = draw.integers(0, attention.SYMBOLS, 150), np.array([0, 1, 1, 80, 150])
    weights = {k: v.astype(float) + draw.normal(0, 0.1, v.shape) for k, v in attention.new_weights(np.full(attention.SYMBOLS, 1 / attention.SYMBOLS)).items()}
    reads, targets = attention.windows(symbols, borders, 3)
    assert sorted(targets[targets >= 0]) == list(range(150))  # each symbol is predicted once
    wanted = np.where(targets >= 0, symbols[targets], -1)
    _, slopes = attention.gradients(weights, reads, wanted)
    for name, slope in slopes.items():
        at, step = np.unravel_index(np.abs(slope).argmax(), slope.shape), 1e-5
        moved = lambda d: attention.gradients({**weights, name: weights[name] + d * (np.indices(slope.shape) == np.reshape(at, (-1, *[1] * slope.ndim))).all(0)}, reads, wanted)[0]
        assert slope[at] == pytest.approx((moved(step) - moved(-step)) / (2 * step), rel=1e-3)
    logs = attention.Scorer(weights).log_shares(symbols, borders, 3)
    changed = symbols.copy()
    changed[120:] = (changed[120:] + 7) % attention.SYMBOLS
    assert np.allclose(attention.Scorer(weights).log_shares(changed, borders, 3)[:120], logs[:120], atol=1e-5)
    alone = attention.Scorer(weights).log_shares(symbols[80:], np.array([0, 70]), 3)
    assert np.allclose(alone, logs[80:], atol=1e-5)


def test_attention_learns_from_every_piece_once():
    draw = np.random.default_rng(5)
    texts = [draw.integers(0, 50, size).astype("<i4") for size in draw.integers(1, 2000, 900)]
    batches = [pa.RecordBatch.from_pydict({"pieces": pa.array([x.tobytes() for x in texts[i : i + 70]], pa.binary())}) for i in range(0, 900, 70)]
    wanted = np.concatenate([w.ravel() for turn in range(ROUNDS) for _, w in lessons(iter(batches), np.arange(51) + 1, turn)])
    assert (np.bincount(wanted[wanted >= 0], minlength=52) == np.bincount(np.concatenate(texts) + 1, minlength=52)).all()


def test_text_probabilities_count_words_and_learn_order(spark):
    draw = random.Random(3)
    sentence = lambda: " ".join(f"{a} {b}" for a, b in draw.choices([("Red", "apple"), ("blue", "sky"), ("green", "tree"), ("old", "house")], k=80))
    texts = [sentence() for _ in range(300)] + [None, "", " \n", "unseen wörds", "red " * 30_000]
    mixed_up = " ".join(draw.sample(texts[0].split(), 160))
    rows = [(i, t, i % 5 != 1, "x", 1.0) for i, t in enumerate([*texts, mixed_up, texts[0]])] + [(None, "red", False, "x", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, word string, score double")
    found = {r.doc_id: r for r in score_texts(docs, tokenizer_path(), F.col("learn")).collect()}
    tokens = {i: [lower(w) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [None] for i, t, *_ in rows}
    counts = collections.Counter(itertools.chain.from_iterable(tokens[r[0]] for r in rows if r[2]))
    total = sum(counts.values())
    assert len(found) == len(rows)
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert found[i].base_score == pytest.approx(base) and found[i].score <= 0
        assert found[i].score >= base - math.log10(len(FROM_COUNTS)) - 1e-6  # word counts are one of the views
    last = len(texts)
    assert found[last + 1].score > found[last].score + 5  # the same words in a likely order
    assert found[last + 1].score == pytest.approx(found[0].score, rel=1e-3)
    assert score_texts(docs.limit(0), tokenizer_path(), F.col("learn")).collect() == []


CLASHING = ("name", "blocks", "others", "host", "host_failed", "_m", "_letters", "order", "copy", "pick", "block", "value", "row", "shard_no", "docs", "failures")


@pytest.mark.parametrize("apply", [draw_mix, mix_sources, apply_quality_rules, identify_languages])
def test_other_columns_stay_whatever_their_names(spark, apply):
    rows = [(i, f"some words of text {i} " * 20, "en", f"s{i % 3}", *(f"{c}{i}" for c in CLASHING)) for i in range(40)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *CLASHING])
    found = apply(docs).collect()
    assert found and all(r[c] == f"{c}{r.doc_id}" for r in found for c in CLASHING)


def test_very_long_runs_of_blanks_are_encoded():
    encoding = load_encoding(tokenizer_path())
    for text in (" " * 2_000_000 + "a", "a" + "\n\t " * 300_000, "", " "):
        assert encoding.decode(encode_whole(encoding, text).tolist()) == text


def test_very_many_secrets_in_one_text(spark):
    part = "id 0123456789abcdef0 "  # made up: looks like a key in hexadecimal digits
    docs = spark.createDataFrame([(1, part * 30_000, "s")], "doc_id long, text string, source string")
    spans = find_secrets(docs).select(joined(F.col("spans")).alias("s")).first().s.split(",")
    assert spans == [f"hex:{i * len(part) + 3}:{i * len(part) + 20}" for i in range(30_000)]


def test_shared_lines_are_found_with_many_filters(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 7)
    rows = [(d, "\n".join([*(f"a line that two share {d // 2} {i}" for i in range(5)), f"a line of its own {d}", "a line of everybody"])) for d in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    index = index_lines(docs)
    assert index.shards > 10 and line_dedup._maybe_shared(index).count() < index.lines.count()
    found = {r.doc_id: (r.n_lines, r.n_dropped) for r in drop_shared_lines(docs, index).collect()}
    assert found == {d: (7, 5 * (d % 2) + (d > 0)) for d in range(60)}
