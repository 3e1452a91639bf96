"""The leak query and the whole pipeline over the small tables."""

import hashlib
import os
import re

import corpus_pipeline
from idweave.llm.queries import benchmark_leaks
from idweave.llm.tables import read_text_table

WINDOW = 10


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))


def leaks(texts, items):
    """For each text: its words, those in a window of an item, and the items."""
    windows = {}
    for name, text in items:
        words = words_of(text)
        size = min(WINDOW, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(str(name))
    sizes = {len(x) for x in windows}
    for name, text in texts:
        words, hit, found = words_of(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                held = windows.get(tuple(words[i : i + size]))
                if held:
                    hit.update(range(i, i + size))
                    found |= held
        yield name, len(words), len(hit), sorted(found)


def test_leak_query_equals_a_search_of_all_windows(spark):
    for folder in ("sf0.001", "odd"):
        tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
        docs, items = (read_text_table(spark, tables, name) for name in ("documents", "benchmark"))
        expected = sorted(
            (name, n, hit, len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), hit > 0)
            for name, n, hit, found in leaks(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
        )
        columns = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
        assert sorted(map(tuple, benchmark_leaks(spark, tables).select(columns).collect())) == expected
        assert any(row[-1] for row in expected)


def test_pipeline_stages_hand_on_documents_without_leaks(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read_text_table(spark, tables, "documents")
    ids, left, steps = {r.doc_id for r in docs.select("doc_id").collect()}, {}, docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        steps = stage(spark, steps, tables).checkpoint()
        assert steps.columns == docs.columns
        left[name] = {r.doc_id for r in steps.select("doc_id").collect()}
        assert left[name] and left[name] <= ids
        ids = left[name]
    items = read_text_table(spark, tables, "benchmark").select("item_id", "text").collect()
    assert not any(hit for *_, hit, _ in leaks(steps.select("doc_id", "text").collect(), items))
    packed = corpus_pipeline.STAGES[-1][1](spark, steps, tables)
    assert packed.count() > 0
    assert corpus_pipeline.run(spark, tables).columns == packed.columns
