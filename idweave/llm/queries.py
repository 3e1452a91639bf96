"""Named queries over a folder of text tables: each applies one operator to a whole table.

Each takes ``(spark, table_dir)`` and returns a digest of what the operator made,
so that results can be compared between runs and with other implementations.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.llm.chat_format import format_chats, read_turns, unescape
from idweave.llm.decontamination import find_leaks
from idweave.llm.language_id import identify_languages
from idweave.llm.line_dedup import drop_shared_lines, index_lines
from idweave.llm.lm_scoring import score_texts
from idweave.llm.mixing import draw_mix
from idweave.llm.near_duplicates import near_duplicate_groups
from idweave.llm.packing import pack_tokens
from idweave.llm.phrases import mine_collocations
from idweave.llm.quality_classifier import score_quality
from idweave.llm.quality_rules import apply_quality_rules
from idweave.llm.secrets import find_secrets, joined, verdicts
from idweave.llm.tables import read_text_table


def id_bucket(buckets: int):
    """A fixed split of documents by the checksum of their ids."""
    return F.crc32(F.col("doc_id").cast("string")) % buckets


def tokenizer_path() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def mixed_sources(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many words the training mix takes of each document, and its source's size and target."""
    docs = read_text_table(spark, table_dir, "documents")
    return draw_mix(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "shards"
    )


def quality_rules(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with their measures."""
    return apply_quality_rules(read_text_table(spark, table_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate"
    )


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = read_text_table(spark, table_dir, "documents").withColumn("held_out", id_bucket(4) == 2)
    return identify_languages(docs, training=~F.col("held_out")).select("doc_id", "held_out", "lang_pred", "score")


def near_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    return near_duplicate_groups(read_text_table(spark, table_dir, "documents"), size=3, limit=85)


def repeated_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """What is left of each document without the lines that others have too."""
    docs = read_text_table(spark, table_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs, index_lines(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """The quality of each document, learned from four fifths of the labels."""
    docs = read_text_table(spark, table_dir, "documents").select("doc_id", "text")
    labels = read_text_table(spark, table_dir, "labels")
    return score_quality(docs, labels, training=id_bucket(5) != 0).select(
        "doc_id", (id_bucket(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def packed_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    """All documents as token ids in rows of 2048."""
    return pack_tokens(read_text_table(spark, table_dir, "documents"), tokenizer_path())


def benchmark_leaks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items."""
    docs = read_text_table(spark, table_dir, "documents").select("doc_id", "text")
    items = F.array_sort(F.col("items").cast("array<string>"))
    return find_leaks(docs, read_text_table(spark, table_dir, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_secrets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Where each document holds credentials, and how many of them look live."""
    docs = read_text_table(spark, table_dir, "documents").select("doc_id", "source", "text")
    base = F.filter("spans", lambda s: s["kind"] < 3)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(docs).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
        verdicts(F.col("spans")).alias("verdicts"), F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def text_probabilities(spark: SparkSession, table_dir: str) -> DataFrame:
    """How probable each document is to a language model learned from four fifths of them."""
    docs = read_text_table(spark, table_dir, "documents").select("doc_id", "text")
    return score_texts(docs, tokenizer_path(), training=id_bucket(5) != 1).select(
        "doc_id", (id_bucket(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def collocations(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return mine_collocations(read_text_table(spark, table_dir, "documents"))


def chat_digest(records: DataFrame) -> DataFrame:
    """Format chat records (conv_id, record), and read turns and learned texts back from what was written."""
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def read_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = batch[["conv_id"]].copy()
            turns = [read_turns(x) for x in batch["formatted"]]
            learned = ["".join(unescape(x[s["start"] : s["end"]]) for s in spans) for x, spans in zip(batch["formatted"], batch["learned"])]
            out["n_turns"] = [len(x) for x in turns]
            out["turns_sha256"] = [sha("".join(f"{role}\n{text}\n" for role, text in x)) for x in turns]
            out["loss_chars"], out["loss_sha256"] = [len(x) for x in learned], [sha(x) for x in learned]
            out["formatted_chars"] = [len(x) for x in batch["formatted"]]
            yield out

    return format_chats(records).mapInPandas(
        read_back, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
