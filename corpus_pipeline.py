"""A training corpus from raw documents, in five stages.

Quality, near duplicates, benchmark leaks, the mix of sources, and packed token
ids. Each stage works on all that the one before kept; all but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from idweave.llm.decontamination import remove_leaks
from idweave.llm.mixing import mix_sources
from idweave.llm.near_duplicates import drop_near_duplicates
from idweave.llm.packing import pack_tokens
from idweave.llm.quality_classifier import drop_low_quality
from idweave.llm.queries import tokenizer_path
from idweave.llm.tables import read_text_table, saved


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return drop_low_quality(docs, read_text_table(spark, sf_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out benchmark passages, and documents that are mostly made of them."""
    return remove_leaks(docs, read_text_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights, in training order."""
    return mix_sources(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as rows of token ids."""
    return pack_tokens(docs, tokenizer_path())


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", remove_benchmark),
    ("source mix", mix),
    ("token packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again."""
    docs = read_text_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
