"""Prepare a document corpus for language-model training, stage by stage.

Every stage is a function of (spark, docs, table root) that returns the
documents it keeps; its result is written as Parquet and read again as the
input of the next stage, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.common import keep
from quarry.llm.line_dedup import drop_repeated_lines
from quarry.llm.mixing import mixed_documents
from quarry.llm.packing import pack, read_tokenizer
from quarry.llm.quality_rules import keep_good
from quarry.llm.simhash import keep_one_per_group
from quarry.session import table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the weighted quality rules accept."""
    return keep_good(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 50 words or more that an earlier one holds."""
    return drop_repeated_lines(docs, min_words=50)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return keep_one_per_group(docs, shingle_words=4, max_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target mix of their sources takes them."""
    return mixed_documents(docs, weights=(5, 2, 1), share=1.5, most=2.0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document piece and their place in training sequences of 4096 tokens."""
    return pack(docs, read_tokenizer(), capacity=4096)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_repeated_passages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the last stage's result."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
