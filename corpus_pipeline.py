"""A training corpus from raw documents: clean, deduplicate, pack.

STAGES lists the steps in order. Each takes (spark, docs, data_dir) and returns a
DataFrame; all but the last keep the columns of ``documents``. Every stage's result
is written and read back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import bpe, jaccard, lines, packing, passages, repetition
from ledgerflow.llm.storage import stored


def _recount(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with its original columns and ``n_chars`` matching the new text."""
    return docs.select(*(F.char_length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in columns))


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves."""
    return repetition.keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that three documents or more share from all but one of them."""
    return _recount(lines.drop_shared_lines(docs), docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word n-grams."""
    return jaccard.one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take passages of 35 words or more that occur twice out of every document."""
    return _recount(passages.drop_repeated_passages(docs), docs.columns)


def sequence_packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens."""
    return packing.pack_documents(docs, bpe.vocabulary_path())


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
