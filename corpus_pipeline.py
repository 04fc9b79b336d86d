"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists the stages in order.  Each function takes
``(spark, docs, tables_dir)`` and returns a DataFrame, which is written as Parquet
and read again as the next stage's ``docs``.  All stages but the last return the
columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradwell.llm import decontamination, exact_dedup, near_dedup, packing, quality
from gradwell.llm.jobs import MAX_BITS, SEQUENCE_TOKENS, SHINGLE_WORDS, byte_tokenizer, quality_model
from gradwell.llm.rows import drop_rows, written
from gradwell.session import fresh_path, load_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, quality_model(docs, load_table(spark, tables_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every text."""
    index = exact_dedup.DigestIndex(spark, fresh_path(spark, "digest-index"))
    return drop_rows(docs, lambda rows: exact_dedup.deduplicate(rows, index).filter("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    groups = lambda rows: near_dedup.near_duplicates(rows, SHINGLE_WORDS, MAX_BITS)
    return drop_rows(docs, lambda rows: groups(rows).filter("doc_id != component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    benchmark = load_table(spark, tables_dir, "benchmark")
    return drop_rows(docs, lambda rows: decontamination.find_items(rows, benchmark))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack_documents(docs, SEQUENCE_TOKENS, byte_tokenizer())


STAGES = [
    ("quality", keep_good_texts),
    ("exact-dedup", drop_exact_copies),
    ("near-dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
