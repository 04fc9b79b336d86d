"""Whole-table jobs of the text operators, with the parameters used in production.

Each takes ``(spark, tables_dir)`` and reads ``<tables_dir>/<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradwell.llm import (
    bpe,
    decontamination,
    exact_dedup,
    html_text,
    near_dedup,
    packing,
    quality,
    repeated_passages,
    sharding,
    token_counts,
    web_archive,
)
from gradwell.session import fresh_path, load_table

#: SimHash near-dedup: words in a shingle, and bits in which linked fingerprints may differ.
SHINGLE_WORDS, MAX_BITS = 3, 3
#: Permitted training sequence lengths, in tokens.
SEQUENCE_TOKENS = [512, 1024, 2048, 4096, 8192]


def byte_tokenizer() -> str:
    """The tokenizer file that texts are counted and packed with, in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(doc_id: Column) -> Column:
    """The third of all documents that no classifier learns from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and near-duplicate group."""
    return near_dedup.near_duplicates(load_table(spark, tables_dir, "documents"), SHINGLE_WORDS, MAX_BITS)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays, entered in a new digest index."""
    index = exact_dedup.DigestIndex(spark, fresh_path(spark, "digest-index"))
    return exact_dedup.deduplicate(load_table(spark, tables_dir, "documents"), index)


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(load_table(spark, tables_dir, "pages"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, look every URL up in the capture index and report the records read."""
    pages, folder = load_table(spark, tables_dir, "pages"), fresh_path(spark, "archive")
    web_archive.write_archive(pages, folder, date="2026-01-01T00:00:00Z")
    return web_archive.look_up(spark, folder, pages).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without the 50-byte strings of earlier ones."""
    cut = repeated_passages.remove_repeats(load_table(spark, tables_dir, "documents"), min_bytes=50)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents; the folder of tokenizer files is TOKENIZER_DIR."""
    return token_counts.count_tokens(load_table(spark, tables_dir, "documents"), byte_tokenizer(), limit=512)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards whose row counts differ by one at most."""
    placed = sharding.assign_shards(load_table(spark, tables_dir, "documents"), shards=16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item."""
    return decontamination.find_items(
        load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "benchmark")
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packing.pack_documents(load_table(spark, tables_dir, "documents"), SEQUENCE_TOKENS, byte_tokenizer())


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel | None:
    """The quality model, learnt without the documents held out."""
    return quality.train(docs, labels, ~held_out(F.col("doc_id")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document."""
    docs = load_table(spark, tables_dir, "documents")
    scored = quality.score_documents(docs, quality_model(docs, load_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the tokens of all documents and of the texts they decode to, to compare tokenizer versions."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = bpe.encode_documents(load_table(spark, tables_dir, "documents"), path)
    return encoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
