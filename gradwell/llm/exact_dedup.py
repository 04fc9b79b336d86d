"""Exact deduplication against a persistent digest index.

The index is a table of text digests, bucketed and sorted by digest, that
outlives the run.  A batch of documents is reduced to one row per distinct text,
the rows already in the index are removed by a sort-merge anti-join on the
digest, and the rest are appended.  Only digests are shuffled, never texts.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gradwell.llm.rows import shuffles_removed, text_or_empty, written

INDEX_COLUMNS = "digest string, keep_id bigint"


@F.arrow_udf(StringType())
def normalized_sha256(text: pa.Array) -> pa.Array:
    """Lowercase hex SHA-256 of each text in UTF-8 with A-Z lower-cased."""
    # bytes.lower changes the ASCII letters only
    return pa.array([hashlib.sha256(t.encode().lower()).hexdigest() for t in text.to_pylist()], pa.string())


class DigestIndex:
    """A digest index stored under ``path``, a folder that all executors share.

    ``buckets`` is fixed when the index is created: plan for buckets of a few
    hundred megabytes at the size that the index will reach.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        self.buckets = buckets
        self.table = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:16]
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} ({INDEX_COLUMNS}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def add_new(self, groups: DataFrame) -> None:
        """Append the rows (digest, keep_id) whose digest the index lacks."""
        new = groups.select("digest", "keep_id").hint("merge").join(self.read(), "digest", "left_anti")
        with shuffles_removed(self.spark):
            table = new.write.format("parquet").bucketBy(self.buckets, "digest").sortBy("digest")
            table.mode("append").saveAsTable(self.table)


def deduplicate(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Decide for every document whether it stays, and enter new texts in the index.

    Texts are equal when identical after lower-casing A-Z.  A text that the index
    knows keeps the document recorded there; of equal new texts the one with the
    largest id stays.  Returns one row per input row: ``doc_id``, ``keep_id``,
    ``group_size`` (rows of this batch with the text), ``kept`` and
    ``text_sha256``.

    Null texts count as empty texts, which form a group like any other.  Rows
    repeated with one id and text are the same document and are all marked alike.
    In a group where every id is null, ``keep_id`` is null and ``kept`` is false.
    An empty table gives an empty result.  Other columns are ignored.
    """
    digests = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), normalized_sha256(text_or_empty(text_col)).alias("digest")
    ).persist()
    groups = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    index.add_new(groups)
    # Written, so that Spark knows its size, and can divide a text that very many documents share.
    decided = written(groups.select("digest", "group_size").hint("merge").join(index.read(), "digest"), "decisions")
    return digests.join(decided, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
