"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradwell.session import fresh_path


def text_or_empty(name: str) -> Column:
    """The text column with nulls read as empty texts."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def drop_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose id is not in ``ids``, with the columns of ``docs``.

    The ids are written first, so that Spark knows their size: few are sent to
    every task and the texts stay where they are.  Rows without an id stay, as no
    decision can name them.
    """
    unwanted = written(ids.select(F.col(id_col)).filter(F.col(id_col).isNotNull()).distinct(), "dropped")
    return docs.join(unwanted, id_col, "left_anti").select(docs.columns)


def drop_rows(docs: DataFrame, choose: Callable[[DataFrame], DataFrame], id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the rows that ``choose`` returns by id, whatever ids they carry.

    ``choose`` gets the rows with distinct ids.  Those are the given ones unless an
    id is null or repeated; then the rows are written once with their numbers in the
    order of the given ids.
    """
    unclear = docs.groupBy(id_col).agg(F.count("*").alias("n")).filter(F.col(id_col).isNull() | (F.col("n") > 1))
    if unclear.isEmpty():
        return drop_ids(docs, choose(docs), id_col)
    # The place divides the rows of one id among several ranges.
    order = ["_given_id", "_place"]
    placed = docs.withColumnRenamed(id_col, "_given_id").withColumn("_place", F.monotonically_increasing_id())
    numbered = placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("_place")
    rows = written(numbered.withColumn(id_col, F.monotonically_increasing_id()), "numbered-rows")
    left = drop_ids(rows, choose(rows), id_col)
    return left.drop(id_col).withColumnRenamed("_given_id", id_col).select(docs.columns)


def one_row_per_id(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with one row for each id that several rows carry; only those rows are shuffled."""
    repeated = docs.filter(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.count("*").alias("n")).filter("n > 1")
    repeated = written(repeated.select(id_col), "repeated")
    once = docs.join(repeated, id_col, "left_semi").select(docs.columns).dropDuplicates([id_col])
    return docs.join(repeated, id_col, "left_anti").select(docs.columns).unionByName(once)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each write inside the block when it ends.

    What is written replaces them, so they would only fill the disks.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps start from the files, whatever executors are lost, and Spark knows
    the size of the table when it chooses how to join it.
    """
    path = fresh_path(df.sparkSession, label)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
