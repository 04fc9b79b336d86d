"""Benchmark decontamination: find test items inside training documents.

Items are grouped by size, and each size class has its own MinHash sketch length:
the lowest hashes of an item's shingles, one more than a document may miss while
it still contains enough of the item.  At least one hash of the sketch is then in
every document that counts, however long the document is, so the search by sketch
misses nothing.  The documents found are verified by exact shingle containment.
An item with fewer words than a shingle is one shingle of its own length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradwell.llm.rows import text_or_empty, written


def words_of(text: Column) -> Column:
    """The words of a text: its runs of letters and digits in lower case."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(text: Column, words: int, shorter: Sequence[int] = ()) -> Column:
    """Hashes of every run of ``words`` words, and of the distinct runs of each length in ``shorter``."""

    def runs(p: Column, n: int) -> Column:
        each = F.transform(F.sequence(F.lit(1), F.size(p) - n + 1), lambda i: F.xxhash64(F.slice(p, i, n)))
        return F.when(F.size(p) >= n, each).otherwise(F.array().cast("array<long>"))

    def every(p: Column) -> Column:
        return F.concat(runs(p, words), *[F.array_distinct(runs(p, n)) for n in shorter]) if shorter else runs(p, words)

    # As the argument of a lambda the words are split once, not once for each shingle.
    return F.transform(F.array(words_of(text)), every)[0]


def item_shingles(items: DataFrame, words: int, containment: float, id_col: str, text_col: str) -> DataFrame:
    """(item_id, shingle, n_shingles, sketched, length) for the distinct shingles of every item.

    ``length`` is the number of words in the shingle, below ``words`` for shorter items.
    """
    text = text_or_empty(text_col)
    length = F.least(F.size(words_of(text)), F.lit(words))
    all_runs = F.when(length < words, F.array(F.xxhash64(words_of(text)))).otherwise(shingles(text, words))
    runs = items.select(
        F.col(id_col).cast("long").alias("item_id"), length.alias("length"), F.explode(F.array_distinct(all_runs)).alias("shingle")
    ).filter("length > 0")
    # An id may have several texts: its shingles are those of all, each once.
    item = Window.partitionBy("item_id")
    whole = runs.groupBy("item_id", "shingle").agg(F.min("length").alias("length")).select(
        "*", F.count("*").over(item).alias("n_shingles"), F.row_number().over(item.orderBy("shingle")).alias("rank")
    )
    # Classes hold sizes from one power of two to the next; the largest size sets the sketch length.
    largest = F.pow(F.lit(2), F.floor(F.log2("n_shingles")) + 1) - 1
    sketch = F.floor(largest * (1 - containment) + 1e-9) + 1
    return whole.select("item_id", "shingle", "n_shingles", (F.col("rank") <= sketch).alias("sketched"), "length")


def find_items(
    docs: DataFrame,
    items: DataFrame,
    words: int = 5,
    containment: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Every pair of a document and an item of which it contains enough.

    Returns ``doc_id``, ``item_id``, ``n_shingles`` (distinct shingles of the item),
    ``n_found`` (those in the document) and ``containment``, their ratio, at least
    the given one.

    Null texts count as empty.  An item with fewer than ``words`` words is found where
    all its words follow each other; one without words matches nothing.  Rows without an id are left out; rows repeated
    with one id count as one document, or one item, with the words of all.  Empty tables give
    an empty result.  Other columns are ignored.
    """
    known = written(
        item_shingles(items, words, containment, item_id_col, item_text_col).filter("item_id is not null"), "item-shingles"
    )
    shorter = sorted(x.length for x in known.filter(F.col("length") < words).select("length").distinct().collect())
    key = F.col(id_col).cast("long").alias("doc_id")
    texts = docs.select(key, text_or_empty(text_col).alias("text")).filter("doc_id is not null")
    spread = lambda rows: rows.select("doc_id", F.explode(shingles(F.col("text"), words, shorter)).alias("shingle"))
    sketches = written(known.filter("sketched").select("shingle").distinct(), "item-sketches")
    candidates = written(spread(texts).join(sketches, "shingle", "left_semi").select("doc_id").distinct(), "candidates")
    return (
        spread(texts.join(candidates, "doc_id", "left_semi"))
        .join(known, "shingle")
        .groupBy("doc_id", "item_id", "shingle")
        .agg(F.max("n_shingles").alias("n_shingles"))
        .groupBy("doc_id", "item_id")
        .agg(F.max("n_shingles").alias("n_shingles"), F.count("*").alias("n_found"))
        .withColumn("containment", F.col("n_found") / F.col("n_shingles"))
        .filter(F.col("containment") >= containment)
    )
