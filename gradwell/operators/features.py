"""Sparse feature assembly and dataset profiles.

Examples are rows ``(<key columns>, label, features)`` where ``features`` is the
struct ``(size int, indices array<int>, values array<double>)`` with 0-based
ascending indices.  Long-form ``entries`` are ``(row_id, col_id, value)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def assemble_sparse_rows(entries: DataFrame) -> DataFrame:
    """Group entries by row into sorted sparse rows, summing repeated entries.

    Output ``(row_id, indices, values)``: one row per distinct ``row_id``; the
    distinct ``col_id`` values ascending with the summed value of each.  Zero
    sums are kept.  The entries are shuffled once, on ``row_id``: both the merge
    of repeated ``(row_id, col_id)`` entries and the row assembly run inside
    that partitioning.
    """
    merged = (
        entries.select("row_id", "col_id", "value")
        .repartition("row_id")
        .groupBy("row_id", "col_id")
        .agg(F.sum("value").alias("value"))
    )
    rows = merged.groupBy("row_id").agg(
        F.sort_array(F.collect_list(F.struct("col_id", "value"))).alias("_e")
    )
    return rows.select(
        "row_id",
        F.col("_e.col_id").alias("indices"),
        F.col("_e.value").alias("values"),
    )


def entry_dimension(entries: DataFrame) -> int:
    """Largest ``col_id`` plus 1 over all entries, 0 when there are none."""
    row = entries.agg(F.max("col_id").alias("m")).first()
    return 0 if row["m"] is None else int(row["m"]) + 1


def attach_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join of assembled rows with label lines on ``row_id``.

    One output row per (feature row, label line) pair; unlabeled rows and labels
    without features vanish, and a row labeled twice appears twice.  Label-side
    columns other than ``row_id`` and ``label`` (such as the label line's
    ``path`` and ``pos``) are carried through.
    """
    return rows.join(labels, "row_id", "inner")


def count_examples(examples: DataFrame, copies: int = 1) -> DataFrame:
    """One row ``(n_examples, n_replicated)`` with ``n_replicated = copies * n_examples``."""
    if copies < 1:
        raise ValueError(f"copies must be at least 1, got {copies}")
    return examples.agg(F.count(F.lit(1)).alias("n_examples")).select(
        "n_examples", (F.col("n_examples") * F.lit(copies)).cast("bigint").alias("n_replicated")
    )


def label_balance(examples: DataFrame) -> DataFrame:
    """Per distinct label: number of examples and mean number of entries."""
    return (
        examples.groupBy("label")
        .agg(
            F.count(F.lit(1)).alias("n_examples"),
            F.avg(F.size("features.indices").cast("double")).alias("avg_nnz"),
        )
    )


def explode_entries(examples: DataFrame, keep: list[str]) -> DataFrame:
    """Long-form ``(keep..., col_id, value)`` rows, one per stored entry."""
    zipped = F.arrays_zip(F.col("features.indices").alias("col_id"), F.col("features.values").alias("value"))
    return examples.select(*keep, F.explode(zipped).alias("_e")).select(
        *keep, F.col("_e.col_id").alias("col_id"), F.col("_e.value").alias("value")
    )


def feature_frequency(examples: DataFrame) -> DataFrame:
    """Per used 0-based ``col_id``: examples containing it and the sum of its values.

    Hot features are pre-aggregated on the map side, so a feature used by a
    third of all examples shuffles one partial row per task.
    """
    entries = explode_entries(examples, [])
    return entries.groupBy("col_id").agg(
        F.count(F.lit(1)).alias("n_examples"), F.sum("value").alias("value_sum")
    )


def replicate_rows(examples: DataFrame, copies: int = 1) -> DataFrame:
    """Every example ``copies`` times with a ``copy`` number 0..copies-1, unchanged.

    A narrow generator: no shuffle, the copies stay in the example's partition.
    """
    if copies < 1:
        raise ValueError(f"copies must be at least 1, got {copies}")
    cols = [c for c in examples.columns if c not in ("label", "features")]
    return examples.select(
        *cols,
        F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"),
        "label",
        "features",
    )


def feature_renumbering(examples: DataFrame, min_examples: int, block: int = 65536) -> DataFrame:
    """``(col_id, new_col_id)`` of the features that at least ``min_examples`` examples contain.

    The new numbers run from 0 without gaps in the order of the old ones.  Features
    are numbered inside blocks of old ids, and only the blocks' sizes are summed up
    in one place, so no task sees all features of a wide model.
    """
    kept = feature_frequency(examples).filter(F.col("n_examples") >= min_examples)
    kept = kept.select("col_id", F.floor(F.col("col_id") / block).alias("block"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = kept.groupBy("block").agg(F.count(F.lit(1)).alias("n")).select(
        "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")
    )
    rank = F.row_number().over(Window.partitionBy("block").orderBy("col_id"))
    return kept.join(starts, "block").select("col_id", (F.col("start") + rank - 1).cast("int").alias("new_col_id"))


def renumber_features(examples: DataFrame, renumbering: DataFrame) -> DataFrame:
    """Examples ``(path, pos, label, features)`` with only the features of ``renumbering``, under their new numbers."""
    size = renumbering.count()
    zipped = F.arrays_zip(F.col("features.indices").alias("col_id"), F.col("features.values").alias("value"))
    entries = examples.select("path", "pos", "label", F.explode_outer(zipped).alias("_e")).select(
        "path", "pos", "label", F.col("_e.col_id").alias("col_id"), F.col("_e.value").alias("value")
    )
    entry = F.when(F.col("new_col_id").isNotNull(), F.struct("new_col_id", "value"))  # null entries are not collected
    rows = entries.join(renumbering, "col_id", "left").groupBy("path", "pos", "label").agg(
        F.sort_array(F.collect_list(entry)).alias("_e")
    )
    features = F.struct(
        F.lit(size).cast("int").alias("size"),
        F.col("_e.new_col_id").alias("indices"),
        F.col("_e.value").alias("values"),
    )
    return rows.select("path", "pos", "label", features.alias("features"))
