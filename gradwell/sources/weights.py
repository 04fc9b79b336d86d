"""Model sinks: dense weight tables and one-weight-per-line text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradwell.plans.descent import dense_weights


def write_weights(weights: DataFrame, output: str, dim: int | None = None) -> DataFrame:
    """Save a model's weights densely as a table and as one weight per line.

    ``output`` must be a new location; existing data is never replaced.

    ``weights`` is a sparse ``(col_id, weight)`` table; indices without a row
    are 0 and indices at or above ``dim`` (default: the largest stored index
    plus 1) are dropped.  The table goes to ``output/table`` and the text to
    ``output/text``, ordered by ``col_id`` (a range sort, so the ordered text is
    written in parallel), with a round-trip exact decimal for every weight.
    Returns the dense table read back.
    """
    spark = weights.sparkSession
    if dim is None:
        top = weights.agg(F.max("col_id")).first()[0]
        dim = 0 if top is None else int(top) + 1
    dense = dense_weights(spark, weights, dim)
    dense.write.parquet(f"{output}/table")
    ordered = dense.repartitionByRange("col_id").sortWithinPartitions("col_id")
    ordered.select(F.col("weight").cast("string").alias("value")).write.text(f"{output}/text")
    return spark.read.parquet(f"{output}/table")
