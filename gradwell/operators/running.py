"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradwell.session import fresh_path


def totals_before(rows: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """``rows`` with ``<value>_before``: the sum of each value over the earlier rows of the same keys, else 0.

    The rows are dealt into ranges by keys and order, so a hot key is spread over
    several of them.  A total is the sum inside the range plus that of the ranges
    before.  ``order`` must tell the rows of a key apart.
    """
    spark = rows.sparkSession
    path = fresh_path(spark, "running-totals")  # written, as another run could draw other ranges
    rows.repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    ranges = spark.read.parquet(path)
    earlier = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.groupBy(*keys, "_range").agg(*[F.sum(v).alias(v) for v in values])
    carried = sums.select(
        *keys, "_range", F.count("*").over(earlier(*keys).orderBy("_range")).alias("_earlier"),
        *[F.coalesce(F.sum(v).over(earlier(*keys).orderBy("_range")), F.lit(0)).alias(f"_{v}") for v in values],
    )
    # At most one key continues from the range before, so this has no more rows than ranges.
    carried = carried.filter("_earlier > 0").drop("_earlier")
    inside = earlier(*keys, "_range").orderBy(*order)
    joined = ranges.join(F.broadcast(carried), [*keys, "_range"], "left")
    totals = [
        (F.coalesce(F.sum(v).over(inside), F.lit(0)) + F.coalesce(F.col(f"_{v}"), F.lit(0))).alias(f"{v}_before") for v in values
    ]
    return joined.select(*rows.columns, *totals)
