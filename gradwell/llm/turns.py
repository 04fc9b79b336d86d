"""Conversations stored as one row a turn: numbering turns and digesting them in order.

One conversation may hold a large share of all turns, so its turns are numbered in
several partitions at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from gradwell.llm.rows import written


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``pos``, the number of rows since the last change of ``conv_id`` in this partition."""
    last, seen = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, places = batch.column("conv_id").to_numpy(), np.arange(batch.num_rows)
        starts = np.concatenate([[last is None or ids[0] != last], ids[1:] != ids[:-1]])
        pos = places - np.maximum.accumulate(np.where(starts, places, 0))
        pos[np.cumsum(starts) == 0] += seen
        last, seen = ids[-1], int(pos[-1]) + 1
        yield batch.append_column("pos", pa.array(pos, pa.int64()))


def number_turns(turns: DataFrame, ties: list[str]) -> DataFrame:
    """``turns`` with ``pos``, the place of a turn in its conversation, from 0; written to the shared folder.

    Turns are ordered by ``turn``, nulls first, then by the columns ``ties``.  Rows
    without a ``conv_id`` belong to no conversation and are left out.
    """
    # The last column divides equal rows among several ranges.
    order = ["conv_id", F.col("turn").asc_nulls_first(), *ties, "_any"]
    rows = turns.filter("conv_id IS NOT NULL").withColumn("_any", F.monotonically_increasing_id())
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("_any")
    schema = StructType([*placed.schema.fields, StructField("_part", LongType()), StructField("pos", LongType())])
    counted = placed.withColumn("_part", F.spark_partition_id().cast("long")).mapInArrow(_count_runs, schema)
    numbered = written(counted, "turns")
    before = Window.partitionBy("conv_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = numbered.groupBy("conv_id", "_part").agg(F.count("*").alias("n"))
    # At most one conversation continues from the partition before, so this has no more rows than partitions.
    behind = parts.select("conv_id", "_part", F.sum("n").over(before).alias("_behind")).filter("_behind > 0")
    joined = numbered.join(F.broadcast(behind), ["conv_id", "_part"], "left")
    return joined.select(*turns.columns, (F.col("pos") + F.coalesce("_behind", F.lit(0))).alias("pos"))


def digest_in_order(lines: DataFrame, key: str, order: list[str], line: str, separator: str) -> DataFrame:
    """``(key, sha256)``: the SHA-256 of the lines of each key, joined in order.

    The digest is sequential, so the lines of one key pass through one task, a batch
    at a time.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            runs, start, done = pc.run_end_encode(batch.column(0)), 0, []
            for value, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                text = separator.join(batch.column(1)[start:end].to_pylist()).encode()
                if state is not None and value == current:
                    state.update(separator.encode() + text)
                else:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = value, hashlib.sha256(text)
                start = end
            yield pa.record_batch([pa.array([d[i] for d in done], t) for i, t in enumerate(types)], names)
        if state is not None:
            yield pa.record_batch([pa.array([v], t) for v, t in zip((current, state.hexdigest()), types)], names)

    types, names = [pa.int64() if lines.schema[key].dataType == LongType() else pa.string(), pa.string()], [key, "sha256"]
    schema = StructType([lines.schema[key], StructField("sha256", StringType())])
    dealt = lines.repartition(key).sortWithinPartitions(key, *order)
    return dealt.select(key, line).mapInArrow(digest, schema)
