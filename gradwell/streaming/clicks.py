"""Online logistic regression: a click model that learns from each example once, as it arrives."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradwell.commit_log import CommitLog
from gradwell.sources.libsvm import read_libsvm_dataset
from gradwell.streaming.feed import check_progress, run_to_end

LINES_SCHEMA = "path string, pos bigint, line string"
MODEL_SCHEMA = "col_id int, weight double, seen double"


def line_stream(spark: SparkSession, path: str, files_per_batch: int = 64) -> DataFrame:
    """The line files under ``path`` as a stream, in arrival order."""
    return spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _learn(model: pa.Table, rate: float, smooth: float, l2: float, slice_size: int):
    """Follow the regularized leader over a partition, starting from ``model``.

    Every feature has its own step size, which falls with the squared gradients that it
    has seen.  Each task returns the weights of the features it met, with what it saw.
    """
    ids, start, before = (model.column(c).to_numpy() for c in ("col_id", "weight", "seen"))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place: dict[int, int] = {}
        weight, seen, first = np.zeros(1024), np.zeros(1024), np.zeros(1024)
        for batch in batches:
            label = batch.column("label").to_numpy(zero_copy_only=False)
            if not np.isin(label, (0.0, 1.0)).all():
                raise ValueError("logistic loss needs labels 0 or 1; the stream has other labels")
            lengths = pc.list_value_length(batch.column("indices")).to_numpy(zero_copy_only=False)
            used, cols = np.unique(batch.column("indices").flatten().to_numpy(zero_copy_only=False), return_inverse=True)
            new = [c for c in used.tolist() if c not in place]
            if new:
                place.update(zip(new, range(len(place), len(place) + len(new))))
                while len(place) > len(weight):
                    weight, seen, first = (np.concatenate([a, np.zeros(len(a))]) for a in (weight, seen, first))
                at, here = np.searchsorted(ids, new), np.array([place[c] for c in new])
                known = (at < len(ids)) & (ids[np.minimum(at, len(ids) - 1)] == new) if len(ids) else np.zeros(len(new), bool)
                weight[here[known]], seen[here[known]] = start[at[known]], before[at[known]]
                first[here] = seen[here]
            slots = np.array([place[c] for c in used.tolist()], np.int64)[cols]
            vals = batch.column("values").flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum(lengths)
            for i in range(0, len(label), slice_size):
                n = len(label[i : i + slice_size])
                low, high = ends[i] - lengths[i], ends[i + n - 1]
                s, v = slots[low:high], vals[low:high]
                rows = np.repeat(np.arange(n), lengths[i : i + n])
                margin = np.bincount(rows, weight[s] * v, n)
                wrong = 1 / (1 + np.exp(-np.clip(margin, -500, 500))) - label[i : i + n]
                touched, inside = np.unique(s, return_inverse=True)
                grad = np.bincount(inside, wrong[rows] * v, len(touched))
                # The leader's weight minimizes all linearized losses plus a penalty that grows with ``seen``.
                old, now = seen[touched], seen[touched] + grad**2
                pull = (smooth + np.sqrt(old)) / rate + l2
                seen[touched] = now
                weight[touched] = (weight[touched] * (pull + (np.sqrt(now) - np.sqrt(old)) / rate) - grad) / (
                    (smooth + np.sqrt(now)) / rate + l2)
        here = np.fromiter(place.values(), np.int64, len(place))
        yield pa.record_batch({"col_id": pa.array(place, pa.int32()), "weight": weight[here], "more": seen[here] - first[here]})

    return learn


def stream_train_logistic(lines: DataFrame, prefix: str, output: str, checkpoint: str, rate: float = 0.2,
                          smooth: float = 1.0, l2: float = 0.0, slice_size: int = 4, lines_per_task: int = 25_000) -> DataFrame:
    """Weights ``(col_id, weight)`` of all features of the stream's LIBSVM examples under ``prefix``.

    The follow-the-regularized-leader method of McMahan et al. (2013) without an L1
    penalty.  Tasks learn side by side from the model before the micro-batch; each
    feature's weights are then averaged by what the tasks saw of it.  The model is
    committed under ``output`` with the number of the micro-batch, so a replayed batch
    is skipped and no example is learned twice.  Tasks hold the model whole: about
    20 bytes for every feature seen.  A label other than 0 or 1 fails the stream.
    """
    spark, log = lines.sparkSession, CommitLog(lines.sparkSession, output)

    def current() -> DataFrame:
        model = log.read("model", [log.latest()])
        return spark.createDataFrame([], MODEL_SCHEMA) if model is None else model

    def train(batch: DataFrame, batch_id: int) -> None:
        if log.is_committed(batch_id):
            return
        examples = read_libsvm_dataset(batch, prefix, sized=False).examples
        arrays = examples.select("label", "features.indices", F.col("features.values").cast("array<double>").alias("values"))
        model = current()
        learn = _learn(model.orderBy("col_id").toArrow(), rate, smooth, l2, slice_size)
        # A learner needs enough examples for the mean of several to be a good model.
        learners = max(1, batch.count() // lines_per_task)
        learned = arrays.coalesce(learners).mapInArrow(learn, "col_id int, weight double, more double")
        # Where a feature gave no gradient at all, the tasks agree on its weight.
        share = F.col("more") + 1e-12
        merged = learned.groupBy("col_id").agg(
            (F.sum(F.col("weight") * share) / F.sum(share)).alias("new"), F.sum("more").alias("more")
        )
        both = model.join(merged, "col_id", "full").select(
            "col_id", F.coalesce("new", "weight").alias("weight"),
            (F.coalesce("seen", F.lit(0.0)) + F.coalesce("more", F.lit(0.0))).alias("seen"),
        )
        log.commit(batch_id, {"model": both})

    check_progress(log, checkpoint)
    run_to_end(lines.writeStream.foreachBatch(train), checkpoint)
    return current().select("col_id", "weight")
