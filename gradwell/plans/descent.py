"""Distributed gradient descent for sparse linear models.

Examples are laid out once, one row each with its arrays of feature numbers and
values, spread over partitions that a task can hold, checkpointed to the shared
folder and cached.

Up to ``max_broadcast_weights`` features, the weights are one vector on Spark's
driver.  A step is one job: every task sums the gradient of its partitions in
blocks of examples, the partial sums are added up by feature, and the update is
applied to the vector (``gradwell.plans.gradients``).

Wider models keep their weights as a table ``(col_id, weight)`` and never pass
through the driver.  A step joins the examples' entries to the weights by
shuffle, sums each example's margin, and adds up the gradient by feature with
partial aggregation, so a hot feature ships one row per task.  Each new table is
written to the shared folder and read back, so plans stay short and a lost
executor never forces earlier steps to be computed again.

Both apply the update to every weight, so penalties also decay features that are
absent from the batch.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradwell.functions.losses import (
    check_loss,
    normalize_penalty,
    residual_sql,
    sample_draw_sql,
    sample_threshold,
    updated_weight_sql,
    updated_weights,
)
from gradwell.plans.gradients import example_blocks, gradient_sums, margins
from gradwell.session import delete_path, fresh_path, layout_partitions, session_conf, shared_dir

DEFAULT_MAX_BROADCAST_WEIGHTS = 8_000_000  # 64 MB a vector
WEIGHTS_SCHEMA = "col_id int, weight double"


class LabelError(ValueError):
    """Raised when a loss receives labels it cannot train on."""


@dataclass
class TrainingSet:
    """Cached examples ``(<keys>, label, indices, values)`` ready for iterations."""

    examples: DataFrame
    keys: list[str]
    n_examples: int
    dim: int
    labels_binary: bool
    partitions: int = 1
    checkpoint: str | None = None
    _released: bool = field(default=False, repr=False)
    _blocks: DataFrame | None = field(default=None, init=False, repr=False)

    @property
    def spark(self) -> SparkSession:
        return self.examples.sparkSession

    @property
    def entries(self) -> DataFrame:
        """One row per entry; an example without entries keeps one row with a null ``col_id``."""
        entry = F.explode_outer(F.arrays_zip(F.col("indices").alias("col_id"), F.col("values").alias("value")))
        return self.examples.select(*self.keys, "label", entry.alias("_e")).select(*self.keys, "label", "_e.*")

    @property
    def blocks(self) -> DataFrame:
        """The examples in packed blocks, cached when they are first used."""
        if self._blocks is None:
            self._blocks = example_blocks(self.examples).persist(StorageLevel.MEMORY_AND_DISK)
        return self._blocks

    def release(self) -> None:
        """Drop the cached examples and the checkpoint that ``prepare`` wrote for them."""
        if self._blocks is not None:
            self._blocks.unpersist()
        if not self._released:
            self.examples.unpersist()
            if self.checkpoint is not None:
                delete_path(self.spark, self.checkpoint)
            self._released = True


def prepare(
    examples: DataFrame,
    dim: int | None,
    keys: list[str] | None = None,
    copies: int = 1,
    partitions: int | None = None,
) -> TrainingSet:
    """Lay out ``examples`` (keys, label, features) for training.

    ``dim`` None takes the dimension from the examples (largest index plus 1),
    in the same small job that counts them and checks the labels.  A ``fold``
    column is kept for cross-validation.

    With ``copies > 1`` every example is emitted that many times with a
    ``copy`` number that joins the key, so the replicated set is what gets
    persisted and trained on.
    """
    keys = list(keys or ["path", "pos"])
    if copies < 1:
        raise ValueError(f"copies must be at least 1, got {copies}")
    rows = examples.select(
        *keys,
        F.col("label").cast("double").alias("label"),
        F.coalesce("features.indices", F.array().cast("array<int>")).alias("indices"),
        F.coalesce(F.col("features.values").cast("array<double>"), F.array().cast("array<double>")).alias("values"),
        *[c for c in examples.columns if c == "fold"],
    )
    if copies > 1:
        rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
        keys = keys + ["copy"]
    spark = examples.sparkSession
    cores = spark.sparkContext.defaultParallelism
    # A multiple of the cores: a step has one task for each, and all get as many partitions.
    n_parts = partitions or -(-layout_partitions(examples, 64 * 1024 * 1024 // copies) // cores) * cores
    shared_dir(spark)
    # A reliable checkpoint in the shared folder: iterations plan against a
    # short leaf instead of the whole parsing plan, and a lost executor reloads
    # its partition instead of parsing the text again.  Adaptive execution would
    # change the number of partitions and forget what they are partitioned by.
    with session_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        laid_out = rows.repartition(n_parts, *keys).checkpoint(eager=True)
    stored = laid_out._jdf.queryExecution().logical().rdd().getCheckpointFile()
    # The statistics below scan every partition, which also fills the cache.
    laid_out = laid_out.persist(StorageLevel.MEMORY_AND_DISK)
    stats = laid_out.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~F.col("label").isin(0.0, 1.0)).alias("bad"),
        F.max(F.array_max("indices")).alias("top"),
    ).first()
    if dim is None:
        dim = 0 if stats["top"] is None else int(stats["top"]) + 1
    return TrainingSet(laid_out, keys, int(stats["n"]), int(dim), int(stats["bad"]) == 0, n_parts,
                       stored.get() if stored.isDefined() else None)


def zero_weights(spark: SparkSession, dim: int) -> DataFrame:
    """Dense weights ``(col_id, weight)`` all zero for ``col_id`` in ``0 .. dim-1``."""
    return spark.range(dim).select(F.col("id").cast("int").alias("col_id"), F.lit(0.0).alias("weight"))


def dense_weights(spark: SparkSession, stored: DataFrame, dim: int) -> DataFrame:
    """Dense weights from a sparse stored table: absent indices weigh 0, indices >= dim dropped."""
    stored = stored.select(F.col("col_id").cast("int").alias("col_id"), F.col("weight").cast("double").alias("w"))
    dense = zero_weights(spark, dim).join(stored, "col_id", "left")
    return dense.select("col_id", F.coalesce("w", F.lit(0.0)).alias("weight"))


def weight_vector(weights: DataFrame | None, dim: int) -> np.ndarray:
    """The weights of a table (or zeros) as a vector; ``dim`` is bounded by the caller."""
    out = np.zeros(dim)
    if weights is not None:
        stored = weights.select("col_id", "weight").toArrow()
        out[stored.column("col_id").to_numpy()] = stored.column("weight").to_numpy()
    return out


def vector_table(spark: SparkSession, weights: np.ndarray) -> DataFrame:
    """The table ``(col_id, weight)`` of a weight vector."""
    return spark.createDataFrame(pa.table({"col_id": np.arange(len(weights), dtype=np.int32), "weight": weights}),
                                 WEIGHTS_SCHEMA)


def example_margins(ts: TrainingSet, weights: DataFrame, max_broadcast_weights: int) -> DataFrame:
    """One row per example with its ``label`` and ``margin``.

    Weights of up to ``max_broadcast_weights`` features score whole blocks of examples;
    wider ones are joined to the entries by shuffle.
    """
    if ts.dim <= max_broadcast_weights:
        return margins(ts.blocks, weight_vector(weights, ts.dim))
    joined = ts.entries.join(weights, "col_id", "left")
    term = F.coalesce(F.col("weight") * F.col("value"), F.lit(0.0))
    return joined.groupBy(*ts.keys, "label").agg(F.sum(term).alias("margin"))


@dataclass
class Schedule:
    """Iterations split into legs; leg ``i`` covers ``begin .. end``."""

    legs: list[tuple[int, int, int]]  # (leg, begin, end)

    @staticmethod
    def of(iterations: int, num_legs: int = 1) -> "Schedule":
        if num_legs < 1:
            raise ValueError(f"legs must be at least 1, got {num_legs}")
        if iterations < 0:
            raise ValueError(f"iterations must be non-negative, got {iterations}")
        per_leg = math.ceil(iterations / num_legs) if iterations else 0
        legs = []
        for i in range(num_legs):
            begin = per_leg * i
            end = min(begin + per_leg, iterations)
            if end > begin:
                legs.append((i, begin, end))
        if not legs:
            legs.append((0, 0, 0))
        return Schedule(legs)


@dataclass
class DescentSettings:
    loss: str = "logistic"
    penalty: str = "L2"
    reg_param: float = 0.01
    step_size: float = 1.0
    iterations: int = 100
    num_legs: int = 1
    fraction: float = 1.0
    seed: int = 42
    max_broadcast_weights: int = DEFAULT_MAX_BROADCAST_WEIGHTS

    def normalized(self) -> "DescentSettings":
        return DescentSettings(
            check_loss(self.loss),
            normalize_penalty(self.penalty),
            0.01 if self.reg_param is None else float(self.reg_param),
            float(self.step_size),
            int(self.iterations),
            int(self.num_legs),
            1.0 if self.fraction is None else float(self.fraction),
            42 if self.seed is None else int(self.seed),
            int(self.max_broadcast_weights),
        )


def check_labels(ts: TrainingSet, loss: str) -> None:
    if loss in ("logistic", "hinge") and not ts.labels_binary:
        raise LabelError(f"{loss} loss needs labels 0 or 1; the dataset has other labels")


def sample(examples: DataFrame, settings: DescentSettings, iteration: int) -> DataFrame:
    """The examples, or their entries, in the mini-batch of an iteration."""
    if settings.fraction >= 1.0:
        return examples
    return examples.where(f"{sample_draw_sql(settings.seed, iteration)} < {sample_threshold(settings.fraction)!r}D")


def vector_step(ts: TrainingSet, weights: np.ndarray, settings: DescentSettings, eta: float,
                iteration: int) -> np.ndarray:
    """The weight vector after one step; an empty mini-batch leaves it as it is."""
    batch = ts.blocks if settings.fraction >= 1.0 else sample(ts.examples, settings, iteration)
    counts, sums = gradient_sums(batch, weights[None, :], settings.loss)
    if counts[0] == 0:
        return weights
    return updated_weights(weights, sums[0] / counts[0], eta, settings.reg_param, settings.penalty)


def table_step(
    ts: TrainingSet,
    weights: DataFrame,
    settings: DescentSettings,
    eta: float,
    batch_size: int,
    iteration: int,
) -> DataFrame:
    """The weight table after one step (lazy)."""
    keys = ", ".join(f"`{k}`" for k in ts.keys)
    scored = sample(ts.entries, settings, iteration).join(weights, "col_id", "left").selectExpr(
        "col_id",
        "value",
        "label",
        f"sum(coalesce(weight * value, 0.0D)) OVER (PARTITION BY {keys}) AS margin",
    )
    contributions = scored.where("col_id IS NOT NULL").selectExpr(
        "col_id", "CAST(NULL AS DOUBLE) AS weight", f"{residual_sql(settings.loss)} * value AS g"
    )
    current = weights.selectExpr("col_id", "weight", "0.0D AS g")
    grad = f"(sum(g) / {float(batch_size)!r}D)"
    update = updated_weight_sql("max(weight)", grad, eta, settings.reg_param, settings.penalty)
    return current.unionByName(contributions).groupBy("col_id").agg(F.expr(update).alias("weight"))


@dataclass
class LegResult:
    leg: int
    end_iteration: int
    weights: DataFrame


class WeightStore:
    """Weight tables of one training run, written to the shared folder and read back.

    A table that is written starts the next step from a short plan, and a lost
    executor never forces earlier steps to be computed again.
    Superseded tables are removed as the run goes; leg results stay, and
    ``close`` removes them when the caller has taken what it needs.
    """

    def __init__(self, spark: SparkSession, dim: int, root: str | None = None):
        self.spark = spark
        self.root = root or fresh_path(spark, "descent")
        self._last: str | None = None
        self._kept: set[str] = set()

    def write(self, weights: DataFrame, name: str, keep: bool = False) -> DataFrame:
        path = f"{self.root}/{name}"
        # Step tables are written by one job and read by the next step only, so
        # the direct (version 2) commit without a success marker is enough and
        # saves renames on every step.
        (
            weights.write.option("mapreduce.fileoutputcommitter.algorithm.version", "2")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
            .parquet(path)
        )
        if self._last is not None and self._last not in self._kept:
            delete_path(self.spark, self._last)
        self._last = path
        if keep:
            self._kept.add(path)
        return self.spark.read.schema(WEIGHTS_SCHEMA).parquet(path)

    def close(self) -> None:
        delete_path(self.spark, self.root)


def train_legs(
    ts: TrainingSet,
    settings: DescentSettings,
    initial: DataFrame | None = None,
    start_leg: int = 0,
    store: WeightStore | None = None,
) -> Iterator[LegResult]:
    """Run the legs of ``settings`` and yield the weights after each.

    Leg ``i`` covers iterations ``begin .. end`` with ``t`` restarting at 1 and
    rate ``step / (sqrt(begin + 1) * sqrt(t))``; it starts from the previous
    leg's weights (``initial``, or zeros).  Legs before ``start_leg`` are
    skipped, which resumes a stopped run when ``initial`` holds the weights
    after leg ``start_leg - 1``.  Yielded weight tables stay readable until the
    store is closed.
    """
    settings = settings.normalized()
    check_labels(ts, settings.loss)
    spark = ts.spark
    store = store or WeightStore(spark, ts.dim)
    wide = ts.dim > settings.max_broadcast_weights
    if wide:
        weights = initial if initial is not None else zero_weights(spark, ts.dim)
        # A hot feature would make one straggler of the join; the skew split removes it.
        loop_conf = {"spark.sql.adaptive.enabled": "true", "spark.sql.adaptive.skewJoin.enabled": "true"}
    else:
        weights = weight_vector(initial, ts.dim)
        # The plan of a step is fixed in advance; planning it again only adds latency.
        loop_conf = {"spark.sql.adaptive.enabled": "false"}
    loop_conf["spark.sql.shuffle.partitions"] = str(ts.partitions)
    with session_conf(spark, loop_conf):
        for leg, begin, end in Schedule.of(settings.iterations, settings.num_legs).legs:
            if leg < start_leg:
                continue
            base_step = settings.step_size / math.sqrt(begin + 1)
            for t in range(1, end - begin + 1):
                eta = base_step / math.sqrt(t)
                if not wide:
                    weights = vector_step(ts, weights, settings, eta, t)
                    continue
                size = ts.n_examples if settings.fraction >= 1.0 else sample(ts.examples, settings, t).count()
                if size:
                    weights = store.write(table_step(ts, weights, settings, eta, size, t), f"leg-{leg}-t-{t}")
            table = store.write(weights if wide else vector_table(spark, weights), f"leg-{leg}", keep=True)
            if wide:
                weights = table
            yield LegResult(leg, end, table)


def train(ts: TrainingSet, settings: DescentSettings, initial: DataFrame | None = None,
          store: WeightStore | None = None) -> DataFrame:
    """Final weights ``(col_id, weight)`` after all legs of ``settings``.

    The result is the run's last leg table in the shared folder, kept as the
    job's output until ``store`` is closed; superseded step tables are already gone.
    """
    store = store or WeightStore(ts.spark, ts.dim)
    last = None
    for result in train_legs(ts, settings, initial, store=store):
        last = result
    return last.weights
