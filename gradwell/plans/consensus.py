"""Logistic regression by consensus: every block of examples solves its own problem.

The alternating direction method of multipliers (Boyd et al., 2011).  In a round
each block fits its own weights, held close to the common ones, and the blocks then
agree on new common weights.  Only one number per block and feature is exchanged, and
a few rounds do the work of a hundred gradient steps.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradwell.plans.descent import LabelError, layout_partitions, session_conf, vector_table
from gradwell.session import delete_path, fresh_path

#: A block's own weights and its sum of earlier disagreements with the common weights.
STATE = "block int, col_id int, own double, gap double"


def _local_fit(rows: np.ndarray, cols: np.ndarray, vals: np.ndarray, label: np.ndarray, start: np.ndarray,
               target: np.ndarray, rho: float, tol: float = 1e-6) -> np.ndarray:
    """The weights with the least log loss plus ``rho / 2`` times the squared distance to ``target``.

    Newton's method; its steps are solved by conjugate gradients.
    """
    margins = lambda w: np.bincount(rows, w[cols] * vals, len(label))
    back = lambda r: np.bincount(cols, r[rows] * vals, len(start))
    loss = lambda w, m: np.logaddexp(0.0, (1 - 2 * label) * m).sum() + rho / 2 * ((w - target) ** 2).sum()
    w, m = start.copy(), margins(start)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(m, -500, 500)))
        grad = back(p - label) + rho * (w - target)
        size = np.sqrt(grad @ grad)
        if size <= tol * max(1.0, len(label) ** 0.5):
            break
        curve = p * (1 - p)
        step, rest = np.zeros_like(w), -grad
        way, left = rest.copy(), rest @ rest
        for _ in range(50):
            bent = back(curve * margins(way)) + rho * way
            pace = left / (way @ bent)
            step += pace * way
            rest -= pace * bent
            new = rest @ rest
            if new <= (0.1 * size) ** 2 * min(1.0, size):
                break
            way, left = rest + new / left * way, new
        before, slope, pace = loss(w, m), grad @ step, 1.0
        moved = margins(step)
        while loss(w + pace * step, m + pace * moved) > before + 1e-4 * pace * slope and pace > 1e-8:
            pace /= 2
        w, m = w + pace * step, m + pace * moved
    return w


def _solve_block(common: np.ndarray, rho: float, shrink: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """One round of one block: update its disagreement with the common weights, then fit its own."""

    def solve(examples: pa.Table, state: pa.Table) -> pa.Table:
        examples = examples.combine_chunks()
        indices = examples.column("indices").combine_chunks()
        flat = examples.column("values").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        lengths = pc.list_value_length(indices).to_numpy(zero_copy_only=False)
        used, cols = np.unique(indices.flatten().to_numpy(zero_copy_only=False), return_inverse=True)
        own, gap = common[used], np.zeros(len(used))
        if state.num_rows:
            place = np.searchsorted(used, state.column("col_id").to_numpy())
            own = own.copy()
            own[place] = state.column("own").to_numpy()
            gap[place] = state.column("gap").to_numpy() * shrink
            gap += own - common[used]
        label = examples.column("label").to_numpy()
        own = _local_fit(np.repeat(np.arange(len(label)), lengths), cols, flat, label, own, common[used] - gap, rho)
        block = pa.array(np.full(len(used), examples.column("block")[0].as_py() if len(used) else 0, np.int32))
        return pa.table({"block": block, "col_id": pa.array(used, pa.int32()), "own": own, "gap": gap})

    return solve


def consensus_logistic(examples: DataFrame, reg_param: float = 0.01, rounds: int = 20, tol: float = 1e-3,
                       blocks: int | None = None, max_dim: int = 2_000_000) -> DataFrame:
    """Weights ``(col_id, weight)`` near the minimum of mean log loss plus ``reg_param / 2 * |w|^2``.

    ``examples`` are ``(path, pos, label, features)`` with labels 0 or 1.  They are dealt
    once into ``blocks`` that a task can hold, cached, and visited once a round.  The
    rounds end when blocks and common weights differ, and the common weights moved,
    by less than ``tol`` relative to their size, or after ``rounds``.  The common
    weights are one vector, so there may be ``max_dim`` features at most.  Without
    examples there are no weights.
    """
    spark = examples.sparkSession
    blocks = blocks or layout_partitions(examples)
    rows = examples.select(
        F.pmod(F.xxhash64("path", "pos"), F.lit(blocks)).cast("int").alias("block"),
        F.col("label").cast("double").alias("label"),
        F.coalesce("features.indices", F.array().cast("array<int>")).alias("indices"),
        F.coalesce(F.col("features.values").cast("array<double>"), F.array().cast("array<double>")).alias("values"),
    )
    root = fresh_path(spark, "consensus")
    # Fixed plans keep the cached blocks where they are; only the state moves.
    with session_conf(spark, {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": str(blocks)}):
        data = rows.repartition(blocks, "block").sortWithinPartitions("block").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            n, bad, top = data.agg(
                F.count("*"), F.count_if(~F.col("label").isin(0.0, 1.0)), F.max(F.array_max("indices"))
            ).first()
            if bad:
                raise LabelError("logistic loss needs labels 0 or 1; the dataset has other labels")
            dim = 0 if top is None else top + 1
            if dim > max_dim:
                raise ValueError(f"{dim} features are more than the {max_dim} that consensus training allows")
            common, rho, shrink = np.zeros(dim), max(1.0, reg_param * n / blocks), 1.0
            state = spark.createDataFrame([], STATE)
            for number in range(rounds if dim else 0):
                solved = data.groupBy("block").cogroup(state.groupBy("block")).applyInArrow(
                    _solve_block(common, rho, shrink), STATE
                )
                solved.write.parquet(f"{root}/{number}")
                state = spark.read.schema(STATE).parquet(f"{root}/{number}")
                sums = state.groupBy("col_id").agg(
                    F.sum(F.col("own") + F.col("gap")).alias("total"), F.count("*").alias("n"),
                    F.sum("own").alias("own"), F.sum(F.col("own") * F.col("own")).alias("square"),
                ).toArrow()
                cols = sums.column("col_id").to_numpy()
                total, count, own, square = (sums.column(c).to_numpy() for c in ("total", "n", "own", "square"))
                before, common = common, np.zeros(dim)
                common[cols] = rho * total / (reg_param * n + rho * count)
                # How far the blocks are from the common weights, and how far these moved.
                apart = np.sqrt(max(0.0, (square - 2 * own * common[cols] + count * common[cols] ** 2).sum()))
                moved = rho * np.sqrt((count * (common - before)[cols] ** 2).sum())
                scale = max(np.sqrt(square.sum()), 1e-12)
                if apart <= tol * scale and moved <= tol * rho * scale:
                    break
                # Keep both at a like size; the disagreements are measured in units of rho.
                shrink = 0.5 if apart * rho > 10 * moved else 2.0 if moved > 10 * apart * rho else 1.0
                rho /= shrink
        finally:
            data.unpersist()
            delete_path(spark, root)
    return vector_table(spark, common)
