"""Passes over sparse examples for one or more dense weight vectors.

The examples are cached in blocks whose numbers are packed as bytes, so tasks take
them over in Arrow batches without converting every entry.  There is one task a
core, which works through many cached partitions and turns them into one partial
sum per feature.  What a pass shuffles therefore follows the cores and not the
examples.  The weight vectors travel with the function; callers bound their size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gradwell.functions.losses import residuals

#: Entries of a block, beside the last example of it: few enough for a core's own cache.
BLOCK_ENTRIES = 50_000
#: Neighbouring sums that share a row on their way through the shuffle.
SUMS_PER_ROW = 16

_PACKED = {"label": np.float64, "lengths": np.int32, "indices": np.int32, "values": np.float64, "fold": np.int32}


def _numbers(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    """The columns of plain examples as arrays, with the number of entries of each example."""
    out = {"lengths": pc.list_value_length(batch.column("indices")).to_numpy(zero_copy_only=False)}
    for name in batch.schema.names:
        column = batch.column(name)
        flat = column.flatten() if name in ("indices", "values") else column
        out[name] = flat.to_numpy(zero_copy_only=False)
    return out


def example_blocks(examples: DataFrame) -> DataFrame:
    """``examples`` (label, indices, values and perhaps fold) in blocks: a row holds each column of many examples as bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _numbers(batch)
            ends = np.cumsum(found["lengths"], dtype=np.int64)
            cuts = np.flatnonzero(np.diff(ends // BLOCK_ENTRIES)) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(ends)]):
                if start == stop:
                    continue
                entries = slice(ends[start - 1] if start else 0, ends[stop - 1])
                part = {n: v[entries] if n in ("indices", "values") else v[start:stop] for n, v in found.items()}
                yield pa.record_batch({n: pa.array([part[n].astype(_PACKED[n]).tobytes()], pa.binary()) for n in names})

    inputs = [c for c in examples.columns if c in _PACKED]
    names = [n for n in _PACKED if n in inputs or n == "lengths"]
    return examples.select(*inputs).mapInArrow(pack, ", ".join(f"{n} binary" for n in names))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """The arrays of every block; a batch of plain examples is one block."""
    for batch in batches:
        if "lengths" not in batch.schema.names:
            yield _numbers(batch)
            continue
        for row in range(batch.num_rows):
            yield {n: np.frombuffer(batch.column(n)[row].as_buffer(), _PACKED[n]) for n in batch.schema.names}


def _margins(block: dict[str, np.ndarray], rows: np.ndarray, cols: np.ndarray, weights: np.ndarray) -> np.ndarray:
    found = np.bincount(rows, weights[cols] * block["values"], len(block["label"]))
    return found.astype(float, copy=False)  # without any entry, the zeros are integers


def _places(block: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The example number and the feature of every entry."""
    return np.repeat(np.arange(len(block["label"])), block["lengths"]), block["indices"].astype(np.intp)


def gradient_sums(
    examples: DataFrame, weights: np.ndarray, loss: str, left_out: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """``(counts, sums)``: examples used by each model, and its summed loss gradient.

    ``examples`` are plain or in blocks.  ``weights`` has one row per model.  With
    ``left_out``, model ``j`` does not use the examples whose ``fold`` is ``left_out[j]``.
    """
    n_models, dim = weights.shape
    n_rows = -(-n_models * (1 + dim) // SUMS_PER_ROW)
    names = [f"t{i}" for i in range(SUMS_PER_ROW)]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The counts of all models, then their gradients.
        totals = np.zeros(n_rows * SUMS_PER_ROW)
        counts, sums = totals[:n_models], totals[n_models : n_models * (1 + dim)].reshape(n_models, dim)
        for block in _blocks(batches):
            rows, cols = _places(block)
            for j in range(n_models):
                residual = residuals(loss, _margins(block, rows, cols, weights[j]), block["label"])
                used = np.ones(len(residual), bool) if left_out is None else block["fold"] != left_out[j]
                counts[j] += used.sum()
                np.add.at(sums[j], cols, np.where(used, residual, 0.0)[rows] * block["values"])
        table = totals.reshape(n_rows, SUMS_PER_ROW)
        slots = np.flatnonzero(table.any(axis=1))
        yield pa.record_batch({"slot": slots} | {name: table[slots, i] for i, name in enumerate(names)})

    inputs = [c for c in examples.columns if c in _PACKED]
    cores = examples.sparkSession.sparkContext.defaultParallelism
    schema = "slot bigint, " + ", ".join(f"{name} double" for name in names)
    partials = examples.select(*inputs).coalesce(cores).mapInArrow(partial, schema)
    found = partials.groupBy("slot").agg({name: "sum" for name in names}).toArrow()
    totals, slots = np.zeros((n_rows, SUMS_PER_ROW)), found.column("slot").to_numpy()
    for i, name in enumerate(names):
        totals[slots, i] = found.column(f"sum({name})").to_numpy()
    totals = totals.ravel()
    return totals[:n_models], totals[n_models : n_models * (1 + dim)].reshape(n_models, dim)


def margins(examples: DataFrame, weights: np.ndarray) -> DataFrame:
    """``(label, margin)`` of every example, plain or in blocks, under one weight vector."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            yield pa.record_batch({"label": block["label"], "margin": _margins(block, *_places(block), weights)})

    inputs = [c for c in examples.columns if c in _PACKED]
    return examples.select(*inputs).mapInArrow(score, "label double, margin double")


def held_out_margins(examples: DataFrame, weights: np.ndarray, left_out: np.ndarray) -> DataFrame:
    """``(model, label, margin)`` of the examples in the fold ``left_out[j]`` of each model ``j``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            rows, cols = _places(block)
            for j, fold in enumerate(left_out):
                held = block["fold"] == fold
                yield pa.record_batch({
                    "model": np.full(held.sum(), j, np.int32),
                    "label": block["label"][held],
                    "margin": _margins(block, rows, cols, weights[j])[held],
                })

    inputs = [c for c in examples.columns if c in _PACKED]
    return examples.select(*inputs).mapInArrow(score, "model int, label double, margin double")
