"""Choosing the penalty of the logistic model by cross-validation."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradwell.functions.losses import logistic_loss, predicted_class, updated_weights
from gradwell.plans.descent import DescentSettings, TrainingSet, check_labels, example_margins, prepare, train
from gradwell.plans.gradients import gradient_sums, held_out_margins

REPORT_SCHEMA = "reg_param double, n_examples bigint, loss double, error double, best boolean"


def _trained_together(ts: TrainingSet, settings: DescentSettings, penalty: np.ndarray,
                      left_out: np.ndarray) -> np.ndarray:
    """Weights ``[model, feature]`` of models with their own penalties, each trained without its fold.

    The models share every pass over the examples.
    """
    weights = np.zeros((len(left_out), ts.dim))
    for t in range(1, settings.iterations + 1):
        counts, sums = gradient_sums(ts.blocks, weights, "logistic", left_out)
        # A model without any training example keeps its zeros.
        mean = sums / np.maximum(counts, 1.0)[:, None]
        weights = updated_weights(weights, mean, settings.step_size / math.sqrt(t), penalty[:, None], "L2")
    return weights


def _scored_in_groups(ts: TrainingSet, settings: DescentSettings, reg_params: list[float],
                      folds: int) -> Iterator[DataFrame]:
    """Held-out margins of the models, of as many at a time as ``max_broadcast_weights`` allows.

    A pass and a report carry the weights of one group only, however many models there are.
    """
    setting, left_out = np.repeat(np.arange(len(reg_params)), folds), np.tile(np.arange(folds), len(reg_params))
    size = max(1, settings.max_broadcast_weights // max(1, ts.dim))
    for start in range(0, len(left_out), size):
        group, out = setting[start : start + size], left_out[start : start + size]
        weights = _trained_together(ts, settings, np.array(reg_params, float)[group], out)
        numbers = F.array(*[F.lit(int(s)) for s in group])
        yield held_out_margins(ts.blocks, weights, out).select(numbers[F.col("model")].alias("setting"), "label", "margin")


def _trained_apart(ts: TrainingSet, settings: DescentSettings, reg_params: list[float],
                   folds: int) -> Iterator[DataFrame]:
    """Held-out margins of models whose weights are too wide for a vector, one model after the other."""
    for s, reg_param in enumerate(reg_params):
        for fold in range(folds):
            rest = ts.examples.filter(F.col("fold") != fold)
            part = replace(ts, examples=rest, n_examples=rest.count())
            weights = train(part, replace(settings, reg_param=reg_param))
            inside = replace(ts, examples=ts.examples.filter(F.col("fold") == fold))
            margins = example_margins(inside, weights, settings.max_broadcast_weights)
            yield margins.select(F.lit(s).alias("setting"), "label", "margin")


def cross_validate_logistic(spark: SparkSession, examples: DataFrame, reg_params: list[float], folds: int,
                            settings: DescentSettings) -> DataFrame:
    """One row ``(reg_param, n_examples, loss, error, best)`` for each L2 strength.

    ``examples`` have a ``fold`` from 0 to ``folds - 1``.  Every example is scored once
    for each strength, by the model trained without its fold.  ``best`` marks the
    lowest mean logistic loss, and of equal ones the smallest strength.  Without
    examples the loss and the error are null and no strength is best.
    """
    settings = replace(settings, loss="logistic", penalty="L2", num_legs=1, fraction=1.0).normalized()
    ts = prepare(examples, None)
    try:
        check_labels(ts, "logistic")
        scored = _scored_in_groups if ts.dim <= settings.max_broadcast_weights else _trained_apart
        wrong = predicted_class(F.col("margin")) != F.col("label")
        sums = np.zeros((len(reg_params), 3))
        for part in scored(ts, settings, reg_params, folds):
            found = part.groupBy("setting").agg(
                F.count(F.lit(1)), F.sum(logistic_loss(F.col("margin"), F.col("label"))), F.count_if(wrong)
            )
            for setting, *totals in found.collect():
                sums[setting] += totals
        reports = {s: (int(n), float(loss / n), float(errors / n)) for s, (n, loss, errors) in enumerate(sums) if n}
    finally:
        ts.release()
    best = min(reports, key=lambda s: (reports[s][1], reg_params[s]), default=None)
    rows = [(float(p), *reports.get(s, (0, None, None)), s == best) for s, p in enumerate(reg_params)]
    return spark.createDataFrame(rows, REPORT_SCHEMA)
