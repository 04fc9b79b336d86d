"""Whole linear-model jobs: read a dataset, train by gradient descent, report.

Datasets are named by a path prefix: one under ``entry/`` is an EntryList pair
of coordinate files, anything else is LIBSVM.  Training sets are laid out and
persisted once per job (and once per dataset in a grid of runs), then every
iteration and every metric pass reuses them.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradwell.operators.scoring import classifier_report, hinge_report
from gradwell.plans.descent import (
    DescentSettings,
    LabelError,
    Schedule,
    TrainingSet,
    WeightStore,
    check_labels,
    dense_weights,
    example_margins,
    prepare,
    train,
    train_legs,
)
from gradwell.commit_log import CommitLog
from gradwell.sources.entrylist import read_entrylist_dataset
from gradwell.sources.libsvm import read_libsvm_dataset

LOG = logging.getLogger(__name__)


@dataclass
class Dataset:
    examples: DataFrame  # path, pos, label, features
    dim: int | None


def read_dataset(libsvm_lines: DataFrame | None, entry_lines: DataFrame | None, prefix: str,
                 sized: bool = False) -> Dataset:
    """Examples of the dataset under ``prefix``, keyed by ``(path, pos)``.

    For LIBSVM input the dimension is left to the training layout (``dim``
    None) unless ``sized`` asks for it, which costs one more pass over the
    input.  EntryList dimensions count rows without labels, so they are always
    taken from the feature entries.
    """
    if prefix.startswith("entry/"):
        examples, dim = read_entrylist_dataset(entry_lines, prefix)
        return Dataset(examples.select("path", "pos", "label", "features"), dim)
    ds = read_libsvm_dataset(libsvm_lines, prefix, sized=sized)
    return Dataset(ds.examples, ds.dim)


def fit_weights(dataset: Dataset, settings: DescentSettings, copies: int = 1,
                initial: DataFrame | None = None, dim: int | None = None) -> DataFrame:
    """Train on ``dataset`` and return the dense final weights ``(col_id, weight)``."""
    ts = prepare(dataset.examples, dim if dim is not None else dataset.dim, copies=copies)
    try:
        return train(ts, settings, initial)
    finally:
        ts.release()


def warm_start_weights(spark: SparkSession, stored: DataFrame, dim: int) -> DataFrame:
    """Dense starting weights from a stored model (absent indices start at 0)."""
    return dense_weights(spark, stored, dim)


def legs_table(dataset: Dataset, settings: DescentSettings) -> DataFrame:
    """``(leg, end_iteration, col_id, weight)`` for every kept leg of staged training."""
    ts = prepare(dataset.examples, dataset.dim)
    store = WeightStore(ts.spark, ts.dim)
    parts = []
    try:
        for result in train_legs(ts, settings, store=store):
            parts.append(
                result.weights.select(
                    F.lit(result.leg).alias("leg"), F.lit(result.end_iteration).alias("end_iteration"), "col_id", "weight"
                )
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
    finally:
        ts.release()
    # The leg tables stay in the shared folder as the job's output.
    return out


def leg_metrics(ts: TrainingSet, settings: DescentSettings) -> list[dict]:
    """Train staged logistic regression on ``ts`` and return one metrics dict per leg."""
    settings = settings.normalized()
    store = WeightStore(ts.spark, ts.dim)
    rows = []
    try:
        for result in train_legs(ts, settings, store=store):
            scored = example_margins(ts, result.weights, settings.max_broadcast_weights)
            report = classifier_report(scored, result.weights, settings.penalty, settings.reg_param).first()
            rows.append(
                {
                    "leg": result.leg,
                    "end_iteration": result.end_iteration,
                    "n_examples": ts.n_examples,
                    "error": report["error"],
                    "loss": report["loss"],
                    "objective": report["objective"],
                }
            )
    finally:
        store.close()
    return rows


LEG_METRICS_SCHEMA = "leg int, end_iteration int, n_examples bigint, error double, loss double, objective double"


def logistic_experiment(spark: SparkSession, dataset: Dataset, settings: DescentSettings,
                        copies: int = 1) -> DataFrame:
    """Learning curve of staged logistic training: one metrics row per leg.

    The replicated examples are laid out and persisted once and reused by
    every leg and metrics pass.
    """
    settings = replace(settings, loss="logistic").normalized()
    ts = prepare(dataset.examples, dataset.dim, copies=copies)
    try:
        rows = leg_metrics(ts, settings)
    finally:
        ts.release()
    return spark.createDataFrame(rows, LEG_METRICS_SCHEMA)


def regression_report(ts: TrainingSet, weights: DataFrame, reg_param: float,
                      max_broadcast_weights: int, copies: int = 1) -> dict:
    """n_examples, nnz, se, mse and the reported objective ``0.5 se + lambda |w|_1``.

    Every example counts ``copies`` times.
    """
    scored = example_margins(ts, weights, max_broadcast_weights)
    err = F.col("margin") - F.col("label")
    fit = scored.agg(F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("se")).first()
    w = weights.agg(F.count_if(F.col("weight") != 0).alias("nnz"), F.sum(F.abs("weight")).alias("l1")).first()
    se = float(fit["se"] or 0.0) * copies
    n = int(fit["n"]) * copies
    return {
        "n_examples": n,
        "nnz": int(w["nnz"]),
        "se": se,
        "mse": se / n if n else None,
        "objective": 0.5 * se + float(reg_param) * float(w["l1"] or 0.0),
    }


def regression_experiment(spark: SparkSession, dataset: Dataset, settings: DescentSettings) -> DataFrame:
    """One row ``(n_examples, nnz, se, mse, objective)`` after least-squares training."""
    settings = replace(settings, loss="squared").normalized()
    ts = prepare(dataset.examples, dataset.dim)
    store = WeightStore(spark, ts.dim)
    try:
        weights = train(ts, settings, store=store)
        row = regression_report(ts, weights, settings.reg_param, settings.max_broadcast_weights)
    finally:
        ts.release()
        store.close()
    return spark.createDataFrame([row], "n_examples bigint, nnz bigint, se double, mse double, objective double")


def svm_experiment(spark: SparkSession, dataset: Dataset, settings: DescentSettings) -> DataFrame:
    """One row ``(n_examples, nnz, error, hinge)`` after hinge-loss training."""
    settings = replace(settings, loss="hinge").normalized()
    ts = prepare(dataset.examples, dataset.dim)
    store = WeightStore(spark, ts.dim)
    try:
        weights = train(ts, settings, store=store)
        scored = example_margins(ts, weights, settings.max_broadcast_weights)
        rep = hinge_report(scored).first()
        nnz = weights.agg(F.count_if(F.col("weight") != 0)).first()[0]
    finally:
        ts.release()
        store.close()
    return spark.createDataFrame(
        [(int(rep["n_examples"]), int(nnz), rep["error"], rep["hinge"])],
        "n_examples bigint, nnz bigint, error double, hinge double",
    )


def svm_legs(spark: SparkSession, dataset: Dataset, settings: DescentSettings) -> DataFrame:
    """Learning curve of staged hinge-loss training: ``(leg, end_iteration, n_examples, error, hinge)``."""
    settings = replace(settings, loss="hinge").normalized()
    ts = prepare(dataset.examples, dataset.dim)
    store = WeightStore(spark, ts.dim)
    rows = []
    try:
        for result in train_legs(ts, settings, store=store):
            rep = hinge_report(example_margins(ts, result.weights, settings.max_broadcast_weights)).first()
            rows.append((result.leg, result.end_iteration, ts.n_examples, rep["error"], rep["hinge"]))
    finally:
        ts.release()
        store.close()
    return spark.createDataFrame(rows, "leg int, end_iteration int, n_examples bigint, error double, hinge double")


def _is_bad_input(error: Exception) -> bool:
    """Whether a run failed on its settings or its lines, and not on the cluster."""
    return isinstance(error, ValueError) or "USER_RAISED_EXCEPTION" in str(error)


GRID_SCHEMA = (
    "run_id int, leg int, end_iteration int, n_examples bigint, error double, loss double, "
    "objective double, mse double, status string"
)


def run_training_grid(spark: SparkSession, runs: DataFrame, libsvm_lines: DataFrame,
                      entry_lines: DataFrame) -> DataFrame:
    """Train every configured run and collect its per-leg metrics.

    ``runs`` is a small settings table (one row per run), so it is read on the
    driver.  Each dataset is parsed and laid out once and shared by all its runs.
    Copies of the examples change neither the mean gradient nor the sample, so
    they only multiply the counts and sums that are reported.  A run whose labels
    its loss rejects gets one ``rejected`` row, a run with malformed lines or
    unusable settings one ``failed`` row with its cause in the log, and the others
    continue.  Any other failure, such as a lost cluster, ends the grid.
    """
    configs = sorted(runs.collect(), key=lambda r: r["run_id"])
    layouts: dict[str, TrainingSet] = {}
    rows: list[tuple] = []
    try:
        for cfg in configs:
            try:
                prefix = cfg["dataset"]
                copies = int(cfg["num_dups"])
                if copies < 1:
                    raise ValueError(f"copies must be at least 1, got {copies}")
                if prefix not in layouts:
                    dataset = read_dataset(libsvm_lines, entry_lines, prefix)
                    layouts[prefix] = prepare(dataset.examples, dataset.dim)
                settings = DescentSettings(
                    loss=cfg["loss"],
                    penalty=cfg["reg_type"],
                    reg_param=cfg["reg_param"],
                    step_size=cfg["step_size"],
                    iterations=cfg["num_iterations"],
                    num_legs=cfg["num_legs"],
                    fraction=cfg["minibatch_fraction"],
                    seed=cfg["seed"],
                ).normalized()
                rows.extend(_grid_rows(cfg["run_id"], layouts[prefix], settings, copies))
            except Exception as error:
                if not _is_bad_input(error):
                    raise
                LOG.warning("run %s failed: %s", cfg["run_id"], error)
                rows.append((cfg["run_id"], 0, None, None, None, None, None, None, "failed"))
    finally:
        for ts in layouts.values():
            ts.release()
    return spark.createDataFrame(rows, GRID_SCHEMA)


def _grid_rows(run_id: int, ts: TrainingSet, settings: DescentSettings, copies: int) -> list[tuple]:
    n_examples = ts.n_examples * copies
    try:
        check_labels(ts, settings.loss)
    except LabelError:
        return [(run_id, 0, None, None, None, None, None, None, "rejected")]
    out = []
    store = WeightStore(ts.spark, ts.dim)
    try:
        for result in train_legs(ts, settings, store=store):
            scored = example_margins(ts, result.weights, settings.max_broadcast_weights)
            if settings.loss == "logistic":
                rep = classifier_report(scored, result.weights, settings.penalty, settings.reg_param).first()
                out.append((run_id, result.leg, result.end_iteration, n_examples, rep["error"], rep["loss"],
                            rep["objective"], None, "ok"))
            elif settings.loss == "hinge":
                rep = hinge_report(scored).first()
                out.append((run_id, result.leg, result.end_iteration, n_examples, rep["error"], None, None, None,
                            "ok"))
            else:
                rep = regression_report(ts, result.weights, settings.reg_param, settings.max_broadcast_weights, copies)
                out.append((run_id, result.leg, result.end_iteration, n_examples, None, None, rep["objective"],
                            rep["mse"], "ok"))
    finally:
        store.close()
    return out


def resume_logistic_legs(spark: SparkSession, dataset: Dataset, settings: DescentSettings,
                         output: str) -> DataFrame:
    """Staged logistic training that can be stopped and restarted at ``output``.

    Each completed leg's weights are committed to a ``CommitLog`` at ``output``
    under the leg number: written to a fresh folder, then recorded by a marker
    created atomically, so a leg is either recorded whole or not at all and
    nothing is overwritten.  A restart with the same settings starts from the
    last committed leg's weights and trains only the legs after it.  Returns
    ``(leg, end_iteration, col_id, weight)`` for all committed legs.
    """
    settings = replace(settings, loss="logistic").normalized()
    log = CommitLog(spark, output)
    done = log.latest()
    last_leg = Schedule.of(settings.iterations, settings.num_legs).legs[-1][0]
    if done < last_leg:
        _train_remaining_legs(spark, dataset, settings, log, done)
    return log.read("weights").select(
        F.col("leg").cast("int").alias("leg"), F.col("end_iteration").cast("int"), "col_id", "weight"
    )


def _train_remaining_legs(spark: SparkSession, dataset: Dataset, settings: DescentSettings, log: CommitLog,
                          done: int) -> None:
    initial = log.read("weights", [done]).select("col_id", "weight") if done >= 0 else None
    ts = prepare(dataset.examples, dataset.dim)
    store = WeightStore(spark, ts.dim)
    try:
        for result in train_legs(ts, settings, initial=initial, start_leg=done + 1, store=store):
            log.commit(result.leg, {"weights": result.weights.select(
                F.lit(result.leg).alias("leg"), F.lit(result.end_iteration).alias("end_iteration"), "col_id", "weight"
            )})
    finally:
        ts.release()
        store.close()
