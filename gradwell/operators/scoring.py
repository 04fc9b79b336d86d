"""Scoring examples with linear models and the quality metrics of the jobs.

A model is a weights table ``(col_id, weight)``; indices without a row weigh 0
and there is no intercept.  The margin of an example is ``sum(weight * value)``
over its entries.  Entries are exploded next to their example, joined to the
weights and summed per example; partial aggregation on the map side collapses
an example's entries to one row before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradwell.functions.losses import hinge_loss, logistic_loss, normalize_penalty, predicted_class
from gradwell.functions.text import fail_unless
from gradwell.session import fresh_path

DEFAULT_MAX_BROADCAST_WEIGHTS = 2_000_000


def model_weights(weights_table: DataFrame, model: str) -> DataFrame:
    """The stored weights ``(col_id, weight)`` of one named model."""
    return weights_table.filter(F.col("model") == F.lit(model)).select(
        F.col("col_id").cast("int").alias("col_id"), F.col("weight").cast("double").alias("weight")
    )


def sized_side(weights: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_WEIGHTS) -> DataFrame:
    """Broadcast ``weights`` only after counting it below ``max_rows`` rows."""
    return F.broadcast(weights) if weights.count() <= max_rows else weights


def margins(examples: DataFrame, weights: DataFrame, keys: list[str] | None = None,
            max_broadcast_weights: int = DEFAULT_MAX_BROADCAST_WEIGHTS) -> DataFrame:
    """``(keys..., label, margin)``: one row per example, ``margin = w . x``.

    Examples without entries, or whose entries have no weight, score 0.
    """
    keys = list(keys or ["path", "pos"])
    zipped = F.arrays_zip(F.col("features.indices").alias("col_id"), F.col("features.values").alias("value"))
    entries = examples.select(*keys, "label", F.explode_outer(zipped).alias("_e")).select(
        *keys, "label", F.col("_e.col_id").alias("col_id"), F.col("_e.value").alias("value")
    )
    side = sized_side(weights.select("col_id", "weight"), max_broadcast_weights)
    joined = entries.join(side, "col_id", "left")
    term = F.coalesce(F.col("weight") * F.col("value"), F.lit(0.0))
    return joined.groupBy(*keys, "label").agg(F.sum(term).alias("margin"))


def predict_linear(examples: DataFrame, weights: DataFrame) -> DataFrame:
    """``(path, pos, label, prediction)`` with ``prediction = w . x``."""
    return margins(examples, weights).select("path", "pos", "label", F.col("margin").alias("prediction"))


def predict_class(examples: DataFrame, weights: DataFrame) -> DataFrame:
    """``(path, pos, label, margin, prediction)``: class 1.0 when the margin is positive."""
    return margins(examples, weights).select(
        "path", "pos", "label", "margin", predicted_class(F.col("margin")).alias("prediction")
    )


def regression_errors(predictions: DataFrame) -> DataFrame:
    """One row ``(n_examples, se, mse)`` of ``prediction`` against ``label``."""
    err = F.col("prediction") - F.col("label")
    return predictions.agg(
        F.count(F.lit(1)).alias("n_examples"), F.sum(err * err).alias("se")
    ).select("n_examples", "se", (F.col("se") / F.col("n_examples")).alias("mse"))


def _one_row(parts: list[DataFrame], names: list[str]) -> DataFrame:
    """Union per-source partial columns and sum them into one row (no join needed)."""
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.agg(*[F.sum(n).alias(n) for n in names])


def _zeros(names: list[str], keep: dict[str, Column]) -> list[Column]:
    return [keep[n].alias(n) if n in keep else F.lit(None).cast("double").alias(n) for n in names]


def regression_objective(predictions: DataFrame, weights: DataFrame, reg_param: float = 0.01) -> DataFrame:
    """One row ``objective = 0.5 * se + reg_param * sum(|weight|)``.

    The L1 norm and the sum are used whatever penalty trained the model, as the
    original report does; it is not the quantity gradient descent minimizes.
    """
    names = ["se", "l1"]
    err = F.col("prediction") - F.col("label")
    parts = [
        predictions.select(_zeros(names, {"se": err * err})),
        weights.select(_zeros(names, {"l1": F.abs("weight")})),
    ]
    return _one_row(parts, names).select(
        (F.lit(0.5) * F.coalesce("se", F.lit(0.0)) + F.lit(float(reg_param)) * F.coalesce("l1", F.lit(0.0))).alias(
            "objective"
        )
    )


def classification_error(predictions: DataFrame) -> DataFrame:
    """One row ``(n_examples, error)``: share of rows whose class differs from the label."""
    return predictions.agg(
        F.count(F.lit(1)).alias("n_examples"),
        F.avg((F.col("prediction") != F.col("label")).cast("double")).alias("error"),
    )


def binary_labels_only(df: DataFrame) -> DataFrame:
    """Rows of ``df``; a label other than 0 or 1 fails the job."""
    return df.filter(
        fail_unless(
            F.col("label").isin(0.0, 1.0),
            F.concat(F.lit("label other than 0 or 1: "), F.col("label").cast("string")),
        )
    )


def logistic_loss_summary(scored: DataFrame) -> DataFrame:
    """One row ``(n_examples, loss)``: mean logistic loss of ``margin`` against 0/1 labels."""
    checked = binary_labels_only(scored)
    return checked.agg(
        F.count(F.lit(1)).alias("n_examples"),
        F.avg(logistic_loss(F.col("margin"), F.col("label"))).alias("loss"),
    )


def penalty_expr(reg_type: str, reg_param: float, l1: Column, l2_squared: Column) -> Column:
    """0, ``lambda * l1`` or ``0.5 * lambda * l2_squared``."""
    penalty = normalize_penalty(reg_type)
    if penalty == "NONE":
        return F.lit(0.0)
    if penalty == "L1":
        return F.lit(float(reg_param)) * l1
    return F.lit(0.5 * float(reg_param)) * l2_squared


def weight_stats(weights_table: DataFrame) -> DataFrame:
    """Per model: non-zero stored weights, L1 norm, squared L2 norm, largest col_id."""
    return weights_table.groupBy("model").agg(
        F.count_if(F.col("weight") != 0).alias("nnz"),
        F.sum(F.abs("weight")).cast("double").alias("l1"),
        F.sum(F.col("weight") * F.col("weight")).cast("double").alias("l2_squared"),
        F.max("col_id").cast("int").alias("max_col_id"),
    )


def reg_penalty(weights_table: DataFrame, reg_type: str = "L2", reg_param: float = 0.01) -> DataFrame:
    """Per model: the penalty of its stored weights for ``reg_type`` and ``reg_param``."""
    stats = weight_stats(weights_table)
    return stats.select("model", penalty_expr(reg_type, reg_param, F.col("l1"), F.col("l2_squared")).alias("penalty"))


def classifier_report(scored: DataFrame, weights: DataFrame, reg_type: str = "L2",
                      reg_param: float = 0.01) -> DataFrame:
    """One row ``(n_examples, error, loss, penalty, objective)`` from ``(label, margin)`` rows.

    Computed in one pass over the examples plus one over the weights; labels
    other than 0 and 1 fail the job.
    """
    names = ["n", "wrong", "loss_sum", "l1", "l2"]
    checked = binary_labels_only(scored)
    wrong = (predicted_class(F.col("margin")) != F.col("label")).cast("double")
    parts = [
        checked.select(_zeros(names, {
            "n": F.lit(1.0), "wrong": wrong, "loss_sum": logistic_loss(F.col("margin"), F.col("label"))
        })),
        weights.select(_zeros(names, {"l1": F.abs("weight"), "l2": F.col("weight") * F.col("weight")})),
    ]
    row = _one_row(parts, names)
    penalty = penalty_expr(reg_type, reg_param, F.coalesce("l1", F.lit(0.0)), F.coalesce("l2", F.lit(0.0)))
    return row.select(
        F.col("n").cast("bigint").alias("n_examples"),
        (F.col("wrong") / F.col("n")).alias("error"),
        (F.col("loss_sum") / F.col("n")).alias("loss"),
        penalty.alias("penalty"),
        (F.col("loss_sum") / F.col("n") + penalty).alias("objective"),
    )


def hinge_report(scored: DataFrame) -> DataFrame:
    """One row ``(n_examples, error, hinge)`` from ``(label, margin)`` rows."""
    checked = binary_labels_only(scored)
    wrong = (predicted_class(F.col("margin")) != F.col("label")).cast("double")
    return checked.agg(
        F.count(F.lit(1)).alias("n_examples"),
        F.avg(wrong).alias("error"),
        F.avg(hinge_loss(F.col("margin"), F.col("label"))).alias("hinge"),
    )


def compare_classifiers(scored: DataFrame, models: list[str]) -> DataFrame:
    """Per model ``(model, n_positive, n_negative, auc, error)`` from ``(model, label, margin)`` rows.

    ``auc`` is the share of pairs of a positive and a negative example in which the
    positive one scores higher, ties counting half, with scores rounded to 9
    decimals.  Equal scores become one row first.  The distinct scores are then
    dealt into ranges, and a score's rank is its rank in the range plus the
    negatives of the ranges below, so no task sorts all scores.
    """
    spark = scored.sparkSession
    positive = F.col("label") == 1.0
    counts = binary_labels_only(scored).groupBy("model", F.round("margin", 9).alias("score")).agg(
        F.count_if(positive).alias("positive"),
        F.count_if(~positive).alias("negative"),
        F.count_if(predicted_class(F.col("margin")) != F.col("label")).alias("wrong"),
    )
    path = fresh_path(spark, "score-ranges")  # written, as another run could draw other ranges
    counts.repartitionByRange("model", "score").withColumn("range", F.spark_partition_id()).write.parquet(path)
    ranges = spark.read.parquet(path)
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    below = ranges.groupBy("model", "range").agg(F.sum("negative").alias("n")).select(
        "model", "range", F.coalesce(F.sum("n").over(earlier(Window.partitionBy("model").orderBy("range"))), F.lit(0)).alias("below")
    )
    inside = F.coalesce(F.sum("negative").over(earlier(Window.partitionBy("model", "range").orderBy("score"))), F.lit(0))
    ranked = ranges.withColumn("inside", inside).join(below, ["model", "range"])
    wins = F.col("positive") * (F.col("below") + F.col("inside") + F.col("negative") / 2)
    totals = ranked.groupBy("model").agg(
        F.sum("positive").alias("n_positive"),
        F.sum("negative").alias("n_negative"),
        F.sum("wrong").alias("wrong"),
        F.sum(wins).alias("wins"),
    )
    named = spark.createDataFrame([(m,) for m in models], "model string").join(totals, "model", "left")
    pairs = F.col("n_positive").cast("double") * F.col("n_negative")
    return named.select(
        "model",
        F.coalesce("n_positive", F.lit(0)).alias("n_positive"),
        F.coalesce("n_negative", F.lit(0)).alias("n_negative"),
        F.when(pairs > 0, F.col("wins") / pairs).alias("auc"),
        (F.col("wrong") / (F.col("n_positive") + F.col("n_negative"))).alias("error"),
    )
