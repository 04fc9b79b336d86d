import math

import pytest
from pyspark.sql import functions as F

from gradwell.functions.losses import logistic_loss, predicted_class
from gradwell.operators import scoring


def _scored(spark, rows):
    return spark.createDataFrame(rows, "label double, margin double")


def test_logistic_loss_is_finite_for_large_margins(spark):
    df = _scored(spark, [(0.0, 800.0), (1.0, -800.0), (1.0, 0.0), (0.0, 0.0)])
    got = [r[0] for r in df.select(logistic_loss(F.col("margin"), F.col("label"))).collect()]
    assert got[0] == pytest.approx(800.0) and got[1] == pytest.approx(800.0)
    assert got[2] == pytest.approx(math.log(2)) and got[3] == pytest.approx(math.log(2))


def test_zero_margin_is_class_zero(spark):
    got = [r[0] for r in _scored(spark, [(0.0, 0.0), (1.0, 1e-12)]).select(predicted_class(F.col("margin"))).collect()]
    assert got == [0.0, 1.0]


def test_loss_rejects_other_labels(spark):
    with pytest.raises(Exception, match="label other than 0 or 1"):
        scoring.logistic_loss_summary(_scored(spark, [(-1.0, 0.5)])).collect()


def _examples(spark):
    data = [("p", 0, 1.0, [0, 2], [1.0, 2.0]), ("p", 1, 0.0, [], []), ("p", 2, 0.0, [1, 5], [3.0, 1.0])]
    df = spark.createDataFrame(data, "path string, pos bigint, label double, i array<int>, v array<double>")
    return df.select("path", "pos", "label", F.struct(F.lit(6).alias("size"), F.col("i").alias("indices"),
                                                         F.col("v").alias("values")).alias("features"))


def test_margins_treat_missing_weights_as_zero(spark):
    weights = spark.createDataFrame([(0, 0.5), (2, -1.0), (1, 0.25)], "col_id int, weight double")
    rows = {r.pos: r for r in scoring.predict_class(_examples(spark), weights).collect()}
    assert rows[0].margin == pytest.approx(-1.5) and rows[0].prediction == 0.0
    assert rows[1].margin == 0.0 and rows[1].prediction == 0.0
    assert rows[2].margin == pytest.approx(0.75) and rows[2].prediction == 1.0
    report = scoring.classifier_report(scoring.predict_class(_examples(spark), weights), weights, "L2", 0.1).first()
    losses = [math.log1p(math.exp(-1.5)) + 1.5, math.log(2), math.log1p(math.exp(0.75))]
    assert report.n_examples == 3
    assert report.error == pytest.approx(2 / 3)
    assert report.loss == pytest.approx(sum(losses) / 3)
    assert report.objective == pytest.approx(sum(losses) / 3 + 0.05 * (0.25 + 1.0 + 0.0625))


def test_regression_objective_uses_the_l1_norm(spark):
    preds = spark.createDataFrame([(1.0, 2.0), (0.0, -1.0)], "label double, prediction double")
    weights = spark.createDataFrame([(0, 0.5), (1, -2.0)], "col_id int, weight double")
    assert scoring.regression_objective(preds, weights, 0.1).first().objective == pytest.approx(0.5 * 2 + 0.25)
    err = scoring.regression_errors(preds).first()
    assert (err.n_examples, err.se, err.mse) == (2, 2.0, 1.0)


def test_penalties_per_model(spark):
    table = spark.createDataFrame([("a", 0, 1.0), ("a", 3, -2.0), ("b", 1, 0.0)], "model string, col_id int, weight double")
    stats = {r.model: r for r in scoring.weight_stats(table).collect()}
    assert (stats["a"].nnz, stats["a"].l1, stats["a"].l2_squared, stats["a"].max_col_id) == (2, 3.0, 5.0, 3)
    assert stats["b"].nnz == 0
    pen = {r.model: r.penalty for r in scoring.reg_penalty(table, " l1 ", 0.5).collect()}
    assert pen == {"a": 1.5, "b": 0.0}
    pen = {r.model: r.penalty for r in scoring.reg_penalty(table, "L2", 0.5).collect()}
    assert pen["a"] == pytest.approx(1.25)


def test_weight_sink_round_trips_exactly_in_index_order(spark, scratch):
    from gradwell.sources.weights import write_weights

    stored = spark.createDataFrame([(0, 0.1), (3, -1e-17), (4, 1 / 3), (9, 2.0)], "col_id int, weight double")
    dense = write_weights(stored, scratch, dim=6)
    assert [(r.col_id, r.weight) for r in dense.orderBy("col_id").collect()] == [
        (0, 0.1), (1, 0.0), (2, 0.0), (3, -1e-17), (4, 1 / 3), (5, 0.0)
    ]
    lines = spark.read.text(f"{scratch}/text")
    files = sorted(lines.inputFiles())
    values = [float(r.value) for f in files for r in spark.read.text(f).collect()]
    assert values == [0.1, 0.0, 0.0, -1e-17, 1 / 3, 0.0]
