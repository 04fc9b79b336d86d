"""Operators around the trained models, against plain Python or NumPy calculations."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradwell.functions.text import plain_decimal
from gradwell.operators import factors, features, scoring
from gradwell.plans import descent, linear_jobs
from gradwell.plans.descent import DescentSettings
from gradwell.sources import libsvm
from tests.conftest import lines_frame

# Made-up LIBSVM lines, one repeated and one without features.
LINES = ["1 1:1 3:1", "0 2:1", "1 1:1 2:1", "0 2:2 3:1", "1 3:1", "0", "0 2:1", "1 70001:0.00001"]


@pytest.fixture(scope="module")
def examples(spark):
    return libsvm.read_libsvm(lines_frame(spark, [("libsvm/a/part-0", line) for line in LINES]), "libsvm/a/")


def test_plain_decimals_have_no_exponent_and_read_back_exactly(spark):
    values = [0.0, 1.0, -2.5, 1e-5, -1.2345e-7, 1e7, 1.5e7, -1.23456789012e10, 1.7976931348623157e308, 5e-324, 0.1 + 0.2]
    df = spark.createDataFrame([(v,) for v in values], "v double").select("v", plain_decimal(F.col("v")).alias("text"))
    for row in df.collect():
        assert "E" not in row.text and float(row.text) == row.v


def test_written_libsvm_lines_read_back_as_the_same_examples(spark, examples, scratch):
    table = libsvm.write_libsvm_text(examples, f"{scratch}/lines")
    lines = table.select("path", "pos", "line")
    back = {r.pos: (r.label, r.features) for r in libsvm.read_libsvm(lines, "libsvm/a/").collect()}
    assert back == {r.pos: (r.label, r.features) for r in examples.collect()}
    assert sorted(r.value for r in spark.read.text(f"{scratch}/lines/text").collect()) == sorted(r.line for r in table.collect())


def test_rare_features_go_and_the_rest_are_renumbered_without_gaps(examples):
    new = features.feature_renumbering(examples, 1)
    assert sorted(map(tuple, new.collect())) == [(0, 0), (1, 1), (2, 2), (70000, 3)]
    assert {r.pos: r.features.values for r in features.renumber_features(examples, new).collect()} == {
        r.pos: r.features.values for r in examples.collect()
    }
    new = features.feature_renumbering(examples, 3)
    assert sorted(map(tuple, new.collect())) == [(1, 0), (2, 1)]
    got = features.renumber_features(examples, new).orderBy("pos").collect()
    assert [r.features.indices for r in got] == [[1], [0], [0], [0, 1], [1], [], [0], []]
    assert {r.features.size for r in got} == {2}


def test_classifiers_are_compared_by_all_pairs_with_ties_counting_half(spark):
    rng = np.random.default_rng(5)
    rows = [(m, float(rng.integers(0, 2)), float(rng.integers(-20, 20)) / 4) for m in ("a", "b") for _ in range(300)]
    scored = spark.createDataFrame(rows, "model string, label double, margin double")
    got = {r.model: r for r in scoring.compare_classifiers(scored, ["a", "b", "none"]).collect()}
    for model in ("a", "b"):
        up = np.array([s for m, y, s in rows if m == model and y == 1])
        down = np.array([s for m, y, s in rows if m == model and y == 0])
        pairs = (up[:, None] > down).mean() + (up[:, None] == down).mean() / 2
        assert got[model].auc == pytest.approx(pairs, abs=1e-12)
        assert (got[model].n_positive, got[model].n_negative) == (len(up), len(down))
        assert got[model].error == pytest.approx(((up <= 0).sum() + (down > 0).sum()) / 300)
    assert (got["none"].n_positive, got["none"].auc, got["none"].error) == (0, None, None)


def test_refreshed_user_factors_solve_the_penalized_squares(spark):
    rng = np.random.default_rng(6)
    v = rng.normal(size=(12, 3))
    items = spark.createDataFrame([(i, v[i].tolist()) for i in range(10)], "id bigint, features array<double>")
    rated = [(u, i, float(rng.integers(1, 6)) if u else 0.0) for u in range(5) for i in range(12) if (u + i) % 3]
    ratings = spark.createDataFrame(rated + [(9, 11, 4.0)], "user_id bigint, item_id bigint, rating double")
    got = {r.user_id: r for r in factors.refresh_user_factors(ratings, items, rank=3, reg_param=0.5).collect()}
    assert set(got) == set(range(5))  # user 9 rated nothing that has a vector
    for u in range(5):
        own = [(i, r) for who, i, r in rated if who == u and i < 10]
        x, y = v[[i for i, _ in own]], np.array([r for _, r in own])
        want = np.linalg.solve(x.T @ x + 0.5 * len(own) * np.eye(3), x.T @ y)
        assert got[u].n_ratings == len(own) and np.allclose(got[u].features, want)


def _descent(x, y, residual, shrink, steps, w, base=0):
    for t in range(1, steps + 1):
        eta = 1 / np.sqrt(base + 1) / np.sqrt(t)
        w = shrink(w, eta, (residual(x @ w, y)[:, None] * x).mean(0))
    return w


def _small(spark, examples):
    rows = examples.filter("not exists(features.indices, i -> i > 2)")
    x = np.zeros((rows.count(), 3))
    found = rows.orderBy("pos").collect()
    for k, r in enumerate(found):
        x[k, r.features.indices] = r.features["values"]
    return linear_jobs.Dataset(rows, 3), x, np.array([r.label for r in found])


def test_regression_report_equals_numpy(spark, examples):
    dataset, x, y = _small(spark, examples)
    lasso = lambda w, eta, g: np.sign(w - eta * g) * np.maximum(0, np.abs(w - eta * g) - eta * 0.1)
    w = _descent(x, y, lambda m, y: 2 * (m - y), lasso, 6, np.zeros(3))
    settings = DescentSettings(loss="squared", penalty="L1", reg_param=0.1, iterations=6)
    row = linear_jobs.regression_experiment(spark, dataset, settings).first()
    se = ((x @ w - y) ** 2).sum()
    assert (row.n_examples, row.nnz) == (len(y), np.count_nonzero(w))
    assert (row.se, row.mse) == (pytest.approx(se), pytest.approx(se / len(y)))
    assert row.objective == pytest.approx(0.5 * se + 0.1 * np.abs(w).sum())


def test_staged_svm_equals_numpy_and_one_leg_equals_the_single_run(spark, examples):
    dataset, x, y = _small(spark, examples)
    s, w = 2 * y - 1, np.zeros(3)
    settings = DescentSettings(loss="hinge", reg_param=0.1, iterations=5, num_legs=2)
    rows = linear_jobs.svm_legs(spark, dataset, settings).orderBy("leg").collect()
    assert [(r.leg, r.end_iteration, r.n_examples) for r in rows] == [(0, 3, len(y)), (1, 5, len(y))]
    ridge = lambda w, eta, g: (1 - eta * 0.1) * w - eta * g
    for row, (base, steps) in zip(rows, [(0, 3), (3, 2)]):
        w = _descent(x, y, lambda m, y: np.where((2 * y - 1) * m < 1, 1 - 2 * y, 0.0), ridge, steps, w, base)
        assert row.hinge == pytest.approx(np.maximum(0, 1 - s * (x @ w)).mean())
    settings.num_legs = 1
    staged = linear_jobs.svm_legs(spark, dataset, settings).first()
    single = linear_jobs.svm_experiment(spark, dataset, settings).first()
    assert (staged.error, staged.hinge) == (pytest.approx(single.error), pytest.approx(single.hinge))


def test_copies_change_only_the_count_of_examples(spark, examples):
    dataset, _, y = _small(spark, examples)
    settings = DescentSettings(iterations=4, num_legs=2)
    once, thrice = (linear_jobs.logistic_experiment(spark, dataset, settings, copies=k).orderBy("leg").collect() for k in (1, 3))
    for a, b in zip(once, thrice):
        assert b.n_examples == 3 * a.n_examples == 3 * len(y)
        assert (b.loss, b.error, b.objective) == (pytest.approx(a.loss), pytest.approx(a.error), pytest.approx(a.objective))


def test_released_training_set_removes_its_own_checkpoint(spark, examples):
    ts = descent.prepare(examples, None)
    folder = ts.checkpoint.removeprefix("file:")
    assert os.path.isdir(folder)
    ts.release()
    assert not os.path.exists(folder)
