import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradwell.plans import descent
from gradwell.plans.descent import DescentSettings, Schedule

# Four small examples with 3 features: (indices, values, class label, regression label).
ROWS = [([0, 2], [1.0, 2.0], 1.0, 3.0), ([1], [1.0], 0.0, -1.0), ([0, 1], [1.0, 1.0], 1.0, 1.0), ([1, 2], [2.0, 1.0], 0.0, -1.0)]


def _examples(spark, regression=False, rows=ROWS, dim=3):
    data = [("f", i, r[3] if regression else r[2], r[0], r[1]) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, "path string, pos bigint, label double, i array<int>, v array<double>")
    return df.select("path", "pos", "label", F.struct(F.lit(dim).alias("size"), F.col("i").alias("indices"),
                                                         F.col("v").alias("values")).alias("features"))


def _weights(df):
    return [r.weight for r in df.orderBy("col_id").collect()]


def _numpy_descent(rows, loss, penalty, lam, step, iters, dim=3, regression=False, start=None, base=0):
    x = np.zeros((len(rows), dim))
    for k, r in enumerate(rows):
        x[k, r[0]] = r[1]
    y = np.array([r[3] if regression else r[2] for r in rows])
    w = np.zeros(dim) if start is None else np.array(start, dtype=float)
    for t in range(1, iters + 1):
        m = x @ w
        if loss == "logistic":
            r = 1 / (1 + np.exp(-m)) - y
        elif loss == "squared":
            r = 2 * (m - y)
        else:
            s = 2 * y - 1
            r = np.where(s * m < 1, -s, 0.0)
        g = (r[:, None] * x).mean(axis=0)
        eta = step / math.sqrt(base + 1) / math.sqrt(t)
        if penalty == "NONE":
            w = w - eta * g
        elif penalty == "L2":
            w = (1 - eta * lam) * w - eta * g
        else:
            v = w - eta * g
            w = np.sign(v) * np.maximum(0, np.abs(v) - eta * lam)
    return w


GOLDEN = [
    ("squared", 0.1, "NONE", 0.2, [0.393878, -0.232521, 0.457630]),
    ("squared", 0.1, "L1", 0.2, [0.353002, -0.191807, 0.419894]),
    ("squared", 0.1, "L2", 0.2, [0.387793, -0.229070, 0.450391]),
    ("logistic", 1.0, "NONE", 0.1, [0.521928, -0.473809, 0.225508]),
    ("logistic", 1.0, "L1", 0.1, [0.321563, -0.275174, 0.043274]),
    ("logistic", 1.0, "L2", 0.1, [0.482989, -0.437422, 0.207745]),
    ("hinge", 1.0, "NONE", 0.1, [0.965452, -0.853553, 0.361898]),
    ("hinge", 1.0, "L1", 0.1, [0.769445, -0.625108, 0.198331]),
    ("hinge", 1.0, "L2", 0.1, [0.893064, -0.770959, 0.341014]),
]


@pytest.fixture(scope="module")
def sets(spark):
    cls = descent.prepare(_examples(spark), 3)
    reg = descent.prepare(_examples(spark, regression=True), 3)
    yield cls, reg
    cls.release()
    reg.release()


@pytest.mark.parametrize("loss,step,penalty,lam,expected", GOLDEN)
def test_three_steps_match_golden_weights(sets, loss, step, penalty, lam, expected):
    ts = sets[1] if loss == "squared" else sets[0]
    w = _weights(descent.train(ts, DescentSettings(loss, penalty, lam, step, 3)))
    assert w == pytest.approx(expected, abs=1e-6)
    brute = _numpy_descent(ROWS, loss, penalty, lam, step, 3, regression=loss == "squared")
    assert w == pytest.approx(list(brute), abs=1e-12)


def test_legs_change_the_model(sets):
    one = _weights(descent.train(sets[0], DescentSettings("logistic", "L2", 0.1, 1.0, 4, num_legs=1)))
    two = _weights(descent.train(sets[0], DescentSettings("logistic", "L2", 0.1, 1.0, 4, num_legs=2)))
    assert one == pytest.approx([0.556086, -0.488306, 0.227305], abs=1e-6)
    assert two == pytest.approx([0.542672, -0.478969, 0.223716], abs=1e-6)


def test_schedule_skips_empty_legs():
    assert Schedule.of(5, 4).legs == [(0, 0, 2), (1, 2, 4), (2, 4, 5)]
    assert Schedule.of(100, 1).legs == [(0, 0, 100)]


def test_full_batch_weights_do_not_change_under_replication(spark, sets):
    rep = descent.prepare(_examples(spark), 3, copies=3)
    assert rep.n_examples == 12
    a = _weights(descent.train(sets[0], DescentSettings("logistic", "L2", 0.1, 1.0, 5)))
    b = _weights(descent.train(rep, DescentSettings("logistic", "L2", 0.1, 1.0, 5)))
    rep.release()
    assert a == pytest.approx(b, abs=1e-12)


def test_full_fraction_equals_full_batch(sets):
    a = _weights(descent.train(sets[0], DescentSettings("logistic", "L2", 0.1, 1.0, 4)))
    b = _weights(descent.train(sets[0], DescentSettings("logistic", "L2", 0.1, 1.0, 4, fraction=1.0, seed=7)))
    assert a == b


def test_minibatch_matches_brute_force_on_the_same_samples(spark, sets):
    import hashlib

    settings = DescentSettings("logistic", "L2", 0.1, 1.0, 6, fraction=0.5, seed=3)
    w = _weights(descent.train(sets[0], settings))
    # Recompute the samples by the documented rule and run the same steps densely.
    x = np.zeros((4, 3))
    for k, r in enumerate(ROWS):
        x[k, r[0]] = r[1]
    y = np.array([r[2] for r in ROWS])
    ref = np.zeros(3)
    for t in range(1, 7):
        keep = [int(hashlib.md5(f"3:{t}:f:{k}".encode()).hexdigest()[:8], 16) < 0.5 * 2**32 for k in range(4)]
        if not any(keep):
            continue
        xs, ys = x[keep], y[keep]
        g = ((1 / (1 + np.exp(-(xs @ ref))) - ys)[:, None] * xs).mean(axis=0)
        eta = 1.0 / math.sqrt(t)
        ref = (1 - eta * 0.1) * ref - eta * g
    assert w == pytest.approx(list(ref), abs=1e-12)


def test_examples_without_entries_count(spark):
    rows = ROWS + [([], [], 0.0, 0.0)]
    ts = descent.prepare(_examples(spark, rows=rows), 3)
    w = _weights(descent.train(ts, DescentSettings("logistic", "NONE", 0.0, 1.0, 3)))
    ts.release()
    assert w == pytest.approx(list(_numpy_descent(rows, "logistic", "NONE", 0.0, 1.0, 3)), abs=1e-12)


def test_large_l1_penalty_zeroes_every_weight(sets):
    w = _weights(descent.train(sets[0], DescentSettings("logistic", "L1", 100.0, 1.0, 3)))
    assert w == [0.0, 0.0, 0.0]


def test_logistic_rejects_labels_other_than_zero_and_one(spark):
    ts = descent.prepare(_examples(spark, regression=True), 3)
    with pytest.raises(descent.LabelError):
        descent.train(ts, DescentSettings("logistic", "L2", 0.1, 1.0, 1))
    ts.release()


def test_warm_start_continues_from_given_weights(spark, sets):
    start = spark.createDataFrame([(0, 0.5), (2, -0.25)], "col_id int, weight double")
    initial = descent.dense_weights(spark, start, 3)
    w = _weights(descent.train(sets[0], DescentSettings("logistic", "L2", 0.1, 1.0, 2), initial))
    ref = _numpy_descent(ROWS, "logistic", "L2", 0.1, 1.0, 2, start=[0.5, 0.0, -0.25])
    assert w == pytest.approx(list(ref), abs=1e-12)


def test_no_broadcast_path_gives_the_same_weights(sets):
    a = _weights(descent.train(sets[0], DescentSettings("logistic", "L2", 0.1, 1.0, 2)))
    b = _weights(descent.train(sets[0], DescentSettings("logistic", "L2", 0.1, 1.0, 2, max_broadcast_weights=0)))
    assert a == pytest.approx(b, abs=1e-15)
