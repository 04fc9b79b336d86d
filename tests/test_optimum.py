import numpy as np
import pytest
from pyspark.sql import functions as F

from gradwell.plans import optimum

# Made-up examples: (indices, values, class label, regression label).
ROWS = [([0, 2], [1.0, 2.0], 1.0, 3.0), ([1], [1.0], 0.0, -1.0), ([0, 1], [1.0, 1.0], 1.0, 1.0),
        ([1, 2], [2.0, 1.0], 0.0, -1.0), ([2], [0.5], 1.0, 0.5), ([0], [1.5], 0.0, 2.0)]


# The same with a bias column: feature 3 is 1 in every example.
BIASED = [(i + [3], v + [1.0], c, r + 4) for i, v, c, r in ROWS]


def _frame(spark, regression, rows=ROWS):
    data = [("f", k, r[3] if regression else r[2], r[0], r[1]) for k, r in enumerate(rows)]
    df = spark.createDataFrame(data, "path string, pos bigint, label double, i array<int>, v array<double>")
    return df.select("path", "pos", "label", F.struct(F.lit(4).alias("size"), F.col("i").alias("indices"),
                                                         F.col("v").alias("values")).alias("features"))


def _dense(regression, rows=ROWS):
    x = np.zeros((len(rows), 4))
    for k, r in enumerate(rows):
        x[k, r[0]] = r[1]
    return x, np.array([r[3] if regression else r[2] for r in rows])


def _w(df):
    return np.array([r.weight for r in df.orderBy("col_id").collect()])


@pytest.mark.parametrize("rows", [ROWS, BIASED])
def test_logistic_optimum_has_zero_gradient(spark, rows):
    w = _w(optimum.logistic_l2_optimum(_frame(spark, False, rows), 4, 0.1))
    x, y = _dense(False, rows)
    grad = x.T @ (1 / (1 + np.exp(-(x @ w))) - y) / len(y) + 0.1 * w
    assert np.abs(grad).max() < 1e-6


@pytest.mark.parametrize("rows", [ROWS, BIASED])
def test_lasso_optimum_meets_optimality_conditions(spark, rows):
    lam = 0.5
    w = _w(optimum.lasso_optimum(_frame(spark, True, rows), 4, lam))
    x, y = _dense(True, rows)
    grad = 2 * x.T @ (x @ w - y) / len(y)
    for j in range(4):
        if abs(w[j]) > 1e-9:
            assert grad[j] + lam * np.sign(w[j]) == pytest.approx(0.0, abs=1e-5)
        else:
            assert abs(grad[j]) <= lam + 1e-5
