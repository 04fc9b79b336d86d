"""Converged linear models, as cross-checks of the fixed-step trainers.

The fixed-step trainers stop after a set number of steps; these jobs solve the
penalized problems to convergence with Spark ML's quasi-Newton solvers (L-BFGS
for the smooth L2 logistic problem, OWL-QN for the lasso), with no intercept
and unscaled features, and return dense weight tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradwell.plans.descent import dense_weights
from gradwell.session import delete_path, fresh_path
from gradwell.sources.libsvm import libsvm_text


@contextmanager
def _mirrored(examples: DataFrame, dim: int, mirrored_label: Column) -> Iterator[DataFrame]:
    """The examples as ML vectors, each with its mirror image ``(-x, mirrored_label)``.

    A mirror image has the same loss as its example, so the mean loss stays as it
    is.  The solvers give weight 0 to a feature without variance, which is wrong for
    a constant one such as a bias column; with the mirror images its mean is 0 and
    its variance is not.

    The vectors come from LIBSVM text in the shared folder, read by Spark's own
    reader, and the text is removed at the end.
    """
    spark = examples.sparkSession
    features = F.col("features")
    negated = F.struct(features["indices"].alias("indices"), F.transform(features["values"], lambda v: -v).alias("values"))
    lines = F.array(
        libsvm_text(F.col("label").cast("double"), features), libsvm_text(mirrored_label.cast("double"), negated)
    )
    path = fresh_path(spark, "optimum")
    try:
        examples.select(F.explode(lines).alias("line")).write.text(path)
        data = spark.read.format("libsvm").option("numFeatures", str(max(dim, 1))).load(path).persist()
        yield data
        data.unpersist()
    finally:
        delete_path(spark, path)


def _weights_table(spark: SparkSession, coefficients, dim: int) -> DataFrame:
    weights = coefficients.toArray()[:dim]
    used = np.flatnonzero(weights)
    stored = spark.createDataFrame(pa.table({"col_id": used.astype(np.int32), "weight": weights[used]}))
    return dense_weights(spark, stored, dim)


def logistic_l2_optimum(examples: DataFrame, dim: int, reg_param: float = 0.01,
                        max_iter: int = 500, tol: float = 1e-12) -> DataFrame:
    """Weights minimizing ``mean log loss + 0.5 * lambda * |w|^2`` (labels 0/1)."""
    spark = examples.sparkSession
    bad = examples.agg(F.count_if(~F.col("label").isin(0.0, 1.0))).first()[0]
    if bad:
        raise ValueError("logistic loss needs labels 0 or 1")
    solver = LogisticRegression(
        regParam=reg_param, elasticNetParam=0.0, fitIntercept=False, standardization=False,
        maxIter=max_iter, tol=tol, family="binomial",
    )
    with _mirrored(examples, dim, 1 - F.col("label")) as data:
        model = solver.fit(data)
    return _weights_table(spark, model.coefficients, dim)


def lasso_optimum(examples: DataFrame, dim: int, reg_param: float = 0.01,
                  max_iter: int = 1000, tol: float = 1e-12) -> DataFrame:
    """Weights minimizing ``mean (w.x - y)^2 + lambda * |w|_1``.

    Spark ML minimizes ``(1/2n) sum (w.x - y)^2 + alpha |w|_1``; halving the
    objective gives ``alpha = lambda / 2``.
    """
    spark = examples.sparkSession
    solver = LinearRegression(
        regParam=reg_param / 2.0, elasticNetParam=1.0, fitIntercept=False, standardization=False,
        maxIter=max_iter, tol=tol, solver="l-bfgs",
    )
    with _mirrored(examples, dim, -F.col("label")) as data:
        model = solver.fit(data)
    return _weights_table(spark, model.coefficients, dim)
