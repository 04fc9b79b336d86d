"""Consensus training against the converged optimum."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradwell.functions.losses import logistic_loss
from gradwell.operators.scoring import margins
from gradwell.plans.consensus import consensus_logistic
from gradwell.plans.descent import LabelError
from gradwell.plans.optimum import logistic_l2_optimum


def examples(spark, rows):
    df = spark.createDataFrame([("p", k, *r) for k, r in enumerate(rows)],
                               "path string, pos bigint, label double, i array<int>, v array<double>")
    features = F.struct(F.lit(30).alias("size"), F.col("i").alias("indices"), F.col("v").alias("values"))
    return df.select("path", "pos", "label", features.alias("features"))


@pytest.fixture(scope="module")
def clicks(spark):
    rng = random.Random(1)
    rows = []
    for _ in range(400):
        cols = sorted(rng.sample(range(20), 4))
        score = sum((c % 5) - 2 for c in cols) + rng.gauss(0, 1)
        rows.append((float(score > 0), cols, [rng.choice([1.0, 2.0]) for _ in cols]))
    # Only one block knows the last feature, and one example has no features.
    return examples(spark, [*rows, (1.0, [29], [3.0]), (0.0, [], [])]).persist()


def objective(rows, weights, reg_param):
    scored = margins(rows, weights).agg(F.avg(logistic_loss(F.col("margin"), F.col("label")))).first()[0]
    return scored + reg_param / 2 * weights.agg(F.sum(F.col("weight") ** 2)).first()[0]


@pytest.mark.parametrize("blocks", [1, 5])
def test_blocks_agree_on_the_optimum(clicks, blocks):
    found = consensus_logistic(clicks, 0.05, rounds=25, blocks=blocks)
    best = objective(clicks, logistic_l2_optimum(clicks, 30, 0.05), 0.05)
    assert found.count() == 30
    assert best - 1e-9 <= objective(clicks, found, 0.05) < best + 0.002 * (np.log(2) - best)


def test_other_labels_fail_and_no_examples_give_no_weights(spark, clicks):
    with pytest.raises(LabelError):
        consensus_logistic(examples(spark, [(-1.0, [0], [1.0])]), blocks=2)
    assert consensus_logistic(clicks.limit(0), blocks=2).count() == 0
    with pytest.raises(ValueError, match="30 features"):
        consensus_logistic(clicks, blocks=2, max_dim=10)
