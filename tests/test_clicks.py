"""The online click model: quality, restarts and replays."""

import math

import pytest
from pyspark.sql import functions as F

from gradwell import jobs
from gradwell.functions.losses import logistic_loss
from gradwell.operators.scoring import margins
from gradwell.streaming.clicks import line_stream, stream_train_logistic
from tests.conftest import lines_frame


def test_one_pass_closes_much_of_the_gap(spark, sf0001):
    examples = jobs.read_libsvm(spark, sf0001)
    loss = lambda w: margins(examples, w).agg(F.avg(logistic_loss(F.col("margin"), F.col("label")))).first()[0]
    weights = jobs.stream_train_logistic(spark, sf0001)
    features = examples.select(F.explode("features.indices").alias("col_id")).distinct()
    assert sorted(r[0] for r in weights.select("col_id").collect()) == sorted(r[0] for r in features.collect())
    best = loss(jobs.logistic_l2_optimum(spark, sf0001))
    assert loss(weights) < math.log(2) - 0.2 * (math.log(2) - best)


def test_other_labels_fail_the_stream(spark, scratch):
    lines_frame(spark, [("libsvm/ctr/a", "-1 1:1")]).write.parquet(f"{scratch}/in")
    with pytest.raises(Exception, match="labels 0 or 1"):
        stream_train_logistic(line_stream(spark, f"{scratch}/in"), "libsvm/ctr/", f"{scratch}/model", f"{scratch}/checkpoint")
