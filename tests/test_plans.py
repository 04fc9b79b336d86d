"""The physical plans keep the shapes the design relies on."""

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from gradwell.plans import descent, gradients
from gradwell.plans.descent import DescentSettings


def _examples(spark, n=40):
    rows = [("p", k, float(k % 2), [k % 7, 7 + k % 5], [1.0, 0.5]) for k in range(n)]
    df = spark.createDataFrame(rows, "path string, pos bigint, label double, i array<int>, v array<double>")
    return df.select("path", "pos", "label", F.struct(F.lit(12).alias("size"), F.col("i").alias("indices"),
                                                         F.col("v").alias("values")).alias("features"))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_training_step_sums_partitions_before_its_only_shuffle(spark, monkeypatch):
    plans = []
    collect = DataFrame.toArrow
    monkeypatch.setattr(DataFrame, "toArrow", lambda df: plans.append(_plan(df)) or collect(df))
    cores = spark.sparkContext.defaultParallelism
    ts = descent.prepare(_examples(spark), None, partitions=5 * cores)
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        descent.vector_step(ts, np.zeros(ts.dim), DescentSettings().normalized(), 0.1, 1)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        ts.release()
    plan = plans[0]
    assert plan.count("Exchange hashpartitioning(slot") == 1
    assert plan.count("Exchange") == 1
    # One task a core sums many cached partitions, so the partial sums follow the cores.
    order = [plan.index(part) for part in ("Exchange", "MapInArrow", f"Coalesce {cores}", "InMemoryTableScan")]
    assert order == sorted(order)
    assert "partial_sum" in plan


def test_wide_models_fall_back_to_a_shuffle_join(spark):
    ts = descent.prepare(_examples(spark), None)
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        settings = DescentSettings(max_broadcast_weights=0).normalized()
        plan = _plan(descent.table_step(ts, descent.zero_weights(spark, ts.dim), settings, 0.1, ts.n_examples, 1))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        ts.release()
    assert "BroadcastExchange" not in plan
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan


def test_packed_blocks_give_the_sums_of_plain_examples(spark, monkeypatch):
    monkeypatch.setattr(gradients, "BLOCK_ENTRIES", 3)
    rows = [(float(k % 2), list(range(k % 4)), [0.5 * k] * (k % 4)) for k in range(30)]  # some have no entries
    examples = spark.createDataFrame(rows, "label double, indices array<int>, values array<double>").coalesce(2)
    blocks, weights = gradients.example_blocks(examples), np.arange(8.0).reshape(2, 4) / 10
    assert 10 < blocks.count() < 30
    for got, plain in zip(gradients.gradient_sums(blocks, weights, "logistic"),
                          gradients.gradient_sums(examples, weights, "logistic")):
        assert np.allclose(got, plain, atol=1e-12)
    scored = [sorted(map(tuple, gradients.margins(e, weights[1]).collect())) for e in (blocks, examples)]
    assert scored[0] == scored[1] and len(scored[0]) == 30


def test_every_task_of_a_step_gets_as_many_partitions(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(descent, "layout_partitions", lambda *_: cores + 1)
    ts = descent.prepare(_examples(spark), None)
    try:
        assert ts.partitions == 2 * cores == ts.blocks.rdd.getNumPartitions()
    finally:
        ts.release()


def test_a_leg_is_scored_without_a_row_for_every_entry(spark):
    ts = descent.prepare(_examples(spark), None)
    try:
        plan = _plan(descent.example_margins(ts, descent.zero_weights(spark, ts.dim), 1000))
    finally:
        ts.release()
    assert "MapInArrow" in plan and "Join" not in plan and "Generate" not in plan


def test_a_block_without_any_entry_has_margins_of_zero(spark):
    examples = spark.createDataFrame([(1.0, [], [])], "label double, indices array<int>, values array<double>")
    scored = gradients.margins(gradients.example_blocks(examples), np.ones(3)).selectExpr("label + margin").collect()
    assert [r[0] for r in scored] == [1.0]
