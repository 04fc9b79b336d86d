"""Running totals, and the intervals and summaries that read them."""

import datetime as dt
import random

import numpy as np
import pytest

from gradwell.operators.activity import active_user_trend, daily_summaries
from gradwell.operators.intervals import difference_interval
from gradwell.operators.running import totals_before


def test_totals_cross_the_ranges_of_a_hot_key(spark):
    rng = random.Random(4)
    rows = [(0 if rng.random() < 0.9 else rng.randrange(5), at, rng.randrange(10)) for at in range(3000)]
    sums, expected = {}, set()
    for key, at, n in rows:
        expected.add((key, at, n, sums.get(key, 0)))
        sums[key] = sums.get(key, 0) + n
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "key int, at int, n bigint").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert {tuple(r) for r in totals_before(df, ["key"], ["at"], ["n"]).collect()} == expected
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def auc(label, score):
    wins = (score[label == 1][:, None] > score[label == 0]) + 0.5 * (score[label == 1][:, None] == score[label == 0])
    return wins.mean()


def test_interval_is_that_of_repeated_draws(spark):
    rng = np.random.default_rng(5)
    label = (rng.random(500) < 0.4).astype(float)
    a, b = (np.round(strength * label + rng.normal(size=500) - 0.4, 1) for strength in (1.2, 0.8))
    rows = [("p", i, *map(float, r)) for i, r in enumerate(zip(label, a, b))]
    scored = spark.createDataFrame(rows, "path string, pos bigint, label double, a double, b double")
    found = {r.metric: r for r in difference_interval(scored).collect()}
    error = lambda y, s: ((s > 0) != y).mean()
    for name, measure in (("error", error), ("auc", auc)):
        draws = []
        for _ in range(1500):
            i = rng.integers(0, 500, 500)
            draws.append(measure(label[i], a[i]) - measure(label[i], b[i]))
        low, high = np.percentile(draws, [2.5, 97.5])
        r = found[name]
        assert r.value_a == pytest.approx(measure(label, a)) and r.value_b == pytest.approx(measure(label, b))
        assert r.difference == pytest.approx(r.value_a - r.value_b)
        assert abs(r.lower - low) < 0.15 * (high - low) and abs(r.upper - high) < 0.15 * (high - low)
    one_class = {r.metric: tuple(r)[1:] for r in difference_interval(scored.filter("label = 1")).collect()}
    assert one_class["auc"] == (None,) * 5 and None not in one_class["error"]
    same = difference_interval(scored.withColumn("b", scored.a)).collect()
    assert all((r.difference, r.lower, r.upper) == (0, 0, 0) for r in same)


def test_active_users_of_windows(spark):
    day = lambda d: dt.datetime(2026, 3, d, 23, 30, tzinfo=dt.timezone.utc)
    rows = [(1, day(1)), (2, day(1)), (1, day(2)), (3, day(5)), (3, day(5))]
    clean = spark.createDataFrame(rows, "user_id bigint, rated_at timestamp")
    found = {(r.day.day, r.window_days): (r.n_ratings, r.approx_users) for r in active_user_trend(daily_summaries(clean)).collect()}
    assert len(found) == 15
    assert found[1, 1] == found[1, 28] == (2, 2)
    assert found[2, 1] == (1, 1) and found[2, 7] == (3, 2)
    assert found[3, 1] == (0, 0) and found[5, 7] == (5, 3)
    assert active_user_trend(daily_summaries(clean.limit(0))).count() == 0


def test_point_in_time_features_move_plain_columns_only(spark):
    from gradwell.operators.history import point_in_time_features

    day = lambda n: dt.datetime(2026, 3, n)
    # Made-up ratings; the second event arrives after the third was rated.
    rows = [(1, 10, 7, 4.0, day(1), day(1)), (2, 11, 7, 2.0, day(2), day(9)), (3, 10, 7, 5.0, day(3), day(3))]
    schema = "event_id long, user_id long, item_id long, rating double, rated_at timestamp, ingested_at timestamp"
    found = point_in_time_features(spark.createDataFrame(rows, schema))
    got = {r.event_id: tuple(r)[1:] for r in found.collect()}
    assert got == {
        1: (10, 7, 4.0, day(1), 0, None, 0, None), 2: (11, 7, 2.0, day(2), 1, 4.0, 0, None), 3: (10, 7, 5.0, day(3), 1, 4.0, 1, 4.0),
    }
    # Spark sorts the rows of an aggregate that holds structs.
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()
