import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gradwell.operators import factors

F4 = [(0, 0, 5.0), (0, 1, 3.0), (1, 0, 4.0), (1, 2, 1.0), (3, 1, 2.0), (3, 2, 5.0)]


def _ratings(spark, rows):
    data = [("r", k, u, i, float(v)) for k, (u, i, v) in enumerate(rows)]
    return spark.createDataFrame(data, "path string, pos bigint, user_id bigint, item_id bigint, rating double")


def _model(spark):
    users = spark.createDataFrame([(0, [2.0, 1.0]), (1, [2.0, 0.0]), (3, [0.0, 2.0])], "id bigint, features array<float>")
    items = spark.createDataFrame([(0, [2.0, 1.0]), (1, [1.0, 1.0]), (2, [0.0, 2.0])], "id bigint, features array<float>")
    return factors.model_from_factors(users, items, rank=2)


def test_fixed_factor_errors(spark):
    model = _model(spark)
    err = factors.rating_errors(_ratings(spark, F4), model).first()
    assert (err.n_input, err.n_scored) == (6, 6)
    assert err.se == pytest.approx(2.0) and err.rmse == pytest.approx(0.577350, abs=1e-6)
    more = _ratings(spark, F4 + [(0, 0, 3.0)])
    err = factors.rating_errors(more, model).first()
    assert err.se == pytest.approx(6.0) and err.rmse == pytest.approx(0.925820, abs=1e-6)
    pairs = factors.match_predictions(factors.predict_ratings(more, model), more)
    sq = pairs.select(F.sum((F.col("prediction") - F.col("rating")) ** 2), F.count(F.lit(1))).first()
    assert sq[1] == 9
    assert math.sqrt(sq[0] / 9) == pytest.approx(1.054093, abs=1e-6)


def test_unknown_pairs_are_not_scored(spark):
    assert factors.predict_ratings(_ratings(spark, [(2, 0, 1.0)]), _model(spark)).count() == 0


def test_invalid_factor_rows_are_quarantined(spark):
    users = spark.createDataFrame([(0, [1.0, 2.0]), (1, None), (2, [1.0]), (3, [1.0, None])], "id bigint, features array<float>")
    items = spark.createDataFrame([(0, [1.0, 1.0])], "id bigint, features array<float>")
    model = factors.model_from_factors(users, items, rank=2)
    assert [r.id for r in model.users.collect()] == [0]
    assert sorted((r.id, r.reason) for r in model.quarantine.collect()) == [(1, "missing"), (2, "rank"), (3, "null value")]


def test_top_items_match_brute_force(spark):
    rng = np.random.default_rng(7)
    users = [(int(u), [float(x) for x in rng.normal(size=3)]) for u in range(40)]
    items = [(int(i) * 3, [float(x) for x in rng.normal(size=3)]) for i in range(25)]
    items.append((999, list(items[0][1])))  # an exact tie with item 0
    model = factors.model_from_factors(
        spark.createDataFrame(users, "id bigint, features array<double>"),
        spark.createDataFrame(items, "id bigint, features array<double>"), rank=3)
    got = factors.recommend_top_items(model, k=5, users_per_block=7, items_per_block=6).collect()
    u = np.array([f for _, f in users]); v = np.array([f for _, f in items]); ids = np.array([i for i, _ in items])
    expected = []
    for row, (uid, _) in enumerate(users):
        scores = v @ u[row]
        order = sorted(range(len(ids)), key=lambda j: (-scores[j], ids[j]))[:5]
        expected += [(uid, r + 1, int(ids[j])) for r, j in enumerate(order)]
    assert sorted((r.user_id, r.rank, r.item_id) for r in got) == sorted(expected)


def test_best_items_of_many_users_are_exact():
    rng = np.random.default_rng(4)
    u, v = rng.normal(size=(4000, 6)), np.round(rng.normal(size=(3000, 6)), 1)
    u[0], u[1, 2] = 0.0, np.nan  # made up for the test: no direction, no number
    v[2000:] = v[:1000]  # equal scores
    known = [None if i % 3 else np.arange(i % 50) for i in range(len(u))]
    users = pd.DataFrame({"id": np.arange(len(u)), "features": list(u), "known": known})
    items = pd.DataFrame({"id": np.arange(len(v)), "features": list(v)})
    found = factors.best_items(5)(users, items).sort_values("user_id", kind="stable")
    assert 1 not in set(found["user_id"])
    for i in (0, 2, 3, 999, 3999):
        scores = np.round(v @ u[i], 9)
        if known[i] is not None:
            scores[known[i]] = -np.inf
        best = np.lexsort((np.arange(len(v)), -scores))[:5]
        assert found[found["user_id"] == i]["item_id"].tolist() == best.tolist()


def test_best_items_leaves_out_items_that_no_similar_user_can_want(monkeypatch):
    rng = np.random.default_rng(5)
    users = pd.DataFrame({"id": np.arange(8000), "features": list(rng.normal(size=(8000, 4))), "known": None})
    items = pd.DataFrame({"id": np.arange(4000), "features": list(rng.normal(size=(4000, 4)))})
    sizes, nonzero = [], np.nonzero
    monkeypatch.setattr(factors.np, "nonzero", lambda x: sizes.append(x.size) or nonzero(x))
    factors.best_items(10)(users, items)
    assert 0 < sum(sizes) < len(users) * len(items) / 4


def test_factors_of_a_million_users_are_not_sent_through_the_driver(spark):
    assert factors.fits_broadcast(spark.range(100_000), 10, factors.MAX_BROADCAST_BYTES)
    assert not factors.fits_broadcast(spark.range(1_000_000), 10, factors.MAX_BROADCAST_BYTES)
