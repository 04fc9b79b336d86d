"""Cross-validation and the evaluation of recommendations, against plain Python."""

import hashlib
import math
from datetime import datetime, timezone

import numpy as np
import pytest

from gradwell.operators import factors, feed
from gradwell.plans import model_selection
from gradwell.plans.descent import DescentSettings, LabelError
from gradwell.sources import libsvm
from tests.conftest import lines_frame

PENALTIES = [0.01, 0.1, 1.0]
TEXT = ["1 1:1 3:2", "0 2:1", " 1 1:1 2:1", "0 2:2 3:1", "1 1:1 3:2", "0", "1 1:1 4:1", "0 3:1 5:2"]


def _examples(spark, text=TEXT):
    return libsvm.read_libsvm_folds(lines_frame(spark, [("libsvm/a", t) for t in text]), "libsvm/", 3)


def _brute_force():
    """(loss, error) of every penalty, with dense arrays."""
    x, y, fold = np.zeros((len(TEXT), 5)), np.zeros(len(TEXT)), []
    for n, line in enumerate(TEXT):
        label, *pairs = line.split()
        y[n] = float(label)
        for pair in pairs:
            i, v = pair.split(":")
            x[n, int(i) - 1] = float(v)
        fold.append(int(hashlib.md5(line.strip().encode()).hexdigest()[:8], 16) % 3)
    fold, out = np.array(fold), []
    for lam in PENALTIES:
        margin = np.zeros(len(TEXT))
        for f in range(3):
            w, xs, ys = np.zeros(5), x[fold != f], y[fold != f]
            for t in range(1, 7):
                g = ((1 / (1 + np.exp(-(xs @ w))) - ys)[:, None] * xs).mean(axis=0)
                w = (1 - lam / math.sqrt(t)) * w - g / math.sqrt(t)
            margin[fold == f] = x[fold == f] @ w
        out.append((np.log1p(np.exp((1 - 2 * y) * margin)).mean(), ((margin > 0) != y).mean()))
    return out


@pytest.mark.parametrize("max_broadcast", [1000, 0])
def test_cross_validation_matches_brute_force(spark, max_broadcast):
    penalties = PENALTIES if max_broadcast else PENALTIES[:1]
    settings = DescentSettings(iterations=6, max_broadcast_weights=max_broadcast)
    got = model_selection.cross_validate_logistic(spark, _examples(spark), penalties, 3, settings).collect()
    expected = _brute_force()[: len(penalties)]
    assert [r.reg_param for r in got] == penalties
    assert {r.n_examples for r in got} == {len(TEXT)}
    assert np.allclose([(r.loss, r.error) for r in got], expected, atol=1e-12)
    assert [r.best for r in got] == [e[0] == min(x[0] for x in expected) for e in expected]


def test_models_share_passes_as_far_as_their_weights_are_bounded(spark, monkeypatch):
    sizes, sums = [], model_selection.gradient_sums
    monkeypatch.setattr(model_selection, "gradient_sums", lambda e, w, *a: sizes.append(w.shape) or sums(e, w, *a))
    settings = DescentSettings(iterations=6, max_broadcast_weights=20)
    got = model_selection.cross_validate_logistic(spark, _examples(spark), PENALTIES, 3, settings).collect()
    assert np.allclose([(r.loss, r.error) for r in got], _brute_force(), atol=1e-12)
    assert sizes == [(4, 5)] * 12 + [(1, 5)] * 6  # nine models of five features


def test_cross_validation_rejects_other_labels_and_reports_no_examples(spark):
    with pytest.raises(LabelError):
        model_selection.cross_validate_logistic(spark, _examples(spark, ["2 1:1", "0 1:1"]), [0.1], 3, DescentSettings())
    nothing = _examples(spark).filter("false")
    row = model_selection.cross_validate_logistic(spark, nothing, [0.1], 3, DescentSettings(iterations=2)).first()
    assert tuple(row) == (0.1, 0, None, None, False)


def test_recommendations_are_judged_by_later_ratings(spark):
    rng = np.random.default_rng(5)
    user_vectors = {u: rng.normal(size=3) for u in range(12)}
    item_vectors = {i: rng.normal(size=3) for i in range(20)}
    events = [
        (n, int(rng.integers(14)), int(rng.integers(23)), float(rng.integers(1, 6)), int(rng.integers(1, 11)))
        for n in range(400)
    ]
    day = lambda d: datetime(2026, 5, 25 + d, tzinfo=timezone.utc) if d < 7 else datetime(2026, 6, d - 6, tzinfo=timezone.utc)
    clean = spark.createDataFrame(
        [(e, u, i, r, day(d), day(d), "app") for e, u, i, r, d in events],
        "event_id bigint, user_id bigint, item_id bigint, rating double, rated_at timestamp, ingested_at timestamp, source string",
    )
    table = lambda vectors: spark.createDataFrame([(k, v.tolist()) for k, v in vectors.items()], "id bigint, features array<double>")
    model = factors.model_from_factors(table(user_vectors), table(item_vectors), rank=3)
    got = feed.evaluate_recommendations(clean, model, "2026-06-01T00:00:00Z", k=4).first()

    known = {(u, i) for _, u, i, _, d in events if d < 7}
    current = {}
    for e, u, i, r, d in events:
        if d >= 7:
            current[u, i] = max(current.get((u, i), (0, 0, 0)), (d, e, r))
    hits = relevant = 0
    recalls, gains = [], []
    for u, vector in user_vectors.items():
        liked = {i for (v, i), (_, _, r) in current.items() if v == u and r >= 4 and (u, i) not in known}
        if liked:
            new = sorted((i for i in item_vectors if (u, i) not in known), key=lambda i: (-(vector @ item_vectors[i]), i))[:4]
            found = [p for p, i in enumerate(new, 1) if i in liked]
            hits, relevant = hits + len(found), relevant + len(liked)
            recalls.append(len(found) / len(liked))
            ideal = sum(1 / math.log2(p + 1) for p in range(1, min(4, len(liked)) + 1))
            gains.append(sum(1 / math.log2(p + 1) for p in found) / ideal)
    assert (got.n_users, got.n_relevant, got.n_hits) == (len(recalls), relevant, hits) and hits > 0
    assert got.precision == pytest.approx(hits / (4 * len(recalls)))
    assert (got.recall, got.ndcg) == (pytest.approx(np.mean(recalls)), pytest.approx(np.mean(gains)))

    none = feed.evaluate_recommendations(clean.filter("false"), model, "2026-06-01T00:00:00Z").first()
    assert tuple(none) == (0, 0, 0, None, None, None)
