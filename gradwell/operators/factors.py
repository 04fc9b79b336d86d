"""Factor models: validation, scoring of rated pairs, errors and top-k items.

A factor model is two tables ``(id bigint, features array<double>)``, one for
users and one for items; a pair is scored by the dot product of its two
vectors.  Factor tables are joined to the ratings with plain equi-joins: each
side is broadcast only after its size is found below a limit, and otherwise the
adaptive skew-join split handles hot items (one item may hold a tenth of all
ratings).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Factor tables of up to this size are sent to every task of a join.  The driver builds such a
#: table in memory, where it takes several times this size.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024

FACTOR_SCHEMA = "side string, id bigint, features array<double>"


@dataclass
class FactorModel:
    users: DataFrame  # id, features array<double>
    items: DataFrame  # id, features array<double>
    rank: int
    quarantine: DataFrame | None = None  # side, id, reason

    def table(self) -> DataFrame:
        """Both sides as one ``(side, id, features)`` table."""
        return self.users.select(F.lit("user").alias("side"), "id", "features").unionByName(
            self.items.select(F.lit("item").alias("side"), "id", "features")
        )


def _validity(features: Column, rank: int) -> Column:
    return (
        F.when(features.isNull(), F.lit("missing"))
        .when(F.size(features) != rank, F.lit("rank"))
        .when(F.exists(features, lambda x: x.isNull()), F.lit("null value"))
    )


def validate_factors(factors: DataFrame, side: str, rank: int) -> tuple[DataFrame, DataFrame]:
    """Split a stored factor table into valid double vectors and a quarantine."""
    checked = factors.select(
        F.col("id").cast("bigint").alias("id"), "features", _validity(F.col("features"), rank).alias("reason")
    )
    valid = checked.filter(F.col("reason").isNull()).select(
        "id", F.col("features").cast("array<double>").alias("features")
    )
    bad = checked.filter(F.col("reason").isNotNull()).select(F.lit(side).alias("side"), "id", "reason")
    return valid, bad


def model_from_factors(user_factors: DataFrame, item_factors: DataFrame, rank: int = 8) -> FactorModel:
    """A validated double-precision model; invalid rows go to ``quarantine``."""
    users, bad_users = validate_factors(user_factors, "user", rank)
    items, bad_items = validate_factors(item_factors, "item", rank)
    return FactorModel(users, items, rank, bad_users.unionByName(bad_items))


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equally long double arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def fits_broadcast(factors: DataFrame, rank: int, max_bytes: int) -> bool:
    """Whether a table of vectors of ``rank`` doubles is small enough for every task."""
    return factors.count() * (8 * rank + 48) <= max_bytes


def _side(df: DataFrame, rank: int, max_bytes: int) -> DataFrame:
    return F.broadcast(df) if fits_broadcast(df, rank, max_bytes) else df


def _with_factors(ratings: DataFrame, model: FactorModel, how: str, max_bytes: int) -> DataFrame:
    users = _side(model.users.select(F.col("id").alias("user_id"), F.col("features").alias("_u")), model.rank, max_bytes)
    items = _side(model.items.select(F.col("id").alias("item_id"), F.col("features").alias("_v")), model.rank, max_bytes)
    joined = ratings.join(users, "user_id", how).join(items, "item_id", how)
    return joined.withColumn("prediction", dot(F.col("_u"), F.col("_v"))).drop("_u", "_v")


def predict_ratings(ratings: DataFrame, model: FactorModel,
                    max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """One row per rating line whose user and item both have factors."""
    scored = _with_factors(ratings, model, "inner", max_bytes)
    return scored.select("path", "pos", "user_id", "item_id", "prediction")


def match_predictions(predictions: DataFrame, ratings: DataFrame) -> DataFrame:
    """Predictions joined to observed ratings on ``(user_id, item_id)``.

    A pair with ``d`` rating lines has ``d`` predictions and so yields ``d*d``
    rows, as the original pair join does.
    """
    observed = ratings.select("user_id", "item_id", F.col("rating").cast("double").alias("rating"))
    return predictions.select("user_id", "item_id", "prediction").join(observed, ["user_id", "item_id"], "inner")


def rating_errors(ratings: DataFrame, model: FactorModel,
                  max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """One row ``(n_input, n_scored, se, rmse)`` scoring every rating line once.

    ``se`` is the mean squared error times the number of input lines, as the
    original job reports it; both are null when nothing is scored.
    """
    scored = _with_factors(ratings, model, "left", max_bytes)
    err = F.col("prediction") - F.col("rating").cast("double")
    agg = scored.agg(
        F.count(F.lit(1)).alias("n_input"),
        F.count("prediction").alias("n_scored"),
        F.avg(err * err).alias("mse"),
    )
    return agg.select(
        "n_input",
        "n_scored",
        (F.col("mse") * F.col("n_input")).alias("se"),
        F.sqrt("mse").alias("rmse"),
    )


RECOMMEND_SCHEMA = "user_id bigint, item_id bigint, score double"


def _by_direction(vectors: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Groups of about ``size`` vectors that point the same way: row numbers, axis and cosine of the widest angle to it.

    Vectors without a direction (zero or not finite) form groups without an angle (NaN).
    """
    with np.errstate(all="ignore"):
        unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    plain = np.isfinite(unit).all(axis=1)
    sound, rest = np.flatnonzero(plain), np.flatnonzero(~plain)
    groups = [(rest[i : i + size], np.zeros(vectors.shape[1]), np.nan) for i in range(0, len(rest), size)]
    if not len(sound):
        return groups
    seeds = unit[sound[::size]]
    step = max(1, 4_000_000 // len(seeds))
    near = np.concatenate([np.argmax(unit[sound[i : i + step]] @ seeds.T, axis=1) for i in range(0, len(sound), step)])
    order = np.argsort(near, kind="stable")
    for rows in np.split(sound[order], np.flatnonzero(np.diff(near[order])) + 1):
        axis = unit[rows].mean(axis=0)
        axis = axis / np.linalg.norm(axis) if np.linalg.norm(axis) > 1e-6 else unit[rows[0]]
        groups.append((rows, axis, float(np.clip((unit[rows] @ axis).min(), -1, 1))))
    return groups


def best_items(k: int, scores_at_once: int = 4_000_000, group_size: int = 64):
    """A function that finds the ``k`` best items of each user of a block in a block of items.

    Users are searched in groups that point the same way.  The widest angle in a group
    bounds the score of an item for each of its users.  Only items whose bound reaches the
    ``k``-th best score that some user has among the group's likeliest items are scored.
    """

    def kth_best(u: np.ndarray, v: np.ndarray, places: np.ndarray, known: list) -> np.ndarray:
        """Each user's ``k``-th best score among the items at ``places`` that are not known."""
        scores = u @ v[places].T
        scores[np.isnan(scores)] = -np.inf
        for row, seen in enumerate(known):
            if len(seen):
                scores[row, np.isin(places, seen)] = -np.inf
        take = min(k, len(places))
        return np.partition(scores, len(places) - take, axis=1)[:, len(places) - take]

    def top_k(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if users.empty or items.empty:
            return pd.DataFrame({"user_id": [], "item_id": [], "score": []})
        items = items.sort_values("id")
        item_ids = items["id"].to_numpy(dtype=np.int64)
        v = np.vstack(items["features"].to_numpy()).astype(np.float64)
        u, ids = np.vstack(users["features"].to_numpy()).astype(np.float64), users["id"].to_numpy(dtype=np.int64)
        lists, lengths, everything = users["known"].to_numpy(), np.linalg.norm(v, axis=1), np.arange(len(v))
        found = []

        def places(known: np.ndarray) -> np.ndarray:
            at = np.minimum(np.searchsorted(item_ids, known), len(item_ids) - 1)
            return at[item_ids[at] == known]

        for members, axis, cosine in _by_direction(u, group_size):
            likely = everything
            if cosine == cosine:
                with np.errstate(all="ignore"):
                    along = v @ axis
                    aside = np.sqrt(np.maximum(lengths * lengths - along * along, 0.0))
                    bound = np.where(along >= cosine * lengths, lengths, cosine * along + math.sqrt(1 - cosine * cosine) * aside)
                    bound += 1e-7 * lengths  # more than rounding can take off
                likely = np.argpartition(-along, min(len(v), 8 * k) - 1)[: 8 * k]
            step = max(1, scores_at_once // len(v))
            for start in range(0, len(members), step):
                part = members[start : start + step]
                known = [places(x) if x is not None and len(x) else () for x in lists[part]]
                least = kth_best(u[part], v, likely, known)
                reached = everything
                if cosine == cosine:
                    reached = np.flatnonzero(~(bound < (least / np.linalg.norm(u[part], axis=1)).min()))
                scores = u[part] @ v[reached].T
                # A product may differ in its last digit from that of another shape.
                enough = least - 1e-9 * np.abs(least)
                rows, cols = np.nonzero((scores >= np.where(np.isfinite(least), enough, least)[:, None]) & (scores > -np.inf))
                if any(len(x) for x in known):
                    taken = np.concatenate([row * len(v) + np.asarray(x, np.int64) for row, x in enumerate(known)])
                    new = ~np.isin(rows * len(v) + reached[cols], taken)
                    rows, cols = rows[new], cols[new]
                # Among equal scores the smaller ids are kept.
                best = np.lexsort((cols, -scores[rows, cols], rows))
                rows, cols = rows[best], cols[best]
                kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
                rows, cols = rows[kept], cols[kept]
                found.append((ids[part[rows]], item_ids[reached[cols]], scores[rows, cols]))
        return pd.DataFrame(dict(zip(("user_id", "item_id", "score"), map(np.concatenate, zip(*found)))))

    return top_k


def recommend_top_items(model: FactorModel, k: int = 10, known: DataFrame | None = None,
                        users_per_block: int = 131_072, items_per_block: int = 262_144) -> DataFrame:
    """The ``k`` best-scored items of every user: ``(user_id, rank, item_id, score)``.

    ``known`` lists distinct pairs ``(user_id, item_id)`` that are not to be recommended.

    Users and items are hashed into blocks of bounded size.  A task searches one
    item block for one user block, a group of similar users at a time, and keeps only
    each user's ``k`` best items of that block.  The larger the blocks, the more alike
    are the users of a group and the fewer items have to be scored.  The candidates (``k`` per user and
    item block) are then ranked by a window, ties going to the smaller item id.
    Scores that are not numbers are never recommended.
    """
    n_users, n_items = model.users.count(), model.items.count()
    # Small models still give every core some blocks.
    cores = model.users.sparkSession.sparkContext.defaultParallelism
    n_user_blocks = max(1, math.ceil(n_users / users_per_block), min(4 * cores, n_users // 1024))
    n_item_blocks = max(1, math.ceil(n_items / items_per_block))

    def block(column: str, blocks: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")

    users = model.users.select("id", "features", block("id", n_user_blocks).alias("ub")).withColumn(
        "ib", F.explode(F.sequence(F.lit(0), F.lit(n_item_blocks - 1)))
    )
    if known is None:
        users = users.withColumn("known", F.lit(None).cast("array<bigint>"))
    else:
        # A list holds the items of one block at most.
        lists = known.groupBy(F.col("user_id").alias("id"), block("item_id", n_item_blocks).alias("ib")).agg(
            F.collect_list("item_id").alias("known")
        )
        users = users.join(lists, ["id", "ib"], "left")
    items = model.items.select("id", "features", block("id", n_item_blocks).alias("ib")).withColumn(
        "ub", F.explode(F.sequence(F.lit(0), F.lit(n_user_blocks - 1)))
    )
    candidates = (
        users.groupBy("ub", "ib")
        .cogroup(items.groupBy("ub", "ib"))
        .applyInPandas(best_items(k), RECOMMEND_SCHEMA)
    )
    ranked = candidates.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("item_id").asc())),
    )
    return ranked.filter(F.col("rank") <= k).select("user_id", F.col("rank").cast("int"), "item_id", "score")


def ranking_quality(recommended: DataFrame, relevant: DataFrame, k: int = 10) -> DataFrame:
    """One row on how well ranked items match what the users went on to like.

    ``recommended`` is ``(user_id, rank, item_id)`` and ``relevant`` distinct pairs
    ``(user_id, item_id)``; the users are those of ``relevant``.  Returns ``n_users``,
    ``n_relevant``, ``n_hits``, ``precision`` (hits among ``k`` places), ``recall`` (mean
    share of a user's relevant items) and ``ndcg`` (mean discounted gain over the best
    one possible).  Without users the last three are null.
    """
    gain = F.when(F.col("rank").isNotNull(), 1.0 / F.log2(F.col("rank") + 1.0)).otherwise(0.0)
    per_user = (
        relevant.join(recommended.select("user_id", "item_id", "rank"), ["user_id", "item_id"], "left")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("relevant"), F.count("rank").alias("hits"), F.sum(gain).alias("gain"))
    )
    possible = F.array(*[F.lit(sum(1 / math.log2(p + 1) for p in range(1, n + 1))) for n in range(1, k + 1)])
    best = F.element_at(possible, F.least(F.col("relevant"), F.lit(k)).cast("int"))
    return per_user.agg(
        F.count(F.lit(1)).alias("n_users"),
        F.coalesce(F.sum("relevant"), F.lit(0)).alias("n_relevant"),
        F.coalesce(F.sum("hits"), F.lit(0)).alias("n_hits"),
        (F.sum("hits") / F.nullif(k * F.count(F.lit(1)), F.lit(0))).alias("precision"),
        F.avg(F.col("hits") / F.col("relevant")).alias("recall"),
        F.avg(F.col("gain") / best).alias("ndcg"),
    )


def refresh_user_factors(ratings: DataFrame, items: DataFrame, rank: int = 8, reg_param: float = 1.0,
                         max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``(user_id, n_ratings, features)``: user vectors fitted to fixed item vectors.

    Each vector ``u`` minimizes ``sum (r - u.v)^2 + reg_param * n * |u|^2`` over the
    user's ``n`` ratings of items that have a vector.  The normal equations are
    sums, so a user with very many ratings is aggregated before the shuffle; only
    the small solves run in Arrow batches.
    """
    vectors = _side(items.select(F.col("id").alias("item_id"), F.col("features").alias("v")), rank, max_bytes)
    rated = ratings.select("user_id", "item_id", F.col("rating").cast("double").alias("r")).join(vectors, "item_id")
    rated = rated.select("user_id", "r", *[F.col("v")[i].alias(f"v{i}") for i in range(rank)])
    products = [F.sum(F.col(f"v{i}") * F.col(f"v{j}")) for i in range(rank) for j in range(i, rank)]
    sums = rated.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.array(*products).alias("gram"),
        F.array(*[F.sum(F.col("r") * F.col(f"v{i}")) for i in range(rank)]).alias("target"),
    )

    @F.pandas_udf("array<double>")
    def solve(n: pd.Series, gram: pd.Series, target: pd.Series) -> pd.Series:
        left = np.zeros((len(n), rank, rank))
        upper = np.triu_indices(rank)
        left[:, upper[0], upper[1]] = np.stack(gram)
        left[:, upper[1], upper[0]] = np.stack(gram)
        left += reg_param * n.to_numpy(np.float64)[:, None, None] * np.eye(rank)
        return pd.Series(list(np.linalg.solve(left, np.stack(target)[:, :, None])[:, :, 0]))

    return sums.select("user_id", "n_ratings", solve("n_ratings", "gram", "target").alias("features"))
