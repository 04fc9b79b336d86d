"""Ready-to-run jobs: each reads the raw tables under ``tables_dir`` and returns a DataFrame.

Every function takes ``(spark, tables_dir)`` and uses the default parameters
of its job; the operators they compose take DataFrames and parameters for
other settings.  Jobs that write outputs (quarantines, weights, factor tables,
streaming state) write them to a fresh folder under the shared checkpoint
folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradwell.operators import activity, factors as factor_ops, history, intervals, item_index, similarity
from gradwell.operators import features as feature_ops
from gradwell.operators import feed as feed_ops
from gradwell.operators import scale as scale_ops
from gradwell.operators import scoring
from gradwell.plans import consensus, factorization, linear_jobs, model_selection, optimum
from gradwell.plans.descent import DescentSettings
from gradwell.session import fresh_path, load_table
from gradwell.sources.weights import write_weights as write_weights_sink
from gradwell.sources import entrylist, libsvm, ratings as rating_src
from gradwell.streaming import clicks, feed as stream_ops

CTR = "libsvm/ctr/"
AD_REG = "libsvm/ad_reg/"
ENTRY_AD = "entry/ad/"
MAIN_RATINGS = "ratings/main/"
CTR_MODEL = "ctr_logistic_l2_v3"
HINGE_MODEL = "ctr_hinge_l1_v1"
AD_MODEL = "ad_lasso_v2"


def _lines(spark, tables_dir, name):
    return load_table(spark, tables_dir, name)


def _libsvm(spark, tables_dir, prefix=CTR, sized=True) -> libsvm.LibsvmDataset:
    return libsvm.read_libsvm_dataset(_lines(spark, tables_dir, "libsvm_lines"), prefix, sized)


def _examples(spark, tables_dir, prefix=CTR) -> DataFrame:
    """Examples for jobs that have no use for the dimension, without the scan that finds it."""
    return _libsvm(spark, tables_dir, prefix, sized=False).examples


def _dataset(spark, tables_dir, prefix, sized=False) -> linear_jobs.Dataset:
    return linear_jobs.read_dataset(
        _lines(spark, tables_dir, "libsvm_lines"), _lines(spark, tables_dir, "entry_lines"), prefix, sized
    )


def _model(spark, tables_dir, name):
    return scoring.model_weights(load_table(spark, tables_dir, "model_weights"), name)


def _ratings(spark, tables_dir, prefix=MAIN_RATINGS, precision="double"):
    return rating_src.read_ratings(_lines(spark, tables_dir, "rating_lines"), prefix, precision)


def _factors(spark, tables_dir) -> factor_ops.FactorModel:
    return factor_ops.model_from_factors(
        load_table(spark, tables_dir, "user_factors"), load_table(spark, tables_dir, "item_factors")
    )


def _clean(spark, tables_dir) -> DataFrame:
    return feed_ops.clean_events(load_table(spark, tables_dir, "rating_log"))


# Readers -------------------------------------------------------------------

def read_libsvm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _libsvm(spark, tables_dir).examples


def validate_libsvm_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = libsvm.select_prefix(_lines(spark, tables_dir, "libsvm_lines"), "libsvm/")
    parsed = libsvm.parse_libsvm_lines(lines).persist()
    quarantine, examples = libsvm.split_validated(parsed)
    out = fresh_path(spark, "libsvm-validation")
    quarantine.write.parquet(f"{out}/quarantine")
    examples.write.parquet(f"{out}/examples")
    parsed.unpersist()
    return spark.read.parquet(f"{out}/quarantine")


def read_entry_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entrylist.read_entry_features(_lines(spark, tables_dir, "entry_lines"), ENTRY_AD)


def read_entry_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entrylist.read_entry_labels(_lines(spark, tables_dir, "entry_lines"), ENTRY_AD)


def read_entrylist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entrylist.read_entrylist(_lines(spark, tables_dir, "entry_lines"), ENTRY_AD)


def read_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ratings(spark, tables_dir)


def validate_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = rating_src.parse_rating_lines(_lines(spark, tables_dir, "rating_lines"), "ratings/").persist()
    quarantine, good = rating_src.split_validated(parsed)
    out = fresh_path(spark, "rating-validation")
    quarantine.write.parquet(f"{out}/quarantine")
    good.write.parquet(f"{out}/ratings")
    parsed.unpersist()
    return spark.read.parquet(f"{out}/quarantine")


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entrylist.clean_lines(_lines(spark, tables_dir, "entry_lines"), "entry/")


def write_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_path(spark, "weights")
    return write_weights_sink(_model(spark, tables_dir, CTR_MODEL), out)


# Features and scale-up -------------------------------------------------------

def assemble_sparse_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_ops.assemble_sparse_rows(read_entry_features(spark, tables_dir))


def attach_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = assemble_sparse_rows(spark, tables_dir)
    labels = read_entry_labels(spark, tables_dir).select("row_id", "label")
    return feature_ops.attach_labels(rows, labels).select("row_id", "label", "indices", "values")


def feature_dimension(spark: SparkSession, tables_dir: str, prefix: str = ENTRY_AD) -> DataFrame:
    if prefix.startswith("entry/"):
        dim = feature_ops.entry_dimension(entrylist.read_entry_features(_lines(spark, tables_dir, "entry_lines"), prefix))
    else:
        dim = _libsvm(spark, tables_dir, prefix).dim
    return spark.createDataFrame([(dim,)], "dim int")


def count_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_ops.count_examples(_dataset(spark, tables_dir, CTR).examples, 1)


def label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_ops.label_balance(_examples(spark, tables_dir))


def feature_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_ops.feature_frequency(_examples(spark, tables_dir))


def compact_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    examples, out = _examples(spark, tables_dir), fresh_path(spark, "compact-features")
    feature_ops.feature_renumbering(examples, 5).write.parquet(f"{out}/renumbering")
    return feature_ops.renumber_features(examples, spark.read.parquet(f"{out}/renumbering"))


def entrylist_to_libsvm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return libsvm.write_libsvm_text(read_entrylist(spark, tables_dir), fresh_path(spark, "libsvm-text"))


def replicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_ops.replicate_rows(read_libsvm(spark, tables_dir), 1)


def replicate_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scale_ops.replicate_users(_ratings(spark, tables_dir), 1).select("user_id", "item_id", "rating")


def replicate_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scale_ops.replicate_items(_ratings(spark, tables_dir), 1).select("user_id", "item_id", "rating")


def tile_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scale_ops.tile_ratings(_ratings(spark, tables_dir), 1, 1).select("user_id", "item_id", "rating")


def ratings_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scale_ops.ratings_summary(_ratings(spark, tables_dir))


def id_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scale_ops.id_spans(_ratings(spark, tables_dir))


def repeated_rating_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scale_ops.repeated_rating_pairs(_ratings(spark, tables_dir))


# Scoring saved linear models ---------------------------------------------------

def predict_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.predict_linear(_examples(spark, tables_dir, AD_REG), _model(spark, tables_dir, AD_MODEL))


def predict_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.predict_class(_examples(spark, tables_dir), _model(spark, tables_dir, CTR_MODEL))


def regression_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.regression_errors(predict_linear(spark, tables_dir))


def regression_objective(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.regression_objective(predict_linear(spark, tables_dir), _model(spark, tables_dir, AD_MODEL), 0.01)


def classification_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.classification_error(predict_class(spark, tables_dir))


def logistic_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.logistic_loss_summary(predict_class(spark, tables_dir))


def logistic_objective(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = scoring.classifier_report(predict_class(spark, tables_dir), _model(spark, tables_dir, CTR_MODEL), "L2", 0.01)
    return report.select("loss", "penalty", "objective")


def weight_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.weight_stats(load_table(spark, tables_dir, "model_weights"))


def reg_penalty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.reg_penalty(load_table(spark, tables_dir, "model_weights"), "L2", 0.01)


def evaluate_saved_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = scoring.classifier_report(predict_class(spark, tables_dir), _model(spark, tables_dir, CTR_MODEL), "L2", 0.01)
    return report.select("n_examples", "error", "loss", "objective")


def compare_saved_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    examples, models = _examples(spark, tables_dir), [CTR_MODEL, HINGE_MODEL]
    scored = [
        scoring.margins(examples, _model(spark, tables_dir, m)).select(F.lit(m).alias("model"), "label", "margin")
        for m in models
    ]
    return scoring.compare_classifiers(scored[0].unionByName(scored[1]), models)


def classifier_difference_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    examples = _examples(spark, tables_dir)
    a, b = (
        scoring.margins(examples, _model(spark, tables_dir, m)).select("path", "pos", "label", F.col("margin").alias(name))
        for m, name in ((CTR_MODEL, "a"), (HINGE_MODEL, "b"))
    )
    return intervals.difference_interval(a.join(b.drop("label"), ["path", "pos"]))


# Gradient-descent training -------------------------------------------------------

def _fit(spark, tables_dir, prefix, **settings) -> DataFrame:
    return linear_jobs.fit_weights(_dataset(spark, tables_dir, prefix), DescentSettings(**settings))


def sgd_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fit(spark, tables_dir, AD_REG, loss="squared", penalty="NONE")


def sgd_lasso(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fit(spark, tables_dir, AD_REG, loss="squared", penalty="L1", reg_param=0.01)


def sgd_ridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fit(spark, tables_dir, AD_REG, loss="squared", penalty="L2", reg_param=0.01)


def sgd_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fit(spark, tables_dir, CTR, loss="logistic", penalty="NONE")


def sgd_logistic_l1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fit(spark, tables_dir, CTR, loss="logistic", penalty="L1", reg_param=0.01)


def sgd_logistic_l2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fit(spark, tables_dir, CTR, loss="logistic", penalty="L2", reg_param=0.01)


def minibatch_sample(spark: SparkSession, tables_dir: str, seed: int = 42, iteration: int = 1,
                     fraction: float = 1.0) -> DataFrame:
    from gradwell.functions.losses import sample_draw, sample_threshold

    examples = _examples(spark, tables_dir)
    keep = sample_draw(seed, iteration, F.col("path"), F.col("pos")) < F.lit(sample_threshold(fraction))
    return examples.filter(keep).select("path", "pos")


def sgd_minibatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fit(spark, tables_dir, CTR, loss="logistic", penalty="L2", reg_param=0.01, fraction=1.0, seed=42)


def sgd_warm_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = _dataset(spark, tables_dir, CTR, sized=True)
    stored = _model(spark, tables_dir, CTR_MODEL)
    top = stored.agg(F.max("col_id")).first()[0]
    dim = max(ds.dim, (top + 1) if top is not None else 0)
    initial = linear_jobs.warm_start_weights(spark, stored, dim)
    settings = DescentSettings(loss="logistic", penalty="L2", reg_param=0.01)
    return linear_jobs.fit_weights(ds, settings, initial=initial, dim=dim)


def sgd_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linear_jobs.legs_table(_dataset(spark, tables_dir, CTR), DescentSettings(loss="logistic", num_legs=1))


def svm_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fit(spark, tables_dir, CTR, loss="hinge", penalty="L2", reg_param=0.01)


def logistic_l2_optimum(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = _libsvm(spark, tables_dir, CTR)
    return optimum.logistic_l2_optimum(ds.examples, ds.dim, 0.01)


def consensus_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consensus.consensus_logistic(_examples(spark, tables_dir), 0.01)


def lasso_optimum(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = _dataset(spark, tables_dir, AD_REG, sized=True)
    return optimum.lasso_optimum(ds.examples, ds.dim, 0.01)


# Whole training jobs -----------------------------------------------------------------

def logistic_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linear_jobs.logistic_experiment(spark, _dataset(spark, tables_dir, CTR), DescentSettings(), copies=1)


def regression_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linear_jobs.regression_experiment(spark, _dataset(spark, tables_dir, ENTRY_AD), DescentSettings(loss="squared"))


def svm_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linear_jobs.svm_experiment(spark, _dataset(spark, tables_dir, CTR), DescentSettings(loss="hinge"))


def logistic_experiment_replicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linear_jobs.logistic_experiment(spark, _dataset(spark, tables_dir, CTR), DescentSettings(num_legs=4), copies=3)


def regression_experiment_libsvm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linear_jobs.regression_experiment(
        spark, _dataset(spark, tables_dir, AD_REG), DescentSettings(loss="squared", penalty="L1")
    )


def svm_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linear_jobs.svm_legs(spark, _dataset(spark, tables_dir, CTR), DescentSettings(loss="hinge", num_legs=4))


def cross_validate_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    examples = libsvm.read_libsvm_folds(_lines(spark, tables_dir, "libsvm_lines"), CTR, 5)
    return model_selection.cross_validate_logistic(
        spark, examples, [0.001, 0.01, 0.1, 1.0], 5, DescentSettings(iterations=40)
    )


def run_training_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linear_jobs.run_training_grid(
        spark,
        load_table(spark, tables_dir, "train_runs"),
        _lines(spark, tables_dir, "libsvm_lines"),
        _lines(spark, tables_dir, "entry_lines"),
    )


def resume_logistic_legs(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    return linear_jobs.resume_logistic_legs(
        spark, _dataset(spark, tables_dir, CTR), DescentSettings(loss="logistic"), output or fresh_path(spark, "legs")
    )


# Factorization -----------------------------------------------------------------------

def model_from_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = _factors(spark, tables_dir)
    out = fresh_path(spark, "factor-quarantine")
    model.quarantine.write.parquet(out)
    return model.table()


def predict_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return factor_ops.predict_ratings(_ratings(spark, tables_dir), _factors(spark, tables_dir))


def match_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    ratings = _ratings(spark, tables_dir)
    return factor_ops.match_predictions(factor_ops.predict_ratings(ratings, _factors(spark, tables_dir)), ratings)


def rating_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return factor_ops.rating_errors(_ratings(spark, tables_dir), _factors(spark, tables_dir))


def recommend_top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return factor_ops.recommend_top_items(_factors(spark, tables_dir), k=10)


def recommend_from_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = _factors(spark, tables_dir)
    return item_index.recommend_from_index(model, item_index.build_item_index(model.items), k=10)


def als_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return factorization.als_factor_table(_ratings(spark, tables_dir), factorization.AlsSettings())


def als_fit_tiled(spark: SparkSession, tables_dir: str) -> DataFrame:
    fit = factorization.tiled_als(spark, _ratings(spark, tables_dir, precision="float"), 1, 1,
                                  factorization.AlsSettings())
    return factorization.read_factor_table(spark, fit.factors_path)


def als_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return factorization.als_experiment(spark, _ratings(spark, tables_dir), factorization.AlsSettings())


def tiled_als_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    fit = factorization.tiled_als(spark, _ratings(spark, tables_dir, precision="float"), 1, 1,
                                  factorization.AlsSettings())
    return fit.report


def refresh_user_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = feed_ops.latest_ratings(_clean(spark, tables_dir))
    return factor_ops.refresh_user_factors(latest, _factors(spark, tables_dir).items)


def tune_factorization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return factorization.tune_factorization(
        _clean(spark, tables_dir), "2026-06-01T00:00:00Z", [0.05, 0.2, 1.0], factorization.AlsSettings()
    )


# Rating feed -------------------------------------------------------------------------

def ingest_rating_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = feed_ops.checked_records(load_table(spark, tables_dir, "rating_log"))
    return feed_ops.write_ingest(records, fresh_path(spark, "rating-ingest"))


def upsert_latest_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_ops.upsert_latest_ratings(_clean(spark, tables_dir), fresh_path(spark, "latest-ratings"))


def compact_current_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_ops.compact_current_ratings(ingest_rating_log(spark, tables_dir), fresh_path(spark, "current-ratings"))


def als_on_latest_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = upsert_latest_ratings(spark, tables_dir)
    return factorization.als_experiment(spark, latest, factorization.AlsSettings()).select(
        "n_ratings", "n_users", "n_items", "se", "rmse"
    )


def approx_ratings_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_ops.approx_ratings_summary(_clean(spark, tables_dir))


def approx_user_activity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_ops.approx_user_activity_quantiles(_clean(spark, tables_dir))


def item_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_ops.item_rating_stats(_clean(spark, tables_dir))


def top_rated_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_ops.top_rated_items(item_rating_stats(spark, tables_dir), 20)


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_ops.late_arrival_profile(_clean(spark, tables_dir), 24.0)


def daily_rating_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = feed_ops.score_events(_clean(spark, tables_dir), _factors(spark, tables_dir), extra=["rated_at"])
    return feed_ops.daily_rating_errors(scored)


def point_in_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.point_in_time_features(_clean(spark, tables_dir))


def similar_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.similar_items(feed_ops.latest_ratings(_clean(spark, tables_dir)), k=10)


def active_user_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = fresh_path(spark, "daily-summaries")
    activity.daily_summaries(_clean(spark, tables_dir)).write.parquet(path)
    return activity.active_user_trend(spark.read.parquet(path))


def evaluate_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_ops.evaluate_recommendations(
        _clean(spark, tables_dir), _factors(spark, tables_dir), "2026-06-01T00:00:00Z", 10
    )


# Streaming -----------------------------------------------------------------------------

def _feed(spark, tables_dir):
    load_table(spark, tables_dir, "rating_log")  # fails when there is no feed
    # As a pattern the path can be one file as well as a folder of part files.
    return stream_ops.feed_stream(spark, f"{tables_dir.rstrip('/')}/rating_log.parque[t]")


def stream_rating_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_path(spark, "stream-ingest")
    return stream_ops.stream_rating_ingest(_feed(spark, tables_dir), f"{root}/out", f"{root}/checkpoint")


def stream_rating_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_path(spark, "stream-upsert")
    return stream_ops.stream_rating_upsert(_feed(spark, tables_dir), f"{root}/table", f"{root}/checkpoint")


def stream_ratings_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_path(spark, "stream-summary")
    return stream_ops.stream_ratings_summary(_feed(spark, tables_dir), f"{root}/state", f"{root}/checkpoint")


def stream_item_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_path(spark, "stream-daily")
    return stream_ops.stream_item_daily_counts(_feed(spark, tables_dir), f"{root}/state", f"{root}/checkpoint")


def stream_rating_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_path(spark, "stream-bursts")
    return stream_ops.stream_rating_bursts(_feed(spark, tables_dir), f"{root}/state", f"{root}/checkpoint")


def stream_train_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_path(spark, "stream-clicks")
    lines = clicks.line_stream(spark, f"{tables_dir.rstrip('/')}/libsvm_lines.parque[t]")
    return clicks.stream_train_logistic(lines, CTR, f"{root}/model", f"{root}/checkpoint")


def stream_rating_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_path(spark, "stream-predictions")
    scored = stream_ops.stream_rating_predictions(
        _feed(spark, tables_dir), _factors(spark, tables_dir), f"{root}/out", f"{root}/checkpoint"
    )
    return scored.select("event_id", "user_id", "item_id", "rating", "prediction")
