"""The landed rating feed: validation, deduplication, current ratings and profiles.

The feed holds ``(event_id, user_id, item_id, rating, rated_at, ingested_at,
source)`` rows in arrival order.  A redelivered record repeats its whole row,
so a record is a distinct ``event_id``.  Days are UTC calendar dates computed
from the microsecond timestamps, independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradwell.operators.factors import FactorModel, dot, ranking_quality, recommend_top_items
from gradwell.commit_log import CommitLog
from gradwell.session import layout_partitions

CLEAN_COLUMNS = ["event_id", "user_id", "item_id", "rating", "rated_at", "ingested_at", "source"]
#: A record of the feed: its ``event_id``, with the pair that the feed is laid out by.
RECORD_KEY = ["event_id", "user_id", "item_id"]
FEED_PARTITION_BYTES = 8 * 1024 * 1024
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def typed_records(log: DataFrame) -> DataFrame:
    """Feed rows with the rating widened to double."""
    return log.select(
        F.col("event_id").cast("bigint").alias("event_id"),
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("item_id").cast("bigint").alias("item_id"),
        F.col("rating").cast("double").alias("rating"),
        "rated_at",
        "ingested_at",
        "source",
    )


def quarantine_reason() -> Column:
    return F.when(F.col("user_id").isNull(), F.lit("null user_id")).when(
        F.col("rating").isNull(), F.lit("null rating")
    )


def checked_records(log: DataFrame) -> DataFrame:
    """The feed's records, one row per distinct ``event_id``, with a ``reason`` where unusable.

    A redelivery repeats the whole row, so it meets its record among those of the same
    user and item.  The feed is laid out by this pair, in partitions that a task can
    hold, and grouping by pair needs no further shuffle.  A null user or rating makes a
    record unusable; out-of-range ratings, late records and re-rates do not.
    """
    by_pair = typed_records(log).repartition(layout_partitions(log, FEED_PARTITION_BYTES), "user_id", "item_id")
    return by_pair.dropDuplicates(RECORD_KEY).withColumn("reason", quarantine_reason())


def ingest_rating_log(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: the usable records of the feed, and the others with a reason."""
    records = checked_records(log)
    return records.filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS), records.filter(F.col("reason").isNotNull())


def clean_events(log: DataFrame) -> DataFrame:
    return ingest_rating_log(log)[0]


def write_ingest(records: DataFrame, output: str) -> DataFrame:
    """Commit ``checked_records`` as the next snapshot under ``output``; returns the clean rows.

    One write puts clean and quarantined records into separate partitions
    (``quarantined``).  Every run commits a complete snapshot and readers take the
    latest, so a re-run never appends duplicates and nothing is overwritten.
    """
    log = CommitLog(records.sparkSession, output)
    tagged = records.withColumn("quarantined", F.col("reason").isNotNull())
    log.commit(log.latest() + 1, {"records": tagged}, partition_by=["quarantined"])
    return log.read("records", [log.latest()], tagged.schema).filter(~F.col("quarantined")).select(*CLEAN_COLUMNS)


LATEST_COLUMNS = ["user_id", "item_id", "rating", "rated_at", "event_id", "n_events"]


def _current(order_cols: list[str]) -> Column:
    return F.max(F.struct(*order_cols))


def latest_ratings(records: DataFrame) -> DataFrame:
    """Each pair's current record: latest ``rated_at``, then ``ingested_at``, then ``event_id``.

    ``records`` must hold distinct events.  Pairs group on ``(user_id,
    item_id)``; a hot user or item spreads over many pairs, so no group is large.
    """
    best = _current(["rated_at", "ingested_at", "event_id", "rating"])
    grouped = records.groupBy("user_id", "item_id").agg(best.alias("_b"), F.count(F.lit(1)).alias("n_events"))
    return grouped.select(
        "user_id", "item_id", F.col("_b.rating").alias("rating"), F.col("_b.rated_at").alias("rated_at"),
        F.col("_b.event_id").alias("event_id"), F.col("_b.ingested_at").alias("ingested_at"), "n_events",
    )


def merge_latest(parts: DataFrame) -> DataFrame:
    """Each pair's current record from ``latest_ratings`` of several sets of events without a common event.

    The rows carry ``ingested_at`` of their record so that ties resolve exactly as over
    the whole history; ``n_events`` adds up.
    """
    best = _current(["rated_at", "ingested_at", "event_id", "rating"])
    merged = parts.groupBy("user_id", "item_id").agg(best.alias("_b"), F.sum("n_events").alias("n_events"))
    return merged.select(
        "user_id", "item_id", F.col("_b.rating").alias("rating"), F.col("_b.rated_at").alias("rated_at"),
        F.col("_b.event_id").alias("event_id"), F.col("_b.ingested_at").alias("ingested_at"), "n_events",
    )


class LatestRatingsTable:
    """A current-ratings table stored under ``root`` as the changes of each merge.

    A merge writes the current record of each pair among its own new events, and the
    ids of these; it neither reads nor writes the table, whose readers put the merges
    together.  It commits them through a ``CommitLog``, so a stop mid-merge leaves
    the version before in force and nothing is overwritten.  Events merged before
    are skipped, which makes merging the same records again a no-op.

    ``compact`` folds the changes so far into one snapshot, so that reads and merges
    do not slow down with the number of merges.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = CommitLog(spark, root)

    def version(self) -> int:
        return self.log.latest()

    def current(self) -> DataFrame | None:
        """The current record of every pair over all merges."""
        commits = self.log.in_force()
        merges = self.log.read("merged", commits)
        return merge_latest(merges) if len(commits) > 1 else merges

    def merge(self, records: DataFrame) -> int:
        """Merge distinct clean ``records``; returns the version in force afterwards."""
        new = records.select(*[c for c in CLEAN_COLUMNS if c != "source"]).dropDuplicates(RECORD_KEY)
        known = self.log.read("events", self.log.in_force())
        if known is not None:
            new = new.join(known, "event_id", "left_anti")
        new = new.persist()
        self.log.commit(self.version() + 1, {"events": new.select("event_id"), "merged": latest_ratings(new)})
        new.unpersist()
        return self.version()

    def compact(self) -> int:
        """Replace all changes by one snapshot of the table; returns the version in force afterwards.

        The snapshot keeps the ids of all merged events, so those merged before are still
        recognised.  A stop halfway leaves the table as it was.  Replaced changes that this
        object wrote are deleted: a reader that planned its query before must read again.
        """
        commits = self.log.in_force()
        if len(commits) > 1:
            parts = {"events": self.log.read("events", commits), "merged": self.current()}
            if self.log.commit_snapshot(commits[-1] + 1, parts):
                self.log.remove_replaced()
        return self.version()

    def rows(self) -> DataFrame:
        current = self.current()
        if current is None:
            raise ValueError(f"no merged version under {self.log.root}")
        return current.select(*LATEST_COLUMNS)


def upsert_latest_ratings(clean: DataFrame, target_root: str) -> DataFrame:
    """Merge clean feed records into the current-ratings table at ``target_root``."""
    table = LatestRatingsTable(clean.sparkSession, target_root)
    table.merge(clean)
    return table.rows()


def compact_current_ratings(clean: DataFrame, target_root: str, every: int = 3) -> DataFrame:
    """Merge the feed month by month, as it arrived, and compact after every few merges and the last.

    ``clean`` is read once for each month of ``ingested_at`` (UTC), so it should be a stored table.
    """
    table, month = LatestRatingsTable(clean.sparkSession, target_root), F.trunc(utc_day(F.col("ingested_at")), "month")
    months = sorted(r.month for r in clean.select(month.alias("month")).distinct().collect())
    for done, start in enumerate(months, 1):
        table.merge(clean.filter(month == F.lit(start)))
        if done % every == 0 or done == len(months):
            table.compact()
    if not months:
        table.merge(clean)
    return table.rows()


def item_rating_stats(clean: DataFrame) -> DataFrame:
    """Per item: events, distinct raters, mean rating and latest event time.

    The distinct count first groups on ``(item_id, user_id)``, so a hot item is spread
    over the tasks, which send one row for each of their items.
    """
    return clean.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("user_id").alias("n_users"),
        F.avg("rating").alias("avg_rating"),
        F.max("rated_at").alias("latest_rated_at"),
    )


def top_rated_items(stats: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` items with the most events (ties to the smaller id), ranked 1..k.

    The limit is the report itself; Spark keeps a per-partition top ``k``.
    """
    top = stats.orderBy(F.col("n_ratings").desc(), F.col("item_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_ratings").desc(), F.col("item_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "item_id", "n_ratings", "avg_rating")


def late_arrival_profile(clean: DataFrame, hours: float = 24.0) -> DataFrame:
    """Per UTC arrival day: records, records later than ``hours``, largest delay in hours."""
    delay = (F.unix_micros("ingested_at") - F.unix_micros("rated_at")) / F.lit(float(MICROS_PER_HOUR))
    return (
        clean.select(utc_day(F.col("ingested_at")).alias("day"), delay.alias("delay"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_if(F.col("delay") > F.lit(float(hours))).alias("n_late"),
            F.max("delay").alias("max_delay_hours"),
        )
    )


def approx_ratings_summary(clean: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Exact event count with HyperLogLog++ estimates of distinct users and items."""
    return clean.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.approx_count_distinct("user_id", relative_sd).alias("approx_users"),
        F.approx_count_distinct("item_id", relative_sd).alias("approx_items"),
    )


def approx_user_activity_quantiles(clean: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                                   accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ratings per user, plus the exact largest count (q = 1.0)."""
    per_user = clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("c"))
    summary = per_user.agg(
        F.percentile_approx("c", list(quantiles), accuracy).alias("qs"), F.max("c").alias("top")
    )
    pairs = [F.struct(F.lit(float(q)).alias("q"), F.col("qs")[i].alias("value")) for i, q in enumerate(quantiles)]
    pairs.append(F.struct(F.lit(1.0).alias("q"), F.col("top").alias("value")))
    return summary.select(F.explode(F.array(*pairs)).alias("_p")).select(
        F.col("_p.q").alias("q"), F.col("_p.value").cast("bigint").alias("value")
    )


def score_events(clean: DataFrame, model: FactorModel, extra: list[str] | None = None) -> DataFrame:
    """Clean events whose user and item both have factors, with the model's prediction."""
    users = model.users.select(F.col("id").alias("user_id"), F.col("features").alias("_u"))
    items = model.items.select(F.col("id").alias("item_id"), F.col("features").alias("_v"))
    cols = ["event_id", "user_id", "item_id", "rating"] + list(extra or [])
    scored = clean.select(*cols).join(users, "user_id", "inner").join(items, "item_id", "inner")
    return scored.select(*cols, dot(F.col("_u"), F.col("_v")).alias("prediction"))


def daily_rating_errors(scored: DataFrame) -> DataFrame:
    """Per UTC day of ``rated_at`` with scored events: count, SE and RMSE."""
    err = F.col("prediction") - F.col("rating")
    return (
        scored.groupBy(utc_day(F.col("rated_at")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n_scored"), F.sum(err * err).alias("se"))
        .select("day", "n_scored", "se", F.sqrt(F.col("se") / F.col("n_scored")).alias("rmse"))
    )


def evaluate_recommendations(clean: DataFrame, model: FactorModel, cutoff: str, k: int = 10) -> DataFrame:
    """``ranking_quality`` of each user's ``k`` best new items against later ratings.

    Items with an event before ``cutoff`` are known to the user and count neither as
    recommended nor as relevant.  An item is relevant when the user's current
    rating since ``cutoff`` is at least 4.  Users without a valid vector are left out;
    relevant items without one count as missed.
    """
    later = F.col("rated_at") >= F.lit(cutoff).cast("timestamp")
    known = clean.filter(~later).select("user_id", "item_id").distinct()
    liked = latest_ratings(clean.filter(later)).filter("rating >= 4").select("user_id", "item_id")
    users = model.users.select(F.col("id").alias("user_id"))
    relevant = liked.join(known, ["user_id", "item_id"], "left_anti").join(users, "user_id", "left_semi")
    asked = relevant.select(F.col("user_id").alias("id")).distinct()
    served = FactorModel(model.users.join(asked, "id", "left_semi"), model.items, model.rank)
    return ranking_quality(recommend_top_items(served, k, known), relevant, k)
