"""Daily summaries of the rating feed that answer for any range of days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradwell.operators.feed import utc_day


def daily_summaries(clean: DataFrame, precision: int = 14) -> DataFrame:
    """``(day, n_ratings, users)`` per UTC date of ``rated_at``.

    ``users`` is a HyperLogLog sketch of the active users with ``2 ** precision``
    registers, which gives a standard error below 1%.  Sketches of several days unite
    without counting anyone twice.
    """
    return clean.groupBy(utc_day(F.col("rated_at")).alias("day")).agg(
        F.count("*").alias("n_ratings"), F.hll_sketch_agg("user_id", precision).alias("users")
    )


def active_user_trend(summaries: DataFrame, windows: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """``(day, window_days, n_ratings, approx_users)`` of the days that end with each day.

    Reads the summaries only.  Days without events between the first and the last have
    rows too.
    """
    span = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter("first IS NOT NULL")
    lengths = F.explode(F.array(*[F.lit(w) for w in windows]))
    days = span.select(F.explode(F.sequence("first", "last")).alias("day")).select("day", lengths.alias("window_days"))
    # A day counts in the windows of the days that follow it.
    ahead = F.explode(F.sequence(F.lit(0), F.col("window_days") - 1))
    counted = summaries.select("*", lengths.alias("window_days")).select("*", ahead.alias("ahead")).groupBy(
        F.date_add("day", F.col("ahead")).alias("day"), "window_days"
    ).agg(F.sum("n_ratings").alias("n_ratings"), F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"))
    found = days.join(counted, ["day", "window_days"], "left")
    return found.select("day", "window_days", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_ratings", "approx_users")])
