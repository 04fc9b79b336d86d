"""What was known of items and users at the moment of each rating."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradwell.operators.running import totals_before


def point_in_time_features(clean: DataFrame) -> DataFrame:
    """Each event with the number and mean of the ratings of its item and user known before it.

    An event is known from the later of ``rated_at`` and ``ingested_at`` on, that moment
    excluded, so no feature uses an event that happened or arrived later.  Every event
    enters the timelines of its item and its user twice: as a question when it was
    rated, and as a fact when it became known.  The answers are running totals.
    Returns ``(event_id, user_id, item_id, rating, rated_at, item_n, item_avg, user_n,
    user_avg)``; where nothing was known the number is 0 and the mean null.
    """
    known = F.greatest("rated_at", "ingested_at")
    entry = lambda kind, fact: F.struct(
        F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("key"), (known if fact else F.col("rated_at")).alias("at"),
        F.lit(fact).alias("n"), (F.col("rating") if fact else F.lit(0.0)).alias("stars"),
    )
    entries = F.array(*[entry(kind, fact) for kind in ("item", "user") for fact in (0, 1)])
    # A question holds one id and the time of its event, so only the rating comes along.
    rows = clean.select("event_id", "rating", F.inline(entries))
    rows = rows.withColumn("rating", F.when((F.col("n") == 0) & (F.col("kind") == "item"), F.col("rating")))
    # At one moment the questions come first, so equal times do not count for each other.
    answers = totals_before(rows, ["kind", "key"], ["at", "n", "event_id"], ["n", "stars"]).filter("n = 0")
    of = lambda kind, name: F.max(F.when(F.col("kind") == kind, F.col(name)))
    found = answers.groupBy("event_id").agg(
        of("user", "key").alias("user_id"), of("item", "key").alias("item_id"), F.max("rating").alias("rating"), F.max("at").alias("rated_at"),
        *[of(kind, f"{v}_before").alias(f"{kind}_{v}") for kind in ("item", "user") for v in ("n", "stars")],
    )
    return found.select(
        "event_id", "user_id", "item_id", "rating", "rated_at",
        *[c for kind in ("item", "user") for c in (
            F.col(f"{kind}_n").cast("bigint").alias(f"{kind}_n"),
            F.when(F.col(f"{kind}_n") > 0, F.col(f"{kind}_stars") / F.col(f"{kind}_n")).alias(f"{kind}_avg"))],
    )
