"""Rating triple files: ``user item rating`` lines separated by runs of whitespace."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradwell.functions.text import (
    DECIMAL,
    INTEGER,
    fail_unless,
    is_kept,
    location,
    matches,
    split_whitespace,
    spread,
    token,
    trim_control,
    with_reason,
)

REASON_TOKENS = "tokens"  # not exactly three tokens
REASON_NUMBER = "number"  # an id with a decimal point or a rating that is not a number


def _parsed(lines: DataFrame, prefix: str) -> DataFrame:
    trimmed = trim_control(F.col("line"))
    kept = (
        spread(lines.filter(F.col("path").startswith(prefix)))
        .withColumn("_t", trimmed)
        .filter(is_kept(F.col("_t"), "%"))
    )
    tok = split_whitespace(F.col("_t"))
    user, item, rating = token(tok, 0), token(tok, 1), token(tok, 2)
    user_id = user.try_cast("bigint")
    item_id = item.try_cast("bigint")
    typed = kept.select(
        "path",
        "pos",
        "line",
        user_id.alias("user_id"),
        item_id.alias("item_id"),
        F.when(matches(rating, DECIMAL), rating.cast("double")).alias("rating"),
        tok.alias("_tok"),
    )
    tok = F.col("_tok")
    user, item, rating = token(tok, 0), token(tok, 1), token(tok, 2)
    numbers_ok = matches(user, INTEGER) & matches(item, INTEGER) & matches(rating, DECIMAL)
    reason = (
        F.when(F.size(tok) != 3, F.lit(REASON_TOKENS))
        .when(~numbers_ok | F.col("user_id").isNull() | F.col("item_id").isNull(), F.lit(REASON_NUMBER))
    )
    return with_reason(typed, reason).drop("_tok")


def read_ratings(lines: DataFrame, prefix: str = "ratings/main/", precision: str = "double") -> DataFrame:
    """Ratings ``(path, pos, user_id, item_id, rating)`` of the files under ``prefix``.

    A malformed kept line fails the job, naming its path and position.
    ``precision="float"`` holds ratings in single precision, as the tiled
    factorization does.
    """
    parsed = _parsed(lines, prefix)
    message = F.concat(
        F.lit("malformed rating line at "),
        location(F.col("path"), F.col("pos")),
        F.lit(" ("),
        F.coalesce(F.col("reason"), F.lit("")),
        F.lit(")"),
    )
    good = parsed.filter(fail_unless(F.col("reason").isNull(), message))
    return good.select("path", "pos", "user_id", "item_id", F.col("rating").cast(precision).alias("rating"))


def validate_rating_lines(lines: DataFrame, prefix: str = "ratings/") -> tuple[DataFrame, DataFrame]:
    """Split rating lines into ``(quarantine, ratings)``.

    Quarantine rows are ``(path, pos, line, reason)`` with reason ``tokens`` when
    a line does not hold three tokens and ``number`` otherwise; ratings are the
    good lines as ``read_ratings`` returns them.
    """
    return split_validated(parse_rating_lines(lines, prefix))


def parse_rating_lines(lines: DataFrame, prefix: str = "ratings/") -> DataFrame:
    """Kept lines under ``prefix`` with typed fields and a ``reason`` (null when good)."""
    return _parsed(lines, prefix)


def split_validated(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(quarantine, ratings)`` from lines parsed by ``parse_rating_lines``."""
    quarantine = parsed.filter(F.col("reason").isNotNull()).select("path", "pos", "line", "reason")
    ratings = parsed.filter(F.col("reason").isNull()).select("path", "pos", "user_id", "item_id", "rating")
    return quarantine, ratings
