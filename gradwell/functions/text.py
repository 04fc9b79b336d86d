"""Column expressions for parsing raw text lines on the JVM side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  "4", "4.0", "+1", "-0.78", ".5", "1e-3".
DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
# An integer written without a decimal point, with an optional sign.
INTEGER = r"[+-]?[0-9]+"

INT_MAX = 2147483647


def spread(df):
    """``df`` spread over the default parallelism when it has fewer partitions.

    A large file stored as one row group is read by one task; the parsing
    expressions are CPU-heavy, so such input is redistributed round-robin
    first.  Input that already has enough splits is returned unchanged, so
    large datasets are never shuffled for this.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def trim_control(col: Column) -> Column:
    """Strip leading and trailing characters of code 0 to 32 (blanks and controls).

    Spark's ``trim`` removes only spaces, so tabs and other controls need a regex.
    """
    return F.regexp_replace(col, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def is_kept(trimmed: Column, comment: str) -> Column:
    """A trimmed line is parsed when it is not empty and not a comment line."""
    return (trimmed != F.lit("")) & ~trimmed.startswith(comment)


def split_whitespace(trimmed: Column) -> Column:
    """Tokens of an already trimmed line, split on runs of whitespace."""
    return F.split(trimmed, r"\s+")


def split_spaces(trimmed: Column) -> Column:
    """Tokens of an already trimmed line, split on runs of spaces only."""
    return F.split(trimmed, r" +")


def token(tokens: Column, index: int) -> Column:
    """The ``index``-th token (0-based), or null when the line has fewer tokens."""
    return F.try_element_at(tokens, F.lit(index + 1))


def matches(col: Column, pattern: str) -> Column:
    """True when the whole string matches ``pattern``."""
    return col.rlike(f"^({pattern})$")


def fail_unless(ok: Column, message: Column) -> Column:
    """A filter predicate that is true when ``ok`` holds and fails the job otherwise.

    Used as ``df.filter(fail_unless(...))``: a filter is never pruned away by the
    optimizer, so the check runs on every row that reaches the output.
    """
    return F.when(ok, F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))


def location(path: Column, pos: Column) -> Column:
    """``path:pos`` text naming a line in an error message."""
    return F.concat(path, F.lit(":"), pos.cast("string"))


def with_reason(df, reason: Column, name: str = "reason"):
    """``df`` plus a ``reason`` column produced by a one-row generator.

    Filters on a column computed by a projection are pushed below it with the
    expression inlined, which would run the parsing expressions again inside
    the filter.  A generator's output cannot be pushed through, so the parse
    runs once per line however the reason is filtered on afterwards.
    """
    return df.select("*", F.inline(F.array(F.struct(reason.alias(name)))))


def plain_decimal(number: Column) -> Column:
    """A double as decimal text without an exponent that reads back exactly."""
    text = number.cast("string")
    digits = F.regexp_replace(F.substring_index(text, "E", 1), "[-.]", "")
    power = F.substring_index(text, "E", -1).cast("int")
    whole = F.concat(F.rpad(digits, power + 1, "0"), F.lit(".0"))
    split = F.concat(F.substring(digits, F.lit(1), power + 1), F.lit("."), F.substring(digits, power + 2, F.length(digits)))
    size = (
        F.when(power < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits))
        .when(F.length(digits) <= power + 1, whole)
        .otherwise(split)
    )
    return F.when(text.contains("E"), F.concat(F.when(number < 0, F.lit("-")).otherwise(F.lit("")), size)).otherwise(text)
