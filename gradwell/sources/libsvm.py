"""LIBSVM examples: ``label index:value ...`` lines with 1-based ascending indices.

Lines arrive as a line table ``(path, pos, line)``.  Parsing, validation and the
dimension scan are DataFrame expressions, so they run in the executors' codegen
stages and never pass lines through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradwell.functions.text import (
    DECIMAL,
    INT_MAX,
    fail_unless,
    is_kept,
    location,
    matches,
    plain_decimal,
    split_spaces,
    spread,
    token,
    trim_control,
    with_reason,
)

FEATURES_TYPE = "struct<size:int,indices:array<int>,values:array<double>>"

# Reasons a LIBSVM line is quarantined, checked in this order.
REASON_LABEL = "label"    # the first token is not a decimal number
REASON_PAIR = "pair"      # a feature token is not index:value (also a tab inside)
REASON_INDEX = "index"    # an index is 0 or does not fit a 32-bit integer
REASON_ORDER = "order"    # indices are not strictly ascending


def select_prefix(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines whose path starts with ``prefix`` (pushed to the parquet scan)."""
    return lines.filter(F.col("path").startswith(prefix))


def parse_libsvm_lines(lines: DataFrame) -> DataFrame:
    """Parse kept lines into tokens, with a ``reason`` column (null when good).

    Output columns: path, pos, line, label, idx (array<bigint>, 1-based),
    vals (array<double>), reason.
    """
    trimmed = trim_control(F.col("line"))
    kept = spread(lines).withColumn("_t", trimmed).filter(is_kept(F.col("_t"), "#"))
    toks = split_spaces(F.col("_t"))
    parsed = kept.select(
        "path",
        "pos",
        "line",
        token(toks, 0).alias("_label"),
        F.slice(toks, 2, F.greatest(F.size(toks) - 1, F.lit(0))).alias("_pairs"),
    )
    pair_ok = F.forall("_pairs", lambda p: matches(p, f"[0-9]+:{DECIMAL}"))
    idx = F.transform("_pairs", lambda p: F.substring_index(p, ":", 1).try_cast("bigint"))
    vals = F.transform("_pairs", lambda p: F.substring_index(p, ":", -1).cast("double"))
    parsed = parsed.select(
        "path",
        "pos",
        "line",
        "_label",
        pair_ok.alias("_pair_ok"),
        F.when(pair_ok, idx).alias("idx"),
        F.when(pair_ok, vals).alias("vals"),
    )
    index_ok = F.forall("idx", lambda i: i.isNotNull() & (i >= 1) & (i <= INT_MAX))
    ordered = F.array_sort(F.array_distinct("idx")) == F.col("idx")
    reason = (
        F.when(~matches(F.col("_label"), DECIMAL), F.lit(REASON_LABEL))
        .when(~F.col("_pair_ok"), F.lit(REASON_PAIR))
        .when(~index_ok, F.lit(REASON_INDEX))
        .when(~ordered, F.lit(REASON_ORDER))
    )
    typed = parsed.select("path", "pos", "line", _safe_double(F.col("_label")).alias("label"), "idx", "vals",
                          "_label", "_pair_ok")
    return with_reason(typed, reason).drop("_label", "_pair_ok")


def _safe_double(col: Column) -> Column:
    return F.when(matches(col, DECIMAL), col.cast("double"))


def _features(dim: int | None) -> Column:
    return F.struct(
        F.lit(dim).cast("int").alias("size"),
        F.transform("idx", lambda i: (i - 1).cast("int")).alias("indices"),
        F.col("vals").alias("values"),
    )


@dataclass
class LibsvmDataset:
    """Parsed examples of one dataset and its feature dimension."""

    examples: DataFrame  # path, pos, label, features
    dim: int | None


def checked_libsvm(lines: DataFrame, prefix: str) -> DataFrame:
    """Parsed good lines of ``prefix``; any malformed line fails the job, naming it."""
    parsed = parse_libsvm_lines(select_prefix(lines, prefix))
    message = F.concat(
        F.lit("malformed LIBSVM line at "),
        location(F.col("path"), F.col("pos")),
        F.lit(" ("),
        F.coalesce(F.col("reason"), F.lit("")),
        F.lit(")"),
    )
    return parsed.filter(fail_unless(F.col("reason").isNull(), message))


def libsvm_dimension(parsed: DataFrame) -> int:
    """Largest 1-based index over the parsed lines, 0 when there are none."""
    row = parsed.agg(F.max(F.array_max("idx")).alias("dim")).first()
    return int(row["dim"] or 0)


def read_libsvm_dataset(lines: DataFrame, prefix: str = "libsvm/ctr/", sized: bool = True) -> LibsvmDataset:
    """Read one LIBSVM dataset: validated examples plus their dimension.

    The dimension scan runs once; the returned examples are lazy and are
    re-validated when computed, so a bad line always fails the job.  With
    ``sized=False`` the scan is skipped: ``dim`` is None and ``features.size``
    null, for consumers (such as training) that take the dimension from their
    own pass over the entries instead of reading the input twice.
    """
    parsed = checked_libsvm(lines, prefix)
    dim = libsvm_dimension(parsed) if sized else None
    examples = parsed.select("path", "pos", "label", _features(dim).alias("features"))
    return LibsvmDataset(examples, dim)


def read_libsvm(lines: DataFrame, prefix: str = "libsvm/ctr/") -> DataFrame:
    """Examples ``(path, pos, label, features)`` of the LIBSVM dataset under ``prefix``."""
    return read_libsvm_dataset(lines, prefix).examples


def read_libsvm_folds(lines: DataFrame, prefix: str, folds: int) -> DataFrame:
    """Examples with a ``fold`` for cross-validation, drawn from the MD5 of the trimmed line.

    Repeated lines share a fold, so no model is tested on a line that it has seen.
    """
    digits = F.substring(F.md5(trim_control(F.col("line"))), 1, 8)
    fold = F.conv(digits, 16, 10).cast("bigint") % folds
    return checked_libsvm(lines, prefix).select(
        "path", "pos", "label", _features(None).alias("features"), fold.cast("int").alias("fold")
    )


def libsvm_text(label: Column, features: Column) -> Column:
    """An example as a LIBSVM line: the label, then ``index:value`` with 1-based indices."""
    pairs = F.zip_with(
        features["indices"],
        features["values"],
        lambda i, v: F.concat((i.cast("bigint") + 1).cast("string"), F.lit(":"), plain_decimal(v)),
    )
    return F.concat_ws(" ", F.array(plain_decimal(label)), pairs)


def write_libsvm_text(examples: DataFrame, output: str) -> DataFrame:
    """Write ``examples`` as LIBSVM text files under ``output/text``.

    Returns the examples' other columns with ``label`` and ``line``, read back from
    ``output/table``.  ``output`` must be a new location.
    """
    others = [c for c in examples.columns if c not in ("label", "features")]
    line = libsvm_text(F.col("label"), F.col("features")).alias("line")
    examples.select(*others, "label", line).write.parquet(f"{output}/table")
    table = examples.sparkSession.read.parquet(f"{output}/table")
    table.select("line").write.text(f"{output}/text")
    return table


def validate_libsvm_lines(lines: DataFrame, prefix: str = "libsvm/") -> tuple[DataFrame, DataFrame]:
    """Split lines under ``prefix`` into a quarantine and the good examples.

    Returns ``(quarantine, examples)``: quarantine rows are ``(path, pos, line,
    reason)`` for every non-skipped line that breaks a rule; examples are the good
    lines read as ``read_libsvm`` would, sized by the good lines' largest index.
    """
    return split_validated(parse_libsvm_lines(select_prefix(lines, prefix)))


def split_validated(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(quarantine, examples)`` from lines already parsed by ``parse_libsvm_lines``.

    Callers that write both outputs persist ``parsed`` first, so the text is
    parsed once for the dimension scan and both outputs.
    """
    quarantine = parsed.filter(F.col("reason").isNotNull()).select("path", "pos", "line", "reason")
    good = parsed.filter(F.col("reason").isNull())
    dim = libsvm_dimension(good)
    examples = good.select("path", "pos", "label", _features(dim).alias("features"))
    return quarantine, examples
