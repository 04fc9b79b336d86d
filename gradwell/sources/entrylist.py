"""EntryList coordinate files: ``<prefix>.X`` feature entries and ``<prefix>.Y`` labels.

Both hold ``row col value`` lines, 1-based, in any order, separated by runs of
whitespace, with blank and ``%`` comment lines.  The label file's middle token
means nothing and is never parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradwell.functions.text import (
    DECIMAL,
    INT_MAX,
    INTEGER,
    fail_unless,
    is_kept,
    location,
    matches,
    split_whitespace,
    spread,
    token,
    trim_control,
)


def clean_lines(lines: DataFrame, prefix: str = "entry/") -> DataFrame:
    """Trim lines under ``prefix`` and drop blank and ``%`` comment lines.

    Output ``(path, pos, line)`` with the trimmed line; inner text is unchanged.
    """
    trimmed = trim_control(F.col("line"))
    return (
        lines.filter(F.col("path").startswith(prefix))
        .select("path", "pos", trimmed.alias("line"))
        .filter(is_kept(F.col("line"), "%"))
    )


def _tokens(lines: DataFrame, prefix: str, suffix: str) -> DataFrame:
    selected = lines.filter(F.col("path").startswith(prefix) & F.col("path").endswith(suffix))
    cleaned = clean_lines(spread(selected), prefix)
    return cleaned.select("path", "pos", split_whitespace(F.col("line")).alias("tok"))


def _message(kind: str) -> F.Column:
    return F.concat(F.lit(f"malformed EntryList {kind} line at "), location(F.col("path"), F.col("pos")))


def read_entry_features(lines: DataFrame, prefix: str = "entry/ad/") -> DataFrame:
    """Feature entries ``(path, pos, row_id, col_id, value)`` of the ``.X`` files, 0-based.

    Every kept line must hold exactly three tokens: integer row, integer column
    and a decimal value; anything else fails the job, naming the line.  Repeated
    ``(row, col)`` entries stay separate rows here.
    """
    tok = _tokens(lines, prefix, ".X")
    row = token(F.col("tok"), 0)
    col = token(F.col("tok"), 1)
    val = token(F.col("tok"), 2)
    ok = (
        (F.size("tok") == 3)
        & matches(row, INTEGER)
        & matches(col, INTEGER)
        & matches(val, DECIMAL)
    )
    typed = tok.filter(fail_unless(ok, _message("feature"))).select(
        "path",
        "pos",
        (row.try_cast("bigint") - 1).alias("row_id"),
        (col.try_cast("bigint") - 1).alias("_col"),
        val.cast("double").alias("value"),
    )
    in_range = F.col("row_id").isNotNull() & F.col("_col").between(0, INT_MAX - 1)
    return typed.filter(fail_unless(in_range, _message("feature"))).select(
        "path", "pos", "row_id", F.col("_col").cast("int").alias("col_id"), "value"
    )


def read_entry_labels(lines: DataFrame, prefix: str = "entry/ad/") -> DataFrame:
    """Row labels ``(path, pos, row_id, label)`` of the ``.Y`` files, 0-based row ids.

    Exactly three tokens per kept line; the second is ignored.  A row labeled
    twice gives two rows.
    """
    tok = _tokens(lines, prefix, ".Y")
    row = token(F.col("tok"), 0)
    val = token(F.col("tok"), 2)
    ok = (F.size("tok") == 3) & matches(row, INTEGER) & matches(val, DECIMAL)
    typed = tok.filter(fail_unless(ok, _message("label"))).select(
        "path",
        "pos",
        (row.try_cast("bigint") - 1).alias("row_id"),
        val.cast("double").alias("label"),
    )
    return typed.filter(fail_unless(F.col("row_id").isNotNull(), _message("label")))


def read_entrylist_dataset(lines: DataFrame, prefix: str = "entry/ad/"):
    """Examples of an EntryList pair, keyed by their label line, and the dimension.

    Returns ``(examples, dim)`` where examples are ``(path, pos, row_id, label,
    features)``: ``path`` and ``pos`` name the label line, which makes every
    example unique even when a row is labeled twice.  ``dim`` is the largest
    column plus one over all entries, taken before labels are attached, so
    unlabeled rows count.
    """
    from gradwell.operators.features import assemble_sparse_rows, attach_labels, entry_dimension

    entries = read_entry_features(lines, prefix)
    labels = read_entry_labels(lines, prefix)
    dim = entry_dimension(entries)
    rows = assemble_sparse_rows(entries)
    joined = attach_labels(rows, labels)
    features = F.struct(
        F.lit(dim).cast("int").alias("size"),
        F.col("indices").alias("indices"),
        F.col("values").alias("values"),
    )
    return joined.select("path", "pos", "row_id", "label", features.alias("features")), dim


def read_entrylist(lines: DataFrame, prefix: str = "entry/ad/") -> DataFrame:
    """Labeled sparse examples ``(row_id, label, features)`` of an EntryList pair."""
    examples, _ = read_entrylist_dataset(lines, prefix)
    return examples.select("row_id", "label", "features")
