import pytest

from gradwell.operators.features import assemble_sparse_rows, entry_dimension
from gradwell.sources import entrylist, libsvm, ratings
from tests.conftest import lines_frame


def test_libsvm_parses_bare_labels_signs_and_sizes(spark):
    lines = lines_frame(spark, [
        ("d/a", "+1 1:1 3:2.5"),
        ("d/a", "  0\t"),
        ("d/a", "# a comment"),
        ("d/a", ""),
        ("d/a", "-1 2:1e-3 4:.5"),
    ])
    ds = libsvm.read_libsvm_dataset(lines, "d/")
    rows = sorted(ds.examples.collect(), key=lambda r: r.pos)
    assert ds.dim == 4
    assert [r.label for r in rows] == [1.0, 0.0, -1.0]
    assert rows[0].features.indices == [0, 2] and rows[0].features.values == [1.0, 2.5]
    assert rows[1].features.indices == [] and rows[1].features.size == 4
    assert rows[2].features.values == [0.001, 0.5]


@pytest.mark.parametrize("bad", ["1 0:1", "1 3:1 2:1", "1 2:1 2:1", "x 1:1", "1 1:1\t2:1", "1 1:a"])
def test_libsvm_malformed_line_fails_naming_it(spark, bad):
    lines = lines_frame(spark, [("d/a", "1 1:1"), ("d/a", bad)])
    with pytest.raises(Exception, match="d/a:6"):
        libsvm.read_libsvm(lines, "d/").collect()


def test_libsvm_validation_gives_one_reason_per_bad_line(spark):
    lines = lines_frame(spark, [
        ("d/a", "1 1:1"), ("d/a", "1 0:1"), ("d/a", "1 3:1 2:1"), ("d/a", "x 1:1"), ("d/a", "1 1:1\t2:1"),
    ])
    quarantine, good = libsvm.validate_libsvm_lines(lines, "d/")
    reasons = {r.line: r.reason for r in quarantine.collect()}
    assert reasons == {"1 0:1": "index", "1 3:1 2:1": "order", "x 1:1": "label", "1 1:1\t2:1": "pair"}
    assert good.count() == 1


def test_entrylist_golden(spark):
    # The small EntryList pair of the design notes: one unlabeled row sets the dimension.
    lines = lines_frame(spark, [
        ("t.X", "% features"), ("t.X", "1 3 2.0"), ("t.X", "1 1 1.0"), ("t.X", ""),
        ("t.X", "  2\t2 1.0"), ("t.X", "3 5 7.0"),
        ("t.Y", "% labels"), ("t.Y", "1 1 3.0"), ("t.Y", "2 9 -1.0"), ("t.Y", "4 1 8.0"),
    ])
    examples, dim = entrylist.read_entrylist_dataset(lines, "t")
    assert dim == 5
    got = sorted((r.row_id, r.label, r.features.indices, r.features.values) for r in examples.collect())
    assert got == [(0, 3.0, [0, 2], [1.0, 2.0]), (1, -1.0, [1], [1.0])]


def test_repeated_entries_are_summed(spark):
    lines = lines_frame(spark, [("t.X", "1 1 2"), ("t.X", "1 1 3"), ("t.X", "1 2 0")])
    rows = assemble_sparse_rows(entrylist.read_entry_features(lines, "t")).collect()
    assert [(r.row_id, r.indices, r.values) for r in rows] == [(0, [0, 1], [5.0, 0.0])]
    assert entry_dimension(entrylist.read_entry_features(lines, "t")) == 2


@pytest.mark.parametrize("bad", ["1 2", "1 2 3 4", "1.0 2 3", "1 2 NA"])
def test_rating_line_errors(spark, bad):
    lines = lines_frame(spark, [("r/a", "1 2 3"), ("r/a", bad)])
    with pytest.raises(Exception, match="r/a:6"):
        ratings.read_ratings(lines, "r/").collect()


def test_rating_lines_trimmed_and_blank_skipped(spark):
    lines = lines_frame(spark, [("r/a", "  1\t2  4.0 "), ("r/a", ""), ("r/a", "3 4 5")])
    got = sorted((r.user_id, r.item_id, r.rating) for r in ratings.read_ratings(lines, "r/").collect())
    assert got == [(1, 2, 4.0), (3, 4, 5.0)]
    quarantine, good = ratings.validate_rating_lines(
        lines_frame(spark, [("r/a", "1 2"), ("r/a", "1.0 2 3"), ("r/a", "1 2 3")]), "r/"
    )
    assert sorted((r.line, r.reason) for r in quarantine.collect()) == [("1 2", "tokens"), ("1.0 2 3", "number")]
    assert good.count() == 1


def test_clean_lines_keeps_inner_text(spark):
    lines = lines_frame(spark, [("entry/a.X", "\t A  b \x01"), ("entry/a.X", "% c"), ("entry/a.X", " ")])
    rows = entrylist.clean_lines(lines, "entry/").collect()
    assert [r.line for r in rows] == ["A  b"]
    assert rows[0].pos == 0 and rows[0].path == "entry/a.X"


def test_defective_dataset_fails_by_name_and_validates_line_by_line(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/libsvm_lines.parquet")
    with pytest.raises(Exception, match="libsvm/raw/"):
        libsvm.read_libsvm(lines, "libsvm/raw/").collect()
    quarantine, good = libsvm.validate_libsvm_lines(lines, "libsvm/raw/")
    parsed = libsvm.parse_libsvm_lines(libsvm.select_prefix(lines, "libsvm/raw/"))
    assert quarantine.count() + good.count() == parsed.count()
    assert quarantine.count() > 0 and good.count() > 0
    assert quarantine.groupBy("path", "pos").count().filter("count > 1").count() == 0
