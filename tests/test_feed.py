import datetime as dt

import pytest
from pyspark.sql import functions as F

from gradwell.operators import feed

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _log(spark, rows):
    schema = "event_id bigint, user_id bigint, item_id bigint, rating float, rated_at timestamp, ingested_at timestamp, source string"
    return spark.createDataFrame(rows, schema)


def _rows():
    h = dt.timedelta(hours=1)
    return [
        (1, 10, 7, 4.0, T0, T0 + h, "web"),
        (1, 10, 7, 4.0, T0, T0 + h, "web"),            # redelivery
        (2, 10, 7, 2.0, T0 + 5 * h, T0 + 6 * h, None),  # re-rate, newer
        (3, 10, 7, 5.0, T0 - 48 * h, T0 + 7 * h, "tv"),  # late and older: must not win
        (4, None, 7, 3.0, T0, T0, "web"),              # quarantined
        (5, 11, 8, None, T0, T0, "web"),               # quarantined
        (6, 11, 8, 0.0, T0, T0 + 30 * h, "mobile"),    # zero rating is kept
    ]


def test_ingest_dedups_and_quarantines(spark):
    clean, quarantine = feed.ingest_rating_log(_log(spark, _rows()))
    assert sorted(r.event_id for r in clean.collect()) == [1, 2, 3, 6]
    assert sorted((r.event_id, r.reason) for r in quarantine.collect()) == [(4, "null user_id"), (5, "null rating")]


def test_latest_rating_ignores_late_older_records_and_merges_idempotently(spark, scratch):
    clean, _ = feed.ingest_rating_log(_log(spark, _rows()))
    table = feed.LatestRatingsTable(spark, scratch)
    first = clean.filter(F.col("event_id").isin(1, 2))
    table.merge(first)
    table.merge(clean)
    table.merge(clean)  # the same records again change nothing
    rows = {(r.user_id, r.item_id): r for r in table.rows().collect()}
    assert rows[(10, 7)].event_id == 2 and rows[(10, 7)].rating == 2.0 and rows[(10, 7)].n_events == 3
    assert rows[(11, 8)].n_events == 1


def test_compaction_changes_no_row(spark, scratch, monkeypatch):
    clean, _ = feed.ingest_rating_log(_log(spark, _rows()))
    expected = sorted(feed.upsert_latest_ratings(clean, f"{scratch}-plain").collect())
    ids = sorted(r.event_id for r in clean.collect())
    for case, compact_after in enumerate(([], [0], range(len(ids)))):
        table = feed.LatestRatingsTable(spark, f"{scratch}-{case}")
        for k, event in enumerate(reversed(ids)):  # newer events first: the later ones arrive late
            table.merge(clean.filter(F.col("event_id") == event))
            if k in compact_after:
                table.compact()
        assert sorted(table.rows().collect()) == expected
    assert len(table.log.in_force()) == 1 and len(table.log.written) == 1
    table.merge(clean)  # merged before the compaction
    assert sorted(table.rows().collect()) == expected

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(table.log, "_publish", stop)
    before = table.log.in_force()
    with pytest.raises(RuntimeError):
        table.compact()
    assert table.log.in_force() == before and sorted(table.rows().collect()) == expected
    monkeypatch.undo()
    table.merge(clean)  # takes the number that the stopped compaction was to have
    assert sorted(table.rows().collect()) == expected


def test_a_merge_stores_its_own_events_only(spark, scratch):
    clean, _ = feed.ingest_rating_log(_log(spark, _rows()))
    table = feed.LatestRatingsTable(spark, scratch)
    for event in (2, 3):  # the older record arrives later
        table.merge(clean.filter(F.col("event_id") == event))
    stored = table.log.read("merged", [1]).first()
    assert (stored.event_id, stored.n_events) == (3, 1)
    assert [(r.event_id, r.n_events) for r in table.rows().collect()] == [(2, 2)]


def test_profiles(spark):
    clean, _ = feed.ingest_rating_log(_log(spark, _rows()))
    late = {r.day: r for r in feed.late_arrival_profile(clean, 24.0).collect()}
    assert late[dt.date(2026, 3, 1)].n_late == 1
    assert late[dt.date(2026, 3, 2)].max_delay_hours == pytest.approx(30.0)
    q = {r.q: r.value for r in feed.approx_user_activity_quantiles(clean).collect()}
    assert q[1.0] == 3
    top = feed.top_rated_items(feed.item_rating_stats(clean), 20).collect()
    assert [(r.rank, r.item_id, r.n_ratings) for r in top] == [(1, 7, 3), (2, 8, 1)]


def _landing(spark, folder, parts):
    for k, rows in enumerate(parts):
        _log(spark, rows).coalesce(1).write.parquet(f"{folder}/part-{k}")


def test_approximate_profile_is_within_five_percent(spark, sf001):
    from gradwell import jobs

    clean = jobs.ingest_rating_log(spark, sf001)
    exact = clean.agg(F.count(F.lit(1)), F.countDistinct("user_id"), F.countDistinct("item_id")).first()
    approx = feed.approx_ratings_summary(clean).first()
    assert approx.n_ratings == exact[0]
    assert abs(approx.approx_users - exact[1]) <= 0.05 * exact[1]
    assert abs(approx.approx_items - exact[2]) <= 0.05 * exact[2]
    counts = sorted(r[0] for r in clean.groupBy("user_id").count().select("count").collect())
    q = {r.q: r.value for r in feed.approx_user_activity_quantiles(clean).collect()}
    assert q[1.0] == counts[-1]
    for level in (0.5, 0.9, 0.99):
        lo = sum(1 for c in counts if c < q[level])
        hi = sum(1 for c in counts if c <= q[level])
        target = level * len(counts)
        assert lo - 0.01 * len(counts) <= target <= hi + 0.01 * len(counts)


def test_streams_read_a_feed_of_part_files(spark, scratch):
    from gradwell import jobs

    _log(spark, _rows()).repartition(3).write.parquet(f"{scratch}/rating_log.parquet")
    assert sorted(r.event_id for r in jobs.stream_rating_ingest(spark, scratch).collect()) == [1, 2, 3, 6]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.stream_rating_ingest(spark, f"{scratch}/missing")


def test_ingest_runs_commit_whole_snapshots(spark, scratch):
    write = lambda rows: feed.write_ingest(feed.checked_records(_log(spark, rows)), scratch)
    assert write([]).count() == 0
    assert sorted(r.event_id for r in write(_rows()).collect()) == [1, 2, 3, 6]
    again = write(_rows())
    assert sorted(r.event_id for r in again.collect()) == [1, 2, 3, 6]
    assert again.columns == feed.CLEAN_COLUMNS


def test_the_feed_is_laid_out_by_its_size_and_shuffled_once(spark, scratch, monkeypatch):
    _log(spark, _rows()).coalesce(1).write.parquet(scratch)
    log, cores = spark.read.parquet(scratch), spark.sparkContext.defaultParallelism
    monkeypatch.setattr(feed, "FEED_PARTITION_BYTES", 50)
    clean = feed.clean_events(log)
    assert clean.rdd.getNumPartitions() > 2 * cores
    plan = feed.latest_ratings(clean)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert {r.item_id: r.n_users for r in feed.item_rating_stats(clean).collect()} == {7: 1, 8: 1}
