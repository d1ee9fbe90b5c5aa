"""Change-feed jobs (batch and streaming) against DuckDB check queries."""

from __future__ import annotations

import os
import re
from unittest.mock import Mock

import duckdb
import pytest

from linkrank.plans import changes
from linkrank.streaming import changes as sc
from linkrank.streaming import dump as sd
from linkrank.sources.tables import stream_table
from linkrank.sources.versions import newest_version
from linkrank.plans.ranking import RANK_LINKS_SQL
from tests.oracle import assert_same, duck_result

CASES = [
    (changes.merged_link_table, changes.MERGE_CHANGES_INTO_EDGES_SQL, ["src", "dst"]),
    (changes.ranks_after_changes, changes.RANK_AFTER_CHANGES_SQL, ["url"]),
    (changes.rank_shift, changes.RANK_SHIFT_AFTER_CHANGES_SQL, ["url"]),
    (changes.link_churn, changes.LINK_CHURN_SQL, ["src"]),
    (changes.deduplicated_changes, changes.STREAM_DEDUP_CHANGES_SQL, ["change_id"]),
    (changes.live_link_state, changes.STREAM_EDGE_STATE_SQL, ["src", "dst"]),
    (changes.live_out_degrees, changes.STREAM_OUT_DEGREE_LIVE_SQL, ["src"]),
    (changes.hourly_change_counts, changes.STREAM_HOURLY_CHANGE_COUNTS_SQL, ["window_start", "action"]),
    (changes.late_changes, changes.STREAM_LATE_CHANGES_SQL, ["change_id"]),
    (changes.daily_top_targets, changes.STREAM_TOP_TARGETS_DAILY_SQL, ["day", "position"]),
    (changes.validated_changes, changes.STREAM_CHANGE_VALIDATION_SQL, ["change_id"]),
    (changes.streamed_best_rank_per_run, changes.STREAM_BEST_RANK_PER_RUN_SQL, ["run"]),
    (changes.streamed_dump_ranks, changes.STREAM_RANKS_SQL, ["url"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_change_job_matches_check_query(spark, medium_dir, job, sql, key):
    assert_same(job(spark, medium_dir), medium_dir, sql, key)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_change_job_on_odd_rows(spark, odd_dir, job, sql, key):
    assert_same(job(spark, odd_dir), odd_dir, sql, key)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_daily_pages_estimate_within_two_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r.day: r.n_pages for r in changes.daily_pages_changed(spark, data_dir).collect()}
    want = duck_result(
        data_dir,
        "SELECT CAST(event_ts::TIMESTAMP AS DATE) AS day, count(DISTINCT src) AS n FROM link_changes GROUP BY 1",
    )
    want = {r.day.date() if hasattr(r.day, "date") else r.day: r.n for r in want.itertuples()}
    assert got.keys() == want.keys()
    for day, n in want.items():
        assert abs(got[day] - n) <= 0.02 * n


def _split_table(src_dir, name, out_root, parts=3, order="line_id"):
    """Copy one table into ``parts`` files under ``out_root/<name>.parquet/``, in ``order``."""
    folder = os.path.join(out_root, f"{name}.parquet")
    os.makedirs(folder)
    con = duckdb.connect()
    n = con.execute(f"SELECT count(*) FROM read_parquet('{src_dir}/{name}.parquet')").fetchone()[0]
    size = n // parts + 1
    paths = []
    for i in range(parts):
        path = os.path.join(out_root, f"part-{i}.parquet")
        con.execute(
            f"COPY (SELECT * FROM read_parquet('{src_dir}/{name}.parquet') ORDER BY {order} "
            f"LIMIT {size} OFFSET {i * size}) TO '{path}' (FORMAT parquet)"
        )
        paths.append(path)
    return folder, paths


def test_link_state_resumes_after_stop(spark, medium_dir, scratch_dir):
    """Stop after the first file, restart with the rest: same state, nothing applied twice."""
    folder, parts = _split_table(medium_dir, "link_changes", scratch_dir, order="ingest_ts, change_id")
    root = os.path.join(scratch_dir, "state")
    os.rename(parts[0], os.path.join(folder, "part-0.parquet"))
    sc.run_link_state(stream_table(spark, scratch_dir, "link_changes", max_files_per_trigger=1), root)
    for p in parts[1:]:
        os.rename(p, os.path.join(folder, os.path.basename(p)))
    sc.run_link_state(stream_table(spark, scratch_dir, "link_changes", max_files_per_trigger=1), root)
    # A third run with no new input changes nothing.
    sc.run_link_state(stream_table(spark, scratch_dir, "link_changes", max_files_per_trigger=1), root)
    assert_same(sc.present_link_state(spark, root), medium_dir, changes.STREAM_EDGE_STATE_SQL, ["src", "dst"])
    dedup_root = os.path.join(scratch_dir, "dedup")
    sc.run_dedup(stream_table(spark, scratch_dir, "link_changes", max_files_per_trigger=1), dedup_root)
    assert_same(sc.dedup_view(spark, dedup_root), medium_dir, changes.STREAM_DEDUP_CHANGES_SQL, ["change_id"])


def test_streamed_dump_over_several_batches(spark, small_dir, scratch_dir, monkeypatch):
    _, parts = _split_table(small_dir, "triple_lines", scratch_dir)
    folder = os.path.join(scratch_dir, "triple_lines.parquet")
    for p in parts:
        os.rename(p, os.path.join(folder, os.path.basename(p)))
    root = os.path.join(scratch_dir, "ranks")
    sd.run_streamed_ranking(stream_table(spark, scratch_dir, "triple_lines", max_files_per_trigger=1), root)
    assert_same(sd.ranks_view(spark, root), small_dir, RANK_LINKS_SQL, ["url"])
    # A run that stops while it ranks leaves the last complete table in use.
    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(sd, "pagerank", Mock(side_effect=KeyboardInterrupt))
        sd.run_streamed_ranking(stream_table(spark, scratch_dir, "triple_lines", max_files_per_trigger=1), root)
    assert_same(sd.ranks_view(spark, root), small_dir, RANK_LINKS_SQL, ["url"])


def test_merging_the_same_changes_twice_changes_nothing(spark, small_dir, scratch_dir):
    from linkrank.plans.dump import links_of
    from linkrank.sources.tables import read_table

    sc.start_link_table(links_of(spark, small_dir), scratch_dir)
    feed = read_table(spark, small_dir, "link_changes")
    once = changes.merge_into_link_table(spark, scratch_dir, feed, 0)
    twice = changes.merge_into_link_table(spark, scratch_dir, feed, 1)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.groupBy("src", "dst").count().where("count > 1").count() == 0


def test_out_degree_live_resumes_with_kept_base(spark, medium_dir, scratch_dir):
    from linkrank.plans.dump import links_of

    folder, parts = _split_table(medium_dir, "link_changes", scratch_dir, order="ingest_ts, change_id")
    root = os.path.join(scratch_dir, "degrees")
    os.rename(parts[0], os.path.join(folder, "part-0.parquet"))
    sc.run_out_degree_live(links_of(spark, medium_dir), stream_table(spark, scratch_dir, "link_changes", 1), root)
    for p in parts[1:]:
        os.rename(p, os.path.join(folder, os.path.basename(p)))
    sc.run_out_degree_live(links_of(spark, medium_dir), stream_table(spark, scratch_dir, "link_changes", 1), root)
    assert_same(sc.out_degree_view(spark, root), medium_dir, changes.STREAM_OUT_DEGREE_LIVE_SQL, ["src"])


def test_snapshots_replace_the_batches_before_them(spark, small_dir, scratch_dir):
    """After many batches readers open the newest snapshot and later batches; a batch that is run again changes nothing."""
    from linkrank.plans.dump import links_of

    folder, parts = _split_table(small_dir, "link_changes", scratch_dir, parts=6, order="hash(change_id)")
    for p in parts:
        os.rename(p, os.path.join(folder, os.path.basename(p)))
    root = os.path.join(scratch_dir, "degrees")
    feed = stream_table(spark, scratch_dir, "link_changes", 1)
    sc.run_out_degree_live(links_of(spark, small_dir), feed, root, snapshot_every=2)
    assert newest_version(spark, root, "links")[0] == newest_version(spark, root, "degrees")[0] == 3
    for view in (sc.link_state_view, sc.out_degree_view):
        plan = view(spark, root)._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"PartitionFilters: \[[^\]]*batch_id#\d+ > 3\)", plan)
    assert_same(sc.out_degree_view(spark, root), small_dir, changes.STREAM_OUT_DEGREE_LIVE_SQL, ["src"])
    # Without its commit, the last batch runs again on restart.
    os.rename(f"{root}/_checkpoint/commits/5", f"{scratch_dir}/commit-5")
    os.rename(f"{root}/_checkpoint/commits/.5.crc", f"{scratch_dir}/commit-5.crc")
    sc.run_out_degree_live(links_of(spark, small_dir), feed, root, snapshot_every=2)
    assert_same(sc.out_degree_view(spark, root), small_dir, changes.STREAM_OUT_DEGREE_LIVE_SQL, ["src"])


def test_continuous_trigger_returns_a_running_query(spark, small_dir, scratch_dir):
    root = os.path.join(scratch_dir, "continuous")
    query = sc.run_dedup(stream_table(spark, small_dir, "link_changes"), root, processing_time="1 second")
    try:
        assert query is not None and query.isActive
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same(sc.dedup_view(spark, root), small_dir, changes.STREAM_DEDUP_CHANGES_SQL, ["change_id"])


@pytest.mark.parametrize(
    "run,view,sql,key",
    [
        (sc.run_hourly_counts, sc.hourly_view, changes.STREAM_HOURLY_CHANGE_COUNTS_SQL, ["window_start", "action"]),
        (sc.run_late_routing, sc.late_view, changes.STREAM_LATE_CHANGES_SQL, ["change_id"]),
        (sc.run_daily_adds, sc.daily_leaders_view, changes.STREAM_TOP_TARGETS_DAILY_SQL, ["day", "position"]),
        (sc.run_validation, sc.validation_view, changes.STREAM_CHANGE_VALIDATION_SQL, ["change_id"]),
    ],
    ids=["hourly", "late", "daily", "validation"],
)
def test_stream_jobs_over_several_batches(spark, medium_dir, scratch_dir, run, view, sql, key):
    """The feed arrives as four files in delivery order, one per micro-batch."""
    folder, parts = _split_table(medium_dir, "link_changes", scratch_dir, parts=4, order="ingest_ts, change_id")
    for p in parts:
        os.rename(p, os.path.join(folder, os.path.basename(p)))
    root = os.path.join(scratch_dir, "job")
    run(stream_table(spark, scratch_dir, "link_changes", max_files_per_trigger=1), root)
    assert_same(view(spark, root), medium_dir, sql, key)


def test_daily_page_sketches_merge_across_batches(spark, medium_dir, scratch_dir):
    folder, parts = _split_table(medium_dir, "link_changes", scratch_dir, parts=4, order="ingest_ts, change_id")
    for p in parts:
        os.rename(p, os.path.join(folder, os.path.basename(p)))
    root = os.path.join(scratch_dir, "pages")
    sc.run_daily_page_sketches(stream_table(spark, scratch_dir, "link_changes", max_files_per_trigger=1), root)
    got = {r.day: r.n_pages for r in sc.daily_pages_view(spark, root).collect()}
    want = duck_result(
        medium_dir,
        "SELECT CAST(event_ts::TIMESTAMP AS DATE) AS day, count(DISTINCT src) AS n FROM link_changes GROUP BY 1",
    )
    want = {r.day.date() if hasattr(r.day, "date") else r.day: r.n for r in want.itertuples()}
    assert got.keys() == want.keys()
    for day, n in want.items():
        assert abs(got[day] - n) <= 0.02 * n


def test_best_rank_per_run_over_several_batches(spark, medium_dir, scratch_dir):
    from linkrank.streaming import rankfiles as sr

    folder, parts = _split_table(medium_dir, "rank_lines", scratch_dir, parts=3)
    for p in parts:
        os.rename(p, os.path.join(folder, os.path.basename(p)))
    root = os.path.join(scratch_dir, "best")
    sr.run_best_per_run(stream_table(spark, scratch_dir, "rank_lines", max_files_per_trigger=1), root)
    assert_same(sr.best_view(spark, root), medium_dir, changes.STREAM_BEST_RANK_PER_RUN_SQL, ["run"])
