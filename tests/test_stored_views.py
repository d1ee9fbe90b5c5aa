"""Link history, title index, rank history and the benchmark, which all leave tables or files."""

from __future__ import annotations

import bz2
import datetime
import glob
import re
import unicodedata

import pytest

from linkrank.operators.history import link_spans, links_as_of, write_history
from linkrank.plans import benchmark
from linkrank.plans.changes import LINK_HISTORY_SQL, LINK_PREDICATE, MERGED_CTE, UPDATED_DUMP_SQL, link_history, updated_dump
from linkrank.plans.dump import dump_lines, links_of
from linkrank.plans.ranking import RANK_CONTRIBUTORS_SQL, RANK_LINKS_SQL, rank_contributors, title_search_index
from linkrank.sources.sinks import write_dump
from tests.oracle import assert_same, duck_result


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_link_history(spark, request, folder, scratch_dir):
    data_dir = request.getfixturevalue(folder)
    path = f"{scratch_dir}/history"
    spans = link_history(spark, data_dir, path)
    assert_same(spans, data_dir, LINK_HISTORY_SQL)
    now = spans.where("valid_to is null").select("src", "dst")
    assert_same(now, data_dir, f"WITH {MERGED_CTE} SELECT src, dst FROM cur")
    moment = datetime.datetime(2026, 10, 12, 7, 30)
    known = f"SELECT src, dst FROM ({LINK_HISTORY_SQL}) WHERE coalesce(valid_from <= '{moment}', true) AND coalesce(valid_to > '{moment}', true)"
    then = links_as_of(spark, path, moment)
    assert_same(then, data_dir, known)
    scan = then._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*ended", scan)


def test_spans_of_one_link(spark, scratch_dir):
    at = lambda hour: datetime.datetime(2026, 10, 1, hour)
    rows = [(7, "add", 1), (2, "remove", 3), (3, "add", 3), (3, "add", 3), (1, "remove", 5), (9, "keep", 6), (5, "remove", 7), (6, "add", 9), (8, "add", 10)]
    changes = spark.createDataFrame([("a", "b", i, action, at(h)) for i, action, h in rows], "src string, dst string, change_id long, action string, event_ts timestamp")
    spans = lambda links: sorted((r.valid_from, r.valid_to) for r in link_spans(links, changes).where("src = 'a'").collect())
    links = spark.createDataFrame([("x", "y")], "src string, dst string")
    assert [(a.hour, b and b.hour) for a, b in spans(links)[:1]] == [(1, 5)]
    assert len(spans(links)) == 2
    before = spark.createDataFrame([("a", "b"), ("x", "y")], "src string, dst string")
    found = {(r.src, r.valid_from and r.valid_from.hour, r.valid_to and r.valid_to.hour) for r in link_spans(before, changes).collect()}
    assert found == {("a", None, 5), ("a", 9, None), ("x", None, None)}
    write_history(link_spans(before, changes), f"{scratch_dir}/spans")
    assert [r.src for r in links_as_of(spark, f"{scratch_dir}/spans", at(6)).collect()] == ["x"]


def test_benchmark(spark, small_dir, scratch_dir):
    root = f"{scratch_dir}/benchmark"
    benchmark.run_benchmark(dump_lines(spark, small_dir), root)
    # A run that ranked nothing, and one whose log line is damaged.
    spark.createDataFrame([], "value string").write.text(f"{root}/out/empty-0")
    log = spark.createDataFrame([("('empty-0', 2.5)",), ("('torn-0', ",)], "value string")
    log.write.mode("append").text(f"{root}/log")
    report = {r["run"]: r for r in benchmark.report_benchmark(spark, root).collect()}
    assert set(report) == {*benchmark.RUNS, "empty-0"}
    assert tuple(report.pop("empty-0")) == ("empty-0", None, None, 0, 2.5)
    ranks = duck_result(small_dir, RANK_LINKS_SQL)
    best = min(ranks.itertuples(index=False), key=lambda r: (-round(r.rank, 9), r.url))
    for row in report.values():
        assert row["url"] == best.url.strip("<>") and row["rank"] == pytest.approx(best.rank, rel=1e-9)
        assert row["n_ranked"] == len(ranks) and row["seconds"] > 0
    first = spark.read.text(f"{root}/out/linkrank_rdd-0").first()[0]
    assert first.startswith(("('<", '("<'))


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_updated_dump(spark, request, folder, scratch_dir):
    data_dir, path = request.getfixturevalue(folder), f"{scratch_dir}/dump"
    assert_same(updated_dump(spark, data_dir, path), data_dir, UPDATED_DUMP_SQL)
    lines = [line for name in sorted(glob.glob(f"{path}/part-*.bz2")) for line in bz2.open(name, "rt", encoding="utf-8", newline="\n")]
    assert [line.removesuffix("\n") for line in lines] == list(duck_result(data_dir, UPDATED_DUMP_SQL).sort_values("line_no")["value"])
    with pytest.raises(FileExistsError):
        updated_dump(spark, data_dir, path)


def test_links_that_no_line_can_state(spark, scratch_dir):
    links = [("<a>", "<b>"), ("", "<b>"), ("<a>", "x\ty"), ("<a>", "x\u00a0y"), ("<a>", "b\n")]
    left = write_dump(spark.createDataFrame(links, "src string, dst string"), f"{scratch_dir}/dump", LINK_PREDICATE)
    assert sorted(map(tuple, left.collect())) == sorted([links[1], links[2], links[4]])
    assert spark.read.text(f"{scratch_dir}/dump").count() == 2


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_rank_contributors(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(rank_contributors(spark, data_dir), data_dir, RANK_CONTRIBUTORS_SQL, key=["url", "position"])
