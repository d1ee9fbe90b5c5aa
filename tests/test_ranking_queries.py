"""Ranking jobs against DuckDB check queries and hand-checked graphs."""

from __future__ import annotations

import bz2
import os
import re

import pytest
from pyspark.sql import functions as F

from linkrank.operators.ranking import pagerank
from linkrank.plans import ranking
from linkrank.plans.jobs import rank_file
from linkrank.plans.sql import ranked_sql
from tests.oracle import assert_same, duck_result

CASES = [
    (ranking.three_round_ranks, ranking.RANK_LINKS_SQL, ["url"]),
    (ranking.ranks_compact_job, ranking.RANK_LINKS_SQL, ["url"]),
    (ranking.ranks_tuple_job, ranking.RANK_LINKS_SQL, ["url"]),
    (ranking.ranks_partitioned_job, ranking.RANK_LINKS_SQL, ["url"]),
    (ranking.ten_round_ranks, ranking.PAGERANK_ROUNDS_SQL, ["url"]),
    (ranking.survivors_by_round, ranking.RANK_SURVIVORS_BY_ROUND_SQL, ["round"]),
    (ranking.best_ranked_pages, ranking.TOP_RANKED_URLS_SQL, ["position"]),
    (ranking.rank_beside_degree, ranking.RANK_VS_DEGREE_SQL, ["url"]),
    (ranking.second_round_sources, ranking.ACTIVE_SOURCES_SQL, ["src"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_ranking_job_matches_check_query(spark, medium_dir, job, sql, key):
    assert_same(job(spark, medium_dir), medium_dir, sql, key)


@pytest.mark.parametrize("job,sql,key", CASES[:1] + CASES[5:6], ids=["three_round_ranks", "survivors"])
def test_ranking_job_on_odd_rows(spark, odd_dir, job, sql, key):
    assert_same(job(spark, odd_dir), odd_dir, sql, key)


HAND_GRAPH = [
    ("<a>", "<b>"), ("<a>", "<c>"), ("<a>", "<b>"), ("<b>", "<c>"), ("<c>", "<a>"),
    ("<c>", "<d>"), ("<e>", "<a>"), ("<e>", "<f>"), ("<f>", "<c>"), ("<g>", "<g>"),
]
# Expected ranks worked out by hand with exact fractions; missing pages hold no rank.
HAND_RANKS = {
    0: {"<a>": 1.0, "<b>": 1.0, "<c>": 1.0, "<e>": 1.0, "<f>": 1.0, "<g>": 1.0},
    1: {"<a>": 1.0, "<b>": 0.575, "<c>": 2.275, "<d>": 0.575, "<f>": 0.575, "<g>": 1.0},
    2: {"<a>": 1.116875, "<b>": 0.575, "<c>": 1.5525, "<d>": 1.116875, "<g>": 1.0},
    3: {"<a>": 0.8098125, "<b>": 0.624671875, "<c>": 1.113421875, "<d>": 0.8098125, "<g>": 1.0},
}


def _links(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string").distinct()


@pytest.mark.parametrize("rounds", [0, 1, 2, 3])
@pytest.mark.parametrize("list_links", [10_000, 1])
def test_hand_graph(spark, rounds, list_links):
    got = {r.url: r.rank for r in pagerank(_links(spark, HAND_GRAPH), rounds, list_links=list_links).collect()}
    assert got.keys() == HAND_RANKS[rounds].keys()
    for url, rank in HAND_RANKS[rounds].items():
        assert got[url] == pytest.approx(rank, rel=1e-12)


def test_negative_rounds_give_initial_ranks(spark):
    got = {r.url: r.rank for r in pagerank(_links(spark, HAND_GRAPH), -2).collect()}
    assert got == HAND_RANKS[0]


def test_chain_empties_and_cycle_stays(spark):
    chain = pagerank(_links(spark, [("a", "b"), ("b", "c")]), 3)
    assert chain.count() == 0
    cycle = pagerank(_links(spark, [("a", "b"), ("b", "c"), ("c", "a")]), 3).collect()
    assert sorted(r.url for r in cycle) == ["a", "b", "c"]
    assert all(r.rank == pytest.approx(1.0) for r in cycle)


def test_empty_input(spark):
    assert pagerank(spark.createDataFrame([], "src string, dst string"), 3).count() == 0


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_partition_count_and_list_length_never_change_rows(spark, medium_dir, partitions):
    links = ranking.links_of(spark, medium_dir)
    base = {r.url: r.rank for r in pagerank(links, 3).collect()}
    for most in (10_000, 3):
        got = {r.url: r.rank for r in pagerank(links, 3, num_partitions=partitions, list_links=most).collect()}
        assert got.keys() == base.keys()
        for url in base:
            assert got[url] == pytest.approx(base[url], rel=1e-12)


def test_file_job_reads_bzip2_and_refuses_existing_output(spark, scratch_dir):
    src = os.path.join(scratch_dir, "dump.nt.bz2")
    lines = [f"{s} <p> {d} ." for s, d in HAND_GRAPH] + ["# a comment line", ""]
    with bz2.open(src, "wt", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    out = os.path.join(scratch_dir, "out")
    ranks = rank_file(spark, src, 3, out)
    # The comment line "# a comment" gives the link ("#", "comment") with one source and no feed.
    got = {r.url: r.rank for r in ranks.collect()}
    assert got == pytest.approx(HAND_RANKS[3])
    written = spark.read.text(out).collect()
    parsed = {}
    for row in written:
        body = row.value[1:-1]
        url, num = body.rsplit(",", 1)
        parsed[url] = float(num)
    assert parsed == got
    with pytest.raises(Exception):
        rank_file(spark, src, 3, out)


def test_tuple_lines_quote_like_python(spark):
    import ast

    # Made-up urls for the test, with quotes, a backslash and a comma.
    urls = ["<a>", "<O'Neil>", "<say \"hi\" it's>", "<back\\slash>", "<plain,comma>"]
    df = spark.createDataFrame([(u, 0.5 + i) for i, u in enumerate(urls)], "url string, rank double")
    from linkrank.sources.sinks import with_rank_lines

    for row in with_rank_lines(df, "tuple").collect():
        assert row.line == repr((row.url, row.rank))
        assert ast.literal_eval(row.line) == (row.url, row.rank)


def test_preview_lines(spark, small_dir):
    got = ranking.first_round_preview(spark, small_dir).collect()
    assert len(got) == 100
    urls = [r.url for r in got]
    assert urls == sorted(urls)
    for r in got:
        assert r.line == f"{r.url} has rank: {r.rank}."


def test_sql_rounds_helper_names_last_round():
    assert ranked_sql(2).rstrip().endswith("FROM r2")


def test_adjacency_form_round_equals_link_form(spark):
    from linkrank.operators import graph
    from linkrank.operators.ranking import (
        active_sources,
        adjacency_contributions,
        attach_ranks,
        damped_ranks,
        pagerank_partitioned,
    )

    links = _links(spark, HAND_GRAPH)
    adj = graph.adjacency(links)
    r0 = spark.createDataFrame([(u, 1.0) for u in HAND_RANKS[0]], "url string, rank double")
    contrib = adjacency_contributions(attach_ranks(adj, r0))
    totals = contrib.groupBy("url").agg(F.sum("contrib").alias("total"))
    got = {r.url: r.rank for r in damped_ranks(totals).collect()}
    assert got == pytest.approx(HAND_RANKS[1])
    assert active_sources(adj, r0).count() == 6
    part = {r.url: r.rank for r in pagerank_partitioned(links, 3, 4).collect()}
    assert part == pytest.approx(HAND_RANKS[3])


def test_scan_run_outputs_from_folders(spark, scratch_dir):
    from linkrank.operators.rankfiles import best_per_run
    from linkrank.sources.tables import scan_run_outputs

    root = os.path.join(scratch_dir, "out")
    # Made-up run folders: two part files in one run, one loose notes file that must be skipped.
    os.makedirs(os.path.join(root, "8-df-2"))
    os.makedirs(os.path.join(root, "4-rdd-0"))
    with open(os.path.join(root, "8-df-2", "part-00000"), "w") as fh:
        fh.write("(<u/A>,1.5)\n(<u/B>,2.5)\n")
    with open(os.path.join(root, "4-rdd-0", "part-00000"), "w") as fh:
        fh.write("('<u/C>', 0.5)\n")
    with open(os.path.join(root, "notes.txt"), "w") as fh:
        fh.write("(<u/Z>,9.0)\n")
    lines = scan_run_outputs(spark, root)
    runs = sorted({r.run.rsplit("/", 1)[-1] for r in lines.collect()})
    assert runs == ["4-rdd-0", "8-df-2"]
    assert lines.count() == 3


def test_preview_numbers_print_like_python(spark):
    from linkrank.operators.graph import preview_ranks

    values = [0.15, 1.0, 12345678.9, 2.5e16, 0.575]
    df = spark.createDataFrame([(f"<u{i}>", v) for i, v in enumerate(values)], "url string, rank double")
    got = {r.url: r.line for r in preview_ranks(df, 10).collect()}
    for i, v in enumerate(values):
        assert got[f"<u{i}>"] == f"<u{i}> has rank: {v}."


def test_command_line_job(spark, scratch_dir):
    from linkrank.plans.jobs import main

    src = os.path.join(scratch_dir, "dump.nt")
    with open(src, "w", encoding="utf-8") as fh:
        fh.write("\n".join(f"{s} <p> {d} ." for s, d in HAND_GRAPH) + "\n")
    out = os.path.join(scratch_dir, "tuple-out")
    assert main([src, "3", out, "--format", "tuple", "--partitions", "4"]) == 0
    import ast

    got = dict(ast.literal_eval(r.value) for r in spark.read.text(out).collect())
    assert got == pytest.approx(HAND_RANKS[3])


@pytest.mark.parametrize("list_links", [10_000, 1])
def test_thirty_rounds_end_in_a_plain_table(spark, list_links):
    import contextlib
    import io

    cycle = _links(spark, [("a", "b"), ("b", "c"), ("c", "a"), ("c", "b")])
    ranks = pagerank(cycle, 30, list_links=list_links)
    printed = io.StringIO()
    with contextlib.redirect_stdout(printed):
        ranks.explain()
    plan = printed.getvalue()
    assert "Join" not in plan and "Exchange" not in plan
    assert ranks.count() == 3


def test_rank_mass_moves_as_the_rule_says(spark, medium_dir):
    """Each round's total is 0.85 x the rank held by ranked sources + 0.15 x the new row count."""
    from linkrank.operators.ranking import build_rank_graph, initial_ranks, rank_rounds

    g = build_rank_graph(ranking.links_of(spark, medium_dir))
    try:
        sources = g.degrees.select(F.col("src").alias("url"))
        prev = initial_ranks(g)
        for _, cur in rank_rounds(g, rounds=4, checkpoint_every=1):
            held = prev.join(sources, "url").agg(F.sum("rank")).first()[0] or 0.0
            total, n, low = cur.agg(F.sum("rank"), F.count(F.lit(1)), F.min("rank")).first()
            assert total == pytest.approx(0.85 * held + 0.15 * n, rel=1e-9)
            assert low >= 0.15
            prev = cur
    finally:
        g.unpersist()


@pytest.mark.parametrize("list_links", [10_000, 3])
def test_round_plan_merges_the_cached_lists_as_they_are(spark, small_dir, list_links):
    import contextlib
    import io

    from linkrank.operators.ranking import build_rank_graph, initial_ranks, rank_round

    g = build_rank_graph(ranking.links_of(spark, small_dir), list_links=list_links)
    try:
        printed = io.StringIO()
        with contextlib.redirect_stdout(printed):
            rank_round(g, initial_ranks(g)).explain()
        plan = printed.getvalue()
    finally:
        g.unpersist()
    assert "EvalPython" not in plan
    # Neither a shuffle nor a sort of the lists stands between the cache and the merge.
    merge, lists = plan.index("SortMergeJoin"), plan.index("InMemoryTableScan")
    assert "neighbors" in plan[lists : lists + 200]
    assert merge < lists and not re.search("Exchange|Sort ", plan[merge:lists])


# Made-up dirty dump lines: (line, subject, predicate, object, gives a link).
DIRTY_LINES = [
    ("<a>\t<p>   <c>", "<a>", "<p>", "<c>", True),
    ("  <a> <p> <b> .", "", "<a>", "<p>", True),
    ("<a> <p>", "<a>", "<p>", None, False),
    ("<a> <p> ", "<a>", "<p>", "", True),
    ("", "", None, None, False),
    ("# started 2012-06-04", "#", "started", "2012-06-04", True),
    ('<a> <p> "two words"@en .', "<a>", "<p>", '"two', True),
    ("<a> <p> <c> .", "<a> <p>", "<c>", ".", True),
]


def test_dirty_lines_split_like_the_ranking_jobs(spark):
    from linkrank.operators.triples import dump_edges, parse_triples

    df = spark.createDataFrame([(i, row[0]) for i, row in enumerate(DIRTY_LINES)], "line_id bigint, value string")
    got = {r.line_id: (r.subject, r.predicate, r.object) for r in parse_triples(df).collect()}
    for i, (_, s, p, o, _) in enumerate(DIRTY_LINES):
        assert got[i] == (s, p, o)
    edges = sorted((r.src, r.dst) for r in dump_edges(df).collect())
    want = sorted((s, o) for _, s, _, o, keep in DIRTY_LINES if keep)
    assert edges == want


@pytest.mark.parametrize("fmt", ["compact", "tuple"])
def test_rank_lines_hold_the_ranks(spark, medium_dir, scratch_dir, fmt):
    import ast

    out = os.path.join(scratch_dir, "lines")
    job = {"compact": ranking.compact_rank_lines, "tuple": ranking.tuple_rank_lines}[fmt]
    rows = job(spark, medium_dir, out).collect()
    wanted = dict(duck_result(medium_dir, ranking.RANK_LINKS_SQL).itertuples(index=False, name=None))
    assert {r.url: r["rank"] for r in rows} == pytest.approx(wanted, rel=1e-9)
    assert sorted(r.value for r in spark.read.text(out).collect()) == sorted(r.line for r in rows)
    for r in rows:
        if fmt == "tuple":
            assert ast.literal_eval(r.line) == (r.url, r["rank"])
        else:
            url, _, number = r.line[1:-1].rpartition(",")
            assert r.line[0] + r.line[-1] == "()" and url == r.url and float(number) == r["rank"]


def test_preview_shows_the_first_ranks(spark, medium_dir):
    rows = ranking.first_round_preview(spark, medium_dir).collect()
    wanted = duck_result(medium_dir, ranking.EXPLORE_ONE_ITERATION_SQL)
    assert [r.url for r in rows] == list(wanted["url"])
    assert [r["rank"] for r in rows] == pytest.approx(list(wanted["rank"]), rel=1e-9)
    assert all(r.line == f"{r.url} has rank: {r['rank']}." for r in rows)


def test_existing_output_is_refused_before_ranking(spark, scratch_dir):
    with pytest.raises(FileExistsError):
        ranking.rank_lines(spark.createDataFrame([], "no_lines string"), 3, scratch_dir)


def test_numbering_of_all_rows(spark):
    from linkrank.operators.topk import top_k

    table = spark.range(5000).selectExpr("id", "id % 7 AS kind").repartition(5)
    rows = top_k(table, [F.desc("kind"), F.asc("id")], None).collect()
    assert [(r.kind, r.id) for r in sorted(rows, key=lambda r: r.position)] == sorted(((i % 7, i) for i in range(5000)), key=lambda r: (-r[0], r[1]))
    assert sorted(r.position for r in rows) == list(range(1, 5001))
