"""Ranking over a graph where one source and one target each hold a third of all links."""

from __future__ import annotations

from collections import defaultdict

import pytest

from linkrank.operators.ranking import build_rank_graph, pagerank, rank_rounds


def _skewed_links():
    # Made-up graph: a list page linking to 1,000 pages, 1,000 pages linking to one hub,
    # and a sparse ring with chords among 1,000 other pages.
    links = {("<list>", f"<p{i}>") for i in range(1000)}
    links |= {(f"<q{i}>", "<hub>") for i in range(1000)}
    links |= {(f"<p{i}>", f"<p{(i * 7 + 3) % 1000}>") for i in range(1000)}
    links |= {("<hub>", "<list>"), ("<p1>", "<q1>"), ("<p2>", "<hub>")}
    return sorted(links)


def _python_ranks(links, rounds):
    deg = defaultdict(int)
    for s, _ in links:
        deg[s] += 1
    ranks = {s: 1.0 for s in deg}
    for _ in range(rounds):
        total, fed = defaultdict(float), set()
        for s, d in links:
            if s in ranks:
                total[d] += ranks[s] / deg[s]
                fed.add(d)
        ranks = {v: 0.15 + 0.85 * total[v] for v in fed}
    return ranks


def test_a_source_with_very_many_links_has_several_lists(spark):
    links = spark.createDataFrame(_skewed_links(), "src string, dst string")
    g = build_rank_graph(links, num_partitions=8, list_links=100)
    try:
        assert [r.src for r in g.split.collect()] == ["<list>"]
        sizes = [sum(r.src == "<list>" for r in part) for part in g.adjacency.rdd.glom().collect()]
        assert sum(sizes) == 10 and sum(n > 0 for n in sizes) > 3
        got = None
        for _, got in rank_rounds(g, rounds=3):
            pass
        got = {r.url: r.rank for r in got.collect()}
    finally:
        g.unpersist()
    want = _python_ranks(_skewed_links(), 3)
    assert got.keys() == want.keys()
    for url, rank in want.items():
        assert got[url] == pytest.approx(rank, rel=1e-12)


def test_whole_lists_give_the_same_ranks(spark):
    links = spark.createDataFrame(_skewed_links(), "src string, dst string")
    spread = {r.url: r.rank for r in pagerank(links, 3, num_partitions=8, list_links=50).collect()}
    single = {r.url: r.rank for r in pagerank(links, 3, num_partitions=8, list_links=10**9).collect()}
    assert spread.keys() == single.keys()
    for url in spread:
        assert spread[url] == pytest.approx(single[url], rel=1e-12)
