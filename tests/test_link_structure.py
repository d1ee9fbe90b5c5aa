"""Redirects, regions and related pages against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from linkrank.operators.redirects import final_pages, links_between_final_pages
from linkrank.operators.regions import bow_tie_regions
from linkrank.operators.triples import triples
from linkrank.plans.dump import dump_lines, links_of
from linkrank.plans.ranking import REDIRECT, ranks_with_redirects


def follow(url, following):
    """The final page of ``url``."""
    path = []
    while url in following and url not in path:
        path.append(url)
        url = following[url]
    return min(path[path.index(url) :]) if url in path else url


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_ranks_with_redirects(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = triples(dump_lines(spark, data_dir), keep=()).collect()
    following = {}
    for subject, predicate, target in rows:
        if predicate == REDIRECT and subject != target:
            following[subject] = min(target, following.get(subject, target))
    links = {(follow(s, following), follow(o, following)) for s, p, o in rows if p != REDIRECT}
    degree = defaultdict(int)
    for source, _ in links:
        degree[source] += 1
    ranks = dict.fromkeys(degree, 1.0)
    for _ in range(3):
        sums = defaultdict(float)
        for source, target in links:
            if source in ranks:
                sums[target] += ranks[source] / degree[source]
        ranks = {url: 0.15 + 0.85 * total for url, total in sums.items()}
    found = {r["url"]: r["rank"] for r in ranks_with_redirects(spark, data_dir).collect()}
    assert following and found == pytest.approx(ranks, rel=1e-9)


def test_long_chains_and_cycles(spark):
    chain = {f"p{i:04}": f"p{i + 1:04}" for i in range(700)}
    cycle = {f"c{i % 37:02}": f"c{(i + 1) % 37:02}" for i in range(37)} | {f"t{i}": f"t{i + 1}" for i in range(9)} | {"t9": "c20"}
    pair = {"x": "y", "y": "x", "a": "x"}
    for following in (chain, chain | cycle | pair, pair, {}):
        table = spark.createDataFrame(list(following.items()), "url string, next string")
        assert {r["url"]: r["final"] for r in final_pages(table).collect()} == {u: follow(u, following) for u in following}


def test_merging_pages_keeps_self_links(spark):
    rows = [("a", REDIRECT, "b"), ("a", "links", "b"), ("b", "links", "c"), ("b", REDIRECT, "b"), ("c", REDIRECT, "z"), ("c", REDIRECT, "d")]
    table = spark.createDataFrame(rows, "subject string, predicate string, object string")
    assert set(map(tuple, links_between_final_pages(table, REDIRECT).collect())) == {("b", "b"), ("b", "d")}


def plain_regions(links):
    after, before = defaultdict(set), defaultdict(set)
    for a, b in links:
        after[a].add(b)
        before[b].add(a)

    def reach(start, steps):
        found, last = {start}, [start]
        while last:
            last = [b for a in last for b in steps[a] if b not in found and not found.add(b)]
        return found

    pages, parts = {p for link in links for p in link}, []
    for page in sorted(pages):
        if not any(page in part for part in parts):
            parts.append(reach(page, after) & reach(page, before))
    core = max(parts, key=len)  # of equally large ones the first
    led, leading = reach(min(core), after), reach(min(core), before)
    return {p: "core" if p in core else "out" if p in led else "in" if p in leading else "other" for p in pages}


def test_regions_where_the_core_is_not_around_the_best_linked_page(spark):
    star = [("hub", f"s{i}") for i in range(6)] + [(f"r{i}", "hub") for i in range(6)] + [("hub", "h2"), ("h2", "hub")]
    ring = [(f"k{i}", f"k{(i + 1) % 5}") for i in range(5)]
    rings = [(f"{x}{i}", f"{x}{(i + 1) % 3}") for x in "cba" for i in range(3)]
    cases = [star + ring, star + ring + [("s0", "k0"), ("k3", "end")], rings + [("c0", "b0"), ("b1", "a1")], star[:12], [("x", "x")], [("b", "a")]]
    noise = random.Random(3)
    cases += [[(f"n{noise.randrange(14)}", f"n{noise.randrange(14)}") for _ in range(n)] for n in (12, 20)]
    for links in cases:
        table = spark.createDataFrame(sorted(set(links)), "src string, dst string")
        assert dict(map(tuple, bow_tie_regions(table).collect())) == plain_regions(links), links
    assert bow_tie_regions(table.limit(0)).collect() == []


def plain_related(links, k=10):
    sources, targets = defaultdict(set), defaultdict(set)
    for a, b in links:
        sources[b].add(a)
        targets[a].add(b)
    rows = set()
    for page, own in sources.items():
        others = set().union(*(targets[s] for s in own)) - {page}
        scored = [(-len(own & sources[o]) / len(own | sources[o]), o, len(own & sources[o])) for o in others]
        rows |= {(page, i, o, -s, n) for i, (s, o, n) in enumerate(sorted(scored)[:k], 1)}
    return rows
