"""Graph algorithms checked against plain-Python computations on the same links."""

from __future__ import annotations

import os
from collections import defaultdict, deque

import numpy as np
import pytest

from linkrank.sources import versions
from linkrank.sources.versions import finished_versions
from linkrank.operators import algorithms as alg
from linkrank.plans.dump import links_of
from linkrank.plans.ranking import RANK_LINKS_SQL
from tests.oracle import assert_same


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def graph_case(request, spark):
    """A data folder and its distinct links, for the smallest tables and the odd rows."""
    data_dir = request.getfixturevalue(request.param)
    return data_dir, [(r.src, r.dst) for r in links_of(spark, data_dir).collect()]


def _degrees(edges):
    deg = defaultdict(int)
    for s, _ in edges:
        deg[s] += 1
    return deg


def _round(edges, deg, ranks):
    total = defaultdict(float)
    fed = set()
    for s, d in edges:
        if s in ranks:
            total[d] += ranks[s] / deg[s]
            fed.add(d)
    return {v: 0.15 + 0.85 * total[v] for v in fed}


def test_personalized_without_seed_is_empty(spark):
    links = spark.createDataFrame([("a", "b")], "src string, dst string")
    assert alg.personalized_ranks(links, "zzz", 3).count() == 0


def test_components_on_chain_and_isolated_loop(spark):
    links = spark.createDataFrame(
        [("e", "d"), ("d", "c"), ("c", "b"), ("b", "a"), ("z", "z"), ("x", "y")], "src string, dst string"
    )
    got = {r.url: (r.component, r.size) for r in alg.weak_components(links).collect()}
    assert got == {
        "a": ("a", 5), "b": ("a", 5), "c": ("a", 5), "d": ("a", 5), "e": ("a", 5),
        "z": ("z", 1), "x": ("x", 2), "y": ("x", 2),
    }


def _exact_closeness(edges):
    onward = defaultdict(set)
    for s, d in edges:
        onward[s].add(d)
    total = {u: 0.0 for e in edges for u in e}
    for start in total:
        dist, q = {start: 0}, deque([start])
        while q:
            u = q.popleft()
            for v in onward[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    total[v] += 1 / dist[v]
                    q.append(v)
    return total


def test_giant_part_is_split_over_tasks(spark):
    """With thresholds that fit a small table, adaptive execution splits the largest part's rows."""
    links = spark.range(20000).selectExpr("'hub' AS src", "concat('page', id) AS dst").unionByName(
        spark.range(500).selectExpr("concat('left', id) AS src", "concat('right', id) AS dst")
    )
    limits = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {name: spark.conf.get(name, None) for name in limits}
    try:
        for name, value in limits.items():
            spark.conf.set(name, value)
        found = alg.weak_components(links)
        sizes = [r.size for r in found.collect() if r.component == "hub"]
        assert sizes == [20001] * 20001
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_hops_without_target(spark):
    links = spark.createDataFrame([("a", "b")], "src string, dst string")
    assert alg.hops_to(links, "zzz").count() == 0


def test_resume_does_not_recompute_saved_rounds(spark, small_dir, scratch_dir):
    state = scratch_dir + "/state"
    links = links_of(spark, small_dir)
    alg.resumable_ranks(spark, links, 3, state, stop_after=2)
    rounds = lambda: sorted(r.version for r in finished_versions(spark, state).where("name = 'ranks'").collect())
    assert rounds() == [0, 1, 2]
    alg.resumable_ranks(spark, None, 3, state)
    assert rounds() == [0, 1, 2, 3]


@pytest.mark.parametrize("stopped_at", ["links-0", "ranks-0"])
def test_resume_after_a_stop_while_a_table_was_written(spark, small_dir, scratch_dir, monkeypatch, stopped_at):
    state = scratch_dir + "/stopped"
    links = links_of(spark, small_dir)
    plain_folder = versions.work_folder_name

    def stop(name):
        if name == stopped_at:  # leave some rows behind, as a stopped write does
            spark.createDataFrame([("<half>", "<written>")], "src string, dst string").write.parquet(f"{state}/{name}-left")
            raise KeyboardInterrupt
        return plain_folder(name)

    monkeypatch.setattr(versions, "work_folder_name", stop)
    with pytest.raises(KeyboardInterrupt):
        alg.resumable_ranks(spark, links, 3, state)
    monkeypatch.undo()
    assert_same(alg.resumable_ranks(spark, links, 3, state), small_dir, RANK_LINKS_SQL, ["url"])
