"""Approximate dump statistics checked against exact values computed in DuckDB."""

from __future__ import annotations

import pytest

from linkrank.plans import dump
from linkrank.plans.sql import TRIPLES_CTE
from tests.oracle import duck_result


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_distinct_urls_within_two_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = dump.distinct_url_estimate(spark, data_dir).first().n_urls
    want = duck_result(
        data_dir, f"WITH {TRIPLES_CTE} SELECT count(*) AS n FROM (SELECT subject FROM trip UNION SELECT object FROM trip)"
    ).n[0]
    assert abs(got - want) <= 0.02 * want


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_in_degree_quantiles_fall_in_range(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    degrees = sorted(
        duck_result(data_dir, f"WITH {TRIPLES_CTE} SELECT count(*) AS n FROM e GROUP BY dst").n.tolist()
    )
    n = len(degrees)
    got = {r.q: r.in_degree for r in dump.in_degree_quantiles(spark, data_dir).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    for q, value in got.items():
        positions = [i for i, d in enumerate(degrees) if d == value]
        assert positions, value
        lo, hi = positions[0], positions[-1]
        assert lo <= q * n + 0.01 * n and hi >= q * n - 0.01 * n, (q, value, lo, hi, n)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_top_targets_estimates(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = duck_result(data_dir, f"WITH {TRIPLES_CTE} SELECT dst, count(*) AS n FROM e GROUP BY dst")
    in_deg = dict(zip(exact.dst, exact.n))
    n_edges = int(exact.n.sum())
    rows = dump.top_targets_estimate(spark, data_dir).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, min(20, len(in_deg)) + 1))
    for r in rows:
        assert abs(r.in_degree_estimate - in_deg[r.url]) <= 0.001 * n_edges
    ests = [r.in_degree_estimate for r in rows]
    assert ests == sorted(ests, reverse=True)
    t = sorted(in_deg.values(), reverse=True)[min(20, len(in_deg)) - 1]
    must = {u for u, d in in_deg.items() if d > t + 0.002 * n_edges}
    assert must <= {r.url for r in rows}


def test_sampled_top_targets(spark):
    """Repeated links don't count twice, and a tenth of the links is enough to find the hubs."""
    from linkrank.operators.graph import sampled_top_targets

    sizes = {f"h{i}": 20_000 - 4_000 * i for i in range(5)}
    rows = spark.range(20_000)
    hubs = rows.selectExpr("concat('s', id) AS src", "explode(array(0, 1, 2, 3, 4)) AS i", "id").where("id < 20000 - 4000 * i")
    edges = hubs.selectExpr("src", "concat('h', i) AS dst").union(rows.selectExpr("concat('s', id)", "concat('p', id)"))
    edges = edges.union(edges.where("dst = 'h4'")).union(edges.where("dst = 'h4'"))
    found = sampled_top_targets(edges, edges.count(), 5, sample=edges.count() // 10).orderBy("position").collect()
    assert [r.url for r in found] == list(sizes)
    for r in found:
        assert r.in_degree_estimate == pytest.approx(sizes[r.url], abs=1_500)
