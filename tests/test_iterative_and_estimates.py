"""Iterated, damped and approximate jobs against brute-force Python versions."""

from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from linkmass.functions.exact import base_units
from linkmass.plans import graph


@pytest.fixture(scope="module")
def edges(spark, small_dir):
    return [(r.src, r.dst) for r in graph.graph_edges(spark, small_dir).collect()]


@pytest.fixture(scope="module")
def exact_scores(spark, small_dir):
    return {r.node: r.score for r in graph.link_scores(spark, small_dir).collect()}


def brute_iterated(edges, steps):
    degree = Counter(s for s, _ in edges)
    nodes = {n for e in edges for n in e}
    mass = {n: base_units() for n in nodes}
    for _ in range(steps):
        nxt = dict.fromkeys(nodes, 0)
        for s, d in edges:
            nxt[d] += mass[s] // degree[s]
        mass = nxt
    return {n: Decimal(u).scaleb(-20) for n, u in mass.items()}


def test_iterated_matches_brute_force(spark, small_dir, edges):
    got = {r.node: r.score for r in graph.iterated_link_scores(spark, small_dir).collect()}
    assert got == brute_iterated(edges, 5)


def test_first_iterated_step_is_link_scores(spark, small_dir, exact_scores):
    got = {r.node: r.score for r in graph.iterated_link_scores(spark, small_dir, steps=1).collect()}
    assert got == exact_scores


def brute_pagerank(edges, damping=0.85, total=1000.0):
    nodes = sorted({n for e in edges for n in e})
    n = len(nodes)
    degree = Counter(s for s, _ in edges)
    inbound = defaultdict(list)
    for s, d in edges:
        inbound[d].append(s)
    r = dict.fromkeys(nodes, total / n)
    for _ in range(2000):
        dangling = sum(r[v] for v in nodes if degree[v] == 0)
        nxt = {
            v: (1 - damping) * total / n
            + damping * (sum(r[s] / degree[s] for s in inbound[v]) + dangling / n)
            for v in nodes
        }
        done = max(abs(nxt[v] - r[v]) for v in nodes) < 1e-13
        r = nxt
        if done:
            break
    return r


def test_damped_matches_power_iteration(spark, small_dir, edges):
    want = brute_pagerank(edges)
    got = {r.node: r.score for r in graph.damped_link_scores(spark, small_dir).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1000.0) < 1e-6
    for node, value in want.items():
        assert abs(got[node] - value) <= 1e-6 * value


def test_node_count_estimate(spark, small_dir, edges):
    exact = len({n for e in edges for n in e})
    [row] = graph.approx_node_count(spark, small_dir).collect()
    assert abs(row.nodes - exact) <= 0.02 * exact


def test_score_quantiles_are_scores_at_allowed_ranks(spark, small_dir, exact_scores):
    ordered = sorted(exact_scores.values())
    n = len(ordered)
    rows = graph.approx_score_quantiles(spark, small_dir).collect()
    assert [r.q for r in rows] == [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
    for row in rows:
        positions = [k for k, v in enumerate(ordered, start=1) if v == row.score]
        assert positions, "quantile value must be one of the scores"
        assert any(abs(k - row.q * n) <= 0.01 * n + 1 for k in positions)


def test_float_scores_close_to_exact(spark, small_dir, exact_scores):
    got = {r.node: r.score for r in graph.approx_link_scores(spark, small_dir).collect()}
    assert set(got) == set(exact_scores)
    for node, exact in exact_scores.items():
        if exact == 0:
            assert got[node] == 0.0
        else:
            assert abs(got[node] - float(exact)) <= 1e-9 * float(exact)


def test_top_targets_bounds(spark, small_dir, edges):
    total = len(edges)
    inbound = Counter(d for _, d in edges)
    got = {r.node: r.in_edges for r in graph.approx_top_targets(spark, small_dir).collect()}
    for node, count in inbound.items():
        if count >= 0.01 * total:
            assert node in got
    for node, estimate in got.items():
        assert inbound[node] >= 0.005 * total
        assert abs(estimate - inbound[node]) <= 0.001 * total
