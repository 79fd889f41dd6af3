"""Plan shape: pruned and filtered scans, no Python on the scoring path,
hubs joined by broadcast, and no single-partition window over all nodes."""

import re

import pytest

from support import spark_rows
from linkmass.operators import approximate, ordering, scoring
from linkmass.plans import graph
from linkmass.sources.tables import visible_lines


def executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("hub_degree", [1, 20])
def test_hub_split_gives_the_same_scores(spark, odd_dir, hub_degree):
    edges = graph.graph_edges(spark, odd_dir)
    assert spark_rows(scoring.link_scores(edges, hub_degree=hub_degree)) == spark_rows(
        scoring.link_scores(edges)
    )
    assert spark_rows(approximate.approx_link_scores(edges, hub_degree=hub_degree)) == spark_rows(
        approximate.approx_link_scores(edges)
    )


def test_hub_edges_never_reach_the_shuffled_join(spark, small_dir):
    edges = graph.graph_edges(spark, small_dir)
    plan = executed(scoring.link_scores(edges, hub_degree=10))
    assert "LeftAnti" in plan
    assert "BroadcastHashJoin" in plan


def test_scan_is_pruned_and_filtered(spark, small_dir):
    plan = executed(graph.link_scores(spark, small_dir))
    assert "StringContains(file,/_)" in plan
    assert "ReadSchema: struct<file:string,pos:bigint,value:string>" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_running_total_windows_are_per_range(spark, small_dir):
    df = ordering.running_mass(graph.link_scores(spark, small_dir))
    plan = executed(df)
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert any("_range" in line for line in windows)
    below = re.search(r"Window \[[^\n]*_range.*?Exchange (\w+)\((\w+)", plan, re.DOTALL)
    assert below.groups() == ("rangepartitioning", "_range")


def test_copies_are_collapsed_before_the_exchange(spark):
    # Made up for the test: one line delivered 5000 times by a faulty loader.
    rows = [("links/d00/part-m-00000", 0, "1\t2")] * 5000 + [("links/d00/part-m-00000", 4, "3\t4")]
    lines = spark.createDataFrame(rows, "file string, pos long, value string").repartition(4)
    distinct = visible_lines(lines)
    assert sorted(tuple(r) for r in distinct.collect()) == [
        ("links/d00/part-m-00000", 0, "1\t2"),
        ("links/d00/part-m-00000", 4, "3\t4"),
    ]
    plan = distinct._jdf.queryExecution().executedPlan().toString()
    aggregates = [line for line in plan.splitlines() if "HashAggregate" in line]
    assert len(aggregates) >= 2
