"""Every graph operator on a link file with no edges at all."""

import pytest

from linkmass.operators import ordering, profiling, scoring
from linkmass.operators import edges as edge_ops


@pytest.fixture(scope="module")
def no_edges(spark):
    # Lines that give no edge: a header, a blank line, a self-loop, an empty target.
    rows = [("links/d00/part-m-00000", i, v) for i, v in enumerate(["# header", "", "a\ta", "b\t"])]
    lines = spark.createDataFrame(rows, "file string, pos long, value string")
    return edge_ops.clean_edges(lines)


def test_scores_and_orderings_are_empty(spark, no_edges):
    scores = scoring.link_scores(no_edges)
    assert scores.count() == 0
    assert ordering.running_mass(scores).count() == 0
    assert ordering.with_position(scores, "node", 4).count() == 0
    assert [r.total for r in scoring.total_mass(scores).collect()] == [0]


def test_profiles_on_empty_graph(spark, no_edges):
    [row] = scoring.mass_accounting(no_edges).collect()
    assert (row.sources, row.nodes, row.edges) == (0, 0, 0)
    assert row.lost == 0
    assert profiling.degree_histogram(no_edges).count() == 0


def test_summary_of_empty_table_is_zeros(spark):
    lines = spark.createDataFrame([], "file string, pos long, value string")
    [row] = profiling.graph_summary(lines).collect()
    assert all(value == 0 for value in row.asDict().values())
