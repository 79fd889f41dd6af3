"""Each link-graph job against an independent DuckDB statement of its result,
on the small tables and on the odd tables (nulls, copies, repeated keys)."""

import pytest

from support import duckdb_rows, spark_rows
from linkmass.plans import exchange, graph
from linkmass.plans import sql as statements

EXACT = [
    "parse_edges",
    "clean_edges",
    "out_degrees",
    "source_shares",
    "edge_contributions",
    "link_scores",
    "total_mass",
    "mass_accounting",
    "running_mass",
    "scores_in_node_order",
    "top_scored_nodes",
    "top_sources",
    "degree_histogram",
    "node_roles",
    "graph_summary",
    "validate_link_lines",
    "damaged_ids",
    "counted_node_link_scores",
    "score_text",
    "convert_links",
    "adjacency_text",
    "link_scores_without_comments",
    "hand_off_differences",
    "iterated_link_scores",
    "hub_degree_profile",
]


@pytest.mark.parametrize("name", ["compact_link_graph", "score_file_round_trip", "adjacency_round_trip"])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_exchange_matches_duckdb_statement(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    got = spark_rows(getattr(exchange, name)(spark, tables_dir))
    assert got == duckdb_rows(statements.statement(name), tables_dir)
