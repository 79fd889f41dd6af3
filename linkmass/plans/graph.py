"""Jobs over the raw link files of a folder of tables.

Every job takes ``(spark, tables_dir)``: it reads ``link_lines`` (each data
line once, hidden files skipped), cleans it into edges and computes one
result. The constants of the scoring step default to a total mass of 1000
and a node count of 62586, whatever the data holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmass.functions.exact import (
    DEFAULT_NODE_COUNT,
    DEFAULT_TOTAL_MASS,
    base_units,
    units_to_score,
)
from linkmass.functions.text import score_text as score_text_expr
from linkmass.operators import adjacency as adj_ops
from linkmass.operators import edges as edge_ops
from linkmass.operators import approximate, iterative, ordering, profiling, scoring
from linkmass.operators.components import connected_components
from linkmass.operators.hand_off import hand_off_score_units
from linkmass.session import fresh_dir, shuffle_partitions
from linkmass.sources import text as text_io
from linkmass.sources.scratch import Scratch
from linkmass.sources.tables import EXPORT_LINES, LINK_LINES, delivered_lines, load_lines

TOP = 100


def link_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct data lines of the link files."""
    return load_lines(spark, tables_dir, LINK_LINES)


def graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned edges of the link graph."""
    return edge_ops.clean_edges(link_lines(spark, tables_dir))


def parse_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All (src, dst) pairs of the link lines, before cleaning."""
    return edge_ops.parse_edges(link_lines(spark, tables_dir))


def clean_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges without empty targets and self-loops; repeated edges kept."""
    return graph_edges(spark, tables_dir)


def out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(src, out_degree) of every source with at least one edge."""
    return scoring.out_degrees(graph_edges(spark, tables_dir)).select(
        "src", F.col("out_degree").cast("bigint")
    )


def source_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(src, out_degree, mass, share) of every source."""
    return scoring.source_shares(graph_edges(spark, tables_dir))


def edge_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(node, amount) per edge plus a zero row per source, before summing."""
    return scoring.edge_contributions(graph_edges(spark, tables_dir))


def link_scores(
    spark: SparkSession,
    tables_dir: str,
    total_mass=DEFAULT_TOTAL_MASS,
    node_count: int = DEFAULT_NODE_COUNT,
) -> DataFrame:
    """The flagship: one undamped, exact, truncating scoring step over the link graph."""
    return scoring.link_scores(graph_edges(spark, tables_dir), total_mass, node_count)


def total_mass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the exact total of all scores."""
    return scoring.total_mass(link_scores(spark, tables_dir))


def mass_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: mass sent by the sources, delivered, and lost to truncation."""
    return scoring.mass_accounting(graph_edges(spark, tables_dir))


def running_mass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(node, score, running_total) with the cumulative score in node byte order."""
    return ordering.with_running_sum(
        link_scores(spark, tables_dir), "node", "score", shuffle_partitions(spark)
    )


def scores_in_node_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(node, score, position) delivered in ascending node byte order."""
    return ordering.with_position(
        link_scores(spark, tables_dir), "node", shuffle_partitions(spark)
    ).select("node", "score", "position")


def top_scored_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(rank, node, score) of the hundred highest scores, ties by node bytes."""
    ranked = ordering.top_ranked(
        link_scores(spark, tables_dir), [F.col("score").desc(), F.col("node").asc()], TOP
    )
    return ranked.select(F.col("rank").cast("int"), "node", "score")


def top_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(rank, src, out_degree) of the hundred sources with most edges."""
    ranked = ordering.top_ranked(
        scoring.out_degrees(graph_edges(spark, tables_dir)),
        [F.col("out_degree").desc(), F.col("src").asc()],
        TOP,
    )
    return ranked.select(F.col("rank").cast("int"), "src", F.col("out_degree").cast("bigint"))


def degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(out_degree, sources): distribution of out-degrees."""
    return profiling.degree_histogram(graph_edges(spark, tables_dir))


def node_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(node, out_degree, in_edges, role) for every node."""
    return profiling.node_roles(graph_edges(spark, tables_dir))


def graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile of the raw link graph."""
    return profiling.graph_summary(link_lines(spark, tables_dir))


def validate_link_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per link file: lines by shape and fields by kind."""
    return profiling.validate_link_lines(link_lines(spark, tables_dir))


def damaged_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(node, becomes, edges) of targets the adjacency text hand-off changes."""
    return profiling.damaged_ids(graph_edges(spark, tables_dir))


def counted_node_link_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scoring step whose starting mass uses the node count of the data.

    The count sets a constant of the plan, so the edges are stored once for both.
    """
    edges = Scratch(spark, "counted-edges").store(graph_edges(spark, tables_dir))
    nodes = edge_ops.edge_ends(edges).count()
    if nodes == 0:
        return scoring.link_scores(edges)
    return scoring.link_scores(edges, DEFAULT_TOTAL_MASS, nodes)


def score_text(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """(node, score_text) in the score-file format, also written as a text folder."""
    units = scoring.link_score_units(graph_edges(spark, tables_dir), base_units())
    printed = Scratch(spark, "printed-scores").store(
        units.select("node", score_text_expr(F.col("units")).alias("score_text"))
    )
    target = output_dir or fresh_dir(spark, "score_text")
    text_io.write_lines(printed.select(F.concat_ws("\t", "node", "score_text")), target)
    return printed


def convert_links(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """(src, targets) adjacency lists, also written as adjacency text."""
    lists = Scratch(spark, "lists").store(adj_ops.adjacency_lists(graph_edges(spark, tables_dir)))
    target = output_dir or fresh_dir(spark, "adjacency")
    text_io.write_lines(adj_ops.adjacency_text(lists).select("line"), target)
    return lists


def adjacency_text(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """(src, line): the adjacency line of each source, also written as text."""
    lines = adj_ops.adjacency_text(adj_ops.adjacency_lists(graph_edges(spark, tables_dir)))
    target = output_dir or fresh_dir(spark, "adjacency_text")
    text_io.write_lines(lines.select("line"), target)
    return text_io.read_values(spark, target, text_io.NEWLINE).select(
        F.split("value", "\t", 2).getItem(0).alias("src"), F.col("value").alias("line")
    )


def link_scores_without_comments(
    spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Scores after comment lines (``#...``) are removed and written aside with
    their file and offset."""
    kept, removed = profiling.split_comments(link_lines(spark, tables_dir))
    target = quarantine_dir or fresh_dir(spark, "quarantine")
    removed.select("file", "pos", "value").write.mode("errorifexists").parquet(target)
    return scoring.link_scores(edge_ops.clean_edges(kept))


def hand_off_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes whose score differs when the adjacency text is passed between the
    two jobs instead of running them as one."""
    edges = Scratch(spark, "hand-off-edges").store(graph_edges(spark, tables_dir))
    base = base_units()
    direct = scoring.link_score_units(edges, base)
    via_files = hand_off_score_units(edges, base)
    joined = direct.alias("d").join(via_files.alias("v"), "node", "full_outer")
    return joined.where(
        F.col("d.units").isNull() | F.col("v.units").isNull() | (F.col("d.units") != F.col("v.units"))
    ).select(
        "node",
        units_to_score(F.col("d.units")).alias("direct"),
        units_to_score(F.col("v.units")).alias("via_files"),
    )


def iterated_link_scores(spark: SparkSession, tables_dir: str, steps: int = 5) -> DataFrame:
    """(node, score) after five undamped, truncating steps."""
    return iterative.iterated_link_scores(graph_edges(spark, tables_dir), steps)


def damped_link_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(node, score) of converged PageRank with damping 0.85 and total mass 1000."""
    return iterative.damped_link_scores(graph_edges(spark, tables_dir))


def approx_node_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: estimated number of distinct nodes."""
    return approximate.approx_node_count(graph_edges(spark, tables_dir))


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(q, score) approximate quantiles of the flagship scores."""
    return approximate.approx_quantiles(
        Scratch(spark, "quantile-scores").store(link_scores(spark, tables_dir))
    )


def approx_link_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(node, score double): flagship scores in floating point."""
    return approximate.approx_link_scores(graph_edges(spark, tables_dir))


def approx_top_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(node, in_edges) of the nodes receiving a large share of all links."""
    return approximate.top_targets(graph_edges(spark, tables_dir))


def partitioned_score_files(
    spark: SparkSession, tables_dir: str, reducers: int | None = None, output_dir: str | None = None
) -> DataFrame:
    """Write the flagship score text with several reducers, each file sorted by
    node bytes, and return (file, pos, node, score_text) read back; ``pos``
    is the line's byte offset, so it orders the lines of each file. There are as
    many reducers as shuffle partitions unless given."""
    units = scoring.link_score_units(graph_edges(spark, tables_dir), base_units())
    printed = units.select("node", score_text_expr(F.col("units")).alias("score_text"))
    target = output_dir or fresh_dir(spark, "score_files")
    text_io.write_lines(
        ordering.sort_by_node(printed, "node", reducers or shuffle_partitions(spark)).select(
            F.concat_ws("\t", "node", "score_text")
        ),
        target,
    )
    fields = F.split("value", "\t", 2)
    return text_io.read_lines(spark, target).select(
        "file", "pos", fields.getItem(0).alias("node"), fields.getItem(1).alias("score_text")
    )


def hub_degree_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(src, out_degree, distinct_targets, total_edges) of sources with at least
    1% of all edges."""
    return profiling.hub_degree_profile(graph_edges(spark, tables_dir))


def hub_authority_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(node, hub, authority): good hubs link to good authorities; each column sums to 1."""
    return iterative.hub_authority_scores(graph_edges(spark, tables_dir))


def link_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(node, component, nodes): the piece of the crawl each node lies in, over the
    link files and those that other systems exported; named by its smallest id."""
    lines = delivered_lines(spark, tables_dir, LINK_LINES, EXPORT_LINES)
    found = Scratch(spark, "link-components").store(connected_components(edge_ops.clean_edges(lines)))
    sizes = found.groupBy("component").agg(F.count("*").alias("nodes"))
    # The struct key makes Spark shuffle the sizes anew, so that it can split the
    # nodes of a large component over several tasks.
    sizes = sizes.select(F.struct("component").alias("_key"), "nodes")
    return found.withColumn("_key", F.struct("component")).join(sizes, "_key").drop("_key")
