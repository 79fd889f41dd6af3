"""Profiles of the link graph and of the raw line files.

All of them are aggregations with map-side partial aggregation; per-file
groups are reduced to a handful of counters per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmass.functions.text import list_items, tab_fields
from linkmass.operators.edges import parse_edges
from linkmass.operators.rows import merge_single_rows
from linkmass.operators.scoring import out_degrees


def _count_if(condition) -> F.Column:
    return F.coalesce(F.sum(F.when(condition, 1).otherwise(0)), F.lit(0)).cast("bigint")


def node_roles(edges: DataFrame, weight: str | None = None) -> DataFrame:
    """(node, out_degree, in_edges, role) for every end of an edge.

    One aggregation over both ends of every edge, so there is no join. With
    ``weight``, each row stands for that many repeated edges.
    """
    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    zero = F.lit(0).cast("bigint")
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("node"), w.alias("o"), zero.alias("i")),
                F.struct(F.col("dst").alias("node"), zero.alias("o"), w.alias("i")),
            )
        ).alias("e")
    ).select("e.*")
    counts = ends.groupBy("node").agg(
        F.sum("o").cast("bigint").alias("out_degree"), F.sum("i").cast("bigint").alias("in_edges")
    )
    role = (
        F.when(F.col("in_edges") == 0, "source_only")
        .when(F.col("out_degree") == 0, "target_only")
        .otherwise("both")
    )
    return counts.withColumn("role", role)


def degree_histogram(edges: DataFrame) -> DataFrame:
    """(out_degree, sources): how many sources have each out-degree."""
    return (
        out_degrees(edges)
        .groupBy("out_degree")
        .agg(F.count(F.lit(1)).alias("sources"))
        .select(F.col("out_degree").cast("bigint"), F.col("sources").cast("bigint"))
    )


def graph_summary(lines: DataFrame) -> DataFrame:
    """One row: lines, pairs, empty targets, self-loops, edges, distinct edges,
    sources, nodes, source-only and target-only nodes, largest out-degree."""
    # The same filter in all branches lets them share one scan and one exchange.
    lines = lines.where(F.col("value").isNotNull())
    line_count = lines.agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    pairs = parse_edges(lines)
    pair_stats = pairs.agg(
        F.count(F.lit(1)).cast("bigint").alias("pairs"),
        _count_if(F.col("dst") == "").alias("empty_targets"),
        _count_if((F.col("dst") != "") & (F.col("dst") == F.col("src"))).alias("self_loops"),
        _count_if((F.col("dst") != "") & (F.col("dst") != F.col("src"))).alias("edges"),
    )
    edges = pairs.where((F.col("dst") != "") & (F.col("dst") != F.col("src")))
    counted = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    distinct_edges = counted.agg(F.count(F.lit(1)).cast("bigint").alias("distinct_edges"))
    roles = node_roles(counted, weight="n").agg(
        _count_if(F.col("out_degree") > 0).alias("sources"),
        F.count(F.lit(1)).cast("bigint").alias("nodes"),
        _count_if(F.col("role") == "source_only").alias("source_only"),
        _count_if(F.col("role") == "target_only").alias("target_only"),
        F.coalesce(F.max("out_degree"), F.lit(0)).cast("bigint").alias("max_out_degree"),
    )
    row = merge_single_rows(line_count, pair_stats, distinct_edges, roles)
    return row.select(
        "lines", "pairs", "empty_targets", "self_loops", "edges", "distinct_edges",
        "sources", "nodes", "source_only", "target_only",
        F.coalesce("max_out_degree", F.lit(0)).cast("bigint").alias("max_out_degree"),
    )


def validate_link_lines(lines: DataFrame) -> DataFrame:
    """Per link file, counts of lines by shape and of fields by kind."""
    fields = tab_fields(F.col("value"))
    first = F.substring_index("value", "\t", 1)
    rest = F.slice(fields, 2, F.size(fields))
    shaped = lines.select(
        "file",
        F.col("value").startswith("#").alias("comment"),
        (F.translate("value", "\t", "") == "").alias("blank"),
        ((F.col("value") != "") & ~F.col("value").contains("\t")).alias("one_field"),
        F.size(F.filter(rest, lambda x: x != "")).alias("filled"),
        F.size(F.filter(rest, lambda x: x == "")).alias("empty"),
        F.size(F.filter(rest, lambda x: (x != "") & (x == first))).alias("loops"),
    )
    return shaped.groupBy("file").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        _count_if(F.col("comment")).alias("comment_lines"),
        _count_if(F.col("blank")).alias("blank_lines"),
        _count_if(F.col("one_field")).alias("one_field_lines"),
        _count_if(F.col("filled") >= 2).alias("wide_lines"),
        F.sum("empty").cast("bigint").alias("empty_fields"),
        F.sum("loops").cast("bigint").alias("self_loops"),
        F.sum(F.col("filled") - F.col("loops")).cast("bigint").alias("edges"),
    )


def damaged_ids(edges: DataFrame) -> DataFrame:
    """Targets that the adjacency text hand-off changes, what they become and
    how many edges reach them."""
    items = list_items(F.col("node"))
    becomes = F.when(F.size(items) == 0, F.array(F.lit(""))).otherwise(items)
    return (
        edges.groupBy(F.col("dst").alias("node"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("edges"))
        .withColumn("becomes", becomes)
        .where(F.col("becomes") != F.array(F.col("node")))
        .select("node", "becomes", "edges")
    )


def split_comments(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, removed): lines whose value starts with ``#`` are set aside."""
    comment = F.col("value").startswith("#")
    return lines.where(~comment), lines.where(comment)


def hub_degree_profile(edges: DataFrame, min_percent: int = 1) -> DataFrame:
    """(src, out_degree, distinct_targets, total_edges) of every source holding
    at least ``min_percent`` percent of all edges: the hubs that decide how
    the scoring join must be split.

    Per-source counts come from the (src, dst) pre-aggregation, so a hub is
    counted in parallel; the edge total is one scalar aggregate.
    """
    counted = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    per_source = counted.groupBy("src").agg(
        F.sum("n").cast("bigint").alias("out_degree"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_targets"),
    )
    total = per_source.agg(F.sum("out_degree")).scalar()
    return per_source.where(F.col("out_degree") * 100 >= total * min_percent).select(
        "src", "out_degree", "distinct_targets", total.alias("total_edges")
    )
