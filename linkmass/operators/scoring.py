"""One undamped scoring step with exact truncating arithmetic.

Each source s holds ``base = total_mass / node_count`` (truncated to 20
places) and sends ``share(s) = base / deg(s)`` (truncated again) along each
of its edges, repeated edges included. A node's score is the exact sum of
what it receives; a source that receives nothing scores 0. Nodes seen only in
self-loops or with empty targets do not appear.

Plan shape: out-degrees are a map-side partially aggregated count, so a hub
source costs one row per map task. The edges meet their source's share in
:func:`join_by_source`: hub sources (at least ``hub_degree`` edges, so at
most edges / hub_degree of them) are broadcast and joined where the edges
lie, without a shuffle; all other sources have fewer than ``hub_degree``
edges each, so their shuffled equi-join is balanced (adaptive execution
still turns it into a broadcast when the share table is small). The
per-node sum is partially aggregated before its shuffle, which absorbs
popular targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmass.operators.adjacency import score_adjacency_units
from linkmass.operators.edges import edge_ends
from linkmass.operators.rows import merge_single_rows
from linkmass.functions.exact import (
    DEFAULT_NODE_COUNT,
    DEFAULT_TOTAL_MASS,
    SCORE_TYPE,
    UNITS_TYPE,
    base_units,
    score_to_units,
    truncated_div,
    units_literal,
    units_to_score,
)


# A source with this many edges or more is a hub. The number of hubs is at
# most (edge count / HUB_DEGREE), which bounds the broadcast hub table; a
# non-hub source's edges are at most this many rows in one join task.
HUB_DEGREE = 10_000_000


def join_by_source(
    edges: DataFrame, per_source: DataFrame, hub_degree: int = HUB_DEGREE, degree: str = "out_degree"
) -> DataFrame:
    """Inner join of ``edges`` with one row per source on ``src``, skew-safe.

    ``per_source`` carries the source's edge count in column ``degree``.
    Hub rows are broadcast (their count is bounded by edges / hub_degree);
    hub edges are removed from the shuffled side by a broadcast anti join
    before the exchange, so no task receives a hub's edges.
    """
    hubs = per_source.where(F.col(degree) >= hub_degree)
    others = per_source.where(F.col(degree) < hub_degree)
    at_hubs = edges.join(F.broadcast(hubs), "src")
    elsewhere = edges.join(F.broadcast(hubs.select("src")), "src", "left_anti").join(others, "src")
    return at_hubs.unionByName(elsewhere)


def out_degrees(edges: DataFrame) -> DataFrame:
    """(src, out_degree): edges leaving each source, repeated edges counted."""
    return edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))


def share_units(degrees: DataFrame, base: int) -> DataFrame:
    """(src, out_degree, share_units): each source's truncated share in units."""
    return degrees.select(
        "src", "out_degree", truncated_div(base, F.col("out_degree")).alias("share_units")
    )


def source_shares(
    edges: DataFrame,
    total_mass=DEFAULT_TOTAL_MASS,
    node_count: int = DEFAULT_NODE_COUNT,
) -> DataFrame:
    """(src, out_degree, mass, share) per source with at least one edge."""
    base = base_units(total_mass, node_count)
    return share_units(out_degrees(edges), base).select(
        "src",
        "out_degree",
        units_literal(base).alias("mass"),
        units_to_score(F.col("share_units")).alias("share"),
    )


def contribution_units(edges: DataFrame, base: int, hub_degree: int = HUB_DEGREE) -> DataFrame:
    """(node, units): one row per edge with the source's share, and a zero row
    per source so that nodes without inbound links still appear."""
    shares = share_units(out_degrees(edges), base)
    sent = join_by_source(edges, shares, hub_degree).select(
        F.col("dst").alias("node"), F.col("share_units").cast(UNITS_TYPE).alias("units")
    )
    # Naming the degree keeps it in this branch's plan, which then reuses the
    # exchange of the other one instead of counting all edges again.
    zeros = shares.where("out_degree > 0").select(
        F.col("src").alias("node"), F.lit(0).cast(UNITS_TYPE).alias("units")
    )
    return sent.unionByName(zeros)


def edge_contributions(
    edges: DataFrame,
    total_mass=DEFAULT_TOTAL_MASS,
    node_count: int = DEFAULT_NODE_COUNT,
) -> DataFrame:
    """(node, amount) per edge and per source, before summing."""
    base = base_units(total_mass, node_count)
    return contribution_units(edges, base).select(
        "node", units_to_score(F.col("units")).alias("amount")
    )


def sum_units(contributions: DataFrame) -> DataFrame:
    """(node, units): exact per-node sum, partial then final."""
    return contributions.groupBy("node").agg(F.sum("units").cast(UNITS_TYPE).alias("units"))


def link_score_units(edges: DataFrame, base: int, hub_degree: int = HUB_DEGREE) -> DataFrame:
    """(node, units) scores of one step with a base given in units."""
    return sum_units(contribution_units(edges, base, hub_degree))


def link_scores(
    edges: DataFrame,
    total_mass=DEFAULT_TOTAL_MASS,
    node_count: int = DEFAULT_NODE_COUNT,
    hub_degree: int = HUB_DEGREE,
) -> DataFrame:
    """(node, score decimal(38,20)) for every end of an edge."""
    base = base_units(total_mass, node_count)
    return link_score_units(edges, base, hub_degree).select(
        "node", units_to_score(F.col("units")).alias("score")
    )


def total_mass(scores: DataFrame, column: str = "score") -> DataFrame:
    """One row: the exact sum of all scores, 0 when there are none."""
    return scores.agg(
        F.coalesce(F.sum(column), F.lit(0)).cast(SCORE_TYPE).alias("total")
    )


def mass_accounting(
    edges: DataFrame,
    total_mass=DEFAULT_TOTAL_MASS,
    node_count: int = DEFAULT_NODE_COUNT,
) -> DataFrame:
    """One row: sources, nodes, edges, sent, total and the mass lost to truncation.

    ``total`` is computed per source as ``share * deg`` (equal to the sum of
    all scores) and ``lost = sent - total``.
    """
    base = base_units(total_mass, node_count)
    per_source = share_units(out_degrees(edges), base).agg(
        F.count(F.lit(1)).alias("sources"),
        F.coalesce(F.sum("out_degree"), F.lit(0)).alias("edges"),
        F.coalesce(
            F.sum(F.col("share_units").cast(UNITS_TYPE) * F.col("out_degree").cast(UNITS_TYPE)),
            F.lit(0),
        ).cast(UNITS_TYPE).alias("total_units"),
    )
    nodes = edge_ends(edges).agg(F.count(F.lit(1)).alias("nodes"))
    row = merge_single_rows(per_source, nodes)
    sent = F.col("sources").cast(UNITS_TYPE) * F.lit(base).cast(UNITS_TYPE)
    return row.select(
        F.col("sources").cast("bigint").alias("sources"),
        F.col("nodes").cast("bigint").alias("nodes"),
        F.col("edges").cast("bigint").alias("edges"),
        units_to_score(sent).alias("sent"),
        units_to_score(F.col("total_units")).alias("total"),
        units_to_score(sent - F.col("total_units")).alias("lost"),
    )


def initial_mass(
    sources: DataFrame,
    total_mass=DEFAULT_TOTAL_MASS,
    node_count: int = DEFAULT_NODE_COUNT,
) -> DataFrame:
    """(src, mass): every source holds ``total_mass / node_count`` truncated to 20 places."""
    return sources.select("src", units_literal(base_units(total_mass, node_count)).alias("mass"))


def link_shares(df: DataFrame) -> DataFrame:
    """(src, share) from (src, mass, out_degree): the mass divided by the
    out-degree, truncated to 20 places (not rounded)."""
    units = score_to_units(F.col("mass"))
    return df.select(
        "src", units_to_score(truncated_div(units, F.col("out_degree"))).alias("share")
    )


def scatter_contributions(df: DataFrame) -> DataFrame:
    """(node, amount) from (targets, share): the share once per occurrence of each target."""
    return df.select(F.explode("targets").alias("node"), F.col("share").alias("amount"))


def keep_sources(contributions: DataFrame, sources: DataFrame) -> DataFrame:
    """Add a zero contribution per source so nodes without inbound links appear."""
    zeros = sources.select(F.col("src").alias("node"), F.lit(0).cast(SCORE_TYPE).alias("amount"))
    return contributions.select("node", F.col("amount").cast(SCORE_TYPE)).unionByName(zeros)


def sum_contributions(contributions: DataFrame) -> DataFrame:
    """(node, score): exact per-node sum of decimal amounts, partial then final."""
    return contributions.groupBy("node").agg(F.sum("amount").cast(SCORE_TYPE).alias("score"))


def score_adjacency(
    adjacency: DataFrame,
    total_mass=DEFAULT_TOTAL_MASS,
    node_count: int = DEFAULT_NODE_COUNT,
) -> DataFrame:
    """(node, score) from (src, targets) lists: each list's source splits the
    base mass over its items (one row per list; a source on several rows sends
    from each)."""
    units = score_adjacency_units(adjacency, base_units(total_mass, node_count))
    return units.select("node", units_to_score(F.col("units")).alias("score"))
