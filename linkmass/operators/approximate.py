"""Estimates that trade exactness for speed or memory.

The distinct-node estimate and the score quantiles are mergeable sketches
(HyperLogLog++, quantile summaries) built per task and merged, so no node
list is shuffled. The floating-point scores skip the decimal arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmass.functions.exact import (
    DEFAULT_NODE_COUNT,
    DEFAULT_TOTAL_MASS,
    UNITS_PER_ONE,
    base_units,
)
from linkmass.operators.scoring import HUB_DEGREE, join_by_source, out_degrees, share_units

QUANTILES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_node_count(
    edges: DataFrame, relative_error: float = 0.01, sketches: int = 2
) -> DataFrame:
    """One row: an estimate of the number of distinct edge ends.

    ``sketches`` HyperLogLog++ sketches over differently salted ids are
    averaged: two sketches at 1% standard error give about 0.6%, so the
    estimate stays within 2% with a wide margin. (A single sketch at a
    smaller error would need a register array too wide for generated code.)
    """
    ends = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    estimates = [
        F.approx_count_distinct(F.concat(F.col("node"), F.lit(f"\u0000{i}")), relative_error)
        for i in range(sketches)
    ]
    total = estimates[0]
    for estimate in estimates[1:]:
        total = total + estimate
    return ends.agg((total.cast("double") / F.lit(float(sketches))).alias("nodes"))


def approx_quantiles(
    scores: DataFrame, column: str = "score", quantiles=QUANTILES, accuracy: int = 10000
) -> DataFrame:
    """(q, score) per quantile; each value is an actual score whose rank is
    within about n / accuracy of q * n.

    The quantile summary works on doubles, so it yields the double of some
    score; a second pass picks the smallest exact score at or above each of
    those (a handful of scalars, no join).
    """
    qs = [float(q) for q in quantiles]
    as_double = F.col(column).cast("double")
    cuts = scores.agg(F.percentile_approx(as_double, qs, accuracy).alias("v")).first()["v"]
    kind = scores.schema[column].dataType.simpleString()
    if cuts is None:
        return scores.sparkSession.createDataFrame([], f"q double, score {kind}")
    picks = scores.agg(
        *[F.min(F.when(as_double >= F.lit(v), F.col(column))).alias(f"p{i}") for i, v in enumerate(cuts)]
    )
    pairs = F.array(
        *[F.struct(F.lit(q).alias("q"), F.col(f"p{i}").alias("score")) for i, q in enumerate(qs)]
    )
    return picks.select(F.inline(pairs))


def approx_link_scores(
    edges: DataFrame,
    total_mass=DEFAULT_TOTAL_MASS,
    node_count: int = DEFAULT_NODE_COUNT,
    hub_degree: int = HUB_DEGREE,
) -> DataFrame:
    """(node, score double): the scoring step summed in floating point.

    The shares are truncated as in the exact step, so only the sums are rounded."""
    shares = share_units(out_degrees(edges), base_units(total_mass, node_count)).select(
        "src", "out_degree", (F.col("share_units").cast("double") / float(UNITS_PER_ONE)).alias("share")
    )
    sent = join_by_source(edges, shares, hub_degree).select(F.col("dst").alias("node"), "share")
    zeros = shares.where("out_degree > 0").select(F.col("src").alias("node"), F.lit(0.0).alias("share"))
    return sent.unionByName(zeros).groupBy("node").agg(F.sum("share").alias("score"))


def top_targets(edges: DataFrame, fraction: float = 0.0075) -> DataFrame:
    """(node, in_edges) of every node receiving at least ``fraction`` of all edges.

    In-degrees are counted exactly with map-side partial aggregation (a popular
    target costs one row per task), and the edge total is summed from them.
    """
    counts = edges.groupBy(F.col("dst").alias("node")).agg(
        F.count(F.lit(1)).cast("bigint").alias("in_edges")
    )
    total = counts.agg(F.sum("in_edges")).scalar()
    return counts.where(F.col("in_edges") >= F.lit(fraction) * total)
