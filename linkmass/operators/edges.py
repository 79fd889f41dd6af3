"""From link lines to edges.

A link line is ``src<TAB>dst`` or a wide row ``src<TAB>d1<TAB>d2...``: field 0
is the source and every later field is a target. Cleaning drops empty targets
and self-loops and keeps repeated edges, which count in degrees and scores.
Ids are raw text compared by bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmass.functions.text import tab_fields


def parse_edges(lines: DataFrame, value: str = "value") -> DataFrame:
    """One (src, dst) pair per TAB field after the first, before any cleaning.

    Lines without a TAB give nothing; trailing empty fields give pairs with an
    empty target.
    """
    # The line is taken apart before the explode, not once for each target: a
    # directory page lists tens of thousands of them.
    fields = tab_fields(F.col(value))
    split = lines.select(
        F.substring_index(value, "\t", 1).alias("src"),
        F.slice(fields, 2, F.size(fields)).alias("targets"),
    )
    return split.select("src", F.explode("targets").alias("dst"))


def drop_empty_targets(edges: DataFrame) -> DataFrame:
    """Drop pairs whose target is the empty string (whitespace targets stay)."""
    return edges.where(F.col("dst") != "")


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Drop pairs whose two ends are byte-equal."""
    return edges.where(F.col("src") != F.col("dst"))


def clean_edges(lines: DataFrame, value: str = "value") -> DataFrame:
    """Edges of the link graph: parsed pairs without empty targets or self-loops."""
    return drop_self_loops(drop_empty_targets(parse_edges(lines, value)))


def edge_ends(edges: DataFrame) -> DataFrame:
    """Every node that is an end of some edge, once."""
    return (
        edges.select(F.explode(F.array("src", "dst")).alias("node"))
        .distinct()
    )


def edge_multiplicities(edges: DataFrame) -> DataFrame:
    """(src, dst, n): each distinct edge with the number of times it occurs."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
