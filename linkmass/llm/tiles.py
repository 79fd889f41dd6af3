"""Similarity joins over tiles of a grid.

Points lie in numbered cells, and only points of one cell or of cells at given
distances can be linked. Cells are cut into tiles of bounded size, and each pair
of tiles is one group of rows: a crowded cell becomes many groups, none of which
outgrows a task. Within a group, numpy compares the tiles; what leaves it is a
spanning forest of the links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_tiles(points: DataFrame, steps: Sequence[int], tile_rows: int) -> DataFrame:
    """Rows of ``points`` (id, cell, ...) once for each pair of tiles they are in.

    ``steps`` are the differences between the numbers of two cells whose points
    can be linked, one of each pair of opposite differences, without 0. Adds
    ``task`` (the pair of tiles) and ``side`` (0: first tile, 1: second). A tile
    is paired with itself once, with all its rows on side 0.

    The table of cells is broadcast; callers number cells of a bounded grid.
    """
    cells = points.groupBy("cell").agg(
        F.ceil(F.count("*") / F.lit(tile_rows)).cast("int").alias("tiles")
    )
    others = F.broadcast(cells.select(F.col("cell").alias("other"), F.col("tiles").alias("others")))
    own = points.join(F.broadcast(cells), "cell").withColumn(
        "tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")
    )
    steps = F.array(*[F.lit(int(s)).cast("bigint") for s in steps])

    def task(cell: str, step: F.Column, i: F.Column, j: F.Column) -> F.Column:
        parts = F.col(cell).alias("cell"), step.alias("step"), i.alias("i"), j.alias("j")
        return F.struct(*parts).alias("task")

    tile, partner = F.col("tile"), F.explode(F.sequence(F.lit(0), F.col("others") - 1))
    within = own.withColumn("others", F.col("tiles")).withColumn("_n", partner).select(
        *points.columns,
        task("cell", F.lit(0).cast("bigint"), F.least(tile, "_n"), F.greatest(tile, "_n")),
        (tile > F.col("_n")).cast("int").alias("side"),
    )
    stepped = own.withColumn("_step", F.explode(steps))
    ahead = stepped.withColumn("other", F.col("cell") + F.col("_step")).join(others, "other")
    behind = stepped.withColumn("other", F.col("cell") - F.col("_step")).join(others, "other")
    return (
        within.unionByName(
            ahead.withColumn("_n", partner).select(
                *points.columns,
                task("cell", F.col("_step"), tile, F.col("_n")),
                F.lit(0).alias("side"),
            )
        )
        .unionByName(
            behind.withColumn("_n", partner).select(
                *points.columns,
                task("other", F.col("_step"), F.col("_n"), tile),
                F.lit(1).alias("side"),
            )
        )
    )


def merge(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the sets of the rows ``i`` and ``j``; ``root`` holds the first row of
    each row's set."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (jump := root[root]).tobytes() != root.tobytes():
            root[:] = jump
