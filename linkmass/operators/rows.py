"""Combine several one-row aggregates into one row without a join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_single_rows(*frames: DataFrame) -> DataFrame:
    """Union one-row frames with disjoint columns and collapse them to one row.

    Each frame is padded with typed nulls for the other frames' columns; a
    global ``max`` then keeps the one non-null value per column.
    """
    columns: list[tuple[str, str]] = []
    for frame in frames:
        for field in frame.schema.fields:
            columns.append((field.name, field.dataType.simpleString()))
    padded = []
    for frame in frames:
        own = set(frame.columns)
        padded.append(
            frame.select(
                [
                    F.col(name) if name in own else F.lit(None).cast(kind).alias(name)
                    for name, kind in columns
                ]
            )
        )
    union = reduce(lambda a, b: a.unionByName(b), padded)
    return union.agg(*[F.max(name).alias(name) for name, _ in columns])
