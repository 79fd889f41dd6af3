"""Near-duplicate embeddings by a subspace pigeonhole join.

Unit vectors with a cosine of at least t are at most 2 - 2t apart, squared. The
vectors are rotated onto their principal axes, and the axes are dealt to blocks
of few dimensions, each with a part of that distance in proportion to its share
of the variance. Two vectors that exceed the part in every block are too far
apart in all; so it is enough to join each block by its own range and to verify
the union of what the blocks find with the exact cosine.

A block's range join runs over a grid on its widest axis: only tiles of the same
or adjacent cells meet. A pair found by several blocks counts in the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmass.llm.tiles import merge, pair_tiles
from linkmass.operators.components import connected_components
from linkmass.sources.scratch import Scratch
from linkmass.sources.tables import read_table

COSINE = 0.95
BLOCKS = 4
TILE_ROWS = 1 << 15
CELLS = 1 << 9
SCREENED = 1 << 22
VERIFIED = 1 << 15
SLACK = 1e-9


def unit_rows(column: pa.Array, size: int) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def moments(vectors: DataFrame, size: int) -> np.ndarray:
    """Second moments of the unit vectors: ``size`` squared sums over all rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = unit_rows(batch.column("embedding"), size)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["sums"])

    sums = vectors.select("embedding").mapInArrow(run, "sums array<double>")
    found = sums.select(F.posexplode("sums").alias("place", "part")).groupBy("place").agg(F.sum("part"))
    total = np.zeros(size * size)
    for place, value in found.collect():
        total[place] = value
    return total.reshape(size, size)


def linked_vectors(vectors: DataFrame, size: int, cosine: float = COSINE, blocks: int = BLOCKS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """(src, dst, links): the links between rows (id, copies, embedding) of valid
    vectors with ``size`` components. ``links`` are parts of the number of copies
    that src is linked to; src and dst are a spanning forest, dst may be null."""
    blocks = min(blocks, size)
    spread, axes = np.linalg.eigh(moments(vectors, size))
    order = np.argsort(-spread, kind="stable")
    order = np.concatenate([order[b::blocks] for b in range(blocks)])
    starts = np.cumsum([0] + [len(range(b, size, blocks)) for b in range(blocks)])
    axes, spread = axes[:, order], np.maximum(spread[order], 0) + 1e-12
    parts = np.add.reduceat(spread, starts[:-1]) / spread.sum() * (2 - 2 * cosine + SLACK)
    widths = np.maximum(np.sqrt(parts) * (1 + SLACK) + SLACK, 2 / CELLS)

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = unit_rows(batch.column("embedding"), size) @ axes
            cells = np.floor((rows[:, starts[:-1]] + 1) / widths).astype(np.int64)
            cells += np.arange(blocks) * 4 * CELLS
            packed = pa.array([r.tobytes() for r in rows], pa.binary())
            cells = pa.array(cells.tolist(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("copies"), packed, cells], ["id", "copies", "point", "cells"])

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        block = key[0].as_py()["cell"] // (4 * CELLS)
        side = table.column("side").to_numpy()
        order = np.argsort(side, kind="stable")
        ids, copies = table.column("id").to_numpy()[order], table.column("copies").to_numpy()[order]
        points = np.frombuffer(b"".join(table.column("point").to_pylist()), np.float64).reshape(-1, size)[order]
        split = int((side == 0).sum())
        alone = split == len(ids)
        near = points[:, starts[block] : starts[block + 1]].astype(np.float32)
        half = (near * near).sum(axis=1) / 2
        root, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        first, limit = 0 if alone else split, np.float32(parts[block] / 2 + 1e-5)
        for at in range(0, split, 1 << 11):
            end = min(split, at + (1 << 11))
            for low in range(at if alone else first, len(ids), SCREENED >> 11):
                high = min(len(ids), low + (SCREENED >> 11))
                apart = half[at:end, None] + half[low:high] - near[at:end] @ near[low:high].T
                found = np.flatnonzero(apart <= limit)
                for part in range(0, len(found), VERIFIED):
                    i, j = np.divmod(found[part : part + VERIFIED], high - low)
                    i, j = i + at, j + low
                    if alone:
                        i, j = i[i < j], j[i < j]
                    gaps = np.add.reduceat((points[i] - points[j]) ** 2, starts[:-1], axis=1)
                    own = np.argmax(gaps <= parts, axis=1) == block
                    own &= gaps[:, block] <= parts[block]
                    i, j = i[own], j[own]
                    close = np.einsum("ij,ij->i", points[i], points[j]) >= cosine
                    i, j = i[close], j[close]
                    np.add.at(links, i, copies[j])
                    np.add.at(links, j, copies[i])
                    merge(root, i, j)
        some = np.flatnonzero(links)
        dst = pa.array(ids[root[some]], mask=root[some] == some)
        return pa.table({"src": ids[some], "dst": dst, "links": links[some]})

    points = vectors.select("id", "copies", "embedding").mapInArrow(
        rotate, "id bigint, copies bigint, point binary, cells array<bigint>"
    )
    points = points.select("id", "copies", "point", F.explode("cells").alias("cell"))
    return pair_tiles(points, [1], tile_rows).groupBy("task").applyInArrow(
        compare, "src bigint, dst bigint, links bigint"
    )


def near_vectors(vectors: DataFrame, cosine: float = COSINE, blocks: int = BLOCKS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """(vec_id, n_links, component_id, kept), one row per row of ``vectors``.

    Reads vec_id (unique, not null) and embedding. Vectors that are null, zero or
    hold null or non-finite components are linked with nothing. The others are
    compared with those of the same length, equal vectors once.
    """
    scratch = Scratch(vectors.sparkSession, "embeddings")
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = rows.where(finite & F.exists("embedding", lambda x: x != 0))
    groups = scratch.store(
        valid.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )
    size = F.size("embedding")
    several = groups.groupBy(size.alias("size")).count().where("count > 1").orderBy("size").collect()
    found = vectors.sparkSession.createDataFrame([], "src bigint, dst bigint, links bigint")
    for row in several:
        alike = groups.where(size == row["size"])
        found = found.unionByName(linked_vectors(alike, row["size"], cosine, blocks, tile_rows))
    found = scratch.store(found)
    components = connected_components(found.where("dst IS NOT NULL"))
    linked = found.groupBy(F.col("src").alias("id")).agg(F.sum("links").alias("links"))
    known = (
        groups.join(linked, "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select(
            F.struct("embedding").alias("_key"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    # The struct key makes Spark shuffle the groups anew, so that it can split
    # the copies of a common vector over several tasks.
    joined = rows.withColumn("_key", F.struct("embedding")).join(known, "_key", "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )


def embedding_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups among all embeddings, whatever their labels."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))
