"""Connected components, first within the tasks and then between them.

Each task joins the edges that it reads into groups, named by their smallest node, so
that a node is shuffled once for every task that met it and not once for every edge.
Groups that have a node in common are then linked. That leaves a graph of groups, mostly
a small one. A single task joins them if the links between them are few; the components
of more are found by alternating star contraction.

Each pass of that replaces a node's links by links to its smallest neighbour, first on
both sides of the links (large star), then on the smaller side (small star),
until every node hangs from the smallest node of its component. The number of
passes grows with the logarithm of the longest chain. A pass is one map-side
combined minimum and one join; links are only ever held in DataFrames.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from linkmass.sources.scratch import Scratch


# So many links between groups, and bytes in their ids, are joined by a single task.
TASK_LINKS = 500_000
TASK_BYTES = 32 << 20


def _grouping_function(most_rows: int = 1_000_000, most_bytes: int = 64 << 20):
    """The per-partition step of :func:`connected_components`, built as a closure so that
    it is shipped to Python workers by value and needs no import of this package there."""

    def grouped(batches):
        """(node, group) for the ends of the pairs in ``batches``."""
        ends = pa.concat_arrays([batch.column(end) for end in (0, 1) for batch in batches]).dictionary_encode()
        order = pc.sort_indices(ends.dictionary)
        nodes = ends.dictionary.take(order)
        rank = np.empty(len(nodes), dtype=np.int64)
        rank[order.to_numpy()] = np.arange(len(nodes))
        one, other = np.split(rank[ends.indices.to_numpy()], 2)
        group = np.arange(len(nodes))
        while len(one):
            # The larger one hangs from the smaller one, so no ring can arise.
            group[np.maximum(one, other)] = np.minimum(one, other)
            while (group[group] != group).any():
                group = group[group]
            one, other = group[one], group[other]
            apart = one != other
            one, other = one[apart], other[apart]
        return pa.RecordBatch.from_arrays([nodes, nodes.take(pa.array(group))], names=["node", "group"])

    def groups(batches):
        held, rows, size, known = [], 0, 0, 0
        for batch in batches:
            held.append(batch)
            rows, size = rows + batch.num_rows, size + batch.nbytes
            if rows >= most_rows + known or size >= 2 * most_bytes:
                held = [grouped(held)]
                rows = known = held[0].num_rows
                size = held[0].nbytes
                # Too many nodes to keep: the rest of the edges forms groups of its own.
                if known >= most_rows or size >= most_bytes:
                    yield held[0]
                    held, rows, size, known = [], 0, 0, 0
        if rows:
            yield grouped(held)

    return groups


def _with_lowest(links: DataFrame) -> DataFrame:
    """Add ``low``, the smallest of a node and its neighbours, to (node, near).

    The minimum is joined through a struct key: its rows are then shuffled
    anew, which lets adaptive execution split the links of a hub over tasks.
    """
    lowest = links.groupBy("node").agg(F.min("near").alias("_near"))
    lowest = lowest.select(
        F.struct("node").alias("_key"), F.least("node", "_near").alias("low")
    )
    return links.withColumn("_key", F.struct("node")).join(lowest, "_key").drop("_key")


def _grouped(ends: DataFrame) -> DataFrame:
    """(node, group) of what each task joins; a node has a row for every task that met it."""
    kind = ends.schema["src"].dataType.simpleString()
    return ends.mapInArrow(_grouping_function(), f"node {kind}, `group` {kind}")


def connected_components(edges: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """(node, component) for both ends of every (src, dst) edge.

    ``component`` is the smallest node that a chain of edges reaches, whatever
    their direction. Ids may have any orderable type; edges with a null end
    are ignored, a self-loop makes its node a component of its own, and no
    edges give no rows.
    """
    ends = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    kind, other = (field.dataType for field in ends.schema.fields)
    if kind != other or not isinstance(kind, (StringType, IntegralType)):
        return _star_components(ends)
    scratch = Scratch(edges.sparkSession, "groups")
    groups = scratch.store(_grouped(ends).groupBy("node").agg(F.sort_array(F.collect_set("group")).alias("groups")))
    first = F.col("groups")[0]
    shared = groups.where(F.size("groups") > 1).select(first.alias("src"), F.explode("groups").alias("dst"))
    shared = scratch.store(shared.where("src <> dst").distinct())
    length = F.octet_length(F.concat(F.col("src").cast("string"), F.col("dst").cast("string")))
    links, size = shared.agg(F.count("*"), F.coalesce(F.sum(length), F.lit(0))).first()
    if links <= task_links and size <= TASK_BYTES:
        joined = scratch.store(_grouped(shared.coalesce(1)).withColumnRenamed("group", "component"))
    else:
        joined = _star_components(shared)
    joined = joined.select(F.struct("node").alias("_key"), "component")
    # The nodes of a large group are shuffled by a struct, which Spark can split over tasks.
    placed = groups.select("node", first.alias("_group")).withColumn("_key", F.struct(F.col("_group").alias("node")))
    return placed.join(joined, "_key", "left").select("node", F.coalesce("component", "_group").alias("component"))


def _star_components(ends: DataFrame) -> DataFrame:
    """:func:`connected_components` by star contraction alone."""
    scratch = Scratch(ends.sparkSession, "components")
    pairs = scratch.store(
        ends.select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("near"))
        .distinct()
    )
    loops = pairs.where("node = near").select("node", F.col("near").alias("component"))
    stars = pairs.where("node <> near")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "near"))).first()
        if state == before:
            break
        before = state
        large = scratch.store(
            _with_lowest(stars.unionByName(stars.select(F.col("near").alias("node"), F.col("node").alias("near"))))
            .where(F.col("near") > F.col("node"))
            .select(F.col("near").alias("node"), F.col("low").alias("near"))
            .distinct()
        )
        linked = _with_lowest(large)
        small = scratch.store(
            linked.select("node", F.col("low").alias("near"))
            .unionByName(linked.select(F.col("near").alias("node"), F.col("low").alias("near")))
            .where("node <> near")
            .distinct()
        )
        scratch.remove(large, stars)
        stars = small
    members = stars.select("node", F.col("near").alias("component"))
    roots = stars.select(F.col("near").alias("node"), F.col("near").alias("component"))
    return members.unionByName(roots).unionByName(loops).groupBy("node").agg(
        F.min("component").alias("component")
    )
