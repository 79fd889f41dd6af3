"""Connected components of a graph whose links arrive in batches.

The stored table tells each node's component, named by its smallest node. The links of a
batch first form components of their own. Where these hold a known node, they are linked
to its stored component, which leaves a small graph whose components tell what the batch
joins; earlier links are never read again. Only nodes that get another component are
written, and only the names that change are looked up for the stored nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmass.operators.components import connected_components
from linkmass.operators.edges import clean_edges
from linkmass.operators.incremental import FILES, new_files
from linkmass.sources.scratch import Scratch
from linkmass.sources.versions import VersionChain

MEMBERS = "node string, component string, since int"


def _newest(members: DataFrame) -> DataFrame:
    """The last component that each node was given."""
    last = members.groupBy("node").agg(F.max(F.struct("since", "component")).alias("last"))
    return last.select("node", "last.component", "last.since")


def component_table(chain: VersionChain) -> DataFrame:
    """(node, component, since) of all merged files; ``since`` is the first batch after
    which the node had this component."""
    return _newest(chain.additions("members", MEMBERS))


def merge_components(chain: VersionChain, lines: DataFrame, batch: int) -> bool:
    """Merge the lines (file, pos, value) of not yet merged files; ``batch`` numbers ascend.

    Returns False when every file was merged before.
    """
    spark = lines.sparkSession
    scratch = Scratch(spark, "growing-components")
    fresh = scratch.store(new_files(chain, lines))
    if fresh.isEmpty():
        scratch.remove(fresh)
        return False
    edges = clean_edges(lines.join(F.broadcast(fresh), "file", "left_semi"))
    stored = scratch.store(component_table(chain).select("node", "component"))
    own = connected_components(edges).withColumnRenamed("component", "_own")
    # Both sides grow with the crawl, so neither is collected for a broadcast.
    met = scratch.store(own.join(stored.hint("merge"), "node", "left"))
    joined = scratch.store(
        connected_components(met.where("component <> _own").select(F.col("_own").alias("src"), F.col("component").alias("dst")))
        .select(F.struct(F.col("node").alias("component")).alias("_key"), F.col("component").alias("_joined"))
        .where("_key.component <> _joined")
    )
    # The nodes of a large component are split over tasks by the struct key.
    renamed = stored.withColumn("_key", F.struct("component")).join(joined, "_key").select("node", "_joined")
    new = met.where("component IS NULL").withColumn("_key", F.struct(F.col("_own").alias("component")))
    placed = new.join(joined, "_key", "left").select("node", F.coalesce("_joined", "_own").alias("_joined"))
    moved = renamed.unionByName(placed).select("node", F.col("_joined").alias("component"), F.lit(batch).alias("since"))
    number, before = chain.upcoming()
    folder = chain.begin(number)
    _newest(moved.unionByName(chain.additions("members", MEMBERS, before))).write.parquet(f"{folder}/members")
    fresh.unionByName(chain.additions("files", FILES, before)).write.parquet(f"{folder}/files")
    chain.commit(folder)
    scratch.remove(fresh, stored, met, joined)
    return True
