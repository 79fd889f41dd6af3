"""Link graphs and scores written for other programs, and checks of what comes back.

Every job takes ``(spark, tables_dir)`` and writes a new folder, named by
``output_dir`` or placed in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmass.functions.exact import base_units, units_to_score
from linkmass.functions.text import parse_amount, score_text
from linkmass.operators import adjacency as adj_ops
from linkmass.operators import ordering, scoring
from linkmass.operators.edges import clean_edges, edge_ends, edge_multiplicities
from linkmass.plans.graph import graph_edges, link_lines
from linkmass.session import fresh_dir, shuffle_partitions
from linkmass.sources import text as text_io
from linkmass.sources.scratch import Scratch
from linkmass.sources.tables import EXPORT_LINES, load_lines


def compact_link_graph(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """(src_id, dst_id, links): each distinct edge with its ends as numbers and how
    often it occurs.

    Nodes are numbered from 0 in the byte order of their ids. The folder gets two
    Parquet tables, ``nodes`` (number, id) and ``edges``, so that each long id is
    stored once."""
    target = output_dir or fresh_dir(spark, "numbered-graph")
    scratch = Scratch(spark, "distinct-edges")
    edges = scratch.store(edge_multiplicities(graph_edges(spark, tables_dir)))
    placed = ordering.with_position(edge_ends(edges), "node", shuffle_partitions(spark))
    placed.select((F.col("position") - 1).alias("number"), F.col("node").alias("id")).write.parquet(f"{target}/nodes")
    nodes = spark.read.parquet(f"{target}/nodes")
    numbered = edges.join(nodes.select(F.col("id").alias("src"), F.col("number").alias("src_id")), "src").join(
        nodes.select(F.col("id").alias("dst"), F.col("number").alias("dst_id")), "dst"
    )
    numbered.select("src_id", "dst_id", F.col("n").alias("links")).write.parquet(f"{target}/edges")
    scratch.remove(edges)
    return spark.read.parquet(f"{target}/edges")


def score_file_round_trip(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """(node, score, score_text, amount, same): exact scores beside what a reader of
    the printed score folder gets. The graph holds the exported link files too."""
    target = output_dir or fresh_dir(spark, "score-files")
    lines = link_lines(spark, tables_dir).unionByName(load_lines(spark, tables_dir, EXPORT_LINES))
    units = Scratch(spark, "exact-scores").store(scoring.link_score_units(clean_edges(lines), base_units()))
    text_io.write_lines(units.select(F.concat_ws("\t", "node", score_text(F.col("units")))), target)
    fields = F.split("value", "\t", 2)
    found = text_io.read_values(spark, target, text_io.NEWLINE).select(
        fields.getItem(0).alias("node"), fields.getItem(1).alias("score_text")
    )
    return (
        units.select("node", units_to_score(F.col("units")).alias("score"))
        .join(found.withColumn("amount", parse_amount(F.col("score_text"))), "node", "full_outer")
        .withColumn("same", F.coalesce(F.col("score") == F.col("amount"), F.lit(False)))
    )


def adjacency_round_trip(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """(src, written, targets, lossless): each source's list as a reader of the
    adjacency text gets it, with the number of targets written and whether all came
    back unchanged. A list that is left without items fails the job."""
    target = output_dir or fresh_dir(spark, "adjacency-files")
    lists = Scratch(spark, "written-lists").store(adj_ops.adjacency_lists(graph_edges(spark, tables_dir)))
    text_io.write_lines(adj_ops.adjacency_text(lists).select("line"), target)
    lines = text_io.read_values(spark, target, text_io.NEWLINE).withColumn("pos", F.lit(0).cast("bigint"))
    found = adj_ops.parse_adjacency_lines(lines).select("src", "targets")
    return lists.withColumnRenamed("targets", "sent").join(found, "src").select(
        "src",
        F.size("sent").cast("bigint").alias("written"),
        "targets",
        (F.col("sent") == F.col("targets")).alias("lossless"),
    )
