"""Jobs over stored adjacency files (``adjacency_lines`` of a folder of tables).

Each line is ``src<TAB>[t1, t2, ...]``. The scoring job reads a line by
deleting every bracket of its second field and splitting on ``", "``; a line
without a TAB, with only empty fields after it, or with no items fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmass.functions.exact import base_units, units_to_score
from linkmass.functions.text import score_text
from linkmass.operators import adjacency as adj_ops
from linkmass.session import fresh_dir
from linkmass.sources import text as text_io
from linkmass.sources.scratch import Scratch
from linkmass.sources.tables import ADJACENCY_LINES, load_lines


def read_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file, pos, src, targets) per adjacency line, failing on unreadable lines."""
    return adj_ops.parse_adjacency_lines(load_lines(spark, tables_dir, ADJACENCY_LINES))


def score_adjacency(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """(node, score) from stored adjacency lines, also written as a score text folder."""
    units = Scratch(spark, "adjacency-units").store(
        adj_ops.score_adjacency_units(read_adjacency(spark, tables_dir), base_units())
    )
    target = output_dir or fresh_dir(spark, "adjacency_scores")
    text_io.write_lines(
        units.select(F.concat_ws("\t", "node", score_text(F.col("units")))), target
    )
    return units.select("node", units_to_score(F.col("units")).alias("score"))


def combine_adjacency_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(src, targets, lines): one merged, sorted list per source over all folders."""
    return adj_ops.combine_adjacency(read_adjacency(spark, tables_dir))


def validate_adjacency_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per adjacency file: lines the scoring job would reject and odd lists,
    counted without failing."""
    shapes = adj_ops.adjacency_line_shapes(load_lines(spark, tables_dir, ADJACENCY_LINES))
    return shapes.groupBy("file").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum(F.col("missing_tab").cast("int")).cast("bigint").alias("missing_tab"),
        F.sum(F.when(F.col("items") == 0, 1).otherwise(0)).cast("bigint").alias("no_items"),
        F.sum(F.col("empty_list").cast("int")).cast("bigint").alias("empty_lists"),
        F.coalesce(F.sum("items"), F.lit(0)).cast("bigint").alias("items"),
        F.coalesce(F.max("items"), F.lit(0)).cast("bigint").alias("max_items"),
    )
