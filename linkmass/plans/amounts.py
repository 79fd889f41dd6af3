"""Jobs over printed score files (``amount_lines`` of a folder of tables).

A line is ``node<TAB>amount``; the run is the second segment of the file's
path. Amounts are read exactly (commas deleted, plain or scientific, 20
places) and an unreadable amount fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmass.functions.text import is_hidden_path
from linkmass.operators import amounts as amount_ops
from linkmass.sources.tables import AMOUNT_LINES, load_lines, read_table, run_of


def read_amount_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file, pos, run, node, amount) per printed amount line."""
    return amount_ops.parse_amount_lines(load_lines(spark, tables_dir, AMOUNT_LINES))


def sum_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(run, node, amount, lines): partial amounts combined per run and node."""
    return amount_ops.sum_amounts(read_amount_lines(spark, tables_dir))


def run_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(run, lines, nodes, total) per score run."""
    return amount_ops.run_totals(read_amount_lines(spark, tables_dir))


def score_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(run, node, previous, current, change) from each run to the next."""
    files = read_table(spark, tables_dir, AMOUNT_LINES).select("file").where(~is_hidden_path(F.col("file")))
    runs = [r["run"] for r in files.select(run_of(F.col("file")).alias("run")).distinct().collect()]
    return amount_ops.score_changes(read_amount_lines(spark, tables_dir), runs)
