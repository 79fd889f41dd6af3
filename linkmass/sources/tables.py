"""Line tables: raw text files already loaded as rows of (file, pos, value).

A line is identified by its file and byte offset. A loader may deliver a
block of lines twice, so copies of one (file, pos) are removed; equal values
at different offsets are different lines. Files that text readers skip
(hidden files) are not data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmass.functions.text import is_hidden_path

LINK_LINES = "link_lines"
ADJACENCY_LINES = "adjacency_lines"
AMOUNT_LINES = "amount_lines"
EXPORT_LINES = "export_lines"
SITE_LINES = "site_lines"
FILE_LISTING = "file_listing"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each (file, pos) once.

    Rows equal in (file, pos) are copies of one line, so the de-duplication
    is a key-only hash aggregate on the whole row. Its map-side partial
    aggregate collapses copies before the exchange: however many copies of
    one line a loader delivered, at most one per map task is shuffled, so a
    line copied into a third of all rows never lands in one reduce task.
    """
    return lines.select("file", "pos", "value").distinct()


def delivered_lines(spark: SparkSession, tables_dir: str, *names: str) -> DataFrame:
    """(value) of the data lines of one or more line tables, as often as they were
    delivered: for jobs in which a repeated line changes nothing."""
    lines = read_table(spark, tables_dir, names[0]).select("file", "value")
    for name in names[1:]:
        lines = lines.unionByName(read_table(spark, tables_dir, name).select("file", "value"))
    return lines.where(~is_hidden_path(F.col("file"))).select("value")


def visible_lines(lines: DataFrame) -> DataFrame:
    """Lines of data files, each (file, pos) once; hidden files are filtered
    in the scan, before any shuffle."""
    return distinct_lines(lines.where(~is_hidden_path(F.col("file"))))


def load_lines(spark: SparkSession, tables_dir: str, name: str = LINK_LINES) -> DataFrame:
    """The distinct data lines of a line table in a folder of tables."""
    return visible_lines(read_table(spark, tables_dir, name))


def run_of(file_col) -> F.Column:
    """Second path segment of a file path: the run of a score file."""
    return F.split(file_col, "/", -1).getItem(1)
