"""Jobs that compare the loaded line tables with the listing of the files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkmass.operators import files as file_ops
from linkmass.sources.tables import (
    ADJACENCY_LINES,
    AMOUNT_LINES,
    FILE_LISTING,
    LINK_LINES,
    read_table,
)


def _line_tables(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in (LINK_LINES, ADJACENCY_LINES, AMOUNT_LINES)]


def skipped_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(path, size_bytes, lines) of the hidden files that text readers skip."""
    return file_ops.skipped_files(
        read_table(spark, tables_dir, FILE_LISTING), _line_tables(spark, tables_dir)
    )


def ingest_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(path, listed_bytes, loaded_bytes, lines, complete) per visible file."""
    return file_ops.ingest_completeness(
        read_table(spark, tables_dir, FILE_LISTING), _line_tables(spark, tables_dir)
    )
