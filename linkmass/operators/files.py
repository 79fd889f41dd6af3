"""Checks of what was loaded against the listing of the files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmass.functions.text import is_hidden_path


def skipped_files(listing: DataFrame, line_tables: list[DataFrame]) -> DataFrame:
    """(path, size_bytes, lines) of every hidden file in the listing, with the
    number of distinct loaded lines it holds.

    Copies are collapsed map-side before the exchange; the per-file count is
    then partially aggregated, so a large file is never one task's work.
    """
    hidden = [t.select("file", "pos").where(is_hidden_path(F.col("file"))) for t in line_tables]
    counts = (
        reduce(lambda a, b: a.unionByName(b), hidden)
        .distinct()
        .groupBy("file")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    listed = listing.where(is_hidden_path(F.col("path"))).select("path", "size_bytes")
    return listed.join(counts, listed["path"] == counts["file"], "left").select(
        "path",
        F.col("size_bytes").cast("bigint"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
    )


def ingest_completeness(listing: DataFrame, line_tables: list[DataFrame]) -> DataFrame:
    """(path, listed_bytes, loaded_bytes, lines, complete) of every visible file
    that is listed or loaded; repeated rows count once."""
    visible = [
        t.select("file", "pos", "value").where(~is_hidden_path(F.col("file"))) for t in line_tables
    ]
    loaded = (
        reduce(lambda a, b: a.unionByName(b), visible)
        .distinct()
        .groupBy("file")
        .agg(
            F.sum(F.octet_length("value") + 1).cast("bigint").alias("loaded_bytes"),
            F.count(F.lit(1)).cast("bigint").alias("lines"),
        )
    )
    listed = listing.where(~is_hidden_path(F.col("path"))).select(
        "path", F.col("size_bytes").cast("bigint").alias("listed_bytes")
    )
    joined = listed.join(loaded, listed["path"] == loaded["file"], "full_outer")
    loaded_bytes = F.coalesce("loaded_bytes", F.lit(0)).cast("bigint")
    return joined.select(
        F.coalesce("path", "file").alias("path"),
        "listed_bytes",
        loaded_bytes.alias("loaded_bytes"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("listed_bytes") == loaded_bytes, F.lit(False)).alias("complete"),
    )
