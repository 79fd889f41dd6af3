"""Binary files written and read by Spark, on any store that Spark reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_binary(chunks: DataFrame, folder: str, separator: bytes) -> None:
    """Write one file per partition: the single binary column's values in order,
    each followed by ``separator``, which the file format must allow there.

    Spark's text writer copies a string's bytes as they are, so it serves for
    binary data; its files are committed like those of any other Spark job.
    """
    name = chunks.columns[0]
    chunks.select(F.col(name).cast("string")).write.option("compression", "none").option(
        "lineSep", separator.decode("latin-1")
    ).text(folder)


def read_binary(spark: SparkSession, folder: str) -> DataFrame:
    """(path, content), one row per file of the folder."""
    return spark.read.format("binaryFile").load(folder).select("path", "content")
