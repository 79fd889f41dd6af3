"""Intermediate tables in the shared folder.

Jobs of several passes write what the next pass reads as Parquet below
``spark.checkpoint.dir``. Lineage ends there, a lost executor repeats only the
current pass, and the files a job has finished with are removed by that job.
The files behind a returned DataFrame stay, like those of a checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkmass.session import fresh_dir
from linkmass.sources.paths import delete


class Scratch:
    """The Parquet copies that one job makes."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.label = label
        self._copies: list[tuple[DataFrame, str]] = []

    def store(self, df: DataFrame, *parts: str) -> DataFrame:
        """Write ``df`` and read it back, without lineage or partitioning. Rows are kept
        in a folder for each value of the columns ``parts``, if any are given."""
        folder = fresh_dir(self.spark, self.label)
        df.write.partitionBy(*parts).parquet(folder)
        copy = self.spark.read.schema(df.schema).parquet(folder)
        self._copies.append((copy, folder))
        return copy

    def remove(self, *copies: DataFrame) -> None:
        """Delete the files behind copies that no later step reads."""
        for copy, folder in [x for x in self._copies if any(x[0] is c for c in copies)]:
            delete(self.spark, folder)
            self._copies.remove((copy, folder))
