"""Global order by node id bytes without a single-partition window.

Spark compares strings as unsigned UTF-8 bytes, so ``10`` sorts before ``2``
and the empty id first. Positions and running totals are built in two
levels: rows are range-partitioned by node (balanced split points sampled by
Spark), each range gets a local ordinal or running sum, and the small table of
per-range totals (one row per range, bounded by the partition count) is
prefix-summed and broadcast back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from linkmass.session import shared_dir, shuffle_partitions

ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _pinned(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder.

    Range split points are sampled each time a plan runs; both the per-range
    totals and the rows must see the same ranges, so they read one reliable
    checkpoint (which also keeps its partitioning and order).
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _ranged(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Rows range-partitioned and sorted by ``key``, tagged with the range index
    and the row's 0-based index inside its range."""
    mid = F.monotonically_increasing_id()
    return _pinned(
        df.repartitionByRange(partitions, key)
        .sortWithinPartitions(key)
        .withColumn("_mid", mid)
        .withColumn("_range", F.shiftright(F.col("_mid"), ROW_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << ROW_BITS) - 1)))
    )


def with_position(df: DataFrame, key: str, partitions: int, name: str = "position") -> DataFrame:
    """Add the 1-based place of each row in ascending ``key`` order.

    The result stays range-partitioned and sorted, so it is delivered in
    position order.
    """
    ranged = _ranged(df, key, partitions)
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
        .drop("_mid", "_range", "_local", "_offset")
        .sortWithinPartitions(key)
    )


def with_running_sum(
    df: DataFrame, key: str, value: str, partitions: int, name: str = "running_total"
) -> DataFrame:
    """Add the exact sum of ``value`` over all rows whose ``key`` is at or before this one."""
    ranged = _pinned(
        df.repartitionByRange(partitions, key).withColumn("_range", F.spark_partition_id())
    )
    # Ranges of the range number: each task gets one range, none gets several.
    placed = ranged.repartitionByRange(partitions, "_range")
    local = Window.partitionBy("_range").orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    totals = ranged.groupBy("_range").agg(F.sum(value).alias("_t"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_offset")
    )
    kind = df.schema[value].dataType
    value_type = kind.simpleString()
    # Spark widens decimal(38,s) + decimal(38,s) to 39 digits and drops a
    # place; adding in 37 digits keeps every place of a running total.
    addend = f"decimal(37,{kind.scale})" if isinstance(kind, DecimalType) else value_type
    return (
        placed.withColumn("_local", F.sum(value).over(local))
        .join(F.broadcast(offsets), "_range")
        .withColumn(
            name,
            (F.col("_offset").cast(addend) + F.col("_local").cast(addend)).cast(value_type),
        )
        .drop("_range", "_local", "_offset")
    )


def top_ranked(df: DataFrame, order: list, limit: int, name: str = "rank") -> DataFrame:
    """The first ``limit`` rows by ``order`` with a 1-based rank.

    Each task keeps its own best rows (take-ordered), so only ``limit`` rows
    per task reach the final merge.
    """
    top = df.orderBy(*order).limit(limit)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def sort_by_node(df: DataFrame, key: str = "node", partitions: int | None = None) -> DataFrame:
    """Order by key bytes: globally, or per output file when ``partitions`` is
    given (hash-partitioned like several reducers, each sorted)."""
    if partitions is None:
        return df.orderBy(key)
    return df.repartition(partitions, key).sortWithinPartitions(key)


def running_mass(scores: DataFrame, partitions: int | None = None) -> DataFrame:
    """(node, score, running_total): cumulative score in node byte order."""
    count = partitions or shuffle_partitions(scores.sparkSession)
    return with_running_sum(scores, "node", "score", count)
