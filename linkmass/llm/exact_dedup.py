"""Exact de-duplication by distributed radix partitioning on the texts' bytes.

Documents start in one group. Each pass splits every group by the next bytes of
its texts, most significant first. A group is finished when it has one member
or when its texts end there; only the other groups go on, with a digit
``GROWTH`` times wider, so that long copies need few passes. Equality is
decided by the bytes themselves, never by a digest.

A group is counted with map-side combining, and the counts are joined back to
the documents by an inner join whose hot keys adaptive execution can split, so
a text that a third of all documents share does not fill one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmass.sources.scratch import Scratch
from linkmass.sources.tables import read_table

FIRST_DIGIT = 48
GROWTH = 32


def _split(state: DataFrame, offset: int, width: int) -> DataFrame:
    """One pass over (doc_id, part, body): split each ``part`` by the bytes at
    ``offset``. Adds keep_id, group_size and done, and renames ``part`` to the
    smallest doc_id of the new group."""
    digits = state.select(
        "*",
        F.struct(
            "part",
            F.substring("body", offset + 1, width).alias("digit"),
            (F.length("body") <= offset + width).alias("ended"),
        ).alias("_split"),
    ).drop("part")
    groups = digits.groupBy("_split").agg(
        F.count("*").alias("group_size"),
        F.min("doc_id").alias("part"),
        F.max("doc_id").alias("keep_id"),
    )
    # A key of another shape makes Spark shuffle the counts anew, which lets it
    # split the documents of a hot group over several tasks.
    groups = groups.select(
        F.struct("_split").alias("_key"),
        "part",
        "keep_id",
        "group_size",
        (F.col("_split.ended") | (F.col("group_size") == 1)).alias("done"),
    )
    return (
        digits.withColumn("_key", F.struct("_split"))
        .join(groups, "_key")
        .drop("_key", "_split")
    )


def exact_duplicates(
    documents: DataFrame, first_digit: int = FIRST_DIGIT, growth: int = GROWTH
) -> DataFrame:
    """(doc_id, keep_id, group_size, kept), one row per document.

    Reads the columns doc_id (unique, not null) and text; others are ignored.
    Texts are equal when their UTF-8 bytes are, without any normalisation; a
    null text counts as empty. ``keep_id`` is the largest doc_id of the group,
    and that document alone is ``kept``. An empty table gives no rows.
    """
    scratch = Scratch(documents.sparkSession, "exact-dedup")
    texts = documents.select(
        "doc_id", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("body")
    )
    # The first digit settles most documents, so their whole texts stay behind.
    heads = texts.select(
        "doc_id", F.lit(None).cast("bigint").alias("part"),
        F.substring("body", 1, first_digit + 1).alias("body"),
    )
    passes = [scratch.store(_split(heads, 0, first_digit).drop("body"))]
    state = texts.join(passes[0].where("not done").select("doc_id", "part"), "doc_id")
    offset, width = first_digit, first_digit * growth
    while not passes[-1].where("not done").isEmpty():
        split = _split(state, offset, width)
        # A finished document needs its text no more.
        split = split.withColumn("body", F.when(~F.col("done"), F.col("body")))
        passes.append(scratch.store(split))
        state = passes[-1].where("not done").select("doc_id", "part", "body")
        offset, width = offset + width, width * growth
    finished = [x.where("done").select("doc_id", "keep_id", "group_size") for x in passes]
    result = scratch.store(reduce(DataFrame.unionByName, finished))
    scratch.remove(*passes)
    return result.withColumn("kept", F.col("doc_id") == F.col("keep_id"))


def exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents, with the SHA-256 of each whole text."""
    documents = read_table(spark, tables_dir, "documents")
    sums = documents.select(
        "doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    )
    return exact_duplicates(documents).join(sums, "doc_id")
