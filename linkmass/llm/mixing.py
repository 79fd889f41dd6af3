"""Mix sources to target weights, in blocks of fixed length.

The words of each source are packed into blocks: its documents stand one after
another in a pseudorandom order, and a block is the next ``block_words`` of them.
The output is a row of slots in shards. Each shard draws how many of its slots a
source fills: the whole part of the expected number is certain, the rest is a
multinomial draw. A source's slots take its blocks in the order of a
pseudorandom permutation, again from the start when all are used, so that any
slot can be filled by an indexed join and a rerun gives the same mix. The slots of a
shard are shuffled among its sources; read by shard, slot and offset, the words stand in
the order of the mix.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from linkmass.session import shuffle_partitions
from linkmass.sources.scratch import Scratch
from linkmass.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
PASSES = 3
BLOCK_WORDS = 128
SHARD_SLOTS = 1 << 13
RUN_WORDS = 1 << 20
SEED = 9
#: Where a slice stands in the mix: its slot in a shard, and its first word in the slot.
PLACE = ("shard", "slot", "offset")


def source_targets(sizes: Sequence[int], weights: Sequence[int], passes: int = PASSES) -> list[float]:
    """Words to take of each source: the total size shared by weight, none above
    ``passes`` times its size; what a full source cannot take goes to the others."""
    targets, open_ = [0.0] * len(sizes), [i for i, size in enumerate(sizes) if size]
    left = float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > passes * sizes[i]]
        for i in full or open_:
            targets[i] = float(passes * sizes[i]) if full else unit * weights[i]
            left -= targets[i]
        open_ = [i for i in open_ if i not in full] if full else []
    return targets


def permuted(index: np.ndarray, count: int, key: int) -> np.ndarray:
    """Places of ``index`` (0 to count - 1) in a pseudorandom permutation: a
    Feistel network over the next power of four, applied again while outside."""
    half = np.uint64(max(1, (int(count - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for turn in range(4):
            mixed = (right + np.uint64(key * 4 + turn + 1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(32) & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= count]
    return out.astype(np.int64)


class Mix(NamedTuple):
    """``documents``: (doc_id, size, source_size, target) for all documents;
    ``placed``: (shard, slot, offset, doc_id, first_word, words), one row for each
    slice of a document that a slot holds."""

    documents: DataFrame
    placed: DataFrame


def mix_sources(
    documents: DataFrame,
    weights: Sequence[int] = WEIGHTS,
    passes: int = PASSES,
    block_words: int = BLOCK_WORDS,
    shard_slots: int = SHARD_SLOTS,
    seed: int = SEED,
) -> Mix:
    """Mix the words of ``documents`` (doc_id, text, source); other columns are ignored.

    ``weights`` repeat over the sources in code point order, null last. A null
    or empty text has no words and is not placed; an empty table gives an empty
    mix. No document is placed more than ``passes`` times as a whole. The mix's
    settings, one row per source, are held by the driver and sent to all tasks.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "mixing")
    sized = scratch.store(
        documents.select(
            F.col("doc_id").cast("bigint"),
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        )
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    sources.sort(key=lambda row: (row["source"] is None, row["source"] or ""))
    names, sizes = [r["source"] for r in sources], [r["size"] for r in sources]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], passes)
    blocks = [-(-size // block_words) for size in sizes]
    # A source's last block may be short, so its slots are counted in mean blocks.
    wanted = np.array([t * b / s if s else 0.0 for t, b, s in zip(targets, blocks, sizes, strict=True)])
    slots = round(wanted.sum())
    shares = wanted / max(1.0, wanted.sum())
    mix = spark.createDataFrame(
        list(zip(names, range(len(names)), sizes, targets, strict=True)),
        "source string, place int, source_size bigint, target double",
    )
    known = sized.join(F.broadcast(mix), sized["source"].eqNullSafe(mix["source"])).drop("source")

    def room_of(shard: int) -> int:
        return min(shard_slots, slots - shard * shard_slots)

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                room = room_of(shard)
                sure = np.floor(shares * room + 1e-9)
                rest = np.maximum(shares * room - sure, 0)
                drawn = sure.astype(np.int64)
                if (missing := room - drawn.sum()) > 0:
                    drawn += np.random.default_rng([seed, shard]).multinomial(missing, rest / rest.sum())
                some = np.flatnonzero(drawn)
                first = np.cumsum(drawn) - drawn
                yield pd.DataFrame({"shard": shard, "place": some, "first": first[some], "drawn": drawn[some]})

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, place, first, drawn, before in batch.itertuples(index=False):
                turns = np.arange(before, min(before + drawn, passes * blocks[place]))
                block = permuted(turns % blocks[place], blocks[place], seed + int(place))
                slot = permuted(first + np.arange(len(turns)), room_of(shard), seed + shard)
                yield pd.DataFrame({"shard": shard, "slot": slot, "place": place, "block": block})

    count = -(-slots // shard_slots)
    shards = spark.range(count).mapInPandas(draw, "shard bigint, place int, first bigint, drawn bigint")
    earlier = Window.partitionBy("place").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # The window brings a source's shards together; their slots are made apart again.
    filled = (
        shards.withColumn("before", F.coalesce(F.sum("drawn").over(earlier), F.lit(0)))
        .repartition(max(1, min(count, shuffle_partitions(spark))), "shard")
        .mapInPandas(fill, "shard bigint, slot bigint, place int, block bigint")
    )
    # Runs cut a source into sorted stretches, so that no task orders a whole one.
    run = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(sum(sizes) // RUN_WORDS + 1)).alias("run")
    texts = known.where("size > 0").select("doc_id", "place", "size", run)
    totals = texts.groupBy("place", "run").agg(F.sum("size").alias("total"))
    ahead = Window.partitionBy("place").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("place", "run", F.coalesce(F.sum("total").over(ahead), F.lit(0)).alias("ahead"))
    within = Window.partitionBy("place", "run").orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    begin = F.col("ahead") + F.col("_to") - F.col("size")
    ends = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    first = F.greatest("start", F.col("block") * block_words)
    slices = (
        texts.withColumn("_to", F.sum("size").over(within))
        .join(starts, ["place", "run"])
        .select("doc_id", "place", "size", begin.alias("start"))
        .withColumn(
            "block",
            F.explode(
                F.sequence(
                    F.floor(F.col("start") / block_words),
                    F.floor((F.col("start") + F.col("size") - 1) / block_words),
                )
            ),
        )
        .select(
            "place", "block", "doc_id", (first - F.col("block") * block_words).alias("offset"),
            (first - F.col("start")).alias("first_word"), (ends - first).alias("words"),
        )
    )
    # The planner takes the drawn slots for a few rows and would broadcast them.
    placed = filled.hint("merge").join(slices, ["place", "block"]).select(
        *PLACE, "doc_id", "first_word", "words"
    )
    return Mix(known.select("doc_id", "size", "source_size", "target"), placed)


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself, in the columns of ``documents`` and those of ``PLACE``, which
    replace any of the same names: a row for each slice of a document that a slot holds,
    with the slice as ``text`` and, if there is such a column, its length as ``n_chars``.
    Slices of one document put together in order give its text."""
    placed = mix_sources(documents, **options).placed
    slices = placed.groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_list(F.struct("first_word", "words", *PLACE)).alias("_slices")
    )
    columns = [c for c in documents.columns if c.lower() not in PLACE]
    fields = documents.select(*columns).schema.fields

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = dict(zip(columns, batch.column("_doc").flatten(), strict=True))
            for row, found in enumerate(batch.column("_slices")):
                text, found = whole["text"][row].as_py(), found.as_py()
                at = [m.start() for m in re.finditer(WORD, text)]
                at = [0, *at[1:], len(text)]
                parts = [text[at[s["first_word"]] : at[s["first_word"] + s["words"]]] for s in found]
                index = pa.array([row] * len(parts))
                made = {c: pa.array([s[c] for s in found], pa.int64()) for c in PLACE}
                made["text"] = pa.array(parts, whole["text"].type)
                rest = {c: whole[c].take(index) for c in columns if c != "text"}
                yield pa.RecordBatch.from_pydict({c: (rest | made)[c] for c in (*columns, *PLACE)})

    packed = documents.select(F.col("doc_id").alias("_id"), F.struct(*columns).alias("_doc"))
    schema = StructType([*fields, *[StructField(c, LongType()) for c in PLACE]])
    cut_up = packed.join(slices, "_id").select("_doc", "_slices").mapInArrow(cut, schema)
    if "n_chars" not in columns:
        return cut_up
    return cut_up.withColumn("n_chars", F.char_length("text").cast(documents.schema["n_chars"].dataType))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all documents takes."""
    mix = mix_sources(read_table(spark, tables_dir, "documents"))
    taken = mix.placed.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return mix.documents.join(taken, "doc_id", "left").fillna(0, ["taken"])
