"""Near-duplicate documents by SimHash fingerprints.

Every document gets a 64-bit fingerprint of its word shingles. Documents whose
fingerprints differ in at most ``RADIUS`` bits are linked, found by an exact
comparison of tiles with exclusive-or and bit counts. Two fingerprints differ
in at least as many bits as the population counts of their four quarters do in
sum, so tiles whose counts are further apart than the radius are skipped: the
first two quarters choose the tiles that meet at all, the last two the runs of
rows within them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmass.llm.tiles import merge, pair_tiles
from linkmass.operators.components import connected_components
from linkmass.sources.scratch import Scratch
from linkmass.sources.tables import read_table

WORDS = 3
RADIUS = 3
SEED = 42
TILE_ROWS = 1 << 15
CELL_BASE = 64
CHUNK = 1 << 16
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, words: int = WORDS) -> int:
    """SimHash of one text: lower-cases A-Z, splits at ASCII white space, hashes
    each shingle with XXH64, and sets the bits that over half the hashes have.
    A text with fewer words is one shingle; one without words has fingerprint 0."""
    parts = (text or "").encode().translate(LOWER).split()
    if not parts:
        return 0
    count = max(1, len(parts) - words + 1)
    line = b" ".join(parts)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) + 1
    ends = np.cumsum(sizes) - 1
    starts = (ends + 1 - sizes)[:count]
    ends = ends[len(parts) - count :]
    bits = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, count, CHUNK):
        spans = zip(starts[at : at + CHUNK].tolist(), ends[at : at + CHUNK].tolist(), strict=True)
        hashes = np.array([digest(line[a:b], SEED) for a, b in spans], dtype="<u8")
        table = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        bits += table.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > count, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, words: int = WORDS) -> DataFrame:
    """(doc_id, fingerprint) with the fingerprint's 64 bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(x.as_py(), words) for x in batch.column("text")]
            prints = np.array(prints, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints)], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, fingerprint bigint"
    )


def _quarter(n: int) -> F.Column:
    return F.bit_count(F.shiftrightunsigned("fingerprint", 16 * n).bitwiseAND(F.lit(0xFFFF)))


def linked_fingerprints(points: DataFrame, radius: int = RADIUS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """(src, dst): a spanning forest of the links between (id, fingerprint) rows
    whose fingerprints differ in at most ``radius`` bits."""
    steps = [
        a * CELL_BASE + b
        for a in range(radius + 1)
        for b in range(-radius, radius + 1)
        if abs(a) + abs(b) <= radius and (a, b) > (0, 0)
    ]
    cells = points.select("id", "fingerprint", (_quarter(0) * CELL_BASE + _quarter(1)).cast("bigint").alias("cell"))

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        step = key[0].as_py()["step"]
        first = (step + radius) // CELL_BASE
        left_over = radius - first - abs(step - first * CELL_BASE)
        side = table.column("side").to_numpy()
        prints = table.column("fingerprint").to_numpy().view(np.uint64)
        third = np.bitwise_count(prints >> np.uint64(32) & np.uint64(0xFFFF)).astype(np.int64)
        fourth = np.bitwise_count(prints >> np.uint64(48)).astype(np.int64)
        order = np.lexsort((fourth, third, side))
        ids, prints = table.column("id").to_numpy()[order], prints[order]
        place = (side * 32 * CELL_BASE + third * CELL_BASE + fourth)[order]
        alone = not side.any()
        runs = np.flatnonzero(np.diff(place, prepend=-1))
        shift = 0 if alone else 32 * CELL_BASE
        root = np.arange(len(ids))
        for start, end in zip(runs, [*runs[1:], len(ids)], strict=True):
            if place[start] >= 32 * CELL_BASE:
                break
            for step in range(0 if alone else -left_over, left_over + 1):
                rest = left_over - abs(step)
                middle = place[start] + shift + step * CELL_BASE
                low = np.searchsorted(place, middle - rest)
                high = np.searchsorted(place, middle + rest, "right")
                low = max(low, start) if alone else low
                rows = max(1, (1 << 21) // max(1, high - low))
                for at in range(start, end if high > low else start, rows):
                    left = prints[at : min(end, at + rows), None]
                    i, j = np.nonzero(np.bitwise_count(left ^ prints[low:high]) <= radius)
                    merge(root, i + at, j + low)
        hung = np.flatnonzero(root != np.arange(len(ids)))
        return pa.table({"src": ids[hung], "dst": ids[root[hung]]})

    tasks = pair_tiles(cells, steps, tile_rows)
    return tasks.groupBy("task").applyInArrow(compare, "src bigint, dst bigint")


def near_duplicates(documents: DataFrame, words: int = WORDS, radius: int = RADIUS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """(doc_id, fingerprint, component_id), one row per document.

    Reads the columns doc_id (unique, not null) and text; others are ignored.
    ``component_id`` is the smallest doc_id that a chain of links reaches. Texts
    that are null, empty or hold only white space have fingerprint 0 and are
    linked like any other. Documents with one fingerprint are compared once.
    """
    scratch = Scratch(documents.sparkSession, "simhash")
    prints = scratch.store(fingerprints(documents, words))
    groups = scratch.store(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    joined = connected_components(linked_fingerprints(groups, radius, tile_rows))
    components = groups.join(joined, F.col("id") == F.col("node"), "left").select(
        F.struct("fingerprint").alias("_key"), F.coalesce("component", "id").alias("component_id")
    )
    # The struct key makes Spark shuffle the groups anew, so that it can split
    # the documents of a common fingerprint over several tasks.
    return (
        prints.withColumn("_key", F.struct("fingerprint"))
        .join(components, "_key")
        .select("doc_id", "fingerprint", "component_id")
    )


def simhash_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups among all documents, fingerprints in hexadecimal."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
