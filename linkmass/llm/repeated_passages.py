"""Passages that occur in several documents, and documents without them.

A window is ``WINDOW`` consecutive words, an edge of the De Bruijn graph of the corpus.
Neighbouring windows that share the same lowest gram of ``GRAM`` words form a piece, and
equal windows always lie in pieces with an equal gram, their anchor. So only pieces whose
anchor several documents hold are looked at further, and the rest of the corpus is left
out after one small shuffle.

Pieces that always follow one another are a path without branches. They are joined into
one long passage, known by the place where it first occurs, and a document that holds
the beginning of a passage holds all of it. Where documents only share a part of a piece,
its windows are compared one by one. Each find carries a digest of the words that stand
at its source, and counts only if the document has the same words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkmass.sources.scratch import Scratch
from linkmass.sources.tables import read_table

WINDOW = 13
GRAM = 4
ROWS_AT_ONCE = 256
PIECES = "doc_id bigint, start bigint, windows bigint, anchor bigint, piece bigint"
DIGESTS = "doc_id bigint, start bigint, windows bigint, whole boolean, digest bigint"
DIGEST_SEED = 13


class Words:
    """The words of a text, joined by single spaces."""

    def __init__(self, text: bytes | None):
        self.parts = (text or b"").split()
        self.line = b" ".join(self.parts)
        sizes = np.fromiter(map(len, self.parts), np.int64, len(self.parts))
        self.ends = np.cumsum(sizes + 1) - 1
        self.starts = self.ends - sizes

    def digest(self, start: int, words: int) -> int:
        """A signed 64-bit hash of ``words`` words from ``start`` on, unlike that of pieces."""
        number = xxhash.xxh3_64_intdigest(self.line[self.starts[start] : self.ends[start + words - 1]], DIGEST_SEED)
        return number - (number >> 63 << 64)


def pieces_of(words: Words, window: int = WINDOW, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Start, number of windows, anchor and hash of each piece of a text, in order."""
    if len(words.parts) < window:
        return (np.zeros(0, np.int64),) * 4
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words.parts), np.uint64, len(words.parts))
    grams = np.zeros(len(hashes) - gram + 1, np.uint64)
    for i in range(gram):
        grams = (grams ^ grams >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(grams)]
    lowest = np.lib.stride_tricks.sliding_window_view(grams, window - gram + 1).min(axis=1)
    starts = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))
    windows = np.diff(starts, append=len(lowest))
    spans = zip(words.starts[starts].tolist(), words.ends[starts + windows + window - 2].tolist(), strict=True)
    pieces = np.fromiter((xxhash.xxh3_64_intdigest(words.line[a:b]) for a, b in spans), np.uint64, len(starts))
    return starts, windows, lowest[starts].view(np.int64), pieces.view(np.int64)


def text_pieces(documents: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """(doc_id, start, windows, anchor, piece) for the pieces of all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                found = [pieces_of(Words(t.as_py()), window, gram) for t in batch.column("text").cast(pa.binary())]
                ids = batch.column("doc_id").to_numpy().repeat([len(f[0]) for f in found])
                columns = [ids, *map(np.concatenate, zip(*found, strict=True))]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["doc_id", "start", "windows", "anchor", "piece"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, PIECES)


def _spread_join(rows: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """Join on the number ``key``, shuffled anew by its complement, which lets adaptive
    execution split the rows of a key that many documents hold."""
    other = found.withColumn("_other", F.bitwise_not(key)).drop(key)
    return rows.join(other, F.bitwise_not(rows[key]) == F.col("_other")).drop("_other")


def distinct_pieces(pieces: DataFrame) -> DataFrame:
    """Each piece once, with its first document and the places there (``source``,
    ``source_start``, and whether it occurs ``twice`` there), its last document, and
    hashes of all places where it starts and where it ends."""
    place = F.struct("doc_id", "start")
    known = pieces.groupBy("piece").agg(
        F.first("anchor").alias("anchor"), F.first("windows").alias("windows"),
        F.min(place).alias("first"), F.max(F.struct(-F.col("doc_id"), "start")).alias("again"), F.max("doc_id").alias("last"),
        F.bit_xor(F.xxhash64("doc_id", "start")).alias("starts"),
        F.bit_xor(F.xxhash64("doc_id", F.col("start") + F.col("windows"))).alias("ends"),
    )
    return known.select(
        "piece", "anchor", "windows", F.col("first.doc_id").alias("source"), F.col("first.start").alias("source_start"),
        (F.col("first.start") < F.col("again.start")).alias("twice"), "last", "starts", "ends",
    )


def passages(distinct: DataFrame) -> DataFrame:
    """(piece, source, source_start, windows) of the unbranched passages that several
    documents hold; ``piece`` is the first one of a passage."""
    shared = distinct.where("source < last")
    # One piece starts wherever the other ends: nothing branches off between them.
    unbranched = shared.select("piece", "starts").join(shared.select(F.col("ends").alias("starts")), "starts")
    # The pieces of a path follow one another at its source as well.
    order = Window.partitionBy("source").orderBy("source_start")
    return (
        shared.join(unbranched.select("piece", F.lit(0).alias("begins")), "piece", "left")
        .withColumn("path", F.sum(F.coalesce("begins", F.lit(1))).over(order))
        .groupBy("source", "path")
        .agg(F.min("source_start").alias("source_start"), F.min_by("piece", "source_start").alias("piece"), F.sum("windows").alias("windows"))
        .select("piece", "source", "source_start", "windows")
    )


def span_digests(documents: DataFrame, spans: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, start, windows, whole, digest) of the words that ``spans`` (doc_id, start,
    windows, whole) cover: one for the whole span, or one for each window in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, wanted in zip(*(batch.column(c) for c in ("doc_id", "text", "wanted")), strict=True):
                words = Words(text.as_py())
                for span in wanted.as_py():
                    start, windows = span["start"], span["windows"]
                    parts = [(start, windows)] if span["whole"] else [(start + i, 1) for i in range(windows)]
                    rows += [(doc_id.as_py(), at, n, span["whole"], words.digest(at, n + window - 1)) for at, n in parts]
            columns = list(map(pa.array, zip(*rows, strict=True)))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "windows", "whole", "digest"])

    wanted = spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "windows", "whole")).alias("wanted"))
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    return texts.join(wanted, "doc_id").mapInArrow(run, DIGESTS)


def repeated_spans(documents: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """(doc_id, start, windows, source, source_start, digest): all windows of (doc_id,
    text) whose words also start in a document with a smaller id.

    A span covers ``windows`` windows from the word ``start`` on; the same words stand in
    the document ``source`` from ``source_start`` on. Spans can overlap."""
    scratch = Scratch(documents.sparkSession, "repeated-spans")
    everything = scratch.store(text_pieces(documents, window, gram))
    anchors = everything.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    pieces = scratch.store(_spread_join(everything, anchors.where("low < high").select("anchor"), "anchor"))
    scratch.remove(everything)
    distinct = scratch.store(distinct_pieces(pieces))
    paths = scratch.store(passages(distinct))
    long = scratch.store(
        _spread_join(pieces.select("doc_id", "start", "piece"), paths, "piece").where("doc_id > source").drop("piece")
    )
    # Other pieces around the same anchor can have windows in common with a piece
    # where it first occurs; its later occurrences are repeated as a whole.
    around = distinct.groupBy("anchor").agg(F.min("source").alias("low"), F.max("source").alias("high"))
    unsure = scratch.store(
        _spread_join(distinct, around.where("low < high").select("anchor"), "anchor")
        .select("piece", F.col("source").alias("doc_id"), F.col("source_start").alias("start"), "windows", "twice")
    )
    several = scratch.store(unsure.where("twice").select("piece", "doc_id"))
    places = unsure.where("not twice").select("doc_id", "start", "windows").unionByName(
        pieces.join(several, ["piece", "doc_id"]).select("doc_id", "start", "windows")
    )
    sources = long.select(F.col("source").alias("doc_id"), F.col("source_start").alias("start"), "windows").distinct()
    spans = scratch.store(
        places.withColumn("whole", F.lit(False)).unionByName(sources.withColumn("whole", F.lit(True)))
    )
    known = scratch.store(span_digests(documents, spans, window))
    scratch.remove(pieces, distinct, paths, unsure, several, spans)
    single = known.where("not whole").select("doc_id", "start", "digest")
    first = single.groupBy("digest").agg(
        F.min("doc_id").alias("source"), F.min_by("start", "doc_id").alias("source_start"), F.max("doc_id").alias("last")
    )
    windows = _spread_join(single, first.where("source < last").drop("last"), "digest").where("doc_id > source")
    digests = known.where("whole").select(
        F.col("doc_id").alias("source"), F.col("start").alias("source_start"), "windows", "digest"
    )
    return long.join(digests, ["source", "source_start", "windows"]).unionByName(
        windows.withColumn("windows", F.lit(1).cast("bigint"))
    )


def without_repeats(documents: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """(doc_id, text, n_words, n_removed): the words of each document, joined by single
    spaces, without those that a repeated window covers.

    Reads the columns doc_id (unique, not null) and text; others are ignored. Words are
    separated by ASCII white space and compared as they are. Windows are judged on the
    texts as given, so the first document that holds a passage keeps it. A null text has
    no words, and texts shorter than a window stay whole."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch, rows = whole.slice(at, ROWS_AT_ONCE), []
                for doc_id, text, found in zip(*(batch.column(c) for c in ("doc_id", "text", "found")), strict=True):
                    words = Words(text.as_py())
                    keep = np.ones(len(words.parts), bool)
                    for span in found.as_py() or ():
                        start, count = span["start"], span["windows"] + window - 1
                        if words.digest(start, count) == span["digest"]:
                            keep[start : start + count] = False
                    kept = b" ".join([words.parts[i] for i in np.flatnonzero(keep)]) if not keep.all() else words.line
                    rows.append((doc_id.as_py(), kept, len(keep), int((~keep).sum())))
                ids, texts, sizes, removed = zip(*rows, strict=True)
                columns = [pa.array(ids), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(sizes), pa.array(removed)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_words", "n_removed"])

    spans = Scratch(documents.sparkSession, "found-spans").store(repeated_spans(documents, window, gram))
    found = spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "windows", "digest")).alias("found"))
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    return texts.join(found, "doc_id", "left").mapInArrow(run, "doc_id bigint, text string, n_words bigint, n_removed bigint")


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of all documents' texts after repeated passages were removed."""
    kept = without_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
