"""Toxicity by two class-conditional Kneser-Ney models.

Both models predict the characters of a document, across its words, one from toxic
and one from ordinary documents. They back off to counts that the classes share, so
an expression that neither class knows well speaks for neither. A document is judged
by its log-likelihood among toxic documents less that among ordinary ones, divided by
its length. One insult in a long text hardly moves that, so each word is judged in the
same way and the most suspicious one counts beside the whole; as more words make a high
maximum likelier, the length does too. What each of the three weighs is learned from
documents that were not counted.

Documents are dealt to packs by their ids, once. A pack meets the labels of its
documents to be counted, and later the log-ratios of the grams that it holds, which
are looked up by a join. So neither the models nor the labels have to fit into one
task, however many grams the documents have.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from linkmass.sources.scratch import Scratch
from linkmass.sources.tables import read_table

ORDER = 4
LEAD = ORDER - 1
DISCOUNT = 0.75
PACK_BYTES = 6 << 20
CHARACTERS = 1 << 20
#: What a document is judged by, with the widths of the cells it is calibrated in.
MEASURES = {"per_character": 0.02, "worst_word": 0.05, "log_length": 0.5}
#: Neutral characters added to each word, so that a short one needs more evidence.
NEUTRAL = 8
GRAM = "gram bigint not null, context bigint not null, suffix bigint not null, suffix_context bigint not null"


def plain_line(text: str | None) -> str:
    """The words of a text in lower case, a space after each and ``ORDER - 1`` spaces
    before the first. Without words, nothing."""
    words = (text or "").lower().split()
    return " " * LEAD + " ".join(words) + " " if words else ""


def pack_number(packs: int) -> Column:
    return F.pmod(F.xxhash64(F.col("doc_id").cast("bigint")), F.lit(packs)).alias("pack")


def pack_lines(documents: DataFrame, packs: int) -> DataFrame:
    """(pack, doc_id, size, line) of (doc_id, text): plain lines, compressed because
    all of them are shuffled, and their numbers of characters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = ZstdCompressor(level=1)
        for batch in batches:
            sizes, lines = [], []
            for text in batch.column("text"):
                line = plain_line(text.as_py())
                sizes.append(len(line))
                lines.append(compressor.compress(line.encode()))
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(lines, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "line"])

    lines = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, size bigint, line binary"
    )
    return lines.select(pack_number(packs), "*")


def some_lines(table: pa.Table) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Rows of a pack without empty lines, about ``CHARACTERS`` at a time: which rows,
    their characters in one array, and where each line begins there."""
    sizes = table.column("size").to_numpy()
    ends = np.cumsum(sizes)
    cuts = [0, *(np.flatnonzero(np.diff(ends // CHARACTERS)) + 1).tolist(), len(sizes)]
    restore = ZstdDecompressor().decompress
    for first, last in pairwise(cuts):
        if first < last:
            lines = b"".join(restore(line.as_py()) for line in table.column("line").slice(first, last - first))
            chars = np.frombuffer(lines.decode().encode("utf-32-le"), np.uint32)
            yield slice(first, last), chars, ends[first:last] - sizes[first:last] - (ends[first] - sizes[first])


def grams(chars: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Hashes for all characters but the first ``ORDER - 1``, some at a time, with
    their places. Rows: the character with the ``ORDER - 1`` before it, the same
    without the last, and both without the first."""
    for at in range(LEAD, len(chars), CHARACTERS):
        some = chars[at - LEAD : at + CHARACTERS].astype(np.uint64) + np.uint64(7)
        hashes = [np.ones(len(some), np.uint64)]
        for _ in range(ORDER):
            mixed = some + np.append(hashes[0][:1], hashes[-1][:-1])
            mixed *= np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(31)
            hashes.append(mixed)
        rows = hashes[ORDER][LEAD:], hashes[ORDER - 1][LEAD - 1 : -1], hashes[ORDER - 1][LEAD:], hashes[ORDER - 2][LEAD - 1 : -1]
        yield slice(at, at + len(rows[0])), np.array(rows).view(np.int64)


def leads(starts: np.ndarray) -> np.ndarray:
    """Places of the spaces before the first words of lines."""
    return (starts[:, None] + np.arange(LEAD)).ravel()


def count_grams(packs: DataFrame, labels: DataFrame) -> DataFrame:
    """Gram hashes with their counts in toxic and in ordinary documents, from packed
    lines and (pack, doc_id, toxic)."""

    def run(lines: pa.Table, judged: pa.Table) -> pa.Table:
        known = dict(zip(judged.column("doc_id").to_pylist(), judged.column("toxic").to_pylist(), strict=True))
        lines = lines.filter(pa.array([d in known for d in lines.column("doc_id").to_pylist()], pa.bool_()))
        lines = lines.filter(pc.field("size") > 0)
        toxic = np.array([known[d] == 1 for d in lines.column("doc_id").to_pylist()], bool)
        found = np.zeros((6, 0), np.int64)
        for rows, chars, starts in some_lines(lines):
            counts = np.zeros((2, len(chars)), np.int64)
            counts[0] = np.repeat(toxic[rows], np.diff(starts, append=len(chars)))
            counts[1] = 1 - counts[0]
            counts[:, leads(starts)] = 0
            for places, hashes in grams(chars):
                counted = counts[:, places].any(axis=0)
                new = np.concatenate([hashes, counts[:, places]])[:, counted]
                found = np.concatenate([found, new], axis=1)
                _, first, place = np.unique(found[0], return_index=True, return_inverse=True)
                sums = [np.bincount(place, c, len(first)).astype(np.int64) for c in found[4:]]
                found = np.array([*found[:4, first], *sums])
        return pa.table(list(map(pa.array, found)), ["gram", "context", "suffix", "suffix_context", "toxic", "ordinary"])

    return (
        packs.groupBy("pack").cogroup(labels.groupBy("pack"))
        .applyInArrow(run, f"{GRAM}, toxic bigint, ordinary bigint")
        .groupBy("gram", "context", "suffix", "suffix_context")
        .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    )


def log_ratios(counted: DataFrame) -> DataFrame:
    """(key, ratio): log-ratios, toxic to ordinary, of the counted grams, and of the
    contexts' weight for what they have not been followed by."""
    contexts = counted.groupBy("context").agg(
        *[F.sum(c).alias(f"all_{c}") for c in ("toxic", "ordinary")],
        *[F.sum((F.col(c) > 0).cast("double")).alias(f"kinds_{c}") for c in ("toxic", "ordinary")],
    )
    # All branches read both counts, so that Spark counts the grams only once.
    kinds = F.count_if(F.col("toxic") + F.col("ordinary") > 0)
    suffixes = counted.groupBy("suffix").agg(kinds.alias("continues"))
    wholes = counted.groupBy("suffix_context").agg(kinds.alias("continued"))
    shared = F.col("continues") / F.col("continued")

    def weight(kind: str) -> Column:
        seen = F.col(f"all_{kind}") > 0
        return F.when(seen, DISCOUNT * F.col(f"kinds_{kind}") / F.col(f"all_{kind}")).otherwise(1.0)

    def likelihood(kind: str) -> Column:
        own = F.greatest(F.col(kind) - DISCOUNT, F.lit(0.0)) / F.greatest(F.col(f"all_{kind}"), F.lit(1))
        return own + weight(kind) * shared

    known = (
        counted.join(contexts.hint("merge"), "context")
        .join(suffixes.hint("merge"), "suffix")
        .join(wholes.hint("merge"), "suffix_context")
    )
    return known.select(
        F.col("gram").alias("key"), F.log(likelihood("toxic") / likelihood("ordinary")).cast("float").alias("ratio")
    ).unionByName(
        contexts.select(F.col("context").alias("key"), F.log(weight("toxic") / weight("ordinary")).cast("float").alias("ratio"))
    )


def measures(chars: np.ndarray, starts: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """The ``MEASURES`` of lines, from the log-ratios of their characters."""
    words = np.flatnonzero(np.append(True, chars[:-1] == ord(" ")))
    each = np.add.reduceat(ratios, words) / (np.diff(words, append=len(chars)) + NEUTRAL)
    each[np.searchsorted(words, leads(starts))] = -np.inf
    worst = np.maximum.reduceat(each, np.searchsorted(words, starts))
    lengths = np.diff(starts, append=len(chars)) - LEAD
    return np.array([np.add.reduceat(ratios, starts) / lengths, worst, np.log1p(lengths)])


def suspicion(packs: DataFrame, ratios: DataFrame) -> DataFrame:
    """(doc_id, *MEASURES) of every document in packed lines."""

    def needed(lines: pa.Table) -> pa.Table:
        keys = np.zeros(0, np.int64)
        for _, chars, _ in some_lines(lines.filter(pc.field("size") > 0)):
            for _, hashes in grams(chars):
                keys = np.unique(np.concatenate([keys, *hashes[:2]]))
        return pa.table({"pack": pa.repeat(lines.column("pack")[0], len(keys)), "key": keys})

    def run(lines: pa.Table, found: pa.Table) -> pa.Table:
        order = np.argsort(found.column("key").to_numpy())
        # The last row stands for what no labelled document holds.
        keys = np.append(found.column("key").to_numpy()[order], 0)
        values = np.append(found.column("ratio").to_numpy()[order], 0).astype(np.float64)

        def look_up(wanted: np.ndarray) -> np.ndarray:
            at = np.searchsorted(keys[:-1], wanted)
            return np.where(keys[at] == wanted, at, len(order))

        worded = np.flatnonzero(lines.column("size").to_numpy() > 0)
        columns = np.zeros((len(MEASURES), lines.num_rows))
        for rows, chars, starts in some_lines(lines.take(worded)):
            own = np.zeros(len(chars))
            for places, (gram, context, _, _) in grams(chars):
                place = look_up(gram)
                unseen = np.flatnonzero(place == len(order))
                place[unseen] = look_up(context[unseen])
                own[places] = values[place]
            own[leads(starts)] = 0
            columns[:, worded[rows]] = measures(chars, starts, own)
        return pa.table([lines.column("doc_id"), *map(pa.array, columns)], ["doc_id", *MEASURES])

    found = packs.groupBy("pack").applyInArrow(needed, "pack bigint, key bigint").join(ratios.hint("merge"), "key")
    return packs.groupBy("pack").cogroup(found.select("pack", "key", "ratio").groupBy("pack")).applyInArrow(
        run, ", ".join(["doc_id bigint", *[f"{m} double" for m in MEASURES]])
    )


def fit_curve(counts: list[tuple[float, ...]], steps: int = 100) -> tuple[list[float], float]:
    """Slopes and offset of the logistic curve through (*measures, toxic documents,
    ordinary documents), held slightly back so that clean splits have a finite one."""
    toxic, ordinary = sum(c[-2] for c in counts), sum(c[-1] for c in counts)
    if not toxic or not ordinary:
        return [0.0] * len(MEASURES), math.log((toxic + 0.5) / (ordinary + 0.5))
    *x, a, b = np.array(counts, float).T
    n = a + b
    middle = np.average(x, axis=1, weights=n)
    spread = np.sqrt(np.average((np.array(x) - middle[:, None]) ** 2, axis=1, weights=n))
    spread[spread == 0] = 1.0
    x = np.vstack([(np.array(x) - middle[:, None]) / spread[:, None], np.ones_like(n)])
    high, low = (toxic + 1) / (toxic + 2), 1 / (ordinary + 2)
    hits = a * high + b * low
    ridge = np.diag([1e-3] * len(middle) + [1e-6])
    w = np.zeros(len(x))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
        step = np.linalg.solve((x * n * p * (1 - p)) @ x.T + ridge, x @ (hits - n * p) - ridge @ w)
        w += np.clip(step, -2, 2)
    slopes = w[:-1] / spread
    return slopes.tolist(), float(w[-1] - slopes @ middle)


def toxicity(documents: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``documents`` (doc_id,
    text), learned from ``labels`` (doc_id, toxic).

    The fold of a document is the CRC-32 of its id modulo ``folds``. Fold 0 is held
    out, fold 1 turns the measures into a probability, and the others are counted.
    Null labels are ignored, null or empty texts count as
    no characters, and without
    labels of both kinds the score is the same for all documents.
    """
    scratch = Scratch(documents.sparkSession, "toxicity")
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))
    known = labels.where("toxic IS NOT NULL").select("doc_id", "toxic").withColumn("fold", fold)
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    number = int(size) // PACK_BYTES + 1
    packs = pack_lines(documents, number)
    learned = known.where("fold > 1").select(F.col("doc_id").cast("bigint").alias("doc_id"), "toxic")
    scores = scratch.store(suspicion(packs, log_ratios(count_grams(packs, learned.select(pack_number(number), "*")))))
    cells = (
        scores.join(known.where("fold = 1"), "doc_id")
        .groupBy(*[(F.round(F.col(m) / width) * width).alias(m) for m, width in MEASURES.items()])
        .agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") != 1))
    )
    slopes, offset = fit_curve([tuple(r) for r in cells.collect()])
    evidence = sum((F.lit(slope) * F.col(m) for m, slope in zip(MEASURES, slopes, strict=True)), F.lit(offset))
    score = 1 / (1 + F.exp(-evidence))
    return scores.select(
        "doc_id", (fold == 0).alias("held_out"), score.alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
