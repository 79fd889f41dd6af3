"""Ranked lexical search: the best documents for each item of a query set.

Items are searched in blocks. For a block, a document is reduced to the terms that the
block's items hold, the most frequent one first, and each task arranges its documents as
trees: documents that begin with the same terms share a path. A subtree knows how often
each term occurs at most in one of its documents, and the smallest length penalty ``m``
among them, which together bound the score of everything below. The search goes down
depth first, the most promising branch first, and an item leaves a subtree that cannot
reach its best documents so far. What remains is scored exactly, in whole numbers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkmass.sources.scratch import Scratch
from linkmass.sources.tables import read_table

TOP = 20
ITEMS_AT_ONCE = 256
TERMS_AT_ONCE = 1 << 14
TREE_DOCUMENTS = 1 << 13
LEAF_DOCUMENTS = 64
ROWS_AT_ONCE = 256
#: Letters and digits stay, A-Z in lower case; all other ASCII characters separate terms.
FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(FOLDED).split()


def gain(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term adds for each unit of its weight: more with ``tf``, less with ``m``."""
    return 1_000_000_000 * tf // (1000 * tf + 12 * m)


class Tree:
    """Documents in the order of their paths, and nodes that stand for a stretch of them.

    ``terms`` holds the documents' terms in ascending order, ``sizes`` their number in
    each document, and ``tf`` their occurrences. Small neighbours are one leaf."""

    def __init__(self, ids, m, sizes, terms, tf, vocabulary: int, leaf: int = LEAF_DOCUMENTS):
        ends = np.cumsum(sizes)
        starts, path = ends - sizes, terms.astype(">u4").tobytes()
        keys = [path[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        order = np.array(sorted(range(len(keys)), key=keys.__getitem__))
        self.ids, self.m, self.starts, self.ends = ids[order], m[order], starts[order], ends[order]
        self.terms, self.tf = terms, tf
        self.stretches, self.children = [(0, len(ids))], [[]]
        todo = [(0, 0)]
        while todo:
            node, depth = todo.pop()
            low, high = self.stretches[node]
            if high - low <= leaf:
                continue
            for first, last, inner in self._branches(low, high, depth, leaf):
                self.children[node].append(len(self.stretches))
                if inner is not None:
                    todo.append((len(self.stretches), inner))
                self.stretches.append((first, last))
                self.children.append([])
        self.most = np.zeros((len(self.stretches), vocabulary), np.int64)
        self.least = np.zeros(len(self.stretches), np.int64)
        for node in reversed(range(len(self.stretches))):
            if below := self.children[node]:
                self.most[node], self.least[node] = self.most[below].max(axis=0), self.least[below].min()
            else:
                low, high = self.stretches[node]
                at, _ = self.entries(low, high)
                np.maximum.at(self.most[node], terms[at], tf[at])
                self.least[node] = self.m[low:high].min()

    def entries(self, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of the terms of a stretch of documents, and the document of each."""
        sizes = self.ends[low:high] - self.starts[low:high]
        own = np.repeat(np.arange(high - low), sizes)
        return np.arange(len(own)) + (self.starts[low:high] - np.cumsum(sizes) + sizes)[own], own

    def _branches(self, low: int, high: int, depth: int, leaf: int) -> Iterator[tuple[int, int, int | None]]:
        """Cut a stretch that shares ``depth`` terms where its documents first differ."""
        first, last = (self.terms[self.starts[i] : self.ends[i]] for i in (low, high - 1))
        shared = min(len(first), len(last))
        depth += int(np.argmin(np.append(first[depth:shared] == last[depth:shared], False)))
        place = self.starts[low:high] + depth
        ended = place >= self.ends[low:high]
        heads = np.where(ended, -1, self.terms[np.where(ended, 0, place)])
        if ended.all():  # equal vectors, in any number
            yield from ((at, min(at + leaf, high), None) for at in range(low, high, leaf))
            return
        cuts = [low, *(np.flatnonzero(np.diff(heads)) + 1 + low).tolist(), high]
        begin = low
        for cut, end in zip(cuts, cuts[1:]):
            if end - begin > leaf and begin < cut:
                yield begin, cut, None
                begin = cut
            if end - begin > leaf:
                yield begin, end, depth
                begin = end
        if begin < high:
            yield begin, high, None


class Best:
    """The best documents of each item so far; equal scores by ascending id."""

    def __init__(self, items: int, top: int):
        self.scores = np.zeros((items, top), np.int64)
        self.ids = np.full((items, top), np.iinfo(np.int64).max)

    def add(self, items: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in the scores (documents x items) of the documents ``ids``."""
        useful = scores.max(axis=0) >= np.maximum(self.scores[items, -1], 1)
        items, scores = items[useful], scores[:, useful].T.astype(np.int64)
        both = np.concatenate([self.scores[items], scores], axis=1)
        names = np.concatenate([self.ids[items], np.broadcast_to(ids, scores.shape)], axis=1)
        order = np.lexsort((names, -both))[:, : self.scores.shape[1]]
        self.scores[items], self.ids[items] = (np.take_along_axis(x, order, 1) for x in (both, names))


def search_tree(tree: Tree, weights: np.ndarray, best: Best) -> None:
    """Find each item's best documents; ``weights`` holds a row for each term and a
    column for each item."""

    def bound(node: int) -> np.ndarray:
        terms = np.flatnonzero(tree.most[node])
        return gain(tree.most[node, terms], tree.least[node]).astype(weights.dtype) @ weights[terms]

    stack = [(0, bound(0))]
    while stack:
        node, limit = stack.pop()
        items = np.flatnonzero(limit >= np.maximum(best.scores[:, -1], 1))
        if not len(items):
            continue
        if below := tree.children[node]:
            stack += sorted(((child, bound(child)) for child in below), key=lambda x: x[1][items].sum())
            continue
        low, high = tree.stretches[node]
        at, own = tree.entries(low, high)
        terms, column = np.unique(tree.terms[at], return_inverse=True)
        table = np.zeros((high - low, len(terms)), weights.dtype)
        table[own, column] = gain(tree.tf[at], tree.m[low:high][own])
        best.add(items, tree.ids[low:high], table @ weights[terms][:, items])


def item_blocks(items: DataFrame) -> Iterator[dict[int | None, Counter]]:
    """The items' terms with their repeats, in blocks of bounded size. Equal rows count
    once, and different texts with one item_id are one item."""
    texts = items.groupBy(F.col("item_id").cast("bigint").alias("item_id")).agg(F.sort_array(F.collect_set("text")).alias("texts"))
    block: dict[int | None, Counter] = {}
    for item_id, parts in texts.orderBy("item_id").toLocalIterator():
        block[item_id] = Counter(terms_of("\n".join(parts).encode()))
        if len(block) == ITEMS_AT_ONCE or sum(map(len, block.values())) >= TERMS_AT_ONCE:
            yield block
            block = {}
    if block:
        yield block


def term_vectors(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, tf) of the documents with any term: the number of all their
    terms, and which ones of ``vocabulary`` they hold how often, as packed integers."""
    sent = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch, rows = whole.slice(at, ROWS_AT_ONCE), []
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()), strict=True):
                    if terms := terms_of(text.as_py()):
                        counts = Counter(terms)
                        held = [(known[t], counts[t]) for t in counts.keys() & known.keys()]
                        found = np.array(held, np.int64).reshape(-1, 2).T
                        rows.append((doc_id, len(terms), found[0].astype("<u4").tobytes(), found[1].astype("<u4").tobytes()))
                columns = zip(*rows, strict=True) if rows else [[]] * 4
                types = pa.int64(), pa.int64(), pa.binary(), pa.binary()
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "n", "terms", "tf"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, n bigint, terms binary, tf binary")


def _holders(vectors: DataFrame, terms: int) -> np.ndarray:
    """How many documents hold each of the block's terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            held = np.frombuffer(b"".join(batch.column("terms").to_pylist()), "<u4")
            total += np.bincount(held, minlength=terms)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(terms)), pa.array(total)], ["term", "df"])

    df = np.zeros(terms, np.int64)
    for term, n in vectors.select("terms").mapInArrow(run, "term bigint, df bigint").groupBy("term").agg(F.sum("df")).collect():
        df[term] = n
    return df


def _search_block(documents: DataFrame, block: dict[int | None, Counter], top: int) -> DataFrame:
    """The ``top`` best documents of each task for each item of a block."""
    spark = documents.sparkSession
    scratch = Scratch(spark, "lexical-search")
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*block.values())))}
    vectors = scratch.store(term_vectors(documents, vocabulary))
    count, total = vectors.agg(F.count("*"), F.sum("n")).first()
    df = _holders(vectors, len(vocabulary))
    rank = np.empty(len(df), np.int64)
    rank[np.argsort(-df, kind="stable")] = np.arange(len(df))
    worth = [math.floor(1000 * math.log((2 * count + 2) / (2 * int(n) + 1))) for n in df]
    weights = np.zeros((len(df), len(block)), np.int64)
    for column, terms in enumerate(block.values()):
        for term, repeats in terms.items():
            weights[rank[vocabulary[term]], column] = worth[vocabulary[term]] * repeats
    # Products of doubles are faster, and exact while no score needs more than 53 bits.
    if weights.sum(axis=0).max(initial=0) * 1_000_000 < 1 << 53:
        weights = weights.astype(np.float64)
    names = list(block)
    sent = spark.sparkContext.broadcast((rank, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank, weights = sent.value
        best = Best(len(names), top)
        for whole in batches:
            for at in range(0, whole.num_rows, TREE_DOCUMENTS):
                batch = whole.slice(at, TREE_DOCUMENTS)
                n = batch.column("n").to_numpy()
                sizes = np.array([len(x) // 4 for x in batch.column("terms").to_pylist()])
                terms, tf = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u4").astype(np.int64) for c in ("terms", "tf"))
                order = np.lexsort((rank[terms], np.repeat(np.arange(len(n)), sizes)))
                m = 75 + 25 * n * count // total
                tree = Tree(batch.column("doc_id").to_numpy(), m, sizes, rank[terms][order], tf[order], len(rank))
                search_tree(tree, weights, best)
        item, place = np.nonzero(best.scores)
        columns = [pa.array([names[i] for i in item], pa.int64()), pa.array(best.ids[item, place]), pa.array(best.scores[item, place])]
        yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    found = scratch.store(vectors.where("terms <> X''").mapInArrow(run, "item_id bigint, doc_id bigint, score bigint"))
    scratch.remove(vectors)
    return found


def search(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` best documents with a score above 0 for
    each row of ``items`` (item_id, text); equal scores by ascending doc_id.

    Reads doc_id (unique, not null) and text of ``documents``, in full for each block of
    items; other columns are ignored. A null text has no terms. An item without terms, or
    whose terms no document holds, gives no rows."""
    found = [_search_block(documents, block, top) for block in item_blocks(items)]
    if not found:
        return documents.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that are most like each benchmark item."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
