"""Byte-level BPE encoding and decoding over rank files.

A text is cut by the split pattern, and each piece is looked up in two tiers. A
minimal perfect hash finds pieces that are in the vocabulary as a whole. Any
other piece is merged from its bytes: they form a linked list, and a heap hands
out the adjacent pair of the lowest rank, the leftmost first.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmass.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 300_000
BATCH_BYTES = 1 << 24


def shifted(code: int, shift: int) -> int:
    """A pseudorandom 32-bit number for each shift of a hash."""
    mixed = (code ^ shift * 0x9E3779B97F4A7C15) * 0xBF58476D1CE4E5B9
    return mixed >> 32 & 0xFFFFFFFF


class PerfectHash:
    """Minimal perfect hash of byte strings: n keys in n slots. Keys fall into
    buckets; each bucket has a shift that sends its keys to free slots, and
    buckets of one key name their slot directly."""

    def __init__(self, keys: list[bytes]):
        self.size = size = max(1, len(keys))
        self.buckets = size // 3 + 1
        self.keys: list[bytes | None] = [None] * size
        self.shifts = [0] * self.buckets
        groups: list[list[tuple[int, bytes]]] = [[] for _ in range(self.buckets)]
        for key in keys:
            code = xxhash.xxh3_64_intdigest(key)
            groups[code % self.buckets].append((code, key))
        order = sorted(range(self.buckets), key=lambda b: -len(groups[b]))
        free, taken = 0, self.keys
        for bucket in order:
            group = groups[bucket]
            if len(group) > 1:
                shift = 1
                while True:
                    slots = [shifted(code, shift) % size for code, _ in group]
                    if len(set(slots)) == len(slots) and all(taken[s] is None for s in slots):
                        break
                    shift += 1
                self.shifts[bucket] = shift
                for slot, (_, key) in zip(slots, group, strict=True):
                    taken[slot] = key
            elif group:
                while taken[free] is not None:
                    free += 1
                taken[free] = group[0][1]
                self.shifts[bucket] = -free

    def find(self, key: bytes) -> int:
        """Slot of a key, or -1 if it is not one."""
        code = xxhash.xxh3_64_intdigest(key)
        shift = self.shifts[code % self.buckets]
        slot = shifted(code, shift) % self.size if shift > 0 else -shift
        return slot if self.keys[slot] == key else -1


class Codec(dict):
    """Encodes and decodes by one rank file's content. As a dictionary it holds the
    packed ids of pieces already met."""

    def __init__(self, rank_file: bytes):
        super().__init__()
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
        self.whole = PerfectHash(list(ranks))
        self.ids = [ranks[k] if k is not None else -1 for k in self.whole.keys]
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.single = [ranks[bytes([b])] for b in range(256)]
        self.merges = {
            ranks[token[:i]] << 32 | ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.split = regex.compile(PATTERN).findall

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        slot = self.whole.find(data)
        ids = [self.ids[slot]] if slot >= 0 else self.merge(data)
        packed = np.array(ids, "<u4").tobytes()
        if len(self) >= CACHED_PIECES:
            self.clear()
        if len(data) < 200:
            self[piece] = packed
        return packed

    def merge(self, data: bytes) -> list[int]:
        """Ids of a piece, merging the pair of lowest rank while there is one."""
        ids = [self.single[b] for b in data]
        end = len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        merges = self.merges.get
        heap = [
            (rank, i, ids[i], ids[i + 1])
            for i in range(end - 1)
            if (rank := merges(ids[i] << 32 | ids[i + 1])) is not None
        ]
        heapify(heap)
        while heap:
            rank, i, left, right = heappop(heap)
            j = after[i]
            if ids[i] != left or j >= end or ids[j] != right:
                continue
            ids[i], ids[j] = rank, -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (new := merges(rank << 32 | ids[k])) is not None:
                    heappush(heap, (new, i, rank, ids[k]))
            if (h := before[i]) >= 0 and (new := merges(ids[h] << 32 | rank)) is not None:
                heappush(heap, (new, h, ids[h], rank))
        return [i for i in ids if i >= 0]

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def codec(rank_file: bytes) -> Codec:
    """The codec of a rank file, built once in each worker process."""
    return Codec(rank_file)


def load_ranks(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """Content of a rank file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def tokenize(documents: DataFrame, rank_file: bytes, decoded: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """(doc_id, ids), with ``decoded`` the bytes that the ids decode to, and the columns ``keep``.

    ``ids`` holds little-endian unsigned 32-bit integers. Reads the columns doc_id
    and text; a null or empty text has no ids. ``rank_file`` is the content of the
    vocabulary, a file of fixed size, and is sent to every worker once.
    """
    sent = documents.sparkSession.sparkContext.broadcast(rank_file)
    made = ["ids", "decoded"][: 1 + decoded]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(sent.value)
        for batch in batches:
            rows, size = [], 0
            for place, text in enumerate(batch.column("text")):
                ids = own.encode(text.as_py() or "")
                rows.append((place, ids, own.decode(ids)) if decoded else (place, ids))
                size += 2 * len(ids)
                if size > BATCH_BYTES:
                    yield pack(batch, rows)
                    rows, size = [], 0
            if rows:
                yield pack(batch, rows)

    def pack(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        places, *columns = zip(*rows, strict=True)
        coded = [pa.array(c, pa.binary()) for c in columns]
        kept = [batch.column(c).take(pa.array(places)) for c in ("doc_id", *keep)]
        return pa.RecordBatch.from_arrays([kept[0], *coded, *kept[1:]], ["doc_id", *made, *keep])

    kinds = [f", `{c}` {documents.schema[c].dataType.simpleString()}" for c in keep]
    schema = "doc_id bigint, ids binary" + ", decoded binary" * decoded + "".join(kinds)
    return documents.select(F.col("doc_id").cast("bigint"), "text", *keep).mapInArrow(run, schema)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, and digests of their ids and decoded bytes."""
    tokens = tokenize(read_table(spark, tables_dir, "documents"), load_ranks(), decoded=True)
    return tokens.select(
        "doc_id",
        (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
