"""Token ids of whole corpora in binary files.

Documents are tokenized in ascending doc_id order and written by Spark as files of
segments (see ``id_coder``), one newline after each. A segment holds whole
documents and can be read on its own.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkmass.llm.binary_files import read_binary, write_binary
from linkmass.llm.id_coder import decode_segment, encode_segment
from linkmass.session import fresh_dir
from linkmass.sources.scratch import Scratch
from linkmass.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEGMENT_IDS = 1 << 22
DOCUMENTS_AT_ONCE = 64
CACHED_WORDS = 400_000


class WordTokenizer(dict):
    """A tokenizer that drops white space, with the packed ids of words already met.

    No token reaches across white space, so a text's ids are those of its words.
    A full stop or comma after a letter is a token of its own, and ASCII letters
    are lower-cased, so such forms share the entry of the plain word."""

    def __init__(self, definition: str):
        super().__init__()
        self.library = Tokenizer.from_str(definition)
        self.library.encode_special_tokens = True
        self.marks = {mark: self.packed([mark.decode()])[0] for mark in (b".", b",")}

    def packed(self, words: list[str]) -> list[bytes]:
        found = self.library.encode_batch(words, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [text.encode().split() for text in texts]
        if len(self) > CACHED_WORDS:
            self.clear()
        plain = {word: self.plain(word) for word in set().union(*split) - self.keys()}
        new = list({stem for stem, _ in plain.values()} - self.keys())
        self.update(zip(new, self.packed([word.decode() for word in new]), strict=True))
        for word, (stem, mark) in plain.items():
            self[word] = self[stem] + self.marks.get(mark, b"")
        return [b"".join(map(self.__getitem__, words)) for words in split]

    def plain(self, word: bytes) -> tuple[bytes, bytes]:
        """A word's shared form, and the mark that was cut off."""
        stem, mark = word[:-1], word[-1:]
        if mark not in self.marks or not self.ends_in_letter(stem):
            stem, mark = word, b""
        return (stem.lower() if stem.isascii() else stem), mark

    @staticmethod
    def ends_in_letter(stem: bytes) -> bool:
        if stem[-1:].isascii():
            return stem[-1:].isalpha()
        last = normalize("NFC", stem.decode()[-1])
        return last.lower()[-1].isalpha()  # some letters end in an accent then


@lru_cache(maxsize=2)
def tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of a definition, built once in each worker process, where it
    keeps to one thread: Spark's tasks already use all cores."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(definition)


def load_definition(folder: str | None = None, name: str = TOKENIZER) -> str:
    """Content of a tokenizer's file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def write_tokens(documents: DataFrame, folder: str, definition: str, end_id: int = END_ID, segment_ids: int = SEGMENT_IDS) -> None:
    """Write the token ids of (doc_id, text), each document's followed by ``end_id``.

    doc_id is unique and not null; a null text counts as empty. Files and the
    documents in them are in ascending order. ``definition`` is the content of the
    tokenizer's file, which is sent to every worker once."""
    sent = documents.sparkSession.sparkContext.broadcast(definition)
    end = np.array([end_id], "<u4").tobytes()

    def pack(rows: list[tuple[int, bytes]]) -> pa.RecordBatch:
        sizes = np.array([len(ids) // 4 for _, ids in rows])
        ids = np.frombuffer(b"".join(ids for _, ids in rows), "<u4")
        segment = encode_segment(np.array([doc_id for doc_id, _ in rows]), sizes, ids)
        return pa.RecordBatch.from_arrays([pa.array([segment], pa.binary())], ["segment"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, rows, size = tokenizer(sent.value), [], 0
        for whole in batches:
            for at in range(0, whole.num_rows, DOCUMENTS_AT_ONCE):
                batch = whole.slice(at, DOCUMENTS_AT_ONCE)
                texts = [text or "" for text in batch.column("text").to_pylist()]
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(), own.encode(texts), strict=True):
                    rows.append((doc_id, ids + end))
                    size += len(ids) // 4 + 1
                if size >= segment_ids:
                    yield pack(rows)
                    rows, size = [], 0
        if rows:
            yield pack(rows)

    ordered = documents.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id")
    write_binary(ordered.sortWithinPartitions("doc_id").mapInArrow(run, "segment binary"), folder, b"\n")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, segment, before, n_tokens, ids) for every document of the files.

    ``segment`` is the first doc_id of the document's segment and ``before`` the
    number of ids ahead of it there; ``ids`` holds little-endian unsigned 32-bit
    integers. A damaged file raises."""
    names = ["doc_id", "segment", "before", "n_tokens", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                data, at = content.as_py(), 0
                while at < len(data):
                    doc_ids, sizes, ids, at = decode_segment(data, at)
                    at += 1
                    ends = np.cumsum(sizes, dtype=np.int64)
                    before = ends - sizes.astype(np.int64)
                    parts = [ids[a:b].tobytes() for a, b in zip(before, ends, strict=True)]
                    first = np.full(len(doc_ids), doc_ids[0])
                    columns = [*map(pa.array, (doc_ids, first, before, ends - before)), pa.array(parts, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, names)

    return read_binary(spark, folder).mapInArrow(
        run, "doc_id bigint, segment bigint, before bigint, n_tokens bigint, ids binary"
    )


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents, read them back, and return where each
    document's ids start in the corpus, their number and their CRC-32."""
    folder = fresh_dir(spark, "tokens")
    write_tokens(read_table(spark, tables_dir, "documents"), folder, load_definition())
    found = Scratch(spark, "token-index").store(
        read_tokens(spark, folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
    earlier = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    segments = found.groupBy("segment").agg(F.sum("n_tokens").alias("total")).select(
        "segment", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("ahead")
    )
    return found.join(segments, "segment").select(
        "doc_id", (F.col("ahead") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )
