"""Fill-in-the-middle examples: documents whose middle is to be written last.

A document is cut at two token borders into prefix, middle and suffix. A sentinel
goes in front of each part, and neighbouring parts swap places in the text's own
buffer: reversing each of two blocks and then both together exchanges them. The same
rotation the other way, with the sentinels taken out, gives the text back exactly.

Where a document is cut, and in which order its parts stand, follows from its id and
the seed alone, so that reruns and retried tasks agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmass.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SEED = 42
REARRANGED = 50
SUFFIX_FIRST = 80
ROWS_AT_ONCE = 256
EXAMPLE = "doc_id bigint, text string, n bigint, form string, prefix_chars bigint, middle_chars bigint"


def token_ends(text: bytes) -> np.ndarray:
    """Where each token of UTF-8 text ends: a word with the ASCII white space before
    it, or the white space at the end of the text."""
    data = np.frombuffer(text, np.uint8)
    inside = (data != 32) & ((data < 9) | (data > 13))
    ends = np.flatnonzero(inside & ~np.append(inside[1:], False)) + 1
    return np.append(ends, len(text)) if len(text) and not inside[-1] else ends


def rotate(buffer: bytearray, start: int, left: int) -> None:
    """Exchange, from ``start`` on, the first ``left`` bytes with the rest, in place."""
    block = np.frombuffer(buffer, np.uint8)[start:]
    for part in (block[:left], block[left:], block):
        part[:] = part[::-1]


def rearrange(text: bytes, first: int, second: int, form: str) -> bytes:
    """The text cut at two places, as suffix, prefix, middle (``spm``) or prefix,
    suffix, middle (``psm``)."""
    buffer = bytearray(text)
    for place, mark in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[place:place] = mark
    start = 0 if form == "spm" else first + len(PREFIX)
    rotate(buffer, start, second + len(PREFIX + MIDDLE) - start)
    return bytes(buffer)


def restore(example: bytes, form: str) -> bytes:
    """The text that ``rearrange`` was given; one in plain form is returned as it is."""
    if form == "plain":
        return example
    buffer = bytearray(example)
    start = buffer.index(SUFFIX)
    rotate(buffer, start, buffer.index(PREFIX if form == "spm" else MIDDLE) - start)
    for mark in (SUFFIX, MIDDLE, PREFIX):
        place = buffer.index(mark)
        del buffer[place : place + len(mark)]
    return bytes(buffer)


def _example(doc_id: int, text: bytes, seed: int, rearranged: int, suffix_first: int) -> tuple:
    draw = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
    one, two, which, order = (int.from_bytes(draw[i : i + 4]) for i in (0, 4, 8, 12))
    ends = token_ends(text)
    n = len(ends)
    if not text or which % 100 >= rearranged or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return text, n, "plain", None, None
    first, second = (int(ends[k - 1]) if k else 0 for k in sorted((one % (n + 1), two % (n + 1))))
    form = "spm" if order % 100 < suffix_first else "psm"
    sizes = len(text[:first].decode()), len(text[first:second].decode())
    return rearrange(text, first, second, form), n, form, *sizes


def fill_in_middle(
    documents: DataFrame, seed: int = SEED, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST
) -> DataFrame:
    """(doc_id, text, n, form, prefix_chars, middle_chars), one row per row of
    ``documents`` (doc_id, text); other columns are ignored.

    About ``rearranged`` percent of the documents are cut, and ``suffix_first`` percent
    of those begin with their suffix. The others are ``plain``: their text is unchanged
    and the sizes of the parts are null, as for texts that are empty or already hold a
    sentinel. A null text counts as empty; ``n`` is the number of tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                ids, texts = batch.column("doc_id"), batch.column("text").cast(pa.binary())
                rows = [
                    _example(i, t.as_py() or b"", seed, rearranged, suffix_first)
                    for i, t in zip(ids.to_pylist(), texts, strict=True)
                ]
                text, n, form, prefix, middle = zip(*rows, strict=True)
                columns = [ids, pa.array(text, pa.binary()).cast(pa.string()), pa.array(n, pa.int64())]
                columns += [pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n", "form", "prefix_chars", "middle_chars"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, EXAMPLE)


def restored(examples: DataFrame) -> DataFrame:
    """``examples``, all of their columns kept, with the original texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                place = batch.schema.get_field_index("text")
                pairs = zip(batch.column(place).cast(pa.binary()), batch.column("form").to_pylist(), strict=True)
                texts = pa.array([restore(text.as_py(), form) for text, form in pairs], pa.binary())
                yield batch.set_column(place, batch.schema.field(place), texts.cast(batch.schema.field(place).type))

    return examples.mapInArrow(run, examples.schema)


def middle_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the examples made of all documents and of the texts restored from them."""
    examples = fill_in_middle(read_table(spark, tables_dir, "documents"))
    texts = restored(examples.withColumn("output_sha256", F.sha2("text", 256)))
    return texts.withColumn("restored_sha256", F.sha2("text", 256)).drop("text")
