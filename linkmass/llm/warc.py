"""Web archives (WARC) in Zstandard, written and read as Spark jobs.

An archive begins with a skippable frame that holds the dictionary, followed by
one frame per record. Empty skippable frames between records are legal
Zstandard and are ignored by readers. Of records with equal long payloads one
is stored whole; the others are revisits that point to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmass.llm.binary_files import read_binary, write_binary
from linkmass.session import fresh_dir
from linkmass.sources.scratch import Scratch
from linkmass.sources.tables import read_table

DICTIONARY_FRAME = 0x184D2A5D
EMPTY_FRAME = b"P*M\x18\0\0\0\0"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 26
DICTIONARY_BYTES = 1 << 16
SAMPLE_ROWS = 400
SAMPLE_CHARS = 1 << 14
RECORD = "page_id bigint, record_type string, target_uri string, payload binary, payload_bytes bigint, payload_digest string, refers_to bigint"


class Record(NamedTuple):
    """One archived page; a revisit has no payload of its own."""

    page_id: int
    record_type: str
    target_uri: str
    payload: bytes | None
    payload_bytes: int
    payload_digest: str
    refers_to: int | None


def record_bytes(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record if it refers to another page.

    Bytes that a header line cannot hold are percent-encoded in the address; a
    page without address is named by its record id."""
    name = f"urn:page:{page_id}"
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "") or name
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{name}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(data: bytes) -> tuple[str, dict[str, str], bytes]:
    head, gap, rest = data.partition(b"\r\n\r\n")
    first, *lines = head.decode().split("\r\n")
    pairs = [line.partition(":") for line in lines]
    if not gap or not all(colon and name.strip() for name, colon, _ in pairs):
        raise ValueError("a record's header is damaged")
    return first, {name.strip().lower(): value.strip() for name, _, value in pairs}, rest


def parse_record(data: bytes) -> Record:
    """Read and validate one record: version, lengths, end marks and digest."""
    version, headers, rest = _headers(data)
    if not version.startswith("WARC/1."):
        raise ValueError(f"not a WARC record: {version[:20]!r}")
    length = int(headers["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError("a record's length differs from its header")
    _, http, payload = _headers(rest[:length])
    kind, size = headers["warc-type"], int(http["content-length"])
    digest = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:")).hex()
    if kind == "response" and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
        raise ValueError("a payload differs from its length or digest")
    page = lambda name: int(headers[name].removeprefix("<urn:page:").removesuffix(">"))
    revisit = kind == "revisit"
    return Record(
        page("warc-record-id"), kind, headers["warc-target-uri"], None if revisit else payload,
        size, digest, page("warc-refers-to") if revisit else None,
    )


def _frame_end(data: bytes, start: int) -> int:
    """End of the Zstandard frame at ``start``, found from its block headers."""
    head = data[start : start + 18]
    at = start + zstandard.frame_header_size(head)
    last = False
    while not last:
        if at + 3 > len(data):
            raise ValueError("an archive ends inside a frame")
        block = int.from_bytes(data[at : at + 3], "little")
        last, kind, size = block & 1, block >> 1 & 3, block >> 3
        at += 3 + (1 if kind == 1 else size)
    at += 4 * zstandard.get_frame_parameters(head).has_checksum
    if at > len(data):
        raise ValueError("an archive ends inside a frame")
    return at


def archive_records(data: bytes) -> Iterator[bytes]:
    """The records of an archive, one per frame, in order. The dictionary, itself
    compressed or not, is taken from the leading skippable frame, if any."""
    decoder, at = zstandard.ZstdDecompressor(), 0
    while at < len(data):
        magic = int.from_bytes(data[at : at + 4], "little")
        if magic >> 4 == DICTIONARY_FRAME >> 4:
            end = at + 8 + int.from_bytes(data[at + 4 : at + 8], "little")
            if end > len(data):
                raise ValueError("an archive ends inside a frame")
            if magic == DICTIONARY_FRAME and at == 0:
                words = data[8:end]
                if words[:4] == zstandard.FRAME_HEADER:
                    words = zstandard.ZstdDecompressor().decompressobj().decompress(words)
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(words))
        else:
            end = _frame_end(data, at)
            yield decoder.decompressobj().decompress(data[at:end])
        at = end


def train_dictionary(pages: DataFrame, size: int = DICTIONARY_BYTES, rows: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS) -> bytes:
    """A dictionary fitted on the beginnings of at most ``rows`` pages, or b"" if
    they are too few or too short to fit one. It only affects the archive's size."""
    texts = pages.where("html <> ''").select(F.substring("html", 1, chars)).limit(rows).collect()
    try:
        return zstandard.train_dictionary(size, [t[0].encode() for t in texts]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_archives(
    pages: DataFrame,
    folder: str,
    revisit_bytes: int = REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html).

    Page ids are unique. The payload is the html in UTF-8; null counts as empty.
    Of equal payloads of at least ``revisit_bytes``, the largest page_id holds
    the response. An archive gets up to about ``archive_bytes`` of payload. An empty
    table gives a folder without records.
    """
    scratch = Scratch(pages.sparkSession, "warc")
    body = F.coalesce("html", F.lit(""))
    sums = scratch.store(
        pages.select("page_id", F.octet_length(body).alias("size"), F.sha2(body, 256).alias("sum"))
    )
    holders = (
        sums.where(F.col("size") >= revisit_bytes)
        .groupBy("sum")
        .agg(F.max("page_id").alias("holder"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select(F.struct("sum").alias("_key"), "holder")
    )
    revisits = (
        sums.where(F.col("size") >= revisit_bytes)
        .withColumn("_key", F.struct("sum"))
        .join(holders, "_key")
        .where("page_id <> holder")
        .select("page_id", "holder")
    )
    total = sums.agg(F.sum("size")).first()[0] or 0
    # Pages fall unevenly, so archives are planned to be four fifths full.
    files = 1 + 5 * int(total) // (4 * archive_bytes)
    dictionary = train_dictionary(pages)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        encoder = zstandard.ZstdCompressor(level=3, dict_data=known, write_checksum=True)
        begun, revisit = not dictionary, None
        for batch in batches:
            frames = []
            if not begun and batch.num_rows:
                frames = [DICTIONARY_FRAME.to_bytes(4, "little") + len(dictionary).to_bytes(4, "little") + dictionary]
                begun = True
            for page_id, url, html, holder in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if holder is not None:
                    revisit = page_id, holder
                    continue
                refers_to = revisit[1] if revisit and revisit[0] == page_id else None
                frames.append(encoder.compress(record_bytes(page_id, url, (html or "").encode(), refers_to, date)))
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])

    # A revisit goes ahead of its page as a row of its own, so pages are shuffled once.
    nothing = F.lit(None).cast("string")
    ahead = revisits.select("page_id", nothing.alias("url"), nothing.alias("html"), F.col("holder").cast("bigint").alias("holder"))
    records = (
        pages.select("page_id", "url", "html", F.lit(None).cast("bigint").alias("holder"))
        .unionByName(ahead)
        .repartition(files, "page_id")
        .sortWithinPartitions("page_id", F.desc_nulls_last("holder"))
        .mapInArrow(compress, "frame binary")
    )
    write_binary(records, folder, EMPTY_FRAME)
    scratch.remove(sums)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of a folder of archives as (page_id, record_type, target_uri,
    payload, payload_bytes, payload_digest, refers_to). Damaged archives raise."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = Record._fields
        types = [pa.int64(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.int64()]
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for data in archive_records(content.as_py()):
                    rows.append(parse_record(data))
                    size += len(data)
                    if size > 1 << 24:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return read_binary(spark, folder).mapInArrow(parse, RECORD)


def warc_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, and list the records that the archives then hold."""
    folder = fresh_dir(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
