import hashlib

import pytest
import zstandard

from linkmass.llm import warc
from linkmass.llm.binary_files import read_binary

SCHEMA = "page_id bigint, url string, html string, sum string, holder int"


def plain(rows, least=1000):
    bodies = {r[0]: (r[2] or "").encode() for r in rows}
    out = {}
    for page, body in bodies.items():
        holder = max(p for p, b in bodies.items() if b == body) if len(body) >= least else page
        kind = "response" if holder == page else "revisit"
        out[page] = (len(body), hashlib.sha1(body).hexdigest(), kind, holder if kind == "revisit" else None)
    return out


def test_archives_return_every_page(spark, tmp_path):
    long = "é<p>\r\n\r\n" * 400
    rows = [(i, f"http://a.example/{i}", t, "x", 1) for i, t in enumerate(["", None, "a", "a", long, long, long + "z", "b" * 999, "b" * 999, "c" * 1000, "c" * 1000])]
    rows += [(50, None, long, None, None), (51, "http://a.example/ b\r\nX: y", "\0", None, None)]
    rows += [(100 + i, "http://b.example/", f"<html>page {i} " + "word " * i, None, None) for i in range(150)]
    folder = str(tmp_path / "out")
    warc.write_archives(spark.createDataFrame(rows, SCHEMA), folder, archive_bytes=40_000)
    found = warc.read_archives(spark, folder).collect()
    assert {r[0]: (r[4], r[5], r[1], r[6]) for r in found} == plain(rows) and len(found) == len(rows)
    bodies = {r[0]: (r[2] or "").encode() for r in rows}
    assert all(r["payload"] == bodies[r["page_id"]] for r in found if r["record_type"] == "response")
    contents = [r["content"] for r in read_binary(spark, folder).collect()]
    assert len([c for c in contents if c]) > 2 and all(c[:4] == b"]*M\x18" for c in contents if c)


def test_empty_table(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).collect() == []


def test_damage_is_reported():
    record = warc.record_bytes(1, "http://a.example/", b"text", None, "2026-01-01T00:00:00Z")
    assert warc.parse_record(record).payload == b"text"
    # Deliberately corrupted copies of the record.
    for bad in (record[:-1], record.replace(b"text", b"tixt"), record.replace(b"WARC/1.1", b"WARD/1.1"), record + b"x"):
        with pytest.raises(ValueError):
            warc.parse_record(bad)
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(record)
    assert list(warc.archive_records(frame + warc.EMPTY_FRAME + frame)) == [record, record]
    with pytest.raises(ValueError):
        list(warc.archive_records(frame + frame[:-3]))


def test_query_covers_every_page(spark, odd_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/pages.parquet").select("page_id", "url", "html").collect()]
    found = {r[0]: tuple(r[1:]) for r in warc.warc_round_trip(spark, odd_dir).collect()}
    assert found == plain(rows)
