import hashlib
import random
import re

from linkmass.llm.secrets import ACCESS, ASSIGN, HEX, document_secrets, secret_spans, trigram_query

# The patterns as one would run them without an index.
PLAIN = [
    ("assign", r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
]


def plain(text):
    found = [
        (m.start(), place, m.end(), kind)
        for place, (kind, pattern, group, least) in enumerate(PLAIN)
        for m in re.finditer(pattern, text or "")
        if len(m[group]) >= least
    ]
    return sorted(found)


def texts():
    """Texts with credentials invented for the test."""
    rng = random.Random(6)
    parts = ["password", "PassWd", "secret", "Token", "api_key", "APIKEY", ": ", "=", "'", '"', " ", "abcdef0123", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "é🙂", ".", "\n", "x-y_z/w+v=u"]
    made = ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(400)]
    return [None, "", "secret: token: abcdefghijklmnop", "toKen=abcdefghijkl", *made, "f" * 50_000, ("token=abcdefghijkl " * 3000)]


def test_trigram_queries():
    assert trigram_query(HEX.pattern) == []
    assert trigram_query(ACCESS.pattern) == [[["aki", "kia"]]]
    assert ["ken", "oke", "tok"] in trigram_query(ASSIGN.pattern)[0] and len(trigram_query(ASSIGN.pattern)[0]) == 6


def test_spans_match_plain_scans(spark):
    rows = [(i * 1000, t, "clash") for i, t in enumerate(texts())]
    found = secret_spans(spark.createDataFrame(rows, "doc_id bigint, text string, kinds string")).collect()
    assert len(found) == len(rows)
    spans = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in found}
    for i, text, _ in rows:
        assert spans[i] == plain(text), text
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert secret_spans(empty).collect() == []


def test_private_key_header_is_added(spark):
    df = spark.createDataFrame([(1, "a -----BEGIN RSA PRIVATE KEY----- made up")], "doc_id bigint, text string")
    assert [tuple(s) for s in secret_spans(df).first()["spans"]] == [(2, 3, 33, "private_key")]


def test_query_matches_plain_scans(spark, odd_dir):
    rows = dict(spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect())
    found = document_secrets(spark, odd_dir).collect()
    assert len(found) == len(rows)
    for r in found:
        spans = plain(rows[r["doc_id"]])
        line = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        assert r["base_sha256"] == hashlib.sha256(line.encode()).hexdigest()
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(s[1] == i for s in spans) for i in range(3)]
