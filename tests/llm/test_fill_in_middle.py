import hashlib
import re

from linkmass.llm.fill_in_middle import fill_in_middle, middle_examples, rearrange, restore, restored

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, form string, n string"
# Texts made up for the test.
ODD = [None, "", " ", "\n\t ", "one", " one ", "é ü x y  日本語 \r\n", "a <P> b", "<S>", "a<M>b c", "< P> <P", "x" * 50000, "w \x0b" * 9000]


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    tokens = TOKEN.findall(text)
    n = len(tokens)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return text, n, "plain", None, None
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h[3] % 100 < 80:
        return f"<S>{s}<P>{p}<M>{m}", n, "spm", len(p), len(m)
    return f"<P>{p}<S>{s}<M>{m}", n, "psm", len(p), len(m)


def test_examples_equal_a_plain_version_and_restore(spark):
    rows = [(i, ODD[i % len(ODD)], "clash", "clash") for i in range(40 * len(ODD))]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    made = fill_in_middle(df)
    found = {r["doc_id"]: tuple(r)[1:] for r in made.collect()}
    assert found == {i: expected(i, text) for i, text, *_ in rows}
    assert {f[2] for f in found.values()} == {"plain", "spm", "psm"}
    back = {r["doc_id"]: r["text"] for r in restored(made).collect()}
    assert back == {i: text or "" for i, text, *_ in rows}


def test_every_cut_can_be_undone():
    text = "ab é\n c".encode()
    for form in ("spm", "psm"):
        for a in range(len(text) + 1):
            for b in range(a, len(text) + 1):
                assert restore(rearrange(text, a, b, form), form) == text


def test_query_and_empty_table(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    sha = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    found = sorted(tuple(r) for r in middle_examples(spark, odd_dir).collect())
    wanted = [(i, *expected(i, t)[1:], sha(expected(i, t)[0]), sha(t)) for i, t in docs]
    assert found == sorted(wanted)
    assert fill_in_middle(spark.createDataFrame([], SCHEMA)).collect() == []
