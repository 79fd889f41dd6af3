import hashlib
from collections import defaultdict

from linkmass.llm.exact_dedup import exact_dedup, exact_duplicates


def brute(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}


def found(spark, rows, **options):
    df = spark.createDataFrame(
        [(i, t, "clash", 1) for i, t in rows], "doc_id bigint, text string, part string, keep_id int"
    )
    return {
        r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"])
        for r in exact_duplicates(df, **options).collect()
    }


def test_groups_equal_texts_of_any_length(spark):
    long = "é" * 40_000
    texts = [None, "", "a", "a", "a\0", "ab", "é", "é", long, long, long + "x", long[:-1], " a"]
    texts += ["same opening " * 9 + end for end in ("one", "two", "one", "one ")]
    texts += ["hot"] * 60
    rows = list(enumerate(texts, start=5))
    assert found(spark, rows) == brute(rows)
    assert found(spark, rows, first_digit=1, growth=3) == brute(rows)


def test_empty_table_gives_no_rows(spark):
    assert found(spark, []) == {}


def test_query_covers_every_document(spark, odd_dir):
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    expected = brute([(r[0], r[1]) for r in documents])
    texts = {r[0]: r[1] or "" for r in documents}
    rows = exact_dedup(spark, odd_dir).collect()
    assert len(rows) == len(documents)
    for r in rows:
        assert (r["keep_id"], r["group_size"], r["kept"]) == expected[r["doc_id"]]
        assert r["text_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()
