import hashlib
import random

from pyspark.sql import functions as F

from linkmass.llm.repeated_passages import WINDOW, repeated_spans, substring_dedup, without_repeats

SCHEMA = "doc_id bigint, text string, start string, piece string"


def expected(texts, window=WINDOW):
    """{doc_id: (kept words, words, removed)} by comparing every window."""
    first, result = {}, {}
    split = {i: (t or "").encode().split() for i, t in texts.items()}
    for i in sorted(split):
        for k in range(len(split[i]) - window + 1):
            first.setdefault(tuple(split[i][k : k + window]), i)
    for i, words in split.items():
        keep = [True] * len(words)
        for k in range(len(words) - window + 1):
            if first[tuple(words[k : k + window])] < i:
                keep[k : k + window] = [False] * window
        kept = b" ".join(w for w, k in zip(words, keep) if k).decode()
        result[i] = kept, len(words), keep.count(False)
    return result


def made_up(seed, words, documents):
    """Documents of few different words with copied, cut, edited and periodic passages."""
    rng = random.Random(seed)
    text = lambda n: rng.choices(words, k=n)
    passages = [text(rng.randrange(10, 80)) for _ in range(6)]
    texts = {0: None, 1: "", 2: " \n\t", 3: " ".join(text(12)), 4: "a " * 300, 5: "\x0ba " * 200}
    for i in range(6, documents):
        parts = text(rng.randrange(30))
        for _ in range(rng.randrange(4)):
            passage = list(rng.choice(passages))
            if rng.random() < 0.4:
                passage = passage[rng.randrange(9) : len(passage) - rng.randrange(9)]
            if rng.random() < 0.4 and passage:
                passage[rng.randrange(len(passage))] = "edit"
            parts += passage * rng.choice([1, 1, 1, 2]) + text(rng.randrange(20))
        texts[rng.randrange(10**6) * 100 + i] = rng.choice([" ", "\n", "  "]).join(parts)
    return texts


def test_kept_words_equal_a_comparison_of_all_windows(spark):
    for seed, words in ((1, ["a", "b"]), (2, [f"wörd{i}" for i in range(400)])):
        texts = made_up(seed, words, 150)
        df = spark.createDataFrame([(i, t, "clash", "clash") for i, t in texts.items()], SCHEMA)
        found = {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in without_repeats(df).collect()}
        assert found == expected(texts)


def test_spans_name_equal_words_elsewhere(spark):
    texts = made_up(3, [f"w{i}" for i in range(300)], 80)
    df = spark.createDataFrame([(i, t, None, None) for i, t in texts.items()], SCHEMA)
    spans = repeated_spans(df).collect()
    assert max(r["windows"] for r in spans) > 10
    for r in spans:
        here, there = (texts[r[c]].split()[r[s] :][: r["windows"] + WINDOW - 1] for c, s in (("doc_id", "start"), ("source", "source_start")))
        assert r["source"] < r["doc_id"] and here == there


def test_many_copies_and_no_documents(spark):
    text = " ".join(f"x{i}" for i in range(40))
    df = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"))
    rows = without_repeats(df).groupBy("n_removed").count().collect()
    assert sorted(map(tuple, rows)) == [(0, 1), (40, 2999)]
    assert without_repeats(df.limit(0)).collect() == []


def test_query(spark, odd_dir):
    texts = dict(spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect())
    wanted = [(i, n, r, hashlib.sha256(t.encode()).hexdigest()) for i, (t, n, r) in expected(texts).items()]
    assert sorted(map(tuple, substring_dedup(spark, odd_dir).collect())) == sorted(wanted)
