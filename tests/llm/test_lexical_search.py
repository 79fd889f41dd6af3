import math
import random
import re
from collections import Counter

import numpy as np

from linkmass.llm import lexical_search
from linkmass.llm.lexical_search import benchmark_search, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id bigint, text string, score string, item_id string", "item_id bigint, text string, doc_id string"


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def expected(texts, items, top=20):
    """Every document scored for every item."""
    counts = {i: Counter(terms(t)) for i, t in texts.items()}
    n = {i: c.total() for i, c in counts.items() if c}
    held = Counter(t for c in counts.values() for t in c)
    rows = []
    for item, text in items.items():
        scores = []
        for i in n:
            m = 75 + 25 * n[i] * len(n) // sum(n.values())
            score = 0
            for t in terms(text):
                w = math.floor(1000 * math.log((2 * len(n) + 2) / (2 * held[t] + 1)))
                tf = counts[i][t]
                score += w * (1_000_000_000 * tf // (1000 * tf + 12 * m))
            if score > 0:
                scores.append((-score, i))
        rows += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:top])]
    return sorted(rows, key=repr)


def test_search_equals_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 5)
    rng = random.Random(4)
    words = [f"{rng.choice(['Wort', 'é', '日本', 'x'])}{i}" for i in range(200)]
    weights = [1 / (i + 1) for i in range(200)]
    text = lambda n: rng.choice([" ", "_", ", "]).join(rng.choices(words, weights, k=n))
    texts = {i: text(rng.randrange(1, 80)) for i in range(1200)}
    texts |= {2000 + i: texts[3] for i in range(150)}  # more equal documents than a leaf holds
    texts |= {5000: None, 5001: "", 5002: "-- !", 5003: "ß" * 9000, 5004: text(20000)}
    items = {i: text(rng.randrange(1, 40)) for i in range(12)} | {50: None, 51: "", 52: "unknownterm", 53: texts[3]}
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in texts.items()], DOCS).repartition(3)
    asked = spark.createDataFrame([(i, t, "clash") for i, t in items.items()] * 2, ITEMS)
    assert sorted(map(tuple, search(docs, asked).collect()), key=repr) == expected(texts, items)
    assert search(docs.limit(0), asked).collect() == search(docs, asked.limit(0)).collect() == []


def test_large_weights_stay_exact():
    tree = lexical_search.Tree(np.array([7]), np.array([75]), np.array([1]), np.array([0]), np.array([3]), 1)
    best = lexical_search.Best(1, 2)
    weight = (1 << 40) + 1
    lexical_search.search_tree(tree, np.array([[weight]]), best)
    assert best.scores[0, 0] == weight * (3_000_000_000 // (3000 + 900)) and best.ids[0, 0] == 7


def test_query(spark, odd_dir):
    texts = dict(spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect())
    rows = spark.read.parquet(f"{odd_dir}/benchmark.parquet").select("item_id", "text").distinct().collect()
    items = {i: "\n".join(sorted(t for j, t in rows if j == i and t)) for i, _ in rows}
    assert sorted(map(tuple, benchmark_search(spark, odd_dir).collect()), key=repr) == expected(texts, items)
