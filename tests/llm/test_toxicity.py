import math
import random
import zlib
from collections import Counter

import pytest

from linkmass.llm.toxicity import (
    DISCOUNT,
    GRAM,
    count_grams,
    document_toxicity,
    log_ratios,
    pack_lines,
    pack_number,
    suspicion,
    toxicity,
)

DOCS, LABELS = "doc_id bigint, text string, lang string, toxic string", "doc_id bigint, toxic int, text string"


def test_held_out_insults_are_found(spark):
    rng = random.Random(1)
    plain = ["".join(rng.choices(["an", "te", "lo", "mi", "su", "re"], k=rng.randrange(1, 5))) for _ in range(400)]
    docs, labels = [], []
    for i in range(600):
        words = rng.choices(plain, k=rng.randrange(1, 200))
        bad = i % 5 == 2
        if bad:  # an insult invented for the test
            words.insert(rng.randrange(len(words) + 1), "grobblewort" + rng.choice(["", "s", "an", "!"]))
        docs.append((i, " ".join(words), "xx", "clash"))
        labels.append((i, int(bad), "clash"))
    docs += [(1000, None, None, None), (1001, "", None, None), (1002, " \n", None, None)]
    found = toxicity(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)).collect()
    assert len(found) == len(docs)
    for r in found:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0)
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5)
    wrong = [r for r in found if r["held_out"] and r["predicted"] != (r["doc_id"] < 1000 and r["doc_id"] % 5 == 2)]
    assert len(wrong) <= 2


def test_hostility_spread_over_ordinary_words_is_found(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abdegiklmnoprstu", k=rng.randrange(3, 8))) for _ in range(60)]
    docs, labels = [], []
    for i in range(600):
        # Both kinds use every word, toxic ones some of them more often.
        bad = i % 3 == 1
        weights = [3 if (k < 30) == bad else 2 for k in range(60)]
        docs.append((i, " ".join(rng.choices(words, weights, k=rng.randrange(300, 900))), "xx", None))
        labels.append((i, int(bad), None))
    found = toxicity(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)).collect()
    held = [r for r in found if r["held_out"]]
    assert sum(r["predicted"] == (r["doc_id"] % 3 == 1) for r in held) >= 0.95 * len(held)


def test_grams_with_like_hashes_keep_their_own_ratios(spark):
    # The hashes of the two grams differ in their high bits only.
    rows = [(5, 1, 11, 21, 9, 0), (5 + (1 << 40), 2, 12, 21, 0, 900)]
    counted = spark.createDataFrame(rows, f"{GRAM}, toxic bigint, ordinary bigint")
    ratios = dict(log_ratios(counted).collect())
    assert set(ratios) == {5, 5 + (1 << 40), 1, 2}
    assert ratios[5] > 0 > ratios[5 + (1 << 40)]


def test_model_equals_a_plain_kneser_ney_version(spark):
    rng = random.Random(8)
    text = lambda: " ".join("".join(rng.choices("abcé", k=rng.randrange(1, 6))) for _ in range(rng.randrange(1, 12)))
    docs = {i: text() for i in range(40)}
    kind = {i: i % 2 for i in range(30)}  # the others have no label

    def grams(text):
        line = "  " + " ".join(text.split()) + " "
        line = " " + line  # a document begins after white space
        return [line[i - 3 : i + 1] for i in range(3, len(line))]

    seen = {k: Counter(g for i, t in docs.items() if kind.get(i) == k for g in grams(t)) for k in (0, 1)}
    kinds = set(seen[0]) | set(seen[1])

    def likelihood(gram, k):
        after = {g: n for g, n in seen[k].items() if g[:3] == gram[:3]}
        weight = DISCOUNT * len(after) / sum(after.values()) if after else 1.0
        shared = sum(g[1:] == gram[1:] for g in kinds) / max(1, sum(g[1:3] == gram[1:3] for g in kinds))
        return max(seen[k][gram] - DISCOUNT, 0) / max(sum(after.values()), 1) + weight * shared, weight

    def ratio(gram):
        (toxic, w1), (ordinary, w0) = likelihood(gram, 1), likelihood(gram, 0)
        return math.log(toxic / ordinary) if gram in kinds else math.log(w1 / w0)

    packs = pack_lines(spark.createDataFrame(list(docs.items()), "doc_id bigint, text string"), 3)
    labels = spark.createDataFrame(list(kind.items()), "doc_id bigint, toxic int").select(pack_number(3), "*")
    found = {r["doc_id"]: r["per_character"] for r in suspicion(packs, log_ratios(count_grams(packs, labels))).collect()}
    for i, t in docs.items():
        assert found[i] == pytest.approx(sum(map(ratio, grams(t))) / len(grams(t)), abs=1e-5), t


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b", "x", None), (2, None, None, None)], DOCS)
    none = spark.createDataFrame([(1, None, None)], LABELS)
    assert len({r["score"] for r in toxicity(docs, none).collect()}) == 1
    assert toxicity(docs.limit(0), none).collect() == []


def test_query_separates_labelled_documents(spark, odd_dir):
    found = {r["doc_id"]: r for r in document_toxicity(spark, odd_dir).collect()}
    labels = dict(spark.read.parquet(f"{odd_dir}/labels.parquet").select("doc_id", "toxic").dropna().collect())
    assert len(found) == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    held = [i for i in labels if i in found and found[i]["held_out"]]
    assert sum(found[i]["predicted"] == labels[i] for i in held) >= 0.9 * len(held)
