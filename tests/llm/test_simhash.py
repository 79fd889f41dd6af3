import random
import re

import xxhash

from linkmass.llm.simhash import fingerprint, linked_fingerprints, near_duplicates, simhash_near_dedup
from linkmass.operators.components import connected_components


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius=3):
    label = {i: i for i in prints}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= radius]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


TEXTS = ["", None, " \t\r\n", "One", "one TWO", "É b c d\x85e f", "a b c", "a  b\vc", "ÀB " * 7, "x " * 70_000]


def test_fingerprint_matches_a_plain_version():
    for text in TEXTS:
        assert fingerprint(text) == plain_fingerprint(text)


def test_links_match_comparing_all_pairs(spark):
    rng = random.Random(3)
    prints = {}
    for group in range(60):
        base = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 9])):
            value = base
            for bit in rng.sample(range(64), rng.randrange(5)):
                value ^= 1 << bit
            prints[len(prints)] = value
    rows = [(i, v - (v >> 63 << 64)) for i, v in prints.items()]
    df = spark.createDataFrame(rows, "id bigint, fingerprint bigint")
    expected = plain_components(prints)
    for tile_rows in (3, 1000):
        found = connected_components(linked_fingerprints(df, tile_rows=tile_rows)).collect()
        found = {i: i for i in prints} | {r[0]: r[1] for r in found}
        assert found == expected


def test_odd_texts_and_empty_table(spark):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS, 3)], "doc_id bigint, text string, cell string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(df).collect()}
    assert found == plain_components({i: plain_fingerprint(t) for i, t in enumerate(TEXTS, 3)})
    assert near_duplicates(df.limit(0)).collect() == []


def test_query_matches_a_plain_version(spark, small_dir):
    texts = dict(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect())
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    labels = plain_components(prints)
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash_near_dedup(spark, small_dir).collect()}
    assert found == {i: (f"{prints[i]:016x}", labels[i]) for i in texts}
