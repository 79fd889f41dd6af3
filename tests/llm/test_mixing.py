import re
from collections import defaultdict

import numpy as np
import pytest

from linkmass.llm.mixing import mix_sources, mixed_documents, permuted, source_mix, source_targets

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_targets_share_the_excess_of_full_sources():
    assert source_targets([100, 100, 100], [5, 2, 1]) == pytest.approx([187.5, 75, 37.5])
    assert source_targets([10, 0, 1000], [5, 2, 1]) == pytest.approx([30, 0, 980])
    assert source_targets([], []) == []


def test_permutation_is_one_to_one():
    for count in (1, 2, 3, 17, 1000):
        assert sorted(permuted(np.arange(count), count, 5)) == list(range(count))


def check(rows):
    by_source = defaultdict(lambda: [0, 0, 0.0])
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"]
        group = by_source[(r["source_size"], r["target"])]
        group[0] += r["taken"]
    for (size, target), (taken, *_ ) in by_source.items():
        assert abs(taken - target) <= 0.05 * target + 3 * 128, (size, target, taken)


def test_query_comes_near_its_targets_and_reruns_agree(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        rows = source_mix(spark, folder).collect()
        assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
        check(rows)
    assert sorted(rows) == sorted(source_mix(spark, odd_dir).collect())


def test_slices_put_together_give_the_texts(spark):
    rows = [(i, f" w{i}\t" + "ab  c\n" * (i * 7), "en", s, 0) for i, s in enumerate(["a", "b", None, "b", "a"] * 5)]
    rows += [(90, None, "en", "a", 0), (91, " \n", "en", None, 0), (92, "", "en", "z", 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    placed = mix_sources(df, weights=[1], block_words=5).placed.collect()
    taken = defaultdict(int)
    for r in placed:
        taken[r["doc_id"]] += r["words"]
    found = mixed_documents(df, weights=[1], block_words=5).collect()
    words = defaultdict(int)
    texts = {r[0]: r[1] for r in rows}
    for r in found:
        assert r["text"] in texts[r["doc_id"]] and r["n_chars"] == len(r["text"])
        words[r["doc_id"]] += len(re.findall(r"[^\x20\x09-\x0D]+", r["text"]))
    assert words == taken
    # Each slot is filled from its first word on, without gaps.
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"], r["slot"]].append((r["offset"], len(r["text"].split())))
    for parts in slots.values():
        ends = [0]
        for offset, size in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + size)
        assert ends[-1] <= 5
    assert mixed_documents(df.limit(0)).collect() == []


def test_many_shards_and_clashing_columns(spark):
    schema = "doc_id bigint, text string, source string, slot string, _slices int, _doc int"
    rows = [(i, "w " * (i + 1), "ab"[i % 2], "x", i, None) for i in range(40)]
    df = spark.createDataFrame(rows, schema)
    found = mixed_documents(df, block_words=4, shard_slots=16)
    assert found.columns == ["doc_id", "text", "source", "_slices", "_doc", "shard", "slot", "offset"]
    found = found.collect()
    assert all(r["_slices"] == r["doc_id"] and r["slot"] < 16 for r in found) and len({r["shard"] for r in found}) > 5
    assert len({(r["shard"], r["slot"], r["offset"]) for r in found}) == len(found)
