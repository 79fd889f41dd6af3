import base64
import hashlib
import random

import numpy as np
import pytest
import tiktoken

from linkmass.llm.byte_bpe import PATTERN, PerfectHash, bpe_round_trip, codec, load_ranks, tokenize


@pytest.fixture(scope="module")
def library():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, load_ranks().splitlines())}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_perfect_hash_has_a_slot_for_each_key():
    for count in (0, 1, 2, 3, 5000):
        keys = [f"k{i}".encode() for i in range(count)]
        table = PerfectHash(keys)
        assert sorted(map(table.find, keys)) == list(range(count))
        assert table.find(b"other") == -1


def test_ids_match_the_library(library):
    rng = random.Random(4)
    own = codec(load_ranks())
    signs = "aaabeEthing  \n\t\r.,'sdl012éñß漢字🙂́ \x85\x1c\x1f​ 　\0²½Ⅷ_<|>"
    texts = ["", " ", "it's we'll I'M", "<|endoftext|>", "a" * 5000, " " * 300, "ab" * 3000]
    texts += ["".join(rng.choices(signs, k=rng.randrange(1, 80))) for _ in range(3000)]
    texts += ["".join(chr(rng.choice([rng.randrange(0xD800), rng.randrange(0xE000, 0x30000)])) for _ in range(9)) for _ in range(2000)]
    for text in texts:
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), repr(text)
        assert own.decode(ids).decode() == text


def test_query_matches_the_library(spark, odd_dir, library):
    texts = dict(spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect())
    found = bpe_round_trip(spark, odd_dir).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r["doc_id"]] or ""
        ids = np.array(library.encode_ordinary(text), "<u4")
        assert tuple(r)[1:] == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())


def test_empty_table(spark):
    assert tokenize(spark.createDataFrame([], "doc_id bigint, text string, ids int"), load_ranks()).collect() == []
