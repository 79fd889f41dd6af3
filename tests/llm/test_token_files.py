import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from linkmass.llm.token_files import load_definition, read_tokens, token_files, tokenizer, write_tokens


def library():
    plain = Tokenizer.from_str(load_definition())
    plain.encode_special_tokens = True
    return lambda text: plain.encode(text or "", add_special_tokens=False).ids


def test_words_have_the_ids_of_the_whole_text():
    rng, encode = random.Random(3), library()
    signs = "aabeEThIing   \n\t\r\v.,'sdl012éÉñß漢İΣς🙂́ \x85\x1c ²<|>"
    texts = ["", "It's THE end., a.b, X.", "<|endoftext|> a", "ó̧ ΑΣ. İ, ́. á."]
    texts += ["".join(rng.choices(signs, k=rng.randrange(1, 60))) for _ in range(3000)]
    for text, ids in zip(texts, tokenizer(load_definition()).encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == encode(text), repr(text)


def test_files_keep_every_document_in_order(spark, tmp_path):
    rows = [(i * 3 - 9, t, b"x") for i, t in enumerate([None, "", " ", "one", "two words"] * 40 + ["long " * 30_000])]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id bigint, text string, segment binary").repartition(3)
    write_tokens(df, str(tmp_path / "ids"), load_definition(), segment_ids=500)
    found, encode = read_tokens(spark, str(tmp_path / "ids")).collect(), library()
    assert {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in found} == {i: [*encode(t), 1] for i, t, _ in rows}
    write_tokens(df.limit(0), str(tmp_path / "none"), load_definition())
    assert read_tokens(spark, str(tmp_path / "none")).collect() == []


def test_query_matches_the_library(spark, odd_dir):
    texts, encode, start = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect(), library(), 0
    found = {r["doc_id"]: tuple(r)[1:] for r in token_files(spark, odd_dir).collect()}
    assert len(found) == len(texts)
    for doc_id, text in sorted(tuple(t) for t in texts):
        ids = np.array([*encode(text), 1], "<u4")
        assert found[doc_id] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
