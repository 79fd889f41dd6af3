import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    start, kept = docs.schema, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, odd_dir)
        assert docs.columns == start.names
        kept.append(docs.count())
    assert kept == sorted(kept, reverse=True) and kept[0] > kept[1] > kept[2]
    left = {r[0] for r in docs.select("doc_id").collect()}
    tokens = corpus_pipeline.run(spark, odd_dir)
    assert set(tokens.columns) == {"doc_id", "ids", "n_tokens", "shard", "slot", "offset"}
    assert tokens.count() == tokens.select("shard", "slot", "offset").distinct().count()
    assert {r[0] for r in tokens.select("doc_id").distinct().collect()} <= left
