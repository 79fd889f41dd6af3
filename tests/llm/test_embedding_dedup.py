import math

import numpy as np

from linkmass.llm.embedding_dedup import embedding_near_dedup, near_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string"


def brute(rows, cosine=0.95):
    good = {i: np.array(v, np.float32).astype(float) for i, v in rows if v is not None and None not in v and all(map(math.isfinite, v)) and any(v)}
    ids = sorted(good)
    unit = {i: good[i] / np.linalg.norm(good[i]) for i in ids}
    links = {i: [j for j in ids if j != i and unit[i] @ unit[j] >= cosine] for i in ids}
    out = {}
    for i, _ in rows:
        seen, todo = {i}, [i]
        while todo:
            new = [j for j in links.get(todo.pop(), []) if j not in seen]
            seen.update(new), todo.extend(new)
        out[i] = (len(links.get(i, [])), min(seen), min(seen) == i)
    return out


def found(df, **options):
    rows = near_vectors(df, **options).collect()
    result = {r[0]: tuple(r)[1:] for r in rows}
    assert len(rows) == len(result)
    return result


def test_links_match_comparing_all_pairs(spark):
    rng = np.random.default_rng(2)
    rows = []
    for group in range(80):
        centre = rng.normal(size=12) * np.linspace(3, 0.1, 12)
        for _ in range(rng.choice([1, 2, 8])):
            rows.append((centre + rng.normal(size=12) * 0.2).tolist())
    rows += [rows[3]] * 5 + [[2.5 * x for x in rows[3]], [0.0] * 12, None, [None] * 12, [math.nan] + [1.0] * 11, [math.inf] * 12, []]
    rows = list(enumerate(rows, 7))
    df = spark.createDataFrame([(i, v, 1, "clash") for i, v in rows], SCHEMA)
    expected = brute(rows)
    assert found(df) == expected
    assert found(df, blocks=2, tile_rows=20) == expected
    assert found(df.limit(0)) == {}


def test_vectors_of_every_length_are_linked(spark):
    rng = np.random.default_rng(4)
    parts = []
    for first, size, count in ((0, 12, 30), (100, 5, 12), (200, 3, 1)):
        rows = rng.normal(size=(count, size))
        rows = [*rows, *(rows + 0.01), rows[0]]
        parts.append([(first + i, v.tolist()) for i, v in enumerate(rows)])
    df = spark.createDataFrame([(i, v, 1, None) for part in parts for i, v in part], SCHEMA)
    assert found(df) == brute(parts[0]) | brute(parts[1]) | brute(parts[2])


def test_query_matches_comparing_all_pairs(spark, odd_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert {r[0]: tuple(r)[1:] for r in embedding_near_dedup(spark, odd_dir).collect()} == brute(rows)
