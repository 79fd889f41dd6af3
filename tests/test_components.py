import random

import pyarrow as pa

from linkmass.operators import components
from linkmass.operators.components import connected_components


def brute(edges):
    label = {}
    for a, b in edges:
        label.setdefault(a, a), label.setdefault(b, b)
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def found(spark, edges, kind="bigint"):
    df = spark.createDataFrame(edges, f"src {kind}, dst {kind}")
    return {r["node"]: r["component"] for r in connected_components(df).collect()}


def test_chain_ring_star_and_loops_match_a_brute_force_walk(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(100, 160)]
    rng.shuffle(chain)
    star = [(500 + i, 499) for i in range(1, 200)]
    ring = [(900, 901), (901, 902), (902, 900)]
    loops = [(7, 7), (901, 901)]
    scattered = [(rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(90)]
    edges = chain + star + ring + loops + scattered + chain[:5]
    assert found(spark, edges) == brute(edges)


def test_text_ids_empty_input_and_null_ends(spark):
    assert found(spark, [("b", "a"), ("", "b"), ("x", "y"), (None, "q")], "string") == {
        "a": "", "b": "", "": "", "x": "x", "y": "x",
    }
    assert found(spark, []) == {}


def test_only_links_between_groups_reach_the_star_passes(spark, monkeypatch):
    passed, by_stars = [], components._star_components

    def counted(ends):
        passed.append(ends.count())
        return by_stars(ends)

    monkeypatch.setattr(components, "_star_components", counted)
    rng = random.Random(3)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(4000)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint").repartition(4)
    chain = spark.createDataFrame([(i, i + 1) for i in range(100, 160)], "src bigint, dst bigint").repartition(9)
    # Every task finds the same group in the first graph; the chain is torn apart.
    for links, passes in ((df, 0), (chain, 1)):
        expected = brute([tuple(r) for r in links.collect()])
        assert {r["node"]: r["component"] for r in connected_components(links, task_links=0).collect()} == expected
        assert len(passed) == passes and all(n <= 60 for n in passed)
        passed.clear()
        assert {r["node"]: r["component"] for r in connected_components(links).collect()} == expected
        assert not passed


def test_a_task_with_more_nodes_than_it_keeps_forms_several_groups():
    rng = random.Random(8)
    edges = [(f"{rng.randrange(90)}", f"{rng.randrange(90)}é") for _ in range(120)]
    batches = [pa.RecordBatch.from_pylist([{"src": a, "dst": b} for a, b in edges[i : i + 7]]) for i in range(0, 120, 7)]
    for most_rows in (1, 10, 1000):
        found = [tuple(row.values()) for b in components._grouping_function(most_rows)(iter(batches)) for row in b.to_pylist()]
        assert brute(found) == brute(edges)
        assert all(group <= node for node, group in found)


def test_crawl_pieces_match_a_brute_force_walk(spark, odd_dir):
    from collections import Counter

    from linkmass.plans import graph
    from linkmass.sources.tables import load_lines
    from linkmass.operators.edges import clean_edges

    lines = load_lines(spark, odd_dir).unionByName(load_lines(spark, odd_dir, "export_lines"))
    edges = [(r["src"], r["dst"]) for r in clean_edges(lines).collect()]
    parent = {}

    def top(node):
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        low, high = sorted((top(a), top(b)), key=lambda s: s.encode())
        parent[high] = low
    sizes = Counter(top(n) for n in list(parent))
    found = {r["node"]: (r["component"], r["nodes"]) for r in graph.link_components(spark, odd_dir).collect()}
    assert found == {n: (top(n), sizes[top(n)]) for n in parent}
