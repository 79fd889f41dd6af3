"""The scoring steps as separate operators compose to the one-plan job, and
text sinks and sources round-trip."""
from linkmass.operators import edges as edge_ops
from linkmass.operators import ordering, scoring
from linkmass.plans import graph


def test_running_mass_last_total_is_total_mass(spark, small_dir):
    scores = graph.link_scores(spark, small_dir)
    rows = sorted(ordering.running_mass(scores).collect(), key=lambda r: r.node.encode())
    [total] = scoring.total_mass(scores).collect()
    assert rows[-1].running_total == total.total
    running = 0
    for row in rows:
        running += row.score
        assert row.running_total == running


def test_partitioned_score_files_are_sorted_per_file(spark, small_dir):
    rows = graph.partitioned_score_files(spark, small_dir, reducers=3).collect()
    by_file = {}
    for row in rows:
        by_file.setdefault(row.file, []).append((row.pos, row.node))
    assert len(by_file) > 1
    for lines in by_file.values():
        nodes = [node for _, node in sorted(lines)]
        assert nodes == sorted(nodes, key=lambda n: n.encode())
    assert len(rows) == graph.link_scores(spark, small_dir).count()


def test_scores_in_node_order_are_delivered_in_order(spark, small_dir):
    rows = graph.scores_in_node_order(spark, small_dir).collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    nodes = [r.node.encode() for r in rows]
    assert nodes == sorted(nodes)
