"""Properties of the scoring step on generated link files: agreement with a
brute-force computation, the mass law, and invariance under line order,
partitioning, and added self-loops or empty targets."""

from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linkmass.functions.exact import base_units
from linkmass.operators import edges as edge_ops
from linkmass.operators import scoring

IDS = ["1", "01", "2", "10", "a", "A", "", " ", "1 ", "[x]", "x, y", "é", "é", "ü"]

line = st.lists(st.sampled_from(IDS), min_size=1, max_size=5).map("\t".join)
graphs = st.lists(line, min_size=0, max_size=25)
SETTINGS = settings(
    max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)


def frame(spark, values, partitions=2):
    rows = [("links/d00/part-m-00000", i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "file string, pos long, value string")
    return df.repartition(partitions)


def brute_scores(values):
    edges = []
    for value in values:
        fields = value.split("\t")
        edges += [(fields[0], t) for t in fields[1:] if t != "" and t != fields[0]]
    degree = Counter(s for s, _ in edges)
    units = {}
    for s, d in edges:
        units.setdefault(s, 0)
        units[d] = units.get(d, 0) + base_units() // degree[s]
    return {n: Decimal(u).scaleb(-20) for n, u in units.items()}, degree


def scores_of(spark, values, partitions=2):
    df = scoring.link_scores(edge_ops.clean_edges(frame(spark, values, partitions)))
    return {r.node: r.score for r in df.collect()}


@SETTINGS
@given(values=graphs)
def test_matches_brute_force_and_mass_law(spark, values):
    want, degree = brute_scores(values)
    got = scores_of(spark, values)
    assert got == want
    law = sum(Decimal((base_units() // d) * d).scaleb(-20) for d in degree.values())
    assert sum(got.values(), Decimal(0)) == law


@SETTINGS
@given(values=graphs, seed=st.randoms(use_true_random=False), partitions=st.integers(1, 5))
def test_order_and_partitioning_do_not_matter(spark, values, seed, partitions):
    shuffled = list(values)
    seed.shuffle(shuffled)
    assert scores_of(spark, shuffled, partitions) == scores_of(spark, values)


@SETTINGS
@given(values=graphs, extra=st.lists(st.sampled_from(IDS), max_size=4))
def test_self_loops_and_empty_targets_change_nothing(spark, values, extra):
    noise = [f"{x}\t{x}" for x in extra] + [f"{x}\t" for x in extra] + ["\t\t", ""]
    assert scores_of(spark, values + noise) == scores_of(spark, values)
