"""Golden cases built from small made-up link files, run file to file through
the command-line run and through the one-plan jobs."""

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from linkmass.functions.exact import base_units
from linkmass.functions.text import score_text
from linkmass.operators import amounts as amount_ops
from linkmass.operators import edges as edge_ops
from linkmass.operators import scoring

CASES = {
    "cycle": {
        "input": ["1\t2", "1\t3", "2\t3", "3\t1", "4\t3", "4\t10", "4\t1"],
        "adjacency": ["1\t[2, 3]", "2\t[3]", "3\t[1]", "4\t[1, 10, 3]"],
        "scores": ["1\t0.02130401900318495084", "10\t0.00532600475079623771",
                   "2\t0.00798900712619435656", "3\t0.02929302612937930740", "4\t0"],
        "total": "0.06391205700955485251",
    },
    "wide_rows_repeats_loops": {
        "input": ["a\tb\tc", "a\tb", "a\ta", "b\t\tc\t", "d\td", "e", "", "\tc"],
        "adjacency": ["\t[c]", "a\t[b, b, c]", "b\t[c]"],
        "scores": ["\t0", "a\t0", "b\t0.01065200950159247542", "c\t0.03728203325557366397"],
        "total": "0.04793404275716613939",
    },
    "headers_are_data": {
        "input": ["# Nodes: 2 Edges: 1", "# FromNodeId\tToNodeId", "1\t01", "1\t1 ", "2 3"],
        "adjacency": ["# FromNodeId\t[ToNodeId]", "1\t[01, 1 ]"],
        "scores": ["# FromNodeId\t0", "01\t0.00798900712619435656", "1\t0",
                   "1 \t0.00798900712619435656", "ToNodeId\t0.01597801425238871313"],
        "total": "0.03195602850477742625",
    },
    "list_syntax_ids": {
        "input": ["s\tx, y", "s\tp[1]", "p[1]\ts"],
        "adjacency": ["p[1]\t[s]", "s\t[p[1], x, y]"],
        "scores": ["p1\t0.00532600475079623771", "p[1]\t0", "s\t0.01597801425238871313",
                   "x\t0.00532600475079623771", "y\t0.00532600475079623771"],
        "total": "0.03195602850477742626",
    },
}


def write_input(folder: Path, lines):
    (folder / "links" / "d00").mkdir(parents=True)
    (folder / "links" / "d00" / "part-m-00000").write_text("".join(f"{x}\n" for x in lines))
    (folder / "links" / "d00" / "_SUCCESS").write_text("")
    # Made up for the test: a hidden checksum file whose junk must never be read.
    (folder / "links" / "d00" / ".part-m-00000.crc").write_text("junk\tjunk\n")
    return str(folder / "links")


def folder_lines(folder: str):
    out = []
    for path in sorted(Path(folder).glob("part-*")):
        out.extend(path.read_text().splitlines())
    return out


def lines_frame(spark, values):
    return spark.createDataFrame(
        [("links/d00/part-m-00000", i, v) for i, v in enumerate(values)], "file string, pos long, value string"
    )


def test_one_plan_keeps_list_syntax_ids(spark):
    edges = edge_ops.clean_edges(lines_frame(spark, CASES["list_syntax_ids"]["input"]))
    got = {r.node: format(r.score, "f") for r in scoring.link_scores(edges).collect()}
    assert got == {
        "p[1]": "0.00798900712619435656",
        "x, y": "0.00798900712619435656",
        "s": "0.01597801425238871313",
    }


def test_one_plan_equals_file_to_file_without_list_syntax(spark):
    for case in ("cycle", "wide_rows_repeats_loops", "headers_are_data"):
        edges = edge_ops.clean_edges(lines_frame(spark, CASES[case]["input"]))
        units = scoring.link_score_units(edges, base_units())
        got = sorted(
            f"{r.node}\t{r.t}" for r in units.select("node", score_text(F.col("units")).alias("t")).collect()
        )
        assert got == sorted(CASES[case]["scores"])


@pytest.mark.parametrize("n,text", [(15978, "0.00000100000089200079"), (15979, "9.9993830980591E-7")])
def test_score_text_boundary(spark, n, text):
    lines = lines_frame(spark, [f"hub\tt{i}" for i in range(n)])
    units = scoring.link_score_units(edge_ops.clean_edges(lines), base_units())
    printed = units.select("node", score_text(F.col("units")).alias("t"))
    values = {r.node: r.t for r in printed.collect()}
    assert values.pop("hub") == "0"
    assert set(values.values()) == {text}


def test_score_text_round_trips_exactly(spark):
    rows = [(u,) for u in ["0", "1", "9", "12", "99993830980591", "100000089200079",
                           "1597801425238871313", "123456789012345678901234567"]]
    df = spark.createDataFrame(rows, "u string").select(F.col("u").cast("decimal(38,0)").alias("u"))
    for row in df.select("u", score_text(F.col("u")).alias("t")).collect():
        assert Decimal(row.t) == Decimal(row.u).scaleb(-20)


def test_amounts_are_read_exactly(spark):
    values = ["a\t1,000.5", "a\t0.25", "b\t0", "c\t9.9993830980591E-7", "c\t9.9993830980591E-7",
              "d\t0,5", "e\t 1E+3 ", "f\t0.123456789012345678905"]
    lines = spark.createDataFrame(
        [("amounts/r1/d00/part-r-00000", i, v) for i, v in enumerate(values)],
        "file string, pos long, value string",
    )
    parsed = amount_ops.parse_amount_lines(lines)
    sums = {r.node: r.amount for r in amount_ops.sum_amounts(parsed).collect()}
    assert sums == {
        "a": Decimal("1000.75"),
        "b": Decimal("0"),
        "c": Decimal("0.00000199987661961182"),
        "d": Decimal("5"),
        "e": Decimal("1000"),
        "f": Decimal("0.12345678901234567891"),
    }


def test_unreadable_amount_fails(spark):
    lines = spark.createDataFrame([("amounts/r1/d00/p", 0, "x\tx")], "file string, pos long, value string")
    with pytest.raises(Exception, match="unreadable amount"):
        amount_ops.parse_amount_lines(lines).collect()


def test_empty_and_tab_only_input(spark):
    empty = lines_frame(spark, [])
    assert scoring.link_scores(edge_ops.clean_edges(empty)).count() == 0
    [row] = scoring.total_mass(scoring.link_scores(edge_ops.clean_edges(empty))).collect()
    assert row.total == 0
    assert edge_ops.clean_edges(lines_frame(spark, ["\t\t"])).count() == 0
    assert edge_ops.parse_edges(lines_frame(spark, ["\t\t"])).count() == 2


def test_score_changes_between_runs(spark):
    values = [
        ("amounts/r1/d00/p", 0, "a\t1"), ("amounts/r1/d00/p", 4, "b\t2"),
        ("amounts/r2/d00/p", 0, "a\t1.5"), ("amounts/r2/d00/p", 6, "c\t3"),
        ("amounts/r3/d00/p", 0, "a\t1.5"),
    ]
    lines = spark.createDataFrame(values, "file string, pos long, value string")
    rows = amount_ops.score_changes(amount_ops.parse_amount_lines(lines), ["r1", "r2", "r3"]).collect()
    got = {(r.run, r.node): (r.previous, r.current, r.change) for r in rows}
    d = Decimal
    assert got == {
        ("r2", "a"): (d("1"), d("1.5"), d("0.5")),
        ("r2", "b"): (d("2"), d("0"), d("-2")),
        ("r2", "c"): (d("0"), d("3"), d("3")),
        ("r3", "a"): (d("1.5"), d("1.5"), d("0")),
        ("r3", "c"): (d("3"), d("0"), d("-3")),
    }
    single = lines.where(lines.file.startswith("amounts/r1/"))
    assert amount_ops.score_changes(amount_ops.parse_amount_lines(single), ["r1"]).count() == 0
