"""Column rules: list items, hidden paths, exact division and the shared folder."""

import pytest
from pyspark.sql import functions as F

from linkmass.functions.exact import base_units, truncated_div, units_to_text
from linkmass.functions.text import is_hidden_path, list_items
from linkmass.session import fresh_dir, shared_dir

ITEMS = [
    ("[a, b]", ["a", "b"]),
    ("[]", [""]),
    ("", [""]),
    ("[, ]", []),
    (", , ", []),
    ("[, a]", ["", "a"]),
    ("[a, , ]", ["a"]),
    ("[a, , b]", ["a", "", "b"]),
    ("[a,, ]", ["a,"]),
    ("[p[1], x, y]", ["p1", "x", "y"]),
    ("[ a ,  b]", [" a ", " b"]),
]


@pytest.mark.parametrize("field,items", ITEMS)
def test_list_items(spark, field, items):
    [row] = spark.createDataFrame([(field,)], "f string").select(list_items(F.col("f")).alias("i")).collect()
    assert row.i == items


@pytest.mark.parametrize(
    "path,hidden",
    [
        ("links/d00/part-m-00000", False),
        ("links/d00/_SUCCESS", True),
        ("links/d00/.part-m-00000.crc", True),
        ("links/d00/_logs/history/job.xml", True),
        ("adjacency/d00/_temporary/0/part-r-00001", True),
        ("_links/d00/part-m-00000", False),
        ("links/d.00/part", False),
    ],
)
def test_hidden_paths(spark, path, hidden):
    [row] = spark.createDataFrame([(path,)], "p string").select(is_hidden_path(F.col("p")).alias("h")).collect()
    assert row.h is hidden


def test_truncated_division_matches_python(spark):
    degrees = [1, 2, 3, 7, 15978, 15979, 62586, 10**9]
    df = spark.createDataFrame([(d,) for d in degrees], "d long")
    small = base_units()
    large = 10**31 + 7
    rows = df.select(
        "d",
        truncated_div(small, F.col("d")).alias("s"),
        truncated_div(large, F.col("d")).alias("l"),
    ).collect()
    for row in rows:
        assert row.s == small // row.d
        assert int(row.l) == large // row.d


def test_base_units_constants():
    assert base_units() == 1597801425238871313
    assert units_to_text(base_units()) == "0.01597801425238871313"
    assert base_units(1000, 1) == 1000 * 10**20
    with pytest.raises(ValueError):
        base_units(1000, 0)
    with pytest.raises(ValueError):
        base_units(-1)


def test_shared_folder_comes_from_the_session(spark):
    folder = shared_dir(spark)
    assert folder == spark.sparkContext.getCheckpointDir()
    assert fresh_dir(spark, "x").startswith(folder.rstrip("/") + "/linkmass/x-")
    assert fresh_dir(spark, "x") != fresh_dir(spark, "x")
