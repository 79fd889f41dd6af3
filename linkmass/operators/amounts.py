"""Printed node amounts of score runs: parsing and exact totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmass.functions.exact import SCORE_TYPE
from linkmass.functions.text import parse_amount, tab_fields
from linkmass.sources.tables import run_of

# Exact difference of two decimal(38,20): narrower operands keep all 20 places.
_ADDEND = "decimal(37,20)"


def parse_amount_lines(lines: DataFrame, strict: bool = True) -> DataFrame:
    """(file, pos, run, node, amount) per amount line.

    The amount is the second TAB field with commas deleted, read as a plain or
    scientific decimal and rounded half up to 20 places. With ``strict`` an
    unreadable amount fails the job.
    """
    fields = tab_fields(F.col("value"))
    parsed = lines.select(
        "file",
        "pos",
        run_of(F.col("file")).alias("run"),
        fields.getItem(0).alias("node"),
        fields.getItem(1).alias("_text"),
        parse_amount(fields.getItem(1)).alias("amount"),
    )
    if strict:
        message = F.concat(
            F.lit("unreadable amount at "), F.col("file"), F.lit(":"), F.col("pos").cast("string")
        )
        parsed = parsed.where(
            F.when(F.col("amount").isNull(), F.raise_error(message)).otherwise(F.lit(True))
        )
    return parsed.drop("_text")


def sum_amounts(amounts: DataFrame) -> DataFrame:
    """(run, node, amount, lines): exact sum and line count per run and node."""
    return amounts.groupBy("run", "node").agg(
        F.sum("amount").cast(SCORE_TYPE).alias("amount"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )


def run_totals(amounts: DataFrame) -> DataFrame:
    """(run, lines, nodes, total) per score run.

    Lines and totals are partially aggregated per run; distinct nodes are
    counted after a (run, node) pre-aggregation, so no run is collected whole.
    """
    per_node = sum_amounts(amounts)
    return per_node.groupBy("run").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).cast("bigint").alias("nodes"),
        F.sum("amount").cast(SCORE_TYPE).alias("total"),
    )


def score_changes(amounts: DataFrame, runs: list[str]) -> DataFrame:
    """(run, node, previous, current, change) between consecutive runs.

    ``runs`` names all runs: a handful of values (one per score-run folder), so their
    order becomes a literal map from each run to the next; every node's sum
    in a run is then placed under that run and under the next one, and the
    two are matched by a full outer join on (run, node), whose keys are
    unique on each side. No step joins on the run alone, which would put a
    whole run into one task.
    """
    sums = sum_amounts(amounts).select("run", "node", "amount")
    runs = sorted(runs)
    zero = F.lit(0).cast(SCORE_TYPE)
    schema = f"run string, node string, previous {SCORE_TYPE}, current {SCORE_TYPE}, change {SCORE_TYPE}"
    if len(runs) < 2:
        return sums.sparkSession.createDataFrame([], schema)
    following = F.create_map(*[F.lit(x) for pair in zip(runs, runs[1:]) for x in pair])
    current = sums.where(F.col("run") != runs[0]).select(
        "run", "node", F.col("amount").alias("current")
    )
    previous = sums.where(F.col("run") != runs[-1]).select(
        following[F.col("run")].alias("run"), "node", F.col("amount").alias("previous")
    )
    joined = previous.join(current, ["run", "node"], "full_outer")
    prev_col = F.coalesce("previous", zero)
    cur_col = F.coalesce("current", zero)
    return joined.select(
        "run",
        "node",
        prev_col.cast(SCORE_TYPE).alias("previous"),
        cur_col.cast(SCORE_TYPE).alias("current"),
        (cur_col.cast(_ADDEND) - prev_col.cast(_ADDEND)).cast(SCORE_TYPE).alias("change"),
    )
