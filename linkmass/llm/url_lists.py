"""URL filters with dated lists.

A list entry says from when on a host, with all hosts below it, is blocked or
allowed. Entries become validity intervals, each ending where the next entry for
its host begins, and an as-of join judges every capture by the entries that were
active when it was fetched. The join runs on host and month, so that a host with
a long history meets a capture only with the entries of that month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^:/?#]*)"


def url_host(url: Column) -> Column:
    """Lower-case host of an absolute address without a final dot, else ''."""
    return F.coalesce(F.rtrim(F.regexp_extract(F.lower(F.trim(url)), HOST, 1), F.lit(".")), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(entry, blocked, since, until) from dated (host, listed_at, blocked) rows.

    ``until`` is null for the latest entry of a host. Of entries with the same host
    and time one is kept, the blocking one if they differ. Rows with a null are
    ignored."""
    host = F.lower(F.trim("host")).alias("entry")
    dated = (
        entries.select(host, F.col("listed_at").alias("since"), "blocked")
        .dropna()
        .groupBy("entry", "since")
        .agg(F.bool_or("blocked").alias("blocked"))
    )
    later = F.lead("since").over(Window.partitionBy("entry").orderBy("since"))
    return dated.withColumn("until", later)


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """(page_id, host, fetched_at, allowed, entry, since), one row per capture of
    (page_id, url, fetched_at); page_id is unique.

    Of the entries active at ``fetched_at`` for the host and its parent domains, the
    one with the longest name decides; ``entry`` and ``since`` name it. A capture
    without an active entry, host or time is allowed.
    """
    visits = captures.select("page_id", url_host(F.col("url")).alias("host"), "fetched_at")
    labels = F.split("host", r"\.")
    names = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.concat_ws(".", F.slice(labels, i, F.size(labels))),
    )
    asked = visits.where("host <> '' AND fetched_at IS NOT NULL").select(
        "page_id", "fetched_at",
        F.explode(names).alias("entry"), F.trunc("fetched_at", "month").alias("month"),
    )
    last = captures.agg(F.max("fetched_at").alias("last"))
    active = (
        validity_intervals(entries)
        .join(F.broadcast(last), F.col("since") <= F.col("last"))
        .withColumn("month", F.explode(F.sequence(
            F.trunc("since", "month"), F.trunc(F.least("until", "last"), "month"), F.expr("interval 1 month"))))
        .select(F.struct("entry", "month").alias("_key"), "blocked", "since", "until")
    )
    # The struct key makes Spark shuffle the intervals anew, so that it can split
    # the captures of a host that many pages come from.
    met = asked.withColumn("_key", F.struct("entry", "month")).join(active, "_key").where(
        "since <= fetched_at AND (until IS NULL OR fetched_at < until)"
    )
    verdict = F.struct(F.length("entry").alias("size"), "blocked", "entry", "since")
    decided = met.groupBy("page_id").agg(F.max(verdict).alias("by"))
    return visits.join(decided, "page_id", "left").select(
        "page_id", "host", "fetched_at",
        (~F.coalesce("by.blocked", F.lit(False))).alias("allowed"), "by.entry", "by.since",
    )
