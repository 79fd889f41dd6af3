"""Secrets in texts, found through a trigram index.

Each rule is a regular expression. The strings it cannot match without give a
Boolean query on trigrams; an inverted index over the documents answers it with
posting lists, and the expression itself runs only on the candidates. A rule
that demands no three letters in a row scans every text.

The index holds the trigrams that the rules ask for, in lower case. Posting
lists are kept for ranges of ``RANGE`` document ids, which bounds their length.
"""

from __future__ import annotations

from functools import reduce
from re import _constants as kinds
from re import _parser as parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkmass.sources.tables import read_table

RANGE = 4096
MOST_STRINGS = 64


class Rule(NamedTuple):
    """``group`` of a match must have at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


ASSIGN = Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12)
ACCESS = Rule("access", r"(AKIA[A-Z0-9]+)", 1, 18)
HEX = Rule("hex", r"([0-9a-f]{16,})", 1, 16)
PRIVATE_KEY = Rule("private_key", r"(-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----)", 1, 1)
BASE_RULES = (ASSIGN, ACCESS, HEX)
RULES = (*BASE_RULES, PRIVATE_KEY)


def _literals(items: list) -> tuple[list[set[str]], set[str] | None]:
    """What a parsed expression demands: sets of strings, one string of each of
    which must occur, and all strings it can match if those are few."""
    demands: list[set[str]] = []
    runs, whole = {""}, True
    for kind, value in items:
        inner: set[str] | None = None
        if kind is kinds.LITERAL:
            inner = {chr(value).lower()}
        elif kind is kinds.SUBPATTERN:
            more, inner = _literals(value[-1])
            demands += more
        elif kind is kinds.BRANCH:
            found = [_literals(branch)[1] for branch in value[1]]
            inner = None if None in found else set().union(*found)
        elif kind is kinds.MAX_REPEAT and value[:2] == (0, 1):
            inner = _literals(value[2])[1]
            inner = inner and inner | {""}
        if inner is not None and len(runs) * len(inner) <= MOST_STRINGS:
            runs = {a + b for a in runs for b in inner}
        else:
            demands.append(runs)
            runs, whole = inner or {""}, False
    return (demands, runs) if whole else ([*demands, runs], None)


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """A query on lower-case trigrams that every matching text fulfils: all of the
    clauses, where a clause wants all trigrams of any of its alternatives. Empty
    if the expression has no mandatory trigram."""
    demands, exact = _literals(parser.parse(pattern))
    clauses = []
    for strings in [*demands, *([exact] if exact else [])]:
        if min(map(len, strings)) >= 3:
            clauses.append([sorted({s[i : i + 3] for i in range(len(s) - 2)}) for s in sorted(strings)])
    return clauses


def candidates(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, kinds): documents that fulfil the trigram queries of some rules,
    with the kinds of those rules. Rules without a query are left out."""
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    trigrams = sorted({t for q in queries.values() for clause in q for part in clause for t in part})
    text = F.lower("text")
    postings = (
        documents.select("doc_id", *[text.contains(t).alias(f"t{i}") for i, t in enumerate(trigrams)])
        .groupBy(F.floor(F.col("doc_id") / RANGE).alias("range"))
        .agg(*[F.collect_list(F.when(F.col(f"t{i}"), F.col("doc_id"))).alias(t) for i, t in enumerate(trigrams)])
    )

    def every(lists: list[Column]) -> Column:
        return reduce(F.array_intersect, lists)

    def answer(query: list[list[list[str]]]) -> Column:
        return every(
            [reduce(F.array_union, [every([F.col(f"`{t}`") for t in part]) for part in clause]) for clause in query]
        )

    found = [
        postings.select(F.explode(answer(query)).alias("doc_id"), F.lit(kind).alias("kind"))
        for kind, query in queries.items()
    ]
    if not found:
        return documents.select("doc_id", F.array(F.lit("")).alias("kinds")).limit(0)
    return reduce(DataFrame.unionByName, found).groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def secret_spans(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, spans), one row per document of (doc_id, text).

    ``spans`` lists (start, place, end, kind) in order: code points, end exclusive,
    and the rule's place among ``rules``. Matches of a rule are leftmost and do not
    overlap; one whose group is too short is dropped, with all it covers. A null
    or empty text has no spans; doc_id is unique and not null.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = texts.join(candidates(texts, rules), "doc_id", "left")

    def matches(place: int, rule: Rule) -> Column:
        """Each match with the text before it; a last one, null, ends the list."""
        pattern = F.lit(rule.pattern)
        parts = F.arrays_zip(
            F.split("text", rule.pattern, -1).alias("gap"),
            F.regexp_extract_all("text", pattern, F.lit(0)).alias("match"),
            F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("group"),
        )
        sizes = F.transform(
            parts,
            lambda x, i: F.struct(
                F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"), i.alias("i"),
                F.char_length(x["gap"]).alias("gap"), F.char_length(x["match"]).alias("size"),
                (F.char_length(x["group"]) >= rule.least).alias("fits"),
            ),
        )
        if trigram_query(rule.pattern):
            return F.when(F.array_contains("kinds", rule.kind), sizes)
        return sizes

    lists = F.array_compact(F.array(*[matches(i, rule) for i, rule in enumerate(rules)]))
    rows = known.select("doc_id", F.explode_outer(F.flatten(lists)).alias("m")).select("doc_id", "m.*")
    before = Window.partitionBy("doc_id", "place").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    ended = rows.withColumn("end", F.sum(F.col("gap") + F.coalesce("size", F.lit(0))).over(before))
    span = F.struct((F.col("end") - F.col("size")).alias("start"), "place", "end", "kind")
    return ended.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.when(F.col("fits"), span))).alias("spans"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents: counts by kind, and the spans as kind:start:end."""
    found = secret_spans(read_table(spark, tables_dir, "documents"))

    def joined(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(rule: Rule) -> Column:
        own = F.filter("spans", lambda s: s["kind"] == rule.kind)
        return F.size(own).cast("bigint").alias(f"n_{rule.kind}")

    base = F.filter("spans", lambda s: s["place"] < len(BASE_RULES))
    return found.select(
        "doc_id", *[count(r) for r in BASE_RULES],
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
    )
