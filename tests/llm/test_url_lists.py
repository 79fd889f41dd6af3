import random
from datetime import datetime, timedelta

from linkmass.llm.url_lists import judge_captures

CAPTURES = "page_id bigint, url string, fetched_at timestamp, entry string, since int"
ENTRIES = "host string, listed_at timestamp, blocked boolean, url string"


def plain(host, when, entries):
    best = None
    for name in {e[0] for e in entries if e[0] and (host == e[0] or host.endswith("." + e[0]))}:
        dated = [(e[1], e[2]) for e in entries if e[0] == name and e[1] and e[2] is not None and e[1] <= when]
        if dated and (best is None or len(name) > len(best[0])):
            best = (name, max(dated))
    return (True, None) if best is None else (not best[1][1], best[0])


def test_captures_are_judged_by_the_entries_active_then(spark):
    rng, start = random.Random(8), datetime(2025, 1, 31)
    moment = lambda: start + timedelta(days=rng.randrange(300))
    hosts = ["a.example", "b.a.example", "c.b.a.example", "ba.example", "z.test", "never.test"]
    entries = [(rng.choice(hosts[:5] + ["example"]), moment(), rng.random() < 0.5, "x") for _ in range(40)]
    entries += [("a.example", None, True, None), (None, start, True, None), ("z.test", start, None, None)]
    captures = [(i, f"HTTP://u:p@{h.upper()}.:80/x?q=//y", moment(), "x", 1) for i, h in enumerate(rng.choices(hosts, k=300))]
    odd = [(900, None, start, None, None), (901, "", start, None, None), (902, "http://a.example/", None, None, None), (903, "no address", start, None, None)]
    found = judge_captures(spark.createDataFrame(captures + odd, CAPTURES), spark.createDataFrame(entries, ENTRIES)).collect()
    assert len(found) == len(captures) + len(odd)
    for r in found:
        if r["page_id"] >= 900:
            assert r["allowed"] and r["entry"] is None
        else:
            assert (r["allowed"], r["entry"]) == plain(r["host"], r["fetched_at"], entries)


def test_empty_tables(spark):
    none, entries = spark.createDataFrame([], CAPTURES), spark.createDataFrame([], ENTRIES)
    assert judge_captures(none, entries).collect() == []
    one = spark.createDataFrame([(1, "http://a.example/", datetime(2025, 1, 1), None, None)], CAPTURES)
    assert [r["allowed"] for r in judge_captures(one, entries).collect()] == [True]
