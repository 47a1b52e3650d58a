"""Referrers and user agents, on made-up lines and against plain Python over all raw lines."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from logsmith.operators import visits
from logsmith.operators.parse import accepted, parse_lines
from logsmith.sources.tables import read_log_lines

HEAD = '10.0.0.1 - - [05/Mar/2024:10:00:00 +0000] "GET /gone?a={} HTTP/1.1" {}'
BROWSER = "Mozilla/5.0 (X11; Linux) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/122.0 Safari/537.36"


def quoted(line):
    status = re.match(r'(?s)\S+ - - \[.*?\] ".*?" [0-9]+', line.strip(" \t")).end()
    return re.findall(r'"([^"]*)"', line.strip(" \t")[status:])


def family(agent):
    products = [w.split("/")[0] for w in re.sub(r"\([^)]*\)?", " ", agent).split(" ") if w.find("/") > 0]
    if not products:
        return agent.strip(" ") or "-"
    return "Chrome" if products[-1] == "Safari" and "Chrome" in products else products[-1]


def test_made_up_referrers(spark):
    tails = [
        ' 10 "http://a.example/x?y=1" "curl/8"', ' - "http://a.example/x?y=1" "-"', '', ' 5', ' 5 "-" "curl/8"', ' 5 "" "curl/8"', ' 5 "  " "x"', ' 5 "open',
    ]
    lines = [HEAD.format(i, 404) + t for i, t in enumerate(tails)] + [HEAD.format(9, 200) + tails[0], "junk " + tails[0]]
    got = visits.broken_link_referrers(spark.createDataFrame([(x,) for x in lines], "value string")).collect()
    assert [(r.referrer, r.path, r.requests) for r in got] == [("http://a.example/x?y=1", "/gone", 2)]


def test_made_up_agents(spark):
    agents = {BROWSER: "Chrome", BROWSER.replace("Chrome/122.0 ", ""): "Safari", "curl/8.1": "curl", "a b (c/1": "a b (c/1", " My Reader ": "My Reader", "/x y": "/x y", "Bot/1 (+http://x/y) lib/2/3": "lib", "": "-", " ": "-", "-": "-"}
    table = spark.createDataFrame(list(agents.items()), "agent string, want string")
    assert all(r.got == r.want for r in table.withColumn("got", visits.agent_family(F.col("agent"))).collect())


def test_reports_over_all_lines(spark, sf_medium):
    lines = read_log_lines(spark, sf_medium).select(F.col("line").alias("value"))
    rows = accepted(parse_lines(lines), keep=("line",)).collect()
    want = Counter(family((quoted(r.line) + ["", ""])[1]) for r in rows)
    assert {r.family: r.requests for r in visits.client_user_agents(lines).collect()} == want
    missing = [(quoted(r.line)[0], r.URL.split("?")[0], r.Timestamp) for r in rows if r.StatusCode == 404 and quoted(r.line) and quoted(r.line)[0].strip(" ") not in ("", "-")]
    got = {(r.referrer, r.path): (r.requests, r.last_seen) for r in visits.broken_link_referrers(lines).collect()}
    assert got and got == {k: (n, max(t for *key, t in missing if tuple(key) == k)) for k, n in Counter(m[:2] for m in missing).items()}
