"""Reconciling, repairing, refreshing and exporting a log store."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import json
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from logsmith.operators import anonymise, probes, reconcile, repair
from logsmith.operators.parse import accepted, parse_lines
from logsmith.operators.traffic import daily_summary
from logsmith.plans import upkeep
from logsmith.schema import LOG_COLUMNS, LOG_SCHEMA
from logsmith.sources.tables import read_log_lines, read_logs, read_table

T = dt.datetime(2024, 3, 5, 10, 0, 0)


def log(ip="10.0.0.1", at=T, url="/a", status=200, params="{}"):
    return (ip, at, "GET", url, status, 10, params)


def multiset(df):
    return Counter(map(tuple, df.select(*LOG_COLUMNS).collect()))


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def rows_by_file(spark, tables):
    lines = read_log_lines(spark, tables).select("source_file", "line")
    held = defaultdict(set)
    for r in accepted(parse_lines(lines, "line", keep=("source_file",)), keep=("source_file",)).collect():
        held[r.source_file].add(tuple(r[1:]))
    return lines, held


def test_load_reconciliation(spark, tables):
    lines, held = rows_by_file(spark, tables)
    logs, journal = read_logs(spark, tables), read_table(spark, tables, "load_journal")
    stored, events = set(multiset(logs)), journal.collect()
    want = set()
    for (name,) in lines.select("source_file").distinct().collect():
        found = len(held[name] & stored)
        want.add((name, any(e.source_file == name and e.event == "committed" for e in events), len(held[name]), found, len(held[name]) - found))
    assert set(map(tuple, reconcile.load_reconciliation(lines, logs, journal).collect())) == want
    # Copies of lines, rows and events change nothing.
    twice = reconcile.load_reconciliation(lines.union(lines), logs.union(logs), journal.union(journal))
    assert set(map(tuple, twice.collect())) == want


def test_repair_gives_one_spelling(spark):
    # Made-up spellings of the same parameters, and texts that aren't objects of strings.
    same = ['{"k": "é", "j": ""}', '{"k":"\\u00e9","j":""}', ' {"k" : "x",\n"j":"", "k": "é"} ']
    bad = ["{'k': 'v'}", '{"k": 1}', '{"k": null}', '{"k": {"a": "b"}}', '["k"]', '{"k": "v"} x', '{"k": "v",}', '{"k": "\\x"}', '{"k" "v"}', "", None]
    rows = [log(params=p) for p in same] + [log(url=f"/b{i}?q={i}&q=2\"", params=p) for i, p in enumerate(bad)] + [log(url=None, params=None), log(url=None, params="x"), log(ip=None), log(ip=None)]
    once = repair.repaired_logs(spark.createDataFrame(rows, LOG_SCHEMA))
    got = Counter((r.URL, r.QueryParams) for r in once.collect())
    want = {("/a", '{"k": "é", "j": ""}'): 1, (None, None): 1, (None, "x"): 1, ("/a", "{}"): 1} | {(f"/b{i}?q={i}&q=2\"", '{"q": "2\\""}'): 1 for i in range(len(bad))}
    assert got == want and multiset(repair.repaired_logs(once)) == multiset(once)


def test_anonymous_export(spark, tables, tmp_path):
    logs, key = read_logs(spark, tables), b"made up for this test"
    export = upkeep.export_anonymous_logs(logs, key, str(tmp_path / "export"))
    name = lambda ip, key=key: ip and hmac.new(key, ip.encode(), hashlib.sha256).hexdigest()
    want = Counter((name(r.IPAddress), r.Timestamp, r.RequestMethod, r.URL and r.URL.split("?")[0], r.StatusCode, r.ResponseSize) for r in logs.collect())
    assert Counter(map(tuple, export.collect())) == want
    long_key = anonymise.anonymous_logs(logs.limit(5), b"k" * 200).join(logs.limit(0), F.lit(False), "left").select("client").collect()
    assert {r.client for r in long_key} <= {name(r.IPAddress, b"k" * 200) for r in logs.select("IPAddress").distinct().collect()}
    plan = anonymise.anonymous_logs(logs, key)._jdf.queryExecution().toString()
    assert key.decode() not in plan and anonymise.key_pads(key)[0].hex()[:12].upper() not in plan.upper()
    with pytest.raises(ValueError):
        anonymise.anonymous_logs(logs, b"")


def test_probes_across_bucket_edges(spark):
    # Made-up requests every 70 seconds, for five paths in turn and then for ever new ones.
    start = dt.datetime(2024, 3, 5, 9, 58, 20)
    rows = [log(at=start + dt.timedelta(seconds=70 * i), url=f"/{i % 5 if i < 20 else i}?x={i}", status=404) for i in range(40)]
    rows += [log(ip="b", status=404, at=T), log(ip="b", status=404, at=T + dt.timedelta(seconds=600), url="/b"), log(ip="c")]
    got = {r.ip: (r.peak_paths, r.peak_start) for r in probes.missing_path_probes(spark.createDataFrame(rows, LOG_SCHEMA)).collect()}
    times = {f"{r[3].split('?')[0]}": None for r in rows}
    best = max((len({r[3].split("?")[0] for r in rows[:40] if t[1] <= r[1] < t[1] + dt.timedelta(minutes=10)}), -i) for i, t in enumerate(rows[:40]))
    assert times and got == {"10.0.0.1": (best[0], rows[-best[1]][1]), "b": (1, T)}
