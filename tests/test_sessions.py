"""Sessions and transitions against SQL, and across bucket edges with a hot client."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from logsmith.operators import graph, sessions
from logsmith.schema import LOG_SCHEMA
from logsmith.sources.tables import read_logs
from tests.compare import same_rows
from tests.conftest import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sessions_equal_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    logs = read_logs(spark, tables)
    con = duck(tables)
    for got, sql in (
        (sessions.client_sessions(logs), sessions.CLIENT_SESSIONS_SQL),
        (sessions.path_transitions(logs), sessions.PATH_TRANSITIONS_SQL),
    ):
        ok, why = same_rows(got.toPandas(), con.sql(sql).to_arrow_table().to_pandas())
        assert ok, why


def _rows(spark, items):
    t0 = dt.datetime(2024, 3, 1, 0, 0, 0)
    data = [(ip, t0 + dt.timedelta(seconds=s), "GET", url, status, 10, "{}") for ip, s, url, status in items]
    return spark.createDataFrame(data, LOG_SCHEMA)


def test_session_spans_many_buckets(spark):
    # Made-up traffic: one client every 20 minutes for 10 hours is one
    # session crossing many 15-minute buckets; a 31-minute gap splits it.
    items = [("10.0.0.9", i * 1200, f"/p{i % 3}", 200) for i in range(31)]
    items += [("10.0.0.9", 30 * 1200 + 1860, "/q", 404)]
    items += [("10.0.0.8", 0, "/a", 200), ("10.0.0.8", 1800, "/b?x=1", 500)]
    got = sessions.client_sessions(_rows(spark, items), bucket_seconds=900).collect()
    by_ip = sorted((r["ip"], r["requests"], r["errors"], r["paths"]) for r in got)
    assert by_ip == [("10.0.0.8", 2, 1, 2), ("10.0.0.9", 1, 1, 1), ("10.0.0.9", 31, 0, 3)]
    trans = {(r["from_path"], r["to_path"]): r["transitions"] for r in sessions.path_transitions(_rows(spark, items), bucket_seconds=900).collect()}
    assert sum(trans.values()) == 30 + 1
    assert trans[("/a", "/b")] == 1


def test_bucket_width_does_not_change_sessions(spark, data_root):
    logs = read_logs(spark, os.path.join(data_root, "sf0.001"))
    a = sessions.client_sessions(logs, bucket_seconds=300).toPandas()
    b = sessions.client_sessions(logs, bucket_seconds=86400 * 64).toPandas()
    ok, why = same_rows(a, b)
    assert ok, why


def test_path_rank_matches_dense_solution(spark):
    # Made-up transition graph with a dangling node and a self transition.
    edges = [("/a", "/b", 3), ("/b", "/a", 1), ("/b", "/c", 2), ("/c", "/a", 1), ("/a", "/d", 1), ("/a", "/a", 5)]
    tr = spark.createDataFrame(edges, "from_path string, to_path string, transitions bigint")
    got = {r["path"]: r["score"] for r in graph.path_rank(tr).collect()}
    nodes = ["/a", "/b", "/c", "/d"]
    weights = {(a, b): w for a, b, w in edges if a != b}
    out = {n: sum(w for (a, _), w in weights.items() if a == n) for n in nodes}
    r = {n: 0.25 for n in nodes}
    for _ in range(2000):
        dangling = sum(r[n] for n in nodes if out[n] == 0)
        r = {
            v: 0.15 / 4 + 0.85 * (sum(r[a] * w / out[a] for (a, b), w in weights.items() if b == v) + dangling / 4)
            for v in nodes
        }
    assert set(got) == set(nodes)
    for n in nodes:
        assert abs(got[n] - r[n]) / r[n] < 1e-6
