"""Daily session summary and bounce paths against plain Python over small made-up traffic."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from logsmith.operators import sessions
from logsmith.schema import LOG_SCHEMA

START = dt.datetime(2024, 3, 1, 22, 0, 0)
#: Client, seconds after the start, URL.  Made up: gaps of exactly and just above 30 minutes, a NULL URL at an entry, a repeat.
REQUESTS = [
    ("10.0.0.1", 0, "/a?x=1"), ("10.0.0.1", 1800, "/b"), ("10.0.0.1", 3601, "/a"), ("10.0.0.1", 9000, "/a"),
    ("10.0.0.2", 899, "/b"), ("10.0.0.2", 900, "/c"), ("10.0.0.2", 900, "/c"),
    ("10.0.0.3", 50, None), ("10.0.0.3", 60, "/a"), (None, 5, "/a"), ("10.0.0.4", None, "/a"),
]


@pytest.fixture(scope="module")
def logs(spark):
    at = lambda s: None if s is None else START + dt.timedelta(seconds=s)
    return spark.createDataFrame([(ip, at(s), "GET", url, 200, 1, "{}") for ip, s, url in REQUESTS], LOG_SCHEMA)


def expected_sessions():
    clients = defaultdict(list)
    for ip, s, url in REQUESTS:
        if ip and s is not None:
            clients[ip].append((s, url or "", url))
    found = []
    for rows in clients.values():
        rows.sort(key=lambda r: r[:2])
        for n, row in enumerate(rows):
            if n == 0 or row[0] - rows[n - 1][0] > 1800:
                found.append([])
            found[-1].append(row)
    return found


def test_daily_summary(logs):
    days = defaultdict(list)
    for rows in expected_sessions():
        days[(START + dt.timedelta(seconds=rows[0][0])).date()].append((len(rows), rows[-1][0] - rows[0][0]))
    want = {
        day: (len(s), sum(n for n, _ in s) / len(s), sum(t for _, t in s) / len(s), sum(n == 1 for n, _ in s))
        for day, s in days.items()
    }
    got = {r[0]: tuple(r)[1:] for r in sessions.session_daily_summary(logs).collect()}
    assert len(want) == 2 and got == want


def test_bounce_paths(logs):
    want = defaultdict(lambda: [0, 0])
    for rows in expected_sessions():
        if rows[0][2] is not None:
            path = rows[0][2].split("?")[0]
            want[path][0] += 1
            want[path][1] += len(rows) == 1
    got = {r["path"]: [r["sessions"], r["bounces"]] for r in sessions.bounce_paths(logs).collect()}
    assert got == dict(want)
