"""Visitors, conversions and request limits against plain Python over all stored rows and the odd copy."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from logsmith.operators.goals import conversions_by_source
from logsmith.operators.limits import rate_limit_preview
from logsmith.operators.visitors import visitor_identities
from logsmith.schema import LOG_COLUMNS
from logsmith.sources.tables import read_logs


def parameters(row) -> dict:
    try:
        found = json.loads(row.QueryParams or "{}")
    except ValueError:
        return {}
    return found if isinstance(found, dict) else {}


def credited(rows) -> dict:
    clicks, conversions, by_client = Counter(), Counter(), defaultdict(list)
    rows = [r for r in rows if r.IPAddress is not None and r.Timestamp is not None]
    for r in rows:
        if source := parameters(r).get("utm_source"):
            clicks[source] += 1
            by_client[r.IPAddress].append((r.Timestamp, source))
    for r in rows:
        if r.StatusCode == 200 and (r.URL or "").split("?")[0] == "/checkout":
            near = [c for c in by_client[r.IPAddress] if r.Timestamp - timedelta(days=7) <= c[0] <= r.Timestamp]
            latest = max((at for at, _ in near), default=None)
            conversions[min((s for at, s in near if at == latest), default=None)] += 1
    return {s: (clicks[s], conversions[s]) for s in clicks | conversions}


def visitors(rows) -> dict:
    ids = defaultdict(set)
    for r in rows:
        if r.IPAddress is not None:
            ids[r.IPAddress] |= {(k, v) for k, v in parameters(r).items() if k in ("member", "sid") and v}
    owner = {ip: ip for ip in ids}
    linked = {ip: own for ip, own in ids.items() if sum(k == "member" for k, _ in own) <= 20}
    changed = True
    while changed:
        low = {}
        for ip, own in linked.items():
            for i in own:
                low[i] = min(low.get(i, owner[ip]), owner[ip])
        new = {ip: min([owner[ip], *(low[i] for i in own)]) for ip, own in linked.items()}
        changed = any(owner[ip] != v for ip, v in new.items())
        owner |= new
    return owner


def refused(rows) -> dict:
    times, found = defaultdict(list), {}
    for r in rows:
        if r.IPAddress is not None and r.Timestamp is not None:
            times[r.IPAddress].append(r.Timestamp.timestamp())
    for ip, ats in times.items():
        for burst in (0, 1, 5):
            last, debt, n = None, 0, 0
            for at in sorted(ats):
                d = 0 if last is None else max(0, debt - (at - last) + 60)
                if d > 60 * burst:
                    n += 1
                else:
                    last, debt = at, d
            if n:
                found[ip, burst] = (len(ats), n)
    return found


def check(logs):
    rows = logs.collect()
    assert {r.source: (r.clicks, r.conversions) for r in conversions_by_source(logs).collect()} == credited(rows)
    assert {r.ip: r.visitor for r in visitor_identities(logs).collect()} == visitors(rows)
    assert {(r.ip, r.burst): (r.requests, r.refused) for r in rate_limit_preview(logs).collect()} == refused(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_rows(spark, data_root, folder):
    check(read_logs(spark, os.path.join(data_root, folder)))


def test_made_up_rows(spark):
    start = datetime(2024, 3, 1)

    def row(ip, seconds, url="/", params=None, status=200):
        return (ip, start + timedelta(seconds=seconds), "GET", url, status, 1, params)

    click = lambda source: json.dumps({"utm_source": source})
    week = 7 * 86_400
    rows = [
        row("a", 0, params=click("mail")), row("a", week, "/checkout?x=1"), row("a", week + 1, "/checkout"),
        row("b", 5, params=click("search")), row("b", 5, "/checkout", click("ads")), row("b", 4, "/checkout"), row("b", 4000, "/checkout", '{"utm\\u005fsource": ""}'),
        row("c", 9, params='{"sid": "1"}'), row("a", 9, params='{"sid":"1", "member": "1"}'), row("d", 9, params='{"member": "1"}'), row("e", 9, params='{"sid": ""}'),
        *(row("proxy", 10 * n, params=json.dumps({"member": str(n)})) for n in range(21)), ("f", None, None, None, None, None, "junk"), (None, start, None, "/checkout", 200, None, click("x")),
    ]
    schema = "IPAddress string, Timestamp timestamp, RequestMethod string, URL string, StatusCode int, ResponseSize long, QueryParams string"
    check(spark.createDataFrame(rows, schema).select(*LOG_COLUMNS))
    check(spark.createDataFrame([], schema))
