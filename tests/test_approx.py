"""Approximate reports stay within their stated bounds of the exact answers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from logsmith.operators import approx, clients, reports
from logsmith.sources.tables import read_logs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def logs(spark, data_root, request):
    return read_logs(spark, os.path.join(data_root, request.param))


def test_distinct_clients_within_five_percent(logs):
    exact = {r["day"]: r["clients"] for r in clients.distinct_clients_per_day(logs).collect()}
    est = {r["day"]: r["clients"] for r in approx.approx_distinct_clients_per_day(logs).collect()}
    assert set(exact) == set(est)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_heavy_urls_bounds(logs):
    urls = logs.where(F.col("URL").isNotNull())
    total = urls.count()
    exact = {r["URL"]: r["count"] for r in urls.groupBy("URL").count().collect()}
    got = {r["url"]: r["hits"] for r in approx.approx_heavy_urls(logs).collect()}
    for url, n in exact.items():
        if n >= 0.01 * total:
            assert url in got
    for url, hits in got.items():
        assert exact[url] >= 0.009 * total
        assert abs(hits - exact[url]) <= 0.001 * total


def test_size_quantiles_rank_bounds(logs):
    pdf = logs.where(F.col("Timestamp").isNotNull() & F.col("ResponseSize").isNotNull()).select(
        F.hour("Timestamp").alias("hour"), "ResponseSize"
    ).toPandas()
    for row in approx.approx_size_quantiles(logs).collect():
        values = sorted(pdf[pdf.hour == row["hour"]].ResponseSize)
        n = len(values)
        assert n == row["sized_requests"]
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = row[name]
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = math.ceil(q * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_param_cardinality_within_five_percent(logs):
    exact = {r["parameter"]: (r["requests"], r["distinct_values"]) for r in reports.param_key_stats(logs).collect()}
    for r in approx.approx_param_value_cardinality(logs).collect():
        requests, distinct = exact[r["parameter"]]
        assert r["requests"] == requests
        assert abs(r["distinct_values"] - distinct) <= 0.05 * distinct
