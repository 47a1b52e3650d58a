"""Laws the reports obey on the regular and the odd tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from logsmith.operators import reports, traffic
from logsmith.sources.tables import read_logs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def logs(spark, data_root, request):
    return read_logs(spark, os.path.join(data_root, request.param))


def test_shares_sum_to_hundred(logs):
    for df in (reports.error_path_share(logs), reports.path_share(logs)):
        assert abs(df.agg(F.sum("pct")).first()[0] - 100.0) < 1e-6


def test_success_and_error_rows_partition_the_table(logs):
    assert reports.successes(logs).count() + reports.errors(logs).count() == logs.count()


def test_status_classes_sum_to_day_rows(logs):
    by_class = traffic.status_class_by_day(logs).groupBy("day").agg(F.sum("requests").alias("r"))
    by_day = traffic.daily_traffic_volume(logs).select("day", "requests")
    assert by_class.join(by_day, "day").where(F.col("r") != F.col("requests")).count() == 0
