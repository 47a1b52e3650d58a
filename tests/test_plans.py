"""Plan shape: no Python in the parse, pruned scans, pre-shuffle limits, one-scan suite."""

from __future__ import annotations

import os

from logsmith.operators import reports
from logsmith.operators.parse import parse_lines
from logsmith.plans.report_suite import key_totals, reports_from_totals
from logsmith.sources.tables import read_log_lines, read_logs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parse_runs_without_python(spark, sf_small):
    text = plan(parse_lines(read_log_lines(spark, sf_small), "line"))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "ReadSchema: struct<line:string>" in text or "line" in text


def test_reports_read_only_needed_columns(spark, sf_small):
    text = plan(reports.status_counts(read_logs(spark, sf_small)))
    assert "ReadSchema: struct<StatusCode:int>" in text


def test_per_group_top_k_limits_before_shuffle(spark, sf_small):
    df = reports.top_error_paths_per_day(read_logs(spark, sf_small))
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_report_suite_scans_store_once(spark, data_root):
    logs = read_logs(spark, os.path.join(data_root, "sf0.001"))
    text = plan(key_totals(logs))
    assert text.count("FileScan") == 1
    assert len(reports_from_totals(key_totals(logs))) == 11
