"""Line parsing: one case per edge of the line format, and the parse laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logsmith.functions.text import tokens
from logsmith.operators.parse import clean_lines, parse_lines, rejected_reason_counts
from logsmith.sources.tables import read_log_lines

BASE = '10.0.0.1 - - [05/Mar/2024:10:00:00 +0000] "GET /a?x=1 HTTP/1.1" 200 10'
T0 = dt.datetime(2024, 3, 5, 10, 0, 0)

# (line, expected reason or None, expected fields when accepted)
CASES = [
    (BASE, None, {"IPAddress": "10.0.0.1", "URL": "/a?x=1", "StatusCode": 200, "ResponseSize": 10, "QueryParams": '{"x": "1"}'}),
    (BASE.replace("10.0.0.1", "NULL", 1), None, {"IPAddress": None}),
    (BASE.replace("10.0.0.1", "999.1.1.1", 1), None, {"IPAddress": "999.1.1.1"}),
    (BASE.replace("10.0.0.1", "::1", 1), "no_match", {}),
    (BASE.replace(" - - ", " bob - ", 1), "no_match", {}),
    (BASE.replace("200 10", "200 -"), None, {"ResponseSize": None}),
    (BASE.replace("200 10", "200 NULL"), None, {"ResponseSize": None}),
    (BASE.replace("200 10", "200 0"), None, {"ResponseSize": 0}),
    (BASE.replace("200 10", "200 "), None, {"ResponseSize": None}),
    (BASE.replace("200 10", "200"), None, {"ResponseSize": None}),
    (BASE + ' "-" "curl/8"', None, {"ResponseSize": 10}),
    (BASE.replace("200 10", "200 12abc"), None, {"ResponseSize": 12}),
    (BASE.replace("200 10", "200 3000000000"), None, {"ResponseSize": 3000000000}),
    (BASE.replace("200 10", "99999999999 10"), "bad_status", {}),
    (BASE.replace("200 10", "NULL 10"), "no_match", {}),
    ("\t " + BASE, None, {"IPAddress": "10.0.0.1"}),
    ("garbage", "no_match", {}),
    (BASE.replace("/a?x=1", "/a?z=1&b=2&z=3"), None, {"QueryParams": '{"z": "3", "b": "2"}'}),
    (BASE.replace("/a?x=1", "/a"), None, {"QueryParams": "{}"}),
    (BASE.replace("/a?x=1", "/a?"), None, {"QueryParams": "{}"}),
    (BASE.replace("/a?x=1", "/a?flag"), None, {"QueryParams": '{"flag": ""}'}),
    (BASE.replace("/a?x=1", "/a?t=b=c"), None, {"QueryParams": '{"t": "b=c"}'}),
    (BASE.replace("/a?x=1", "/a?x=1&"), None, {"QueryParams": '{"x": "1"}'}),
    (BASE.replace("/a?x=1", "/a?x=&=y"), None, {"QueryParams": '{"x": "", "": "y"}'}),
    (BASE.replace("/a?x=1", "/a?q=a%20b+c"), None, {"QueryParams": '{"q": "a%20b+c"}'}),
    (BASE.replace("/a?x=1", "/a?q=é"), None, {"QueryParams": '{"q": "é"}'}),
    (BASE.replace("/a?x=1", "/a?x=1?y#f"), None, {"QueryParams": '{"x": "1?y#f"}'}),
    (BASE.replace("/a?x=1", '/a?q="b"'), None, {"QueryParams": '{"q": "\\"b\\""}'}),
    (BASE.replace("/a?x=1", "/a?q=b c"), None, {"URL": "/a?q=b", "QueryParams": '{"q": "b c"}'}),
    (BASE.replace("GET /a?x=1 HTTP/1.1", "GET /a?x=1"), None, {"QueryParams": "{}"}),
    (BASE.replace("GET /a?x=1 HTTP/1.1", "-"), "bad_request", {}),
    (BASE.replace("05/Mar/2024:10:00:00 +0000", "05/Mar/2024:01:00:00 +0330"), None, {"Timestamp": dt.datetime(2024, 3, 4, 21, 30)}),
    (BASE.replace(" +0000", ""), None, {"Timestamp": T0}),
    (BASE.replace("05/Mar", "31/Feb"), "bad_timestamp", {}),
    (BASE.replace("GET", "get"), None, {"RequestMethod": "get"}),
]


@pytest.fixture(scope="module")
def parsed(spark):
    # Made-up access-log lines covering each edge of the format.
    raw = spark.createDataFrame([(i, line) for i, (line, _, _) in enumerate(CASES)], "i int, value string")
    rows = parse_lines(raw, keep=("i",)).collect()
    return {r["i"]: r for r in rows}


@pytest.mark.parametrize("index", range(len(CASES)))
def test_line_case(parsed, index):
    _, reason, fields = CASES[index]
    row = parsed[index]
    assert row["reason"] == reason
    for name, value in fields.items():
        assert row[name] == value, name
    if reason is None and "Timestamp" not in fields:
        assert row["Timestamp"] == T0


def test_blank_lines_are_skipped(spark):
    raw = spark.createDataFrame([("",), ("   ",), ("\t",)], "value string")
    assert parse_lines(raw).count() == 0


def test_recorded_sample_rows(spark):
    """Sample rows in the stored format, rendered back into lines."""
    # Recorded rows, rendered as lines; only the addresses were replaced by documentation addresses.
    lines = [
        '192.0.2.10 - - [22/Jun/2024:02:42:22 +0000] "GET /signup?product_id=869 HTTP/1.1" 500 4228',
        '198.51.100.7 - - [24/Jun/2024:20:53:22 +0000] "DELETE /index.html?category=home&category=fashion&product_id=610 HTTP/1.1" 404 2120',
        '203.0.113.5 - - [21/Jun/2024:20:32:22 +0000] "POST /index.html?category=home HTTP/1.1" 200 1988',
    ]
    rows = parse_lines(spark.createDataFrame([(x,) for x in lines], "value string")).collect()
    got = {r["QueryParams"] for r in rows}
    assert got == {'{"product_id": "869"}', '{"category": "fashion", "product_id": "610"}', '{"category": "home"}'}


def test_parse_law_on_tables(spark, sf_medium):
    """Accepted + rejected + blank lines = all lines; no value of clean_lines has outer space."""
    lines = read_log_lines(spark, sf_medium)
    parsed = parse_lines(lines, "line", keep_blank=True)
    counts = {r["reason"]: r["count"] for r in parsed.groupBy("reason").count().collect()}
    assert sum(counts.values()) == lines.count()
    cleaned = clean_lines(lines, "line")
    assert cleaned.where(F.col("value").rlike(r"^\s|\s$") | (F.col("value") == "")).count() == 0
    reasons = {r["reason"]: r["lines"] for r in rejected_reason_counts(lines, "line").collect()}
    assert reasons == {k: v for k, v in counts.items() if k not in (None, "blank")}


def test_rows_without_parameters_equal_the_others(spark, sf_small):
    lines = read_log_lines(spark, sf_small)
    whole, short = parse_lines(lines, "line"), parse_lines(lines, "line", with_params=False)
    assert short.columns == [c for c in whole.columns if c != "QueryParams"]
    assert short.exceptAll(whole.drop("QueryParams")).count() == 0 and short.count() == whole.count()


def test_tokens_are_apart_by_any_white_space(spark):
    made_up = ["", " ", "GET /a HTTP/1.1", "\u3000é/x~\x7f!\x85漢\xa0😀a\x1fb\x00c ", "\u2028\u2029", "a\x1bé b", "é" * 50_000 + " x"]
    found = spark.createDataFrame([(text,) for text in made_up], "text string").select("text", tokens(F.col("text")).alias("tokens")).collect()
    assert [r.tokens for r in found] == [r.text.split() for r in found]
