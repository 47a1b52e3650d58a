"""Decoding of stored query parameters, against small hand-written tables."""

from __future__ import annotations

from logsmith.operators.reports import explode_params, top_param_pairs


def test_explode_params_reads_exactly_one_object(spark):
    expected = {
        '{"a": "1", "b": "2"}': [("a", "1"), ("b", "2")],
        '{"a":"1","a":"2"}': [("a", "2")],
        '{"caf\\u00e9": "x}{"}': [("café", "x}{")],
        '{"q": "say \\"hi\\""}': [("q", 'say "hi"')],
        '{"a": null, "b": ""}': [("b", "")],
        "{'a': '1'}": [],
        '{"a": "1"} x': [],
        '{"a": "1"} {"b": "2"}': [],
        '["a"]': [], "{}": [], "": [], None: [],
    }
    logs = spark.createDataFrame([(text,) for text in expected], "QueryParams string")
    got: dict = {}
    for r in explode_params(logs, keep=("QueryParams",)).collect():
        got.setdefault(r["QueryParams"], []).append((r["parameter"], r["value"]))
    assert {text: sorted(pairs) for text, pairs in got.items()} == {text: pairs for text, pairs in expected.items() if pairs}


def test_top_param_pairs_counts_both_spellings(spark):
    logs = spark.createDataFrame([('{"k": "v"}',), ('{"k":"v"}',), ('{"k": "w"}',)], "QueryParams string")
    assert [tuple(r) for r in top_param_pairs(logs, 2).collect()] == [("k", "v", 2), ("k", "w", 1)]
