"""Mending stored log rows: one spelling of the query parameters, and no repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsmith.functions.params import PARAMS_TYPE, params_json, query_pieces
from logsmith.operators.dedupe import dedupe_logs
from logsmith.operators.parse import freeze
from logsmith.schema import LOG_COLUMNS

_SPACE = r"[ \t\n\r]*+"
_STRING = r'"[^"\\\x{00}-\x{1F}]*+(?:\\(?:["\\/bfnrt]|u[0-9A-Fa-f]{4})[^"\\\x{00}-\x{1F}]*+)*+"'
_PAIR = rf"{_STRING}{_SPACE}:{_SPACE}{_STRING}{_SPACE}"
#: Exactly one JSON object whose values are all strings.
STRING_OBJECT = rf"^{_SPACE}\{{{_SPACE}(?:{_PAIR}(?:,{_SPACE}{_PAIR})*+)?+\}}{_SPACE}\z"


def repaired_logs(logs: DataFrame) -> DataFrame:
    """The different rows of the table, with ``QueryParams`` as the parser writes it.

    A JSON object of strings is written again: keys keep their order, and a
    repeated key its first place and last value.  Any other text, and NULL, is
    replaced by what the URL yields; without a URL it stays.  Repairing the
    result again changes nothing.
    """
    valid = F.coalesce(F.col("QueryParams").rlike(STRING_OBJECT), F.lit(False))
    entries = F.map_entries(F.from_json("QueryParams", PARAMS_TYPE, {"allowSingleQuotes": "false"}))
    query = F.when(F.instr("URL", "?") > 0, F.substring(F.col("URL"), F.instr("URL", "?") + 1, F.length("URL"))).otherwise(F.lit(""))
    from_url = query_pieces(query)
    known = F.col("URL").isNotNull()
    pieces = {
        "keys": F.when(valid, F.transform(entries, lambda e: e["key"])).when(known, from_url[0]),
        "values": F.when(valid, F.transform(entries, lambda e: e["value"])).when(known, from_url[1]),
    }
    rows = freeze(logs.select(*LOG_COLUMNS), {c: F.col(c) for c in LOG_COLUMNS} | pieces)
    text = F.coalesce(params_json(F.col("keys"), F.col("values")), F.col("QueryParams"))
    return dedupe_logs(rows.withColumn("QueryParams", text))
