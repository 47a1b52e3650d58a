"""Query-string handling: from a request to stored JSON text and back.

The stored form is a JSON object of string values written with a space
after every ':' and ',' (``{"k": "v", "k2": "v2"}``), keys in order of
first appearance, a repeated key holding its last value.  Nothing is
percent-decoded and non-ASCII text is kept as it is.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The query is the request text from its first '?' up to the next " HTTP".
QUERY_PATTERN = r"(?s)\?(.*?) HTTP"

PARAMS_TYPE = "map<string,string>"


def query_of_request(request: Column) -> Column:
    """Query text of a request line, '' when it has none."""
    return F.regexp_extract(request, QUERY_PATTERN, 1)


# Characters that JSON must escape inside a string: quote, backslash and
# the control characters below U+0020.
_NEEDS_ESCAPE = r'["\\\x{00}-\x{1F}]'


def json_string(s: Column) -> Column:
    """A string as a JSON string literal, quotes included.

    Plain text is just quoted; only text holding a quote, a backslash or a
    control character goes through Spark's JSON writer.
    """
    wrapped = F.to_json(F.array(s))
    escaped = F.substring(wrapped, 2, F.length(wrapped) - 2)
    return F.when(s.rlike(_NEEDS_ESCAPE), escaped).otherwise(F.concat(F.lit('"'), s, F.lit('"')))


def query_pieces(query: Column) -> tuple[Column, Column]:
    """Keys and values of a raw query string, in order, repeats kept.

    Pieces are split on '&', empty pieces skipped, each split at its first
    '='; a bare key gets ''.
    """
    pieces = F.filter(F.split(query, "&", -1), lambda p: p != "")
    keys = F.transform(pieces, lambda p: F.substring_index(p, "=", 1))
    values = F.transform(
        pieces,
        lambda p: F.when(F.instr(p, "=") > 0, F.substring(p, F.instr(p, "=") + 1, F.length(p))).otherwise(
            F.lit("")
        ),
    )
    return keys, values


def params_json(keys: Column, values: Column) -> Column:
    """Stored JSON text for parallel key and value arrays.

    A repeated key keeps its first position and its last value.  Both
    arguments should be plain columns: the lambda reads them once per key.
    """
    n = F.size(keys)
    reversed_keys = F.reverse(keys)
    entries = F.transform(
        F.array_distinct(keys),
        lambda k: F.concat(
            json_string(k),
            F.lit(": "),
            json_string(F.element_at(values, n + 1 - F.array_position(reversed_keys, k).cast("int"))),
        ),
    )
    return F.concat(F.lit("{"), F.array_join(entries, ", "), F.lit("}"))


# What is left of an object's text without its strings: one pair of outer
# braces, in which values may hold further objects.
_STRINGS = r'"(?:[^"\\]|\\.)*+"'
_OBJECT = r"^\s*\{(?:[^{}]|\{[^{}]*\})*+\}\s*$"


def params_map(params_text: Column) -> Column:
    """Decode stored JSON text into a map; NULL for text that is not exactly one JSON object.

    A repeated key keeps its last value.
    """
    entries = F.map_entries(F.from_json(params_text, PARAMS_TYPE, {"allowSingleQuotes": "false"}))
    later = lambda i: F.slice(entries, i + 2, F.size(entries))
    last = F.filter(entries, lambda e, i: ~F.exists(later(i), lambda other: other["key"] == e["key"]))
    whole = F.regexp_replace(params_text, _STRINGS, "").rlike(_OBJECT)
    return F.when(whole, F.map_from_entries(last))


def may_hold(params_text: str, *names: str) -> Column:
    """False only for stored texts without any of these parameters; cheaper than decoding them.

    A name that is written with escapes has a backslash in the text.
    """
    return F.greatest(*(F.col(params_text).contains(part) for part in (*names, "\\")))
