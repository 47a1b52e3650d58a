"""Turning raw lines into log rows, and setting bad lines aside.

``parse_lines`` runs in three steps, each frozen behind an ``inline``
generator: Catalyst neither merges projections across a generator nor
pushes filters through it, so every expensive expression (the line
pattern, the request tokens, the query pieces) is computed exactly once
per line, however the result is filtered later.  ``parse_access_lines``
and ``rejected_lines`` are the two halves of that one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsmith.functions.lines import access_time, line_groups
from logsmith.functions.params import params_json, query_of_request, query_pieces
from logsmith.functions.text import tokens, trim_spaces_and_tabs, trim_whitespace
from logsmith.schema import LOG_COLUMNS


def freeze(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Project ``columns`` behind a generator so each is evaluated once."""
    return df.select(F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def clean_lines(raw: DataFrame, column: str = "value") -> DataFrame:
    """Trim outer white space of any kind and drop lines left empty."""
    trimmed = trim_whitespace(F.col(column))
    return raw.select(trimmed.alias("value")).where(F.col("value") != "")


def parse_lines(
    raw: DataFrame, column: str = "value", keep: tuple[str, ...] = (), keep_blank: bool = False, with_params: bool = True
) -> DataFrame:
    """Parse every non-blank line: the seven log columns, ``reason`` and ``line``.

    Lines are trimmed of outer spaces and tabs; blank lines are dropped, or
    kept with reason ``blank`` when ``keep_blank`` is set.  ``reason`` is
    NULL for an accepted line, else the first of no_match, bad_timestamp,
    bad_request and bad_status that applies.  Columns named in ``keep`` are
    carried through unchanged.  Reports that don't read ``QueryParams``, the
    dearest column, can leave it out with ``with_params``.
    """
    carried = {k: F.col(k) for k in keep}
    trimmed = raw.select(*keep, trim_spaces_and_tabs(F.col(column)).alias("line"))
    if not keep_blank:
        trimmed = trimmed.where(F.col("line") != "")
    groups = freeze(trimmed, {**carried, "line": F.col("line"), **line_groups(F.col("line"))})

    request = F.col("request")
    pieces = dict(zip(("keys", "values"), query_pieces(query_of_request(request)), strict=True)) if with_params else {}
    fields = freeze(
        groups,
        {
            **carried,
            "line": F.col("line"),
            "matched": F.col("address") != "",
            "IPAddress": F.nullif(F.col("address"), F.lit("NULL")),
            "Timestamp": access_time(F.col("time")),
            "tokens": tokens(request),
            "StatusCode": F.col("status").try_cast("int"),
            "ResponseSize": F.nullif(F.col("size"), F.lit("")).try_cast("bigint"),
            **pieces,
        },
    )

    reason = (
        F.when(F.col("line") == "", F.lit("blank"))
        .when(~F.col("matched"), F.lit("no_match"))
        .when(F.col("Timestamp").isNull(), F.lit("bad_timestamp"))
        .when(F.size("tokens") < 2, F.lit("bad_request"))
        .when(F.col("StatusCode").isNull(), F.lit("bad_status"))
    )
    return freeze(
        fields,
        {
            **carried,
            "line": F.col("line"),
            "IPAddress": F.col("IPAddress"),
            "Timestamp": F.col("Timestamp"),
            "RequestMethod": F.get(F.col("tokens"), 0),
            "URL": F.get(F.col("tokens"), 1),
            "StatusCode": F.col("StatusCode"),
            "ResponseSize": F.col("ResponseSize"),
            **({"QueryParams": params_json(F.col("keys"), F.col("values"))} if with_params else {}),
            "reason": reason,
        },
    )


def accepted(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*keep, *[c for c in LOG_COLUMNS if c in parsed.columns])


def rejected(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*keep, "line", "reason")


def parse_access_lines(raw: DataFrame, column: str = "value") -> DataFrame:
    """One log row per accepted line, copies kept."""
    return accepted(parse_lines(raw, column))


def rejected_lines(raw: DataFrame, column: str = "value") -> DataFrame:
    """One row per non-blank line that cannot be parsed: ``line`` and ``reason``."""
    return rejected(parse_lines(raw, column))


def rejected_reason_counts(raw: DataFrame, column: str = "value") -> DataFrame:
    """Rejected lines per reason; reasons that do not occur have no row."""
    return rejected_lines(raw, column).groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))
