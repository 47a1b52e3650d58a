"""Data-quality reports over the log table, raw files and the load journal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsmith.functions.predicates import count_rows

from logsmith.functions.params import params_json, query_pieces
from logsmith.functions.time import utc_date
from logsmith.operators.parse import freeze, parse_lines
from logsmith.schema import LOG_COLUMNS



def null_field_report(logs: DataFrame) -> DataFrame:
    """Exactly seven rows: each column's NULL count and the total row count.

    One scan computes all seven counts; the one-row result is then unpivoted.
    """
    counts = logs.agg(
        count_rows().alias("_rows"), *[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in LOG_COLUMNS]
    )
    return counts.unpivot("_rows", LOG_COLUMNS, "column", "nulls").select(
        "column", "nulls", F.col("_rows").alias("rows")
    )


NULL_FIELD_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls, count(*) AS rows FROM access_log"
    for c in LOG_COLUMNS
)

# Declared widths of the relational log table layout: characters for text
# columns, a signed 32-bit integer for the size.
TEXT_WIDTHS = {"IPAddress": 15, "RequestMethod": 10, "URL": 255}
INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def width_violations(logs: DataFrame) -> DataFrame:
    """Per column with violations: violating rows and the largest length or size."""
    aggs = []
    for c, width in TEXT_WIDTHS.items():
        too_long = F.length(c) > width
        aggs += [
            F.count_if(too_long).cast("bigint").alias(f"{c}_rows"),
            F.max(F.when(too_long, F.length(c))).cast("bigint").alias(f"{c}_max"),
        ]
    size = F.col("ResponseSize")
    out_of_range = (size > INT32_MAX) | (size < INT32_MIN)
    aggs += [
        F.count_if(out_of_range).cast("bigint").alias("ResponseSize_rows"),
        F.max(F.when(out_of_range, size)).cast("bigint").alias("ResponseSize_max"),
    ]
    wide = logs.agg(*aggs)
    columns = [*TEXT_WIDTHS, "ResponseSize"]
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column"), F.col(f"{c}_rows").alias("rows"), F.col(f"{c}_max").alias("max_value"))
            for c in columns
        ]
    )
    return wide.select(F.inline(rows)).where(F.col("rows") > 0)


WIDTH_VIOLATIONS_SQL = " UNION ALL ".join(
    [
        f"SELECT '{c}' AS column, count(*) AS rows, CAST(max(length(\"{c}\")) AS BIGINT) AS max_value "
        f"FROM access_log WHERE length(\"{c}\") > {w} HAVING count(*) > 0"
        for c, w in TEXT_WIDTHS.items()
    ]
    + [
        "SELECT 'ResponseSize' AS column, count(*) AS rows, max(\"ResponseSize\") AS max_value FROM access_log "
        f"WHERE \"ResponseSize\" > {INT32_MAX} OR \"ResponseSize\" < {INT32_MIN} HAVING count(*) > 0"
    ]
)


def params_consistency_check(logs: DataFrame) -> DataFrame:
    """Rows whose stored QueryParams text differs from what their URL yields.

    The expected text is written exactly as the parser writes it, from the
    URL text after its first '?' (``{}`` when there is none).  One row per
    distinct (url, stored) pair, with its number of rows.
    """
    has_query = F.instr("URL", "?") > 0
    keys, values = query_pieces(F.substring(F.col("URL"), F.instr("URL", "?") + 1, F.length("URL")))
    no_pieces = F.array().cast("array<string>")
    pieces = freeze(
        logs.where(F.col("URL").isNotNull()),
        {
            "URL": F.col("URL"),
            "QueryParams": F.col("QueryParams"),
            "keys": F.when(has_query, keys).otherwise(no_pieces),
            "values": F.when(has_query, values).otherwise(no_pieces),
        },
    )
    expected = pieces.select(
        "URL", "QueryParams", params_json(F.col("keys"), F.col("values")).alias("expected_params")
    )
    return (
        expected.where(~F.col("QueryParams").eqNullSafe(F.col("expected_params")))
        .groupBy(F.col("URL").alias("url"), F.col("QueryParams").alias("stored_params"), "expected_params")
        .agg(count_rows().alias("rows"))
    )


def late_arrivals(log_lines: DataFrame) -> DataFrame:
    """Per raw file: lines, accepted lines, lines dated before the file's day, longest delay.

    The file's day is the YYYYMMDD date in its name; the delay is the
    delivery time minus the request time, in whole seconds.
    """
    parsed = parse_lines(log_lines, "line", keep=("source_file", "received_at"), keep_blank=True)
    ok = F.col("reason").isNull()
    file_day = F.to_date(F.regexp_extract(F.col("source_file"), r"([0-9]{8})", 1), "yyyyMMdd")
    delay = F.unix_seconds("received_at") - F.unix_seconds("Timestamp")
    return (
        parsed.withColumn("file_day", file_day)
        .groupBy("source_file", "file_day")
        .agg(
            count_rows().alias("lines"),
            F.count_if(ok).cast("bigint").alias("accepted"),
            F.count_if(ok & (utc_date(F.col("Timestamp")) < F.col("file_day"))).cast("bigint").alias("late"),
            F.max(F.when(ok, delay)).cast("bigint").alias("max_delay_seconds"),
        )
    )


def file_load_status(log_lines: DataFrame, journal: DataFrame) -> DataFrame:
    """Per raw file: the state earlier load runs left it in, its runs and its lines.

    ``committed`` if any run committed; otherwise the run with the latest
    event decides: ``failed`` if it logged a failure, else ``interrupted``;
    ``new`` for a file the journal never mentions.
    """
    runs = journal.groupBy("source_file", "run_id").agg(
        F.max("event_at").alias("last_event_at"),
        F.max((F.col("event") == "committed").cast("int")).alias("committed"),
        F.max((F.col("event") == "failed").cast("int")).alias("failed"),
    )
    per_file = runs.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("runs"),
        F.max("committed").alias("any_committed"),
        F.max(F.struct("last_event_at", "run_id", "failed")).alias("latest_run"),
    )
    lines = log_lines.groupBy("source_file").agg(count_rows().alias("lines"))
    status = (
        F.when(F.col("runs").isNull(), F.lit("new"))
        .when(F.col("any_committed") == 1, F.lit("committed"))
        .when(F.col("latest_run.failed") == 1, F.lit("failed"))
        .otherwise(F.lit("interrupted"))
    )
    return per_file.join(lines, "source_file", "full_outer").select(
        "source_file",
        status.alias("status"),
        F.coalesce(F.col("runs"), F.lit(0)).cast("bigint").alias("runs"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
    )


FILE_LOAD_STATUS_SQL = """
WITH runs AS (
  SELECT source_file, run_id, max(event_at) AS last_event_at,
    max(CASE WHEN event = 'committed' THEN 1 ELSE 0 END) AS committed,
    max(CASE WHEN event = 'failed' THEN 1 ELSE 0 END) AS failed
  FROM load_journal GROUP BY ALL),
pf AS (
  SELECT source_file, count(*) AS runs, max(committed) AS any_committed,
    arg_max(failed, (last_event_at, run_id)) AS latest_failed
  FROM runs GROUP BY ALL),
l AS (SELECT source_file, count(*) AS lines FROM log_lines GROUP BY ALL)
SELECT coalesce(pf.source_file, l.source_file) AS source_file,
  CASE WHEN pf.runs IS NULL THEN 'new' WHEN any_committed = 1 THEN 'committed'
       WHEN latest_failed = 1 THEN 'failed' ELSE 'interrupted' END AS status,
  coalesce(pf.runs, 0) AS runs, coalesce(l.lines, 0) AS lines
FROM pf FULL OUTER JOIN l ON pf.source_file = l.source_file
"""
