"""The fixed dashboard reports over the log table.

Each report is ``name(logs) -> DataFrame`` and returns a lazy DataFrame;
the caller decides whether to collect it, write it or chart it.  An error
is any row whose status is not 200, NULL included, so a 301 is an error.
Group keys that are NULL are left out.  Days and hours are UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsmith.functions.params import params_map
from logsmith.functions.predicates import count_rows, is_error, url_path
from logsmith.functions.time import utc_date, utc_hour
from logsmith.operators.topk import top_k, top_k_per_group


# SQL over the same tables that states what each report returns; the tests
# run it on DuckDB and compare.  Days and hours use epoch arithmetic so the
# answer does not depend on the engine's time zone.
UTC_DAY_SQL = "(DATE '1970-01-01' + CAST(floor(epoch(\"Timestamp\") / 86400) AS INTEGER))"
UTC_HOUR_SQL = "CAST(floor(epoch(\"Timestamp\") / 3600) % 24 AS INTEGER)"
IS_ERROR_SQL = "(\"StatusCode\" IS DISTINCT FROM 200)"
PATH_SQL = "split_part(\"URL\", '?', 1)"


def successes(logs: DataFrame) -> DataFrame:
    """Rows with status exactly 200."""
    return logs.where(F.col("StatusCode") == 200)


def errors(logs: DataFrame) -> DataFrame:
    """Rows with any other status, NULL included."""
    return logs.where(is_error())


SUCCESS_REQUESTS_SQL = "SELECT * FROM access_log WHERE \"StatusCode\" = 200"
ERROR_REQUESTS_SQL = f"SELECT * FROM access_log WHERE {IS_ERROR_SQL}"


def daily_success_counts(logs: DataFrame) -> DataFrame:
    """Status-200 rows per UTC day; a day without any is absent."""
    return (
        successes(logs)
        .where(F.col("Timestamp").isNotNull())
        .groupBy(utc_date(F.col("Timestamp")).alias("day"))
        .agg(count_rows().alias("requests"))
    )


DAILY_SUCCESS_COUNTS_SQL = f"""
SELECT {UTC_DAY_SQL} AS day, count(*) AS requests
FROM access_log WHERE "StatusCode" = 200 AND "Timestamp" IS NOT NULL GROUP BY 1
"""


def daily_error_rate(logs: DataFrame) -> DataFrame:
    """Share of error rows among all rows of each UTC day."""
    return (
        logs.where(F.col("Timestamp").isNotNull())
        .groupBy(utc_date(F.col("Timestamp")).alias("day"))
        .agg((F.count_if(is_error()) / count_rows()).cast("double").alias("error_rate"))
    )


DAILY_ERROR_RATE_SQL = f"""
SELECT {UTC_DAY_SQL} AS day, CAST(count(*) FILTER (WHERE {IS_ERROR_SQL}) AS DOUBLE) / count(*) AS error_rate
FROM access_log WHERE "Timestamp" IS NOT NULL GROUP BY 1
"""


def status_counts(logs: DataFrame) -> DataFrame:
    """Rows per non-NULL status code."""
    return (
        logs.where(F.col("StatusCode").isNotNull())
        .groupBy(F.col("StatusCode").alias("status_code"))
        .agg(count_rows().alias("requests"))
    )


STATUS_COUNTS_SQL = """
SELECT "StatusCode" AS status_code, count(*) AS requests
FROM access_log WHERE "StatusCode" IS NOT NULL GROUP BY 1
"""


def top_error_urls(logs: DataFrame, k: int = 15) -> DataFrame:
    """The k full URLs with the most error rows; ties go to the smaller URL."""
    counts = (
        errors(logs).where(F.col("URL").isNotNull()).groupBy(F.col("URL").alias("url")).agg(count_rows().alias("errors"))
    )
    return top_k(counts, k, [F.desc("errors"), F.asc("url")])


TOP_ERROR_URLS_SQL = f"""
SELECT "URL" AS url, count(*) AS errors FROM access_log
WHERE {IS_ERROR_SQL} AND "URL" IS NOT NULL GROUP BY 1 ORDER BY errors DESC, url LIMIT 15
"""


def _share(counts: DataFrame, measure: str) -> DataFrame:
    """Add ``pct``: each row's share of the measure's total, in percent.

    The total is a one-row aggregate joined to every row; a one-row side is
    always safe to broadcast.
    """
    total = counts.agg(F.sum(measure).alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        *counts.columns, (F.lit(100.0) * F.col(measure) / F.col("_total")).alias("pct")
    )


def error_path_share(logs: DataFrame) -> DataFrame:
    """Error rows per URL path and each path's percentage of all error rows."""
    counts = (
        errors(logs)
        .where(F.col("URL").isNotNull())
        .groupBy(url_path().alias("path"))
        .agg(count_rows().alias("errors"))
    )
    return _share(counts, "errors")


ERROR_PATH_SHARE_SQL = f"""
SELECT path, errors, 100.0 * errors / sum(errors) OVER () AS pct FROM (
  SELECT {PATH_SQL} AS path, count(*) AS errors FROM access_log
  WHERE {IS_ERROR_SQL} AND "URL" IS NOT NULL GROUP BY 1)
"""


def path_share(logs: DataFrame) -> DataFrame:
    """Rows per URL path, any status, and each path's percentage of all rows."""
    counts = logs.where(F.col("URL").isNotNull()).groupBy(url_path().alias("path")).agg(count_rows().alias("requests"))
    return _share(counts, "requests")


PATH_SHARE_SQL = f"""
SELECT path, requests, 100.0 * requests / sum(requests) OVER () AS pct FROM (
  SELECT {PATH_SQL} AS path, count(*) AS requests FROM access_log WHERE "URL" IS NOT NULL GROUP BY 1)
"""


def hourly_request_counts(logs: DataFrame) -> DataFrame:
    """Rows per UTC hour of day, all dates pooled."""
    return (
        logs.where(F.col("Timestamp").isNotNull())
        .groupBy(utc_hour(F.col("Timestamp")).alias("hour"))
        .agg(count_rows().alias("requests"))
    )


HOURLY_REQUEST_COUNTS_SQL = f"""
SELECT {UTC_HOUR_SQL} AS hour, count(*) AS requests FROM access_log WHERE "Timestamp" IS NOT NULL GROUP BY 1
"""


def traffic_volume(logs: DataFrame) -> DataFrame:
    """Bytes per exact second; seconds whose sizes are all NULL are absent."""
    return (
        logs.where(F.col("Timestamp").isNotNull() & F.col("ResponseSize").isNotNull())
        .groupBy(F.col("Timestamp").alias("ts"))
        .agg(F.sum("ResponseSize").cast("bigint").alias("total_bytes"))
    )


TRAFFIC_VOLUME_SQL = """
SELECT "Timestamp" AS ts, CAST(sum("ResponseSize") AS BIGINT) AS total_bytes FROM access_log
WHERE "Timestamp" IS NOT NULL AND "ResponseSize" IS NOT NULL GROUP BY 1
"""


def hourly_avg_response_size(logs: DataFrame) -> DataFrame:
    """Mean known size per UTC hour of day; an hour of only NULL sizes keeps NULL."""
    return (
        logs.where(F.col("Timestamp").isNotNull())
        .groupBy(utc_hour(F.col("Timestamp")).alias("hour"))
        .agg(F.avg("ResponseSize").cast("double").alias("avg_bytes"))
    )


HOURLY_AVG_RESPONSE_SIZE_SQL = f"""
SELECT {UTC_HOUR_SQL} AS hour, avg("ResponseSize") AS avg_bytes FROM access_log
WHERE "Timestamp" IS NOT NULL GROUP BY 1
"""


def top_urls(logs: DataFrame, k: int = 10) -> DataFrame:
    """The k most requested full URLs, any status; ties go to the smaller URL."""
    counts = logs.where(F.col("URL").isNotNull()).groupBy(F.col("URL").alias("url")).agg(count_rows().alias("hits"))
    return top_k(counts, k, [F.desc("hits"), F.asc("url")])


TOP_URLS_SQL = """
SELECT "URL" AS url, count(*) AS hits FROM access_log WHERE "URL" IS NOT NULL
GROUP BY 1 ORDER BY hits DESC, url LIMIT 10
"""


def top_param_sets(logs: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent whole QueryParams texts, compared as stored."""
    counts = (
        logs.where(F.col("QueryParams").isNotNull())
        .groupBy(F.col("QueryParams").alias("query_params"))
        .agg(count_rows().alias("hits"))
    )
    return top_k(counts, k, [F.desc("hits"), F.asc("query_params")])


TOP_PARAM_SETS_SQL = """
SELECT "QueryParams" AS query_params, count(*) AS hits FROM access_log WHERE "QueryParams" IS NOT NULL
GROUP BY 1 ORDER BY hits DESC, query_params LIMIT 10
"""


def explode_params(logs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per decoded key of each row's QueryParams: ``parameter``, ``value``.

    NULL text, text that is not a JSON object, ``{}`` and JSON null values
    give nothing.  Compact and spaced spellings decode alike.
    """
    pairs = logs.select(*keep, F.explode(params_map(F.col("QueryParams"))).alias("parameter", "value"))
    return pairs.where(F.col("value").isNotNull())


def param_pair_counts(logs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows per decoded pair, and per ``keep``: ``parameter, value, hits``.

    Equal texts are counted first, so each different text is decoded once.
    """
    texts = logs.where(F.col("QueryParams").isNotNull()).groupBy(*keep, "QueryParams").agg(count_rows().alias("hits"))
    return explode_params(texts, keep=(*keep, "hits")).groupBy(*keep, "parameter", "value").agg(F.sum("hits").alias("hits"))


def top_param_pairs(logs: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent decoded (parameter, value) pairs."""
    counts = param_pair_counts(logs)
    return top_k(counts, k, [F.desc("hits"), F.asc("parameter"), F.asc("value")])


def top_error_paths_per_day(logs: DataFrame, k: int = 5) -> DataFrame:
    """For each UTC day, the k paths with the most error rows, ranked 1..k."""
    counts = (
        errors(logs)
        .where(F.col("Timestamp").isNotNull() & F.col("URL").isNotNull())
        .groupBy(utc_date(F.col("Timestamp")).alias("day"), url_path().alias("path"))
        .agg(count_rows().alias("errors"))
    )
    ranked = top_k_per_group(counts, ["day"], k, [F.desc("errors"), F.asc("path")])
    return ranked.select("day", F.col("rank").cast("int"), "path", "errors")


TOP_ERROR_PATHS_PER_DAY_SQL = f"""
SELECT day, CAST(rank AS INTEGER) AS rank, path, errors FROM (
  SELECT day, path, errors, row_number() OVER (PARTITION BY day ORDER BY errors DESC, path) AS rank FROM (
    SELECT {UTC_DAY_SQL} AS day, {PATH_SQL} AS path, count(*) AS errors FROM access_log
    WHERE {IS_ERROR_SQL} AND "Timestamp" IS NOT NULL AND "URL" IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 5
"""


def top_params_per_path(logs: DataFrame, k: int = 3) -> DataFrame:
    """For each URL path, its k most frequent decoded (parameter, value) pairs."""
    counts = param_pair_counts(logs.where(F.col("URL").isNotNull()).withColumn("path", url_path()), keep=("path",))
    ranked = top_k_per_group(counts, ["path"], k, [F.desc("hits"), F.asc("parameter"), F.asc("value")])
    return ranked.select("path", F.col("rank").cast("int"), "parameter", "value", "hits")


def param_key_stats(logs: DataFrame) -> DataFrame:
    """Per parameter name: rows using it and exact distinct decoded values ('' included)."""
    return (
        param_pair_counts(logs)
        .groupBy("parameter")
        .agg(F.sum("hits").alias("requests"), count_rows().alias("distinct_values"))
    )
