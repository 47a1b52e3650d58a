"""Traffic reports over the log table: per day, hour, minute, method, status class."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsmith.functions.predicates import bytes_or_zero, count_errors, count_rows, status_class, url_path
from logsmith.functions.time import truncate_seconds, utc_date, utc_hour, utc_weekday
from logsmith.operators.reports import IS_ERROR_SQL, PATH_SQL, UTC_DAY_SQL, UTC_HOUR_SQL
from logsmith.operators.topk import top_k



def _timed(logs: DataFrame) -> DataFrame:
    return logs.where(F.col("Timestamp").isNotNull())


def daily_summary(logs: DataFrame) -> DataFrame:
    """Per UTC day: rows, errors, error rate, bytes, distinct clients and paths.

    The two distinct counts are exact; Spark plans them with an Expand so
    each distinct key is shuffled once, never collected into one group.
    """
    return (
        _timed(logs)
        .groupBy(utc_date(F.col("Timestamp")).alias("day"))
        .agg(
            count_rows().alias("requests"),
            count_errors().alias("errors"),
            bytes_or_zero().alias("bytes"),
            F.count_distinct("IPAddress").alias("clients"),
            F.count_distinct(url_path()).alias("paths"),
        )
        .select(
            "day",
            "requests",
            "errors",
            (F.col("errors") / F.col("requests")).cast("double").alias("error_rate"),
            "bytes",
            "clients",
            "paths",
        )
    )


DAILY_SUMMARY_SQL = f"""
SELECT {UTC_DAY_SQL} AS day, count(*) AS requests, count(*) FILTER (WHERE {IS_ERROR_SQL}) AS errors,
  CAST(count(*) FILTER (WHERE {IS_ERROR_SQL}) AS DOUBLE) / count(*) AS error_rate,
  CAST(coalesce(sum("ResponseSize"), 0) AS BIGINT) AS bytes,
  count(DISTINCT "IPAddress") AS clients, count(DISTINCT {PATH_SQL}) AS paths
FROM access_log WHERE "Timestamp" IS NOT NULL GROUP BY 1
"""


def daily_traffic_volume(logs: DataFrame) -> DataFrame:
    """Per UTC day: total bytes, rows with a size, and all rows."""
    return (
        _timed(logs)
        .groupBy(utc_date(F.col("Timestamp")).alias("day"))
        .agg(
            bytes_or_zero().alias("total_bytes"),
            F.count("ResponseSize").alias("sized_requests"),
            count_rows().alias("requests"),
        )
    )


DAILY_TRAFFIC_VOLUME_SQL = f"""
SELECT {UTC_DAY_SQL} AS day, CAST(coalesce(sum("ResponseSize"), 0) AS BIGINT) AS total_bytes,
  count("ResponseSize") AS sized_requests, count(*) AS requests
FROM access_log WHERE "Timestamp" IS NOT NULL GROUP BY 1
"""


def traffic_per_minute(logs: DataFrame) -> DataFrame:
    """Rows and bytes per UTC minute that has rows."""
    return (
        _timed(logs)
        .groupBy(truncate_seconds(F.col("Timestamp"), 60).alias("minute"))
        .agg(count_rows().alias("requests"), bytes_or_zero().alias("bytes"))
    )


TRAFFIC_PER_MINUTE_SQL = """
SELECT to_timestamp(floor(epoch("Timestamp") / 60) * 60) AS minute, count(*) AS requests,
  CAST(coalesce(sum("ResponseSize"), 0) AS BIGINT) AS bytes
FROM access_log WHERE "Timestamp" IS NOT NULL GROUP BY 1
"""


def busiest_seconds(logs: DataFrame, k: int = 10) -> DataFrame:
    """The k seconds with the most rows; ties go to the earlier second."""
    counts = _timed(logs).groupBy(F.col("Timestamp").alias("ts")).agg(count_rows().alias("requests"))
    return top_k(counts, k, [F.desc("requests"), F.asc("ts")])


BUSIEST_SECONDS_SQL = """
SELECT "Timestamp" AS ts, count(*) AS requests FROM access_log WHERE "Timestamp" IS NOT NULL
GROUP BY 1 ORDER BY requests DESC, ts LIMIT 10
"""


def status_class_by_day(logs: DataFrame) -> DataFrame:
    """Rows per UTC day and status class (2xx..5xx, else 'other')."""
    return (
        _timed(logs)
        .groupBy(utc_date(F.col("Timestamp")).alias("day"), status_class().alias("status_class"))
        .agg(count_rows().alias("requests"))
    )


STATUS_CLASS_BY_DAY_SQL = f"""
SELECT {UTC_DAY_SQL} AS day,
  CASE WHEN "StatusCode" BETWEEN 100 AND 599 THEN CAST("StatusCode" // 100 AS VARCHAR) || 'xx' ELSE 'other' END
    AS status_class,
  count(*) AS requests
FROM access_log WHERE "Timestamp" IS NOT NULL GROUP BY 1, 2
"""


def hourly_error_rate(logs: DataFrame) -> DataFrame:
    """Rows, errors and error rate per UTC hour of day, all dates pooled."""
    return (
        _timed(logs)
        .groupBy(utc_hour(F.col("Timestamp")).alias("hour"))
        .agg(count_rows().alias("requests"), count_errors().alias("errors"))
        .withColumn("error_rate", (F.col("errors") / F.col("requests")).cast("double"))
    )


HOURLY_ERROR_RATE_SQL = f"""
SELECT {UTC_HOUR_SQL} AS hour, count(*) AS requests, count(*) FILTER (WHERE {IS_ERROR_SQL}) AS errors,
  CAST(count(*) FILTER (WHERE {IS_ERROR_SQL}) AS DOUBLE) / count(*) AS error_rate
FROM access_log WHERE "Timestamp" IS NOT NULL GROUP BY 1
"""


def method_counts(logs: DataFrame) -> DataFrame:
    """Rows per request method, compared exactly (GET and get differ)."""
    return (
        logs.where(F.col("RequestMethod").isNotNull())
        .groupBy(F.col("RequestMethod").alias("method"))
        .agg(count_rows().alias("requests"))
    )


METHOD_COUNTS_SQL = """
SELECT "RequestMethod" AS method, count(*) AS requests FROM access_log
WHERE "RequestMethod" IS NOT NULL GROUP BY 1
"""


def error_rate_by_method(logs: DataFrame) -> DataFrame:
    """Rows, errors and error rate per request method."""
    return (
        logs.where(F.col("RequestMethod").isNotNull())
        .groupBy(F.col("RequestMethod").alias("method"))
        .agg(count_rows().alias("requests"), count_errors().alias("errors"))
        .withColumn("error_rate", (F.col("errors") / F.col("requests")).cast("double"))
    )


ERROR_RATE_BY_METHOD_SQL = f"""
SELECT "RequestMethod" AS method, count(*) AS requests, count(*) FILTER (WHERE {IS_ERROR_SQL}) AS errors,
  CAST(count(*) FILTER (WHERE {IS_ERROR_SQL}) AS DOUBLE) / count(*) AS error_rate
FROM access_log WHERE "RequestMethod" IS NOT NULL GROUP BY 1
"""


def status_by_hour(logs: DataFrame) -> DataFrame:
    """Rows per (UTC hour of day, status code), both non-NULL."""
    return (
        logs.where(F.col("Timestamp").isNotNull() & F.col("StatusCode").isNotNull())
        .groupBy(utc_hour(F.col("Timestamp")).alias("hour"), F.col("StatusCode").alias("status_code"))
        .agg(count_rows().alias("requests"))
    )


STATUS_BY_HOUR_SQL = f"""
SELECT {UTC_HOUR_SQL} AS hour, "StatusCode" AS status_code, count(*) AS requests FROM access_log
WHERE "Timestamp" IS NOT NULL AND "StatusCode" IS NOT NULL GROUP BY 1, 2
"""


def day_hour_heatmap(logs: DataFrame) -> DataFrame:
    """Rows per (ISO weekday, UTC hour) and the number of dates contributing."""
    return (
        _timed(logs)
        .groupBy(utc_weekday(F.col("Timestamp")).alias("weekday"), utc_hour(F.col("Timestamp")).alias("hour"))
        .agg(count_rows().alias("requests"), F.count_distinct(utc_date(F.col("Timestamp"))).alias("days"))
    )


DAY_HOUR_HEATMAP_SQL = f"""
SELECT CAST(isodow({UTC_DAY_SQL}) AS INTEGER) AS weekday, {UTC_HOUR_SQL} AS hour, count(*) AS requests,
  count(DISTINCT {UTC_DAY_SQL}) AS days
FROM access_log WHERE "Timestamp" IS NOT NULL GROUP BY 1, 2
"""


def error_rate_anomalies(logs: DataFrame, min_requests: int = 20, threshold: float = 3.0) -> DataFrame:
    """UTC clock hours whose error rate is ``threshold`` standard deviations off.

    Hours with at least ``min_requests`` rows are eligible; the mean and
    population standard deviation of their error rates come from a one-row
    aggregate that is broadcast to the hourly rows.
    """
    hourly = (
        _timed(logs)
        .groupBy(truncate_seconds(F.col("Timestamp"), 3600).alias("hour_start"))
        .agg(count_rows().alias("requests"), count_errors().alias("errors"))
        .where(F.col("requests") >= min_requests)
        .withColumn("error_rate", (F.col("errors") / F.col("requests")).cast("double"))
    )
    stats = hourly.agg(F.avg("error_rate").alias("_m"), F.stddev_pop("error_rate").alias("_s"))
    z = (F.col("error_rate") - F.col("_m")) / F.col("_s")
    return (
        hourly.crossJoin(F.broadcast(stats))
        .where((F.col("_s") > 0) & (F.abs(F.col("error_rate") - F.col("_m")) >= threshold * F.col("_s")))
        .select("hour_start", "requests", "errors", "error_rate", z.alias("z"))
    )


ERROR_RATE_ANOMALIES_SQL = f"""
WITH h AS (
  SELECT to_timestamp(floor(epoch("Timestamp") / 3600) * 3600) AS hour_start, count(*) AS requests,
    count(*) FILTER (WHERE {IS_ERROR_SQL}) AS errors
  FROM access_log WHERE "Timestamp" IS NOT NULL GROUP BY 1 HAVING count(*) >= 20),
r AS (SELECT *, CAST(errors AS DOUBLE) / requests AS error_rate FROM h),
s AS (SELECT avg(error_rate) AS m, stddev_pop(error_rate) AS sd FROM r)
SELECT hour_start, requests, errors, error_rate, (error_rate - m) / sd AS z FROM r, s
WHERE sd > 0 AND abs(error_rate - m) >= 3 * sd
"""


def response_size_histogram(logs: DataFrame) -> DataFrame:
    """Rows and bytes per power-of-two size bucket.

    ``bucket_low`` is the largest power of two not above the size, taken
    from the bit length of its binary form; 0 for size 0, -1 for negatives.
    """
    size = F.col("ResponseSize")
    low = (
        F.when(size < 0, F.lit(-1).cast("bigint"))
        .when(size == 0, F.lit(0).cast("bigint"))
        .otherwise(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.length(F.bin(size)) - 1))
    )
    return (
        logs.where(size.isNotNull())
        .groupBy(low.alias("bucket_low"))
        .agg(count_rows().alias("requests"), F.sum(size).cast("bigint").alias("bytes"))
    )


RESPONSE_SIZE_HISTOGRAM_SQL = """
SELECT CASE WHEN "ResponseSize" < 0 THEN -1 WHEN "ResponseSize" = 0 THEN 0
  ELSE CAST(1 AS BIGINT) << (length(bin("ResponseSize")) - 1) END AS bucket_low,
  count(*) AS requests, CAST(sum("ResponseSize") AS BIGINT) AS bytes
FROM access_log WHERE "ResponseSize" IS NOT NULL GROUP BY 1
"""


def path_error_rates(logs: DataFrame) -> DataFrame:
    """Per URL path, any status: rows, error rows and error rate, to find failing pages."""
    return (
        logs.where(F.col("URL").isNotNull())
        .groupBy(url_path().alias("path"))
        .agg(count_rows().alias("requests"), count_errors().alias("errors"))
        .withColumn("error_rate", (F.col("errors") / F.col("requests")).cast("double"))
    )


PATH_ERROR_RATES_SQL = f"""
SELECT {PATH_SQL} AS path, count(*) AS requests, count(*) FILTER (WHERE {IS_ERROR_SQL}) AS errors,
  CAST(count(*) FILTER (WHERE {IS_ERROR_SQL}) AS DOUBLE) / count(*) AS error_rate
FROM access_log WHERE "URL" IS NOT NULL GROUP BY 1
"""


def hourly_status_class_bytes(logs: DataFrame) -> DataFrame:
    """Rows and bytes per UTC hour of day and status class, for capacity planning."""
    return (
        _timed(logs)
        .groupBy(utc_hour(F.col("Timestamp")).alias("hour"), status_class().alias("status_class"))
        .agg(count_rows().alias("requests"), bytes_or_zero().alias("bytes"))
    )


HOURLY_STATUS_CLASS_BYTES_SQL = f"""
SELECT {UTC_HOUR_SQL} AS hour,
  CASE WHEN "StatusCode" BETWEEN 100 AND 599 THEN CAST("StatusCode" // 100 AS VARCHAR) || 'xx' ELSE 'other' END
    AS status_class,
  count(*) AS requests, CAST(coalesce(sum("ResponseSize"), 0) AS BIGINT) AS bytes
FROM access_log WHERE "Timestamp" IS NOT NULL GROUP BY 1, 2
"""
