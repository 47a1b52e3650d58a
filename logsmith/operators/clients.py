"""Client-address reports: activity, distinct counts, subnets, crawlers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsmith.functions.predicates import bytes_or_zero, count_errors, count_rows, is_valid_ipv4
from logsmith.functions.time import utc_date
from logsmith.operators.reports import IS_ERROR_SQL, UTC_DAY_SQL
from logsmith.operators.topk import top_k



def _addressed(logs: DataFrame) -> DataFrame:
    return logs.where(F.col("IPAddress").isNotNull())


def client_activity(logs: DataFrame) -> DataFrame:
    """Per address: first and last request, rows, active UTC days, errors, bytes.

    All measures are mergeable aggregates, so a crawler holding a large share
    of the rows is pre-aggregated on every task before the shuffle.
    """
    return (
        _addressed(logs)
        .groupBy(F.col("IPAddress").alias("ip"))
        .agg(
            F.min("Timestamp").alias("first_seen"),
            F.max("Timestamp").alias("last_seen"),
            count_rows().alias("requests"),
            F.count_distinct(utc_date(F.col("Timestamp"))).alias("active_days"),
            count_errors().alias("errors"),
            bytes_or_zero().alias("bytes"),
        )
    )


CLIENT_ACTIVITY_SQL = f"""
SELECT "IPAddress" AS ip, min("Timestamp") AS first_seen, max("Timestamp") AS last_seen, count(*) AS requests,
  count(DISTINCT {UTC_DAY_SQL}) AS active_days, count(*) FILTER (WHERE {IS_ERROR_SQL}) AS errors,
  CAST(coalesce(sum("ResponseSize"), 0) AS BIGINT) AS bytes
FROM access_log WHERE "IPAddress" IS NOT NULL GROUP BY 1
"""


def top_client_addresses(logs: DataFrame, k: int = 10) -> DataFrame:
    """The k addresses with the most rows; ties go to the smaller address."""
    counts = (
        _addressed(logs)
        .groupBy(F.col("IPAddress").alias("ip"))
        .agg(count_rows().alias("requests"), count_errors().alias("errors"), bytes_or_zero().alias("bytes"))
    )
    return top_k(counts, k, [F.desc("requests"), F.asc("ip")])


TOP_CLIENT_ADDRESSES_SQL = f"""
SELECT "IPAddress" AS ip, count(*) AS requests, count(*) FILTER (WHERE {IS_ERROR_SQL}) AS errors,
  CAST(coalesce(sum("ResponseSize"), 0) AS BIGINT) AS bytes
FROM access_log WHERE "IPAddress" IS NOT NULL GROUP BY 1 ORDER BY requests DESC, ip LIMIT 10
"""


def distinct_clients_per_day(logs: DataFrame) -> DataFrame:
    """Per UTC day: exact distinct addresses and all rows."""
    return (
        logs.where(F.col("Timestamp").isNotNull())
        .groupBy(utc_date(F.col("Timestamp")).alias("day"))
        .agg(F.count_distinct("IPAddress").alias("clients"), count_rows().alias("requests"))
    )


DISTINCT_CLIENTS_PER_DAY_SQL = f"""
SELECT {UTC_DAY_SQL} AS day, count(DISTINCT "IPAddress") AS clients, count(*) AS requests
FROM access_log WHERE "Timestamp" IS NOT NULL GROUP BY 1
"""


def new_vs_returning_clients(logs: DataFrame) -> DataFrame:
    """Per UTC day: addresses seen for the first time, and those seen before.

    Works on distinct (address, day) pairs: each address's first day is a
    grouped minimum, joined back on the address.  Both sides are keyed by
    address, so the join is a co-partitioned sort-merge or hash join.
    """
    days = (
        logs.where(F.col("IPAddress").isNotNull() & F.col("Timestamp").isNotNull())
        .select(F.col("IPAddress").alias("ip"), utc_date(F.col("Timestamp")).alias("day"))
        .distinct()
    )
    first = days.groupBy("ip").agg(F.min("day").alias("first_day"))
    return (
        days.join(first, "ip")
        .groupBy("day")
        .agg(
            F.count_if(F.col("day") == F.col("first_day")).cast("bigint").alias("new_clients"),
            F.count_if(F.col("day") > F.col("first_day")).cast("bigint").alias("returning_clients"),
        )
    )


NEW_VS_RETURNING_CLIENTS_SQL = f"""
WITH d AS (SELECT DISTINCT "IPAddress" AS ip, {UTC_DAY_SQL} AS day FROM access_log
           WHERE "IPAddress" IS NOT NULL AND "Timestamp" IS NOT NULL),
f AS (SELECT ip, min(day) AS first_day FROM d GROUP BY ip)
SELECT day, count(*) FILTER (WHERE day = first_day) AS new_clients,
  count(*) FILTER (WHERE day > first_day) AS returning_clients
FROM d JOIN f USING (ip) GROUP BY day
"""


def subnet_traffic(logs: DataFrame) -> DataFrame:
    """Rows, distinct addresses and bytes per /24 of valid dotted quads."""
    valid = logs.where(is_valid_ipv4("IPAddress"))
    subnet = F.concat(F.substring_index(F.col("IPAddress"), ".", 3), F.lit(".0/24"))
    return valid.groupBy(subnet.alias("subnet")).agg(
        count_rows().alias("requests"), F.count_distinct("IPAddress").alias("clients"), bytes_or_zero().alias("bytes")
    )


def dominant_clients_per_day(logs: DataFrame, min_share: float = 0.05) -> DataFrame:
    """(day, address) pairs whose rows are at least ``min_share`` of the day's rows."""
    timed = logs.where(F.col("Timestamp").isNotNull()).withColumn("day", utc_date(F.col("Timestamp")))
    per_ip = timed.where(F.col("IPAddress").isNotNull()).groupBy("day", F.col("IPAddress").alias("ip")).agg(
        count_rows().alias("requests")
    )
    totals = timed.groupBy("day").agg(count_rows().alias("_total"))
    # One row per day: small, keyed by day; Spark chooses broadcast when it fits.
    return (
        per_ip.join(totals, "day")
        .where(F.col("requests") >= min_share * F.col("_total"))
        .select("day", "ip", "requests", (F.col("requests") / F.col("_total")).cast("double").alias("share"))
    )


DOMINANT_CLIENTS_PER_DAY_SQL = f"""
WITH t AS (SELECT {UTC_DAY_SQL} AS day, "IPAddress" AS ip FROM access_log WHERE "Timestamp" IS NOT NULL),
tot AS (SELECT day, count(*) AS total FROM t GROUP BY day),
per AS (SELECT day, ip, count(*) AS requests FROM t WHERE ip IS NOT NULL GROUP BY day, ip)
SELECT day, ip, requests, CAST(requests AS DOUBLE) / total AS share FROM per JOIN tot USING (day)
WHERE requests >= 0.05 * total
"""


def invalid_address_report(logs: DataFrame) -> DataFrame:
    """Non-NULL addresses that are not valid dotted quads, with their rows."""
    return (
        _addressed(logs)
        .where(~is_valid_ipv4("IPAddress"))
        .groupBy(F.col("IPAddress").alias("ip"))
        .agg(count_rows().alias("requests"))
    )


