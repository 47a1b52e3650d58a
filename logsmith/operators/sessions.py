"""Sessions: a client's requests split at gaps longer than 30 minutes.

A window over each client address ordered by time is the textbook way to
sessionise, but it puts every row of one address into one task, and a
crawler can hold a large share of all rows.  Sessions are therefore built
in two levels:

1. Rows are aggregated per (address, time bucket).  A bucket is no wider than
   the allowed gap, so its requests always belong to one session and need no
   sorting; a crawler's rows shrink in every task before the shuffle.
2. The buckets are stitched per address: one continues the session of the
   bucket before it when its first request is at most the gap after that
   bucket's last request.  This window is bounded by the time span, not by
   the number of requests.

Only path transitions need the order of single rows.  They sort the requests
of one address in one minute, never all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsmith.functions.predicates import count_rows, is_error, url_path
from logsmith.functions.time import utc_date

GAP_SECONDS = 1800
BUCKET_SECONDS = 900
ORDERED_BUCKET_SECONDS = 60


def _requests(logs: DataFrame, gap_seconds: int, bucket_seconds: int) -> DataFrame:
    """Rows with an address and a time: ip, bucket, sec (epoch seconds), URL, path, StatusCode, ResponseSize.

    Buckets wider than the gap are narrowed to it.
    """
    sec = F.unix_seconds("Timestamp")
    return logs.where(F.col("IPAddress").isNotNull() & F.col("Timestamp").isNotNull()).select(
        F.col("IPAddress").alias("ip"),
        F.floor(sec / min(bucket_seconds, gap_seconds)).alias("bucket"),
        sec.alias("sec"),
        "URL",
        url_path().alias("path"),
        "StatusCode",
        "ResponseSize",
    )


def _stitched(requests: DataFrame, gap_seconds: int, *measures: Column) -> DataFrame:
    """One row per client and bucket: ip, bucket, start, end, the measures, whether it opens a session, and session_start."""
    buckets = requests.groupBy("ip", "bucket").agg(F.min("sec").alias("start"), F.max("sec").alias("end"), *measures)
    by_time = Window.partitionBy("ip").orderBy("bucket")
    before = F.lag("end").over(by_time)
    buckets = buckets.withColumn("opens", before.isNull() | (F.col("start") - before > gap_seconds))
    start = F.last(F.when(F.col("opens"), F.col("start")), ignorenulls=True)
    return buckets.withColumn("session_start", start.over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))


def client_sessions(
    logs: DataFrame, gap_seconds: int = GAP_SECONDS, bucket_seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """One row per session: ip, start, end, requests, errors, bytes, distinct paths.

    The session of each bucket comes from a narrow scan of addresses and
    times; the measures are summed per path on the way to the distinct paths.
    """
    requests = _requests(logs, gap_seconds, bucket_seconds)
    owner = _stitched(requests, gap_seconds).select("ip", "bucket", "session_start")
    by_path = requests.groupBy("ip", "bucket", "path").agg(
        F.max("sec").alias("end"),
        count_rows().alias("requests"),
        F.count_if(is_error()).alias("errors"),
        F.sum("ResponseSize").alias("bytes"),
    )
    totals = [F.max("end").alias("end"), *(F.sum(c).alias(c) for c in ("requests", "errors", "bytes"))]
    sessions = by_path.join(owner, ["ip", "bucket"]).groupBy("ip", "session_start", "path").agg(*totals)
    sessions = sessions.groupBy("ip", "session_start").agg(*totals, F.count("path").alias("paths"))
    return sessions.select(
        "ip",
        F.timestamp_seconds("session_start").alias("session_start"),
        F.timestamp_seconds("end").alias("session_end"),
        F.col("requests").cast("bigint").alias("requests"),
        F.col("errors").cast("bigint").alias("errors"),
        F.coalesce(F.col("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        F.col("paths").cast("bigint").alias("paths"),
    )


CLIENT_SESSIONS_SQL = """
WITH r AS (
  SELECT "IPAddress" AS ip, epoch("Timestamp") AS sec, "URL", split_part("URL", '?', 1) AS path,
    "StatusCode", "ResponseSize"
  FROM access_log WHERE "IPAddress" IS NOT NULL AND "Timestamp" IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(sec) OVER (PARTITION BY ip ORDER BY sec) IS NULL
                       OR sec - lag(sec) OVER (PARTITION BY ip ORDER BY sec) > 1800 THEN 1 ELSE 0 END AS s FROM r),
n AS (SELECT *, sum(s) OVER (PARTITION BY ip ORDER BY sec ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT ip, to_timestamp(min(sec)) AS session_start, to_timestamp(max(sec)) AS session_end, count(*) AS requests,
  count(*) FILTER (WHERE "StatusCode" IS DISTINCT FROM 200) AS errors,
  CAST(coalesce(sum("ResponseSize"), 0) AS BIGINT) AS bytes, count(DISTINCT path) AS paths
FROM n GROUP BY ip, sid
"""


def session_daily_summary(
    logs: DataFrame, gap_seconds: int = GAP_SECONDS, bucket_seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """Per UTC day of session start: sessions, mean requests, mean length, one-request sessions."""
    buckets = _stitched(_requests(logs, gap_seconds, bucket_seconds), gap_seconds, count_rows().alias("requests"))
    sessions = buckets.groupBy("ip", "session_start").agg(F.max("end").alias("end"), F.sum("requests").alias("requests"))
    return sessions.groupBy(utc_date(F.timestamp_seconds("session_start")).alias("day")).agg(
        count_rows().alias("sessions"),
        F.avg("requests").cast("double").alias("avg_requests"),
        F.avg(F.col("end") - F.col("session_start")).cast("double").alias("avg_duration_seconds"),
        F.count_if(F.col("requests") == 1).cast("bigint").alias("single_request_sessions"),
    )


def path_transitions(
    logs: DataFrame, gap_seconds: int = GAP_SECONDS, bucket_seconds: int = ORDERED_BUCKET_SECONDS
) -> DataFrame:
    """How often a session goes from one path to the next, self transitions included.

    Requests follow each other by time, then path, then URL.  Pairs inside a
    bucket come from a window over its rows; a pair that straddles two buckets
    of one session is the last row of one and the first row of the next.
    """
    requests = _requests(logs, gap_seconds, bucket_seconds)
    by_row = Window.partitionBy("ip", "bucket").orderBy("sec", "path", "URL")
    rows = requests.select("path", "URL", F.lead("path").over(by_row).alias("next_path"), F.lead("URL").over(by_row).alias("next_url"))
    inside = rows.where(F.col("URL").isNotNull() & F.col("next_url").isNotNull()).select(
        F.col("path").alias("from_path"), F.col("next_path").alias("to_path")
    )
    row = F.struct("sec", "path", "URL")
    buckets = _stitched(requests, gap_seconds, F.min(row).alias("first_row"), F.max(row).alias("last_row"))
    buckets = buckets.withColumn("before", F.lag("last_row").over(Window.partitionBy("ip").orderBy("bucket")))
    across = buckets.where(~F.col("opens") & F.col("before.URL").isNotNull() & F.col("first_row.URL").isNotNull()).select(
        F.col("before.path").alias("from_path"), F.col("first_row.path").alias("to_path")
    )
    return inside.unionByName(across).groupBy("from_path", "to_path").agg(count_rows().alias("transitions"))


PATH_TRANSITIONS_SQL = """
WITH r AS (
  SELECT "IPAddress" AS ip, epoch("Timestamp") AS sec, "URL" AS url, split_part("URL", '?', 1) AS path
  FROM access_log WHERE "IPAddress" IS NOT NULL AND "Timestamp" IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(sec) OVER (PARTITION BY ip ORDER BY sec) IS NULL
                       OR sec - lag(sec) OVER (PARTITION BY ip ORDER BY sec) > 1800 THEN 1 ELSE 0 END AS s FROM r),
n AS (SELECT *, sum(s) OVER (PARTITION BY ip ORDER BY sec ROWS UNBOUNDED PRECEDING) AS sid FROM g),
o AS (SELECT *, lead(path) OVER w AS next_path, lead(url) OVER w AS next_url FROM n
      WINDOW w AS (PARTITION BY ip, sid ORDER BY sec, path NULLS FIRST, url NULLS FIRST))
SELECT path AS from_path, next_path AS to_path, count(*) AS transitions FROM o
WHERE url IS NOT NULL AND next_url IS NOT NULL GROUP BY 1, 2
"""


def session_entry_exit_paths(logs: DataFrame, gap_seconds: int = GAP_SECONDS, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Per path: sessions whose first request is there, and sessions whose last one is.

    Requests follow each other by time, then path, NULL first.  A session that
    begins or ends with a NULL URL has no entry or no exit.
    """
    row = F.struct("sec", "path")
    buckets = _stitched(_requests(logs, gap_seconds, bucket_seconds), gap_seconds, F.min(row).alias("first_row"), F.max(row).alias("last_row"))
    sessions = buckets.groupBy("ip", "session_start").agg(F.min("first_row").alias("entry"), F.max("last_row").alias("exit"))
    end = lambda path, entries, exits: F.struct(F.col(path).alias("path"), F.lit(entries).alias("entries"), F.lit(exits).alias("exits"))
    ends = sessions.select(F.inline(F.array(end("entry.path", 1, 0), end("exit.path", 0, 1)))).where(F.col("path").isNotNull())
    return ends.groupBy("path").agg(F.sum("entries").alias("entries"), F.sum("exits").alias("exits"))


SESSION_ENTRY_EXIT_PATHS_SQL = """
WITH r AS (
  SELECT "IPAddress" AS ip, epoch("Timestamp") AS sec, split_part("URL", '?', 1) AS path
  FROM access_log WHERE "IPAddress" IS NOT NULL AND "Timestamp" IS NOT NULL),
o AS (SELECT *, sec - lag(sec) OVER (PARTITION BY ip ORDER BY sec) AS pause FROM r),
n AS (SELECT *, count(*) FILTER (WHERE pause > 1800) OVER (PARTITION BY ip ORDER BY sec) AS sid FROM o),
e AS (SELECT *, row_number() OVER (PARTITION BY ip, sid ORDER BY sec, path NULLS FIRST) AS place,
        count(*) OVER (PARTITION BY ip, sid) AS requests FROM n)
SELECT path, count(*) FILTER (WHERE place = 1) AS entries, count(*) FILTER (WHERE place = requests) AS exits
FROM e WHERE path IS NOT NULL AND place IN (1, requests) GROUP BY 1
"""


def bounce_paths(logs: DataFrame, gap_seconds: int = GAP_SECONDS, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Per entry path: sessions starting there and those with a single request."""
    first = F.min(F.struct("sec", "path", "URL")).alias("first_row")
    buckets = _stitched(_requests(logs, gap_seconds, bucket_seconds), gap_seconds, count_rows().alias("requests"), first)
    sessions = buckets.groupBy("ip", "session_start").agg(F.sum("requests").alias("requests"), F.min("first_row").alias("entry"))
    return (
        sessions.where(F.col("entry.URL").isNotNull())
        .groupBy(F.col("entry.path").alias("path"))
        .agg(count_rows().alias("sessions"), F.count_if(F.col("requests") == 1).cast("bigint").alias("bounces"))
        .withColumn("bounce_rate", (F.col("bounces") / F.col("sessions")).cast("double"))
    )
