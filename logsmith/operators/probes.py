"""Clients that try many different missing pages in a short time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsmith.functions.predicates import url_path

SPAN_SECONDS = 600


def missing_path_probes(logs: DataFrame, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """Per client, the most different missing paths (status 404) within a span: ``ip, peak_paths, peak_start``.

    A span starts at one of the client's requests and ends just before
    ``span_seconds`` later; ``peak_start`` is the earliest one with the most paths.

    A request for a path is the path's first within a span if the span starts
    after the path's request before it.  So each request counts for an unbroken
    run of span starts, and the distinct paths of every span come from one
    running sum.  Starts are worked on in buckets as long as a span, and each
    bucket sees its own requests and those of the next one: a busy client is
    split by time.
    """
    span = span_seconds * 1_000_000
    found = logs.where((F.col("StatusCode") == 404) & F.col("IPAddress").isNotNull() & F.col("Timestamp").isNotNull() & F.col("URL").isNotNull())
    found = found.select(F.col("IPAddress").alias("ip"), url_path().alias("path"), F.unix_micros("Timestamp").alias("at")).distinct()
    own = F.floor(F.col("at") / span)
    shared = found.select("*", own.alias("own"), F.explode(F.array(own, own - 1)).alias("bucket"))
    shared = shared.withColumn("before", F.lag("at").over(Window.partitionBy("ip", "bucket", "path").orderBy("at")))
    first = F.greatest(F.col("at") - span, "before") + 1  # spans that start from here up to ``at`` count the request
    change = lambda at, by, start: F.struct(at.alias("at"), F.lit(by).alias("change"), start.alias("start"))
    no = F.lit(False)
    changes = shared.select("ip", "bucket", F.inline(F.array(change(first, 1, no), change(F.col("at") + 1, -1, no), change(F.col("at"), 0, F.col("own") == F.col("bucket")))))
    changes = changes.groupBy("ip", "bucket", "at").agg(F.sum("change").alias("change"), F.max("start").alias("start"))
    paths = F.sum("change").over(Window.partitionBy("ip", "bucket").orderBy("at"))
    spans = changes.withColumn("paths", paths).where("start")
    best = spans.groupBy("ip").agg(F.max(F.struct("paths", (-F.col("at")).alias("earlier"))).alias("best"))
    return best.select("ip", F.col("best.paths").alias("peak_paths"), F.timestamp_micros(-F.col("best.earlier")).alias("peak_start"))


MISSING_PATH_PROBES_SQL = """
WITH r AS (
  SELECT DISTINCT "IPAddress" AS ip, "Timestamp" AS t, split_part("URL", '?', 1) AS path FROM access_log
  WHERE "StatusCode" = 404 AND "IPAddress" IS NOT NULL AND "Timestamp" IS NOT NULL AND "URL" IS NOT NULL),
s AS (
  SELECT a.ip, a.t, count(DISTINCT b.path) AS paths FROM (SELECT DISTINCT ip, t FROM r) a
  JOIN r b ON a.ip = b.ip AND b.t >= a.t AND b.t < a.t + INTERVAL 10 MINUTE GROUP BY 1, 2)
SELECT ip, max(paths) AS peak_paths, arg_min(t, (-paths, t)) AS peak_start FROM s GROUP BY 1
"""
