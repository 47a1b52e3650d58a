"""How far clients get towards a purchase, and which advertising source brought the buyers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsmith.functions.params import may_hold, params_map
from logsmith.functions.predicates import count_rows, url_path

STEPS = ("/products/", "/cart", "/checkout")
GOAL = "/checkout"
SOURCE_PARAMETER = "utm_source"
CREDIT_DAYS = 7
BUCKET_SECONDS = 3600


def _at_page(page: str) -> Column:
    """Whether a row's path is ``page``, or lies below it where ``page`` ends in '/'."""
    return url_path().startswith(page) if page.endswith("/") else url_path() == page


def goal_funnel(logs: DataFrame, steps: tuple[str, ...] = STEPS) -> DataFrame:
    """Clients that reach each step after the steps before it: ``step, page, clients``.

    A client reaches a step at its first successful request for it that isn't
    earlier than when it reached the step before.
    """
    found = logs.where((F.col("StatusCode") == 200) & F.col("IPAddress").isNotNull() & F.col("Timestamp").isNotNull() & F.col("URL").isNotNull())
    reached, counts = None, []
    for step, page in enumerate(steps, 1):
        here = found.where(_at_page(page)).select(F.col("IPAddress").alias("ip"), F.col("Timestamp").alias("at"))
        if reached is not None:
            here = here.join(reached.withColumnRenamed("at", "since"), "ip").where("at >= since")
        reached = here.groupBy("ip").agg(F.min("at").alias("at"))
        counts.append(reached.agg(F.lit(step).alias("step"), F.lit(page).alias("page"), count_rows().alias("clients")))
    return reduce(DataFrame.unionAll, counts)


GOAL_FUNNEL_SQL = """
WITH r AS (
  SELECT "IPAddress" AS ip, "Timestamp" AS t, split_part("URL", '?', 1) AS path FROM access_log
  WHERE "StatusCode" = 200 AND "IPAddress" IS NOT NULL AND "Timestamp" IS NOT NULL AND "URL" IS NOT NULL),
a AS (SELECT ip, min(t) AS t FROM r WHERE path LIKE '/products/%' GROUP BY 1),
b AS (SELECT r.ip, min(r.t) AS t FROM r JOIN a ON r.ip = a.ip AND r.t >= a.t WHERE path = '/cart' GROUP BY 1),
c AS (SELECT r.ip, min(r.t) AS t FROM r JOIN b ON r.ip = b.ip AND r.t >= b.t WHERE path = '/checkout' GROUP BY 1)
SELECT 1 AS step, '/products/' AS page, count(*) AS clients FROM a
UNION ALL SELECT 2, '/cart', count(*) FROM b UNION ALL SELECT 3, '/checkout', count(*) FROM c
"""


def conversions_by_source(logs: DataFrame, goal: str = GOAL, parameter: str = SOURCE_PARAMETER, days: int = CREDIT_DAYS) -> DataFrame:
    """Clicks of each advertising source and the conversions credited to it: ``source, clicks, conversions``.

    A conversion is a successful request for ``goal``.  The client's latest
    click of the ``days`` before gets the credit, and of clicks at one time the
    smallest source; conversions without one have a NULL source.

    The latest click is looked up within each client's hour, and carried from
    hour to hour over one row each, so a busy client is split by time.
    """
    text = F.when(may_hold("QueryParams", parameter), F.col("QueryParams"))
    found = logs.where(F.col("IPAddress").isNotNull() & F.col("Timestamp").isNotNull()).select(
        F.col("IPAddress").alias("ip"), F.col("Timestamp").alias("at"), F.floor(F.unix_seconds("Timestamp") / BUCKET_SECONDS).alias("bucket"),
        F.nullif(F.try_element_at(params_map(text), F.lit(parameter)), F.lit("")).alias("source"),
        F.coalesce((F.col("StatusCode") == 200) & (url_path() == goal), F.lit(False)).alias("converts"),
    )
    clicks = found.where("source is not null").groupBy("source").agg(count_rows().alias("clicks"), F.lit(0).cast("long").alias("conversions"))

    moments = found.where("source is not null or converts").groupBy("ip", "bucket", "at").agg(F.min("source").alias("source"), F.count_if("converts").alias("conversions"))
    click = F.when(F.col("source").isNotNull(), F.struct("at", "source"))
    by_time = Window.partitionBy("ip", "bucket").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = moments.withColumn("click", F.last(click, ignorenulls=True).over(by_time)).where("conversions > 0")
    by_bucket = Window.partitionBy("ip").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = moments.groupBy("ip", "bucket").agg(F.max(click).alias("last")).select("ip", "bucket", F.last("last", ignorenulls=True).over(by_bucket).alias("earlier"))
    credited = inside.join(earlier, ["ip", "bucket"]).withColumn("click", F.coalesce("click", "earlier"))
    recent = F.unix_micros("at") - F.unix_micros("click.at") <= days * 86_400_000_000
    credited = credited.select(F.when(recent, F.col("click.source")).alias("source"), F.lit(0).cast("long").alias("clicks"), "conversions")
    return clicks.unionByName(credited).groupBy("source").agg(F.sum("clicks").alias("clicks"), F.sum("conversions").alias("conversions"))
