"""Exact response-size percentiles.

Sizes are integers that repeat a lot, so the job first counts each distinct
size per day, a mergeable aggregate that absorbs hot values.  These counts are
summed into buckets whose number doesn't grow with the data.  Running sums over
the buckets name the ones that hold the wanted ranks, and only their sizes are
sorted.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsmith.functions.time import utc_date
from logsmith.operators.reports import UTC_DAY_SQL

# Exact decimal fractions, so that ceil(p * n) has no floating-point error.
PERCENTILES = {"p50": Decimal("0.50"), "p95": Decimal("0.95"), "p99": Decimal("0.99")}
#: Sizes with the same number of binary digits and the same leading ones share a bucket.
LEADING_DIGITS = 12


def _bucket(size: Column) -> Column:
    """The smallest size of the bucket."""
    rest = F.greatest(F.length(F.bin(size)) - LEADING_DIGITS, F.lit(0))
    return F.call_function("shiftleft", F.call_function("shiftright", size, rest), rest)


def nearest_rank_percentiles(
    logs: DataFrame, group: str, group_expr, percentiles: dict[str, Decimal] = PERCENTILES
) -> DataFrame:
    """Nearest-rank percentiles of ResponseSize per group.

    The p-th percentile is the value at rank ceil(p * n), ranks from 1, over
    the group's non-NULL sizes sorted ascending, repeats kept.
    """
    sized = logs.where(F.col("ResponseSize").isNotNull())
    hist = sized.groupBy(group_expr.alias(group), F.col("ResponseSize").alias("size")).agg(
        F.count(F.lit(1)).alias("n")
    )
    hist = hist.withColumn("bucket", _bucket(F.col("size")))
    upto = F.sum("n").over(Window.partitionBy(group).orderBy("bucket"))
    total = F.sum("n").over(Window.partitionBy(group))
    buckets = hist.groupBy(group, "bucket").agg(F.sum("n").alias("n"))
    buckets = buckets.select(group, "bucket", "n", (upto - F.col("n")).alias("below"), total.alias("sized_requests"))
    ranks = [
        F.struct(F.lit(name).alias("name"), (F.ceil(F.lit(p) * F.col("sized_requests")) - F.col("below")).alias("rank"))
        for name, p in percentiles.items()
    ]
    wanted = buckets.select(group, "bucket", "n", "sized_requests", F.inline(F.array(*ranks))).where("rank between 1 and n")

    h, w = hist.alias("h"), wanted.alias("w")
    same = F.col(f"h.{group}").eqNullSafe(F.col(f"w.{group}")) & (F.col("h.bucket") == F.col("w.bucket"))
    within = h.join(w, same).select(f"h.{group}", "size", "h.n", "name", "rank", "sized_requests")
    reached = F.sum("n").over(Window.partitionBy(group, "name").orderBy("size"))
    found = within.withColumn("reached", reached).where("reached >= rank and reached - n < rank")
    picks = [F.max(F.when(F.col("name") == name, F.col("size"))).cast("bigint").alias(name) for name in percentiles]
    return found.groupBy(group).agg(F.max("sized_requests").cast("bigint").alias("sized_requests"), *picks)


def response_size_percentiles(logs: DataFrame) -> DataFrame:
    """Per UTC day: sized rows and the exact nearest-rank p50, p95 and p99."""
    timed = logs.where(F.col("Timestamp").isNotNull())
    return nearest_rank_percentiles(timed, "day", utc_date(F.col("Timestamp")))


RESPONSE_SIZE_PERCENTILES_SQL = f"""
WITH s AS (SELECT {UTC_DAY_SQL} AS day, "ResponseSize" AS size,
             row_number() OVER (PARTITION BY {UTC_DAY_SQL} ORDER BY "ResponseSize") AS rk,
             count(*) OVER (PARTITION BY {UTC_DAY_SQL}) AS n
           FROM access_log WHERE "Timestamp" IS NOT NULL AND "ResponseSize" IS NOT NULL)
SELECT day, max(n) AS sized_requests,
  max(size) FILTER (WHERE rk = CAST(ceil(0.50 * n) AS BIGINT)) AS p50,
  max(size) FILTER (WHERE rk = CAST(ceil(0.95 * n) AS BIGINT)) AS p95,
  max(size) FILTER (WHERE rk = CAST(ceil(0.99 * n) AS BIGINT)) AS p99
FROM s GROUP BY day
"""
