"""Approximate reports: distinct counts, quantiles, heavy hitters, cardinalities.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and
quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``);
both merge per-task sketches, so no group is ever collected whole.

Heavy hitters use frequent-items sketches, which track a fixed number of URLs.
Tasks share a fixed number of sketches, and these are merged at the end, so
the last step stays the same size however large the input is.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsmith.functions.predicates import count_rows
from logsmith.functions.time import utc_date, utc_hour
from logsmith.operators.reports import explode_params

# Relative standard deviation asked of HyperLogLog++; 1% keeps a 5% error
# bound five deviations away.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: the rank error is at most n / 10000.
QUANTILE_ACCURACY = 10000
# Sketches of frequent URLs that are merged in the last step.
SKETCH_GROUPS = 256


def approx_distinct_clients_per_day(logs: DataFrame) -> DataFrame:
    return (
        logs.where(F.col("Timestamp").isNotNull())
        .groupBy(utc_date(F.col("Timestamp")).alias("day"))
        .agg(F.approx_count_distinct("IPAddress", DISTINCT_RSD).cast("bigint").alias("clients"))
    )


def approx_size_quantiles(logs: DataFrame) -> DataFrame:
    """Per UTC hour of day: sized rows (exact) and approximate p50, p90, p99."""
    q = F.percentile_approx("ResponseSize", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        logs.where(F.col("Timestamp").isNotNull() & F.col("ResponseSize").isNotNull())
        .groupBy(utc_hour(F.col("Timestamp")).alias("hour"))
        .agg(count_rows().alias("sized_requests"), q.alias("_q"))
        .select(
            "hour",
            "sized_requests",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
            F.col("_q")[2].cast("bigint").alias("p99"),
        )
    )


def approx_heavy_urls(logs: DataFrame, share: float = 0.01, epsilon: float = 0.001) -> DataFrame:
    """URLs with at least ``share`` of all rows, with counts at most ``epsilon`` of all rows too high.

    That includes every URL at or above ``share`` and none below it by more
    than ``epsilon``.
    """
    tracked, most = math.ceil(4 / epsilon), math.ceil(1 / (share - epsilon))
    urls = logs.where(F.col("URL").isNotNull()).select("URL", (F.spark_partition_id() % SKETCH_GROUPS).alias("part"))
    parts = urls.groupBy("part").agg(F.expr(f"approx_top_k_accumulate(URL, {tracked})").alias("sketch"), count_rows().alias("rows"))
    whole = parts.agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"), F.sum("rows").alias("rows"))
    found = whole.select("rows", F.expr(f"inline(approx_top_k_estimate(sketch, {most}))").alias("url", "hits"))
    return found.where(F.col("hits") >= share * F.col("rows")).select("url", F.col("hits").cast("bigint").alias("hits"))


def approx_param_value_cardinality(logs: DataFrame) -> DataFrame:
    """Per parameter name: rows using it (exact) and approximate distinct values.

    Equal texts are counted first, so each different text is decoded once.
    """
    texts = logs.where(F.col("QueryParams").isNotNull()).groupBy("QueryParams").agg(count_rows().alias("hits"))
    return (
        explode_params(texts, keep=("hits",))
        .groupBy("parameter")
        .agg(
            F.sum("hits").alias("requests"),
            F.approx_count_distinct("value", DISTINCT_RSD).cast("bigint").alias("distinct_values"),
        )
    )
