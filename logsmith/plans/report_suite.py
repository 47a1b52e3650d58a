"""The dashboard job: one read of the log store, then the ten fixed reports.

All ten reports are counts and sums over a handful of keys, so the store
is scanned once through a single grouping-sets aggregation (day, status,
URL, path, hour, second, parameter text).  Spark expands each row once per
key, pre-aggregates on every task and shuffles once.  The result holds one
row per distinct key, far smaller than the store; it is checkpointed and
every report is a cheap filter, roll-up or top-k over it.  The parameter
pairs report decodes each distinct parameter text once, weighted by its
count, instead of decoding every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsmith.functions.params import params_map
from logsmith.functions.predicates import is_error, url_path
from logsmith.functions.time import utc_date, utc_hour
from logsmith.operators.reports import _share
from logsmith.operators.topk import top_k
from logsmith.session import checkpoint_dir
from logsmith.sources.store import read_store

KEYS = ["day", "StatusCode", "URL", "path", "hour", "Timestamp", "QueryParams"]


def key_totals(logs: DataFrame) -> DataFrame:
    """Counts per key of each grouping set, in one scan and one shuffle.

    ``key`` names the grouping set a row belongs to; the other key columns
    of that row are NULL.
    """
    keyed = logs.select(
        utc_date(F.col("Timestamp")).alias("day"),
        "StatusCode",
        "URL",
        url_path().alias("path"),
        utc_hour(F.col("Timestamp")).alias("hour"),
        "Timestamp",
        "QueryParams",
        (F.col("StatusCode") == 200).alias("ok"),
        is_error().alias("err"),
        "ResponseSize",
    )
    sets = [[F.col(k)] for k in KEYS]
    totals = keyed.groupingSets(sets, *[F.col(k) for k in KEYS]).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("ok")).cast("bigint").alias("ok_n"),
        F.count_if(F.col("err")).cast("bigint").alias("err_n"),
        F.sum("ResponseSize").alias("size_sum"),
        F.count("ResponseSize").alias("size_n"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id has one bit per key, the first key the highest bit; the
    # single key present in a set is the one whose bit is 0.
    width = len(KEYS)
    which = F.lit(None).cast("string")
    for i, k in enumerate(KEYS):
        mask = ((1 << width) - 1) ^ (1 << (width - 1 - i))
        which = F.when(F.col("_gid") == mask, F.lit(k)).otherwise(which)
    return totals.withColumn("key", which).drop("_gid")


def reports_from_totals(t: DataFrame) -> dict[str, DataFrame]:
    """The ten reports, plus the parameter-pair reading of the last one."""

    def of(key):
        return t.where(F.col("key") == key).where(F.col(key).isNotNull())

    days, urls = of("day"), of("URL")
    errors_by_path = of("path").where(F.col("err_n") > 0).select("path", F.col("err_n").alias("errors"))
    params = of("QueryParams")
    pairs = (
        params.select(F.explode(params_map(F.col("QueryParams"))).alias("parameter", "value"), "n")
        .where(F.col("value").isNotNull())
        .groupBy("parameter", "value")
        .agg(F.sum("n").cast("bigint").alias("hits"))
    )
    return {
        "daily_success_counts": days.where(F.col("ok_n") > 0).select("day", F.col("ok_n").alias("requests")),
        "daily_error_rate": days.select("day", (F.col("err_n") / F.col("n")).cast("double").alias("error_rate")),
        "status_counts": of("StatusCode").select(F.col("StatusCode").alias("status_code"), F.col("n").alias("requests")),
        "top_error_urls": top_k(
            urls.where(F.col("err_n") > 0).select(F.col("URL").alias("url"), F.col("err_n").alias("errors")),
            15,
            [F.desc("errors"), F.asc("url")],
        ),
        "error_path_share": _share(errors_by_path, "errors"),
        "hourly_request_counts": of("hour").select("hour", F.col("n").alias("requests")),
        "traffic_volume": of("Timestamp")
        .where(F.col("size_n") > 0)
        .select(F.col("Timestamp").alias("ts"), F.col("size_sum").cast("bigint").alias("total_bytes")),
        "hourly_avg_response_size": of("hour").select(
            "hour", (F.col("size_sum") / F.col("size_n")).cast("double").alias("avg_bytes")
        ),
        "top_urls": top_k(urls.select(F.col("URL").alias("url"), F.col("n").alias("hits")), 10, [F.desc("hits"), F.asc("url")]),
        "top_param_sets": top_k(
            params.select(F.col("QueryParams").alias("query_params"), F.col("n").alias("hits")),
            10,
            [F.desc("hits"), F.asc("query_params")],
        ),
        "top_param_pairs": top_k(pairs, 10, [F.desc("hits"), F.asc("parameter"), F.asc("value")]),
    }


def run_report_suite(spark: SparkSession, store: DataFrame, out_dir: str) -> DataFrame:
    """Write every report as Parquet under ``out_dir/<report>``; return report names and row counts."""
    checkpoint_dir(spark)
    totals = key_totals(store).checkpoint(eager=True)
    written = []
    for name, report in reports_from_totals(totals).items():
        report.write.mode("error").parquet(f"{out_dir.rstrip('/')}/{name}")
        written.append((name, spark.read.parquet(f"{out_dir.rstrip('/')}/{name}").count()))
    return spark.createDataFrame(written, "report string, rows bigint")


def report_suite_from_store(spark: SparkSession, store_path: str, out_dir: str) -> DataFrame:
    """The dashboard job over a Parquet log store."""
    return run_report_suite(spark, read_store(spark, store_path), out_dir)
