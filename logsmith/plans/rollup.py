"""The dashboard's saved daily figures, kept current without computing every day again.

A refresh adds the figures of the days that changed as new rows with a higher
version; readers take the latest version of each day.  So saved files are never
touched, a refresh that breaks off changes nothing, and each one adds a few
rows at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsmith.functions.predicates import count_rows
from logsmith.operators.traffic import daily_summary
from logsmith.schema import LOG_COLUMNS, PARTITION_COLUMN
from logsmith.session import checkpoint_dir
from logsmith.sources.store import read_store, rows_on_days

ROLLUP_SCHEMA = "day date, requests long, errors long, error_rate double, bytes long, clients long, paths long"


def save_rollup(spark: SparkSession, store_path: str, rollup_path: str) -> None:
    """Saves the figures of all days of a store in a new folder."""
    summary = daily_summary(read_store(spark, store_path)).withColumn("version", F.lit(0).cast("long"))
    summary.coalesce(1).write.mode("error").parquet(rollup_path)


def _versions(spark: SparkSession, rollup_path: str) -> DataFrame:
    return spark.read.schema(f"{ROLLUP_SCHEMA}, version long").parquet(rollup_path)


def read_rollup(spark: SparkSession, rollup_path: str) -> DataFrame:
    """The saved figures, one row per day."""
    rows = _versions(spark, rollup_path)
    latest = rows.groupBy("day").agg(F.max_by(F.struct(*[c for c in rows.columns if c not in ("day", "version")]), "version").alias("latest"))
    return latest.select("day", "latest.*")


def changed_days(spark: SparkSession, store_path: str, rollup_path: str) -> DataFrame:
    """Days whose number of stored rows differs from the saved one: ``log_date``.

    Loads only add rows, so every load changes the count of its days, and days
    of a load whose refresh was missed are found too.  Counting reads no column
    of the store.
    """
    stored = read_store(spark, store_path, with_date=True).where(F.col(PARTITION_COLUMN).isNotNull())
    counts = stored.groupBy(F.col(PARTITION_COLUMN).alias("day")).agg(count_rows().alias("rows"))
    saved = read_rollup(spark, rollup_path).select("day", "requests")
    return counts.join(saved, "day", "left").where(~F.col("rows").eqNullSafe(F.col("requests"))).select(F.col("day").alias(PARTITION_COLUMN))


def refresh_rollup(spark: SparkSession, store_path: str, rollup_path: str) -> DataFrame:
    """Computes the days that got new rows and saves them; returns those days."""
    checkpoint_dir(spark)
    days = changed_days(spark, store_path, rollup_path).checkpoint()
    if not days.isEmpty():
        version = _versions(spark, rollup_path).agg(F.max("version")).first()[0] or 0
        rows = rows_on_days(read_store(spark, store_path, with_date=True), days, keep=True).select(*LOG_COLUMNS)
        daily_summary(rows).withColumn("version", F.lit(version + 1).cast("long")).coalesce(1).write.mode("append").parquet(rollup_path)
    return days
