"""The load journal: one row per event of one load run of one raw file.

Events are ``started``, ``committed`` and ``failed``.  The journal is a
Parquet folder that loads only append to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

JOURNAL_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("event", T.StringType(), True),
        T.StructField("event_at", T.TimestampType(), True),
        T.StructField("detail", T.StringType(), True),
    ]
)


def read_journal(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(JOURNAL_SCHEMA).parquet(path)


def committed_files(journal: DataFrame) -> DataFrame:
    """Files with at least one committed run."""
    return journal.where(F.col("event") == "committed").select("source_file").distinct()


def new_runs(journal: DataFrame, files: DataFrame) -> DataFrame:
    """One new run id per file, all above the journal's largest id.

    Ids depend on how the files are dealt to tasks and may leave gaps, so
    write the result before using it twice.
    """
    last = journal.agg(F.coalesce(F.max("run_id"), F.lit(0)).alias("_last"))
    numbered = files.select("source_file", F.monotonically_increasing_id().alias("_n"))
    return numbered.crossJoin(F.broadcast(last)).select((F.col("_last") + 1 + F.col("_n")).alias("run_id"), "source_file")


def append_events(runs: DataFrame, event: str, path: str, detail: str | None = None) -> None:
    """Record one event for every run in ``runs`` (run_id, source_file)."""
    now = dt.datetime.now(dt.timezone.utc)
    runs.select(
        "run_id",
        "source_file",
        F.lit(event).alias("event"),
        F.lit(now).cast("timestamp").alias("event_at"),
        F.lit(detail).cast("string").alias("detail"),
    ).write.mode("append").parquet(path)
