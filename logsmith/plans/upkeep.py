"""Jobs that mend a log store or copy it for others.  Each writes a new folder and leaves the old one as it is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsmith.operators.anonymise import anonymous_logs
from logsmith.operators.reconcile import without_failed_loads
from logsmith.operators.repair import repaired_logs
from logsmith.sources.journal import read_journal
from logsmith.sources.store import read_store, write_store


def repair_log_store(spark: SparkSession, store_path: str, new_store_path: str) -> DataFrame:
    """Writes the store with one spelling of the query parameters and each row once; returns its rows."""
    write_store(repaired_logs(read_store(spark, store_path)), new_store_path, "error")
    return read_store(spark, new_store_path)


def roll_back_failed_loads(spark: SparkSession, log_lines: DataFrame, store_path: str, journal_path: str, new_store_path: str) -> DataFrame:
    """Writes the store without the rows that unfinished loads left, so that their files can be loaded again."""
    rows = without_failed_loads(log_lines, read_store(spark, store_path), read_journal(spark, journal_path))
    write_store(rows, new_store_path, "error")
    return read_store(spark, new_store_path)


def export_anonymous_logs(logs: DataFrame, key: bytes, export_path: str) -> DataFrame:
    """Writes the log rows without addresses and query strings; returns the export."""
    anonymous_logs(logs, key).write.mode("error").parquet(export_path)
    return logs.sparkSession.read.parquet(export_path)
