"""Jobs over the raw lines ``log_lines`` (and the journal) of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsmith.operators import dedupe, models, parse, quality, reconcile, visits
from logsmith.sources.tables import read_log_lines, read_logs, read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log_lines(spark, tables_dir).select("line")


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.clean_lines(read_log_lines(spark, tables_dir), "line")


def parse_access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.parse_access_lines(_lines(spark, tables_dir), "line")


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.rejected_lines(_lines(spark, tables_dir), "line")


def rejected_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.rejected_reason_counts(_lines(spark, tables_dir), "line")


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe.row_count(parse.parse_access_lines(_lines(spark, tables_dir), "line"))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_log_lines(spark, tables_dir).select("source_file", "received_at", "line")
    return quality.late_arrivals(lines)


def file_load_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_log_lines(spark, tables_dir).select("source_file")
    return quality.file_load_status(lines, read_table(spark, tables_dir, "load_journal"))


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows of each raw file the stored table holds."""
    lines = read_log_lines(spark, tables_dir).select("source_file", "line")
    return reconcile.load_reconciliation(lines, read_logs(spark, tables_dir), read_table(spark, tables_dir, "load_journal"))


def broken_link_referrers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.broken_link_referrers(_lines(spark, tables_dir), "line")


def client_user_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.client_user_agents(_lines(spark, tables_dir), "line")


def bot_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every accepted address; the held-out ROC area is logged."""
    logs = parse.parse_access_lines(_lines(spark, tables_dir), "line")
    labels = read_table(spark, tables_dir, "client_labels")
    return models.bot_classifier(logs, labels).scores
