"""Reading named tables from a folder of Parquet files.

A tables folder holds one ``<name>.parquet`` per table.  Readers select
only the columns a job needs, so Parquet prunes the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsmith.schema import LOG_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_logs(spark: SparkSession, tables_dir: str, name: str = "access_log") -> DataFrame:
    """The stored log table, seven columns in their fixed order."""
    return read_table(spark, tables_dir, name).select(*LOG_COLUMNS)


def read_log_lines(spark: SparkSession, tables_dir: str, name: str = "log_lines") -> DataFrame:
    """Raw lines with their file and delivery time."""
    return read_table(spark, tables_dir, name)
