"""Raw log text: one row per line, read with a fixed one-column schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsmith.schema import RAW_SCHEMA


def read_raw(spark: SparkSession, path: str, pattern: str = "*.txt", recursive: bool = True) -> DataFrame:
    """Every line of the matching text files under ``path`` as ``value``.

    Blank lines are kept; the newline is not part of the value.  Plain text
    splits into many tasks per file; gzip files are one task each.
    """
    reader = spark.read.schema(RAW_SCHEMA).format("text").option("pathGlobFilter", pattern)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(path)
