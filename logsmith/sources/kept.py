"""Intermediate results that are read several times, kept in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logsmith.session import scratch_dir


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    kept = df.sparkSession.read.schema(df.schema).parquet(path)
    kept.kept_at = path
    return kept


def discard(kept: DataFrame) -> None:
    """Delete a table that ``keep`` wrote, once nothing that is still to be computed reads it."""
    spark = kept.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(kept.kept_at)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
