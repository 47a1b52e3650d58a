"""Checking a log store against the raw files that were loaded into it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsmith.functions.predicates import count_rows
from logsmith.operators.parse import accepted, parse_lines
from logsmith.schema import LOG_COLUMNS
from logsmith.sources.journal import committed_files


def _held(log_lines: DataFrame, logs: DataFrame) -> DataFrame:
    """Every different row with ``files`` (the raw files that hold it) and ``stored`` (whether the table holds it).

    Raw and stored rows meet in one grouping over all seven columns, in which
    NULLs are equal.  Copies are merged in every task before the shuffle, so a
    row that was logged or stored very often costs no more than others.
    """
    parsed = accepted(parse_lines(log_lines, "line", keep=("source_file",)), keep=("source_file",))
    stored = logs.select(F.lit(None).cast("string").alias("source_file"), *LOG_COLUMNS, F.lit(True).alias("stored"))
    both = parsed.withColumn("stored", F.lit(False)).unionByName(stored)
    return both.groupBy(*LOG_COLUMNS).agg(F.collect_set("source_file").alias("files"), F.max("stored").alias("stored"))


def load_reconciliation(log_lines: DataFrame, logs: DataFrame, journal: DataFrame) -> DataFrame:
    """Per raw file: whether a load committed it, its different rows, and how many of them the store holds or lacks.

    Returns ``source_file, committed, parsed, stored, missing``.  A committed
    file with missing rows has lost some.
    """
    per_file = _held(log_lines, logs).select(F.explode("files").alias("source_file"), "stored")
    per_file = per_file.groupBy("source_file").agg(count_rows().alias("parsed"), F.count_if("stored").alias("stored"))
    committed = committed_files(journal).withColumn("committed", F.lit(True))
    files = log_lines.select("source_file").distinct().join(per_file, "source_file", "left").join(committed, "source_file", "left")
    parsed, stored = (F.coalesce(F.col(c), F.lit(0)) for c in ("parsed", "stored"))
    return files.select(
        "source_file", F.coalesce("committed", F.lit(False)).alias("committed"),
        parsed.alias("parsed"), stored.alias("stored"), (parsed - stored).alias("missing"),
    )


def without_failed_loads(log_lines: DataFrame, logs: DataFrame, journal: DataFrame) -> DataFrame:
    """The stored rows without those that only unfinished loads can have left: all copies of them go.

    A row goes if a file that the journal names but never calls committed
    holds it, and no committed file does.  Files that the journal doesn't name
    have no effect.
    """
    state = journal.groupBy("source_file").agg(F.max(F.col("event") == "committed").alias("committed"))
    rows = accepted(parse_lines(log_lines.join(state, "source_file"), "line", keep=("committed",)), keep=("committed",))
    parsed = rows.select(*LOG_COLUMNS, "committed", F.lit(0).alias("copies"))
    stored = logs.select(*LOG_COLUMNS, F.lit(None).cast("boolean").alias("committed"), F.lit(1).alias("copies"))
    rows = parsed.unionByName(stored).groupBy(*LOG_COLUMNS).agg(F.max("committed").alias("committed"), F.sum("copies").alias("copies"))
    stay = rows.where((F.col("copies") > 0) & F.coalesce("committed", F.lit(True)))
    return stay.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies"))).select(*LOG_COLUMNS)
