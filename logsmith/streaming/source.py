"""The arriving-files source and the late-row rule shared by every stream.

Files are read as text with a fixed one-column schema.  All files that have
arrived since the last micro-batch make up the next one.  Files delivered
together are one arrival group and can't make each other's rows late.  Lines are
parsed with the batch parser.  A row is late when its Timestamp is before
the watermark, which is 24 hours before the largest Timestamp of earlier
arrival groups.

A folder ``delivery=<number>`` in the landing folder holds the files of one
delivery, which are complete when a stream reads them; later deliveries have
larger numbers.  So a stream can catch up with many deliveries in one
micro-batch and keeps the same rows as if it had followed each.  Files outside
such folders are one delivery for each micro-batch.  Spark's watermark drops what
is late against earlier micro-batches, and ``on_time`` what is late against
earlier deliveries of the same one.

Two Spark settings make that rule exact:

* Spark drops rows at or before the watermark, and this rule keeps a row
  exactly 24 hours behind; timestamps are whole seconds, so a delay one
  millisecond longer than 24 hours gives the same cut.
* With several stateful operators allowed, Spark filters late rows with
  the previous batch's watermark.  The streams here have one stateful
  operator each, so the session setting
  ``spark.sql.streaming.statefulOperator.allowMultiple`` is turned off and
  late rows are cut with the current watermark.

Late rows are dropped inside stateful operators keyed by the Timestamp
itself (deduplication on all columns, or an aggregation per second), so
each row is judged by its own time, not by the end of a window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logsmith.operators.parse import accepted, parse_lines, rejected
from logsmith.schema import RAW_SCHEMA

LATENESS = "86400001 milliseconds"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def prepare_session(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.streaming.statefulOperator.allowMultiple", "false")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Deliveries have folders of their own; by default Spark starts a task for each to list it.
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", 2 * spark.sparkContext.defaultParallelism)


def start_stateful(spark: SparkSession, stream: DataStreamWriter) -> StreamingQuery:
    """Start a stream whose state has two partitions for each core, or fewer if the session shuffles to fewer.

    Each micro-batch opens and commits files for every partition of the state, and
    writes one for each partition of its rows.  With hundreds of partitions that
    takes longer than the work itself.  A restarted stream keeps its first number.
    """
    usual = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, min(int(usual), 2 * spark.sparkContext.defaultParallelism))
    try:
        return stream.start()  # takes its own copy of the session's settings
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, usual)


def arriving_lines(spark: SparkSession, landing: str) -> DataFrame:
    """Lines of arriving files; a micro-batch takes all that are new."""
    files = spark.readStream.schema(RAW_SCHEMA).format("text").option("recursiveFileLookup", "true").load(landing)
    number = F.regexp_extract("_metadata.file_path", "/delivery=([0-9]+)/", 1).try_cast("bigint")
    return files.select("value", F.coalesce(number, F.lit(0)).alias("delivery"))


def parsed_stream(spark: SparkSession, landing: str, with_params: bool = True) -> DataFrame:
    return parse_lines(arriving_lines(spark, landing), "value", keep=("delivery",), with_params=with_params)


def kept_rows(parsed: DataFrame) -> DataFrame:
    """Accepted rows and their ``delivery``, with the event-time watermark on Timestamp."""
    return accepted(parsed, keep=("delivery",)).where(F.col("Timestamp").isNotNull()).withWatermark("Timestamp", LATENESS)


def without_late(batch: DataFrame) -> DataFrame:
    """Rows of a micro-batch that aren't late against its earlier deliveries."""
    earlier = Window.orderBy("delivery").rowsBetween(Window.unboundedPreceding, -1)
    largest = batch.groupBy("delivery").agg(F.max("Timestamp").alias("largest"))
    marks = largest.select("delivery", (F.max("largest").over(earlier) - F.expr("INTERVAL 24 HOURS")).alias("mark"))
    return batch.join(F.broadcast(marks), "delivery").where("mark IS NULL OR Timestamp >= mark").select(batch.columns)


def on_time(write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that gives ``write`` the micro-batch without late rows."""

    def run(batch: DataFrame, batch_id: int) -> None:
        held = batch.persist()
        try:
            write(without_late(held), batch_id)
        finally:
            held.unpersist()

    return run


def rejected_rows(parsed: DataFrame) -> DataFrame:
    return rejected(parsed)
