"""Streaming counts: requests per event-time window, error alerts, running top URLs.

Each stream keeps one stateful aggregation keyed by the request second and
the delivery (plus the URL for the ranking), so late rows are dropped by their
own time.  Every micro-batch writes the keys it updated, tagged with its batch
id, through ``foreachBatch``; the latest version of each key is the
stream's state.

After that, the same micro-batch emits its results.  A window is final once
the watermark has passed its end, since later rows in it would be late; it is
emitted by the batch that makes it final, and so is its alert.  The ranking is
emitted anew after every batch.  A batch that is run again after a restart
emits nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logsmith.functions.predicates import bytes_or_zero, count_rows, is_error
from logsmith.functions.time import truncate_seconds
from logsmith.operators.topk import top_k
from logsmith.session import path_exists
from logsmith.streaming.source import kept_rows, on_time, parsed_stream, prepare_session, start_stateful

#: What follows a micro-batch: takes the session and the batch id.
AfterBatch = Callable[[SparkSession, int], None]
LATENESS_SECONDS = 86_400


def _versioned_sink(path: str, after: AfterBatch | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)
        if after:
            after(batch.sparkSession, batch_id)

    return write


def start_second_counts(
    spark: SparkSession, landing: str, state_path: str, checkpoint: str, by_url: bool = False, after: AfterBatch | None = None
) -> StreamingQuery:
    """Per-second and per-delivery (and per-URL) requests, errors and bytes of kept rows, in update mode."""
    prepare_session(spark)
    rows = kept_rows(parsed_stream(spark, landing, with_params=False))
    keys = ["Timestamp", "delivery", "URL"] if by_url else ["Timestamp", "delivery"]
    if by_url:
        rows = rows.where(F.col("URL").isNotNull())
    counts = rows.groupBy(*keys).agg(
        count_rows().alias("requests"),
        F.count_if(is_error()).cast("bigint").alias("errors"),
        F.sum("ResponseSize").alias("bytes"),
    )
    stream = (
        counts.writeStream.outputMode("update")
        .foreachBatch(on_time(_versioned_sink(state_path, after)))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    return start_stateful(spark, stream)


def latest_state(spark: SparkSession, state_path: str, keys: list[str]) -> DataFrame:
    """The latest written version of every key (a replayed batch writes the same rows)."""
    versions = spark.read.parquet(state_path)
    values = [F.max_by(c, "batch_id").alias(c) for c in versions.columns if c not in (*keys, "batch_id")]
    return versions.groupBy(*keys).agg(*values, F.max("batch_id").alias("batch_id"))


def windowed_counts(state: DataFrame, minutes: int) -> DataFrame:
    """Requests, errors and bytes per epoch-aligned window of ``minutes``."""
    return state.groupBy(truncate_seconds(F.col("Timestamp"), minutes * 60).alias("window_start")).agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("errors").cast("bigint").alias("errors"),
        bytes_or_zero("bytes").alias("bytes"),
    )


def failing(windows: DataFrame, min_requests: int = 20, min_rate: float = 0.5) -> DataFrame:
    """Windows with at least ``min_requests`` rows of which at least ``min_rate`` failed."""
    rate = (F.col("errors") / F.col("requests")).cast("double")
    return windows.where((F.col("requests") >= min_requests) & (rate >= min_rate)).select(
        "window_start", "requests", "errors", rate.alias("error_rate")
    )


def top_urls(state: DataFrame, k: int = 10) -> DataFrame:
    """The k URLs with the most kept rows; ties go to the smaller URL."""
    counts = state.groupBy(F.col("URL").alias("url")).agg(F.sum("requests").cast("bigint").alias("hits"))
    return top_k(counts, k, [F.desc("hits"), F.asc("url")])


def _emit(result: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's results, unless an earlier run of the same batch has done so."""
    folder = f"{path}/batch_id={batch_id}"
    if not path_exists(result.sparkSession, f"{folder}/_SUCCESS"):
        result.write.mode("append").parquet(folder)


def _state_between(spark: SparkSession, folder: str, start: int | None, end: int | None) -> DataFrame:
    """The state of the seconds from ``start`` up to ``end`` (epoch seconds, None for no bound)."""
    state = latest_state(spark, f"{folder}/state", ["Timestamp", "delivery"])
    if start is not None:
        state = state.where(F.col("Timestamp") >= F.timestamp_seconds(F.lit(start)))
    return state if end is None else state.where(F.col("Timestamp") < F.timestamp_seconds(F.lit(end)))


def _final_until(spark: SparkSession, folder: str, minutes: int, last_batch: int | None = None) -> int | None:
    """Windows before this time were final after ``last_batch``, by default the latest."""
    state = spark.read.parquet(f"{folder}/state")
    if last_batch is not None:
        state = state.where(F.col("batch_id") <= last_batch)
    largest = state.agg(F.max(F.unix_seconds("Timestamp"))).first()[0]
    return None if largest is None else (largest - LATENESS_SECONDS) // (60 * minutes) * 60 * minutes


def start_windows(
    spark: SparkSession, landing: str, folder: str, minutes: int, pick: Callable[[DataFrame], DataFrame] = lambda w: w
) -> StreamingQuery:
    """Count requests per window and emit what ``pick`` takes of the final ones.

    ``folder`` holds the stream's checkpoint, state and results.
    """

    def emit_final(session: SparkSession, batch_id: int) -> None:
        start, end = (_final_until(session, folder, minutes, b) for b in (batch_id - 1, batch_id))
        closed = _state_between(session, folder, start, end) if end is not None else latest_state(session, f"{folder}/state", ["Timestamp", "delivery"]).limit(0)
        _emit(pick(windowed_counts(closed, minutes)), f"{folder}/results", batch_id)

    return start_second_counts(spark, landing, f"{folder}/state", f"{folder}/checkpoint", after=emit_final)


def emitted(spark: SparkSession, folder: str) -> DataFrame:
    """The final windows that the stream has emitted so far."""
    return spark.read.parquet(f"{folder}/results").drop("batch_id").dropDuplicates(["window_start"])


def emitted_and_open(
    spark: SparkSession, folder: str, minutes: int, pick: Callable[[DataFrame], DataFrame] = lambda w: w
) -> DataFrame:
    """The emitted windows, and those that later rows could still change as they stand now."""
    still_open = _state_between(spark, folder, _final_until(spark, folder, minutes), None)
    return emitted(spark, folder).unionByName(pick(windowed_counts(still_open, minutes)))


def start_top_urls(spark: SparkSession, landing: str, folder: str, k: int = 10) -> StreamingQuery:
    """Count requests per URL and emit the ranking after every micro-batch."""

    def rank(session: SparkSession, batch_id: int) -> None:
        state = latest_state(session, f"{folder}/state", ["Timestamp", "delivery", "URL"])
        _emit(top_urls(state, k), f"{folder}/results", batch_id)

    return start_second_counts(spark, landing, f"{folder}/state", f"{folder}/checkpoint", by_url=True, after=rank)


def latest_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The ranking after the last micro-batch."""
    rankings = spark.read.parquet(f"{folder}/results")
    last = rankings.agg(F.max("batch_id")).first()[0]
    return rankings.where(F.col("batch_id").eqNullSafe(F.lit(last))).drop("batch_id")
