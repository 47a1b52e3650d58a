"""Past traffic replayed against planned request limits."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SECONDS_PER_REQUEST = 60
BURSTS = (0, 1, 5)


def _replay(bursts: tuple[int, ...], pause: int):
    """From requests sorted by client and time, the refused ones of each client and burst.

    ``free`` is when a client has no debt left.  A request is refused if it
    comes more than the burst before that, and else moves it by one pause.
    Only the current client's numbers are held between batches.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client, total, free, refused = None, 0, [0] * len(bursts), [0] * len(bursts)

        def ended() -> list[tuple]:
            return [(client, burst, total, n) for burst, n in zip(bursts, refused, strict=True) if n]

        for batch in batches:
            rows = []
            for ip, at, requests in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if ip != client:
                    rows += ended()
                    client, total, free, refused = ip, 0, [at] * len(bursts), [0] * len(bursts)
                total += requests
                for i, burst in enumerate(bursts):
                    start = max(at, free[i])
                    admitted = min(requests, max(0, (at + burst * pause - start) // pause + 1))
                    free[i] = start + admitted * pause if admitted else free[i]
                    refused[i] += requests - admitted
            yield _table(rows)
        yield _table(ended())

    return run


def _table(rows: list[tuple]) -> pa.RecordBatch:
    types = {"ip": pa.string(), "burst": pa.int32(), "requests": pa.int64(), "refused": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types.values())], list(types))


def rate_limit_preview(logs: DataFrame, seconds_per_request: int = SECONDS_PER_REQUEST, bursts: tuple[int, ...] = BURSTS) -> DataFrame:
    """Clients that a limit of one request per ``seconds_per_request`` would refuse: ``ip, burst, requests, refused``.

    A client may be ahead of the rate by ``burst`` requests.  Refused requests
    don't count against it.  Requests of one client and time are summed before
    the shuffle, so a busy client's share is bounded by the time that it covers.
    """
    found = logs.where(F.col("IPAddress").isNotNull() & F.col("Timestamp").isNotNull())
    times = found.groupBy(F.col("IPAddress").alias("ip"), F.unix_micros("Timestamp").alias("at")).agg(F.count(F.lit(1)).alias("requests"))
    in_order = times.repartition("ip").sortWithinPartitions("ip", "at")
    return in_order.mapInArrow(_replay(bursts, seconds_per_request * 1_000_000), "ip string, burst int, requests long, refused long")
