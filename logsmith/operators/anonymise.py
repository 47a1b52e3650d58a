"""Log rows without personal data: clients get names that only the holder of a secret key can work out."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsmith.functions.predicates import url_path

BLOCK_BYTES = 64


def keyed_hash(text: Column, inner: Column, outer: Column) -> Column:
    """HMAC-SHA256 of a text in hexadecimal digits; ``inner`` and ``outer`` come from ``key_pads``."""
    first = F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))
    return F.sha2(F.concat(outer, first), 256)


def key_pads(key: bytes) -> tuple[bytes, bytes]:
    """The key as the two blocks that start the inner and the outer hash."""
    block = (hashlib.sha256(key).digest() if len(key) > BLOCK_BYTES else key).ljust(BLOCK_BYTES, b"\0")
    return bytes(b ^ 0x36 for b in block), bytes(b ^ 0x5C for b in block)


def anonymous_logs(logs: DataFrame, key: bytes) -> DataFrame:
    """One row per log row, with ``client`` for the address and no query string.

    Equal addresses get equal clients, also in later exports with the same
    key; without the key nobody can tell which address a client stands for.
    The key reaches the tasks as a one-row table, so that no query plan or
    event log shows it.
    """
    if not key:
        raise ValueError("An empty key would let anyone work out the clients")
    pads = logs.sparkSession.createDataFrame([tuple(map(bytearray, key_pads(key)))], "inner_pad binary, outer_pad binary")
    return logs.crossJoin(F.broadcast(pads)).select(
        keyed_hash(F.col("IPAddress"), F.col("inner_pad"), F.col("outer_pad")).alias("client"),
        "Timestamp", "RequestMethod", url_path().alias("path"), "StatusCode", "ResponseSize",
    )
