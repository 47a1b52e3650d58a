"""Placing documents on shards through a permutation-filled lookup table.

Every shard prefers the slots of a prime-sized table in an order of its own.
Shards take turns claiming their next free slot until the table is full, so
each holds an equal share of the slots, and adding or removing a shard moves
few slots besides those that must move.  The table's size is fixed, so it is
broadcast and a document's shard is one lookup.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Prime number of slots; 100 slots or more a shard keep shards within 1 % of each other.
SLOTS = 65_537


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """For each slot the index of the shard that claimed it.  ``slots`` must be prime."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct names, at least one and no more than there are slots")
    steps = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        steps.append((int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:16], "big") % (slots - 1) + 1))
    table, wanted, free = [-1] * slots, [0] * len(shards), slots
    while True:
        for shard, (offset, skip) in enumerate(steps):
            while table[slot := (offset + wanted[shard] * skip) % slots] >= 0:
                wanted[shard] += 1
            table[slot] = shard
            free -= 1
            if not free:
                return table


def place(docs: DataFrame, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """Returns ``row`` (the document as a struct), ``slot`` and ``shard``.

    Rows with the same ``doc_id`` go to the same shard.  Rows without one are
    spread by their source, language and length.
    """
    table = [(slot, shards[shard]) for slot, shard in enumerate(lookup_table(shards, slots))]
    placed = docs.sparkSession.createDataFrame(table, "slot int, shard string")
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("source", "lang", "n_chars")).otherwise(F.xxhash64("doc_id"))
    rows = docs.select(F.struct("*").alias("row"), F.pmod(key, F.lit(slots)).cast("int").alias("slot"))
    return rows.join(F.broadcast(placed), "slot").select("row", "slot", "shard")
