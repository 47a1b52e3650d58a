"""Byte-level BPE encoding and decoding with a given vocabulary of ranks.

A text is cut into pre-tokens by the split pattern.  A pre-token that is in
the vocabulary as a whole is one id, found through a minimal perfect hash of
the vocabulary.  Any other is merged from its bytes: neighbours are linked,
and a heap gives the pair with the lowest rank next.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens, and as many words, whose ids a task remembers before it starts afresh.
REMEMBERED = 700_000


def read_ranks(path: str) -> list[bytes]:
    """Token bytes by id, from a local file with lines of base64 token and rank."""
    with open(path, "rb") as file:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, file))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError("ranks must run from 0 without gaps")
    return [token for _, token in ranked]


class PerfectHash:
    """Minimal perfect hash of distinct byte strings: as many slots as keys and no collisions.

    Keys fall into buckets; each bucket, the fullest first, gets the first seed
    that sends its keys to free slots.  Buckets with one key name their slot.
    """

    def __init__(self, keys: list[bytes]):
        n = self.size = len(keys)
        buckets: dict[int, list[int]] = {}
        for i, key in enumerate(keys):
            buckets.setdefault(xxhash.xxh3_64_intdigest(key) % n, []).append(i)
        self.seeds, self.slots, taken = [0] * n, [-1] * n, bytearray(n)
        order = sorted(buckets.items(), key=lambda kv: (-len(kv[1]), kv[0]))
        free = 0
        for bucket, members in order:
            if len(members) == 1:
                while taken[free]:
                    free += 1
                spots, seed = [free], -free - 1
            else:
                seed = 1
                while len(set(spots := [xxhash.xxh3_64_intdigest(keys[i], seed) % n for i in members])) < len(members) or any(taken[s] for s in spots):
                    seed += 1
            self.seeds[bucket] = seed
            for spot, i in zip(spots, members, strict=True):
                taken[spot], self.slots[spot] = 1, i
        self.keys = keys

    def find(self, key: bytes) -> int:
        """The key's index, or -1."""
        seed = self.seeds[xxhash.xxh3_64_intdigest(key) % self.size]
        i = self.slots[-seed - 1 if seed < 0 else xxhash.xxh3_64_intdigest(key, seed) % self.size]
        return i if self.keys[i] == key else -1


class PieceIds(dict):
    """Ids of pre-tokens as packed 32-bit numbers, worked out when first asked for."""

    def __init__(self, tokens: list[bytes]):
        self.whole = PerfectHash(tokens)
        self.ranks = {token: rank for rank, token in enumerate(tokens)}

    def __missing__(self, piece: str) -> bytes:
        ids = self.work_out(piece)
        if len(self) >= REMEMBERED:
            self.clear()
        self[piece] = ids
        return ids

    def work_out(self, piece: str) -> bytes:
        data = piece.encode("utf-8")
        found = self.whole.find(data)
        return array("i", (found,) if found >= 0 else self.merge(data)).tobytes()

    def merge(self, data: bytes) -> list[int]:
        n, rank_of, pop, push = len(data), self.ranks.get, heapq.heappop, heapq.heappush
        bits = n.bit_length()
        mask = (1 << bits) - 1
        # A part starts at i and ends at after[i], which is 0 once an earlier part has taken it in.
        after, before = list(range(1, n + 1)), list(range(-1, n))
        # A heap entry packs the rank of a pair, its start and its end into one number.
        heap = [((rank << bits) + i << bits) + i + 2 for i in range(n - 1) if (rank := rank_of(data[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            entry = pop(heap)
            end, i = entry & mask, entry >> bits & mask
            middle = after[i]
            if not middle or middle >= end or after[middle] != end:
                continue
            after[i], after[middle] = end, 0
            before[end] = i
            if end < n and (rank := rank_of(data[i : after[end]])) is not None:
                push(heap, ((rank << bits) + i << bits) + after[end])
            if i and (rank := rank_of(data[before[i] : end])) is not None:
                push(heap, ((rank << bits) + before[i] << bits) + end)
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[data[i : after[i]]])
            i = after[i]
        return ids


class SpacedWords(dict):
    """Packed ids of a word together with the one space before it.

    No pre-token goes across a single space between two visible characters, so
    such a text is encoded word by word.  Other spacing raises ``ValueError``.
    """

    def __init__(self, tokens: list[bytes], pattern: str):
        self.pieces, self.split = PieceIds(tokens), regex.compile(pattern).findall

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise ValueError("not a single space between visible characters")
        pieces = self.split(" " + word)
        # A word of one piece is remembered here only.
        ids = self.pieces.work_out(pieces[0]) if len(pieces) == 1 else b"".join(map(self.pieces.__getitem__, pieces))
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        first, space, rest = text.partition(" ")
        if space and first and not first[-1].isspace():
            try:
                start = map(self.pieces.__getitem__, self.split(first))
                return np.frombuffer(b"".join(chain(start, map(self.__getitem__, rest.split(" ")))), np.int32)
            except ValueError:
                pass
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, self.split(text))), np.int32)


def encode(docs: DataFrame, tokens: list[bytes], pattern: str = PATTERN) -> DataFrame:
    """Returns the documents' columns as the struct ``row``, with ``ids`` and the bytes ``decoded`` from them.

    ``tokens`` is the vocabulary by id.  A null or empty text has no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokens)
    rows = docs.select(F.struct("*").alias("row"))
    schema = T.StructType([rows.schema["row"], T.StructField("ids", T.ArrayType(T.IntegerType(), False)), T.StructField("decoded", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        words = SpacedWords(vocabulary, pattern)
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                ids = [words.encode(text or "") for text in batch.column("row").field("text").to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                decoded = [b"".join(map(vocabulary.__getitem__, x.tolist())) for x in ids]
                yield pa.RecordBatch.from_arrays([batch.column("row"), lists, pa.array(decoded, pa.binary())], ["row", "ids", "decoded"])

    return rows.mapInArrow(run, schema)
