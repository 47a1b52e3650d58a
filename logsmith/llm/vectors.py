"""Near-duplicate embeddings by Euclidean p-stable hashing.

Unit vectors with a high cosine are close to each other.  A table projects
them on random directions and quantises the results, so close vectors mostly
share a bucket.  Vectors that share a bucket in any table are compared by
their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsmith.operators.components import components
from logsmith.sources.kept import keep
from logsmith.llm.texts import mixed

#: With 12 projections of width 2, a pair with a cosine of 0.95 shares a bucket with a chance of 0.2 a table, and of 0.998 in any of 28.
TABLES = 28
PROJECTIONS = 12
WIDTH = 2.0
#: Vectors of one bucket that are compared in one block, and rows that one group of small blocks holds.
BLOCK_ROWS = 2_000
GROUP_ROWS = 8_000


def _unit(lists: pa.Array) -> np.ndarray:
    x = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def bucket_codes(x: np.ndarray, tables: int, projections: int, width: float, seed: int = 11) -> np.ndarray:
    """One bucket number a table for every unit vector."""
    rng = np.random.default_rng([seed, x.shape[1]])
    cells = np.floor((x @ rng.normal(size=(x.shape[1], tables * projections)) + rng.uniform(0, width, tables * projections)) / width)
    weights = mixed(np.arange(1, projections + 1, dtype=np.uint64)) | np.uint64(1)
    return mixed((cells.astype(np.int64).view(np.uint64).reshape(len(x), tables, projections) * weights).sum(2, dtype=np.uint64)).view(np.int64)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For n items linked by pairs, the smallest item that each reaches."""
    root = np.arange(n)
    while True:
        low = root.copy()
        np.minimum.at(low, a, root[b])
        np.minimum.at(low, b, root[a])
        low = low[low]
        if (low == root).all():
            return root
        root = low


def _compare(cosine: float):
    def run(group: pa.Table) -> pa.Table:
        x, weight = _unit(group["embedding"].combine_chunks()), group["copies"].to_numpy()
        codes = group["codes"].combine_chunks().flatten().to_numpy().reshape(len(x), -1)
        table, part = group["table"].to_numpy(), group["part"].to_numpy()
        cell = np.column_stack([table, codes[np.arange(len(x)), table], group["low"].to_numpy(), group["high"].to_numpy()])
        order = np.lexsort(cell.T)
        cuts = np.flatnonzero((cell[order[1:]] != cell[order[:-1]]).any(1)) + 1
        links, root = np.zeros(len(x), np.int64), np.arange(len(x))
        for members in np.split(order, cuts):
            if len(members) < 2:
                continue
            t, low, high = table[members[0]], cell[members[0], 2], cell[members[0], 3]
            a, b = np.nonzero(np.triu(x[members] @ x[members].T >= cosine, 1))
            if low < high:  # pairs within one part belong to its own block
                across = part[members[a]] != part[members[b]]
                a, b = a[across], b[across]
            earlier = np.zeros(len(a), bool)
            for other in range(t):
                earlier |= codes[members[a], other] == codes[members[b], other]
            a, b = a[~earlier], b[~earlier]
            np.add.at(links, members[a], weight[members[b]])
            np.add.at(links, members[b], weight[members[a]])
            root[members] = members[_roots(len(members), a, b)]
        hit = np.flatnonzero(links)
        keys = group["key"].combine_chunks()
        return pa.table({"key": keys.take(pa.array(hit)), "root": keys.take(pa.array(root[hit])), "links": pa.array(links[hit])})

    return run


def near_vectors(vectors: DataFrame, cosine: float = 0.95, tables: int = TABLES, projections: int = PROJECTIONS, width: float = WIDTH) -> DataFrame:
    """Links vectors whose cosine is at least ``cosine``; ``vectors`` has ``vec_id, embedding``.

    Returns a row for each row: ``vec_id, n_links, component_id, kept``.
    Vectors that are null, empty, zero or hold a null or non-finite component
    link with nothing.  Equal vectors are compared once and counted as often as
    they occur.  A bucket of any size is compared whole, in blocks.  Vectors of
    different lengths never link.
    """
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda v: v != 0), F.lit(False))
    key = F.concat(F.hex(F.xxhash64("embedding")), F.hex(F.xxhash64(F.lit(1), "embedding")))
    rows = vectors.select("vec_id", F.when(usable, key).alias("key"), F.col("embedding"))
    classes = keep(
        rows.where("key is not null").groupBy("key").agg(F.first("embedding").alias("embedding"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id")),
        "vectors",
    )

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("embedding").value_lengths().to_numpy()
            codes = np.zeros((len(lengths), tables), np.int64)
            for n in np.unique(lengths):
                same = np.flatnonzero(lengths == n)
                codes[same] = bucket_codes(_unit(batch.column("embedding").take(pa.array(same))), tables, projections, width, int(n))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(lengths) + 1, dtype=np.int32) * tables), pa.array(codes.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("key"), lists], ["key", "codes"])

    codes = keep(classes.select("key", "embedding").mapInArrow(hashed, "key string, codes array<long>"), "codes")
    placed = codes.select("key", F.posexplode("codes").alias("table", "bucket"))
    shared = placed.groupBy("table", "bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
    members = placed.join(shared, ["table", "bucket"]).withColumn("part", F.pmod(F.xxhash64("key", F.lit("part")), parts).cast("int"))
    cells = members.select("key", "table", "bucket", "part", F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    cells = keep(cells.select("key", "table", "bucket", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")), "cells")
    groups = max(1, cells.count() // GROUP_ROWS)
    found = (
        cells.join(codes, "key").join(classes.select("key", "embedding", "copies"), "key")
        .withColumn("group", F.pmod(F.xxhash64("table", "bucket", "low", "high", F.size("embedding")), F.lit(groups)))
        .groupBy("group", F.size("embedding")).applyInArrow(_compare(cosine), "key string, root string, links long")
    )
    found = keep(found, "links")
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("key").alias("a"), F.col("root").alias("b")))
    known = classes.select("key", "copies", "first_id").join(links, "key", "left").join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    smallest = known.groupBy("root").agg(F.min("first_id").alias("smallest"))
    known = known.join(smallest, "root").select("key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), "smallest")
    component = F.coalesce("smallest", "vec_id")
    return rows.select("vec_id", "key").join(known, "key", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")
    )
