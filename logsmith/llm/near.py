"""Near-duplicate documents: a similarity join on word shingles with adaptive multi-match prefixes.

A document's shingles are put in one global order, rare ones first.  Two
documents whose Jaccard similarity reaches the threshold share a shingle in
short prefixes of their sets, and share k shingles in prefixes that are k - 1
longer.  Each document picks the k that is cheapest by the estimated frequency
of its shingles; a pair needs the smaller k of its two documents.

Documents with the same set count as one.  Shingles that few documents hold
give candidate pairs.  Each set has an outline, the number of its shingles in
each of some hash ranges, which bounds how many it can share with another; it
rules out nearly all pairs that aren't similar.  In a large corpus a few frequent
shingles get into most prefixes by chance.  They are passed over, and a pair needs
fewer of the others.  Only documents with more frequent shingles in their prefix
join a family with all that hold one of them, without being paired.  The sets of
each family are then compared exactly, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsmith.operators.components import components
from logsmith.sources.kept import discard, keep
from logsmith.llm.texts import mixed, text_shingles

#: Frequencies are estimated in 2 ** SKETCH_BITS counters (four bytes each), which every task gets.  More order large corpora better.
SKETCH_BITS = 21
SKETCH_BLOCK = 1 << 16
MOST = (1 << 32) - 1
#: Up to so many documents with a shingle in their prefix are paired; more share a family.
PAIRED = 32
#: Documents and shingles of one family that form a part; a block compares two parts.
PART_ROWS, PART_SHINGLES = 1_000, 500_000
GROUP_SHINGLES = 2_000_000
#: Words of 64 bits in the table that tells which texts a comparison needs.
TABLE_WORDS = 1 << 19


def _buckets(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def shingle_frequencies(docs: DataFrame, size: int) -> np.ndarray:
    """How many shingles of all documents fall on each counter.  The result's size is fixed."""

    def blocks(counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts) // SKETCH_BLOCK), pa.int32()), pa.array([c.tobytes() for c in counts.reshape(-1, SKETCH_BLOCK)], pa.binary())], ["block", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SKETCH_BITS, np.uint32)
        for batch in batches:
            waiting, rows = 0, []
            for shingles in text_shingles(batch.column("text"), size):
                rows.append(_buckets(shingles))
                waiting += len(shingles)
                if waiting > 500_000:
                    _add(total, np.concatenate(rows))
                    waiting, rows = 0, []
            if rows:
                _add(total, np.concatenate(rows))
        yield blocks(total)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts"), strict=True):
                had = sums.setdefault(block, np.zeros(SKETCH_BLOCK, np.uint64))
                had += np.frombuffer(counts.as_buffer(), np.uint32)
        for block, counts in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([np.minimum(counts, MOST).astype(np.uint32).tobytes()], pa.binary())], ["block", "counts"])

    schema = "block int, counts binary"
    merged = docs.select("text").mapInArrow(count, schema).repartition("block").mapInArrow(merge, schema)
    total = np.zeros((1 << SKETCH_BITS) // SKETCH_BLOCK * SKETCH_BLOCK, np.uint32).reshape(-1, SKETCH_BLOCK)
    for row in merged.collect():
        total[row.block] = np.frombuffer(row.counts, np.uint32)
    return total.ravel()


def _add(total: np.ndarray, buckets: np.ndarray) -> None:
    found, n = np.unique(buckets, return_counts=True)
    total[found] = np.minimum(total[found].astype(np.int64) + n, MOST)


def chance_load(frequencies: np.ndarray) -> float:
    """What rare shingles that share a counter add up to, at most, in nearly all counters."""
    mean = float(frequencies.mean())
    return mean + 3 * mean**0.5


def _base(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Sets of ``n`` shingles share one with each similar set among so many of their first ones."""
    return n + (-percent * n // 100) + 1


def least_needed(n: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles a set of size ``n`` shares at least, in its prefix, with a similar set."""
    return np.minimum(2 * (_base(n, percent) // 16) + 4, -(-percent * n // 100))


def spare(n: np.ndarray, percent: int) -> np.ndarray:
    """How many frequent shingles of its prefix a set of size ``n`` can pass over.

    Fewer than any similar set needs, so that a pair always shares others too.
    """
    return np.minimum(_base(n, percent) // 16 + 1, least_needed(-(-percent * n // 100), percent) - 1)


def prefix(shingles: np.ndarray, frequencies: np.ndarray, load: float, percent: int) -> tuple[np.ndarray, int]:
    """The document's prefix and how many of it a near duplicate must share.

    Counters order the shingles.  Only what they hold above the ``load`` of
    chance counts as the frequency of a shingle, however large the corpus is.
    """
    n = len(shingles)
    if not n:
        return shingles, 0
    often = frequencies[_buckets(shingles)].astype(np.int64)
    order = np.lexsort((shingles, often))
    base, least = _base(n, percent), int(least_needed(n, percent))
    cost = np.cumsum(np.maximum(often[order] - 1 - load, 0))
    choices = sorted({min(n - base + 1, max(least, -(-base * part // 4))) for part in (0, 1, 2, 4)})
    matches = min(choices, key=lambda k: (base + k) + cost[base + k - 2] / k)
    return shingles[order[: base + matches - 1]], matches


def outline(shingles: np.ndarray) -> bytes:
    """How many shingles fall in each of some equal hash ranges, at most 8 on average; 255 stands for that and more."""
    bits = max(3, (len(shingles) // 8).bit_length())
    return np.minimum(np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits), 255).astype(np.uint8).tobytes()


def most_shared(a: bytes, b: bytes) -> int:
    """The most shingles that two sets with these outlines can have in common."""
    one, other = (np.where(x == 255, 1 << 40, x.astype(np.int64)) for x in (np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)))
    width = min(len(one), len(other))
    return int(np.minimum(one.reshape(width, -1).sum(1), other.reshape(width, -1).sum(1)).sum())


def _identity() -> list[Column]:
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def _signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    counted = shingle_frequencies(docs, size)
    frequencies, load = docs.sparkSession.sparkContext.broadcast(counted), chance_load(counted)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, needed, passed, outlines, rare, common = [], [], [], [], [], [], []
            for shingles in text_shingles(batch.column("text"), size):
                front, matches = prefix(shingles, frequencies.value, load, percent)
                often = frequencies.value[_buckets(front)] > load + PAIRED
                digest = np.array([mixed(shingles).sum(dtype=np.uint64), mixed(~shingles).sum(dtype=np.uint64)])
                keys.append(digest.tobytes() if len(shingles) else None)
                sizes.append(len(shingles))
                # What is left to share with a similar set, which may be larger and so pass over more.
                needed.append(matches - int(spare(100 * len(shingles) // percent, percent)))
                passed.append(int(spare(len(shingles), percent)))
                outlines.append(outline(shingles))
                rare.append(front[~often].view(np.int64))
                common.append(front[often].view(np.int64))
            if not keys:
                continue
            lists = [pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, part)], dtype=np.int32)), pa.array(np.concatenate(part))) for part in (rare, common)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()), pa.array(needed, pa.int32()), pa.array(passed, pa.int32()), pa.array(outlines, pa.binary()), *lists], ["doc_id", "text_hash", "key", "n_shingles", "needed", "passed", "outline", "rare", "common"])

    rows = docs.select(*_identity(), "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(sign, f"doc_id {kind}, text_hash long, key binary, n_shingles long, needed int, passed int, outline binary, rare array<long>, common array<long>")


def _possible(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a, b``) whose outlines allow them to be similar."""
    sets = classes.select("number", "n_shingles", "outline")
    both = pairs.join(sets.toDF("a", "size_a", "outline_a"), "a").join(sets.toDF("b", "size_b", "outline_b"), "b")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = (batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()) * percent
            bounds = [most_shared(a, b) for a, b in zip(batch.column("outline_a").to_pylist(), batch.column("outline_b").to_pylist(), strict=True)]
            similar = pa.array((100 + percent) * np.array(bounds, np.int64) >= sizes)
            yield batch.select(["a", "b"]).filter(similar)

    return both.mapInArrow(check, "a long, b long")


def _group_node(shingles: np.ndarray) -> np.ndarray:
    """A node that stands for all sets with a shingle; sets have numbers from 0 up, these are negative."""
    return -1 - (mixed(shingles.view(np.uint64)) >> np.uint64(2)).astype(np.int64)


def _meetings(percent: int):
    """From postings sorted by shingle the pairs of sets that meet: ``a, b, needed``.

    Where more than ``PAIRED`` sets meet, each gets a link with the shingle's own
    node instead, and ``needed`` is -1.  Between batches no more postings of a
    shingle are held than show that.
    """

    def met(shingle: np.ndarray, number: np.ndarray, size: np.ndarray, needed: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1]))
        counts = np.diff(np.append(starts, len(shingle)))
        crowded = np.repeat(counts > PAIRED, counts)
        found = [(number[crowded], _group_node(shingle[crowded]), np.full(crowded.sum(), -1))]
        for step in range(1, min(int(counts.max()), PAIRED)):
            i = np.flatnonzero((shingle[step:] == shingle[:-step]) & ~crowded[step:])
            j = i + step
            similar = (100 * np.minimum(size[i], size[j]) >= percent * np.maximum(size[i], size[j])) & (number[i] != number[j])
            i, j = i[similar], j[similar]
            found.append((np.minimum(number[i], number[j]), np.maximum(number[i], number[j]), np.minimum(needed[i], needed[j])))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(part).astype(np.int64)) for part in zip(*found, strict=True)], ["a", "b", "needed"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 4
        for batch in batches:
            held = [np.concatenate([old, new.to_numpy()]) for old, new in zip(held, batch.columns, strict=True)]
            if not len(held[0]):
                continue
            last = int(np.searchsorted(held[0], held[0][-1]))  # this shingle may go on in the next batch
            if last:
                yield met(*(column[:last] for column in held))
            held = [column[last:] for column in held]
            if len(held[0]) > PAIRED:
                yield met(*held)
                held = [column[: PAIRED + 1] for column in held]
        if len(held[0]):
            yield met(*held)

    return run


def _node_links(links: DataFrame, classes: DataFrame) -> DataFrame:
    """The links (``a, b``) of sets with frequent shingles, if a set has more of them than it can pass over."""
    many = links.groupBy(F.col("a").alias("number")).agg(F.count(F.lit(1)).alias("held"))
    many = many.join(classes.select("number", "passed"), "number").where("held > passed").select(F.col("number").alias("a"))
    return links.join(many, "a", "left_semi")


def _families(classes: DataFrame, percent: int) -> DataFrame:
    """Groups of sets that may hold similar ones: ``node`` (the set's number) and ``root``.

    Postings of rare shingles are shuffled once and not written.  Those of
    common ones can only link their sets with the shingle's node, so no
    shingle is hot.
    """
    postings = classes.select(F.explode("rare").alias("shingle"), "number", "n_shingles", F.col("needed").cast("long"))
    sorted_ = postings.repartition("shingle").sortWithinPartitions("shingle")
    met = sorted_.mapInArrow(_meetings(percent), "a long, b long, needed long").groupBy("a", "b").agg(F.count(F.lit(1)).alias("matches"), F.min("needed").alias("needed"))
    met = keep(met.where("matches >= needed"), "meetings")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("number"), pa.array(_group_node(batch.column("shingle").to_numpy()))], ["a", "b"])

    common = classes.select("number", F.explode("common").alias("shingle")).mapInArrow(linked, "a long, b long")
    nodes = _node_links(met.where("needed < 0").select("a", "b").union(common), classes)
    found = components(_possible(met.where("needed >= 0").select("a", "b"), classes, percent).union(nodes))
    discard(met)
    return found


def _similar(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets whose intersection is at least ``percent`` of their union."""
    n, sizes = len(sets), np.array([len(s) for s in sets], np.int64)
    of, (_, token, held) = np.repeat(np.arange(n), sizes), np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held > 1
    columns = np.cumsum(shared) - 1
    of, column = of[shared[token]], columns[token[shared[token]]]
    order = np.argsort(column, kind="stable")
    of, column = of[order], column[order]
    common = np.zeros((n, n), np.float32)
    width = 4096
    for start in range(0, int(shared.sum()), width):
        low, high = np.searchsorted(column, [start, start + width])
        block = np.zeros((n, width), np.float32)
        block[of[low:high], column[low:high] - start] = 1
        common += block @ block.T
    return np.nonzero(np.triu((100 + percent) * common.astype(np.float64) >= percent * (sizes[:, None] + sizes), 1))


def _compare(size: int, percent: int):
    def run(group: pa.Table) -> pa.Table:
        keys = group["key"].to_pylist()
        cells: dict[tuple, dict[bytes, int]] = {}
        for i, cell in enumerate(zip(group["root"].to_pylist(), group["low"].to_pylist(), group["high"].to_pylist(), strict=True)):
            cells.setdefault(cell, {}).setdefault(keys[i], i)
        sets = list(text_shingles(group["text"].combine_chunks(), size))
        found: list[tuple[bytes, bytes]] = []
        for members in cells.values():
            rows = np.array(list(members.values()))
            if len(rows) < 2:
                continue
            a, b = _similar([sets[i] for i in rows], percent)
            root = np.arange(len(rows))  # links that close a circle are left out
            for x, y in zip(a.tolist(), b.tolist(), strict=True):
                while root[x] != x:
                    root[x] = x = root[root[x]]
                while root[y] != y:
                    root[y] = y = root[root[y]]
                if x != y:
                    root[max(x, y)] = min(x, y)
                    found.append((keys[rows[x]], keys[rows[y]]))
        return pa.table({"a": pa.array([a for a, _ in found], pa.binary()), "b": pa.array([b for _, b in found], pa.binary())})

    return run


def _in_table(docs: DataFrame, members: DataFrame) -> tuple[DataFrame, Column]:
    """``docs`` with a bit table of the ``members`` (``doc_id, text_hash``), and whether it holds a row.

    The table has a fixed size and goes to all tasks.  It holds every member
    and, by chance, a few other documents; if very many members fill it, more.
    """
    place = lambda doc_id, text_hash: F.pmod(F.xxhash64(doc_id, text_hash), F.lit(64 * TABLE_WORDS))
    bits = members.select(place("doc_id", "text_hash").alias("place"))
    bits = bits.groupBy(F.expr("place div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits")).toArrow()
    table = np.zeros(TABLE_WORDS, np.int64)
    table[bits["word"].to_numpy()] = bits["bits"].to_numpy()
    one = docs.sparkSession.createDataFrame([(table.tolist(),)], "words array<long>")
    at = place("doc_id", "text_hash")
    held = F.getbit(F.get("words", F.floor(at / 64).cast("int")), (at % 64).cast("int")) == 1
    return one, held


def _needed_texts(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``doc_id, text_hash, text`` of the members' documents, and a few others.

    Most other texts aren't shuffled.  The join that follows leaves out the rest.
    """
    one, held = _in_table(docs, members.select("first.doc_id", "first.text_hash"))
    return docs.select(*_identity(), "text").join(F.broadcast(one), held, "left_semi")


def _replaced(kept: DataFrame, *columns: str) -> DataFrame:
    """A kept table with these columns only.  The wide one is deleted, so that later steps have its disk space."""
    narrow = keep(kept.select(*columns), "narrow")
    discard(kept)
    return narrow


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose sets of ``size``-word shingles are similar to ``percent`` or more.

    Words are lower-cased (A-Z) and apart by ASCII white space.  A text of
    fewer words is one shingle; a null or empty text has none and links with
    nothing.  Returns a row for each document: ``doc_id, text_hash, n_shingles,
    component_id`` (the smallest ``doc_id`` that links reach) and ``first``
    (true for the one document, or its repeated rows, that stands for the group).
    """
    signed = keep(_signatures(docs, size, percent), "signatures")
    identity = F.struct("doc_id", "text_hash")
    sets = signed.where("key is not null")
    # A set goes by the first half of its key where that is enough: sets with one number share a family.
    number = F.conv(F.substring(F.hex("key"), 1, 15), 16, 10).cast("long").alias("number")
    classes = keep(sets.groupBy("key").agg(F.min(identity).alias("first"), F.min("doc_id").alias("smallest"), F.max("n_shingles").alias("n_shingles"), F.max("needed").alias("needed"), F.max("passed").alias("passed"), F.first("outline").alias("outline"), F.first("rare").alias("rare"), F.first("common").alias("common")).select("*", number), "sets")
    signed = _replaced(signed, "doc_id", "text_hash", "key", "n_shingles")
    families = _families(classes, percent)
    classes = _replaced(classes, "number", "key", "first", "smallest", "n_shingles")
    members = classes.select("number", "key", "first", "n_shingles").join(families.union(families.select("root", "root").distinct()).toDF("number", "root"), "number")
    total = members.groupBy("root").agg(F.greatest(F.ceil(F.sum("n_shingles") / PART_SHINGLES), F.ceil(F.count(F.lit(1)) / PART_ROWS)).cast("int").alias("parts"))
    members = members.join(total, "root").withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    members = members.select("key", "first", "n_shingles", "root", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    members = keep(members, "families")
    groups = (members.agg(F.sum("n_shingles")).first()[0] or 0) // GROUP_SHINGLES + 1
    d, m = _needed_texts(docs, members).alias("d"), members.alias("m")
    texts = d.join(m, F.col("d.doc_id").eqNullSafe(F.col("m.first.doc_id")) & (F.col("d.text_hash") == F.col("m.first.text_hash"))).select("text", "key", "root", "low", "high")
    links = texts.groupBy(F.pmod(F.xxhash64("root", "low", "high"), F.lit(groups))).applyInArrow(_compare(size, percent), "a binary, b binary")
    roots = components(links).withColumnRenamed("node", "key")
    known = classes.select("key", "first", "smallest").join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    groups_of = known.groupBy("root").agg(F.min("smallest").alias("component_id"), F.min("first").alias("first"))
    known = known.select("key", "root").join(groups_of, "root").select("key", "component_id", "first")
    return signed.join(known, "key", "left").select(
        "doc_id", "text_hash", "n_shingles",
        F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        (F.col("key").isNull() | F.col("first").eqNullSafe(identity)).alias("first"),
    )


def one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without their near duplicates; one row of each group stays, and so do all texts without words.

    Only the texts of documents that go or are repeated, and a few others, are shuffled.
    """
    found = near_duplicates(docs, size, percent).where("n_shingles > 0")
    found = found.groupBy("doc_id", "text_hash").agg(F.bool_or("first").alias("stays"), F.count(F.lit(1)).alias("times"))
    copies = keep(found.where("times > 1 or not stays").drop("times"), "copies")
    one, held = _in_table(docs, copies)
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    rows = docs.select(F.struct("*").alias("row"), *_identity(), has_words.alias("has_words"))
    d, c = rows.join(F.broadcast(one), F.col("has_words") & held, "left_semi").alias("d"), copies.alias("c")
    checked = d.join(c, F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.col("d.text_hash") == F.col("c.text_hash")), "left")
    stay = checked.where("stays is null or stays").select("d.*").dropDuplicates(["doc_id", "text_hash"])
    others = rows.join(F.broadcast(one), F.col("has_words") & held, "left_anti")
    return others.select("row.*").unionByName(stay.select("row.*"))
