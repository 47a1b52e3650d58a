"""Removing long passages that occur more than once, found with suffix arrays.

A passage counts from ``length`` bytes on.  Every window of that length is
represented by an anchor, the smallest hash of its short substrings, so equal
windows have equal anchors wherever they stand.  Neighbouring windows with one
anchor form a segment.  Segments whose anchor occurs once in the corpus hold
no repeat, and equal segments are merged and counted.  The rest is dealt to
shards by anchor; each shard sorts the suffixes of its segments and compares
neighbours.  An anchor with very many segments is spread over several shards,
whose sorted windows are then merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsmith.sources.kept import keep
from logsmith.llm.texts import BASE, BASE_INVERSE, BYTE_CODES, mixed, powers, utf8_slices

#: Length of the substrings whose hashes choose the anchors.
GRAM = 32
POSITION_BITS = np.uint64((1 << 28) - 1)
SHARD_BYTES = 3_000_000
#: Bytes of a shard that are sorted at once, or all segments that an anchor has there.
SORTED_BYTES = 1_000_000
#: Segments of one anchor in one shard; more are spread.
ANCHOR_SEGMENTS = 4_000
#: Windows that are hashed at once.
HASHED_WINDOWS = 1 << 17


def segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor, digest, text number, and start and end in the text of every segment."""
    n = len(data)
    if n < length:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 3
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(BASE, n), out=total[1:])
    back = powers(BASE_INVERSE, n + 1)
    grams = mixed((total[GRAM:] - total[:-GRAM]) * back[: n + 1 - GRAM])
    # Of equal hashes the rightmost is taken, whatever else the text holds.
    least = (grams & ~POSITION_BITS) | (POSITION_BITS - np.arange(len(grams), dtype=np.uint64))
    width, size = length - GRAM + 1, 1
    while 2 * size <= width:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if size < width:
        least = np.minimum(least[: len(least) - (width - size)], least[width - size :])
    at = (POSITION_BITS - (least & POSITION_BITS)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(at)]
    windows = np.flatnonzero(np.arange(len(at)) + length <= offsets[text + 1])
    if not len(windows):
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 3
    cut = np.flatnonzero((np.diff(at[windows]) != 0) | (np.diff(text[windows]) != 0)) + 1
    first, last = windows[np.r_[0, cut]], windows[np.r_[cut - 1, len(windows) - 1]]
    end = last + length
    digests = mixed((total[end] - total[first]) * back[first] + (end - first).astype(np.uint64))
    return grams[at[first]], digests, text[first], first - offsets[text[first]], end - offsets[text[first]]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``text`` (numbers below 512) in order of their first ``depth`` symbols at least.

    Larsson-Sadakane: suffixes sorted by h symbols are sorted by 2h through the
    ranks h further on, and only groups that are still tied are sorted again.
    """
    n, h = len(text), 7
    padded = np.zeros(n + h, np.int64)
    padded[:n] = text
    key = np.zeros(n, np.int64)
    for k in range(h):
        key = key << 9 | padded[k : k + n]
    order = np.argsort(key).astype(np.int32)
    places, rank = np.arange(n, dtype=np.int32), np.zeros(n + 1, np.int32)
    sorted_keys, suffixes = key[order], order
    while True:
        new = np.r_[True, sorted_keys[1:] != sorted_keys[:-1]]
        group = places[np.maximum.accumulate(np.where(new, np.arange(len(places), dtype=np.int32), np.int32(0)))]
        rank[suffixes] = group + 1
        tied = ~new | ~np.r_[new[1:], True]
        places, suffixes = places[tied], suffixes[tied]
        if h >= depth or not len(places):
            return order
        key = rank[suffixes].astype(np.int64) * (n + 2) + rank[np.minimum(suffixes + h, n)]
        again = np.argsort(key)
        sorted_keys, suffixes = key[again], suffixes[again]
        order[places] = suffixes
        h *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int, lane: int = 1024) -> np.ndarray:
    """Symbols that each suffix shares with the one sorted before it, counted up to ``depth``.

    Kasai: a suffix shares at most one symbol less than the suffix one position
    earlier did.  Stretches of the text are worked through side by side.  Where
    ``order`` leaves suffixes tied beyond ``depth``, a count can be too high,
    never too low, so counts that reach ``depth`` need an exact check.
    """
    n = len(text)
    padded = np.r_[text, np.full(depth + 1, -1, text.dtype)] if n else text
    before = np.full(n, n, np.int32)
    before[order[1:]] = order[:-1]
    shared, at = np.zeros(n, np.int32), np.arange(0, n, lane)
    stop, length = np.minimum(at + lane, n), np.zeros(len(at), np.int64)
    while len(at):
        other = before[at]
        same = (length < depth) & (other < n)
        same &= padded[np.minimum(at + length, n + depth)] == padded[np.minimum(other + length, n + depth)]
        same &= np.maximum(at, other) + length < n
        done = ~same
        shared[at[done]] = length[done]
        length = np.where(done, np.maximum(length - 1, 0), length + 1)
        at = at + done
        going = at < stop
        if not going.all():
            at, stop, length = at[going], stop[going], length[going]
    return shared


def _window_digests(text: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` symbols, wherever they stand."""
    digests = np.empty(max(0, len(text) - length + 1), np.uint64)
    for start in range(0, len(digests), HASHED_WINDOWS):
        some = text[start : start + HASHED_WINDOWS + length - 1]
        total = np.zeros(len(some) + 1, np.uint64)
        np.cumsum(some.astype(np.uint64) * powers(BASE, len(some)), out=total[1:])
        digests[start : start + HASHED_WINDOWS] = mixed((total[length:] - total[:-length]) * powers(BASE_INVERSE, len(some) + 1)[: len(some) - length + 1])
    return digests


def _runs(hit: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Byte spans that runs of repeated windows cover."""
    edges = np.flatnonzero(np.diff(np.r_[False, hit, False].astype(np.int8)))
    return [(int(a), int(b) - 1 + length) for a, b in zip(edges[::2], edges[1::2], strict=True)]


def _pieces(group: pa.Table) -> Iterator[pa.Table]:
    """A shard's segments in pieces of bounded size.  What has one anchor and part stays together; nothing else can be equal."""
    group = group.sort_by([("anchor", "ascending"), ("part", "ascending")])
    anchor, part = group["anchor"].to_numpy(), group["part"].to_numpy()
    starts = np.flatnonzero(np.r_[True, (np.diff(anchor) != 0) | (np.diff(part) != 0)])
    ends = np.r_[starts[1:], group.num_rows]
    until = np.cumsum(group["end"].to_numpy() - group["start"].to_numpy())
    first, before = 0, 0
    for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
        if start > first and until[end - 1] - before > SORTED_BYTES:
            yield group.slice(first, start - first)
            first, before = start, until[start - 1]
    yield group.slice(first)


def _shard(length: int):
    """Repeated windows of the single segments of a shard, and for spread anchors the sorted windows that are still single."""

    def compare(group: pa.Table) -> pa.Table:
        parts = [np.frombuffer(b.as_buffer(), np.uint8) for b in group["bytes"].combine_chunks()]
        sizes = np.array([len(p) for p in parts])
        starts = np.r_[0, np.cumsum(sizes + 1)[:-1]]
        text = np.zeros(int((sizes + 1).sum()), np.int16)  # 0 stands between segments, so no repeat crosses it
        for start, part in zip(starts, parts, strict=True):
            text[start : start + len(part)] = part.astype(np.int16) + 1
        order = suffix_array(text, length)
        shared = common_prefixes(text, order, length) >= length
        windows_of = _window_digests(text, length)
        candidates = np.flatnonzero(shared[order[1:]]) + 1
        a, b = order[candidates - 1], order[candidates]
        fits = (a < len(windows_of)) & (b < len(windows_of))
        shared[b] = fits
        shared[b[fits]] = windows_of[a[fits]] == windows_of[b[fits]]
        hit = shared.copy()
        hit[order[:-1][shared[order[1:]]]] = True
        spread, copies = group["spread"].to_numpy(), group["copies"].to_numpy()
        rows, spans, windows = [], [], []
        for i, (start, size) in enumerate(zip(starts.tolist(), sizes.tolist(), strict=True)):
            own = hit[start : start + size - length + 1]
            found = _runs(own, length) if copies[i] == 1 else []
            digests = None
            if spread[i]:
                digests = windows_of[start : start + size - length + 1].tobytes()
            if found or digests:
                rows.append(i)
                spans.append([x for span in found for x in span])
                windows.append(digests)
        kept = group.select(["doc_id", "text_hash", "start", "copies"]).take(pa.array(rows, pa.int64()))
        return kept.append_column("spans", pa.array(spans, pa.list_(pa.int64()))).append_column("windows", pa.array(windows, pa.binary()))

    return lambda group: pa.concat_tables([compare(piece) for piece in _pieces(group)])


def _ranges(count: int):
    """Deals the windows of spread segments to ``count`` ranges of their digests, sorted, one row a range and batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            digests = [np.frombuffer(w.as_buffer(), np.uint64) for w in batch.column("windows")]
            sizes = [len(d) for d in digests]
            every, segment = np.concatenate(digests), np.repeat(batch.column("segment").to_numpy(), sizes)
            offset = np.concatenate([np.arange(s) for s in sizes])
            single = np.repeat(batch.column("copies").to_numpy() == 1, sizes)
            order = np.argsort(every)
            every, segment, offset, single = every[order], segment[order], offset[order], single[order]
            cuts = np.searchsorted(every, (np.arange(1, count, dtype=np.float64) * (2.0**64 / count)).astype(np.uint64))
            pieces = [np.split(x, cuts) for x in (every, segment, offset.astype(np.int64), single.astype(np.int64))]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(count), pa.int32()), *(pa.array([x.tobytes() for x in p], pa.binary()) for p in pieces)], ["range", "digests", "segments", "offsets", "single"])

    return run


def _merge(group: pa.Table) -> pa.Table:
    """Windows of single segments that occur in another sorted list, or again in their own."""
    read = lambda name, kind: [np.frombuffer(b.as_buffer(), kind) for b in group[name].combine_chunks()]
    lists = read("digests", np.uint64)
    every = np.sort(np.concatenate(lists), kind="stable")
    found = []
    for digests, segment, offset, single in zip(lists, read("segments", np.int64), read("offsets", np.int64), read("single", np.int64), strict=True):
        times = np.searchsorted(every, digests, "right") - np.searchsorted(every, digests, "left")
        hit = (times > 1) & (single > 0)
        found.append((segment[hit], offset[hit]))
    segment, offset = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((offset, segment))
    segment, offset = segment[order], offset[order]
    cut = np.flatnonzero(np.diff(segment)) + 1
    return pa.table({"segment": pa.array(segment[np.r_[0, cut]] if len(segment) else segment, pa.int64()), "offsets": pa.array(np.split(offset, cut) if len(segment) else [], pa.list_(pa.int64()))})


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """Byte spans covered by ``length``-byte strings that start more than once in the corpus: ``doc_id, text_hash, start, end``.  Spans may overlap."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    kind = rows.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in utf8_slices(batch.column("text")):
                anchor, digest, text, start, end = segments(data, offsets, length)
                of = pa.array(text + row)
                yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(digest.view(np.int64)), batch.column("doc_id").take(of), batch.column("text_hash").take(of), pa.array(start), pa.array(end)], ["anchor", "digest", "doc_id", "text_hash", "start", "end"])

    found = keep(rows.mapInArrow(cut, f"anchor long, digest long, doc_id {kind}, text_hash long, start long, end long"), "segments")
    place = F.struct("doc_id", "text_hash", "start", "end")
    distinct = found.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("place"))
    distinct = keep(distinct, "distinct-segments")
    whole = found.join(distinct.where("copies > 1").select("anchor", "digest"), ["anchor", "digest"]).select("doc_id", "text_hash", "start", "end")

    anchors = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    mixed_up = distinct.join(anchors, "anchor").withColumn("parts", F.ceil(F.col("kinds") / ANCHOR_SEGMENTS).cast("int"))
    part = F.when(F.col("parts") > 1, F.pmod("digest", F.col("parts"))).otherwise(F.lit(0))
    mixed_up = keep(mixed_up.select("anchor", "digest", "copies", "place.*", (F.col("parts") > 1).alias("spread"), part.alias("part")), "mixed-segments")
    shards = (mixed_up.agg(F.sum(F.col("end") - F.col("start"))).first()[0] or 0) // SHARD_BYTES + 1
    per_text = mixed_up.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("anchor", "copies", "spread", "part", "start", "end")).alias("own")).alias("s")
    t = rows.alias("t")
    texts = t.join(per_text, F.col("t.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("t.text_hash") == F.col("s.text_hash")))
    texts = texts.select("t.doc_id", "t.text_hash", F.encode("text", "utf-8").alias("data"), F.explode("own").alias("own"))
    pieces = texts.select("doc_id", "text_hash", "own.*", F.substring("data", (F.col("own.start") + 1).cast("int"), (F.col("own.end") - F.col("own.start")).cast("int")).alias("bytes"))
    compared = pieces.groupBy(F.pmod(F.xxhash64("anchor", "part"), F.lit(shards))).applyInArrow(
        _shard(length), f"doc_id {kind}, text_hash long, start long, copies long, spans array<long>, windows binary"
    )
    compared = keep(compared, "compared-segments")
    pairs = F.explode(F.sequence(F.lit(0), F.size("spans") - 2, F.lit(2)))
    inside = compared.where("size(spans) > 0").select("doc_id", "text_hash", "start", "spans", pairs.alias("i"))
    inside = inside.select("doc_id", "text_hash", (F.col("start") + F.get("spans", F.col("i"))).alias("a"), (F.col("start") + F.get("spans", F.col("i") + 1)).alias("b"))
    spans = whole.union(inside)

    spread = compared.where("windows is not null").withColumn("segment", F.xxhash64("doc_id", "text_hash", "start"))
    ranges = spread.count() // ANCHOR_SEGMENTS
    if ranges:
        across = (
            spread.select("segment", "copies", "windows").mapInArrow(_ranges(ranges), "range int, digests binary, segments binary, offsets binary, single binary")
            .groupBy("range").applyInArrow(_merge, "segment long, offsets array<long>")
        )
        across = across.join(spread.select("segment", "doc_id", "text_hash", "start"), "segment").select("doc_id", "text_hash", F.explode("offsets").alias("offset"), "start")
        spans = spans.union(across.select("doc_id", "text_hash", F.col("start") + F.col("offset"), F.col("start") + F.col("offset") + length))
    return spans


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Cuts every byte covered by a ``length``-byte string that also starts elsewhere in the corpus, the same text included.

    Returns ``row`` (the document as a struct), ``n_bytes``, ``removed`` (the
    cut spans as flat starts and ends, in UTF-8 bytes) and ``kept`` (the bytes
    left).  Null texts count as empty; nothing is cut from texts that are
    shorter than ``length``.  Repeated rows repeat each other.
    """
    spans = repeated_spans(docs, length).groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")).alias("s")
    d = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash")).alias("d")
    joined = d.join(spans, F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("d.text_hash") == F.col("s.text_hash")), "left")
    joined = joined.select("row", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, starts, ends in zip(batch.column("row").field("text").to_pylist(), batch.column("starts").to_pylist(), batch.column("ends").to_pylist(), strict=True):
                data, merged = (text or "").encode(), []
                for start, end in zip(starts or (), ends or (), strict=True):
                    if merged and start <= merged[-1]:
                        merged[-1] = max(merged[-1], end)
                    else:
                        merged += [start, end]
                bounds = [0, *merged, len(data)]
                sizes.append(len(data))
                removed.append(merged)
                kept.append(b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(pa.int64())), pa.array(kept, pa.binary())], ["row", "n_bytes", "removed", "kept"])

    schema = T.StructType([joined.schema["row"], T.StructField("n_bytes", T.LongType()), T.StructField("removed", T.ArrayType(T.LongType())), T.StructField("kept", T.BinaryType())])
    return joined.mapInArrow(cut, schema)
