"""Ranked lexical search: term-at-a-time scoring with a limited number of accumulators.

Documents are scored by how often they hold a query's terms, rare terms
counting more and long documents less (BM25 in whole numbers).  Every task
indexes its own documents, one segment of bounded size after the other, and
ranks them for all queries: a query's terms are taken rarest first, and each
adds its part to the accumulators of the documents that hold it.  Once the
terms that are left can't lift a new document to the k-th best score reached
so far, no accumulators are created any more; those that exist are still
updated, so their scores are exact.  The best k of all segments are the result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsmith.llm.texts import utf8_slices, word_hashes, words

#: Terms are runs of ASCII letters, digits and characters outside ASCII; only A-Z are lower-cased.
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
APART = np.ones(256, bool)
for _first, _last in ("09", "AZ", "az"):
    APART[ord(_first) : ord(_last) + 1] = False
APART[128:] = False
#: Different terms of the queries that are sent to the tasks at a time, and postings and documents of one segment.
BLOCK_TERMS = 200_000
SEGMENT_POSTINGS = 3_000_000
SEGMENT_ROWS = 200_000


def query_terms(text: str | None) -> Counter[str]:
    return Counter(term.translate(_LOWER) for term in TERM.findall(text or ""))


_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


@dataclass
class Queries:
    """A block of queries: the sorted hashes of their terms, and each query's terms (places among the hashes) with repeats."""

    ids: list
    hashes: np.ndarray
    terms: list[tuple[np.ndarray, np.ndarray]]


def _block(ids: list, counts: list[Counter[str]]) -> Queries:
    names = sorted({term for count in counts for term in count})
    encoded = [name.encode() for name in names]
    ends = np.cumsum([len(e) for e in encoded], dtype=np.int64)
    hashes = word_hashes(np.frombuffer(b"".join(encoded), np.uint8), ends - [len(e) for e in encoded], ends) if names else np.zeros(0, np.uint64)
    order = np.argsort(hashes)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    at = dict(zip(names, place.tolist(), strict=True))
    terms = [(np.array([at[t] for t in count], np.int64), np.array(list(count.values()), np.int64)) for count in counts]
    return Queries(ids, hashes[order], terms)


def query_blocks(items: DataFrame, most: int = BLOCK_TERMS) -> Iterator[Queries]:
    """Reads ``item_id, text`` piece by piece; a block is full at ``most`` different terms."""
    ids, counts, seen = [], [], set()
    for row in items.select("item_id", "text").toLocalIterator():
        ids.append(row.item_id)
        counts.append(query_terms(row.text))
        seen |= counts[-1].keys()
        if len(seen) >= most:
            yield _block(ids, counts)
            ids, counts, seen = [], [], set()
    if seen:
        yield _block(ids, counts)


def _postings(texts: pa.Array, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of texts: terms of each text with repeats, and the postings (text, term, times) of the queries' terms."""
    for _, data, offsets in utf8_slices(texts):
        starts, ends, bounds = words(data, offsets, APART)
        sizes = np.diff(bounds)
        found = word_hashes(data, starts, ends)
        at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
        hit = hashes[at] == found
        pairs, times = np.unique(np.repeat(np.arange(len(sizes)), sizes)[hit] * len(hashes) + at[hit], return_counts=True)
        yield sizes, pairs // len(hashes), pairs % len(hashes), times


def statistics(docs: DataFrame, hashes: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all terms with repeats, and for each of the queries' terms the documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(hashes) + 2, np.int64)
        for batch in batches:
            for sizes, _, term, _ in _postings(batch.column("text"), hashes):
                total[:2] += (sizes > 0).sum(), sizes.sum()
                total[2:] += np.bincount(term, minlength=len(hashes))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["place", "n"])

    total = np.zeros(len(hashes) + 2, np.int64)
    sums = docs.select("text").mapInArrow(count, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    total[sums["place"].to_numpy()] = sums["n"].to_numpy()
    return int(total[0]), int(total[1]), total[2:]


def term_weights(documents: int, holding: np.ndarray) -> np.ndarray:
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in holding], np.int64)


class Segment:
    """An index of some documents that ranks them for one query after the other.  ``order`` places documents with equal scores."""

    def __init__(self, rows: int, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_terms: int):
        by_term = np.lexsort((doc, term))
        self.doc, self.impact = doc[by_term], impact[by_term]
        self.start = np.searchsorted(term[by_term], np.arange(n_terms + 1))
        self.most = np.zeros(n_terms, np.int64)
        used = np.flatnonzero(np.diff(self.start))
        if len(used):
            self.most[used] = np.maximum.reduceat(self.impact, self.start[used])
        self.score = np.zeros(rows, np.int64)
        #: Accumulators created so far, over all queries.
        self.created = 0

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best documents and their scores, equal scores by document number.  ``terms`` come rarest first."""
        left = np.append(np.cumsum((weights * self.most[terms])[::-1])[::-1], 0)  # what the terms from here on can add at most
        have, creating = np.zeros(0, np.int64), True
        for i, (term, weight) in enumerate(zip(terms.tolist(), weights.tolist(), strict=True)):
            docs, parts = (a[self.start[term] : self.start[term + 1]] for a in (self.doc, self.impact))
            if creating and len(have) >= k:
                kth = np.partition(self.score[have], len(have) - k)[len(have) - k]
                creating = left[i] >= kth
                if not creating:
                    have = np.sort(have)
            if creating:
                have = np.concatenate([have, docs[self.score[docs] == 0]])
                self.score[docs] += weight * parts
                have = have[self.score[have] > 0]
            elif len(docs):
                at = np.minimum(np.searchsorted(docs, have), len(docs) - 1)
                held = docs[at] == have
                self.score[have[held]] += weight * parts[at[held]]
        scores = self.score[have]
        self.score[have] = 0
        self.created += len(have)
        if len(have) > k:
            top = scores >= np.partition(scores, len(have) - k)[len(have) - k]
            have, scores = have[top], scores[top]
        order = np.lexsort((have, -scores))[:k]
        return have[order], scores[order]


def _rank_segments(queries: Queries, documents: int, length: int, holding: np.ndarray, k: int, segment_rows: int):
    """For each segment of a task the best documents of each query: ``query, doc_id, score``."""
    weights = term_weights(documents, holding)
    plans = []
    for terms, times in queries.terms:
        rarest = np.lexsort((terms, holding[terms]))
        plans.append((terms[rarest], (weights[terms] * times)[rarest]))

    def ranked(ids: list[pa.Array], sizes: list[np.ndarray], postings: list[tuple]) -> pa.RecordBatch:
        doc_ids = pa.chunked_array(ids).combine_chunks()
        by_id = pc.array_sort_indices(doc_ids, null_placement="at_start").to_numpy()
        place = np.empty(len(by_id), np.int64)
        place[by_id] = np.arange(len(by_id))
        doc, term, times = (np.concatenate(part) for part in zip(*postings, strict=True))
        norm = 25 + 75 * np.concatenate(sizes)[doc] * documents // length
        segment = Segment(len(by_id), place[doc], term, 1_000_000_000 * times // (1000 * times + 8 * norm), len(queries.hashes))
        found = [segment.best(*plan, k) for plan in plans]
        query = np.repeat(np.arange(len(found)), [len(docs) for docs, _ in found])
        rows = by_id[np.concatenate([docs for docs, _ in found])]
        return pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), doc_ids.take(pa.array(rows)), pa.array(np.concatenate([s for _, s in found]), pa.int64())], ["query", "doc_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes, postings, rows, held = [], [], [], 0, 0
        for batch in batches:
            first = 0
            for size, doc, term, times in _postings(batch.column("text"), queries.hashes):
                ids.append(batch.column("doc_id").slice(first, len(size)))
                sizes.append(size)
                postings.append((doc + rows, term, times))
                first, rows, held = first + len(size), rows + len(size), held + len(doc)
                if rows >= segment_rows or held >= SEGMENT_POSTINGS:
                    yield ranked(ids, sizes, postings)
                    ids, sizes, postings, rows, held = [], [], [], 0, 0
        if rows:
            yield ranked(ids, sizes, postings)

    return run


def search(docs: DataFrame, items: DataFrame, k: int = 10, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """The ``k`` best documents (``doc_id, text``) for each item (``item_id, text``): ``item_id, rank, doc_id, score``.

    Only scores above 0 count; equal scores come by ascending ``doc_id``, null
    first.  A null or empty text has no terms: such an item finds nothing and
    such a document is never found.  Every row is a document or an item of its
    own, repeated ones too.  Documents are read twice for each block of items,
    once to count terms.  An empty table on either side gives an empty result.

    Terms are compared by 64-bit hashes.
    """
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType
    names = T.StructType([T.StructField("query", T.IntegerType()), T.StructField("item_id", items.schema["item_id"].dataType)])
    result = spark.createDataFrame([], T.StructType([names["item_id"], T.StructField("rank", T.IntegerType()), T.StructField("doc_id", kind), T.StructField("score", T.LongType())]))
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    for queries in query_blocks(items):
        documents, length, holding = statistics(docs, queries.hashes)
        if not documents:
            break
        run = _rank_segments(queries, documents, length, holding, k, segment_rows)
        found = docs.select("doc_id", "text").mapInArrow(run, T.StructType([names["query"], result.schema["doc_id"], result.schema["score"]]))
        found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        ids = spark.createDataFrame(list(enumerate(queries.ids)), names)
        result = result.unionByName(found.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score"))
    return result
