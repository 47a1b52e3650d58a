"""Ranked search against scores of every document for every item in plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from logsmith.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def ranked(docs, items, k):
    counted = [(doc_id, terms(text)) for doc_id, text in docs]
    n_docs, length = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, count in counted:
            norm = 100 - 75 + 75 * sum(count.values()) * n_docs // length
            score = sum(
                times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (1_000_000_000 * count[t] // (1000 * count[t] + 8 * norm))
                for t, times in terms(text).items() if t in count
            )
            if score:
                scores.append((-score, doc_id is not None, doc_id or 0))
        found += [(item_id, place, doc_id if known else None, -score) for place, (score, known, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=repr)


@pytest.mark.parametrize("segment_rows", [search.SEGMENT_ROWS, 7])
def test_search_equals_scoring_every_document(spark, docs, rows, segment_rows):
    # Items made up from the corpus: rare and frequent words, repeats, other cases, no words, words that nothing holds.
    items = [(i, " ".join((rows[i][1] or "").split()[: 4 + i % 20] * (1 + i % 2)).upper()) for i in range(0, 40, 3)]
    items += [(100, None), (101, " ... "), (102, "é漢😀 X nothing-holds-this"), (103, "word"), (103, "word"), (None, "word ab")]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = search.search(docs, table, k=5, segment_rows=segment_rows)
    assert sorted(map(tuple, got.collect()), key=repr) == ranked([r[:2] for r in rows], items, 5)


def test_empty_tables_find_nothing(spark, docs, no_docs):
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert search.search(no_docs, items).count() == search.search(docs, items.limit(0)).count() == 0


def test_accumulators_are_limited_and_exact():
    # Rare terms in a few documents and one term in all of them: the frequent one opens no accumulators.
    rng, n = np.random.default_rng(2), 2_000
    doc = np.concatenate([rng.choice(n, 30, replace=False), rng.choice(n, 40, replace=False), np.arange(n)])
    term, impact = np.repeat([0, 1, 2], [30, 40, n]), rng.integers(500, 1000, 70 + n)
    segment, weights = search.Segment(n, doc, term, impact, 3), np.array([90, 80, 1])
    docs, scores = segment.best(np.arange(3), weights, 10)
    full = np.zeros(n, np.int64)
    np.add.at(full, doc, weights[term] * impact)
    order = np.lexsort((np.arange(n), -full))[:10]
    assert docs.tolist() == order.tolist() and scores.tolist() == full[order].tolist()
    assert segment.created <= 70 and not segment.score.any()


def test_items_are_sent_in_blocks(spark):
    items = spark.createDataFrame([(i, f"a{i} b{i} c") for i in range(9)], "item_id long, text string")
    blocks = list(search.query_blocks(items, most=5))
    assert [i for b in blocks for i in b.ids] == list(range(9)) and max(len(b.hashes) for b in blocks) <= 7
