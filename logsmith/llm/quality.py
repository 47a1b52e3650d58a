"""Quality classifier by positive-unlabelled learning.

The model is trained on trusted good texts and on unlabelled texts of the
corpus.  With the share of good texts in the corpus known (the class prior),
the risk of taking unlabelled texts for bad ones is corrected by the good ones
among them; the corrected part may not fall below zero, which keeps a flexible
model from fitting the noise (the non-negative unbiased risk).

The unlabelled side is every text of the corpus: one pass groups like texts, and
each group counts with its mean features and its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsmith.llm.texts import LOWER, SPACE, utf8_slices, word_hashes, words

#: Labelled texts that training reads at most.
SAMPLE_ROWS = 6_000
#: Unlabelled texts are grouped by the signs of so many projections of their features.
GROUP_BITS = 12

_KINDS = np.zeros(256, np.int64)  # other marks
_KINDS[SPACE] = 1
_KINDS[ord("\n")] = 2
_KINDS[ord("a") : ord("z") + 1] = 3
_KINDS[ord("A") : ord("Z") + 1] = 4
_KINDS[ord("0") : ord("9") + 1] = 5
for _mark in ".,":
    _KINDS[ord(_mark)] = 6
for _k, _mark in enumerate("|#$%&*!?<>{}=\"'/:;-_()@", 7):
    _KINDS[ord(_mark)] = _k
_KINDS[128:] = 30
N_KINDS = 31
N_FEATURES = N_KINDS + 6


def features(column: pa.Array) -> np.ndarray:
    """One row per text: shares of kinds of characters, repetition of words, word length and size."""
    found = []
    for _, data, offsets in utf8_slices(column):
        n = len(offsets) - 1
        sizes = np.diff(offsets)
        text = np.repeat(np.arange(n), sizes)
        shares = np.bincount(text * N_KINDS + _KINDS[data], minlength=n * N_KINDS).reshape(n, N_KINDS) / np.maximum(sizes, 1)[:, None]
        starts, ends, bounds = words(data, offsets)
        hashes, count = word_hashes(data, starts, ends), np.diff(bounds)
        of = np.repeat(np.arange(n), count)
        per_word = lambda hits, of=of, n=n, count=count: np.bincount(of, hits, minlength=n) / np.maximum(count, 1)
        again = np.zeros((2, len(hashes)))
        for k in (1, 2):
            again[k - 1, k:] = (hashes[k:] == hashes[:-k]) & (of[k:] == of[:-k])
        order = np.lexsort((hashes, of))
        seen = np.zeros(len(hashes))
        seen[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]) & (of[order[1:]] == of[order[:-1]])
        marked = ~np.isin(_KINDS[LOWER[data[ends - 1]]], (3, 5, 6, 30)) if len(ends) else np.zeros(0)
        found.append(np.column_stack([
            np.sqrt(shares), per_word(again[0]), per_word(again[1]), per_word(seen), per_word(marked),
            np.log1p(per_word(ends - starts)), np.log1p(count) / 10,
        ]))
    return np.concatenate(found) if found else np.zeros((0, N_FEATURES))


@dataclass
class Model:
    """One hidden layer over standardised features; ``scale`` and ``shift`` turn its output into a probability."""

    mean: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]
    scale: float = 1.0
    shift: float = 0.0

    def output(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh(np.clip((x - self.mean) / self.spread, -8, 8) @ w1 + b1) @ w2 + b2

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.output(x) + self.shift, -30, 30)))


def fit_non_negative(positive: np.ndarray, unlabelled: np.ndarray, sizes: np.ndarray, prior: float, hidden: int = 16, steps: int = 1500, seed: int = 7) -> Model:
    """Minimises ``prior * R+(positive) + max(0, R-(unlabelled) - prior * R-(positive))`` with the logistic loss.

    Row i of ``unlabelled`` stands for ``sizes[i]`` texts.
    """
    rng, share = np.random.default_rng(seed), sizes / sizes.sum()
    mean = share @ unlabelled
    spread = np.sqrt(share @ (unlabelled - mean) ** 2) + 1e-3
    upto = np.cumsum(share)[:-1]
    w = [rng.normal(0, 0.3, (len(mean), hidden)), np.zeros(hidden), rng.normal(0, 0.3, hidden), np.zeros(1)]
    model = Model(mean, spread, w)
    m, v = [np.zeros_like(a) for a in w], [np.zeros_like(a) for a in w]
    good, web = (np.clip((a - mean) / spread, -8, 8) for a in (positive, unlabelled))
    for step in range(1, steps + 1):
        x = np.concatenate([good[rng.integers(0, len(good), 512)], web[np.searchsorted(upto, rng.random(512), "right")]])
        h = np.tanh(x @ w[0] + w[1])
        chance = 1 / (1 + np.exp(-np.clip(h @ w[2] + w[3], -30, 30)))
        loss_as_bad = -np.log(1 - chance + 1e-12)
        as_bad = loss_as_bad[512:].mean() - prior * loss_as_bad[:512].mean()
        slope = np.zeros(1024)
        if as_bad >= 0:
            slope[:512] = prior * (chance[:512] - 1) - prior * chance[:512]
            slope[512:] = chance[512:]
        else:  # step back from where the corrected risk went below zero
            slope[:512] = prior * chance[:512]
            slope[512:] = -chance[512:]
        slope /= 512
        back = np.outer(slope, w[2]) * (1 - h * h)
        for k, g in enumerate((x.T @ back + 1e-4 * w[0], back.sum(0), h.T @ slope + 1e-4 * w[2], slope.sum(keepdims=True))):
            m[k] = 0.9 * m[k] + 0.1 * g
            v[k] = 0.999 * v[k] + 0.001 * g * g
            w[k] -= 0.01 * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)
    return model


def calibrate(model: Model, x: np.ndarray, good: np.ndarray) -> Model:
    """Fits ``scale`` and ``shift`` to labelled texts by Newton's method, so that a score is a probability."""
    out, target = model.output(x), np.where(good > 0, (good.sum() + 1) / (good.sum() + 2), 1 / ((1 - good).sum() + 2))
    a = np.column_stack([out, np.ones(len(out))])
    theta = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ theta, -30, 30)))
        step = np.linalg.solve((a * (p * (1 - p) + 1e-6)[:, None]).T @ a + 1e-3 * np.eye(2), a.T @ (p - target) + 1e-3 * (theta - [1, 0]))
        theta -= np.clip(step, -2, 2)
    model.scale, model.shift = max(float(theta[0]), 1e-3), float(theta[1])
    return model


def sample_texts(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``text, label`` of the ``rows`` labelled documents with the lowest hashes of their ids; the ids are bounded, so they are broadcast.

    Of documents with the same id the text that sorts first is taken, and of their labels the highest.
    """
    ids = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = ids.orderBy(F.xxhash64(F.col("doc_id"), F.lit("sample")), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.min("label").alias("label")).drop("doc_id")


def group_texts(docs: DataFrame, mean: np.ndarray, spread: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean features and sizes of at most ``2 ** GROUP_BITS`` groups that hold every text of ``docs``.

    A group's texts lie on the same side of ``mean`` in every one of ``GROUP_BITS`` random directions.
    """
    directions = np.random.default_rng(5).normal(size=(N_FEATURES, GROUP_BITS)) / spread[:, None]

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((1 << GROUP_BITS, N_FEATURES + 1))
        for batch in batches:
            x = features(batch.column("text"))
            np.add.at(sums, ((x - mean) @ directions > 0) @ (1 << np.arange(GROUP_BITS)), np.column_stack([x, np.ones(len(x))]))
        used = np.flatnonzero(sums[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(column) for column in sums[used].T.copy())], names)

    names = ["group", *(f"x{k}" for k in range(N_FEATURES)), "size"]
    found = docs.select("text").mapInArrow(grouped, "group long, " + ", ".join(f"{name} double" for name in names[1:]))
    table = found.groupBy("group").agg(*[F.sum(name).alias(name) for name in names[1:]]).orderBy("group").toArrow()
    sums = np.column_stack([table[name].to_numpy() for name in names[1:]])
    return np.round(sums[:, :-1] / sums[:, -1:], 9), sums[:, -1]  # rounded, for the order of a sum's terms varies


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Model | None:
    """Fits the classifier from ``labels`` (``doc_id, label``; 1 is good) and all texts of ``docs``.

    Reads at most ``rows`` labelled texts, which also give the class prior and
    the scale of the scores.  Returns None if no document has the label 1.
    """
    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = features(batch.column("text")).astype(np.float32)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), N_FEATURES).cast(pa.list_(pa.float32()))], ["label", "x"])

    labels = labels.where("label is not null").select("doc_id", F.col("label").cast("int").alias("label"))
    table = sample_texts(docs, labels, rows).select("text", "label").mapInArrow(vectors, "label int, x array<float>").toArrow()
    if not table.num_rows:
        return None
    label, x = table["label"].to_numpy(), np.stack(table["x"].to_numpy()).astype(float)
    order = np.lexsort((*x.T, label))  # the same model however the rows arrive
    label, x = label[order], x[order]
    if not (label == 1).any():
        return None
    groups, sizes = group_texts(docs, x.mean(0), x.std(0) + 1e-3)
    model = fit_non_negative(x[label == 1], groups, sizes, float(np.clip(label.mean(), 0.02, 0.98)))
    return calibrate(model, x, label.astype(float))


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """Returns ``row`` (the document as a struct) and ``score`` (0 to 1, higher is better).

    Null and empty texts get the score of an empty text.  Without a model every score is 0.5.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("text").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            got = model.score(features(batch.column("text"))) if model else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(got, pa.float64())], ["row", "score"])

    return rows.mapInArrow(run, T.StructType([rows.schema["row"], T.StructField("score", T.DoubleType())]))
