"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation of the centred vectors.

The centred rows form a tall matrix X that is never gathered.  Each step sends
a few directions v to all tasks; a task works out u = Xv for its rows and adds
up Xᵀu, which has the size of the directions.  New directions are made
orthogonal to all earlier ones, on both sides.  The products fill a small
bidiagonal matrix (of blocks, as several directions go at once), whose singular
vectors and values give the principal components and their deviations.

The left vectors u are as long as the table, so they aren't stored: each is a
combination of X's columns, and its few coefficients are kept instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Directions that go through the table together, and the error of a component's deviation, relative to the largest, that ends the steps.
BLOCK = 16
TOLERANCE = 1e-12
#: Entries are scaled and rounded down to whole numbers, so that sums over any number of rows are exact.
SCALE, OFFSET = 1024, 100_000


def whole_entries(lists: pa.Array) -> np.ndarray:
    """A row of whole numbers for each vector; all have one length."""
    x = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
    return np.floor(SCALE * x).astype(np.int64) + OFFSET


def usable(length: int | None = None) -> F.Column:
    """Vectors that have entries, all of them finite, and of the given length if there is one."""
    fine = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & (F.size("embedding") > 0)
    return F.coalesce(fine & (F.size("embedding") == length) if length else fine, F.lit(False))


def _summed(vectors: DataFrame, table: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """``table`` of the rows, added up over all of them.  Its size doesn't depend on the number of rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = table(whole_entries(batch.column("embedding")))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), pa.array(total.tolist(), pa.list_(pa.from_numpy_dtype(total.dtype)))], ["line", "cells"])

    parts = vectors.select("embedding").mapInArrow(run, f"line int, cells array<{kind}>")
    cells = parts.select("line", F.posexplode("cells").alias("column", "cell")).groupBy("line", "column").agg(F.sum("cell").alias("cell")).toArrow()
    line, column = (cells[c].to_numpy() for c in ("line", "column"))
    total = np.zeros((line.max(initial=-1) + 1, column.max(initial=-1) + 1), cells["cell"].to_numpy().dtype)
    total[line, column] = cells["cell"].to_numpy()
    return total


@dataclass
class Whitening:
    """Components in rows by falling variance, fitted on ``n`` vectors with the entry sums ``sums``."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates; NaN along a component without variance."""
        flat = self.variances > TOLERANCE * max(self.total_variance, 1e-300)
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(flat, (x - self.sums / self.n) @ self.components.T / np.sqrt(self.variances), np.nan)

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Exact sum over the entries of (n x - sum)²; None where a long can't hold it."""
        far = self.n * x - self.sums
        if np.square(far.astype(float)).sum(1).max(initial=0) < 2**62:
            return (far * far).sum(1).tolist()
        exact = [sum(int(v) ** 2 for v in row) for row in far]
        return [v if v < 2**63 else None for v in exact]


def _orthonormal(columns: np.ndarray, earlier: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Directions at right angles to ``earlier`` and each other, and the factors that give ``columns`` from them.

    Where a column adds nothing new, a random direction with the factor 0 stands in.
    """
    size = np.abs(columns).max(initial=0.0)
    found, factors = np.zeros((len(columns), 0)), np.zeros((columns.shape[1], columns.shape[1]))
    for k in range(min(columns.shape[1], len(columns) - earlier.shape[1])):
        before, new = np.column_stack([earlier, found]), columns[:, k].copy()
        for _ in range(3):
            part = before.T @ new
            factors[: found.shape[1], k] += part[earlier.shape[1] :]
            new -= before @ part
        length = np.linalg.norm(new)
        if length > 1e-13 * size * len(columns):
            factors[k, k] = length
        else:
            new = rng.normal(size=len(columns))
            for _ in range(3):
                new -= before @ (before.T @ new)
            length = np.linalg.norm(new)
        found = np.column_stack([found, new / length])
    return found, factors


def fit(vectors: DataFrame, components: int = 8, block: int = BLOCK, seed: int = 5) -> Whitening | None:
    """Finds the leading principal components of ``vectors`` (column ``embedding``).

    All usable vectors of the most frequent length count, repeated ones each
    time.  Returns None if there is none.
    """
    rows = vectors.where(usable())
    sizes = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if sizes is None:
        return None
    length, n = sizes
    rows = vectors.where(usable(length))
    sums = _summed(rows, lambda x: x.sum(0, keepdims=True), "long")[0]
    mean, rng = sums / n, np.random.default_rng(seed)
    v = np.linalg.qr(rng.normal(size=(length, min(max(block, components), length))))[0]
    right, left, back = v, np.zeros((length, 0)), np.zeros((length, 0))  # v, coefficients of u, and Xᵀu
    while True:
        def products(x: np.ndarray, v: np.ndarray = v) -> np.ndarray:
            x = x - mean
            squares = np.zeros((1, v.shape[1]))
            squares[0, 0] = np.square(x).sum()
            return np.concatenate([x.T @ (x @ v), squares])

        sent = _summed(rows, products, "double") / n
        total, got = float(sent[-1, 0]), sent[:-1]
        # u = Xv without its parts along the earlier ones, twice; products of X with any combination follow from those known.
        new = v
        for _ in range(2):
            known = back.T @ new
            new, got = new - left @ known, got - back @ known
        sizes_, turn = np.linalg.eigh((new.T @ got + got.T @ new) / 2)
        real = sizes_ > 1e-14 * max(total, 1e-300)
        turn = turn[:, real] / np.sqrt(sizes_[real])
        left, back = np.column_stack([left, new @ turn]), np.column_stack([back, got @ turn])
        # The bidiagonal matrix of blocks: how each u meets each v.
        _, deviations, mixed = np.linalg.svd(back.T @ right, full_matrices=False)
        rest = back - right @ (right.T @ back)
        v, _ = _orthonormal(rest[:, back.shape[1] - real.sum() :], right, rng)
        if not v.shape[1] or _settled(back, right, rest, components):
            break
        right = np.column_stack([right, v])
    found = np.zeros((min(components, length), length))
    variances = np.zeros(len(found))
    k = min(len(found), len(deviations))
    found[:k], variances[:k] = (right @ mixed[:k].T).T, deviations[:k] ** 2
    if k < len(found):  # directions without variance complete the list
        found[k:] = _orthonormal(np.zeros((length, len(found) - k)), found[:k].T, rng)[0].T
    found *= np.sign(found[np.arange(len(found)), np.abs(found).argmax(1)])[:, None]
    return Whitening(n, sums, found, variances, total)


def _settled(back: np.ndarray, right: np.ndarray, rest: np.ndarray, components: int) -> bool:
    """Whether what the wanted components still miss is too small to change them."""
    turn, deviations, _ = np.linalg.svd(back.T @ right, full_matrices=False)
    if len(deviations) < components:
        return False
    return np.linalg.norm(rest @ turn[:, :components], axis=0).max() <= TOLERANCE * deviations[0]


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest entry by which the covariance of the whitened vectors differs from the identity matrix."""

    def products(x: np.ndarray) -> np.ndarray:
        y = np.column_stack([np.ones(len(x)), np.nan_to_num(model.project(x))])
        return y.T @ y

    sums = _summed(vectors.where(usable(len(model.sums))), products, "double") / model.n
    covariance = sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:])
    spread = ~np.isnan(model.project(model.sums[None] / model.n)[0])
    return float(np.abs(covariance - np.eye(len(covariance)))[np.ix_(spread, spread)].max(initial=0.0))


def whiten(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """Returns ``row`` (the vector's own columns as a struct), ``deviation`` and ``whitened``, a value for each component.

    Vectors that are null or empty, hold null or non-finite entries, or have
    another length than those of the fit give no row; repeated rows give one
    each.  A component without variance gives null, and an empty table, or one
    without a usable vector, an empty result.
    """
    rows = vectors.where(usable(len(model.sums)) if model else F.lit(False)).select(F.struct("*").alias("row"), "embedding")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = whole_entries(batch.column("embedding"))
                y = model.project(x)
                values = pa.array(y.ravel(), mask=np.isnan(y.ravel()))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(y) + 1, dtype=np.int32) * y.shape[1]), values)
                yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(model.deviation(x), pa.int64()), lists], ["row", "deviation", "whitened"])

    return rows.mapInArrow(run, T.StructType([rows.schema["row"], T.StructField("deviation", T.LongType()), T.StructField("whitened", T.ArrayType(T.DoubleType()))]))
