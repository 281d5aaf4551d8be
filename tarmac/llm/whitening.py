"""Embedding whitening by spectral divide-and-conquer.

The covariance of all vectors is split at a shift: the polar factor of the shifted
matrix, found by dynamically weighted Halley steps (QDWH), tells the eigenvalues above
the shift from those below, and with it come projectors on both invariant subspaces.
Each is split again until single directions are left. Rows are then centred,
projected on the leading directions and scaled to unit variance.

Entries are whole numbers, and the sums behind mean and covariance are exact, so the
result doesn't depend on how rows are spread over tasks. Only sums over rows reach
Spark's driver: a matrix of the vectors' length, whatever the number of rows.

Rows without a vector are left out, as are those whose vector is shorter or longer
than most. Repeated rows count each time. Directions without variance (as with a
single row) give 0 for every row. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.vectors import common_length, matrix

EPS = np.finfo(float).eps
SHIFTS = (0.0, 0.11, -0.11, 0.23, -0.23, 0.37, -0.37, 0.53, -0.53, 0.71, -0.71)


def polar_factor(a: np.ndarray, steps: int = 30) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix: its eigenvalues become their signs."""
    n = len(a)
    x, least = a / np.linalg.norm(a), EPS
    for _ in range(steps):
        d = np.cbrt(4 * (1 - least**2) / least**4)
        wa = np.sqrt(1 + d) + 0.5 * np.sqrt(8 - 4 * d + 8 * (2 - least**2) / (least**2 * np.sqrt(1 + d)))
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(wc) * x, np.eye(n)]))
        new = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:n] @ q[n:].T
        moved = np.linalg.norm(new - x)
        x, least = (new + new.T) / 2, min(1.0, least * (wa + wb * least**2) / (1 + wc * least**2))
        if moved < 1e-14 * n:
            break
    return x


def split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the invariant subspaces above and below a shift, or None if all eigenvalues are equal."""
    n = len(a)
    middle = np.trace(a) / n
    spread = np.linalg.norm(a - middle * np.eye(n)) / np.sqrt(n)
    if spread <= 4 * EPS * n * abs(middle):
        return None
    start = np.random.default_rng(n).standard_normal((n, n))
    for part in SHIFTS:  # a shift that meets an eigenvalue doesn't separate; the next one does
        sign = polar_factor(a - (middle + part * spread) * np.eye(n))
        above = round((np.trace(sign) + n) / 2)
        if 0 < above < n and np.linalg.norm(sign @ sign - np.eye(n)) < 1e-10 * n:
            projector = (sign + np.eye(n)) / 2
            basis, _ = np.linalg.qr(projector @ start[:, :above])
            basis, _ = np.linalg.qr(projector @ basis, mode="complete")
            return basis[:, :above], basis[:, above:]
    return None


def leading_directions(a: np.ndarray, count: int) -> np.ndarray:
    """Unit eigenvectors of the ``count`` largest eigenvalues, as columns by falling eigenvalue."""
    bases = split(a) if len(a) > 1 else None
    if bases is None:
        return np.eye(len(a))[:, :count]
    found: list[np.ndarray] = []
    for basis in bases:
        if (left := count - sum(f.shape[1] for f in found)) > 0:
            inner = basis.T @ a @ basis
            found.append(basis @ leading_directions((inner + inner.T) / 2, left))
    return np.hstack(found)


@dataclass(frozen=True)
class Whitening:
    """What ``fit`` learnt: row count, exact sums by dimension, and the leading directions with their variances."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of the rows of ``x``."""
        whole = np.array([s // self.n for s in self.sums])
        rest = np.array([s % self.n / self.n for s in self.sums])
        flat = self.variances <= 0
        return np.where(flat, 0.0, ((x - whole) - rest) @ self.directions / np.sqrt(np.where(flat, 1.0, self.variances)))


def _summed(rows: DataFrame, partial, kind: str) -> np.ndarray:
    """Sums of square or flat arrays that ``partial`` makes of each batch of vectors; every task adds up its own first."""

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = partial(batch.column("x"))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    sums = rows.select("x").mapInArrow(tasks, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sums.orderBy("at").collect()])


def fit(rows: DataFrame, width: int, components: int = 8) -> Whitening:
    """Learn the whitening of all ``rows`` (x: whole numbers, ``width`` of them each)."""
    n = rows.count()
    sums = [int(s) for s in _summed(rows, lambda x: matrix(x, width).sum(axis=0), "long")]
    middle = np.array([round(s / n) for s in sums])

    def products(x: pa.Array) -> np.ndarray:
        centred = (matrix(x, width) - middle).astype(float)
        if len(centred) * float(np.abs(centred).max()) ** 2 >= 2**53:
            raise ValueError("entries are too large for exact sums of products; use a smaller scale")
        return (centred.T @ centred).astype(np.int64)

    both = _summed(rows, products, "long").reshape(width, width)
    off = [s - n * int(m) for s, m in zip(sums, middle)]  # what rounding the mean left over
    covariance = np.array([[(n * int(both[i, j]) - off[i] * off[j]) / n**2 for j in range(width)] for i in range(width)])
    trace = np.trace(covariance)
    directions = leading_directions(covariance, min(components, width))
    directions = directions * np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(directions.shape[1])])
    variances = np.einsum("ik,ij,jk->k", directions, covariance, directions)
    variances = np.where(variances > 8 * EPS * width * trace, variances, 0.0)
    return Whitening(n, sums, directions, variances, variances / trace if trace > 0 else variances)


def identity_error(rows: DataFrame, width: int, fitted: Whitening) -> float:
    """Largest absolute entry of the whitened rows' covariance minus the identity, over directions with variance."""
    live = fitted.variances > 0
    if not live.any():
        return 0.0
    means = _summed(rows, lambda x: fitted.apply(matrix(x, width))[:, live].sum(axis=0), "double") / fitted.n

    def products(x: pa.Array) -> np.ndarray:
        centred = fitted.apply(matrix(x, width))[:, live] - means
        return centred.T @ centred

    k = int(live.sum())
    return float(np.abs(_summed(rows, products, "double").reshape(k, k) / fitted.n - np.eye(k)).max())


SCHEMA = (
    "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
)


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "x", components: int = 8) -> DataFrame:
    """Whitened coordinates of every row, one output row per component.

    Besides them: ``n`` fitted rows, ``deviation`` (exact squared distance from the
    mean, times n squared), the ``explained`` share of all variance, and
    ``identity_error``, which tells how far the result's covariance is from the identity.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<long>").alias("x"))
    width = common_length(rows, "x")
    if not width:
        return vectors.sparkSession.createDataFrame([], SCHEMA)
    rows = rows.where(F.size("x") == width)
    fitted = fit(rows, width, components)
    error = identity_error(rows, width, fitted)

    @F.pandas_udf("array<double>")
    def whitened(x: pd.Series) -> pd.Series:
        return pd.Series(list(fitted.apply(np.stack(x.to_list()))) if len(x) else [], dtype=object)

    def squared(total, d):
        return (total + d * d).cast("decimal(38,0)")

    apart = F.zip_with("x", F.lit(fitted.sums), lambda x, s: (x * fitted.n - s).cast("decimal(38,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), squared)
    out = rows.select("vec_id", deviation.alias("deviation"), F.posexplode(whitened("x")).alias("at", "whitened"))
    return out.select(
        "vec_id",
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(fitted.explained.tolist()), F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
