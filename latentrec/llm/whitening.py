"""Whitening of embedding vectors along their leading principal components.

The components are found by contour integration (FEAST). The number of eigenvalues above a value follows from the signs of the
pivots of the shifted covariance, which brackets the wanted ones in short intervals. Solves with complex shifts around
an interval, summed by a quadrature rule, keep the part of a few random vectors that belongs to its eigenvalues.
Rayleigh-Ritz then gives the eigenvectors within that space. The work repeats until they are exact, and they must be as
many as the pivots say, so none is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latentrec.llm.embeddings import matrix, with_integers
from latentrec.llm.storage import stored
from latentrec.sources.tables import read_table

SHIFTS = 16
PER_INTERVAL = 4
#: Eigenvalues below this share of the greatest possible one count as 0.
NEGLIGIBLE = 1e-8
MOST_SWEEPS = 60


def eigenvalues_above(covariance: np.ndarray, value: float) -> int:
    """How many eigenvalues are greater than ``value``, by the signs of elimination pivots (Sylvester's law of inertia)."""
    size = np.abs(covariance).max()
    while True:
        rest = covariance - value * np.eye(len(covariance))
        above = 0
        for k in range(len(rest)):
            # The largest pivot left comes next, in rows and columns alike.
            order = [k, k + int(np.abs(np.diag(rest)[k:]).argmax())]
            rest[order] = rest[order[::-1]]
            rest[:, order] = rest[:, order[::-1]]
            pivot = rest[k, k]
            if abs(pivot) <= 1e-9 * size:
                break
            above += pivot > 0
            rest[k + 1 :, k + 1 :] -= np.outer(rest[k + 1 :, k] / pivot, rest[k, k + 1 :])
        else:
            return int(above)
        # Elimination can't go on with this value; one next to it will do.
        value += 1e-10 * size


def components_between(covariance: np.ndarray, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in (low, high], falling, and their unit eigenvectors as columns."""
    expected = eigenvalues_above(covariance, low) - eigenvalues_above(covariance, high)
    if not expected:
        return np.zeros(0), np.zeros((len(covariance), 0))
    size = np.abs(covariance).sum(axis=1).max()
    middle, radius = (low + high) / 2, (high - low) / 2
    angles = np.pi * (np.arange(SHIFTS) + 0.5) / SHIFTS
    # Half of a circle is enough: the other half gives the conjugate.
    steps = radius * np.exp(1j * angles)
    solvers = [np.linalg.inv((middle + step) * np.eye(len(covariance)) - covariance) for step in steps]
    space = np.random.default_rng(0).standard_normal((len(covariance), min(len(covariance), 2 * expected + 8)))
    before = np.inf
    for _ in range(MOST_SWEEPS):
        projected = sum((step * (solver @ space)).real for step, solver in zip(steps, solvers, strict=True)) / SHIFTS
        basis, _ = np.linalg.qr(projected)
        values, turned = np.linalg.eigh(basis.T @ covariance @ basis)
        space = basis @ turned
        off = np.abs(covariance @ space - space * values).max(axis=0)
        # Other directions can seem to have a value in the interval, but they aren't eigenvectors.
        exact = (values > low) & (values <= high) & (off <= 1e-11 * size)
        # Done once rounding alone is left, so that another sweep improves nothing.
        if exact.sum() == expected and off[exact].max() >= before / 2:
            return values[exact][::-1], space[:, exact][:, ::-1]
        before = off[exact].max() if exact.any() else np.inf
    raise ArithmeticError(f"found {exact.sum()} of {expected} components")


def _intervals(covariance: np.ndarray, low: float, high: float, most: int, narrowest: float) -> Iterator[tuple[float, float]]:
    """Cut (low, high] in halves until no part holds more than ``most`` eigenvalues; parts without any are left out."""
    inside = eigenvalues_above(covariance, low) - eigenvalues_above(covariance, high)
    if inside > most and high - low > narrowest:
        middle = (low + high) / 2
        yield from _intervals(covariance, middle, high, most, narrowest)
        yield from _intervals(covariance, low, middle, most, narrowest)
    elif inside:
        yield low, high


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues that differ from 0, falling, and their unit eigenvectors as columns."""
    top = np.abs(covariance).sum(axis=1).max(initial=0.0)
    if not top:
        return np.zeros(0), np.zeros((len(covariance), 0))
    low, high = NEGLIGIBLE * top, top * (1 + 1e-9)
    # Raise the lower end until few others than the wanted ones are left above it.
    too_few = high
    while eigenvalues_above(covariance, low) > count + count // 4 and too_few - low > 1e-6 * top:
        middle = (low + too_few) / 2
        if eigenvalues_above(covariance, middle) >= count:
            low = middle
        else:
            too_few = middle
    parts = [components_between(covariance, *x)[1] for x in _intervals(covariance, low, high, PER_INTERVAL, 1e-3 * top)]
    # Together once more, so that vectors of eigenvalues next to each other but in different intervals are at right angles.
    basis, _ = np.linalg.qr(np.hstack([np.zeros((len(covariance), 0)), *parts]))
    values, turned = np.linalg.eigh(basis.T @ covariance @ basis)
    return values[::-1][:count], (basis @ turned)[:, ::-1][:, :count]


def _totals(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``measure``, a flat array, over all batches of ``ints``; empty without rows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(matrix(batch["ints"])) for batch in batches if len(batch))
        if np.ndim(total):
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["place", "total"])

    summed = vectors.select("ints").mapInArrow(add, f"place long, total {kind}").groupBy("place").agg(F.sum("total"))
    return np.array([total for _, total in sorted(summed.collect())])


@dataclass
class Whitening:
    """Principal components of ``n`` different integer vectors whose sums by position are ``sums``."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float = 0.0

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors less their mean, whose whole part is taken off first."""
        whole = self.sums // self.n
        return (vectors - whole) - (self.sums - self.n * whole) / self.n

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.vectors / np.sqrt(self.values)

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """The sum of (n * x - sums) squared over the positions; null where it needs more than 64 bits."""
        whole = self.sums // self.n
        off = self.n * (vectors - whole) - (self.sums - self.n * whole)
        fits = (off.astype(np.float64) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
        return pa.array((off * off).sum(axis=1), mask=~fits)


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Learn from every different vector in ``ints``, each counted once; None without vectors.

    Sums over all of them are made on the cluster. The driver gets one number for each pair of positions.
    """
    distinct = stored(vectors.select("ints").distinct(), "distinct-vectors")
    sums = _totals(distinct, lambda x: np.array([len(x), *x.sum(axis=0)]), "long")
    if not len(sums):
        return None
    n, width = int(sums[0]), len(sums) - 1
    fit = Whitening(n, sums[1:], np.zeros(0), np.zeros((width, 0)), 0.0)

    def products(make: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        flat = _totals(distinct, lambda x: (make(x).T @ make(x)).ravel(), "double")
        side = round(len(flat) ** 0.5)
        return flat.reshape(side, side) / n

    covariance = products(fit.centred)
    fit.trace = float(np.trace(covariance))
    fit.values, fit.vectors = leading_components((covariance + covariance.T) / 2, components)
    if len(fit.values):
        # Centred vectors keep a mean of 0 when they are turned and scaled.
        fit.identity_error = float(np.abs(products(fit.whitened) - np.eye(len(fit.values))).max())
    return fit


def with_whitened(vectors: DataFrame, fit: Whitening | None) -> DataFrame:
    """``vectors`` with ``white``: the exact deviation from the mean and one whitened value for each component."""
    kind = "struct<deviation:bigint,whitened:array<double>>"
    if fit is None:
        return vectors.withColumn("white", F.lit(None).cast(kind))

    def whiten(lists: pa.Array) -> pa.Array:
        x = matrix(lists) if len(lists) else np.zeros((0, len(fit.sums)), np.int64)
        values = fit.whitened(x)
        ends = pa.array(np.arange(len(x) + 1) * values.shape[1], pa.int32())
        lists = pa.ListArray.from_arrays(ends, pa.array(values.ravel()))
        return pa.StructArray.from_arrays([fit.deviations(x), lists], ["deviation", "whitened"])

    return vectors.withColumn("white", F.arrow_udf(whiten, kind)("ints"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored embeddings along their sixteen leading components, one row for each."""
    vectors = with_integers(read_table(spark, tables_dir, "embeddings"), scale=64, offset=1_000_000)
    fit = fit_whitening(vectors)
    shares = F.array(*(F.lit(float(x / fit.trace)) for x in fit.values)) if fit else F.array().cast("array<double>")
    white = with_whitened(vectors, fit).select("vec_id", "white.deviation", F.posexplode("white.whitened").alias("at", "whitened"))
    return white.select(
        "vec_id",
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(fit.n if fit else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(fit.identity_error if fit else 0.0).alias("identity_error"),
    )
