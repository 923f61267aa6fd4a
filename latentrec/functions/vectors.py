"""Fixed-length vector arithmetic on ``array<double>`` columns.

Factor vectors have a rank known when the plan is built, so dot products and
distances are unrolled into ordinary arithmetic over ``v[0] .. v[k-1]``. That
keeps them inside whole-stage code generation, unlike array lambdas.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sum(terms: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, terms)


def dot(a, b, dim: int) -> Column:
    """Dot product of the first ``dim`` entries of two array columns."""
    a, b = _col(a), _col(b)
    return _sum([a[k] * b[k] for k in range(dim)])


def squared_distance(a, b, dim: int) -> Column:
    """Squared Euclidean distance between two array columns."""
    a, b = _col(a), _col(b)
    return _sum([(a[k] - b[k]) * (a[k] - b[k]) for k in range(dim)])


def distance(a, b, dim: int) -> Column:
    """Euclidean distance between two array columns."""
    return F.sqrt(squared_distance(a, b, dim))


def scaled(a, weights: list[float]) -> Column:
    """Entry-wise product of an array column with constant weights."""
    a = _col(a)
    return F.array(*[a[k] * F.lit(float(w)) for k, w in enumerate(weights)])


def as_double_array(a, dim: int) -> Column:
    """The first ``dim`` entries of an array column, cast to double."""
    a = _col(a)
    return F.array(*[a[k].cast("double") for k in range(dim)])
