"""Latent factor models: explicit and implicit ALS, truncated SVD.

ALS runs on Spark ML. Its ids must fit in 32 bits, so users and items are
first given dense ids (0..n-1 in natural-id order) and the factors are mapped
back to natural ids; a user id above 2^31 is handled, not dropped.

The truncated SVD uses MLlib's ``RowMatrix.computeSVD``: ARPACK's Lanczos
iteration with the Gramian-vector products distributed over the rows. Only
the singular values and the items-by-k right basis reach the driver; the left
vectors are computed back on the cluster as ``U = A V / s``.
"""

from __future__ import annotations

from dataclasses import dataclass
from threading import Lock

import numpy as np
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latentrec.functions.vectors import as_double_array
from latentrec.operators.indexing import ordered_index
from latentrec.operators.lineage import materialize, new_output_path


@dataclass
class FactorModel:
    """Fitted factors keyed by natural id: ``(id, features array<double>)``."""

    users: DataFrame
    items: DataFrame
    rank: int

    def factor_table(self) -> DataFrame:
        """Both sides in one table: ``side`` ('user' or 'item'), ``id``, ``features``."""
        return self.users.select(F.lit("user").alias("side"), "id", "features").unionByName(
            self.items.select(F.lit("item").alias("side"), "id", "features")
        )


def dense_ids(df: DataFrame, col: str, index_col: str) -> DataFrame:
    """Distinct values of ``col`` with a 32-bit dense id in ascending order."""
    keys = df.select(col).distinct()
    return ordered_index(keys, [col], index_col).select(col, F.col(index_col).cast("int").alias(index_col))


@dataclass
class EncodedInteractions:
    """Interactions with dense 32-bit ids in natural-id order, for ALS.

    ``data`` has ``u``, ``i``, ``r`` (float) plus any carried columns;
    ``users`` maps ``user_id -> u`` and ``items`` maps ``item_id -> i``.
    """

    data: DataFrame
    users: DataFrame
    items: DataFrame


def encode_interactions(interactions: DataFrame, rating_col: str = "rating", carry: tuple = ()) -> EncodedInteractions:
    """Dense ids for users and items, checkpointed for reuse across fits."""
    users = dense_ids(interactions, "user_id", "u")
    items = dense_ids(interactions, "item_id", "i")
    data = (
        interactions.join(users, "user_id")
        .join(items, "item_id")
        .select("u", "i", F.col(rating_col).cast("float").alias("r"), *carry)
    )
    return EncodedInteractions(materialize(data), users, items)


def decode_factors(factors: DataFrame, mapping: DataFrame, key: str, code: str) -> DataFrame:
    """Factor rows keyed by natural id from rows keyed by the dense id."""
    return factors.join(mapping, factors["id"] == mapping[code]).select(F.col(key).alias("id"), "features")


RATINGS_PER_BLOCK = 1_000_000


def als_factors(
    data: DataFrame,
    rank: int = 10,
    max_iter: int = 5,
    reg: float = 0.01,
    implicit: bool = False,
    alpha: float = 1.0,
    seed: int = 42069,
    num_blocks: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Fit Spark ML ALS on dense ``(u, i, r)`` rows.

    Returns ``(users, items)`` as ``(id int, features array<double>)`` keyed
    by dense id. ``num_blocks`` is the number of user and of item blocks, by
    default one for every ``RATINGS_PER_BLOCK`` rows and 10 at least. It follows
    from the data alone, so refits on any cluster give the same factors.
    """
    if num_blocks is None:
        num_blocks = max(10, -(-data.count() // RATINGS_PER_BLOCK))
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        implicitPrefs=implicit,
        alpha=alpha,
        seed=seed,
        userCol="u",
        itemCol="i",
        ratingCol="r",
        nonnegative=False,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        coldStartStrategy="nan",
    )
    model = als.fit(data)
    uf = model.userFactors.select("id", as_double_array("features", rank).alias("features"))
    itf = model.itemFactors.select("id", as_double_array("features", rank).alias("features"))
    return uf, itf


def fit_als(
    interactions: DataFrame,
    rating_col: str = "rating",
    rank: int = 10,
    max_iter: int = 5,
    reg: float = 0.01,
    implicit: bool = False,
    alpha: float = 1.0,
    seed: int = 42069,
    num_blocks: int | None = None,
) -> FactorModel:
    """Fit ALS on observed ``(user_id, item_id, rating_col)`` rows only.

    Missing cells are not zeros. Defaults are the explicit settings (rank 10,
    5 iterations, regularization 0.01); pass ``implicit=True`` with
    ``max_iter=10, reg=0.1`` for confidence-weighted implicit feedback.
    Factors come back keyed by natural id.
    """
    enc = encode_interactions(interactions, rating_col)
    uf, itf = als_factors(enc.data, rank, max_iter, reg, implicit, alpha, seed, num_blocks)
    users = decode_factors(uf, enc.users, "user_id", "u")
    items = decode_factors(itf, enc.items, "item_id", "i")
    return FactorModel(materialize(users), materialize(items), rank)


def fit_als_explicit(interactions: DataFrame, rank: int = 10, seed: int = 42069, **kw) -> FactorModel:
    """Explicit ALS with rank 10, 5 iterations and regularization 0.01 by default."""
    return fit_als(interactions, "rating", rank=rank, max_iter=kw.pop("max_iter", 5), reg=kw.pop("reg", 0.01), implicit=False, seed=seed, **kw)


def fit_als_implicit(counts: DataFrame, rating_col: str = "plays", rank: int = 10, seed: int = 42069, **kw) -> FactorModel:
    """Implicit ALS with rank 10, 10 iterations, regularization 0.1, alpha 1.0."""
    return fit_als(
        counts,
        rating_col,
        rank=rank,
        max_iter=kw.pop("max_iter", 10),
        reg=kw.pop("reg", 0.1),
        implicit=True,
        alpha=kw.pop("alpha", 1.0),
        seed=seed,
        **kw,
    )


# ---------------------------------------------------------------------------
# Truncated SVD


@dataclass
class TruncatedSVD:
    """Leading singular triplets keyed by natural id.

    ``singular_values`` is descending; ``users`` and ``items`` are
    ``(id, features array<double>)`` holding U and V rows.
    """

    singular_values: list[float]
    users: DataFrame
    items: DataFrame

    @property
    def rank(self) -> int:
        return len(self.singular_values)


def _fix_signs(v: np.ndarray, item_ids: np.ndarray) -> np.ndarray:
    """Flip each column so its largest-magnitude entry is positive; the
    smaller item id wins ties."""
    v = v.copy()
    order = np.argsort(item_ids, kind="stable")
    for c in range(v.shape[1]):
        col = v[order, c]
        j = order[int(np.argmax(np.abs(col)))]
        if v[j, c] < 0:
            v[:, c] = -v[:, c]
    return v


#: Singular values under this share of the largest are rounding errors of a matrix of lower rank.
ROUNDING = 1e-11
#: ARPACK keeps the state of its iteration in static fields, so only one may run in a JVM.
ONE_ITERATION = Lock()


def _matrix_rows(cells: DataFrame, items: DataFrame, n_items: int) -> DataFrame:
    """One sparse MLlib vector ``v`` per user.

    The vectors' fields are written as an ordinary struct and read back under
    the vector type, so no row passes through Python.
    """
    from pyspark.mllib.linalg import VectorUDT
    from pyspark.sql.types import StructField, StructType

    entries = F.sort_array(F.collect_list(F.struct("col", F.col("rating").cast("double").alias("rating"))))
    fields = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(n_items).alias("size"),
        F.col("entries.col").alias("indices"),
        F.col("entries.rating").alias("values"),
    )
    path = new_output_path(cells.sparkSession, "matrix-rows")
    rows = cells.join(items, "item_id").groupBy("user_id").agg(entries.alias("entries"))
    rows.select(fields.alias("v")).write.parquet(path)
    return cells.sparkSession.read.schema(StructType([StructField("v", VectorUDT())])).parquet(path)


def _products(cells: DataFrame, basis: DataFrame, k: int) -> DataFrame:
    """Every user's row of the matrix times the ``k`` vectors of ``basis`` (id, features): user_id, c0, c1 and so on.

    A user's cells are brought together first. The products are much larger than the cells, so they are summed where they arise.
    """
    by_user = cells.select("user_id", "item_id", "rating").repartition("user_id")
    joined = by_user.join(F.broadcast(basis.withColumnRenamed("id", "item_id")), "item_id")
    return joined.groupBy("user_id").agg(*(F.sum(F.col("rating") * F.col("features")[c]).alias(f"c{c}") for c in range(k)))


def truncated_svd(cells: DataFrame, k: int = 11) -> TruncatedSVD:
    """The ``k`` largest singular triplets of the users-by-items matrix of
    ``cells`` (user_id, item_id, rating); absent cells are 0, nothing is centered.

    A matrix of lower rank gives fewer components: every singular value is
    worked out again as the length of ``A v``, and those at rounding level are
    dropped. Signs follow a fixed convention: in each component the item entry
    of largest magnitude is positive.
    """
    from pyspark.mllib.linalg.distributed import RowMatrix

    spark = cells.sparkSession
    items = dense_ids(cells, "item_id", "col")
    n_items = items.count()
    empty = spark.createDataFrame([], "id long, features array<double>")
    if not n_items:
        return TruncatedSVD([], empty, empty)
    matrix_rows = _matrix_rows(cells, items, n_items).persist()
    wanted = min(k, n_items, matrix_rows.count())
    with ONE_ITERATION:
        svd = RowMatrix(matrix_rows).computeSVD(wanted, computeU=False)
    matrix_rows.unpersist()
    # The items-by-k basis is on the driver already; attach natural ids.
    idx = items.orderBy("col").select("item_id").toPandas()["item_id"].to_numpy(np.int64)
    v = _fix_signs(svd.V.toArray(), idx)
    basis = spark.createDataFrame([(int(i), row.tolist()) for i, row in zip(idx, v, strict=True)], "id long, features array<double>")
    found = range(v.shape[1])
    sums = _products(cells, basis, len(found))
    sums = materialize(sums)
    lengths = sums.agg(*(F.sqrt(F.sum(F.col(f"c{c}") * F.col(f"c{c}"))) for c in found)).first()
    kept = sorted((c for c in found if lengths[c] > ROUNDING * max(lengths)), key=lambda c: -lengths[c])
    if not kept:
        return TruncatedSVD([], empty, empty)
    users = sums.select(
        F.col("user_id").alias("id"), F.array(*(F.col(f"c{c}") / F.lit(lengths[c]) for c in kept)).alias("features")
    )
    kept_items = basis.select("id", F.array(*(F.col("features")[c] for c in kept)).alias("features"))
    return TruncatedSVD([float(lengths[c]) for c in kept], users, materialize(kept_items))


def svd_embedding(left: DataFrame, singular_values: list[float], dims: int | None = None) -> DataFrame:
    """User embeddings ``U[u, c] * sqrt(s_c)`` for the first ``dims`` components."""
    dims = len(singular_values) if dims is None else min(dims, len(singular_values))
    return left.select(
        "id",
        F.array(*[F.col("features")[c] * F.lit(float(np.sqrt(singular_values[c]))) for c in range(dims)]).alias(
            "features"
        ),
    )


def powered_factors(factors: DataFrame, singular_values: list[float], power: float) -> DataFrame:
    """Factor rows scaled by ``s_c ** power`` component by component."""
    w = [float(s) ** power for s in singular_values]
    return factors.select(
        "id", F.array(*[F.col("features")[c] * F.lit(w[c]) for c in range(len(w))]).alias("features")
    )
