"""Scores from factors: dot products, SVD reconstructions, distance-weighted
neighbor sums.

Notation: r(u, i) is a current rating, d(a, b) the Euclidean distance between
factor vectors, n_i the number of raters of item i and n_u the number of items
rated by user u.

- user neighbors: ``sum_v r(v, i) / (1 + d(u, v))``, divided by ``n_i + 1``;
  every rater of i counts, u included, and an item nobody rated scores 0.
- item neighbors: ``sum_j r(u, j) / (1 + d(i, j))``, divided by ``n_u + 1``.
- distance-normalized: the user-neighbor sum divided by T, the sum of d over
  all unordered pairs of users (null when T = 0).

These sums are not divided by the sum of their weights, so they are not on
the rating scale; rankings are what they are for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latentrec.functions.vectors import dot
from latentrec.operators.lineage import materialize
from latentrec.operators.neighbors import TARGETS_PER_BLOCK, neighbor_sums, neighbor_top_k, pair_sums


def dot_scores(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame, dim: int) -> DataFrame:
    """``score = user · item`` for each ``(user_id, item_id)`` pair with both factors."""
    u = user_factors.select(F.col("id").alias("user_id"), F.col("features").alias("uf"))
    i = item_factors.select(F.col("id").alias("item_id"), F.col("features").alias("if_"))
    return (
        pairs.select("user_id", "item_id")
        .join(u, "user_id")
        .join(i, "item_id")
        .select("user_id", "item_id", dot("uf", "if_", dim).alias("score"))
    )


def svd_scores(
    pairs: DataFrame,
    left: DataFrame,
    right: DataFrame,
    singular_values: list[float],
    power: float = 0.5,
) -> DataFrame:
    """``sum_c U[u, c] * s_c ** power * V[i, c]`` per pair; ``power=1`` is the
    usual reconstruction."""
    w = [float(s) ** power for s in singular_values]
    u = left.select(F.col("id").alias("user_id"), F.col("features").alias("uf"))
    v = right.select(F.col("id").alias("item_id"), F.col("features").alias("vf"))
    terms = [F.col("uf")[c] * F.lit(w[c]) * F.col("vf")[c] for c in range(len(w))]
    expr = terms[0]
    for t in terms[1:]:
        expr = expr + t
    return pairs.select("user_id", "item_id").join(u, "user_id").join(v, "item_id").select(
        "user_id", "item_id", expr.alias("score")
    )


def _values(interactions: DataFrame, key: str, col: str) -> DataFrame:
    return interactions.select(F.col(key).alias("id"), F.col(col).alias("col"), F.col("rating").alias("value"))


def _with_ids(factors: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    return factors.join(ids.select(F.col(key).alias("id")).distinct(), "id", "left_semi")


def _neighbor_totals(
    interactions: DataFrame,
    factors: DataFrame,
    dim: int,
    key: str,
    col: str,
    targets: DataFrame | None,
    pairs: DataFrame | None,
    columns: DataFrame | None,
    block_rows: int,
) -> DataFrame:
    """Sums keyed as (key, col, total) for the requested targets and pairs."""
    values = _values(interactions, key, col)
    neighbors = _with_ids(factors, interactions, key)
    tgt = neighbors if targets is None else _with_ids(factors, targets, key)
    p = None if pairs is None else pairs.select(F.col(key).alias("id"), F.col(col).alias("col"))
    if p is not None:
        # Totals of pairs take little memory, so more targets fit into a task.
        sums = pair_sums(p, tgt, neighbors, values, dim, block_rows=16 * block_rows)
    else:
        cols = None if columns is None else columns.select(F.col(col).alias("col")).distinct()
        sums = neighbor_sums(tgt, neighbors, values, dim, columns=cols, block_rows=block_rows)
    return sums.select(F.col("id").alias(key), F.col("col").alias(col), "total")


def user_neighbor_scores(
    interactions: DataFrame,
    user_factors: DataFrame,
    dim: int,
    pairs: DataFrame | None = None,
    users: DataFrame | None = None,
    items: DataFrame | None = None,
    block_rows: int = TARGETS_PER_BLOCK,
) -> DataFrame:
    """User-neighbor scores divided by ``n_i + 1``.

    With ``pairs`` ``(user_id, item_id)``, only those pairs are scored.
    Otherwise every target user (``users``, default all raters) is scored
    against every item of ``items`` ``(item_id)``, or against every rated item
    when ``items`` is not given. Ratings of items outside ``items`` are
    ignored.
    """
    if items is not None:
        interactions = interactions.join(items.select("item_id").distinct(), "item_id", "left_semi")
    totals = _neighbor_totals(interactions, user_factors, dim, "user_id", "item_id", users, pairs, items, block_rows)
    counts = interactions.groupBy("item_id").agg(F.count(F.lit(1)).alias("__n"))
    scored = totals if pairs is None else pairs.select("user_id", "item_id").join(totals, ["user_id", "item_id"], "left")
    scored = scored.withColumn("total", F.coalesce(F.col("total"), F.lit(0.0)))
    return scored.join(counts, "item_id", "left").select(
        "user_id",
        "item_id",
        (F.col("total") / (F.coalesce(F.col("__n"), F.lit(0)) + F.lit(1))).alias("score"),
    )


def item_neighbor_scores(
    interactions: DataFrame,
    item_factors: DataFrame,
    dim: int,
    pairs: DataFrame | None = None,
    items: DataFrame | None = None,
    block_rows: int = TARGETS_PER_BLOCK,
) -> DataFrame:
    """Item-neighbor scores divided by ``n_u + 1``.

    The user-neighbor computation on the transposed matrix: targets are items,
    neighbors are the items each user rated. With ``pairs``, only those pairs;
    otherwise every item of ``items`` (default: rated items) against every
    user with ratings.
    """
    if pairs is None:
        wanted, columns = items if items is not None else interactions, interactions
    else:
        wanted, columns = pairs, None
    totals = _neighbor_totals(interactions, item_factors, dim, "item_id", "user_id", wanted, pairs, columns, block_rows)
    if pairs is not None:
        totals = pairs.select("user_id", "item_id").join(totals, ["user_id", "item_id"], "left")
    counts = interactions.groupBy("user_id").agg(F.count(F.lit(1)).alias("__n"))
    return totals.join(counts, "user_id", "left").select(
        "user_id",
        "item_id",
        (F.coalesce(F.col("total"), F.lit(0.0)) / (F.coalesce(F.col("__n"), F.lit(0)) + F.lit(1))).alias("score"),
    )


def distance_normalized_scores(
    interactions: DataFrame,
    user_factors: DataFrame,
    dim: int,
    total_distance: Column,
    pairs: DataFrame | None = None,
    users: DataFrame | None = None,
    items: DataFrame | None = None,
    block_rows: int = TARGETS_PER_BLOCK,
) -> DataFrame:
    """User-neighbor sums divided by the total pair distance T (null when T = 0).

    ``total_distance`` is a scalar column, for example the ``total`` of
    :func:`latentrec.operators.blocks.total_pair_distance` as a scalar subquery.
    """
    if items is not None:
        interactions = interactions.join(items.select("item_id").distinct(), "item_id", "left_semi")
    totals = _neighbor_totals(interactions, user_factors, dim, "user_id", "item_id", users, pairs, items, block_rows)
    scored = totals if pairs is None else pairs.select("user_id", "item_id").join(totals, ["user_id", "item_id"], "left")
    return scored.select(
        "user_id",
        "item_id",
        F.try_divide(F.coalesce(F.col("total"), F.lit(0.0)), total_distance).alias("score"),
    )


def _catalog_divisors(values: DataFrame, items: DataFrame, total_distance: Column | None) -> DataFrame:
    """Per candidate item: ``divisor`` = n_i + 1, or the total distance T."""
    universe = items.select(F.col("item_id").alias("col")).distinct()
    if total_distance is not None:
        return universe.select("col", total_distance.cast("double").alias("divisor"))
    counts = values.groupBy("col").agg(F.count(F.lit(1)).alias("__n"))
    return universe.join(counts, "col", "left").select(
        "col", (F.coalesce(F.col("__n"), F.lit(0)) + F.lit(1)).cast("double").alias("divisor")
    )


def user_neighbor_top_unseen(
    interactions: DataFrame,
    user_factors: DataFrame,
    dim: int,
    items: DataFrame,
    n: int = 5,
    total_distance: Column | None = None,
    user_groups: DataFrame | None = None,
    item_groups: DataFrame | None = None,
    boost: float = 0.5,
    block_rows: int = TARGETS_PER_BLOCK,
    also_plain: bool = False,
) -> DataFrame:
    """Each rater's ``n`` best unrated items of ``items`` by user-neighbor score.

    The score is divided by ``n_i + 1``, or by ``total_distance`` when given.
    With ``user_groups`` and ``item_groups`` ``(id, cluster)``, an item in the
    user's cluster gets ``boost`` times the user's mean score over all of
    ``items``. That mean is ``sum_v w(u, v) q(v) / |items|``, with
    ``q(v) = sum_i r(v, i) / divisor_i``, so it needs one extra weighted sum
    per user rather than the dense score table. ``also_plain`` returns the
    ranking without the boost too, from the same sums, and adds the column
    ``boosted``. Columns: user_id, rank, item_id, score.
    """
    interactions = materialize(interactions.select("user_id", "item_id", "rating"))
    catalog = items.select("item_id").distinct()
    values = _values(interactions.join(catalog, "item_id", "left_semi"), "user_id", "item_id")
    targets = _with_ids(user_factors, interactions, "user_id")
    neighbors = user_factors.join(values.select("id").distinct(), "id", "left_semi")
    columns = _catalog_divisors(values, catalog, total_distance)
    bonus = None
    if user_groups is not None and item_groups is not None:
        weighted = values.join(columns, "col").select("id", (F.col("value") / F.col("divisor")).alias("q"))
        q = weighted.groupBy("id").agg(F.sum("q").alias("value")).select("id", F.lit(0).cast("long").alias("col"), "value")
        sums = neighbor_sums(targets, neighbors, q, dim, block_rows=block_rows)
        size = catalog.agg(F.count(F.lit(1))).scalar()
        mean = sums.select("id", (F.col("total") / size).alias("m"))
        bonus = (
            targets.select("id")
            .join(mean, "id", "left")
            .join(user_groups.select("id", F.col("cluster").alias("group")), "id", "left")
            .select("id", (F.lit(boost) * F.coalesce(F.col("m"), F.lit(0.0))).alias("bonus"), "group")
        )
        columns = columns.join(item_groups.select(F.col("id").alias("col"), F.col("cluster").alias("group")), "col", "left")
    exclude = interactions.select(F.col("user_id").alias("id"), F.col("item_id").alias("col"))
    ranked = neighbor_top_k(
        targets,
        neighbors,
        values,
        columns,
        dim,
        k=n,
        exclude=exclude,
        target_bonus=bonus,
        per="target",
        block_rows=block_rows,
        also_plain=also_plain,
    )
    which = ["boosted"] if also_plain else []
    return ranked.select(F.col("id").alias("user_id"), "rank", F.col("col").alias("item_id"), "score", *which)


def item_neighbor_top_unseen(
    interactions: DataFrame,
    item_factors: DataFrame,
    dim: int,
    items: DataFrame,
    n: int = 5,
    block_rows: int = TARGETS_PER_BLOCK,
) -> DataFrame:
    """Each rater's ``n`` best unrated items of ``items`` by item-neighbor score.

    Targets are the candidate items, neighbors the rated items and columns the
    users; the ranking runs per user (per column). Columns: user_id, rank,
    item_id, score.
    """
    interactions = materialize(interactions.select("user_id", "item_id", "rating"))
    values = _values(interactions, "item_id", "user_id")
    neighbors = _with_ids(item_factors, interactions, "item_id")
    targets = _with_ids(item_factors, items, "item_id")
    counts = values.groupBy("col").agg(F.count(F.lit(1)).alias("__n"))
    columns = counts.select("col", (F.col("__n") + F.lit(1)).cast("double").alias("divisor"))
    exclude = interactions.select(F.col("item_id").alias("id"), F.col("user_id").alias("col"))
    ranked = neighbor_top_k(targets, neighbors, values, columns, dim, k=n, exclude=exclude, per="column", block_rows=block_rows)
    return ranked.select(F.col("col").alias("user_id"), "rank", F.col("id").alias("item_id"), "score")
