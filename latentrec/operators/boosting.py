"""Cluster boost: favor items that fall in the user's own taste cluster.

Users are clustered on their factors; items are placed in the nearest user
cluster. An item in the user's cluster gets ``boost`` times the user's mean
predicted score added, the mean taken over every catalog item (rated ones
included), and then the usual unseen top-k applies.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latentrec.functions.vectors import dot
from latentrec.operators.blocks import dot_top_k
from latentrec.operators.clusters import assign_clusters


def cluster_boost(
    scores: DataFrame,
    user_labels: DataFrame,
    item_labels: DataFrame,
    boost: float = 0.5,
) -> DataFrame:
    """Boosted ``(user_id, item_id, score)`` from dense scores over the catalog.

    ``scores`` must hold a row for every catalog item of each user, so that the
    per-user mean covers the whole catalog. Labels are ``(id, cluster)``.
    """
    mean = scores.groupBy("user_id").agg(F.avg("score").alias("__m"))
    ul = user_labels.select(F.col("id").alias("user_id"), F.col("cluster").alias("__uc"))
    il = item_labels.select(F.col("id").alias("item_id"), F.col("cluster").alias("__ic"))
    joined = scores.join(mean, "user_id").join(ul, "user_id", "left").join(il, "item_id", "left")
    bonus = F.when(F.col("__uc") == F.col("__ic"), F.lit(boost) * F.col("__m")).otherwise(F.lit(0.0))
    return joined.select("user_id", "item_id", (F.col("score") + bonus).alias("score"))


def cluster_boosted_dot_top_unseen(
    users: DataFrame,
    items: DataFrame,
    interactions: DataFrame,
    centers: np.ndarray,
    dim: int,
    boost: float = 0.5,
    n: int = 5,
) -> DataFrame:
    """Top ``n`` unseen items per user by ``user · item`` plus the cluster boost.

    For a dot-product scorer the mean over all catalog items is the dot
    product with the mean item vector, so the boost needs no dense score
    table: the mean vector (dim numbers) is computed once and the boost is
    applied inside the blocked top-k.
    """
    mean_vec = items.agg(*[F.avg(F.col("features")[c]).alias(f"m{c}") for c in range(dim)]).first()
    mean_lit = F.array(*[F.lit(float(mean_vec[c])) for c in range(dim)])
    ul = assign_clusters(users, centers, dim)
    il = assign_clusters(items, centers, dim)
    bonus = users.join(ul, "id").select(
        "id", (F.lit(boost) * dot(F.col("features"), mean_lit, dim)).alias("bonus"), F.col("cluster").alias("group")
    )
    grouped_items = items.join(il, "id").select("id", "features", F.col("cluster").alias("group"))
    return dot_top_k(users, grouped_items, dim, k=n, exclude=interactions.select("user_id", "item_id"), user_bonus=bonus)

