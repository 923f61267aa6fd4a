"""Top-k per group, seen-item removal and title lookup.

Top-k uses ``row_number`` over a window partitioned by the group; Spark plans a
partial ``WindowGroupLimit`` before the shuffle, so each task forwards at most
k rows per group and a hot group never sends all of its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _sort_cols(order_by) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def top_k_per_group(
    df: DataFrame,
    group_by: list[str],
    order_by: list,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order_by`` order, ranked 1..k."""
    w = Window.partitionBy(*group_by).orderBy(*_sort_cols(order_by))
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def remove_seen(scores: DataFrame, interactions: DataFrame, user_col="user_id", item_col="item_id") -> DataFrame:
    """Drop scored pairs the user already has an interaction with."""
    seen = interactions.select(user_col, item_col)
    return scores.join(seen, [user_col, item_col], "left_anti")


def top_unseen(
    scores: DataFrame,
    interactions: DataFrame,
    n: int = 5,
    score_col: str = "score",
) -> DataFrame:
    """The ``n`` best-scored items per user that the user has not rated.

    Ranks are 1..n by score descending, then item_id ascending; users with
    fewer candidates get fewer rows.
    """
    unseen = remove_seen(scores, interactions)
    ranked = top_k_per_group(
        unseen, ["user_id"], [F.col(score_col).desc(), F.col("item_id").asc()], n
    )
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"), "item_id", score_col)


def attach_titles(recs: DataFrame, catalog: DataFrame, on: str = "item_id") -> DataFrame:
    """Add ``title`` by item id; null when the item is not in the catalog.

    The catalog is a dimension whose size does not grow with the events, so
    Spark's size-checked broadcast usually applies.
    """
    return recs.join(catalog.select(on, "title"), on, "left")


def mean_per_group(scores: DataFrame, group_by: list[str], score_col: str = "score") -> DataFrame:
    """Mean score per group, as a small table to join back."""
    return scores.groupBy(*group_by).agg(F.avg(score_col).alias("mean_score"))
