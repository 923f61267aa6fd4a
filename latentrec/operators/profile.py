"""Profiles of the rating matrix and of listening activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latentrec.operators.indexing import sequence_within
from latentrec.operators.lookup import lookup
from latentrec.operators.prepare import usable_ratings
from latentrec.operators.ranking import attach_titles, top_k_per_group


def matrix_shape(ratings: DataFrame) -> DataFrame:
    """users, items, rows and pairs of the usable rating events (one row)."""
    usable = usable_ratings(ratings).select("user_id", "item_id")
    return usable.agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("item_id").alias("items"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("user_id", "item_id").alias("pairs"),
    )


def seen_items(interactions: DataFrame) -> DataFrame:
    """Per user, the ascending array of item ids with an interaction.

    Interactions are unique per pair, so an array is at most as long as the
    catalog.
    """
    return interactions.groupBy("user_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("items")
    ).withColumn("n_items", F.size("items").cast("bigint"))


def exact_median(values: DataFrame, col: str) -> DataFrame:
    """Exact median of one numeric column (mean of the middle pair when even).

    Spark's ``percentile`` keeps one counter per distinct value, so memory is
    bounded by the number of distinct activity counts, not by the row count.
    """
    return values.agg(F.percentile(F.col(col).cast("double"), F.lit(0.5)).alias("median"))


def median_activity(interactions: DataFrame, catalog: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """users, median_items, catalog_items and share = median_items / catalog_items.

    With ``users`` ``(user_id)``, every listed user counts, those without
    interactions with 0 items; otherwise only users with interactions count.
    """
    per_user = interactions.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    if users is not None:
        per_user = (
            users.select("user_id").distinct()
            .join(per_user, "user_id", "left")
            .select("user_id", F.coalesce(F.col("n"), F.lit(0)).alias("n"))
        )
    med = per_user.agg(
        F.count(F.lit(1)).alias("users"),
        F.percentile(F.col("n").cast("double"), F.lit(0.5)).alias("median_items"),
    )
    size = catalog.agg(F.count(F.lit(1))).scalar()
    return med.select(
        "users",
        "median_items",
        size.alias("catalog_items"),
        F.try_divide(F.col("median_items"), size).alias("share"),
    )


def listen_activity_median(clean: DataFrame) -> DataFrame:
    """listeners, median distinct labels per listener, labels overall, share."""
    pairs = clean.select("user_id", "label").distinct()
    per_user = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    med = per_user.agg(
        F.count(F.lit(1)).alias("listeners"),
        F.percentile(F.col("n").cast("double"), F.lit(0.5)).alias("median_labels"),
    )
    labels = clean.agg(F.count_distinct("label")).scalar()
    return med.select(
        "listeners",
        "median_labels",
        labels.alias("labels"),
        F.try_divide(F.col("median_labels"), labels).alias("share"),
    )


def top_rated(interactions: DataFrame, catalog: DataFrame, n: int = 5) -> DataFrame:
    """Each user's ``n`` highest current ratings, rating descending then item_id."""
    ranked = top_k_per_group(
        interactions, ["user_id"], [F.col("rating").desc(), F.col("item_id").asc()], n
    )
    return attach_titles(ranked, catalog).select(
        "user_id", F.col("rank").cast("int").alias("rank"), "item_id", "title", "rating"
    )


def user_history(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every rating event with an item, numbered per user in time order.

    ``seq`` runs 1..n per user by timestamp (nulls first), item_id, rating
    (nulls first). Zero and null ratings are kept.
    """
    events = ratings.filter(F.col("item_id").isNotNull())
    numbered = sequence_within(
        events,
        ["user_id"],
        [
            F.col("timestamp").asc_nulls_first(),
            F.col("item_id").asc(),
            F.col("rating").asc_nulls_first(),
        ],
        "seq",
    )
    return lookup(numbered, catalog.select("item_id", "title"), "item_id").select(
        "user_id", "seq", "item_id", "title", "rating", "timestamp"
    )


def top_played(clean: DataFrame, n: int = 5) -> DataFrame:
    """Each listener's ``n`` most played labels, plays descending then label."""
    counts = clean.groupBy("user_id", "label").agg(F.count(F.lit(1)).alias("plays"))
    ranked = top_k_per_group(
        counts, ["user_id"], [F.col("plays").desc(), F.col("label").asc()], n
    )
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"), "label", "plays")
