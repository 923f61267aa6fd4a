"""From raw events to interactions: one value per (user, item).

Ratings arrive as events: a user may rate a film several times, a later row
replaces an earlier one and a later 0 withdraws the rating. Plays arrive as a
raw log that needs cleaning before listens can be counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latentrec.functions.listens import (
    parse_listener_id,
    rejection_reason,
    track_label,
)
from latentrec.operators.indexing import ordered_index
from latentrec.operators.lookup import lookup


def usable_ratings(ratings: DataFrame) -> DataFrame:
    """Rating events with an item and a rating value."""
    return ratings.filter(F.col("item_id").isNotNull() & F.col("rating").isNotNull())


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """The winning event per (user_id, item_id), zeros included.

    The winner has the latest timestamp, a null timestamp counting as the
    earliest; on equal timestamps the higher rating wins. The comparison key
    is a struct, so the reduction is a plain ``max`` that Spark combines on the
    map side before shuffling; a hot user or film never gathers its raw events
    in one task. Returns user_id, item_id, rating, timestamp.
    """
    winner = F.max(
        F.struct(
            F.col("timestamp").isNotNull().alias("has_ts"),
            F.coalesce(F.col("timestamp"), F.lit(0)).alias("ts"),
            F.col("rating").alias("rating"),
            F.col("timestamp").alias("timestamp"),
        )
    ).alias("w")
    return (
        usable_ratings(ratings)
        .groupBy("user_id", "item_id")
        .agg(winner)
        .select("user_id", "item_id", F.col("w.rating").alias("rating"), F.col("w.timestamp").alias("timestamp"))
    )


def interactions_last(ratings: DataFrame, keep_timestamp: bool = False) -> DataFrame:
    """One current rating per (user_id, item_id): the latest event, zeros dropped.

    Out-of-range values are kept as given; items missing from the catalog stay.
    """
    out = latest_ratings(ratings).filter(F.col("rating") != F.lit(0.0))
    cols = ["user_id", "item_id", "rating"] + (["timestamp"] if keep_timestamp else [])
    return out.select(*cols)


def interactions_mean(ratings: DataFrame) -> DataFrame:
    """One rating per (user_id, item_id): the mean of all its events.

    Exact repeats and zeros count in the mean; ``n`` is the event count.
    Pairs whose mean is exactly 0 are dropped, since 0 means unrated.
    """
    return (
        usable_ratings(ratings)
        .groupBy("user_id", "item_id")
        .agg(F.avg("rating").alias("rating"), F.count(F.lit(1)).alias("n"))
        .filter(F.col("rating") != F.lit(0.0))
    )


def rating_cells(ratings: DataFrame) -> DataFrame:
    """The cells of the mean-rating matrix: user_id, item_id, rating."""
    return interactions_mean(ratings).select("user_id", "item_id", "rating")


def classify_listens(raw: DataFrame) -> DataFrame:
    """Raw play-log rows with ``reason`` (null when clean), ``user_id`` and ``label``."""
    return raw.select(
        "*",
        rejection_reason().alias("reason"),
        parse_listener_id("userid").alias("user_id"),
        F.when(F.col("traname").isNotNull() & F.col("artname").isNotNull(), track_label()).alias("label"),
    )


def clean_listens(raw: DataFrame) -> DataFrame:
    """Usable listens: user_id, label, traid, played_at (the timestamp text).

    Exact repeats stay repeated: listening to a track twice counts twice.
    """
    return (
        classify_listens(raw)
        .filter(F.col("reason").isNull())
        .select("user_id", "label", "traid", F.col("timestamp").alias("played_at"))
    )


def rejected_listens(raw: DataFrame) -> DataFrame:
    """Unusable play-log rows, all six source fields plus ``reason``."""
    return classify_listens(raw).filter(F.col("reason").isNotNull()).drop("user_id", "label")


def encode_labels(clean: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Dictionary of distinct labels: item_id 0..n-1 in code-point order of label.

    Spark compares strings by their UTF-8 bytes, which is code-point order.
    """
    labels = clean.select("label").distinct()
    return ordered_index(labels, ["label"], "item_id", num_partitions).select(
        F.col("item_id").cast("int").alias("item_id"), "label"
    )


def label_counts(clean: DataFrame) -> DataFrame:
    """Listens per (user_id, label), aggregated on the map side first."""
    return clean.groupBy("user_id", "label").agg(F.count(F.lit(1)).alias("plays"))


def play_counts(clean: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Listens per (user_id, item_id), the implicit feedback for ALS.

    Counting happens on labels before the dictionary join, so the join sees
    one row per (listener, label) rather than one per listen.
    """
    return (
        label_counts(clean)
        .join(dictionary, "label")
        .select("user_id", "item_id", "plays")
    )


def reindex_catalog(movies: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Catalog dimension with a dense ``item_idx`` 0..n-1 in ascending item_id order."""
    base = movies.select("item_id", "title")
    return ordered_index(base, ["item_id"], "item_idx", num_partitions).select(
        "item_id", "item_idx", "title"
    )


def remap_item_ids(ratings: DataFrame, catalog_index: DataFrame) -> DataFrame:
    """Every rating row with its film's ``item_idx`` (null when not in the catalog)."""
    return lookup(ratings, catalog_index.select("item_id", "item_idx"), "item_id").select(
        "user_id", "item_id", "item_idx", "rating", "timestamp"
    )
