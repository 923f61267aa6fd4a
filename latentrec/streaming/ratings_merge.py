"""Upserts of rating events, as they arrive, into a table with one row per user and film.

The table is the state of a streaming maximum. It keeps the winning event of every pair, also where that withdraws
the rating, so that an older event which arrives late can't bring it back. A maximum doesn't depend on order or
repeats: batches may come in any order and any number of times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from latentrec.operators.prepare import latest_ratings
from latentrec.sources.schemas import RATINGS_SCHEMA
from latentrec.streaming.state import aggregation_state, start_aggregation

INTERACTIONS = "user_id long, item_id long, rating double, timestamp long"


def start_ratings_merge(
    spark: SparkSession,
    source_dir: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start merging the Parquet files of rating events that arrive in ``source_dir``.

    Rows with a null item_id or rating are ignored. ``interactions_table`` reads the result from ``checkpoint``.
    """
    reader = spark.readStream.schema(RATINGS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return start_aggregation(latest_ratings(reader.parquet(source_dir)), checkpoint, available_now)


def interactions_table(spark: SparkSession, checkpoint: str) -> DataFrame:
    """One row per pair whose latest event is a nonzero rating: user_id, item_id, rating, timestamp."""
    winner = ["key.user_id", "key.item_id", "value.max.rating", "value.max.timestamp"]
    return aggregation_state(spark, checkpoint, winner, INTERACTIONS).where("rating != 0")
