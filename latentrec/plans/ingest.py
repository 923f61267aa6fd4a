"""Batch ingestion of delimited text into stored tables, with a quarantine.

Each job reads its text with an explicit schema, splits usable rows from
rejected ones (the rejected keep their source fields and a reason), writes
both as Parquet under the given output folder, and returns the stored clean
table with the kept and rejected counts.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latentrec.operators import prepare
from latentrec.sources import text


@dataclass
class IngestResult:
    """The stored clean table and what happened to the input lines."""

    table: DataFrame
    kept: int
    rejected: int
    table_path: str
    quarantine_path: str | None


def ingest_play_log(spark: SparkSession, source: str, output_dir: str) -> IngestResult:
    """Tab-separated play log -> ``listens`` (user_id, label, traid, played_at)
    and ``quarantine`` (six source fields, reason)."""
    raw = text.read_play_log(spark, source)
    classified = prepare.classify_listens(raw)
    clean = classified.filter(F.col("reason").isNull()).select(
        "user_id", "label", "traid", F.col("timestamp").alias("played_at")
    )
    rejected = classified.filter(F.col("reason").isNotNull()).drop("user_id", "label")
    table_path = os.path.join(output_dir, "listens")
    quarantine_path = os.path.join(output_dir, "quarantine")
    clean.write.mode("errorifexists").parquet(table_path)
    rejected.write.mode("errorifexists").parquet(quarantine_path)
    stored = spark.read.parquet(table_path)
    kept, bad = stored.count(), spark.read.parquet(quarantine_path).count()
    return IngestResult(stored, kept, bad, table_path, quarantine_path)


def ingest_ratings_csv(spark: SparkSession, source: str, output_dir: str) -> IngestResult:
    """Comma-separated ratings with a header -> ``ratings`` (user_id, item_id,
    rating, timestamp) and ``quarantine`` (text fields, reason)."""
    parsed = text.parse_ratings(text.read_ratings_csv_text(spark, source))
    clean = parsed.filter(F.col("reason").isNull()).select("user_id", "item_id", "rating", "timestamp")
    rejected = parsed.filter(F.col("reason").isNotNull()).select(
        F.col("user_text").alias("user_id"),
        F.col("item_text").alias("item_id"),
        F.col("rating_text").alias("rating"),
        F.col("timestamp_text").alias("timestamp"),
        "reason",
    )
    table_path = os.path.join(output_dir, "ratings")
    quarantine_path = os.path.join(output_dir, "quarantine")
    clean.write.mode("errorifexists").parquet(table_path)
    rejected.write.mode("errorifexists").parquet(quarantine_path)
    stored = spark.read.parquet(table_path)
    return IngestResult(stored, stored.count(), spark.read.parquet(quarantine_path).count(), table_path, quarantine_path)


def ingest_catalog_csv(spark: SparkSession, source: str, output_dir: str) -> IngestResult:
    """Comma-separated catalog -> ``catalog`` (item_id, item_idx, title).

    Genres are dropped; ``item_idx`` numbers every film 0..n-1 in ascending
    item_id order, rated or not.
    """
    movies = text.read_catalog_csv(spark, source)
    dim = prepare.reindex_catalog(movies)
    table_path = os.path.join(output_dir, "catalog")
    dim.write.mode("errorifexists").parquet(table_path)
    stored = spark.read.parquet(table_path)
    return IngestResult(stored, stored.count(), 0, table_path, None)
