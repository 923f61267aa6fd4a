"""Stored Parquet tables, one ``<name>.parquet`` per table in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from latentrec.sources.schemas import MOVIES_SCHEMA, PLAY_LOG_SCHEMA, RATINGS_SCHEMA

_SCHEMAS = {"ratings": RATINGS_SCHEMA, "movies": MOVIES_SCHEMA, "listens": PLAY_LOG_SCHEMA}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table; known tables are read with their declared schema."""
    reader = spark.read
    schema = _SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating events: user_id, item_id, rating, timestamp."""
    return read_table(spark, tables_dir, "ratings")


def read_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film catalog: item_id, title, genres."""
    return read_table(spark, tables_dir, "movies")


def read_listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw play log: six nullable strings."""
    return read_table(spark, tables_dir, "listens")
