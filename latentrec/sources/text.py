"""Delimited text readers for rating, catalog and play-log files.

Every reader passes an explicit schema, so nothing is inferred and a bad value
becomes null (PERMISSIVE mode) instead of changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from latentrec.sources.schemas import (
    CATALOG_PIPE_SCHEMA,
    MOVIES_SCHEMA,
    PLAY_LOG_SCHEMA,
    RATINGS_SCHEMA,
)


def _text_schema(schema: StructType) -> StructType:
    return StructType([StructField(f.name, StringType(), True) for f in schema.fields])


def read_ratings_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless tab-separated ``user, item, rating, timestamp`` lines.

    Empty fields are null. Fields beyond the fourth are ignored.
    """
    return (
        spark.read.schema(RATINGS_SCHEMA)
        .option("sep", "\t")
        .option("header", "false")
        .option("quote", "")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_ratings_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated ratings with a header, every field kept as text.

    Columns bind by position, whatever the header says. Parsing into numbers
    is left to :func:`parse_ratings` so bad fields can be quarantined.
    """
    return (
        spark.read.schema(_text_schema(RATINGS_SCHEMA))
        .option("header", "true")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def parse_ratings(text: DataFrame) -> DataFrame:
    """Typed rating columns from text ones; unparseable fields become null.

    Adds ``reason``: ``missing_user``, ``missing_item`` or ``missing_rating``
    when that field is absent or not a number, else null. The timestamp may be
    null without rejecting the row.
    """
    typed = text.select(
        F.col("user_id").try_cast("bigint").alias("user_id"),
        F.col("item_id").try_cast("bigint").alias("item_id"),
        F.col("rating").try_cast("double").alias("rating"),
        F.col("timestamp").try_cast("bigint").alias("timestamp"),
        F.col("user_id").alias("user_text"),
        F.col("item_id").alias("item_text"),
        F.col("rating").alias("rating_text"),
        F.col("timestamp").alias("timestamp_text"),
    )
    reason = (
        F.when(F.col("user_id").isNull(), F.lit("missing_user"))
        .when(F.col("item_id").isNull(), F.lit("missing_item"))
        .when(F.col("rating").isNull(), F.lit("missing_rating"))
    )
    return typed.withColumn("reason", reason)


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated ratings with a header as typed columns.

    Columns bind by position; a field that is not a number becomes null.
    """
    parsed = parse_ratings(read_ratings_csv_text(spark, path))
    return parsed.select("user_id", "item_id", "rating", "timestamp")


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated catalog ``item_id, title, genres`` with a header.

    Quoted fields may hold commas, and an inner quote is written twice. Spaces
    around titles are kept and only an empty unquoted field is null.
    """
    return (
        spark.read.schema(MOVIES_SCHEMA)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_catalog_pipe(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Headerless pipe-separated catalog of 24 fields; keeps item_id and title.

    There is no quoting: quotes and commas in titles are ordinary text. An
    empty title is null, and fields past the 24th are ignored.
    """
    raw = (
        spark.read.schema(CATALOG_PIPE_SCHEMA)
        .option("sep", "|")
        .option("header", "false")
        .option("quote", "")
        .option("encoding", encoding)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return raw.select("item_id", "title")


def read_play_log(spark: SparkSession, path: str) -> DataFrame:
    """Headerless tab-separated play log as six nullable strings.

    There is no quoting, so a track name that starts with an unmatched double
    quote is read as written. Empty fields are null, and so are all six fields
    of a blank line; fields past the sixth are ignored.
    """
    fields = F.split("value", "\t", -1)
    return spark.read.text(path).select(
        *(F.nullif(F.get(fields, F.lit(k)), F.lit("")).alias(name) for k, name in enumerate(PLAY_LOG_SCHEMA.names))
    )
