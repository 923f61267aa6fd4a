"""Canonical schemas of the three inputs: ratings, catalog and play log."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

RATINGS_SCHEMA = StructType(
    [
        StructField("user_id", LongType(), True),
        StructField("item_id", LongType(), True),
        StructField("rating", DoubleType(), True),
        StructField("timestamp", LongType(), True),
    ]
)

MOVIES_SCHEMA = StructType(
    [
        StructField("item_id", LongType(), True),
        StructField("title", StringType(), True),
        StructField("genres", StringType(), True),
    ]
)

PLAY_LOG_SCHEMA = StructType(
    [
        StructField("userid", StringType(), True),
        StructField("timestamp", StringType(), True),
        StructField("artid", StringType(), True),
        StructField("artname", StringType(), True),
        StructField("traid", StringType(), True),
        StructField("traname", StringType(), True),
    ]
)

# A pipe-separated catalog line has 24 fields: id, title, then 22 more that are
# not used (release dates, links and genre flags in the classic layout).
CATALOG_PIPE_FIELDS = 24

CATALOG_PIPE_SCHEMA = StructType(
    [StructField("item_id", LongType(), True), StructField("title", StringType(), True)]
    + [StructField(f"field_{k}", StringType(), True) for k in range(3, CATALOG_PIPE_FIELDS + 1)]
)
