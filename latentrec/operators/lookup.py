"""Joins of many rows with a table that holds each key once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMALL_TABLE = 200_000
HOT_ROWS = 1_000_000
MOST_HOT_KEYS = 10_000


def lookup(
    rows: DataFrame, table: DataFrame, key: str, small_table: int = SMALL_TABLE, hot_rows: int = HOT_ROWS
) -> DataFrame:
    """``rows`` with the other columns of ``table``, null where its key is missing. A null key matches a null key.

    A table of at most ``small_table`` rows is broadcast, and ``rows`` stay where they are. For a larger one, the rows of
    a key with more than ``hot_rows`` rows are spread over several tasks by a hash of their columns, and the table's row
    for that key goes to each of them. At most ``MOST_HOT_KEYS`` keys are spread, as the limit rises with the number of rows.
    """
    added = [c for c in table.columns if c != key]
    found = table.select(F.col(key).alias("__key"), *(F.col(c).alias(f"__{c}") for c in added))
    columns = [*rows.columns, *(F.col(f"__{c}").alias(c) for c in added)]
    if table.limit(small_table + 1).count() <= small_table:
        return rows.join(F.broadcast(found), F.col(key).eqNullSafe(F.col("__key")), "left").select(*columns)
    counts = rows.groupBy(F.col(key).alias("__hot")).count()
    limit = F.greatest(F.lit(hot_rows), rows.agg(F.count(F.lit(1)) / MOST_HOT_KEYS).scalar())
    hot = counts.where(F.col("count") > limit).select("__hot", F.ceil(F.col("count") / limit).cast("int").alias("__parts"))
    parts = F.coalesce("__parts", F.lit(1))
    spread = rows.join(F.broadcast(hot), F.col(key).eqNullSafe(F.col("__hot")), "left").withColumn(
        "__part", F.pmod(F.xxhash64(*rows.columns), parts).cast("int")
    )
    copies = (
        found.join(F.broadcast(hot), F.col("__key").eqNullSafe(F.col("__hot")), "left")
        .drop("__hot")
        .withColumn("__copy", F.explode(F.sequence(F.lit(0), parts - 1)))
        .drop("__parts")
    )
    same = F.col(key).eqNullSafe(F.col("__key")) & (F.col("__part") == F.col("__copy"))
    return spread.join(copies, same, "left").select(*columns)
