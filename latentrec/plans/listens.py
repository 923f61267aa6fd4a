"""Jobs on the raw play log: cleaning, the label dictionary and listen counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latentrec.operators import prepare, profile
from latentrec.plans.sql_fragments import CLEAN_LISTENS_CTE
from latentrec.sources.tables import read_listens


def clean_listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable listens with numeric listener ids and track labels."""
    return prepare.clean_listens(read_listens(spark, tables_dir))


def label_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct track labels numbered 0..n-1 in code-point order."""
    return prepare.encode_labels(clean_listens(spark, tables_dir))


LABEL_DICTIONARY_SQL = f"""
WITH {CLEAN_LISTENS_CTE},
l AS (SELECT DISTINCT label FROM clean)
SELECT CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS item_id, label FROM l
"""


def listen_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listens per (listener, encoded track): implicit feedback."""
    clean = clean_listens(spark, tables_dir)
    return prepare.play_counts(clean, prepare.encode_labels(clean))


LISTEN_COUNTS_SQL = f"""
WITH {CLEAN_LISTENS_CTE},
d AS (SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS item_id
      FROM (SELECT DISTINCT label FROM clean))
SELECT c.user_id, d.item_id, count(*) AS plays
FROM clean c JOIN d ON c.label = d.label GROUP BY c.user_id, d.item_id
"""


def most_played_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's five most played labels."""
    return profile.top_played(clean_listens(spark, tables_dir), n=5)


MOST_PLAYED_TRACKS_SQL = f"""
WITH {CLEAN_LISTENS_CTE},
p AS (SELECT user_id, label, count(*) AS plays FROM clean GROUP BY user_id, label),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, label) AS rank FROM p)
SELECT user_id, CAST(rank AS INTEGER) AS rank, label, plays FROM r WHERE rank <= 5
"""


def listening_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median distinct tracks per listener and its share of all tracks."""
    return profile.listen_activity_median(clean_listens(spark, tables_dir))


LISTENING_MEDIAN_SQL = f"""
WITH {CLEAN_LISTENS_CTE},
per AS (SELECT user_id, count(DISTINCT label) AS n FROM clean GROUP BY user_id),
m AS (SELECT count(*) AS listeners, quantile_cont(n::DOUBLE, 0.5) AS median_labels FROM per),
l AS (SELECT count(DISTINCT label) AS labels FROM clean)
SELECT listeners, median_labels, labels, median_labels / labels AS share FROM m, l
"""


def listens_shape_estimate(spark: SparkSession, tables_dir: str, relative_sd: float = 0.007) -> DataFrame:
    """Exact clean row count with HyperLogLog++ estimates of distinct listeners,
    labels and listener-label pairs.

    Each estimate is one fixed-size sketch merged across tasks, so memory does
    not grow with the number of distinct values. A relative standard deviation
    of 0.7% puts a 2% error almost three standard deviations out.
    """
    clean = clean_listens(spark, tables_dir)
    pair = F.xxhash64("user_id", "label")
    return clean.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("user_id", relative_sd).cast("double").alias("listeners"),
        F.approx_count_distinct("label", relative_sd).cast("double").alias("labels"),
        F.approx_count_distinct(pair, relative_sd).cast("double").alias("pairs"),
    )
