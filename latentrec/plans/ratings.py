"""Jobs on the star ratings: reduction, profiles, lookups and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latentrec.operators import evaluation, prepare, profile
from latentrec.plans.sql_fragments import (
    CURRENT_INTERACTIONS_CTE,
    RATING_CELLS_CTE,
    pair_hash_sql,
)
from latentrec.sources.tables import read_movies, read_ratings


def current_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current rating per (user, film): the latest event wins, a final 0 withdraws."""
    return prepare.interactions_last(read_ratings(spark, tables_dir))


CURRENT_INTERACTIONS_SQL = f"""
WITH {CURRENT_INTERACTIONS_CTE}
SELECT user_id, item_id, rating FROM current
"""


def mean_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rating per (user, film): the mean of its events, with the event count."""
    return prepare.interactions_mean(read_ratings(spark, tables_dir))


MEAN_INTERACTIONS_SQL = f"""
WITH {RATING_CELLS_CTE}
SELECT user_id, item_id, rating, n FROM cells
"""


def rating_matrix_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users, distinct films, usable rows and distinct pairs."""
    return profile.matrix_shape(read_ratings(spark, tables_dir))


RATING_MATRIX_SHAPE_SQL = """
SELECT count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items,
       count(*) AS "rows", count(DISTINCT (user_id, item_id)) AS pairs
FROM ratings WHERE item_id IS NOT NULL AND rating IS NOT NULL
"""


def seen_items_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, the ascending list of films they currently rate."""
    return profile.seen_items(current_interactions(spark, tables_dir))


SEEN_ITEMS_PER_USER_SQL = f"""
WITH {CURRENT_INTERACTIONS_CTE}
SELECT user_id, list(item_id ORDER BY item_id) AS items, count(*) AS n_items
FROM current GROUP BY user_id
"""


def median_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median films per user and its share of the catalog."""
    return profile.median_activity(current_interactions(spark, tables_dir), read_movies(spark, tables_dir))


MEDIAN_USER_ACTIVITY_SQL = f"""
WITH {CURRENT_INTERACTIONS_CTE},
per_user AS (SELECT user_id, count(*) AS n FROM current GROUP BY user_id),
m AS (SELECT count(*) AS users, quantile_cont(n::DOUBLE, 0.5) AS median_items FROM per_user),
c AS (SELECT count(*) AS catalog_items FROM movies)
SELECT users, median_items, catalog_items, median_items / catalog_items AS share FROM m, c
"""


def holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current pairs split about 80/20 into train and test by a seeded pair hash."""
    return evaluation.holdout_split(current_interactions(spark, tables_dir), seed=40, test_fraction=0.2)


HOLDOUT_SQL = f"""
WITH {CURRENT_INTERACTIONS_CTE}
SELECT user_id, item_id, rating,
       CASE WHEN {pair_hash_sql(40, "user_id", "item_id")} < 0.2 THEN 'test' ELSE 'train' END AS split
FROM current
"""


def contiguous_rating_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current pairs ordered by user and film, cut into three contiguous folds."""
    return evaluation.rating_folds(current_interactions(spark, tables_dir), k=3)


CONTIGUOUS_RATING_FOLDS_SQL = f"""
WITH {CURRENT_INTERACTIONS_CTE},
o AS (SELECT user_id, item_id, rating,
             row_number() OVER (ORDER BY user_id, item_id) - 1 AS idx,
             count(*) OVER () AS n FROM current),
p AS (SELECT *, n // 3 AS q, n % 3 AS r FROM o)
SELECT user_id, item_id, rating,
       CAST(CASE WHEN q = 0 THEN idx
                 WHEN idx < r * (q + 1) THEN idx // (q + 1)
                 ELSE r + (idx - r * (q + 1)) // q END AS INTEGER) AS fold
FROM p
"""


def user_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users in id order cut into ten contiguous validation blocks."""
    return evaluation.user_folds(current_interactions(spark, tables_dir), k=10)


USER_BLOCKS_SQL = f"""
WITH {CURRENT_INTERACTIONS_CTE},
u AS (SELECT DISTINCT user_id FROM current),
o AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS idx, count(*) OVER () AS n FROM u),
p AS (SELECT *, n // 10 AS q, n % 10 AS r FROM o)
SELECT user_id,
       CAST(CASE WHEN q = 0 THEN idx
                 WHEN idx < r * (q + 1) THEN idx // (q + 1)
                 ELSE r + (idx - r * (q + 1)) // q END AS INTEGER) AS fold
FROM p
"""


def bootstrap_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four seeded bootstrap rounds: a Poisson(0.8) draw count per pair and round."""
    split = evaluation.bootstrap_split(current_interactions(spark, tables_dir), rounds=4, seed=40, rate=0.8)
    return split.select("user_id", "item_id", F.col("round").cast("int").alias("round"), "draws", "split")


BOOTSTRAP_ROUNDS_SQL = f"""
WITH {CURRENT_INTERACTIONS_CTE},
cdf AS (SELECT c, sum(exp(-0.8) * pow(0.8, c) / factorial(CAST(c AS INTEGER))) OVER (ORDER BY c) AS p
        FROM range(0, 30) t(c)),
h AS (SELECT user_id, item_id, CAST(r AS INTEGER) AS round,
             {pair_hash_sql(40, "r", "user_id", "item_id")} AS u
      FROM current, range(0, 4) rr(r)),
d AS (SELECT user_id, item_id, round, (SELECT min(c) FROM cdf WHERE cdf.p > h.u) AS draws FROM h)
SELECT user_id, item_id, round, CAST(draws AS INTEGER) AS draws,
       CASE WHEN draws = 0 THEN 'test' ELSE 'train' END AS split
FROM d
"""


def catalog_remap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating row with its film's dense catalog index (null when not cataloged)."""
    index = prepare.reindex_catalog(read_movies(spark, tables_dir))
    return prepare.remap_item_ids(read_ratings(spark, tables_dir), index)


CATALOG_REMAP_SQL = """
WITH idx AS (SELECT item_id, row_number() OVER (ORDER BY item_id) - 1 AS item_idx FROM movies)
SELECT r.user_id, r.item_id, idx.item_idx, r.rating, r."timestamp"
FROM ratings r LEFT JOIN idx ON r.item_id = idx.item_id
"""


def user_top_rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's five highest current ratings with titles."""
    return profile.top_rated(current_interactions(spark, tables_dir), read_movies(spark, tables_dir), n=5)


USER_TOP_RATED_SQL = f"""
WITH {CURRENT_INTERACTIONS_CTE},
ranked AS (SELECT user_id, item_id, rating,
                  row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, item_id) AS rank
           FROM current)
SELECT r.user_id, CAST(r.rank AS INTEGER) AS rank, r.item_id, m.title, r.rating
FROM ranked r LEFT JOIN movies m ON r.item_id = m.item_id
WHERE r.rank <= 5
"""


def rating_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating event with a film, numbered per user in time order, with titles."""
    return profile.user_history(read_ratings(spark, tables_dir), read_movies(spark, tables_dir))


RATING_HISTORY_SQL = """
WITH ev AS (
  SELECT user_id, item_id, rating, "timestamp",
         row_number() OVER (PARTITION BY user_id
                            ORDER BY "timestamp" ASC NULLS FIRST, item_id, rating ASC NULLS FIRST) AS seq
  FROM ratings WHERE item_id IS NOT NULL)
SELECT ev.user_id, ev.seq, ev.item_id, m.title, ev.rating, ev."timestamp"
FROM ev LEFT JOIN movies m ON ev.item_id = m.item_id
"""
