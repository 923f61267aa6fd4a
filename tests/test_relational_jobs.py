"""Relational jobs against their DuckDB statements, on clean and odd tables."""

import pytest

from latentrec.plans import listens, ratings
from tests.oracle import assert_same_rows, duckdb_result

CASES = [
    ("current_interactions", ratings.current_interactions, ratings.CURRENT_INTERACTIONS_SQL),
    ("mean_interactions", ratings.mean_interactions, ratings.MEAN_INTERACTIONS_SQL),
    ("rating_matrix_shape", ratings.rating_matrix_shape, ratings.RATING_MATRIX_SHAPE_SQL),
    ("seen_items_per_user", ratings.seen_items_per_user, ratings.SEEN_ITEMS_PER_USER_SQL),
    ("median_user_activity", ratings.median_user_activity, ratings.MEDIAN_USER_ACTIVITY_SQL),
    ("holdout", ratings.holdout, ratings.HOLDOUT_SQL),
    ("contiguous_rating_folds", ratings.contiguous_rating_folds, ratings.CONTIGUOUS_RATING_FOLDS_SQL),
    ("user_blocks", ratings.user_blocks, ratings.USER_BLOCKS_SQL),
    ("bootstrap_rounds", ratings.bootstrap_rounds, ratings.BOOTSTRAP_ROUNDS_SQL),
    ("catalog_remap", ratings.catalog_remap, ratings.CATALOG_REMAP_SQL),
    ("user_top_rated", ratings.user_top_rated, ratings.USER_TOP_RATED_SQL),
    ("rating_history", ratings.rating_history, ratings.RATING_HISTORY_SQL),
    ("label_dictionary", listens.label_dictionary, listens.LABEL_DICTIONARY_SQL),
    ("listen_counts", listens.listen_counts, listens.LISTEN_COUNTS_SQL),
    ("most_played_tracks", listens.most_played_tracks, listens.MOST_PLAYED_TRACKS_SQL),
    ("listening_median", listens.listening_median, listens.LISTENING_MEDIAN_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_sf001(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), duckdb_result(sf001, sql))


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), duckdb_result(odd_dir, sql))
