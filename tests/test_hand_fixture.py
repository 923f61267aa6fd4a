"""A four-user, five-item example worked out by hand from the formulas."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from latentrec.operators import blocks, factorize, prepare, profile, ranking, scoring

RATINGS = [
    (1, 1, 5.0, 10), (1, 2, 3.0, 10),
    (2, 1, 4.0, 10), (2, 3, 2.0, 10), (2, 4, 5.0, 10),
    (3, 2, 4.0, 10), (3, 3, 5.0, 10),
    (4, 1, 1.0, 10), (4, 4, 3.0, 10),
]
USER_F = {1: (0.0, 0.0), 2: (3.0, 4.0), 3: (0.0, 4.0), 4: (3.0, 0.0)}
ITEM_F = {1: (1.0, 0.0), 2: (0.0, 1.0), 3: (0.0, 0.0), 4: (1.0, 1.0), 5: (0.5, 0.0)}
CENTERS = np.array([[0.0, 0.0], [1.0, 1.0]])


@pytest.fixture(scope="module")
def tables(spark):
    ratings = spark.createDataFrame(RATINGS, "user_id long, item_id long, rating double, timestamp long")
    inter = prepare.interactions_last(ratings)
    users = spark.createDataFrame([(k, list(v)) for k, v in USER_F.items()], "id long, features array<double>")
    items = spark.createDataFrame([(k, list(v)) for k, v in ITEM_F.items()], "id long, features array<double>")
    catalog = spark.createDataFrame([(i, f"film {i}") for i in range(1, 6)], "item_id long, title string")
    return ratings, inter, users, items, catalog


def _by_item(df, user):
    return {r["item_id"]: r["score"] for r in df.filter(F.col("user_id") == user).collect()}


def test_last_and_mean_reduction(spark, tables):
    ratings = tables[0].unionByName(spark.createDataFrame([(1, 2, 1.0, 5)], ratings_schema()))
    last = {(r.user_id, r.item_id): r.rating for r in prepare.interactions_last(ratings).collect()}
    mean = {(r.user_id, r.item_id): r.rating for r in prepare.interactions_mean(ratings).collect()}
    assert last[(1, 2)] == 3.0
    assert mean[(1, 2)] == 2.0


def ratings_schema():
    return "user_id long, item_id long, rating double, timestamp long"


def test_median_activity(tables):
    row = profile.median_activity(tables[1], tables[4]).first()
    assert row["median_items"] == 2.0 and row["catalog_items"] == 5
    assert math.isclose(row["share"], 0.4)


def test_distances_and_total(spark, tables):
    users = tables[2]
    d = blocks.all_pair_distances(users.filter("id = 1"), users, 2)
    got = {r.right_id: r.distance for r in d.collect()}
    assert got == {1: 0.0, 2: 5.0, 3: 4.0, 4: 3.0}
    assert blocks.total_pair_distance(users, 2).first()["total"] == pytest.approx(24.0)


def test_user_neighbor_scores(tables):
    _, inter, users, _, catalog = tables
    s = scoring.user_neighbor_scores(inter, users, 2, items=catalog.select("item_id"))
    u1 = _by_item(s, 1)
    assert [round(u1[i], 6) for i in range(1, 6)] == [1.479167, 1.266667, 0.444444, 0.527778, 0.0]
    u2 = _by_item(s, 2)
    assert [round(u2[i], 6) for i in range(1, 6)] == [1.258333, 0.5, 1.083333, 1.866667, 0.0]


def test_user_neighbor_scores_for_pairs_match_dense(tables):
    _, inter, users, _, catalog = tables
    dense = _by_item(scoring.user_neighbor_scores(inter, users, 2, items=catalog.select("item_id")), 2)
    pairs = _by_item(scoring.user_neighbor_scores(inter, users, 2, pairs=inter.select("user_id", "item_id")), 2)
    for item, score in pairs.items():
        assert score == pytest.approx(dense[item])


def test_item_neighbor_scores(tables):
    _, inter, _, items, catalog = tables
    s = scoring.item_neighbor_scores(inter, items, 2, items=catalog.select("item_id"))
    u1 = _by_item(s, 1)
    assert [round(u1[i], 6) for i in range(1, 6)] == [2.080880, 1.690356, 1.333333, 1.333333, 1.583247]


def test_distance_normalized_scores(tables):
    _, inter, users, _, catalog = tables
    total = blocks.total_pair_distance(users, 2).select("total").scalar()
    s = scoring.distance_normalized_scores(inter, users, 2, total, items=catalog.select("item_id"))
    u1 = _by_item(s, 1)
    assert [round(u1[i], 6) for i in range(1, 6)] == [0.246528, 0.158333, 0.055556, 0.065972, 0.0]


def test_single_user_total_is_zero_and_scores_null(spark):
    inter = spark.createDataFrame([(7, 1, 4.0)], "user_id long, item_id long, rating double")
    users = spark.createDataFrame([(7, [0.5, 0.5])], "id long, features array<double>")
    total = blocks.total_pair_distance(users, 2)
    assert total.first()["total"] == 0.0 and total.first()["pairs"] == 0
    s = scoring.distance_normalized_scores(inter, users, 2, total.select("total").scalar(), pairs=inter)
    assert s.first()["score"] is None


def test_top_unseen_returns_fewer_rows_when_candidates_run_out(tables):
    _, inter, users, _, catalog = tables
    s = scoring.user_neighbor_scores(inter, users, 2, items=catalog.select("item_id"))
    recs = ranking.top_unseen(s, inter, n=5).filter("user_id = 1").orderBy("rank").collect()
    assert [r.item_id for r in recs] == [4, 3, 5]
    assert [r.rank for r in recs] == [1, 2, 3]


def test_singular_values(tables):
    _, inter, *_ = tables
    svd = factorize.truncated_svd(inter, k=11)
    assert [round(s, 6) for s in svd.singular_values] == [8.531405, 6.04433, 4.440222, 0.982673]


def test_dot_top_k_excludes_seen_and_breaks_ties_by_id(spark):
    users = spark.createDataFrame([(1, [1.0, 0.0])], "id long, features array<double>")
    items = spark.createDataFrame([(i, [1.0, 0.0]) for i in (9, 3, 7, 5)], "id long, features array<double>")
    seen = spark.createDataFrame([(1, 3)], "user_id long, item_id long")
    recs = blocks.dot_top_k(users, items, 2, k=2, exclude=seen).orderBy("rank").collect()
    assert [r.item_id for r in recs] == [5, 7]
