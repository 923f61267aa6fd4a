"""Laws of the fitted models on the sf0.01 tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from latentrec.functions.vectors import dot
from latentrec.operators import factorize, prepare
from latentrec.plans import models, svd
from latentrec.sources.tables import read_listens, read_ratings


@pytest.fixture(scope="module")
def current(spark, sf001):
    return prepare.interactions_last(read_ratings(spark, sf001)).cache()


def test_ids_above_32_bits_are_kept(spark):
    big = 3_000_000_000_000
    rows = [(big + u, i, float(1 + (u * i) % 5)) for u in range(6) for i in range(5) if (u + i) % 3]
    inter = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    model = factorize.fit_als_explicit(inter, rank=3)
    assert {r.id for r in model.users.collect()} == {r[0] for r in rows}


def test_implicit_als_ranks_played_tracks_high(spark, sf001):
    clean = prepare.clean_listens(read_listens(spark, sf001))
    dictionary = prepare.encode_labels(clean)
    counts = prepare.play_counts(clean, dictionary)
    model = factorize.fit_als_implicit(counts, "plays")
    u = model.users.select(F.col("id").alias("user_id"), F.col("features").alias("uf"))
    i = model.items.select(F.col("id").alias("item_id"), F.col("features").alias("if_"))
    mean_item = np.mean(np.array([r.features for r in model.items.collect()]), axis=0)
    avg = F.array(*[F.lit(float(x)) for x in mean_item])
    played = counts.join(u, "user_id").join(i, "item_id").select("user_id", dot("uf", "if_", 10).alias("s"), dot("uf", avg, 10).alias("m"))
    per_user = played.groupBy("user_id").agg(F.avg((F.col("s") > F.col("m")).cast("double")).alias("share"))
    shares = [r.share for r in per_user.collect()]
    assert np.mean([s > 0.5 for s in shares]) > 0.8


def test_music_recommendations_laws(spark, sf001):
    recs = models.music_recommendations(spark, sf001).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r.user_id, []).append(r)
    for rows in by_user.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
    unheard = models.music_unheard_recommendations(spark, sf001)
    clean = prepare.clean_listens(read_listens(spark, sf001))
    played = clean.select("user_id", "label").distinct()
    assert unheard.join(played, ["user_id", "label"]).count() == 0


def test_unseen_recommendations_exclude_rated(spark, sf001, current):
    recs = models.movie_unseen_recommendations(spark, sf001)
    assert recs.join(current, ["user_id", "item_id"]).count() == 0
    assert recs.groupBy("user_id").agg(F.max("rank").alias("m")).filter("m > 5").count() == 0


def test_svd_matches_numpy(spark, sf001):
    cells = prepare.rating_cells(read_ratings(spark, sf001))
    fit = factorize.truncated_svd(cells, k=11)
    pdf = cells.toPandas()
    users = {u: k for k, u in enumerate(sorted(pdf.user_id.unique()))}
    items = {i: k for k, i in enumerate(sorted(pdf.item_id.unique()))}
    a = np.zeros((len(users), len(items)))
    a[pdf.user_id.map(users).to_numpy(), pdf.item_id.map(items).to_numpy()] = pdf.rating.to_numpy()
    u, s, vt = np.linalg.svd(a, full_matrices=False)
    assert np.allclose(fit.singular_values, s[:11], rtol=1e-9)
    assert sum(x * x for x in fit.singular_values) <= (a * a).sum() + 1e-6
    uf = {r.id: np.array(r.features) for r in fit.users.collect()}
    vf = {r.id: np.array(r.features) for r in fit.items.collect()}
    su = np.array([uf[k] for k in sorted(users)])
    sv = np.array([vf[k] for k in sorted(items)])
    approx = su @ np.diag(fit.singular_values) @ sv.T
    expected = u[:, :11] @ np.diag(s[:11]) @ vt[:11]
    assert np.allclose(approx, expected, atol=1e-6)
    for c in range(sv.shape[1]):
        j = int(np.argmax(np.abs(sv[:, c])))
        assert sv[j, c] > 0


def test_svd_factor_table_shape(spark, sf001):
    table = svd.singular_factor_table(spark, sf001)
    comps = {r.component for r in table.select("component").distinct().collect()}
    assert comps == set(range(1, 12))


def test_als_cross_validation_laws(spark, sf001, current):
    cv = models.als_cross_validation(spark, sf001).collect()
    assert sum(r.n_test for r in cv) == current.count()
    assert all(r.n_scored <= r.n_test for r in cv)
    assert cv[0].mean_rmse == pytest.approx(np.mean([r.rmse for r in cv]))


def test_svd_of_a_rank_three_matrix_has_three_components(spark):
    rng = np.random.default_rng(3)
    matrix = rng.integers(1, 4, (40, 3)) @ rng.integers(1, 4, (3, 25))
    rows = [(u, i, float(matrix[u, i])) for u in range(40) for i in range(25)]
    fit = factorize.truncated_svd(spark.createDataFrame(rows, "user_id long, item_id long, rating double"), k=11)
    want = np.linalg.svd(matrix.astype(float), compute_uv=False)[:3]
    assert len(fit.singular_values) == 3
    np.testing.assert_allclose(fit.singular_values, want, rtol=1e-9)
    assert len(fit.users.first()["features"]) == len(fit.items.first()["features"]) == 3


def test_requested_users_get_films_in_rank_order(spark, sf0001):
    rows = models.recommendations_for_users(spark, sf0001, (0, 1, 2, -5)).collect()
    assert {r["user_id"] for r in rows} <= {0, 1, 2} and rows
    assert all(len(r["item_ids"]) == len(r["titles"]) == len(set(r["item_ids"])) == 5 for r in rows)
