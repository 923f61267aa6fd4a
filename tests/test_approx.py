"""Estimates against exact answers."""

import numpy as np
from pyspark.sql import functions as F

from latentrec.operators import blocks, prepare
from latentrec.plans import listens
from latentrec.sources.tables import read_listens


def _vectors(spark, n, seed=7, dim=10):
    rng = np.random.default_rng(seed)
    rows = [(int(i) * 13 + 5, [float(x) for x in rng.random(dim)]) for i in range(n)]
    return spark.createDataFrame(rows, "id long, features array<double>"), rows


def test_sampled_total_distance_within_one_percent(spark):
    vecs, rows = _vectors(spark, 3000)
    exact = blocks.total_pair_distance(vecs, 10).first()
    est = blocks.sampled_total_pair_distance(vecs, 10, samples=400_000).first()
    assert est["users"] == exact["users"] == 3000
    assert est["pairs"] == exact["pairs"] == 3000 * 2999 // 2
    assert abs(est["total"] - exact["total"]) / exact["total"] < 0.01
    x = np.array([r[1] for r in rows])
    brute = sum(np.sqrt(((x[i + 1:] - x[i]) ** 2).sum(axis=1)).sum() for i in range(len(x)))
    assert abs(exact["total"] - brute) / brute < 1e-9


def test_sampled_total_distance_small_inputs_are_exact(spark):
    vecs, _ = _vectors(spark, 1)
    row = blocks.sampled_total_pair_distance(vecs, 10).first()
    assert row["total"] == 0.0 and row["pairs"] == 0


def test_nearest_neighbors_match_brute_force(spark):
    vecs, rows = _vectors(spark, 500, seed=3)
    got = blocks.nearest_neighbors(vecs, 10, k=10).collect()
    ids = np.array([r[0] for r in rows])
    x = np.array([r[1] for r in rows])
    by_item = {}
    for r in got:
        by_item.setdefault(r.item_id, []).append((r.rank, r.neighbor_id, r.distance))
    assert len(by_item) == 500
    for j, i in enumerate(ids):
        d = np.sqrt(((x - x[j]) ** 2).sum(axis=1))
        d[j] = np.inf
        want = list(ids[np.lexsort((ids, d))[:10]])
        have = [n for _, n, _ in sorted(by_item[i])]
        assert have == want


def test_listens_shape_estimate_within_two_percent(spark, sf001):
    est = listens.listens_shape_estimate(spark, sf001).first()
    clean = prepare.clean_listens(read_listens(spark, sf001))
    exact = clean.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("user_id").alias("listeners"),
        F.count_distinct("label").alias("labels"),
        F.count_distinct("user_id", "label").alias("pairs"),
    ).first()
    assert est["rows"] == exact["rows"]
    for c in ("listeners", "labels", "pairs"):
        assert abs(est[c] - exact[c]) / exact[c] < 0.02
