"""Models recover structure planted in generated data."""

import numpy as np

from latentrec.operators import  factorize, scoring
from latentrec.operators.blocks import dot_top_k


def _low_rank(seed=1, users=200, items=100, rank=3):
    rng = np.random.default_rng(seed)
    u = rng.random((users, rank))
    v = rng.random((items, rank))
    return u @ v.T, rng


def test_svd_at_full_power_recovers_a_rank_three_matrix(spark):
    full, _ = _low_rank(seed=2, users=60, items=40)
    rows = [(int(a), int(b), float(full[a, b])) for a in range(60) for b in range(40)]
    cells = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    svd = factorize.truncated_svd(cells, k=3)
    scores = scoring.svd_scores(cells, svd.users, svd.items, svd.singular_values, power=1.0)
    got = {(r.user_id, r.item_id): r.score for r in scores.collect()}
    assert max(abs(got[(a, b)] - full[a, b]) for a in range(60) for b in range(40)) < 1e-8
