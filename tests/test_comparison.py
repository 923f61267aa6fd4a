"""Held-out evaluation: splits, recovered items and the comparison jobs."""

import hashlib
from latentrec.operators.indexing import sequence_within
from latentrec.plans import models


def test_numbering_continues_over_block_borders(spark):
    rows = [(None if u == 0 else u, v) for u, n in ((0, 5), (1, 40), (2, 1), (3, 3), (4, 23)) for v in range(n)]
    df = spark.createDataFrame(rows[::-1], "user_id long, value long")
    for block_rows in (4, 1000):
        got = sequence_within(df, ["user_id"], ["value"], block_rows=block_rows)
        assert sorted((r.user_id or 0, r.value, r.seq) for r in got.collect()) == [(u or 0, v, v + 1) for u, v in rows]


def test_rank_search_agrees_with_single_cross_validations(spark, sf0001):
    rows = {r["rank"]: r for r in models.rank_search(spark, sf0001, ranks=[2, models.RANK]).collect()}
    single = models.als_cross_validation(spark, sf0001).first()["mean_rmse"]
    assert abs(rows[models.RANK].mean_rmse - single) < 1e-6
    assert [r.best for r in sorted(rows.values(), key=lambda r: r.mean_rmse)] == [True, False]
