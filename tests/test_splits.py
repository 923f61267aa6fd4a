"""Laws of the splits, folds and dense ids."""

import math

from latentrec.operators import indexing
from latentrec.sources.tables import read_ratings


def test_dense_index_is_a_bijection_and_ignores_partitioning(spark, sf001):
    keys = read_ratings(spark, sf001).select("user_id").distinct()
    a = indexing.ordered_index(keys, ["user_id"], "idx", num_partitions=3)
    b = indexing.ordered_index(keys.repartition(11), ["user_id"], "idx", num_partitions=7)
    n = keys.count()
    assert sorted(r.idx for r in a.collect()) == list(range(n))
    assert {tuple(r) for r in a.collect()} == {tuple(r) for r in b.collect()}
    ordered = [r.user_id for r in a.orderBy("idx").collect()]
    assert ordered == sorted(ordered)
