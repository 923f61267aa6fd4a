"""Blocked engines against brute force, with one block and with many."""

from threading import Barrier

import numpy as np
import pyarrow as pa
import pytest

from latentrec.operators import blocks, factorize, scoring
from latentrec.plans import svd


def _brute_user_neighbor(ratings, x, items, n, exclude_seen=True):
    users = sorted({u for u, _, _ in ratings})
    n_i = {}
    for _, i, _ in ratings:
        n_i[i] = n_i.get(i, 0) + 1
    out = {}
    for u in users:
        scores = []
        seen = {i for v, i, _ in ratings if v == u}
        for i in items:
            if exclude_seen and i in seen:
                continue
            total = sum(r / (1 + np.linalg.norm(x[u] - x[v])) for v, j, r in ratings if j == i)
            scores.append((-(total / (n_i.get(i, 0) + 1)), i))
        out[u] = [i for _, i in sorted(scores)[:n]]
    return out


@pytest.mark.parametrize("block_rows", [4096, 4])
def test_user_neighbor_top_k_one_and_many_blocks(spark, block_rows):
    rng = np.random.default_rng(11)
    users = list(range(1, 13))
    items = list(range(100, 120))
    x = {u: rng.random(3) for u in users}
    ratings = [(u, i, float(rng.integers(1, 6))) for u in users for i in items if rng.random() < 0.3]
    inter = spark.createDataFrame(ratings, "user_id long, item_id long, rating double")
    factors = spark.createDataFrame([(u, [float(v) for v in x[u]]) for u in users], "id long, features array<double>")
    catalog = spark.createDataFrame([(i,) for i in items], "item_id long")
    got = scoring.user_neighbor_top_unseen(inter, factors, 3, catalog, n=4, block_rows=block_rows).collect()
    by_user = {}
    for r in sorted(got, key=lambda r: (r.user_id, r.rank)):
        by_user.setdefault(r.user_id, []).append(r.item_id)
    want = _brute_user_neighbor(ratings, x, items, 4)
    assert by_user == {u: v for u, v in want.items() if v}


def test_exclusions_apply_across_int_and_bigint_ids(spark):
    users = spark.createDataFrame([(1, [0.0, 1.0])], "id long, features array<double>")
    items = spark.createDataFrame([(i, [1.0, float(i) / 100]) for i in range(50)], "id long, features array<double>")
    seen = spark.createDataFrame([(1, i) for i in range(45, 50)], "user_id long, item_id int")
    recs = blocks.dot_top_k(users, items, 2, k=5, exclude=seen).collect()
    assert {r.item_id for r in recs} == {40, 41, 42, 43, 44}


def test_zero_total_distance_gives_null_scores_in_id_order(spark):
    inter = spark.createDataFrame([(7, 1, 4.0)], "user_id long, item_id long, rating double")
    users = spark.createDataFrame([(7, [0.5, 0.5])], "id long, features array<double>")
    items = spark.createDataFrame([(i,) for i in (4, 1, 3, 2)], "item_id long")
    total = blocks.total_pair_distance(users, 2).select("total").scalar()
    recs = scoring.user_neighbor_top_unseen(inter, users, 2, items, n=5, total_distance=total).orderBy("rank").collect()
    assert [r.item_id for r in recs] == [2, 3, 4]
    assert all(r.score is None for r in recs)


@pytest.mark.parametrize("block_rows", [1024, 3])
def test_total_distance_visits_every_pair_once(spark, block_rows):
    x = np.random.default_rng(9).random((25, 2))
    f = spark.createDataFrame([(e, [float(v) for v in x[e]]) for e in range(25)], "id long, features array<double>")
    row = blocks.total_pair_distance(f, 2, block_rows=block_rows).first()
    want = sum(np.linalg.norm(x[a] - x[b]) for a in range(25) for b in range(a))
    assert (row["users"], row["pairs"]) == (25, 300) and row["total"] == pytest.approx(want, rel=1e-12)


@pytest.mark.parametrize("block_rows", [4096, 7])
def test_best_items_equal_a_full_search(spark, block_rows):
    rng = np.random.default_rng(10)
    u, i = rng.normal(size=(40, 3)).round(1), (rng.normal(size=(300, 3)) * rng.random((300, 1)) ** 4).round(1)
    users = spark.createDataFrame([(k, [float(v) for v in x]) for k, x in enumerate(u)], "id long, features array<double>")
    items = spark.createDataFrame([(k, [float(v) for v in x]) for k, x in enumerate(i)], "id long, features array<double>")
    scores = (u @ i.T).round(9)
    seen = [(k, int(item)) for k in range(40) for item in np.argsort(-scores[k])[: k % 5]]
    exclude = spark.createDataFrame(seen, "user_id long, item_id long")
    got = {(r.user_id, r.rank): r.item_id for r in blocks.dot_top_k(users, items, 3, exclude=exclude, block_rows=block_rows).collect()}
    want = {}
    for k in range(40):
        left = [item for item in range(300) if (k, item) not in seen]
        want |= {(k, rank + 1): item for rank, item in enumerate(sorted(left, key=lambda item: (-scores[k, item], item))[:5])}
    assert got == want


def test_users_drop_out_when_no_item_left_can_reach_their_best():
    ids = np.arange(1000)
    length = np.linspace(100, 0, 1000)
    items = pa.record_batch([pa.array(ids), pa.array(length), pa.array(length), pa.array([None] * 1000, pa.int32())], ["id", "length", "x0", "group"])
    users = pa.table({"id": [1, 2], "x0": [1.0, 2.0], "bonus": pa.array([None, None], pa.float64()), "group": pa.array([None, None], pa.int32())})
    best = blocks._BestItems(users, None, 1, 5)
    for start in range(0, 1000, 50):
        best.add(items.slice(start, 50))
    assert best.items.tolist() == [[0, 1, 2, 3, 4]] * 2 and best.compared == 2 * 50


def test_best_items_take_little_memory_for_many_users(monkeypatch):
    rng = np.random.default_rng(12)
    x, y = rng.random(3000), np.sort(rng.random(500))[::-1]
    items = pa.record_batch([pa.array(np.arange(500)), pa.array(y), pa.array(y), pa.array([None] * 500, pa.int32())], ["id", "length", "x0", "group"])
    none = pa.array([None] * 3000, pa.float64())
    sizes, settle = [], blocks.settle
    monkeypatch.setattr(blocks, "settle", lambda scores: sizes.append(len(scores)) or settle(scores))
    best = blocks._BestItems(pa.table({"id": np.arange(3000), "x0": x, "bonus": none, "group": none}), None, 1, 5)
    best.add(items)
    assert max(sizes) <= blocks.USERS_AT_ONCE and sum(sizes) == 3000
    assert (best.items == np.arange(5)).all()


def _copied(monkeypatch, module):
    """Names of the columns that the module copies for several tasks."""
    names, replicate = set(), module.replicate
    monkeypatch.setattr(module, "replicate", lambda df, *args: names.update(df.columns) or replicate(df, *args))
    return names


def test_distances_are_exact_for_close_vectors_and_worked_out_in_small_tiles():
    x = np.random.default_rng(14).random((300, 10)) + 50
    y = np.vstack([x, x * (1 + 1e-9), x + 3])
    want = np.sqrt(((x[:, None] - y) ** 2).sum(axis=-1))
    for place, tile in blocks.distance_tiles(x, y):
        assert tile.size <= blocks.TILE and np.allclose(tile, want[place], rtol=1e-12, atol=0)
        assert not tile[np.arange(len(tile)), np.arange(place.start, place.stop)].any()


def test_total_distance_copies_no_vectors(spark, monkeypatch):
    copied = _copied(monkeypatch, blocks)
    f = spark.range(40).selectExpr("id", "array(double(id), 0.0d) AS features")
    assert blocks.total_pair_distance(f, 2, block_rows=5).first()["total"] == pytest.approx(sum(a * (40 - a) for a in range(40)))
    assert copied == {"low"}


def test_equally_near_items_are_ranked_by_id(spark):
    # Coordinates on a grid, so that many distances are equal.
    vectors = [(i, [((i * (k + 5) + k) % 89) / 89 for k in range(10)]) for i in range(1, 400)]
    f = spark.createDataFrame(vectors, "id long, features array<double>")
    got = [(r.rank, r.neighbor_id) for r in blocks.nearest_neighbors(f, 10, k=10).where("item_id = 1").orderBy("rank").collect()]
    x = np.array([v for _, v in vectors])
    squares = np.zeros(len(x))
    for k in range(10):
        squares += (x[0, k] - x[:, k]) ** 2
    near = [i for i in np.lexsort((np.arange(len(x)), squares)) if i][:10]
    assert got == [(rank + 1, int(i) + 1) for rank, i in enumerate(near)]


def test_products_with_the_basis_are_not_shuffled(spark, capsys):
    cells = spark.createDataFrame([(u, i, float(u + i)) for u in range(6) for i in range(4)], "user_id long, item_id long, rating double")
    basis = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(4)], "id long, features array<double>")
    products = factorize._products(cells, basis, 2)
    products.explain()
    # Only the cells are; the broadcast of the basis is no shuffle.
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert {tuple(r) for r in products.collect()} == {(u, 4.0 * u + 6, 6.0 * u + 14) for u in range(6)}


def test_folds_are_evaluated_at_once_and_in_order(spark):
    together = Barrier(svd.FOLDS_AT_ONCE, timeout=60)

    def evaluate(fold):
        together.wait()
        return fold, spark.range(fold).count()

    assert svd._evaluate_folds(spark, evaluate, 2 * svd.FOLDS_AT_ONCE) == [(f, f) for f in range(2 * svd.FOLDS_AT_ONCE)]
