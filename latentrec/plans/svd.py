"""Jobs on the truncated SVD of the mean-rating matrix.

The matrix has one row per user and one column per film; a cell is the mean
of the pair's ratings, absent cells are 0 and nothing is centered. Eleven
leading components are taken. Two scorers use them:

- reconstruction: ``sum_c U[u, c] * sqrt(s_c) * V[i, c]`` (singular values
  applied at half power, so this is not a least-squares approximation of the
  ratings);
- distance-normalized neighbors: user embeddings ``U[u, c] * sqrt(s_c)`` for
  the first ten components, then ``sum_v r(v, i) / (1 + d(u, v))`` divided by
  T, the sum of distances over all user pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latentrec.functions.hashing import unit_hash
from latentrec.operators import evaluation, factorize, prepare, ranking, scoring
from latentrec.operators.blocks import dot_top_k, total_pair_distance
from latentrec.operators.lineage import materialize
from latentrec.operators.neighbors import neighbor_top_k
from latentrec.sources.tables import read_movies, read_ratings

COMPONENTS = 11
EMBED_DIMS = 10
SEED = 40
FOLDS_AT_ONCE = 3


def _cells(spark: SparkSession, d: str) -> DataFrame:
    return materialize(prepare.rating_cells(read_ratings(spark, d)))


def singular_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven largest singular values: component (1 = largest), singular_value."""
    svd = factorize.truncated_svd(_cells(spark, tables_dir), k=COMPONENTS)
    rows = [(c + 1, float(s)) for c, s in enumerate(svd.singular_values)]
    return spark.createDataFrame(rows, "component int, singular_value double")


def singular_factor_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """U and V rows of the eleven leading triplets, one row per id and component.

    Columns: side ('user' or 'item'), id, component (1-based), value,
    singular_value. In each component the item entry of largest magnitude is
    positive.
    """
    svd = factorize.truncated_svd(_cells(spark, tables_dir), k=COMPONENTS)
    s = F.array(*[F.lit(float(x)) for x in svd.singular_values])

    def long(df: DataFrame, side: str) -> DataFrame:
        exploded = df.select("id", F.posexplode("features").alias("pos", "value"))
        return exploded.select(
            F.lit(side).alias("side"),
            "id",
            (F.col("pos") + 1).cast("int").alias("component"),
            "value",
            s[F.col("pos")].alias("singular_value"),
        )

    return long(svd.users, "user").unionByName(long(svd.items, "item"))


def _embedding(svd: factorize.TruncatedSVD) -> DataFrame:
    return materialize(factorize.svd_embedding(svd.users, svd.singular_values, EMBED_DIMS))


def _dims(svd: factorize.TruncatedSVD) -> int:
    return min(EMBED_DIMS, svd.rank)


def distance_recommendations(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Each user's ``n`` best films without a cell, by distance-normalized
    neighbor scores on SVD user embeddings. Columns: user_id, rank, item_id,
    title, score."""
    cells = _cells(spark, tables_dir)
    svd = factorize.truncated_svd(cells, k=COMPONENTS)
    emb = _embedding(svd)
    dims = _dims(svd)
    total = total_pair_distance(emb, dims).select("total").scalar()
    items = cells.select("item_id").distinct()
    recs = scoring.user_neighbor_top_unseen(cells, emb, dims, items, n=n, total_distance=total)
    return ranking.attach_titles(recs, read_movies(spark, tables_dir)).select(
        "user_id", "rank", "item_id", "title", "score"
    )


def product_recommendations(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Each user's ``n`` best films without a cell by the half-power SVD
    reconstruction. Columns: user_id, rank, item_id, title, score."""
    cells = _cells(spark, tables_dir)
    svd = factorize.truncated_svd(cells, k=COMPONENTS)
    users = factorize.powered_factors(svd.users, svd.singular_values, 0.5)
    recs = dot_top_k(users, svd.items, svd.rank, k=n, exclude=cells.select("user_id", "item_id"))
    return ranking.attach_titles(recs, read_movies(spark, tables_dir)).select(
        "user_id", "rank", "item_id", "title", "score"
    )


# ---------------------------------------------------------------------------
# Evaluation of the distance-normalized predictor


def neighbor_test_error(train: DataFrame, test: DataFrame) -> tuple[int, int, float | None]:
    """Fit the SVD on ``train`` cells and score ``test`` cells.

    A test cell is scored when its user has training cells; a film without
    training raters scores 0. Returns (n_test, n_scored, rmse).
    """
    train = materialize(train)
    svd = factorize.truncated_svd(train, k=COMPONENTS)
    emb = _embedding(svd)
    dims = _dims(svd)
    total = total_pair_distance(emb, dims).select("total").scalar()
    return _score_test(train, test, emb, dims, total)


def _score_test(train, test, emb, dims, total) -> tuple[int, int, float | None]:
    known = test.join(emb.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    scores = scoring.distance_normalized_scores(train, emb, dims, total, pairs=known.select("user_id", "item_id"))
    err = evaluation.rmse(scores, known).first()
    return test.count(), int(err["n"]), None if err["rmse"] is None else float(err["rmse"])


def _evaluate_folds(spark: SparkSession, evaluate: Callable[[int], tuple], folds: int) -> list[tuple]:
    """``evaluate`` of every fold, in order. A few run at once, as a fit has many short jobs that leave cores idle."""
    with ThreadPoolExecutor(FOLDS_AT_ONCE) as pool:
        # Each fold gets a wrapper of its own, since it carries the caller's job properties into one thread.
        running = [pool.submit(inheritable_thread_target(spark)(evaluate), fold) for fold in range(folds)]
        return [one.result() for one in running]


def _fold_table(spark: SparkSession, rows, key: str) -> DataFrame:
    vals = [r[3] for r in rows if r[3] is not None]
    mean = sum(vals) / len(vals) if vals else None
    return spark.createDataFrame(
        [(k, nt, ns, rm, mean) for k, nt, ns, rm in rows],
        f"{key} int, n_test long, n_scored long, rmse double, mean_rmse double",
    )


def svd_cross_validation(spark: SparkSession, tables_dir: str, k: int = 7) -> DataFrame:
    """Per-fold RMSE over ``k`` seeded hash folds of the cells, with the mean."""
    cells = materialize(evaluation.hash_folds(prepare.rating_cells(read_ratings(spark, tables_dir)), k, seed=SEED))

    def evaluate(f: int) -> tuple:
        train = cells.filter(F.col("fold") != f).select("user_id", "item_id", "rating")
        test = cells.filter(F.col("fold") == f).select("user_id", "item_id", "rating")
        return f, *neighbor_test_error(train, test)

    return _fold_table(spark, _evaluate_folds(spark, evaluate, k), "fold")


def svd_bootstrap(spark: SparkSession, tables_dir: str, rounds: int = 4) -> DataFrame:
    """Out-of-bag RMSE over seeded Poisson(0.8) bootstrap rounds of the cells.

    A drawn cell is trained on once; repeated draws are not weights.
    """
    cells = prepare.rating_cells(read_ratings(spark, tables_dir))
    drawn = materialize(evaluation.bootstrap_split(cells, rounds=rounds, seed=SEED, rate=0.8))

    def evaluate(r: int) -> tuple:
        this = drawn.filter(F.col("round") == r)
        train = this.filter(F.col("draws") > 0).select("user_id", "item_id", "rating")
        test = this.filter(F.col("draws") == 0).select("user_id", "item_id", "rating")
        return r, *neighbor_test_error(train, test)

    return _fold_table(spark, _evaluate_folds(spark, evaluate, rounds), "round")


def svd_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold out a seeded fifth of the cells: n_test, n_scored, rmse."""
    cells = materialize(evaluation.holdout_split(prepare.rating_cells(read_ratings(spark, tables_dir)), seed=SEED))
    train = cells.filter(F.col("split") == "train").select("user_id", "item_id", "rating")
    test = cells.filter(F.col("split") == "test").select("user_id", "item_id", "rating")
    n_test, n_scored, rmse = neighbor_test_error(train, test)
    return spark.createDataFrame([(n_test, n_scored, rmse)], "n_test long, n_scored long, rmse double")


def svd_user_block_validation(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """User-block validation: hold out whole blocks of users in id order.

    For block b the SVD is fit on the other users' cells. Each held-out user
    is folded into the training embedding from a seeded half of their own
    cells, ``e(u) = (r_u · V) / sqrt(s)``, and the other half is scored with
    training users as neighbors and T over training users. Columns: fold,
    n_test (held-out cells to score), n_scored, rmse, mean_rmse.
    """
    cells = prepare.rating_cells(read_ratings(spark, tables_dir))
    blocks = evaluation.user_folds(cells, k=k)
    half = F.when(unit_hash(SEED, F.lit("fold-in"), "user_id", "item_id") < F.lit(0.5), F.lit("embed")).otherwise(F.lit("score"))
    cells = materialize(cells.join(blocks, "user_id").withColumn("half", half))

    def evaluate(b: int) -> tuple:
        train = materialize(cells.filter(F.col("fold") != b).select("user_id", "item_id", "rating"))
        held = cells.filter(F.col("fold") == b)
        test = held.filter(F.col("half") == "score").select("user_id", "item_id", "rating")
        if held.limit(1).count() == 0:
            return b, 0, 0, None
        svd = factorize.truncated_svd(train, k=COMPONENTS)
        dims = _dims(svd)
        emb_train = _embedding(svd)
        folded = fold_in_users(held.filter(F.col("half") == "embed"), svd, dims)
        emb = emb_train.unionByName(folded)
        total = total_pair_distance(emb_train, dims).select("total").scalar()
        known = test.join(folded.select(F.col("id").alias("user_id")), "user_id", "left_semi")
        scores = scoring.distance_normalized_scores(
            train, emb, dims, total, pairs=known.select("user_id", "item_id"), users=known.select("user_id")
        )
        err = evaluation.rmse(scores, known).first()
        return b, test.count(), int(err["n"]), None if err["rmse"] is None else float(err["rmse"])

    return _fold_table(spark, _evaluate_folds(spark, evaluate, k), "fold")


def newcomer_recommendations(
    spark: SparkSession, tables_dir: str, fitted_at: int = 1420070400, n: int = 5
) -> DataFrame:
    """Each newcomer's ``n`` best films, without fitting the SVD again for them.

    Newcomers gave their first rating at ``fitted_at`` (seconds since 1970) or
    later. The SVD knows only the other users' ratings before that time;
    newcomers are embedded from their own ratings. Columns: user_id, rank,
    item_id, title, score.
    """
    rows = prepare.usable_ratings(read_ratings(spark, tables_dir))
    first = rows.groupBy("user_id").agg(F.min("timestamp").alias("first"))
    newcomers = materialize(first.where(F.col("first") >= fitted_at).select("user_id"))
    known = rows.join(newcomers, "user_id", "left_anti")
    earlier = known.where(F.coalesce(F.col("timestamp") < fitted_at, F.lit(True)))
    train = materialize(prepare.rating_cells(earlier).where("rating != 0"))
    fresh = materialize(prepare.rating_cells(rows.join(newcomers, "user_id", "left_semi")).where("rating != 0"))
    svd = factorize.truncated_svd(train, k=EMBED_DIMS)
    dims = _dims(svd)
    neighbors = _embedding(svd)
    zero = F.array(*[F.lit(0.0)] * dims)
    targets = (
        fresh.select(F.col("user_id").alias("id"))
        .distinct()
        .join(fold_in_users(fresh, svd, dims), "id", "left")
        .select("id", F.coalesce("features", zero).alias("features"))
    )
    total = total_pair_distance(neighbors, dims).first()["total"]
    values = train.select(F.col("user_id").alias("id"), F.col("item_id").alias("col"), F.col("rating").alias("value"))
    columns = values.select("col").distinct().withColumn("divisor", F.lit(total or None).cast("double"))
    exclude = fresh.select(F.col("user_id").alias("id"), F.col("item_id").alias("col"))
    ranked = neighbor_top_k(targets, neighbors, values, columns, dims, k=n, exclude=exclude)
    recs = ranked.select(F.col("id").alias("user_id"), "rank", F.col("col").alias("item_id"), "score")
    return ranking.attach_titles(recs, read_movies(spark, tables_dir)).select(
        "user_id", "rank", "item_id", "title", "score"
    )


def fold_in_users(cells: DataFrame, svd: factorize.TruncatedSVD, dims: int) -> DataFrame:
    """Embed users not in the fit from their cells: ``(r_u · V[:, c]) / sqrt(s_c)``."""
    import math

    v = svd.items.select(F.col("id").alias("item_id"), F.col("features").alias("v"))
    sums = cells.join(v, "item_id").groupBy("user_id").agg(
        *[F.sum(F.col("rating") * F.col("v")[c]).alias(f"c{c}") for c in range(dims)]
    )
    return sums.select(
        F.col("user_id").alias("id"),
        F.array(*[F.col(f"c{c}") / F.lit(math.sqrt(svd.singular_values[c])) for c in range(dims)]).alias("features"),
    )
