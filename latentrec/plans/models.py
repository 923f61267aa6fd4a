"""Jobs that fit ALS and k-means: factor tables, recommendations and evaluation.

Settings follow the classic demo configuration: explicit ALS with rank 10,
5 iterations, regularization 0.01; implicit ALS with rank 10, 10 iterations,
regularization 0.1 and alpha 1.0; seed 42069; k-means with 10 clusters.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latentrec.functions.vectors import dot
from latentrec.operators import clusters, evaluation, factorize, prepare, ranking, recommend, scoring
from latentrec.operators.blocks import dot_top_k
from latentrec.operators.lineage import free_finished, materialize
from latentrec.sources.tables import read_listens, read_movies, read_ratings

SEED = 42069
RANK = 10
EXPLICIT = dict(max_iter=5, reg=0.01)
IMPLICIT = dict(max_iter=10, reg=0.1, alpha=1.0)
FOLD_SEED = 40


def _current(spark: SparkSession, d: str) -> DataFrame:
    return prepare.interactions_last(read_ratings(spark, d))


def listen_counts_by_id(spark: SparkSession, d: str) -> tuple[DataFrame, DataFrame]:
    """Listens per listener and track (user_id, item_id, plays), and the dictionary of track labels."""
    clean = prepare.clean_listens(read_listens(spark, d))
    dictionary = materialize(prepare.encode_labels(clean))
    counts = prepare.play_counts(clean, dictionary)
    return counts, dictionary


# ---------------------------------------------------------------------------
# Factor tables


def explicit_factor_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explicit ALS user and film factors keyed by id: side, id, features."""
    model = factorize.fit_als_explicit(_current(spark, tables_dir), rank=RANK, seed=SEED, **EXPLICIT)
    return model.factor_table()


def implicit_factor_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Implicit ALS listener and track factors from listen counts: side, id, features."""
    counts, _ = listen_counts_by_id(spark, tables_dir)
    model = factorize.fit_als_implicit(counts, "plays", rank=RANK, seed=SEED, **IMPLICIT)
    return model.factor_table()


# ---------------------------------------------------------------------------
# Recommendations


def music_recommendations(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Implicit ALS on listen counts; each listener's ``n`` best tracks with labels.

    Tracks already played are not removed. Columns: user_id, rank, item_id,
    label, score.
    """
    counts, dictionary = listen_counts_by_id(spark, tables_dir)
    model = factorize.fit_als_implicit(counts, "plays", rank=RANK, seed=SEED, **IMPLICIT)
    recs = recommend.recommend_all(model, n=n)
    return recs.join(dictionary, "item_id").select(
        "user_id", "rank", F.col("item_id").cast("int").alias("item_id"), "label", "score"
    )


def music_unheard_recommendations(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Implicit ALS on listen counts; each listener's ``n`` best tracks never played."""
    counts, dictionary = listen_counts_by_id(spark, tables_dir)
    model = factorize.fit_als_implicit(counts, "plays", rank=RANK, seed=SEED, **IMPLICIT)
    recs = dot_top_k(model.users, model.items, RANK, k=n, exclude=counts.select("user_id", "item_id"))
    return recs.join(dictionary, "item_id").select(
        "user_id", "rank", F.col("item_id").cast("int").alias("item_id"), "label", "score"
    )


def movie_implicit_recommendations(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Implicit ALS with star ratings as confidences over a dense catalog index.

    Every usable rating row of a cataloged film counts, repeats included.
    Rated films are not removed. Columns: user_id, rank, item_id, title, score.
    """
    catalog = materialize(prepare.reindex_catalog(read_movies(spark, tables_dir)))
    rows = prepare.usable_ratings(read_ratings(spark, tables_dir)).join(
        catalog.select("item_id", "item_idx"), "item_id"
    )
    data = rows.select("user_id", F.col("item_idx").alias("item_id"), "rating")
    model = factorize.fit_als_implicit(data, "rating", rank=RANK, seed=SEED, **IMPLICIT)
    by_idx = catalog.select(F.col("item_idx").alias("id"), "item_id", "title")
    items = model.items.join(by_idx, "id").select(F.col("item_id").alias("id"), "features")
    recs = dot_top_k(model.users, items, RANK, k=n)
    return ranking.attach_titles(recs, catalog).select("user_id", "rank", "item_id", "title", "score")


def recommendations_for_users(
    spark: SparkSession, tables_dir: str, user_ids: tuple[int, ...] = (0, 1, 2), n: int = 5
) -> DataFrame:
    """Implicit ALS on everyone's star ratings; the ``n`` best films of ``user_ids`` only.

    Rated films are not removed, and unknown users give no row. Columns:
    user_id, item_ids and titles, both in rank order.
    """
    movies = read_movies(spark, tables_dir).select("item_id", "title")
    rows = prepare.usable_ratings(read_ratings(spark, tables_dir)).join(movies, "item_id", "left_semi")
    model = factorize.fit_als_implicit(rows, "rating", rank=RANK, seed=SEED, **IMPLICIT)
    recs = recommend.recommend_for_users(model, list(user_ids), n=n).select("user_id", "rank", "item_id")
    listed = F.sort_array(F.collect_list(F.struct("rank", "item_id", "title"))).alias("recs")
    found = recs.join(movies, "item_id").groupBy("user_id").agg(listed)
    return found.select("user_id", F.col("recs.item_id").alias("item_ids"), F.col("recs.title").alias("titles"))


def movie_unseen_recommendations(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Explicit ALS on current ratings; each user's ``n`` best unrated films with titles."""
    inter = materialize(_current(spark, tables_dir))
    model = factorize.fit_als_explicit(inter, rank=RANK, seed=SEED, **EXPLICIT)
    recs = dot_top_k(model.users, model.items, RANK, k=n, exclude=inter.select("user_id", "item_id"))
    return ranking.attach_titles(recs, read_movies(spark, tables_dir)).select(
        "user_id", "rank", "item_id", "title", "score"
    )


# ---------------------------------------------------------------------------
# Evaluation


def _score_encoded(test: DataFrame, uf: DataFrame, itf: DataFrame, rank: int = RANK) -> DataFrame:
    u = uf.select(F.col("id").alias("u"), F.col("features").alias("uf"))
    i = itf.select(F.col("id").alias("i"), F.col("features").alias("if_"))
    return test.join(u, "u").join(i, "i").withColumn("score", dot("uf", "if_", rank))


def training_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explicit ALS training RMSE beside the global-mean predictor: n, rmse, baseline_rmse."""
    enc = factorize.encode_interactions(_current(spark, tables_dir))
    uf, itf = factorize.als_factors(enc.data, rank=RANK, seed=SEED, **EXPLICIT)
    scored = _score_encoded(enc.data, uf, itf)
    mean = enc.data.agg(F.avg("r")).scalar()
    err = (F.col("score") - F.col("r")) * (F.col("score") - F.col("r"))
    base = (F.col("r") - mean) * (F.col("r") - mean)
    stats = scored.agg(F.sqrt(F.avg(err)).alias("rmse"))
    return enc.data.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(base)).alias("baseline_rmse")).select(
        "n", stats.scalar().alias("rmse"), "baseline_rmse"
    )


def holdout_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit explicit ALS on a seeded 80% of current pairs and score the rest.

    Columns: n_train, n_test, n_scored (test pairs whose user and film were
    trained), rmse over the scored pairs, baseline_rmse (train mean rating on
    the same pairs).
    """
    split = evaluation.holdout_split(_current(spark, tables_dir), seed=FOLD_SEED, test_fraction=0.2)
    enc = factorize.encode_interactions(split, carry=("split",))
    train = enc.data.filter(F.col("split") == "train")
    test = enc.data.filter(F.col("split") == "test")
    uf, itf = factorize.als_factors(train, rank=RANK, seed=SEED, **EXPLICIT)
    scored = _score_encoded(test, uf, itf)
    mean = train.agg(F.avg("r")).scalar()
    err = (F.col("score") - F.col("r")) * (F.col("score") - F.col("r"))
    base = (F.col("r") - mean) * (F.col("r") - mean)
    agg = scored.agg(F.count(F.lit(1)).alias("n_scored"), F.sqrt(F.avg(err)).alias("rmse"), F.sqrt(F.avg(base)).alias("b"))
    row = agg.first()
    return spark.range(1).select(
        train.agg(F.count(F.lit(1))).scalar().alias("n_train"),
        test.agg(F.count(F.lit(1))).scalar().alias("n_test"),
        F.lit(row["n_scored"]).cast("long").alias("n_scored"),
        F.lit(row["rmse"]).cast("double").alias("rmse"),
        F.lit(row["b"]).cast("double").alias("baseline_rmse"),
    )


def _cross_validate(enc, k: int, rank: int) -> list[tuple[int, int, int, float | None]]:
    out = []
    for f in range(k):
        train = enc.data.filter(F.col("fold") != f)
        test = enc.data.filter(F.col("fold") == f)
        uf, itf = factorize.als_factors(train, rank=rank, seed=SEED, **EXPLICIT)
        scored = _score_encoded(test, uf, itf, rank)
        err = (F.col("score") - F.col("r")) * (F.col("score") - F.col("r"))
        n_test = test.count()
        row = scored.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err)).alias("rmse")).first()
        out.append((f, n_test, int(row["n"]), None if row["rmse"] is None else float(row["rmse"])))
        del uf, itf, scored
        free_finished(enc.data.sparkSession)
    return out


def als_cross_validation(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Per-fold test RMSE of explicit ALS over ``k`` seeded hash folds.

    Each fold is trained on the other folds only. Columns: fold, n_test,
    n_scored, rmse, mean_rmse (the plain mean of fold RMSEs).
    """
    folds = evaluation.hash_folds(_current(spark, tables_dir), k, seed=FOLD_SEED)
    enc = factorize.encode_interactions(folds, carry=("fold",))
    rows = _cross_validate(enc, k, RANK)
    vals = [r[3] for r in rows if r[3] is not None]
    mean = sum(vals) / len(vals) if vals else None
    return spark.createDataFrame(
        [(f, nt, ns, rm, mean) for f, nt, ns, rm in rows],
        "fold int, n_test long, n_scored long, rmse double, mean_rmse double",
    )


def rank_search(spark: SparkSession, tables_dir: str, ranks=range(8, 20), k: int = 3, at_once: int = 4) -> DataFrame:
    """Mean three-fold cross-validated RMSE per explicit ALS rank; ``best``
    marks the lowest mean, the smallest rank on ties. ``at_once`` ranks are
    fitted side by side, so that small steps of one leave no cores idle."""
    folds = evaluation.hash_folds(_current(spark, tables_dir), k, seed=FOLD_SEED)
    enc = factorize.encode_interactions(folds, carry=("fold",))

    @inheritable_thread_target(spark)
    def mean_rmse(rank: int) -> tuple[int, float | None]:
        vals = [r[3] for r in _cross_validate(enc, k, rank) if r[3] is not None]
        return int(rank), sum(vals) / len(vals) if vals else None

    with ThreadPool(at_once) as pool:
        results = pool.map(mean_rmse, ranks, chunksize=1)
    valid = [r for r in results if r[1] is not None]
    best = min(valid, key=lambda r: (r[1], r[0]))[0] if valid else None
    return spark.createDataFrame(
        [(r, m, r == best) for r, m in results], "rank int, mean_rmse double, best boolean"
    )


# ---------------------------------------------------------------------------
# Clusters and neighbors on ALS factors


def als_taste_groups(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """k-means on explicit ALS user factors; films join the nearest user group.

    Columns: side ('user' or 'item'), id, cluster.
    """
    model = factorize.fit_als_explicit(_current(spark, tables_dir), rank=RANK, seed=SEED, **EXPLICIT)
    result = clusters.cluster_factors(model.users, k=k, seed=SEED)
    items = clusters.assign_clusters(model.items, result.centers, RANK)
    return result.labels.select(F.lit("user").alias("side"), "id", "cluster").unionByName(
        items.select(F.lit("item").alias("side"), "id", "cluster")
    )


def als_neighbor_recommendations(spark: SparkSession, tables_dir: str, n: int = 5, k: int = 10) -> DataFrame:
    """Explicit ALS user factors, user taste clusters and distance-weighted
    user-neighbor scores over the catalog, then plain and cluster-boosted top
    ``n`` unseen films per user, with the model's training RMSE.

    Columns: user_id, variant ('plain' or 'boosted'), rank, item_id, title,
    score, training_rmse.
    """
    inter = materialize(_current(spark, tables_dir))
    catalog = read_movies(spark, tables_dir)
    model = factorize.fit_als_explicit(inter, rank=RANK, seed=SEED, **EXPLICIT)
    groups = clusters.cluster_factors(model.users, k=k, seed=SEED)
    item_groups = clusters.assign_clusters(model.items, groups.centers, RANK)
    items = catalog.select("item_id")
    recs = scoring.user_neighbor_top_unseen(
        inter, model.users, RANK, items, n=n, user_groups=groups.labels, item_groups=item_groups, boost=0.5, also_plain=True
    ).withColumn("variant", F.when(F.col("boosted"), "boosted").otherwise("plain"))
    train = evaluation.rmse(scoring.dot_scores(inter, model.users, model.items, RANK), inter).select("rmse").scalar()
    return ranking.attach_titles(recs, catalog).select(
        "user_id", "variant", "rank", "item_id", "title", "score", train.alias("training_rmse")
    )
