"""Model recommendations: top-N for every user or for chosen users.

Scores are dot products of user and item factors, ranked in blocked tasks
(:func:`latentrec.operators.blocks.dot_top_k`). Seen items stay unless an
exclusion table is given; :func:`latentrec.operators.ranking.top_unseen` and
the ``exclude`` argument remove them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latentrec.operators.blocks import dot_top_k


def recommend_all(model, n: int = 5, catalog: DataFrame | None = None, exclude: DataFrame | None = None) -> DataFrame:
    """Model top ``n`` for every user with factors: user_id, rank, item_id, score (and title)."""
    recs = dot_top_k(model.users, model.items, model.rank, k=n, exclude=exclude)
    if catalog is not None:
        recs = recs.join(catalog.select("item_id", "title"), "item_id", "left")
        return recs.select("user_id", "rank", "item_id", "title", "score")
    return recs


def recommend_for_users(
    model,
    users,
    catalog: DataFrame | None = None,
    n: int = 5,
    exclude: DataFrame | None = None,
) -> DataFrame:
    """Model top ``n`` for chosen users, in rank order, with titles when a catalog is given.

    ``users`` may be one id, a list of ids or a DataFrame with ``user_id``.
    Unknown users give no rows. ``model`` holds ``users``, ``items`` and
    ``rank`` factor tables, as :class:`latentrec.operators.factorize.FactorModel`.
    Seen items stay unless ``exclude`` ``(user_id, item_id)`` is given.
    """
    spark = model.users.sparkSession
    if isinstance(users, DataFrame):
        chosen = users.select(F.col("user_id").alias("id")).distinct()
    else:
        ids = [users] if isinstance(users, int) else list(users)
        chosen = spark.createDataFrame([(int(i),) for i in ids], "id long")
    factors = model.users.join(chosen, "id", "left_semi")
    recs = dot_top_k(factors, model.items, model.rank, k=n, exclude=exclude)
    if catalog is not None:
        recs = recs.join(catalog.select("item_id", "title"), "item_id", "left")
        return recs.select("user_id", "rank", "item_id", "title", "score")
    return recs
