"""Labelled documents from which text classifiers learn."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_column: str = "doc_id") -> Column:
    """A fixed quarter of all documents, never used for learning."""
    return F.crc32(F.col(id_column).cast("string")) % 4 == 2


def learning_sample(
    docs: DataFrame, labels: DataFrame, label: str, limit: int
) -> tuple[list[str], list[int], float]:
    """Whole texts and labels of at most ``limit`` documents of each class, chosen by a hash of the id.

    The third value is what must be added to the log odds of a model fitted on the sample, because the classes'
    shares differ among all labelled documents. The ids are picked before any text is read; their number
    bounds what is broadcast and collected.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & ~held_out()).select("doc_id", F.col(label).alias("label"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    picked = [usable.where(F.col("label") == value).distinct().orderBy(*order).limit(limit) for value in (0, 1)]
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
        .select("doc_id", "label", F.coalesce("text", F.lit("")).alias("text"))
        .collect()
    )
    rows.sort(key=lambda row: (row["doc_id"], row["label"], row["text"]))
    found = [row["label"] for row in rows]
    total = {row["label"]: row["count"] for row in usable.where("label in (0, 1)").groupBy("label").count().collect()}
    share = [(total.get(value, 0) + 1) / (found.count(value) + 1) for value in (0, 1)]
    return [row["text"] for row in rows], found, math.log(share[1] / share[0])
