"""latentrec: collaborative filtering on Spark DataFrames.

Operators take and return DataFrames; the caller owns the SparkSession.
Subpackages:

- ``sources``: explicit-schema readers for rating, catalog and play-log files
  and for stored Parquet tables.
- ``functions``: column expressions (seeded hashing, vector arithmetic,
  play-log parsing) that stay inside Spark's generated code.
- ``operators``: relational building blocks (interaction reduction, dense
  indexing, ranking, splits, metrics), model fitting (ALS, truncated SVD,
  k-means) and blocked neighbor scoring.
- ``plans``: end-to-end jobs that read the stored tables from a folder and
  return result DataFrames.
- ``streaming``: incremental jobs (restartable play-log cleaning and counting,
  idempotent rating upserts).
"""

__version__ = "0.1.0"
