"""Tables that one step of a job writes for its next steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from latentrec.operators.lineage import new_output_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the cluster's shared checkpoint folder and read it back.

    Later steps survive lost executors, and Spark knows the table's size when it chooses joins.
    """
    path = new_output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
