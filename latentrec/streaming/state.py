"""Tables with one row per key that a stream keeps current.

The rows are the state of a streaming aggregation. Spark stores it in the stream's checkpoint folder together with
the progress of the stream: a batch that is repeated after a stop starts from the state before it, so nothing counts
twice, and a batch writes only the keys that it changes. For more keys than executors can hold in memory, set
``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider before the first start.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

#: What Spark reports before a stream has finished a batch.
NO_BATCH_YET = "STDS_COMMITTED_BATCH_UNAVAILABLE"


def start_aggregation(aggregated: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a stream that only keeps the state of ``aggregated`` current; read it with ``aggregation_state``."""
    writer = aggregated.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def aggregation_state(spark: SparkSession, checkpoint: str, columns: list[str], schema: str) -> DataFrame:
    """``columns`` of the state (below ``key`` and ``value``) after the last finished batch, one row per key.

    ``schema`` is that of the result, which is empty before the first batch.
    """
    try:
        state = spark.read.format("statestore").load(checkpoint)
    except PySparkException as error:
        if error.getCondition() != NO_BATCH_YET:
            raise
        return spark.createDataFrame([], schema)
    return state.select(*columns).toDF(*(x.split()[0] for x in schema.split(", ")))
