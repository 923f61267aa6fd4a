"""Structured Streaming jobs over the play log.

Both jobs read Parquet files of raw play-log rows as they land in a folder and
keep their progress in a checkpoint folder. If a job stops in the middle of a
batch, the restart repeats the same batch (the file source logs which files each
batch holds). Counts then start from the state before that batch, and cleaned rows
replace what the batch wrote, so nothing is lost or counted twice.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from latentrec.operators import prepare
from latentrec.sources.schemas import PLAY_LOG_SCHEMA
from latentrec.streaming.state import aggregation_state, start_aggregation

COUNTS = "user_id long, label string, plays long"
LISTENS = "user_id long, label string, traid string, played_at string"
QUARANTINE = ", ".join(f"{name} string" for name in [*PLAY_LOG_SCHEMA.names, "reason"])


def read_play_log_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of raw play-log rows from Parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(PLAY_LOG_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _write_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def start_listen_counts(
    spark: SparkSession,
    source_dir: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the listen-count stream; ``listen_counts_table`` reads the current counts from ``checkpoint``."""
    clean = prepare.clean_listens(read_play_log_stream(spark, source_dir, files_per_batch))
    return start_aggregation(prepare.label_counts(clean), checkpoint, available_now)


def listen_counts_table(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Current counts, one row per listener and label: user_id, label, plays; empty before the first batch."""
    return aggregation_state(spark, checkpoint, ["key.user_id", "key.label", "value.count"], COUNTS)


def start_listens_cleaning(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the cleaning stream: clean rows go to ``<output_dir>/listens``
    (user_id, label, traid, played_at), rejected rows with their reason to
    ``<output_dir>/quarantine``."""
    listens_path = os.path.join(output_dir, "listens")
    quarantine_path = os.path.join(output_dir, "quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = prepare.classify_listens(batch).persist()
        clean = classified.filter(F.col("reason").isNull()).select(
            "user_id", "label", "traid", F.col("timestamp").alias("played_at")
        )
        rejected = classified.filter(F.col("reason").isNotNull()).drop("user_id", "label")
        _write_partition(clean, listens_path, batch_id)
        _write_partition(rejected, quarantine_path, batch_id)
        classified.unpersist()

    writer = read_play_log_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(handle).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The batches written so far; none of them may hold rows, or there may be none yet."""
    try:
        return spark.read.schema(schema).parquet(path).drop("batch_id")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def cleaned_listens_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """The cleaned listens written so far: user_id, label, traid, played_at."""
    return _written(spark, os.path.join(output_dir, "listens"), LISTENS)


def quarantined_listens_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """Rejected play-log rows written so far, with their reason."""
    return _written(spark, os.path.join(output_dir, "quarantine"), QUARANTINE)
