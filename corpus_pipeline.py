"""Prepares a document corpus for training: filters, masks and packs it, one stage after the other.

Every stage takes (spark, docs, tables folder) and works on all documents that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latentrec.llm import decontaminate, near_duplicates, packing, quality_rules, secret_scan
from latentrec.llm.encoding import tokenizer_path
from latentrec.llm.storage import stored
from latentrec.sources.tables import read_table


#: Spark sends 10,000 rows at once to Python workers unless bytes limit it; that many long documents fill a worker.
BATCH_BYTES = "4m"


def limit_batches(spark: SparkSession) -> None:
    """Make Spark send documents to Python workers in small batches, in all later steps of the session."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    limit_batches(spark)
    return quality_rules.reject_low_quality(docs, read_table(spark, tables_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    limit_batches(spark)
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark passages."""
    return decontaminate.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    limit_batches(spark)
    return secret_scan.mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    limit_batches(spark)
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_text),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents; each writes its result, which the next one reads."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
