"""From raw documents to token ids: quality rules, line dedup, near dedup, decontamination and encoding.

The data directory contains ``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``. Every stage takes
the Spark session, the previous stage's output, and that directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthfold.llm import bpe
from monthfold.llm.decontamination import drop_contaminated
from monthfold.llm.line_dedup import drop_common_lines
from monthfold.llm.near_duplicates import drop_near_duplicates
from monthfold.llm.quality import drop_low_quality, learn_quality_rules
from monthfold.sources.files import read_source
from monthfold.sources.folders import materialize

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_SIZE = "3m"


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null and empty texts, and documents rejected by the fixed rules or those learned from quality labels."""
    return drop_low_quality(
        docs, learn_quality_rules(docs, read_source(spark, sf_dir, "labels"))
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute ``n_chars`` if present. No rows are dropped, and nulls are preserved."""
    cleaned = drop_common_lines(docs)
    return (
        cleaned.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per cluster of exact or near duplicates. Texts without words form one cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_source(spark, sf_dir, "benchmark"))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, token count ``n_tokens`` and decoded ``text``. Null text is treated as empty.

    Earlier stages have filled the executor heaps, so this stage lowers the session's Arrow batch size to reduce
    off-heap memory use. :func:`run_pipeline` restores the setting once the result is written.
    """
    spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_SIZE)
    tokenized = bpe.encode(docs, decoded=True)
    return tokenized.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "text"
    )


PIPELINE_STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet in shared scratch space.

    All stages except the last preserve every input column, regardless of its name. Empty input gives empty output.
    """
    docs = read_source(spark, sf_dir, "documents")
    original_batch_size = spark.conf.get(ARROW_BATCH_SETTING)
    try:
        for _, stage in PIPELINE_STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    finally:
        spark.conf.set(ARROW_BATCH_SETTING, original_batch_size)
    return docs
