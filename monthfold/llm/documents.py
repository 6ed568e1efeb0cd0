"""Spark helpers shared by the document operators: join keys, scratch tables and labelled samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthfold.functions.sql import union_by_name
from monthfold.operators.joins import SIEVE_WORDS, bloom_filter
from monthfold.sources.folders import set_aside

# Key for joining results back to input rows. It is never null and distinguishes texts that share an id.
KEY_COLUMNS = ["key_id", "key_hash"]

WHITE_SPACE = " \t\n\x0b\x0c\r"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def key_columns() -> list[Column]:
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.lit(0)).alias("key_id"),
        F.xxhash64(doc_id.isNull(), text_or_empty()).alias("key_hash"),
    ]


def select_keyed_text(docs: DataFrame, *, repair: bool = False) -> DataFrame:
    """Select ``doc_id``, the join key and ``text`` (empty if null). ``repair`` replaces invalid UTF-8 with U+FFFD."""
    text = F.make_valid_utf8(text_or_empty()) if repair else text_or_empty()
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), *key_columns(), text.alias("text")
    )


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Add the join key and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(F.struct("*").alias("row"), *key_columns())


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without a shuffle, into rows that may match the materialized ``lookup`` and rows that cannot.

    Only a Bloom filter of bounded size is broadcast. If ``lookup`` would saturate it, all rows are candidates.
    """
    lookup_count = lookup.count()
    if lookup_count > 32 * SIEVE_WORDS:
        return df, df.limit(0)
    bloom, may_match = bloom_filter(lookup, on, min(lookup_count // 2 + 1, SIEVE_WORDS))
    return df.join(bloom, may_match, "semi"), df.join(bloom, may_match, "anti")


def join_with_bloom_filter(
    df: DataFrame, lookup: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``df`` to the materialized ``lookup`` on the key columns, shuffling only rows that may match.

    ``lookup`` grows with the corpus and is far larger in memory than on disk, so it is never broadcast.
    """
    candidates, unmatched = split_by_bloom_filter(df, lookup, KEY_COLUMNS)
    joined = candidates.join(lookup.hint("merge"), KEY_COLUMNS, how)
    return union_by_name(joined, unmatched) if how in ("left", "anti") else joined


def count_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame in shared scratch space for the lifetime of the context.

    A written table no longer depends on its upstream shuffles, so eager shuffle file cleanup is enabled.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    with ExitStack() as stack:
        stack.callback(spark.conf.set, _SHUFFLE_CLEANUP_SETTING, previous_setting)
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        yield lambda df: stack.enter_context(set_aside(df))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by id hash, returning ``doc_id``, ``text`` and a binary ``label``.

    Ids whose labels are null, not 0 or 1, or conflicting are excluded. If an id has several texts, the
    lexicographically smallest is used.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label).cast("double").alias("label")
    ).filter("label IN (0, 1)")
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    matched_labels = consistent_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    texts = select_keyed_text(docs, repair=True).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return texts.groupBy("doc_id", F.col("label").cast("int").alias("label")).agg(
        F.min("text").alias("text")
    )
