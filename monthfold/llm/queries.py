"""Queries that run each operator on its full table in a data directory and return a compact result for comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthfold.llm import bpe, warc
from monthfold.llm.decontamination import flag_contaminated
from monthfold.llm.documents import text_or_empty
from monthfold.llm.line_dedup import remove_common_lines
from monthfold.llm.near_duplicates import cluster_near_duplicates
from monthfold.llm.quality import evaluate_quality, learn_quality_rules
from monthfold.llm.sharding import assign_shards
from monthfold.llm.substring_dedup import remove_repeated_passages
from monthfold.llm.suffix_dedup import remove_repeated_bytes
from monthfold.llm.toxicity import score_toxicity, train_toxicity
from monthfold.sources.files import read_source
from monthfold.sources.folders import create_scratch_folder

NUM_SHARDS = 40
# Size of a row in a shard, excluding its text.
ROW_OVERHEAD_BYTES = 16


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def _sha256(value: Column | str, name: str) -> Column:
    return F.sha2(value, 256).alias(name)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a deterministic 20% of the labels for evaluation."""
    docs = read_source(spark, data_dir, "documents")
    model = train_toxicity(
        docs, read_source(spark, data_dir, "labels").filter(~_is_held_out())
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a similarity threshold of 0.8."""
    return cluster_near_duplicates(read_source(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through WARC files in a scratch directory and return their record metadata."""
    scratch_dir = create_scratch_folder(spark)
    warc.write_archives(read_source(spark, data_dir, "pages"), scratch_dir)
    pages = warc.read_pages(spark, scratch_dir, payloads=False)
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and identify the item."""
    docs, benchmark = (
        read_source(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark).drop("tiles")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages found in an earlier document and return per-document counts and digests."""
    deduplicated = remove_repeated_passages(read_source(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256("text", "kept_sha256")
    )


def quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the fixed and learned quality rules."""
    docs = read_source(spark, data_dir, "documents")
    evaluated = evaluate_quality(
        docs, learn_quality_rules(docs, read_source(spark, data_dir, "labels"))
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept")


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines found in five or more documents and return per-document counts and digests."""
    deduplicated = remove_common_lines(read_source(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", _sha256(text_or_empty(), "kept_sha256")
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    decoded = bpe.encode(read_source(spark, data_dir, "documents"), decoded=True)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.concat_ws(",", F.col("ids").cast("array<string>")), "ids_sha256"),
        _sha256("text", "decoded_sha256"),
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign documents to 40 shards balanced by row count, shuffling sizes and checksums instead of text."""
    metadata = read_source(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    assigned = assign_shards(metadata, NUM_SHARDS, order_by=metadata.columns)
    return assigned.selectExpr(
        *metadata.columns, "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that repeat in the corpus and return per-document counts and digests."""
    return remove_repeated_bytes(read_source(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        _sha256("kept", "kept_sha256"),
    )


# Straightforward DuckDB SQL reference implementations of two of the queries.

COMMON_LINES_SQL = r"""
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT row_id, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM numbered
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS line_key FROM lines
), common AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 40
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 5
), judged AS (
    SELECT *, keeper IS NOT NULL AND keeper IS DISTINCT FROM doc_id AS dropped
    FROM keyed LEFT JOIN common USING (line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row_id, doc_id
"""

REPEATED_PASSAGES_SQL = r"""
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS parts
    FROM documents
), words AS (
    SELECT row_id, doc_id, len(parts) AS total, unnest(parts) AS word, generate_subscripts(parts, 1) AS place
    FROM numbered
), passages AS (
    SELECT *, CASE WHEN place + 12 <= total THEN string_agg(word, ' ') OVER (
        PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) END AS passage FROM words
), starts AS (
    SELECT *, coalesce(passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage), false) AS repeats
    FROM passages
), judged AS (
    SELECT row_id, word, place,
        bool_or(repeats) OVER (PARTITION BY row_id ORDER BY place ROWS BETWEEN 12 PRECEDING AND CURRENT ROW) AS removed
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM numbered LEFT JOIN judged USING (row_id) GROUP BY row_id, doc_id
"""
