from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from monthfold.sources.folders import materialize
from tests.llm.samples import (
    to_multiset,
    create_documents_df,
    edge_case_docs,
    random_words,
    text,
)

FOOTER = "This line is boilerplate that the tests made up for many documents."
BENCHMARK_ITEM = text("item", 30)


def write_data(spark, folder, docs, labels, benchmark_items) -> str:
    create_documents_df(spark, docs).withColumn(
        "n_chars", F.length("text").cast("long")
    ).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_transforms_the_previous_stage_output(spark, tmp_path):
    clean_docs = [(doc_id, f"{text(doc_id, 100)}\n{FOOTER}") for doc_id in range(1, 31)]
    low_quality_docs = [
        (doc_id, f"{'### '.join(random_words(doc_id, 100))}\n{FOOTER}")
        for doc_id in range(31, 61)
    ]
    near_duplicate = (70, text(1, 99))
    contaminated_doc = (71, f"{text(71, 50)} {BENCHMARK_ITEM}")
    labels = [(doc_id, int(doc_id <= 30)) for doc_id in range(5, 56)]
    data_dir = write_data(
        spark,
        tmp_path,
        [
            *clean_docs,
            *low_quality_docs,
            near_duplicate,
            contaminated_doc,
            *edge_case_docs(),
        ],
        labels,
        [(1, BENCHMARK_ITEM)],
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        result_df = materialize(stage(spark, docs_df, data_dir))
        assert result_df.dtypes == docs_df.dtypes or name == "bpe_encoding"
        results[name], docs_df = result_df.collect(), result_df

    def get_dropped_ids(from_stage: str, to_stage: str) -> set:
        ids = [
            to_multiset((row.doc_id,) for row in results[name])
            for name in (from_stage, to_stage)
        ]
        return {doc_id for (doc_id,) in ids[0] - ids[1]}

    assert {row.doc_id for row in results["quality_rules"]} & set(range(1, 904)) == {
        *range(1, 31),
        70,
        71,
    }
    assert get_dropped_ids("quality_rules", "line_dedup") == set()
    assert [row.doc_id for row in results["line_dedup"] if FOOTER in row.text] == [30]
    assert all(row.n_chars == len(row.text) for row in results["line_dedup"])
    assert get_dropped_ids("line_dedup", "near_dedup") == {70, 905, None, 2**63 - 1}
    assert get_dropped_ids("near_dedup", "decontamination") == {71}
    *_, final_docs, encoded_docs = results.values()
    assert to_multiset((row.doc_id, row.text) for row in encoded_docs) == to_multiset(
        (row.doc_id, row.text) for row in final_docs
    )
    assert all(row.n_tokens == len(row.ids) > 0 for row in encoded_docs)


def test_pipeline_handles_empty_tables_and_preserves_arrow_batch_size(spark, tmp_path):
    spark.conf.unset(corpus_pipeline.ARROW_BATCH_SETTING)
    batch_size = spark.conf.get(corpus_pipeline.ARROW_BATCH_SETTING)
    result_df = corpus_pipeline.run_pipeline(
        spark, write_data(spark, tmp_path, [], [], [])
    )
    assert (
        result_df.columns == ["doc_id", "n_tokens", "ids", "text"]
        and result_df.count() == 0
    )
    assert spark.conf.get(corpus_pipeline.ARROW_BATCH_SETTING) == batch_size
