from __future__ import annotations

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from monthfold.llm import bpe, queries
from tests.llm.samples import (
    to_multiset,
    create_documents_df,
    edge_case_docs,
    read_docs,
)

# Fragments whose tokenization depends on the surrounding text.
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "　",
    "\x85",
    "\x1c",
    "'",
    "'s",
    "'ll",
    "a",
    "the",
    "ing",
    "12",
    "!",
]
TEXT_FRAGMENTS += ["é", "à", "语", "😀", "<|endoftext|>", "<|", "́", "....", "\r\n"]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(bpe.default_tokenizer_path())


def expected_rows(tokenizer, docs):
    for doc_id, body in docs:
        token_ids = tokenizer.encode(body or "", add_special_tokens=False).ids
        yield doc_id, token_ids, tokenizer.decode(token_ids, skip_special_tokens=False)


@pytest.mark.parametrize("leaf_bytes", [8, 300, 32_768])
def test_tokenization_is_independent_of_chunk_boundaries(spark, tokenizer, leaf_bytes):
    rng = random.Random(leaf_bytes)
    texts = [
        "".join(rng.choices(rng.sample(TEXT_FRAGMENTS, 6), k=rng.randrange(700)))
        for _ in range(60)
    ]
    texts += [
        fragment * count
        for fragment in ("a", "ab", " ", "=", "0", "😀", "'s", "<|endoftext|>")
        for count in (333, 700)
    ]
    docs = list(enumerate(texts))
    assert to_multiset(
        bpe.decode(bpe.encode(create_documents_df(spark, docs), leaf_bytes=leaf_bytes))
    ) == to_multiset(expected_rows(tokenizer, docs))


def test_edge_case_docs_round_trip(spark, tokenizer):
    decoded = bpe.encode(
        create_documents_df(spark, edge_case_docs()), leaf_bytes=256, decoded=True
    ).collect()
    assert to_multiset(decoded) == to_multiset(
        expected_rows(tokenizer, edge_case_docs())
    )
    assert to_multiset((row.doc_id, row.text) for row in decoded) == to_multiset(
        (doc_id, body or "") for doc_id, body in edge_case_docs()
    )


def test_decode_handles_arbitrary_token_ids(spark, tokenizer):
    rng = random.Random(0)
    sequences = [
        [rng.choice([rng.randrange(256), rng.randrange(60_000)]) for _ in range(30)]
        for _ in range(50)
    ]
    rows = [(token_ids, "old") for token_ids in [*sequences, None, [], [None, -1, 64]]]
    decoded = bpe.decode(spark.createDataFrame(rows, "ids array<int>, text string"))
    expected = [
        tokenizer.decode(token_ids, skip_special_tokens=False)
        for token_ids in sequences
    ] + ["", "", "a"]
    assert [row.text for row in decoded.collect()] == expected


def test_empty_table(spark):
    assert bpe.decode(bpe.encode(create_documents_df(spark, []))).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.encode(
            create_documents_df(spark, []),
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        )


def test_query_matches_reference_tokenizer(spark, tokenizer, data_root):
    def sha256(value: str) -> str:
        return hashlib.sha256(value.encode()).hexdigest()

    expected = [
        (doc_id, len(token_ids), sha256(",".join(map(str, token_ids))), sha256(decoded))
        for doc_id, token_ids, decoded in expected_rows(
            tokenizer, read_docs(data_root / "sf0.001")
        )
    ]
    assert to_multiset(
        queries.token_digests(spark, str(data_root / "sf0.001"))
    ) == to_multiset(expected)
