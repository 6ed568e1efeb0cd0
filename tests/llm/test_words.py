from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from monthfold.llm.words import (
    mask_to_spans,
    split_terms,
    split_words,
    slice_by_text_bytes,
)

TEXTS = st.lists(st.none() | st.text(" \t\n\x0b\x1c\x00abé😀", max_size=30), max_size=6)


def decode_words(words) -> list[list[str]]:
    flat_words = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    return [flat_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@given(TEXTS)
def test_words_are_split_on_ascii_whitespace_and_hashed_one_to_one(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string()).slice(1))
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    assert decode_words(words) == expected
    flat_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


def test_terms_ignore_case_and_punctuation():
    terms = split_terms(pa.array(["¿Qué, TAL? “Año”—2024。好", "", "..."]))
    assert decode_words(terms) == [["qué", "tal", "año", "2024", "好"], [], []]


def test_slices_preserve_all_rows_and_have_bounded_size():
    batch = pa.record_batch({"text": ["x" * size for size in (5, 0, 50, 5, 5, 5, 0)]})
    slices = [
        batch_slice["text"].to_pylist()
        for batch_slice in slice_by_text_bytes([batch, batch.slice(0, 0)], max_bytes=10)
    ]
    assert sum(slices, []) == batch["text"].to_pylist()
    assert all(len("".join(texts[:-1])) < 10 for texts in slices)


def test_spans_do_not_cross_document_boundaries():
    spans = mask_to_spans(
        np.array([0, 1, 1, 1, 0, 1], bool), np.array([0, 3, 3, 6])
    ).to_pylist()
    assert spans == [
        [{"start": 1, "end": 3}],
        [],
        [{"start": 0, "end": 1}, {"start": 2, "end": 3}],
    ]
