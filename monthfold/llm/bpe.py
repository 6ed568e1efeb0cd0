"""Byte-level BPE encoding and decoding for texts of any length.

A long text is recursively bisected into short leaves, regardless of token boundaries, and the leaves are encoded
by different tasks. Their tokens are then merged pairwise, up the tree. At each merge, a window around the split
point is re-encoded, and doubled in size until it shares a token with each side.

The result is exact: pre-tokenization depends on only a few characters of context, and within a word a token
sequence is correct if and only if every adjacent pair is. Two encodings that share a token far enough from
their split points can therefore be spliced at that token.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from monthfold.llm.documents import KEY_COLUMNS, select_keyed_text
from monthfold.llm.words import (
    binary_array,
    flatten_bytes,
    is_space,
    list_array,
    counts_to_offsets,
    slice_by_size,
    slice_by_text_bytes,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Each distinct word is encoded only once per slice of this size.
ENCODE_SLICE_BYTES = 8 << 20
SLICE_TOKENS = 1 << 18
WORDS_PER_CALL = 2_000
INITIAL_WINDOW_TOKENS = 64


def default_tokenizer_path() -> str:
    """Return the default tokenizer's path, in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def encode(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    leaf_bytes: int = 32_768,
    *,
    decoded: bool = False,
) -> DataFrame:
    """Return one row per input row, with ``doc_id`` and ``ids``, the token ids of the full text.

    The ids match the output of the tokenizers library without added special tokens, truncation or padding, for any
    ``leaf_bytes``. Only texts longer than that are shuffled. ``tokenizer_path`` is a local JSON file defining a
    byte-level BPE tokenizer and is not required on executors. With ``decoded``, the same tasks also add the
    ``text`` that :func:`decode` would return, which avoids a second Python worker per task.

    Null and empty texts have no tokens, and invalid UTF-8 is read as U+FFFD. Null and duplicate ids are passed
    through. Other columns are ignored, and an empty table gives an empty result.
    """
    if leaf_bytes < 8:
        raise ValueError("a leaf must have room for two characters, which is 8 bytes")
    encoder = _BpeEncoder(docs.sparkSession, _load_tokenizer(tokenizer_path))
    result_schema = "ids array<int>, text string" if decoded else "ids array<int>"

    def maybe_add_text(batch: pa.RecordBatch) -> pa.RecordBatch:
        return (
            batch.append_column(
                "text",
                _decode_to_bytes(encoder.spellings, batch["ids"]).view(pa.string()),
            )
            if decoded
            else batch
        )

    def encode_short_docs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(maybe_add_text, encoder.encode_rows(batches))

    def merge_leaves(parts: pa.Table) -> pa.Table:
        ids = encoder.concatenate(
            [part.values.to_numpy() for part in parts.sort_by("start")["ids"]]
        )
        row = parts.select(["doc_id", "copies"]).to_batches()[0].slice(0, 1)
        return pa.table(
            maybe_add_text(row.append_column("ids", list_array(ids, [0, len(ids)])))
        )

    keyed_docs = select_keyed_text(docs, repair=True)
    is_long = F.octet_length("text") > leaf_bytes
    short_docs = (
        keyed_docs.filter(~is_long)
        .select("doc_id", "text")
        .mapInArrow(encode_short_docs, f"doc_id long, {result_schema}")
    )

    leaf_schema = "doc_id long, key_id long, key_hash long, start long"
    leaves = keyed_docs.filter(is_long).mapInArrow(
        partial(_split_into_leaves, leaf_bytes=leaf_bytes),
        f"{leaf_schema}, text string",
    )
    distinct_leaves = leaves.groupBy("doc_id", *KEY_COLUMNS, "start", "text").agg(
        F.count("*").alias("copies")
    )
    encoded = distinct_leaves.mapInArrow(
        encoder.encode_rows, f"{leaf_schema}, copies long, ids array<int>"
    )
    merged = encoded.groupBy(KEY_COLUMNS).applyInArrow(
        merge_leaves, f"doc_id long, copies long, {result_schema}"
    )
    return short_docs.union(
        merged.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
            short_docs.columns
        )
    )


def decode(tokens: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode ``ids``, including special tokens, into a ``text`` column, replacing any existing one.

    Null lists are treated as empty, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    token_bytes = _build_token_bytes(_load_tokenizer(tokenizer_path))

    @F.arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        texts = (
            _decode_to_bytes(token_bytes, part["ids"])
            for part in _slice_by_tokens(pa.record_batch({"ids": ids}))
        )
        return pa.concat_arrays([pa.array([], pa.binary()), *texts])

    return tokens.withColumn(
        "text", F.make_valid_utf8(decode_ids("ids").cast("string"))
    )


def _slice_by_tokens(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return slice_by_size(
        batch, pc.list_value_length(batch["ids"]).fill_null(0).to_numpy(), SLICE_TOKENS
    )


def _decode_to_bytes(token_bytes: pa.Array, ids: pa.Array) -> pa.Array:
    """Decode each list of token ids to bytes."""
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    data, offsets = flatten_bytes(
        token_bytes.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(token_bytes)))
        )
    )
    return binary_array(
        data,
        offsets[counts_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())],
    )


def _load_tokenizer(path: str | None) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(path or default_tokenizer_path()))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    model_supported = (
        model["type"] == "BPE"
        and not config["normalizer"]
        and not any(map(model.get, unsupported_options))
    )
    pre_tokenizer_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    added_tokens_supported = all(
        token["content"].split() == [token["content"]]
        and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
        for token in config["added_tokens"]
    )
    if not (model_supported and pre_tokenizer_supported and added_tokens_supported):
        raise ValueError(
            f"{path} is not a plain byte-level BPE tokenizer, so pieces of a text could not be joined"
        )
    return tokenizer


def _build_token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Build the id-to-bytes lookup. Vocabularies store printable bytes as is and map the rest to U+0100 and up."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    codepoint_to_byte = dict(
        enumerate(sorted(set(range(256)).difference(printable)), start=0x100)
    )
    vocabulary = tokenizer.get_vocab()
    added_tokens = tokenizer.get_added_tokens_decoder()
    token_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        token_bytes[token_id] = (
            token.encode()
            if token_id in added_tokens
            else token.translate(codepoint_to_byte).encode("latin-1")
        )
    return pa.array(token_bytes, pa.large_binary())


def _split_into_leaves(
    batches: Iterable[pa.RecordBatch], leaf_bytes: int
) -> Iterator[pa.RecordBatch]:
    def find_leaf_starts(data: np.ndarray, start: int, end: int) -> list[int]:
        if end - start <= leaf_bytes:
            return [start]
        middle = (start + end) // 2
        while _is_utf8_continuation(data[middle]):
            middle -= 1
        return find_leaf_starts(data, start, middle) + find_leaf_starts(
            data, middle, end
        )

    for batch in slice_by_text_bytes(batches):
        data, offsets = flatten_bytes(batch["text"])
        leaf_starts = np.array(
            [
                pos
                for bounds in zip(offsets, offsets[1:])
                for pos in find_leaf_starts(data, *bounds)
            ]
        )
        row_indices = np.searchsorted(offsets, leaf_starts, side="right") - 1
        leaves = (
            batch.drop_columns("text")
            .take(row_indices)
            .append_column("start", pa.array(leaf_starts - offsets[row_indices]))
        )
        yield leaves.append_column(
            "text",
            binary_array(data, np.append(leaf_starts, len(data))).view(pa.string()),
        )


def _is_utf8_continuation(byte: int) -> bool:
    return byte & 0xC0 == 0x80


class _BpeEncoder:
    """Executor-side BPE encoder. The tokenizer definition is broadcast and parsed lazily in each task."""

    def __init__(self, spark: SparkSession, tokenizer: Tokenizer) -> None:
        self._shared = spark.sparkContext.broadcast(
            (tokenizer.to_str(), _build_token_bytes(tokenizer))
        )
        self._parsed: Tokenizer | None = None
        # Maximum distance in bytes at which a split can affect pre-tokenization: one added token plus four characters.
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._margin = (
            max((len(token.content.encode()) for token in added_tokens), default=0) + 16
        )

    @property
    def spellings(self) -> pa.Array:
        return self._shared.value[1]

    @property
    def _tokenizer(self) -> Tokenizer:
        if self._parsed is None:
            self._parsed = Tokenizer.from_str(self._shared.value[0])
        return self._parsed

    def encode_rows(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replace the ``text`` column with its token ``ids``."""
        for batch in slice_by_text_bytes(batches, ENCODE_SLICE_BYTES):
            yield from _slice_by_tokens(
                batch.drop_columns("text").append_column(
                    "ids", self._encode_texts(batch["text"])
                )
            )
            pa.default_memory_pool().release_unused()

    def concatenate(self, parts: Sequence[np.ndarray]) -> np.ndarray:
        """Merge the token ids of consecutive chunks into the token ids of the full text."""
        if len(parts) == 1:
            return parts[0]
        middle = len(parts) // 2
        left = self.concatenate(parts[:middle])
        right = self.concatenate(parts[middle:])
        ids = np.concatenate([left, right])
        radius = INITIAL_WINDOW_TOKENS
        while (merged := self._mend(ids, len(left), radius)) is None:
            radius *= 2
        return merged

    def _mend(self, ids: np.ndarray, boundary: int, radius: int) -> np.ndarray | None:
        """Re-encode and splice in ``radius`` tokens on each side of ``boundary``. Return None unless both align."""
        token_bytes = self.spellings
        start = max(boundary - radius, 0)
        end = min(boundary + radius, len(ids))
        while _is_utf8_continuation(token_bytes[ids[start]].as_py()[0]):
            start -= 1
        while end < len(ids) and _is_utf8_continuation(
            token_bytes[ids[end]].as_py()[0]
        ):
            end += 1
        old_ids = ids[start:end]
        window, old_offsets = flatten_bytes(token_bytes.take(old_ids))
        new_ids = np.array(
            self._tokenizer.encode(
                window.tobytes().decode(), add_special_tokens=False
            ).ids,
            np.int32,
        )
        new_offsets = flatten_bytes(token_bytes.take(new_ids))[1]

        _, old_indices, new_indices = np.intersect1d(
            old_offsets[:-1] << 32 | old_ids,
            new_offsets[:-1] << 32 | new_ids,
            return_indices=True,
        )

        def find_splice_point(low: int, high: int) -> tuple[int, int] | None:
            is_safe = (old_offsets[old_indices] >= low + self._margin) & (
                old_offsets[old_indices + 1] <= high - self._margin
            )
            return next(zip(old_indices[is_safe], new_indices[is_safe]), None)

        left_splice = (
            (0, 0)
            if start == 0
            else find_splice_point(0, old_offsets[boundary - start])
        )
        right_splice = (
            (len(old_ids), len(new_ids))
            if end == len(ids)
            else find_splice_point(old_offsets[boundary - start], len(window))
        )
        if left_splice is None or right_splice is None:
            return None
        return np.concatenate(
            [
                ids[: start + left_splice[0]],
                new_ids[left_splice[1] : right_splice[1]],
                ids[start + right_splice[0] :],
            ]
        )

    def _encode_texts(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        boundaries = _find_safe_boundaries(data, offsets)
        words = binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        tokens = self._encode_words(words.dictionary).take(words.indices)
        return list_array(
            tokens.values,
            tokens.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        ids = [np.empty(0, np.int32)]
        counts = [np.empty(0, np.int64)]
        for start in range(0, len(words), WORDS_PER_CALL):
            word_batch = (
                words.slice(start, WORDS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            counts.append(np.bincount(encoding.word_ids, minlength=len(word_batch)))
        return list_array(
            np.concatenate(ids), counts_to_offsets(np.concatenate(counts))
        )


def _find_safe_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token spans: text boundaries, and ASCII whitespace following non-whitespace."""
    # All non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    ends_word = data > 0x20
    ends_word[1:] &= data[:-1] != 0xC2
    ends_word[2:] &= data[:-2] - np.uint8(0xE1) >= 3
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_word[:-1] & is_space(data[1:])
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
