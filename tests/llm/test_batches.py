"""Tests for the helpers that bound a Python worker's memory usage."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from spendtrace.llm.batches import CHUNK_ROWS, CHUNK_SIZE, chunk_slices, split_words
from spendtrace.llm.memo import TokenCache
from spendtrace.llm.ngrams import to_normalized_code_points, hash_ngrams


def test_chunks_cover_all_rows_within_size_limits():
    texts = [
        "a" * (3 * CHUNK_SIZE),
        *["b" * (CHUNK_SIZE // 3)] * 7,
        *[""] * (2 * CHUNK_ROWS),
    ]
    chunks = [texts[row_slice] for row_slice in chunk_slices(pa.array(texts))]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(
        len(chunk) <= CHUNK_ROWS and sum(map(len, chunk[:-1])) < CHUNK_SIZE
        for chunk in chunks
    )


def test_token_cache_encodes_each_word_once_until_full():
    cache_misses = []

    def encode(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([list(word.encode()) for word in words.to_pylist()])

    cache = TokenCache(encode, max_bytes=200)
    for texts in (["a b a", "", " b  c "], ["c " + "d" * 100], ["a"]):
        ids = cache.joined_ids(*split_words(pa.array(texts)))
        assert ids.to_pylist() == [
            list(text.replace(" ", "").encode()) for text in texts
        ]
    assert cache_misses == ["a", "b", "c", "d" * 100, "a"]


def test_ngram_hashes_are_independent_of_batching():
    def compute_hashes(texts):
        return np.array(
            list(
                hash_ngrams(*to_normalized_code_points(pa.array(texts)), (1, 3, 8), 20)
            )
        )

    texts = ["", "Some wörds here", "a", "", "more of them"]
    assert np.array_equal(
        compute_hashes(texts), np.hstack([compute_hashes([text]) for text in texts])
    )
