"""Tests that byte-level BPE produces the same token IDs as tiktoken and decodes them to the original bytes."""

from __future__ import annotations

import itertools
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from spendtrace.llm import byte_pairs
from spendtrace.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_ids,
    encode_texts,
    read_ranks,
)
from spendtrace.llm.queries import BYTE_PAIR_RANKS_FILE, resolve_tokenizer_path
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path(BYTE_PAIR_RANKS_FILE))


@pytest.fixture(scope="module")
def codec(ranks):
    return BytePairCodec(ranks)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return build_tiktoken_encoder(ranks)


def build_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(max_examples=15)
@given(st.lists(st.text("  \n\t'sdaé1.\x1c\x85 © —　の😀"), min_size=30, max_size=60))
def test_mixed_whitespace_splitting_matches_tiktoken(codec, expected_ids, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("piece_bytes", [13, 64])
def test_ties_merge_leftmost_first_and_merges_can_enable_lower_ranks(
    monkeypatch, piece_bytes
):
    monkeypatch.setattr(byte_pairs, "PIECE_BYTES", piece_bytes)
    monkeypatch.setattr(byte_pairs, "SEAM_TOKENS", 2)
    rng = random.Random(1)
    tokens = [
        bytes(token)
        for size in (2, 3, 4, 5)
        for token in itertools.product(b"ab", repeat=size)
    ]
    ranks = {
        token: rank
        for rank, token in enumerate(
            [bytes([byte]) for byte in range(256)] + rng.sample(tokens, 40)
        )
    }
    words = ["".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(500)]
    assert BytePairCodec(ranks).encode(pa.array(words)).to_pylist() == list(
        map(build_tiktoken_encoder(ranks), words)
    )


def test_chunked_encoding_of_long_words_matches_tiktoken(codec, expected_ids):
    rng = random.Random(2)
    words = [
        "".join(rng.choices(alphabet, k=20_000))
        for alphabet in ("acgt", "theinrsa", "の日本語文章", "0123456789")
    ]
    words += ["b" + "a" * 30_000, "abc" * 10_000, "=" * 9999, " " * 10_001, "😀" * 5000]
    ids = codec.encode(pa.array(words))
    assert ids.to_pylist() == list(map(expected_ids, words))
    assert codec.decode(ids).to_pylist() == [word.encode() for word in words]


def test_edge_case_rows_round_trip_in_spark(spark, ranks, expected_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(300, 1) * 1200,
        "a" * 50_001,
        " " * 5000 + "x",
        "twice",
        "twice",
    ]
    rows = [
        (None if text == "twice" else doc_id, text) for doc_id, text in enumerate(texts)
    ]
    encoded_df = encode_texts(
        with_conflicting_columns(table(spark, rows), "ids"), ranks, round_trip=True
    ).drop("text")
    assert_rows(
        encoded_df,
        [
            (
                doc_id,
                *CONFLICTING_COLUMNS,
                expected_ids(text or ""),
                (text or "").encode(),
            )
            for doc_id, text in rows
        ],
    )


def test_decodes_ids_as_standalone_step(spark, ranks):
    encoded_df = (
        encode_texts(table(spark, [(1, "héllo there")]), ranks)
        .select("ids")
        .union(spark.sql("SELECT NULL"))
    )
    assert_rows(
        decode_ids(encoded_df, ranks).select("decoded"),
        [("héllo there".encode(),), (b"",)],
    )
    assert encode_texts(table(spark, []), ranks).collect() == []


@pytest.mark.parametrize("unknown", [-1, 10**6, None])
def test_decode_rejects_unknown_ids(codec, unknown):
    with pytest.raises(ValueError, match="vocabulary"):
        codec.decode(pa.array([[5, unknown]], pa.list_(pa.int32())))
