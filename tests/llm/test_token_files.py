"""Tests that token files round-trip the tokenizer's ids exactly, in document order."""

from __future__ import annotations

import json
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, udf
from tokenizers import Tokenizer

from spendtrace.llm import varbyte
from spendtrace.llm.queries import WORD_TOKENIZER_FILE, resolve_tokenizer_path
from spendtrace.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import scratch_left, to_tuples


@settings(max_examples=100)
@given(
    st.lists(
        st.integers(0, 32).flatmap(
            lambda bits: st.sampled_from([2**bits - 1, 2**bits // 2])
        )
    )
)
def test_varbyte_round_trip(values):
    assert (
        varbyte.decode(
            *varbyte.encode(np.array(values, np.uint32)), len(values)
        ).tolist()
        == values
    )


def test_varbyte_control_and_data_byte_layout():
    control, data = varbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807, 11]))
    assert (control, data) == (
        bytes([0b11_10_01_00, 0]),
        bytes([*range(1, 12), 0, 0, 0]),
    )


@pytest.mark.parametrize(
    "name, by_word", [(WORD_TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip(spark, tmp_path, name, by_word):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (-5, (generate_text(50, 1) + ".\n") * 1500),
        (None, "no id"),
        (9, "b"),
        (9, "b"),
        (9, "a"),
    ]
    output_dir = str(tmp_path / "tokens")
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    write_token_files(
        with_conflicting_columns(table(spark, rows), "part"),
        output_dir,
        resolve_tokenizer_path(name),
        end_id=2,
        by_word=by_word,
    )
    doc_ids, starts, lengths, token_ids = zip(
        *to_tuples(read_token_files(spark, output_dir).orderBy("start"))
    )

    expected = [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2))
        for doc_id, text in rows
    ]
    assert Counter(zip(doc_ids, map(tuple, token_ids))) == Counter(expected)
    assert doc_ids == (None, -5, *range(len(EDGE_CASE_TEXTS)), 9, 9, 9)
    assert lengths == tuple(map(len, token_ids)) and starts == (
        0,
        *np.cumsum(lengths)[:-1],
    )


def test_files_are_sorted_by_doc_id_and_frequent_tokens_use_one_byte(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = session.range(1000).selectExpr(
        "id * 7919 % 1000 AS doc_id", "'zebra zebra zebra' AS text"
    )
    write_token_files(
        docs_df,
        str(tmp_path),
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        end_id=70_000,
        by_word=True,
    )

    files = sorted(tmp_path.glob("blocks/*.parquet"))
    blocks = [block for file in files for block in pq.read_table(file).to_pylist()]
    assert len(files) > 1 and [
        doc_id for block in blocks for doc_id in block["doc_ids"]
    ] == list(range(1000))
    assert [
        sum(len(block[column]) for block in blocks) for column in ("control", "data")
    ] == [1000, 4000]
    zebra_id, end_id = json.loads((tmp_path / "manifest.json").read_text())[
        "ranked_ids"
    ]
    expected_bytes = np.array([zebra_id] * 3 + [end_id], "<u4").tobytes()
    tokens_df = read_token_files(spark, str(tmp_path), as_bytes=True)
    assert end_id == 70_000 and sorted(to_tuples(tokens_df)) == [
        (doc_id, 4 * doc_id, 4, expected_bytes) for doc_id in range(1000)
    ]


def test_tokens_are_ranked_by_frequency_not_id(spark, tmp_path):
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER_FILE)
    write_token_files(
        table(spark, [(1, "a a zebra zebra zebra cat cat cat cat")]),
        str(tmp_path),
        tokenizer_path,
        end_id=2,
    )
    cat_id, zebra_id, a_id, end_id = json.loads(
        (tmp_path / "manifest.json").read_text()
    )["ranked_ids"]
    assert [a_id, cat_id, zebra_id] == Tokenizer.from_file(tokenizer_path).encode(
        "a cat zebra", add_special_tokens=False
    ).ids
    assert end_id < a_id < cat_id < zebra_id


def test_input_is_evaluated_once_and_scratch_tables_are_cleaned_up(spark, tmp_path):
    call_count = spark.sparkContext.accumulator(0)

    def make_text(doc_id):
        call_count.add(1)
        return f"zebra {doc_id}"

    docs_df = spark.range(10, numPartitions=2).select(
        col("id").alias("doc_id"), udf(make_text)("id").alias("text")
    )
    with scratch_left(spark) as leftover_tables:
        write_token_files(
            docs_df,
            str(tmp_path),
            resolve_tokenizer_path(WORD_TOKENIZER_FILE),
            end_id=2,
            by_word=True,
        )
    assert call_count.value == 10 and leftover_tables == []
    offsets_df = read_token_files(spark, str(tmp_path)).drop("ids")
    assert sorted(to_tuples(offsets_df)) == [
        (doc_id, 3 * doc_id, 3) for doc_id in range(10)
    ]


def test_empty_table(spark, tmp_path):
    write_token_files(
        table(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        end_id=2,
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
