"""Tests for the corpus jobs on the sample tables, against reference SQL, tokenizer libraries and held-out labels."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from spendtrace.llm import queries, statements
from spendtrace.llm.byte_pairs import SPLIT_PATTERN, read_ranks
from spendtrace.llm.language import identify_languages, train_profiles
from tests.llm.corpus import read_rows
from tests.support import assert_rows, assert_same_table, to_tuples


def run_reference_sql(data_dir, sql, **tables):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, arrow_table in tables.items():
            connection.register(name, arrow_table)
        return connection.sql(sql).to_arrow_table()


def read_document_texts(data_dir):
    return {
        doc_id: text or ""
        for doc_id, text in sorted(read_rows(data_dir, "documents", "doc_id", "text"))
    }


def is_held_out(doc_id, num_folds, fold=1):
    return zlib.crc32(str(doc_id).encode()) % num_folds == fold


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_duplicates(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    assert_same_table(
        queries.exact_duplicates(spark, data_dir),
        run_reference_sql(data_dir, statements.EXACT_DUPLICATES_SQL),
    )


def test_benchmark_contamination(spark, sample_dir):
    data_dir = sample_dir("sf0.001")
    expected = run_reference_sql(data_dir, statements.BENCHMARK_CONTAMINATION_SQL)
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(queries.benchmark_contamination(spark, data_dir), expected)


def test_token_files(spark, sample_dir):
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE)
    )
    expected = []
    start = 0
    for doc_id, text in read_document_texts(sample_dir("sf0.001")).items():
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert_rows(queries.token_files(spark, sample_dir("sf0.001")), expected)


def test_shuffled_shards(spark, sample_dir):
    contents = {
        doc_id: text.encode()
        for doc_id, text in read_document_texts(sample_dir("sf0.01")).items()
    }
    rows = to_tuples(queries.shuffled_shards(spark, sample_dir("sf0.01")))
    expected_metadata = [
        (doc_id, len(content) + 16, zlib.crc32(content), "rows")
        for doc_id, content in contents.items()
    ]
    assert sorted(row[:4] for row in rows) == expected_metadata
    assert Counter(row[4:] for row in rows) == Counter(
        (index % 40, index // 40, None) for index in range(len(contents))
    )


def test_byte_pair_round_trip(spark, sample_dir):
    ranks = read_ranks(queries.resolve_tokenizer_path(queries.BYTE_PAIR_RANKS_FILE))
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = []
    for doc_id, text in read_document_texts(sample_dir("sf0.01")).items():
        token_ids = reference_encoding.encode_ordinary(text)
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(",".join(map(str, token_ids))),
                sha256(text),
            )
        )
    assert_rows(queries.byte_pair_round_trip(spark, sample_dir("sf0.01")), expected)


def test_page_languages_and_accuracy_on_held_out_documents(spark, sample_dir):
    pages = queries.page_languages(spark, sample_dir("sf0.01")).collect()
    assert sorted((page.page_id,) for page in pages) == sorted(
        read_rows(sample_dir("sf0.01"), "pages", "page_id")
    )
    text_accuracy, combined_accuracy = np.mean(
        [
            (row.text_language == row.declared, row.language == row.declared)
            for row in pages
        ],
        0,
    )
    assert 0.9 < text_accuracy <= combined_accuracy

    docs_df = queries.read_table(spark, sample_dir("sf0.01"), "documents")
    null_string = lit(None).cast("string")
    profiles = train_profiles(docs_df.filter(~queries.held_out(3)))
    held_out_df = docs_df.filter(queries.held_out(3))
    predictions_df = identify_languages(
        held_out_df, profiles, id_column="lang", declared=null_string, url=null_string
    )
    assert (
        np.mean([row.lang == row.language for row in predictions_df.collect()]) > 0.95
    )


def test_toxicity_on_held_out_labels(spark, sample_dir):
    labels = dict(read_rows(sample_dir("sf0.1"), "labels", "doc_id", "toxic"))
    scored = queries.toxicity_scores(spark, sample_dir("sf0.1")).collect()
    assert sorted(row.doc_id for row in scored) == list(
        read_document_texts(sample_dir("sf0.1"))
    )
    assert all(
        row.held_out == is_held_out(row.doc_id, 3)
        and row.predicted == (row.score >= 0.7)
        for row in scored
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in scored if row.held_out
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.85
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        > 0.97
    )


def test_quality_on_held_out_labels(spark, sample_dir):
    labels = dict(read_rows(sample_dir("sf0.1"), "labels", "doc_id", "quality"))
    scored = queries.quality_scores(spark, sample_dir("sf0.1")).collect()
    assert sorted(row.doc_id for row in scored) == list(
        read_document_texts(sample_dir("sf0.1"))
    )
    assert all(
        row.held_out == is_held_out(row.doc_id, 4, 2)
        and row.predicted == (row.score >= 0.7)
        for row in scored
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in scored if row.held_out
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.98
    )
    assert (
        confusion_matrix[0, 0] / (confusion_matrix[0, 0] + confusion_matrix[0, 1]) > 0.9
    )


@pytest.mark.parametrize(
    "label, folds, train",
    [
        ("toxic", (3, 1), queries.toxicity_model),
        ("quality", (4, 2), queries.quality_model),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, sample_dir, tmp_path, label, folds, train
):
    data_dir = sample_dir("sf0.001")
    labels = read_rows(data_dir, "labels", "doc_id", label)
    flipped_labels = [
        {"doc_id": doc_id, label: value ^ is_held_out(doc_id, *folds)}
        for doc_id, value in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{data_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    weights = [
        train(spark, input_dir).weights for input_dir in (data_dir, str(tmp_path))
    ]
    assert len(weights[0]) and np.array_equal(*weights)


def test_context_tree_scores(spark, sample_dir):
    data_dir = sample_dir("sf0.001")
    folds = pa.Table.from_pylist(
        [
            {"doc_id": doc_id, "held_out": is_held_out(doc_id, 5)}
            for doc_id in read_document_texts(data_dir)
        ]
    )
    expected = run_reference_sql(data_dir, statements.UNIGRAM_SCORES_SQL, folds=folds)
    scored = queries.context_tree_scores(spark, data_dir).toArrow()
    assert_same_table(scored.select(expected.column_names), expected)
    assert 1 < np.median(scored.filter(scored["held_out"])["bits_per_byte"]) < 3


def test_phrase_collocations(spark, sample_dir):
    expected = run_reference_sql(
        sample_dir("sf0.01"), statements.PHRASE_COLLOCATIONS_SQL
    )
    assert {phrase.count(" ") for phrase in expected["phrase"].to_pylist()} == {1, 2, 3}
    assert_same_table(
        queries.phrase_collocations(spark, sample_dir("sf0.01")), expected
    )
