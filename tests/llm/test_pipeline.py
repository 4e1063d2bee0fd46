"""Tests that the corpus pipeline removes only the content injected for each stage."""

from __future__ import annotations

import pytest

import corpus_pipeline
from spendtrace.llm.byte_pairs import read_ranks
from spendtrace.llm.queries import BYTE_PAIR_RANKS_FILE, resolve_tokenizer_path
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    generate_text,
    with_conflicting_columns,
)
from tests.support import Stopped, stopping_at_commit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Made-up insults used as synthetic toxic content.
INSULTS = " grumblewit snorkhead dunderpuff"
QUESTION = generate_text(20, "question")
STORY = generate_text(200, "story")
CLEAN_DOCS = {doc_id: generate_text(60, doc_id) for doc_id in range(100)} | {
    200: f"Footer\n{STORY}",
    204: None,
    None: "no id",
}
CLEAN_DOCS[207] = generate_text(100_000, "very long")
TOXIC_DOCS = {doc_id: generate_text(60, doc_id) + INSULTS for doc_id in range(100, 140)}
INJECTED_DOCS = {
    201: "Its own line\nFooter",
    202: "\n".join(
        " ".join(STORY.split()[start : start + 10]) for start in range(0, 200, 10)
    ),
    203: f"{generate_text(50, 'preface')} {QUESTION}",
    205: "",
    206: CLEAN_DOCS[0],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in (CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS).items()
    ]
    tables = {
        "documents": with_conflicting_columns(
            spark.createDataFrame(rows + rows[:3], DOCUMENT_SCHEMA), "score", "ids"
        ),
        "labels": spark.createDataFrame(
            [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in range(130)],
            "doc_id long, toxic int",
        ),
        "benchmark": spark.createDataFrame(
            [(1, QUESTION)], "item_id long, text string"
        ),
    }
    for name, rows in tables.items():
        rows.coalesce(2).write.parquet(f"{corpus_dir}/{name}.parquet")
    return corpus_dir


def test_applies_all_stages_when_resumed_after_interruption(spark, data_dir, tmp_path):
    with stopping_at_commit(5), pytest.raises(Stopped):
        corpus_pipeline.run(spark, data_dir, str(tmp_path))
    encoded_rows = corpus_pipeline.run(spark, data_dir, str(tmp_path)).collect()

    token_by_id = {
        rank: token
        for token, rank in read_ranks(
            resolve_tokenizer_path(BYTE_PAIR_RANKS_FILE)
        ).items()
    }
    decoded_texts = {
        row.doc_id: b"".join(map(token_by_id.get, row.ids)).decode()
        for row in encoded_rows
    }
    assert decoded_texts == CLEAN_DOCS | {201: "Its own line", 204: ""}
    assert len(encoded_rows) == len(decoded_texts) and all(
        row.lossless for row in encoded_rows
    )

    [deduplicated_df] = (
        spark.read.parquet(str(stage_dir))
        for stage_dir in tmp_path.glob("near_dedup-*")
    )
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        *CONFLICTING_COLUMNS,
        "score",
        "ids",
    ]
    assert deduplicated_df.filter("doc_id = 201").first().n_chars == len("Its own line")


def test_rejects_resume_with_different_input(spark, data_dir, sample_dir, tmp_path):
    with stopping_at_commit(1, after=True), pytest.raises(Stopped):
        corpus_pipeline.run(spark, data_dir, str(tmp_path))
    with pytest.raises(ValueError, match="other input"):
        corpus_pipeline.run(spark, sample_dir("sf0.001"), str(tmp_path))


def test_empty_input(spark, data_dir):
    empty_df = spark.createDataFrame([], DOCUMENT_SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty_df, data_dir).collect() == []
