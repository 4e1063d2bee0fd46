"""Jobs that run the corpus operators on a directory of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    to_json,
)

from spendtrace.llm.byte_pairs import encode_texts, read_ranks
from spendtrace.llm.collocations import mine_collocations
from spendtrace.llm.context_tree import score_texts
from spendtrace.llm.decontamination import find_contamination
from spendtrace.llm.exact_dedup import find_exact_duplicates
from spendtrace.llm.frames import broadcast_if_small, null_to_empty
from spendtrace.llm.language import identify_languages, train_profiles
from spendtrace.llm.line_dedup import dedupe_lines
from spendtrace.llm.markup import extract_declared_language, extract_visible_text
from spendtrace.llm.near_dedup import find_near_duplicates
from spendtrace.llm.quality import QualityModel, score_quality, train_quality
from spendtrace.llm.sharding import shuffle_into_shards
from spendtrace.llm.token_files import read_token_files, write_token_files
from spendtrace.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from spendtrace.sources.scratch import new_scratch_path

DEFAULT_NUM_SHARDS = 40
END_OF_DOCUMENT_ID = 2
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_PAIR_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOXICITY_FOLDS = 3
LANGUAGE_MODEL_FOLDS = 5
QUALITY_FOLDS, QUALITY_TEST_FOLD = 4, 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `pages` table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def held_out(num_folds: int, test_fold: int = 1) -> Column:
    """Return a boolean column that is true when `doc_id` hashes to the fold held out from training."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(test_fold)
        .alias("held_out")
    )


def load_labelled_texts(
    spark: SparkSession, data_dir: str, label_column: str, is_held_out: Column
) -> DataFrame:
    """Load `doc_id`, `text` and `label_column` for the labelled documents that are not held out."""
    labels_df = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out)
        .select("doc_id", label_column)
    )
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .join(broadcast_if_small(labels_df), "doc_id")
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as binary token files, and read back each document's offset, token count and checksum."""
    folder = folder or new_scratch_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs, folder, tokenizer_path, end_id=END_OF_DOCUMENT_ID, by_word=True
    )
    tokens_df = read_token_files(spark, folder, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as the cluster's representative."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def shuffled_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    shards: int = DEFAULT_NUM_SHARDS,
    seed: int = 0,
) -> DataFrame:
    """Shuffle documents uniformly into shards of equal row count and return their shard, slot, size and checksum."""
    sharded_df = shuffle_into_shards(
        read_table(spark, data_dir, "documents"), shards, seed=seed
    )
    text_bytes = null_to_empty("text").cast("binary")
    return sharded_df.select(
        "doc_id",
        (length(text_bytes).cast("long") + 16).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that match an earlier line, and return each document's remaining text and removed-line count."""
    return dedupe_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text", "n_removed"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, with a count and checksum of the matched items."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept among those with identical text after whitespace normalisation."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning checksums of the token IDs and decoded bytes."""
    ranks = read_ranks(resolve_tokenizer_path(BYTE_PAIR_RANKS_FILE, tokenizer_dir))
    encoded_df = encode_texts(
        read_table(spark, data_dir, "documents"), ranks, round_trip=True
    )
    return encoded_df.select("doc_id", *round_trip_checksums())


def round_trip_checksums() -> list[Column]:
    """Return column expressions for the token count and the checksums of `ids` and `decoded`."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each web page's language from its text, markup and URL, using a text model trained on `documents`."""
    profiles = train_profiles(read_table(spark, data_dir, "documents"))
    pages_df = read_table(spark, data_dir, "pages")
    return identify_languages(
        pages_df,
        profiles,
        id_column="page_id",
        text=extract_visible_text("html"),
        declared=extract_declared_language("html"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents that are not held out."""
    return train_toxicity(
        load_labelled_texts(spark, data_dir, "toxic", held_out(TOXICITY_FOLDS))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic, and flag those held out from training."""
    scored_df = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored_df.select("doc_id", held_out(TOXICITY_FOLDS), "score", "predicted")


def context_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a byte-level language model and a word unigram baseline fit on the training folds."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = score_texts(
        docs, training=~held_out(LANGUAGE_MODEL_FOLDS), baseline=True
    )
    metric_columns = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_bytes",
        "bits_per_byte",
    )
    return scored_df.select("doc_id", held_out(LANGUAGE_MODEL_FOLDS), *metric_columns)


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents that are not held out."""
    return train_quality(
        load_labelled_texts(
            spark, data_dir, "quality", held_out(QUALITY_FOLDS, QUALITY_TEST_FOLD)
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality, and flag those held out from training."""
    scored_df = score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", held_out(QUALITY_FOLDS, QUALITY_TEST_FOLD), "score", "predicted"
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-scoring collocations for each language.

    `a` is the phrase count, `l` and `r` are the counts of its left and right parts, and `n` is the language's total
    word count.
    """
    collocations_df = mine_collocations(read_table(spark, data_dir, "documents"))
    count_exprs = "count AS a", "left_count AS l", "right_count AS r", "lang_words AS n"
    return collocations_df.selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", *count_exprs, "score"
    )
