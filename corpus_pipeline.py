"""Convert raw documents to training token ids, removing toxic, duplicate and benchmark-contaminated text.

Each stage reads the previous stage's output, which has the `documents` schema, and its result is written as Parquet
before the next stage starts. Every stage processes texts of any length without truncation and returns an empty
DataFrame for empty input. All but the last pass extra columns through, regardless of their names.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, length, xxhash64

from spendtrace.llm import queries
from spendtrace.llm.batches import CHUNK_SIZE
from spendtrace.llm.byte_pairs import encode_texts, read_ranks
from spendtrace.llm.decontamination import drop_contaminated
from spendtrace.llm.frames import materialize_compact, null_to_empty
from spendtrace.llm.line_dedup import dedupe_lines
from spendtrace.llm.near_dedup import drop_near_duplicates
from spendtrace.llm.toxicity import drop_toxic
from spendtrace.session import session_builder, with_spark_conf
from spendtrace.sources.files import SharedPath

# Keep Arrow batches small: stages share executors, and each Python worker and the JVM retain their peak batch memory.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_SIZE)}


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents in `sf_dir`.

    Null text is scored as empty, a score equal to the threshold is toxic, and duplicate rows get the same result.
    """
    docs = with_spark_conf(docs, SMALL_ARROW_BATCH_CONF)
    return drop_toxic(docs, queries.toxicity_model(docs.sparkSession, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines and recompute `n_chars`. All documents are kept, even if they become empty.

    Each cluster keeps the line from the document with the smallest id, nulls last. Null text stays null. Rows with the
    same id and text count as one document and are rewritten identically.
    """
    return dedupe_lines(docs, count_column=None).withColumn(
        "n_chars", length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster. Documents with no words, including null texts, form one cluster.

    Keeps the row with the smallest id, nulls last, and only one of any duplicate rows. Copies whose lines all matched
    were emptied by line deduplication and join the blank cluster; copies with different line wrapping are caught here.
    """
    return drop_near_duplicates(with_spark_conf(docs, SMALL_ARROW_BATCH_CONF))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark in `sf_dir`.

    Null and empty texts have no words and are kept. Duplicate rows get the same result.
    """
    return drop_contaminated(
        with_spark_conf(docs, SMALL_ARROW_BATCH_CONF),
        queries.read_table(spark, sf_dir, "benchmark"),
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents with BPE, returning `(doc_id, ids, n_tokens, ids_sha256, decoded_sha256, lossless)`.

    `lossless` indicates whether the ids decode to the original text. Null text is encoded as empty, with no ids, and
    duplicate rows each produce an output row.
    """
    ranks = read_ranks(queries.resolve_tokenizer_path(queries.BYTE_PAIR_RANKS_FILE))
    encoded_df = encode_texts(
        with_spark_conf(docs, SMALL_ARROW_BATCH_CONF), ranks, round_trip=True
    )
    lossless = col("decoded") == null_to_empty("text").cast("binary")
    return encoded_df.select(
        "doc_id", "ids", *queries.round_trip_checksums(), lossless.alias("lossless")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    With `output_dir`, each stage's output is saved there under the stage name, and a rerun resumes after the last
    completed stage, or fails if the input files have changed. Otherwise, outputs last only as long as the application.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    if output_dir is not None:
        _validate_or_record_inputs(spark, output_dir, sf_dir)
    for name, stage in STAGES:
        if output_dir is None:
            docs = materialize_compact(stage(spark, docs, sf_dir), name)
            continue
        success_marker = SharedPath(spark, f"{output_dir}/{name}.finished")
        if not success_marker.exists():
            attempt_dir = f"{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{attempt_dir}")
            success_marker.publish_text(attempt_dir)
        docs = spark.read.parquet(f"{output_dir}/{success_marker.read_text()}")
    return docs


def _validate_or_record_inputs(
    spark: SparkSession, output_dir: str, sf_dir: str
) -> None:
    """Record a fingerprint of the input files in `output_dir`, or raise if it differs from the recorded one."""
    file_hash = xxhash64(
        *(f"_metadata.file_{field}" for field in ("path", "size", "modification_time"))
    )
    tables = (
        queries.read_table(spark, sf_dir, name)
        for name in ("documents", "labels", "benchmark")
    )
    file_hash_dfs = (
        table.select(file_hash.alias("file")).distinct() for table in tables
    )
    fingerprint = " ".join(
        str(df.agg(bit_xor("file")).first()[0]) for df in file_hash_dfs
    )
    fingerprint_path = SharedPath(spark, f"{output_dir}/inputs")
    if not fingerprint_path.exists():
        fingerprint_path.publish_text(fingerprint)
    if fingerprint_path.read_text() != fingerprint:
        raise ValueError(
            f"{output_dir} holds results of other input than {sf_dir} has now; name a new folder"
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output_dir", help="where each stage's result goes; name it again to resume"
    )
    chosen = parser.parse_args()
    run(
        session_builder("corpus pipeline").getOrCreate(),
        chosen.data_dir,
        chosen.output_dir,
    )
