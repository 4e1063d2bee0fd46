"""Read and write a tokenized corpus as compact binary files, sorted by document id.

Token ids are replaced by their frequency rank in the corpus, so that the 256 most frequent take one byte, and
the ranks are encoded with `varbyte`. The output directory contains:

- `blocks/`: uncompressed Parquet, so that Spark can commit and split the files on any file system. Each row is a
  block of consecutive documents: their `doc_ids` and `lengths`, the `control` and `data` bytes of their ranks,
  the partition id (`part`), and the `offset` of the block's first token within that partition.
- `manifest.json`, written last: the token id for each rank, and the starting token offset of each partition.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from spendtrace.llm import varbyte
from spendtrace.llm.batches import (
    to_binary_array,
    chunk_slices,
    split_texts_at,
    to_list_array,
    lengths_to_offsets,
    get_offsets,
    apply_chunked,
    broadcast_model,
    get_text_buffers,
)
from spendtrace.llm.frames import null_to_empty
from spendtrace.llm.memo import TokenCache
from spendtrace.sources.files import SharedPath
from spendtrace.sources.scratch import materialize, scratch_scope

_BLOCK_SCHEMA = "part int, offset bigint, doc_ids array<bigint>, lengths array<bigint>, control binary, data binary"
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# Each block is about 1 MB, so the Parquet writer must check its buffer size after every row.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 2**24,
    "parquet.page.size.row.check.min": 1,
}
_TEMP_PARQUET_OPTIONS = _PARQUET_OPTIONS | {"compression": "zstd"}
_BLOCK_TOKENS = 2**19


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    *,
    end_id: int,
    by_word: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each text, append `end_id`, and write the result to a new directory.

    A null or empty text yields only `end_id`. All rows are written, including duplicates. Null ids sort first, and
    ties on id are broken by a hash of the text. Other columns are ignored. Texts are never truncated, and an empty
    DataFrame produces a directory with no documents.

    Args:
        tokenizer_path: Path to a `tokenizers` JSON file. It only needs to be readable by the submitting process.
        by_word: Tokenize each distinct word once and cache the result, which is much faster. Only use this with a
            tokenizer that splits on whitespace, discards it, and separates a letter from a following period or comma.
            Other tokenizers may produce different ids.
    """
    spark = docs.sparkSession
    texts = docs.select(col(id_column).cast("long"), null_to_empty(text_column)).toDF(
        "id", "text"
    )
    tokenizer_bc = broadcast_model(
        spark, _LazyTokenizer(Path(tokenizer_path).read_text("utf-8"), end_id, by_word)
    )
    id_dtype = np.min_scalar_type(tokenizer_bc.value.id_limit - 1).newbyteorder("<")
    with scratch_scope():
        # Tokenization dominates the cost, so materialize the ids and reuse them for both counting and encoding.
        tokens = materialize(
            _tokenize_texts(texts, tokenizer_bc, id_dtype),
            "token-ids",
            **_TEMP_PARQUET_OPTIONS,
        )
        ranked_ids = _rank_ids_by_frequency(tokens, id_dtype)
        _encode_blocks(tokens, id_dtype, ranked_ids).write.options(
            **_PARQUET_OPTIONS
        ).parquet(f"{path}/blocks")
    manifest = {
        "ranked_ids": ranked_ids.tolist(),
        "part_starts": _read_part_offsets(spark, path).tolist(),
    }
    SharedPath(spark, f"{path}/manifest.json").publish_text(json.dumps(manifest))


def read_token_files(
    spark: SparkSession, path: str, *, as_bytes: bool = False
) -> DataFrame:
    """Return `(doc_id, start, n_tokens, ids)` for each document, where `start` is its token offset in the corpus.

    `ids` is an integer array or, if `as_bytes` is set, a binary value of little-endian unsigned 32-bit integers.
    """
    manifest = json.loads(SharedPath(spark, f"{path}/manifest.json").read_text())
    ranked_ids = np.array(manifest["ranked_ids"], "<i4")
    part_starts = manifest["part_starts"]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_struct_array()):
            lengths = block["lengths"].values
            offsets = lengths_to_offsets(lengths.to_numpy())
            ids = ranked_ids.take(
                varbyte.decode(
                    block["control"].as_py(), block["data"].as_py(), offsets[-1]
                )
            )
            starts = (
                part_starts[block["part"].as_py()]
                + block["offset"].as_py()
                + offsets[:-1]
            )
            ids_per_doc = (
                to_binary_array(ids.itemsize * offsets, ids)
                if as_bytes
                else to_list_array(offsets, ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_ids"].values,
                    "start": starts,
                    "n_tokens": lengths,
                    "ids": ids_per_doc,
                }
            )

    ids_type = "binary" if as_bytes else "array<int>"
    return _read_blocks(spark, path).mapInArrow(
        decode_batches, f"doc_id long, start long, n_tokens long, ids {ids_type}"
    )


class _LazyTokenizer:
    """A tokenizer that is serialized as its JSON definition and built lazily, once per Python worker."""

    def __init__(self, definition: str, end_id: int, by_word: bool):
        self._definition = definition
        self._end_id = end_id
        self._by_word = by_word

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the end id appended to each text, and the token count per text."""
        ids = (
            self._memo.joined_ids(*_words(texts))
            if self._by_word
            else self._tokenize(texts)
        )
        offsets = get_offsets(ids)
        return (
            np.insert(ids.values.to_numpy(), offsets[1:], self._end_id),
            np.diff(offsets) + 1,
        )

    @property
    def id_limit(self) -> int:
        return max(self._tokenizer.get_vocab_size(), self._end_id + 1)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> TokenCache:
        return TokenCache(self._tokenize)

    def _tokenize(self, texts: pa.Array) -> pa.ListArray:
        # Avoid the library's batch API, which would start one thread per machine core in every task.
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before spaces and newlines. Also split off trailing periods and commas, which halves the distinct words."""
    content, offsets = get_text_buffers(texts)
    content = np.where(content == ord("\n"), np.uint8(ord(" ")), content)
    punct_positions = np.flatnonzero((content == ord(".")) | (content == ord(",")))
    split_positions = np.append(
        np.flatnonzero(content == ord(" ")),
        punct_positions[_IS_LETTER[content[punct_positions - 1]]],
    )
    return split_texts_at(content, offsets, split_positions)


def _tokenize_texts(
    texts: DataFrame, tokenizer_bc: Broadcast[_LazyTokenizer], id_dtype: np.dtype
) -> DataFrame:
    """Return `(id, text_hash, ids)` for each text, where `ids` holds the token ids as packed `id_dtype` bytes."""

    def encode_chunk(chunk: pa.Array) -> pa.Array:
        ids, lengths = tokenizer_bc.value.encode(chunk)
        return to_binary_array(
            id_dtype.itemsize * lengths_to_offsets(lengths), ids.astype(id_dtype)
        )

    ids = apply_chunked(encode_chunk, "binary", col("text"))
    return texts.select("id", xxhash64("text").alias("text_hash"), ids.alias("ids"))


def _iter_token_id_chunks(
    batches: Iterator[pa.RecordBatch], id_dtype: np.dtype
) -> Iterator[tuple]:
    """Yield `(rows, token ids, token count per row)` for each block-sized chunk of `_tokenize_texts` output."""
    for batch in batches:
        for row_slice in chunk_slices(batch["ids"], _BLOCK_TOKENS * id_dtype.itemsize):
            content, offsets = get_text_buffers(batch["ids"][row_slice])
            yield batch[row_slice], content.view(id_dtype), np.diff(
                offsets
            ) // id_dtype.itemsize


def _rank_ids_by_frequency(tokens: DataFrame, id_dtype: np.dtype) -> np.ndarray:
    """Return the observed token ids by descending frequency, then by id. The vocabulary size bounds the collect."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for _, ids, _ in _iter_token_id_chunks(batches, id_dtype):
            previous_counts = counts
            counts = np.bincount(ids, minlength=len(counts))
            counts[: len(previous_counts)] += previous_counts
        yield pa.record_batch(
            {"token": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = tokens.select("ids").mapInArrow(
        count_tokens, "token long, uses long"
    )
    token_counts = dict(partial_counts.groupBy("token").sum("uses").collect())
    return np.array(
        sorted(token_counts, key=lambda token: (-token_counts[token], token)), np.int64
    )


def _encode_blocks(
    tokens: DataFrame, id_dtype: np.dtype, ranked_ids: np.ndarray
) -> DataFrame:
    ranks = np.zeros(ranked_ids.max(initial=0) + 1, np.uint32)
    ranks[ranked_ids] = np.arange(len(ranked_ids))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for chunk, ids, lengths in _iter_token_id_chunks(batches, id_dtype):
            control, data = varbyte.encode(ranks.take(ids))
            position_columns = {"part": chunk["part"][:1], "offset": [offset]}
            doc_columns = {
                "doc_ids": to_list_array(np.array([0, len(chunk)]), chunk["id"]),
                "lengths": [lengths],
            }
            yield pa.record_batch(
                position_columns | doc_columns | {"control": [control], "data": [data]}
            )
            offset += len(ids)

    sort_keys = ("id", "text_hash")
    partitioned = (
        tokens.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("part", spark_partition_id())
    )
    return partitioned.mapInArrow(encode_partition, _BLOCK_SCHEMA)


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")


def _read_part_offsets(spark: SparkSession, path: str) -> np.ndarray:
    """Return the starting token offset of each partition. There is one partition per write task."""
    token_count = expr("sum(aggregate(lengths, 0L, (total, length) -> total + length))")
    part_sizes = dict(
        _read_blocks(spark, path).groupBy("part").agg(token_count).collect()
    )
    return lengths_to_offsets(
        np.array(
            [part_sizes.get(part, 0) for part in range(max(part_sizes, default=0))]
        )
    )
