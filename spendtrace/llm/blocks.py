"""Score texts against a model that is too large to broadcast, without exploding to one row per token.

Texts are grouped into blocks of bounded size. Each block records its distinct keys, such as words or byte n-grams,
with their counts. These counts train the model and also identify the model values each block needs, so a join can
send it only those. A key appears at most once per block, which avoids hot keys. Scoring runs one task per block,
so the work per task does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_distinct,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftleft,
    shiftright,
    spark_partition_id,
)

from spendtrace.llm.batches import (
    CHUNK_ROWS,
    offsets_to_row_indices,
    places_among,
    iter_text_chunks,
)
from spendtrace.llm.frames import materialize_compact

BLOCK_BYTES = 2**25
_ROW_OVERHEAD_BYTES = 64
# Low bits of a block id that hold its index within the partition. The high bits hold the partition id.
_BLOCK_BITS = 32
_ROW_BITS = (CHUNK_ROWS - 1).bit_length()
NUMERIC_KEY_BITS = 63 - _ROW_BITS

# Maps a chunk of texts to a flat array of their keys and each text's offset into that array.
KeyExtractor = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


def assign_blocks(df: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add a unique `serial` and a `block` id to rows with `text` and a `training` flag, and materialize the result."""

    def assign_local_block_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bytes_seen = 0
        for batch in batches:
            sizes = batch.to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
            yield pa.array((bytes_seen + sizes.cumsum() - sizes) // block_bytes)
            bytes_seen += sizes.sum()

    partition_id = spark_partition_id().cast("long")
    block_id = shiftleft(partition_id, _BLOCK_BITS) + arrow_udf(
        assign_local_block_ids, "long"
    )(octet_length("text"))
    return materialize_compact(
        df.withColumns({"serial": monotonically_increasing_id(), "block": block_id}),
        "blocks",
    )


@dataclass(frozen=True)
class StringKeyEncoder:
    """Dictionary-encodes string keys by hashing."""

    of: KeyExtractor
    sql_type = "string"

    def encode(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return a chunk's distinct keys, plus the dictionary code and row index of each key occurrence."""
        keys, offsets = self.of(texts)
        return *self.distinct(keys), offsets_to_row_indices(offsets)

    def distinct(self, keys: pa.Array) -> tuple[pa.Array, np.ndarray]:
        encoded = keys.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def finder(self, known_keys: pa.Array) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that maps distinct keys to their indices in `known_keys`."""
        return partial(places_among, known_keys)


class NumericKeyEncoder(StringKeyEncoder):
    """Encodes integer keys of up to `NUMERIC_KEY_BITS` bits by sorting, which is several times faster than hashing."""

    sql_type = "long"

    def encode(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        keys, offsets = self.of(texts)
        packed = np.sort(keys.to_numpy() << _ROW_BITS | offsets_to_row_indices(offsets))
        return *_factorize_sorted(packed >> _ROW_BITS), packed & 2**_ROW_BITS - 1

    def distinct(self, keys: pa.Array) -> tuple[pa.Array, np.ndarray]:
        distinct_keys, _ = _factorize_sorted(np.sort(keys.to_numpy()))
        return distinct_keys, np.searchsorted(distinct_keys.to_numpy(), keys.to_numpy())

    def finder(self, known_keys: pa.Array) -> Callable[[pa.Array], np.ndarray]:
        sort_order = np.argsort(known_keys.to_numpy())
        sorted_keys = known_keys.to_numpy()[sort_order]
        return lambda keys: sort_order[np.searchsorted(sorted_keys, keys.to_numpy())]


@dataclass(frozen=True)
class KeyedBlocks:
    """Text blocks and their per-block key counts `(block, key, uses)`. Only training texts count towards `uses`."""

    blocks: DataFrame
    keys: StringKeyEncoder
    counts: DataFrame

    @classmethod
    def count(cls, blocks: DataFrame, encoder: StringKeyEncoder) -> KeyedBlocks:
        def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block_id, chunks in groupby(
                _iter_block_chunks(batches), lambda chunk: chunk["block"][0]
            ):
                chunk_keys, chunk_counts = zip(
                    *(_count_chunk_keys(chunk, encoder) for chunk in chunks)
                )
                distinct_keys, codes = encoder.distinct(pa.concat_arrays(chunk_keys))
                key_counts = np.bincount(codes, np.concatenate(chunk_counts)).astype(
                    np.int64
                )
                yield pa.record_batch(
                    {
                        "block": pa.repeat(block_id, len(key_counts)),
                        "key": distinct_keys,
                        "uses": key_counts,
                    }
                )

        schema = f"block long, key {encoder.sql_type}, uses long"
        counts = blocks.select("block", "training", "text").mapInArrow(
            count_keys, schema
        )
        return cls(blocks, encoder, materialize_compact(counts, "block-keys"))

    def uses(self) -> DataFrame:
        """Return corpus-wide `(key, uses)` counts. A key that occurs only in non-training texts has a count of zero."""
        return materialize_compact(
            self.counts.groupBy("key").agg(F.sum("uses").alias("uses")), "key-uses"
        )

    def sums(self, model: DataFrame) -> DataFrame:
        """Return each text's `serial` and `n_keys`, with each non-`key` column of `model` summed over its keys."""
        value_columns = [name for name in model.columns if name != "key"]
        encoder = self.keys

        def sum_block(texts: pa.Table, lookup: pa.Table) -> pa.Table:
            return pa.concat_tables(
                _sum_block_values(texts, encoder, lookup, value_columns)
            )

        grouped_texts, grouped_values = self._by_block(
            self.blocks.select("block", "serial", "text"),
            self.counts.drop("uses").join(model.hint("merge"), "key"),
        )
        schema = ", ".join(
            [
                "serial long",
                "n_keys long",
                *(f"{name} double" for name in value_columns),
            ]
        )
        return grouped_texts.cogroup(grouped_values).applyInArrow(sum_block, schema)

    def _by_block(self, *dfs: DataFrame) -> list[GroupedData]:
        """Group by block, with as many partitions as blocks. Assignment is round-robin because hashes would collide."""
        partition_id = shiftright("block", _BLOCK_BITS)
        local_id = col("block").bitwiseAND(2**_BLOCK_BITS - 1)
        n_blocks, max_partition_id = self.blocks.agg(
            count_distinct("block"), coalesce(F.max(partition_id), lit(0))
        ).first()
        round_robin_id = (local_id * (max_partition_id + 1) + partition_id).cast("int")
        repartitioned = (
            df.withColumn("block", round_robin_id).repartitionById(
                max(n_blocks, 1), "block"
            )
            for df in dfs
        )
        return [df.groupBy("block") for df in repartitioned]


def _factorize_sorted(sorted_values: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values of a sorted array and each element's index into them."""
    starts = np.flatnonzero(np.diff(sorted_values, prepend=-1) != 0)
    return pa.array(sorted_values[starts]), offsets_to_row_indices(
        np.append(starts, len(sorted_values))
    )


def _iter_block_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield text chunks, split so that each belongs to a single block."""
    for chunk in iter_text_chunks(batches):
        for block_id in chunk["block"].unique():
            yield chunk.filter(pc.equal(chunk["block"], block_id))


def _count_chunk_keys(
    chunk: pa.RecordBatch, encoder: StringKeyEncoder
) -> tuple[pa.Array, np.ndarray]:
    distinct_keys, codes, row_indices = encoder.encode(chunk["text"])
    return distinct_keys, np.bincount(
        codes, chunk["training"].cast(pa.float64()).to_numpy().take(row_indices)
    )


def _sum_block_values(
    texts: pa.Table,
    encoder: StringKeyEncoder,
    lookup: pa.Table,
    value_columns: list[str],
) -> Iterator[pa.Table]:
    find_indices = encoder.finder(lookup["key"].combine_chunks())
    arrays = {name: lookup[name].to_numpy() for name in value_columns}
    for chunk in iter_text_chunks(texts.to_batches()):
        distinct_keys, codes, row_indices = encoder.encode(chunk["text"])
        lookup_indices = find_indices(distinct_keys)
        sums = {
            name: np.bincount(
                row_indices, values[lookup_indices].take(codes), len(chunk)
            ).astype(float)
            for name, values in arrays.items()
        }
        yield pa.table(
            {
                "serial": chunk["serial"],
                "n_keys": np.bincount(row_indices, minlength=len(chunk)),
            }
            | sums
        )
