"""Helpers for running NumPy and Arrow kernels over a text column in chunks of a few megabytes."""

from __future__ import annotations

import gc
import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

CHUNK_SIZE = 2**21
CHUNK_ROWS = 2**12
# Fibonacci hashing constant: the odd number nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def broadcast_model[Model](spark: SparkSession, model: Model) -> Broadcast[Model]:
    """Broadcast an object with its class definition. Python workers reuse the object and its caches across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Serialize with cloudpickle. Broadcasts use plain `pickle`, which would need this package on the executors."""

    def __init__(self, model: object):
        self._model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._model),)


def apply_chunked(
    kernel: Callable[[pa.Array], pa.Array], result_type: str, values: Column
) -> Column:
    """Apply a kernel to a string or array column in chunks, returning one result per row. Values must not be null."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (
            kernel(batch[row_slice])
            for batch in batches
            for row_slice in chunk_slices(batch)
        )
        release_memory()

    # Mark the UDF nondeterministic, or Spark evaluates it a second time when filtering on its result.
    return arrow_udf(run, result_type).asNondeterministic()(values)


def chunk_slices(
    values: pa.Array, chunk_size: int = CHUNK_SIZE, max_rows: int = CHUNK_ROWS
) -> list[slice]:
    """Return slices of at most `max_rows` rows that exceed `chunk_size` bytes or elements by less than their last row."""
    size_boundaries = (
        np.flatnonzero(np.diff(get_offsets(values)[:-1] // chunk_size)) + 1
    )
    boundaries = sorted(
        {*size_boundaries.tolist(), *range(0, len(values), max_rows), len(values)}
    )
    return [slice(start, end) for start, end in pairwise(boundaries)]


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int = CHUNK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the size of their `text` column."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"], chunk_size):
            yield batch[row_slice]
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS, since Spark keeps idle Python workers alive alongside active ones."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the start offset of each string or list in the flattened data, followed by the final end offset."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return lengths_to_offsets(length_fn(values).to_numpy())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of the lengths, with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated UTF-8 bytes, and their offsets."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary_array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flattened values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from offsets and a byte buffer."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the flattened non-empty words and each text's offset into them."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
    is_non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(is_non_empty),
        lengths_to_offsets(is_non_empty)[get_offsets(tokens)],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, stable across machines. Each costs a Python call, so deduplicate first."""
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def followed_by(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Combine prefix hashes (`earlier`) with last-element hashes (`later`) into hashes of the full sequences."""
    mixed = ((earlier << 23 | earlier >> 41) ^ later) * _HASH_MULTIPLIER
    return mixed ^ mixed >> 32


def split_texts_at(
    data: np.ndarray, offsets: np.ndarray, positions: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split the output of `get_text_buffers` at text boundaries and at the given byte positions.

    Returns the resulting strings and each text's offset into them.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(boundaries, data).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


def places_among(known: pa.Array, distinct: pa.Array) -> np.ndarray:
    """Return the index of each `distinct` value in the much larger `known` array, or -1 if it is not found."""
    # Arrow builds its hash table on the second argument, so pass the smaller array there.
    matches = pc.index_in(known, distinct)
    indices = np.full(len(distinct), -1)
    indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
        matches.is_valid()
    ).to_numpy()
    return indices
