"""Vectorized character n-gram hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from spendtrace.llm.batches import lengths_to_offsets

# Fibonacci hashing constant: the odd integer nearest to 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)


def to_normalized_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts and the offset of each text.

    Each text is lowercased and padded with a space at both ends. Line breaks and other C0 controls become spaces.
    """
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    return np.maximum(code_points, ord(" ")), lengths_to_offsets(
        np.array([len(text) for text in padded])
    )


def hash_ngrams(
    code_points: np.ndarray, offsets: np.ndarray, lengths: Sequence[int], hash_bits: int
) -> Iterator[np.ndarray]:
    """For each n-gram length, yield the hash bin of the n-gram starting at each character.

    Bins are below `2**hash_bits`. An n-gram that would run past the end of its text gets the sentinel `2**hash_bits`.
    """
    rolling_hash = np.zeros(len(code_points), np.uint32)
    overrun_indices = np.empty(0, np.int64)
    for length in range(1, max(lengths) + 1):
        shifted = code_points[length - 1 :]
        rolling_hash[: len(shifted)] ^= shifted
        rolling_hash *= _HASH_MULTIPLIER
        if length in lengths:
            bins = rolling_hash >> np.uint32(32 - hash_bits)
            bins[overrun_indices] = 2**hash_bits
            yield bins
        overrun_indices = np.append(
            overrun_indices, np.maximum(offsets[1:] - length, offsets[:-1])
        )
