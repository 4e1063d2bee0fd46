"""ProbMinHash signatures of weighted word shingles, and the probability Jaccard similarity that they estimate.

Implements Ertl's method ("ProbMinHash", 2020). Each shingle generates arrivals from a Poisson process with rate equal
to its weight. Each arrival is assigned to a random signature slot, and each slot keeps the shingle with the earliest
arrival. All randomness is seeded by the shingle's hash, so the probability that two texts match in a slot is exactly
their probability Jaccard similarity. A shingle is pruned once its arrival time can no longer improve any slot of its
text, which for most shingles happens on the first arrival.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendtrace.llm.batches import (
    lengths_to_offsets,
    offsets_to_row_indices,
    split_words,
    hash_strings,
)

_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Khmer}\p{Lao}\p{Myanmar}\p{Thai}\p{Tibetan}]"
)
# Bit width of a shingle hash. The remaining high bits of a uint64 hold the text's row index.
_SHINGLE_BITS = 48
# The increment and the multipliers of the SplitMix64 generator.
_GAMMA, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


@dataclass(frozen=True)
class Shingles:
    """Sorted, distinct shingle `hashes` and their counts (`weights`) for each text, delimited by `offsets`."""

    offsets: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray

    def of(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        text_slice = slice(self.offsets[text_index], self.offsets[text_index + 1])
        return self.hashes[text_slice], self.weights[text_slice]


def extract_word_shingles(texts: pa.Array, size: int) -> Shingles:
    """Extract shingles of `size` lowercased words. A shorter or empty text yields a single shingle.

    Words are split on whitespace. In scripts written without spaces, each character is treated as a word.
    """
    words, offsets = split_words(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    )
    encoded = words.dictionary_encode()
    word_hashes = hash_strings(pc.utf8_lower(encoded.dictionary))
    pad_lengths = np.maximum(size - np.diff(offsets), 0)
    padded = np.insert(
        word_hashes[encoded.indices.to_numpy()], np.repeat(offsets[1:], pad_lengths), 0
    )

    rolling_hashes = np.zeros(len(padded) - size + 1, np.uint64)
    for position in range(size):
        rolling_hashes = (
            rolling_hashes * _GAMMA + padded[position : position + len(rolling_hashes)]
        )
    rows = offsets_to_row_indices(
        lengths_to_offsets(np.diff(offsets) + pad_lengths - size + 1)
    )
    shingle_hashes = rolling_hashes[np.arange(len(rows)) + rows * (size - 1)]
    entries = (
        rows.astype(np.uint64) << _SHINGLE_BITS
        | _mix_hash_bits(shingle_hashes) >> 64 - _SHINGLE_BITS
    )
    entries, counts = np.unique(entries, return_counts=True)
    starts = np.searchsorted(
        entries >> _SHINGLE_BITS, np.arange(len(texts) + 1, dtype=np.uint64)
    )
    return Shingles(starts, entries & 2**_SHINGLE_BITS - 1, counts)


def compute_signatures(shingles: Shingles, num_slots: int) -> np.ndarray:
    """Return one signature per text, where each slot holds the hash of the shingle with the earliest arrival."""
    rows = offsets_to_row_indices(shingles.offsets)
    hashes = shingles.hashes
    weights = shingles.weights
    min_times = np.full((len(shingles.offsets) - 1) * num_slots, np.inf)
    signatures = np.zeros(len(min_times), np.uint64)
    last_times = np.zeros(len(hashes))
    num_arrivals = 0
    while len(hashes):
        # Short texts have few shingles and need many arrivals from each, so grow the batch size geometrically.
        batch_size = max(num_arrivals // 2, 1)
        random_bits = _mix_hash_bits(
            hashes[:, None]
            + _GAMMA
            * np.arange(
                num_arrivals + 1, num_arrivals + batch_size + 1, dtype=np.uint64
            )
        )
        random_uint32 = random_bits.view(np.uint32)
        wait_times = -np.log((random_uint32[:, 0::2] + 0.5) / 2**32)
        times = last_times[:, None] + np.cumsum(wait_times, axis=1) / weights[:, None]
        slot_indices = (
            rows[:, None] * num_slots
            + (random_uint32[:, 1::2].astype(np.int64) * num_slots >> 32)
        ).ravel()
        np.minimum.at(min_times, slot_indices, times.ravel())
        min_indices = np.flatnonzero(min_times[slot_indices] == times.ravel())
        signatures[slot_indices[min_indices]] = hashes[min_indices // batch_size]
        active = np.flatnonzero(
            times[:, -1] < min_times.reshape(-1, num_slots).max(axis=1)[rows]
        )
        rows = rows[active]
        hashes = hashes[active]
        weights = weights[active]
        last_times = times[active, -1]
        num_arrivals += batch_size
    return signatures.reshape(-1, num_slots)


def compute_parity_bitmaps(shingles: Shingles, bitmap_words: int) -> np.ndarray:
    """Return each text's total shingle weight followed by a parity bitmap of `bitmap_words` 64-bit words.

    Each distinct shingle toggles one bit.
    """
    bitmaps = np.zeros((len(shingles.offsets) - 1, 1 + bitmap_words), np.uint64)
    bitmaps[:, 0] = np.add.reduceat(shingles.weights, shingles.offsets[:-1])
    flat_indices = (
        offsets_to_row_indices(shingles.offsets) * (1 + bitmap_words)
        + 1
        + (shingles.hashes >> 6).view(np.int64) % bitmap_words
    )
    np.bitwise_xor.at(
        bitmaps.ravel(), flat_indices, np.uint64(1) << (shingles.hashes & 63)
    )
    return bitmaps


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute the probability Jaccard similarity of two texts, each given as `(hashes, weights)`.

    This is the sum over shared shingles i of `1 / sum_j max(x_j / x_i, y_j / y_i)`, which reduces to ordinary Jaccard
    similarity when no shingle repeats. With shingles sorted by `x / y`, the maximum is the second term up to i and
    the first term after it, so all inner sums can be computed from prefix sums.
    """
    _, left_indices, right_indices = np.intersect1d(
        left[0], right[0], assume_unique=True, return_indices=True
    )
    order = np.argsort(left[1][left_indices] / right[1][right_indices])
    x = left[1][left_indices[order]]
    y = right[1][right_indices[order]]
    x_suffix_sum = left[1].sum() - np.cumsum(x)
    y_prefix_sum = right[1].sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _FIRST_MIX
    values = (values ^ values >> 27) * _SECOND_MIX
    return values ^ values >> 31
