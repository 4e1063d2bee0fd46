"""Detect and collapse periodic runs (consecutively repeated word sequences), as produced by looping text generators.

A run with period q matches itself shifted by q words, forming a long diagonal at lag q in the text's dot plot. Every
qualifying run overlaps its shifted copy by at least k words, which allows a seed-and-extend search: index each
document's k-grams, treat two occurrences of the same k-gram as a seed, and extend the seed along its diagonal. The
furthest position covered at each lag is tracked so that later seeds in the same run are skipped.

Lags are processed in bands. Each band derives k from its smallest lag and includes no lag above k. Within a run, a
k-gram therefore spans a full period and recurs exactly one period later. Only consecutive occurrences need to be
paired, their lag is always the minimal period, and n identical words cost O(n log n) rather than O(n^2). No shuffle
is required.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from spendtrace.llm.batches import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    apply_chunked,
    split_words,
    get_text_buffers,
)
from spendtrace.llm.frames import pack_row, unpack_row, null_to_empty

_RUN_FIELDS = ("start", "length", "period")
_RESULT_COLUMN_TYPES = {
    "n_words": "bigint",
    "runs": f"array<struct<{', '.join(f'{name}: bigint' for name in _RUN_FIELDS)}>>",
    "n_dropped": "bigint",
    "collapsed": "string",
}
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(b"\t\n\v\f\r "))


@dataclass(frozen=True)
class PeriodicRunCriteria:
    """Thresholds for a periodic span to count as a run: at least `min_words` words and `min_repeats` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 3:
            raise ValueError(
                "a run has at least three repeats; with fewer, every lag would need an index of its own"
            )

    def overlap(self, period: int) -> int:
        """Return the minimum overlap, in words, between a run of this period and itself shifted by one period."""
        return max(self.min_words, self.min_repeats * period) - period

    def seed_width(self, min_period: int) -> int:
        """Return the overlap guaranteed for every period of at least `min_period`."""
        return min(
            map(self.overlap, range(min_period, min_period + self.min_words + 1))
        )


def find_periodic_runs(
    docs: DataFrame,
    *,
    text_column: str = "text",
    rule: PeriodicRunCriteria = PeriodicRunCriteria(),
) -> DataFrame:
    """Add `n_words`, `runs`, `n_dropped` and `collapsed` columns, replacing existing columns with those names.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal periodic span that
    satisfies `rule` at its minimal period. Runs may overlap and are listed as `(start, length, period)`, sorted by
    start and then period. `collapsed` omits every word that falls after the first period of any run, along with its
    preceding whitespace. The rest of the text is unchanged.

    Null or empty text has no runs and collapses to an empty string. Texts are never truncated. Rows are processed
    independently, so duplicates get identical results. Empty input returns an empty DataFrame.
    """
    result_type = f"struct<{', '.join(f'{name}: {data_type}' for name, data_type in _RESULT_COLUMN_TYPES.items())}>"
    result_col = apply_chunked(
        lambda texts: _findings(texts, rule), result_type, null_to_empty(text_column)
    )
    return unpack_row(
        pack_row(docs, found=result_col).select("row", "found.*"), *_RESULT_COLUMN_TYPES
    )


def collapse_periodic_runs(
    docs: DataFrame,
    *,
    text_column: str = "text",
    rule: PeriodicRunCriteria = PeriodicRunCriteria(),
) -> DataFrame:
    """Replace `text_column` with the collapsed text from `find_periodic_runs`, preserving nulls and other columns."""
    runs_df = find_periodic_runs(pack_row(docs, text=col(text_column)), rule=rule)
    collapsed_text = when(isnotnull("text"), col("collapsed"))
    return unpack_row(
        runs_df.select(
            col("row").withField(f"`{text_column}`", collapsed_text).alias("row")
        )
    )


def find_word_runs(
    words: np.ndarray, offsets: np.ndarray, rule: PeriodicRunCriteria
) -> np.ndarray:
    """Return sorted `(start, length, period)` rows for texts given as word IDs delimited by `offsets`."""
    # Prefix word IDs with the row index so that seeds and extensions cannot cross text boundaries.
    words = offsets_to_row_indices(offsets) << 32 | words
    index, runs = _RepeatedNgramIndex(words), []
    min_lag = 1
    max_text_length = np.diff(offsets).max(initial=0)
    while (
        len(index.places)
        and min_lag + (width := rule.seed_width(min_lag)) <= max_text_length
    ):
        index.widen(width)
        spans = _extend_seeds(words, *index.seeds(min_lag))
        runs += [
            (start, length, lag)
            for start, length, lag in spans
            if length - lag >= rule.overlap(lag)
        ]
        min_lag = width + 1
    return np.array(sorted(runs), np.int64).reshape(-1, len(_RUN_FIELDS))


class _RepeatedNgramIndex:
    """Index of the positions (`places`) of all repeated k-grams, sorted by k-gram ID and then position.

    Equal k-grams share an ID. A longer k-gram's ID is derived from the IDs of the two shorter ones that cover it
    (prefix doubling), which rules out hash collisions. A position is pruned permanently once its k-gram is unique.
    """

    def __init__(self, words: np.ndarray):
        self._width = 1
        self._size = len(words)
        self._enter(np.arange(len(words)), words)

    def widen(self, width: int) -> None:
        while self._width < width:
            step = min(self._width, width - self._width)
            ngram_ids = np.full(self._size, -1)
            ngram_ids[self.places] = self._names
            positions = np.flatnonzero(
                (ngram_ids[:-step] >= 0) & (ngram_ids[step:] >= 0)
            )
            self._enter(
                positions, ngram_ids[positions] << 32 | ngram_ids[positions + step]
            )
            self._width += step

    def seeds(self, min_lag: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted positions whose k-gram next occurs `min_lag` to k words later, and their lags."""
        lags = np.diff(self.places)
        seed_indices = np.flatnonzero(
            (np.diff(self._names) == 0) & (lags >= min_lag) & (lags <= self._width)
        )
        seed_indices = seed_indices[np.argsort(self.places[seed_indices])]
        return self.places[seed_indices], lags[seed_indices]

    def _enter(self, places: np.ndarray, ngrams: np.ndarray) -> None:
        ngram_ids = (
            pa.array(ngrams).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        entries = np.sort(ngram_ids[is_repeated] << 32 | places[is_repeated])
        self._names, self.places = entries >> 32, entries & 0xFFFFFFFF


def _extend_seeds(
    words: np.ndarray, places: np.ndarray, lags: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Yield each seeded maximal span once. A span's first word is itself a seed, so only extend to the right."""
    covered_end_by_lag: dict[int, int] = {}
    for position, lag in zip(places.tolist(), lags.tolist()):
        if position >= covered_end_by_lag.get(lag, 0):
            covered_end_by_lag[lag] = end = _diagonal_end(words, position, lag)
            yield position, end + lag - position, lag


def _diagonal_end(words: np.ndarray, place: int, lag: int) -> int:
    """Return the first position at or after `place` whose word does not recur `lag` words later."""
    limit, stride = len(words) - lag, 256
    while place < limit:
        stop = min(place + stride, limit)
        mismatches = np.flatnonzero(
            words[place:stop] != words[place + lag : stop + lag]
        )
        if len(mismatches):
            return place + int(mismatches[0])
        place, stride = stop, 2 * stride
    return limit


def _findings(texts: pa.Array, rule: PeriodicRunCriteria) -> pa.StructArray:
    words, offsets = split_words(texts)
    starts, lengths, periods = find_word_runs(
        words.dictionary_encode().indices.to_numpy(), offsets, rule
    ).T
    run_offsets = np.searchsorted(starts, offsets)
    runs = pa.StructArray.from_arrays(
        [starts - offsets[offsets_to_row_indices(run_offsets)], lengths, periods],
        _RUN_FIELDS,
    )
    drop_mask = np.zeros(len(words), bool)
    for start, end in zip(starts + periods, starts + lengths):
        drop_mask[start:end] = True
    n_dropped = np.diff(lengths_to_offsets(drop_mask)[offsets])
    columns = [
        np.diff(offsets),
        to_list_array(run_offsets, runs),
        n_dropped,
        _remove_words(texts, drop_mask),
    ]
    return pa.StructArray.from_arrays(columns, list(_RESULT_COLUMN_TYPES))


def _remove_words(texts: pa.Array, drop_mask: np.ndarray) -> pa.StringArray:
    """Remove the masked words and their preceding whitespace. The first word of a text must not be masked."""
    content, offsets = get_text_buffers(texts)
    in_word = _IS_WORD_BYTE[content]
    continues_word = np.append(in_word, False)
    continues_word[offsets] = False
    word_ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    drop_byte_mask = np.repeat(
        np.append(drop_mask, False), np.diff(word_ends, prepend=0, append=len(content))
    )
    return to_binary_array(
        offsets - np.searchsorted(np.flatnonzero(drop_byte_mask), offsets),
        content[~drop_byte_mask],
    ).view(pa.string())
