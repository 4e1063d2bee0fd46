"""Per-word cache of token ids, which avoids re-encoding the frequent words that make up most of a corpus."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from spendtrace.llm.batches import to_list_array, get_offsets, places_among

MAX_CACHE_BYTES = 2**26


class TokenCache:
    """Cache that calls `encode` only for uncached words. It is cleared entirely once it exceeds `max_bytes`."""

    def __init__(
        self,
        encode: Callable[[pa.StringArray], pa.ListArray],
        max_bytes: int = MAX_CACHE_BYTES,
    ):
        self._encode = encode
        self._max_bytes = max_bytes
        self._forget()

    def joined_ids(self, words: pa.StringArray, offsets: np.ndarray) -> pa.ListArray:
        """Return the concatenated token ids of the words between each pair of consecutive offsets."""
        dict_encoded = words.dictionary_encode()
        cache_indices = self._entries(dict_encoded.dictionary)
        token_ids = self._ids.take(cache_indices[dict_encoded.indices.to_numpy()])
        return to_list_array(get_offsets(token_ids)[offsets], token_ids.values)

    def _entries(self, distinct_words: pa.StringArray) -> np.ndarray:
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        cache_indices = places_among(self._words, distinct_words)
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = distinct_words.take(misses)
            self._ids = pa.concat_arrays(
                [self._ids, self._encode(new_words).cast(self._ids.type)]
            )
            self._words = pa.concat_arrays([self._words, new_words])
        return cache_indices

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
