"""Count frequent phrases with the stripes pattern (Lin and Dyer, "Data-intensive text processing", 2010).

A stripe is a prefix plus a map from each following word to its count. Tasks build stripes for their own partitions,
which are then shuffled by prefix and summed elementwise. A merged stripe provides the prefix's total count, its
frequent extensions and the count of its most frequent extension.

Each pass over the texts extends the prefixes by one word. A phrase can only be frequent if it is also frequent without
its first or last word, so a Bloom filter built from the previous pass prunes nearly all rare phrases before the
shuffle. To mitigate skew, the stripe of a hot prefix is split into segments by the next word. Hashes are used only for
filtering and partitioning, so all counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, octet_length

from spendtrace.llm.batches import (
    split_texts_at,
    followed_by,
    to_list_array,
    lengths_to_offsets,
    get_offsets,
    offsets_to_row_indices,
    broadcast_model,
    split_words,
    hash_strings,
    get_text_buffers,
    iter_text_chunks,
)
from spendtrace.llm.frames import materialize_compact
from spendtrace.operators.joins import union_by_name
from spendtrace.session import get_shuffle_partitions

# Flush threshold for the map-side combine, in buffered prefixes and words.
COMBINED_ENTRIES = 2**20
# Bytes of input text per bundle. Stripes are shuffled in bundles, and each bundle is merged in a single call.
BUNDLE_BYTES = 2**22
BLOOM_FILTER_BYTES = 2**27
# Phrases never span these characters.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"

_IS_DELIMITER = np.isin(np.arange(256), list(PHRASE_DELIMITERS))
_NORMALIZATION_TABLE = np.where(
    _IS_DELIMITER, ord(" "), list(bytes(range(256)).lower())
).astype(np.uint8)
# Each phrase sets three bits in one 64-bit Bloom filter word. These shifts select the bits and word from its hash.
_BIT_SHIFTS, _WORD_SHIFT = (0, 6, 12), 18
_PHRASES_PER_WORD = 4
_SEGMENTS_PER_TASK = 4
_BUNDLE_SCHEMA = (
    "bundle long, langs array<string>, lang_stripes array<int>, "
    "words string, totals array<long>, sizes array<int>, counts array<long>"
)
_MERGED_STRIPE_SCHEMA = "lang string, prefix string, total long, extensions map<string, long>, extended_keys array<long>"


def count_stripes(
    texts: DataFrame,
    max_words: int,
    min_count: int,
    filter_bytes: int = BLOOM_FILTER_BYTES,
) -> DataFrame:
    """Compute `(lang, prefix, total, extensions)` from a `(lang, text)` DataFrame with no nulls.

    Texts are ASCII-lowercased, split at `PHRASE_DELIMITERS` and tokenized on spaces and tabs. The prefixes are all
    phrases shorter than `max_words` that occur at least `min_count` times in a language, plus the empty phrase, which
    precedes every word. `extensions` holds the counts of words that follow the prefix at least `min_count` times.
    A prefix may span several rows: their totals sum to its count, and each extension appears in exactly one of them.

    Args:
        filter_bytes: Maximum size of the broadcast Bloom filter, which needs two bytes per frequent phrase. A lower
            limit lets more rare phrases into the shuffle but does not change the result.
    """
    num_bundles = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // BUNDLE_BYTES + 1
    pass_results = [_run_counting_pass(texts, _EmptyPrefix(num_bundles), min_count)]
    while len(pass_results) < max_words:
        prefixes = _FrequentPrefixes.after(
            pass_results[-1], len(pass_results), num_bundles, filter_bytes
        )
        pass_results.append(_run_counting_pass(texts, prefixes, min_count))
    return union_by_name(*pass_results).drop("extended_keys")


@dataclass(frozen=True)
class _EmptyPrefix:
    """Prefix set for the first pass, where each language has a single stripe covering its whole vocabulary."""

    bundles: int
    width = 0

    def admit(self, keys: np.ndarray) -> np.ndarray:
        return np.ones(len(keys), bool)

    def segments(self, keys: np.ndarray) -> np.ndarray:
        return np.full(len(keys), self.bundles, np.uint64)


@dataclass(frozen=True)
class _FrequentPrefixes:
    """Bloom filter of the frequent phrases of `width` words, plus the number of segments for each hot key."""

    bundles: int
    width: int
    bloom: np.ndarray
    hot_keys: np.ndarray
    hot_segments: np.ndarray

    @classmethod
    def after(
        cls, stripes: DataFrame, width: int, num_bundles: int, filter_bytes: int
    ) -> _FrequentPrefixes:
        phrases = stripes.selectExpr(
            "inline(arrays_zip(extended_keys, map_values(extensions))) AS (key, uses)"
        )
        num_phrases, total_count = phrases.agg(
            count("*"), expr("coalesce(sum(uses), 0)")
        ).first()
        bloom = np.zeros(
            min(num_phrases // _PHRASES_PER_WORD, filter_bytes // 8) + 1, np.int64
        )
        mask = " | ".join(
            f"shiftleft(1L, int(key >>> {shift} & 63))" for shift in _BIT_SHIFTS
        )
        bloom_words = phrases.groupBy(
            expr(f"(key >>> {_WORD_SHIFT}) % {len(bloom)}")
        ).agg(expr(f"bit_or({mask})"))
        indices, bits = (column.to_numpy() for column in bloom_words.toArrow())
        bloom[indices] = bits
        # Fewer than `target_segments` prefixes can exceed the segment size, which bounds the collect to the driver.
        target_segments = min(
            num_bundles,
            get_shuffle_partitions(stripes.sparkSession) * _SEGMENTS_PER_TASK,
        )
        segment_size = total_count // target_segments + 1
        hot_prefixes = phrases.filter(col("uses") > segment_size).select(
            "key", ceil(col("uses") / segment_size)
        )
        hot_arrays = (
            column.to_numpy().view(np.uint64) for column in hot_prefixes.toArrow()
        )
        return cls(num_bundles, width, bloom.view(np.uint64), *hot_arrays)

    def admit(self, keys: np.ndarray) -> np.ndarray:
        bloom_words = self.bloom[
            ((keys >> _WORD_SHIFT) % len(self.bloom)).view(np.int64)
        ]
        return np.logical_and.reduce(
            [
                (bloom_words >> (keys >> shift & 63) & 1).astype(bool)
                for shift in _BIT_SHIFTS
            ]
        )

    def segments(self, keys: np.ndarray) -> np.ndarray:
        return (
            pa.array(self.hot_segments)
            .take(pc.index_in(keys, pa.array(self.hot_keys)))
            .fill_null(1)
            .to_numpy()
        )


type _Prefixes = _EmptyPrefix | _FrequentPrefixes


def _run_counting_pass(
    texts: DataFrame, prefixes: _Prefixes, min_count: int
) -> DataFrame:
    """Return the merged stripes for `prefixes`, with the hash of each frequent extension in `extended_keys`."""
    prefixes_bc = broadcast_model(texts.sparkSession, prefixes)

    def build_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            _pack_bundles,
            _combine_stripe_batches(
                _build_stripes(chunk, prefixes_bc.value)
                for chunk in iter_text_chunks(batches)
            ),
        )

    def merge_bundle(bundle: pa.Table) -> pa.Table:
        stripes = _sum_stripes(
            _unpack_bundles(
                pa.concat_batches(bundle.to_batches()), prefixes_bc.value.width
            )
        )
        return pa.table(_filter_frequent(stripes, prefixes_bc.value, min_count))

    merged = materialize_compact(
        texts.mapInArrow(build_bundles, _BUNDLE_SCHEMA)
        .groupBy("bundle")
        .applyInArrow(merge_bundle, _MERGED_STRIPE_SCHEMA),
        "stripes",
    )
    prefixes_bc.destroy()
    return merged


def _build_stripes(chunk: pa.RecordBatch, prefixes: _Prefixes) -> pa.RecordBatch:
    """Build the stripes for a chunk of texts. Each prefix is keyed by a hash of its language and words."""
    vocabulary, word_ids, fragment_ids, row_indices = _tokenize_texts(chunk["text"])
    word_hashes = hash_strings(vocabulary)
    langs = chunk["lang"].dictionary_encode()
    word_langs = langs.indices.to_numpy()[row_indices]
    width = prefixes.width
    last_word_offset = max(width - 1, 0)

    starts = np.flatnonzero(
        fragment_ids[last_word_offset:]
        == fragment_ids[: max(len(word_ids) - last_word_offset, 0)]
    )
    keys = hash_strings(langs.dictionary)[word_langs[starts]]
    for offset in range(width):
        keys = followed_by(keys, word_hashes[word_ids[starts + offset]])
    is_candidate = prefixes.admit(keys)
    starts = starts[is_candidate]
    keys = keys[is_candidate]

    # Count the next word only if the phrase ending in it may also be frequent. Otherwise only the total is incremented.
    is_extendable = (np.diff(starts, append=-1) == 1) & (
        np.diff(fragment_ids[starts], append=-1) == 0
    ) | (width == 0)
    next_word_ids = word_ids[starts[is_extendable] + width]
    segments = np.zeros(len(starts), np.uint64)
    segments[is_extendable] = word_hashes[next_word_ids] % prefixes.segments(
        keys[is_extendable]
    )

    stripe_ids = _factorize_pairs(word_langs[starts], segments.view(np.int64))
    for offset in range(width):
        stripe_ids = _factorize_pairs(stripe_ids, word_ids[starts + offset])
    representatives = _representative_indices(stripe_ids)
    entries, counts = np.unique(
        stripe_ids[is_extendable] << 32 | next_word_ids, return_counts=True
    )
    prefix_words = vocabulary.take(
        word_ids[(starts[representatives, None] + np.arange(width)).ravel()]
    )
    prefix_columns = {
        "lang": langs.dictionary.take(word_langs[starts[representatives]]),
        "prefix": pc.binary_join(
            to_list_array(np.arange(len(representatives) + 1) * width, prefix_words),
            " ",
        ),
        "bundle": (
            (keys[representatives] % prefixes.bundles + segments[representatives])
            % prefixes.bundles
        ).view(np.int64),
        "total": np.bincount(stripe_ids),
    }
    return pa.record_batch(
        prefix_columns
        | _build_count_columns(entries, counts, len(representatives), vocabulary)
    )


def _tokenize_texts(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary and, for each token, its word id, delimited fragment index and row index."""
    content, offsets = get_text_buffers(texts)
    fragments, fragment_offsets = split_texts_at(
        _NORMALIZATION_TABLE[content], offsets, np.flatnonzero(_IS_DELIMITER[content])
    )
    words, word_offsets = split_words(fragments)
    encoded = words.dictionary_encode()
    fragment_ids = offsets_to_row_indices(word_offsets)
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        fragment_ids,
        offsets_to_row_indices(fragment_offsets)[fragment_ids],
    )


def _combine_stripe_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for stripes in batches:
        buffer.append(stripes)
        if (
            sum(len(batch) + len(batch["words"].values) for batch in buffer)
            >= COMBINED_ENTRIES
        ):
            yield _sum_stripes(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _sum_stripes(pa.concat_batches(buffer))


def _pack_bundles(stripes: pa.RecordBatch) -> pa.RecordBatch:
    """Pack stripes into one row per bundle, since per-row overhead would dominate with one row per stripe.

    `lang_stripes` holds the number of consecutive stripes for each entry of `langs`. `words` is a single string with
    each stripe's prefix followed by its next words, and `sizes` holds the number of next words per stripe.
    """
    group_keys = stripes["bundle"].to_numpy() << 32 | _dictionary_codes(stripes["lang"])
    stripes, (group_keys, group_sizes) = stripes.take(
        np.argsort(group_keys)
    ), np.unique(group_keys, return_counts=True)
    bundle_ids, group_counts = np.unique(group_keys >> 32, return_counts=True)
    group_offsets = lengths_to_offsets(group_sizes)
    bundle_group_offsets = lengths_to_offsets(group_counts)
    stripe_offsets = group_offsets[bundle_group_offsets]
    entry_offsets = get_offsets(stripes["words"])
    serialized = pc.binary_join_element_wise(
        stripes["prefix"], pc.binary_join(stripes["words"], " "), " "
    )
    columns = {
        "bundle": bundle_ids,
        "langs": to_list_array(
            bundle_group_offsets, stripes["lang"].take(group_offsets[:-1])
        ),
        "lang_stripes": to_list_array(
            bundle_group_offsets, group_sizes.astype(np.int32)
        ),
        "words": pc.binary_join(to_list_array(stripe_offsets, serialized), " "),
        "totals": to_list_array(stripe_offsets, stripes["total"]),
        "sizes": to_list_array(stripe_offsets, np.diff(entry_offsets).astype(np.int32)),
        "counts": to_list_array(
            entry_offsets[stripe_offsets], stripes["counts"].flatten()
        ),
    }
    return pa.record_batch(columns)


def _unpack_bundles(bundles: pa.RecordBatch, width: int) -> pa.RecordBatch:
    words = split_words(bundles["words"])[0]
    entry_offsets = lengths_to_offsets(bundles["sizes"].flatten().to_numpy())
    in_prefix = np.insert(
        np.zeros(entry_offsets[-1], bool), np.repeat(entry_offsets[:-1], width), True
    )
    columns = {
        "bundle": bundles["bundle"].take(
            offsets_to_row_indices(get_offsets(bundles["sizes"]))
        ),
        "lang": bundles["langs"]
        .flatten()
        .take(
            offsets_to_row_indices(
                lengths_to_offsets(bundles["lang_stripes"].flatten().to_numpy())
            )
        ),
        "prefix": pc.binary_join(
            to_list_array(
                np.arange(len(entry_offsets)) * width, words.filter(in_prefix)
            ),
            " ",
        ),
        "total": bundles["totals"].flatten(),
        "words": to_list_array(entry_offsets, words.filter(~in_prefix)),
        "counts": to_list_array(entry_offsets, bundles["counts"].flatten()),
    }
    return pa.record_batch(columns)


def _sum_stripes(partials: pa.RecordBatch) -> pa.RecordBatch:
    """Sum partial stripes elementwise, grouped by language, prefix and bundle."""
    stripe_ids = reduce(
        _factorize_pairs,
        (_dictionary_codes(partials[name]) for name in ("lang", "prefix", "bundle")),
    )
    encoded = partials["words"].flatten().dictionary_encode()
    representatives = _representative_indices(stripe_ids)
    entry_keys = (
        stripe_ids[offsets_to_row_indices(get_offsets(partials["words"]))] << 32
        | encoded.indices.to_numpy()
    )
    entries, group_ids = np.unique(entry_keys, return_inverse=True)
    count_columns = _build_count_columns(
        entries,
        _sum_by_group(group_ids, partials["counts"].flatten()),
        len(representatives),
        encoded.dictionary,
    )
    prefix_rows = partials.drop_columns(list(count_columns)).take(representatives)
    return _with_columns(
        prefix_rows, total=_sum_by_group(stripe_ids, partials["total"]), **count_columns
    ).select(partials.column_names)


def _filter_frequent(
    stripes: pa.RecordBatch, prefixes: _Prefixes, min_count: int
) -> pa.RecordBatch:
    """Drop rare extensions from merged stripes, along with rare prefixes that were Bloom filter false positives."""
    prefix_hashes = hash_strings(split_words(stripes["prefix"])[0]).reshape(
        len(stripes), prefixes.width
    )
    keys = reduce(followed_by, prefix_hashes.T, hash_strings(stripes["lang"]))
    counts = stripes["counts"].flatten().to_numpy()
    is_frequent = counts >= min_count
    offsets = lengths_to_offsets(is_frequent)[get_offsets(stripes["words"])]
    words = stripes["words"].flatten().filter(is_frequent)
    pruned = _with_columns(
        stripes.select(["lang", "prefix", "total"]),
        extensions=pa.MapArray.from_arrays(
            offsets.astype(np.int32), words, counts[is_frequent]
        ),
        extended_keys=to_list_array(
            offsets,
            followed_by(
                keys[offsets_to_row_indices(offsets)], hash_strings(words)
            ).view(np.int64),
        ),
    )
    return pruned.filter(
        (stripes["total"].to_numpy() >= min_count) | (prefixes.segments(keys) > 1)
    )


def _with_columns(
    batch: pa.RecordBatch, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.column_names, batch.columns)) | columns)


def _dictionary_codes(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign a dense, zero-based id to each distinct `(first, second)` pair. Both values must fit in 32 bits."""
    return _dictionary_codes(pa.array(first.astype(np.int64) << 32 | second))


def _representative_indices(group_ids: np.ndarray) -> np.ndarray:
    """Return the index of one member of each group."""
    indices = np.empty(group_ids.max(initial=-1) + 1, np.int64)
    indices[group_ids] = np.arange(len(group_ids))
    return indices


def _sum_by_group(group_ids: np.ndarray, values: pa.Array) -> np.ndarray:
    sums = np.zeros(group_ids.max(initial=-1) + 1, np.int64)
    np.add.at(sums, group_ids, values.to_numpy())
    return sums


def _build_count_columns(
    entries: np.ndarray, counts: np.ndarray, stripes: int, vocabulary: pa.Array
) -> dict[str, pa.ListArray]:
    """Build the `words` and `counts` columns from sorted entries packed as `stripe_id << 32 | word_id`."""
    offsets = np.searchsorted(entries, np.arange(stripes + 1) << 32)
    return {
        "words": to_list_array(offsets, vocabulary.take(entries & 0xFFFFFFFF)),
        "counts": to_list_array(offsets, counts),
    }
