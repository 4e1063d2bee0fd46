"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

Texts are normalized to lowercase words separated by single spaces. A passage matches when it repeats a *window* of
consecutive words from a benchmark item. The automaton stores each item once, split into anchors of half a window.
Every window contains a complete anchor, so the few windows around an anchor match are looked up by fingerprint,
regardless of how many items share the anchor. This uses a tenth of the memory needed to store the overlapping windows.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_union,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    greatest,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from spendtrace.llm.batches import apply_chunked, broadcast_model
from spendtrace.llm.frames import (
    pack_row,
    materialize_compact,
    unpack_row,
    null_to_empty,
)

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5
AUTOMATON_BYTES = 2**25

# Words consist of digits, letters and non-ASCII bytes. Any other byte is normalized to a space.
_WORD_BYTES = {*(string.ascii_letters + string.digits).encode(), *range(128, 256)}
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()
_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_SPANS_TYPE = f"array<struct<{', '.join(f'{name}: int' for name in _SPAN_FIELDS)}>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text_column: str = "text",
    item_column: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `spans`, `item_ids` and `contaminated` columns to `docs`.

    A word is a hit if it falls within a matching window. An item shorter than `window` is treated as a single window,
    and an item with no words or null text matches nothing. `spans` lists the runs of hit words, as word indices and as
    character offsets into the original text, both zero-based and end-exclusive. `item_ids` lists the distinct matched
    items as sorted strings; an item with a null id produces hits but is not listed. A null or empty document has no
    words and is clean. Duplicate documents get the same result, and duplicate items count once. Texts are not
    truncated, existing columns of the same name are replaced, and empty `docs` gives empty output.

    Args:
        item_texts: The benchmark's text columns, such as question and answer. Windows do not cross columns.
        threshold_percent: Minimum percentage of hit words for a document with any hits to be flagged as contaminated.
        automaton_bytes: Approximate limit on the benchmark text broadcast at once. The automaton needs about 50 times
            as much memory in each Python worker. A larger benchmark is split into shards, each costing one scan.
    """
    scanned, scanner = pack_row(docs), None
    for items in _split_benchmark(benchmark, item_column, item_texts, automaton_bytes):
        previous_scanner = scanner
        scanner = broadcast_model(
            docs.sparkSession, _ContaminationScanner(items, window)
        )
        findings = _scan(scanner, null_to_empty(col("row")[text_column]))
        if previous_scanner:
            scanned = (
                materialize_compact(scanned, "scanned")
                .withColumn("more", findings)
                .select("row", _merge_findings())
            )
            previous_scanner.destroy()
        else:
            scanned = scanned.withColumn("found", findings)
    n_hit = aggregate(
        "found.spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    flagged = scanned.select("row", "found.*", n_hit.alias("n_hit")).withColumn(
        "contaminated",
        expr(f"n_hit > 0 AND 100 * n_hit >= {threshold_percent} * n_words"),
    )
    return unpack_row(flagged, "n_words", "n_hit", "spans", "item_ids", "contaminated")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, text_column: str = "text", **options
) -> DataFrame:
    """Drop the rows that `find_contamination` flags with the same options, and return the rest unchanged."""
    flagged = find_contamination(
        pack_row(docs, text=col(text_column)), benchmark, **options
    )
    return unpack_row(flagged.filter("NOT contaminated"))


def _split_benchmark(
    benchmark: DataFrame, item_column: str, item_texts: Sequence[str], shard_bytes: int
) -> Iterator[list[tuple[str | None, str]]]:
    """Yield the benchmark's `(item id, text)` pairs in shards of about `shard_bytes`. Always yields at least one."""
    exploded = benchmark.select(
        col(item_column).cast("string"), explode(array(*item_texts))
    )
    items = exploded.toDF("item_id", "text").filter("text <> ''").distinct()
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_shards = math.ceil((total_bytes or 1) / shard_bytes)
    for shard in range(n_shards):
        yield [
            tuple(item)
            for item in items.filter(
                f"pmod(xxhash64(item_id, text), {n_shards}) = {shard}"
            ).collect()
        ]


def _scan(scanner: Broadcast[_ContaminationScanner], text: Column) -> Column:
    result_type = (
        f"struct<n_words: bigint, spans: {_SPANS_TYPE}, item_ids: array<string>>"
    )
    return apply_chunked(lambda texts: scanner.value.scan(texts), result_type, text)


def _merge_findings() -> Column:
    """Combine the `found` and `more` structs, merging overlapping or adjacent spans."""

    def merge_span(spans: Column, span: Column) -> Column:
        last = try_element_at(spans, lit(-1))
        extended = last.withField("end_word", greatest(last.end_word, span.end_word))
        extended = extended.withField("end", greatest(last.end, span.end))
        merged = array_append(F.slice(spans, 1, size(spans) - 1), extended)
        return when(span.first_word <= last.end_word, merged).otherwise(
            array_append(spans, span)
        )

    return struct(
        col("found.n_words"),
        aggregate(
            sort_array(concat("found.spans", "more.spans")),
            array().cast(_SPANS_TYPE),
            merge_span,
        ).alias("spans"),
        sort_array(array_union("found.item_ids", "more.item_ids")).alias("item_ids"),
    ).alias("found")


class _ContaminationScanner:
    """Scans texts for benchmark items. It is serialized as the items and builds its automaton once per Python worker."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self._items = items
        self._window = window
        self._anchor = window - window // 2

    def scan(self, texts: pa.Array) -> pa.StructArray:
        span_type = pa.struct([(name, pa.int32()) for name in _SPAN_FIELDS])
        result_type = pa.struct(
            {
                "n_words": pa.int64(),
                "spans": pa.list_(span_type),
                "item_ids": pa.list_(pa.string()),
            }
        )
        return pa.array(
            [self._findings(text) for text in texts.cast(pa.binary()).to_pylist()],
            result_type,
        )

    def _item_words(self) -> Iterator[list[bytes]]:
        return (
            text.encode().translate(_NORMALIZATION_TABLE).split()
            for _, text in self._items
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """The automaton mapping each anchor to its word count. An item shorter than a window is its own anchor."""
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for words in filter(None, self._item_words()):
            length = self._anchor if len(words) >= self._window else len(words)
            for start in range(0, len(words) - length + 1, length):
                automaton.add_word(
                    _join_with_padding(words[start : start + length]), length
                )
        automaton.make_automaton()
        return automaton

    @cached_property
    def _windows(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted fingerprints of all windows, and the index of the source item for each."""
        fingerprints = []
        for words in self._item_words():
            starts = range(max(len(words) - self._window, 0) + 1)
            fingerprints.append(
                _fingerprint_word_runs(
                    words, [(start, start + self._window) for start in starts]
                )
            )
        sort_order = np.argsort(flat := np.concatenate(fingerprints))
        return (
            flat[sort_order],
            np.repeat(
                np.arange(len(fingerprints), dtype=np.int32),
                list(map(len, fingerprints)),
            )[sort_order],
        )

    def _findings(self, text: bytes) -> tuple[int, list[tuple], list[str]]:
        words = text.translate(_NORMALIZATION_TABLE).split()
        if not (candidates := list(self._around_anchors(words))):
            return len(words), [], []
        (known_fingerprints, item_indices), fingerprints = (
            self._windows,
            _fingerprint_word_runs(words, candidates),
        )
        starts = np.searchsorted(known_fingerprints, fingerprints)
        ends = np.searchsorted(known_fingerprints, fingerprints, "right")
        item_ids = {
            self._items[index][0]
            for start, end in set(zip(starts, ends))
            for index in item_indices[start:end]
        }
        return (
            len(words),
            _merge_runs_to_spans(text, list(compress(candidates, starts < ends))),
            sorted(item_ids - {None}),
        )

    def _around_anchors(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the `(start, end)` word range of each anchor match and of each window that contains one."""
        padded_text = _join_with_padding(words)
        end = 0
        cursor = 0
        for last_space, length in (
            self._automaton.iter(padded_text) if len(self._automaton) else ()
        ):
            end = end + padded_text.count(" ", cursor, last_space)
            cursor = last_space
            yield end - length, end
            if length == self._anchor:
                starts = range(
                    max(end - self._window, 0),
                    min(end - length, len(words) - self._window) + 1,
                )
                yield from ((start, start + self._window) for start in starts)


def _join_with_padding(words: Sequence[bytes]) -> str:
    """Join words with spaces, including a leading and trailing space, and decode to one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _fingerprint_word_runs(
    words: Sequence[bytes], runs: list[tuple[int, int]]
) -> np.ndarray:
    return np.array(
        [xxhash.xxh3_128_digest(b" ".join(words[start:end])) for start, end in runs],
        "S16",
    )


def _merge_runs_to_spans(text: bytes, runs: list[tuple[int, int]]) -> list[tuple]:
    """Merge overlapping or adjacent word runs and add their character offsets in the original text."""
    is_char_start = np.frombuffer(text, np.uint8) >> 6 != 0b10
    characters = np.frombuffer(text.translate(_NORMALIZATION_TABLE), np.uint8)[
        is_char_start
    ]
    word_starts, word_ends = _find_true_runs(characters != ord(" "))
    is_hit = np.zeros(len(word_starts), bool)
    for start, end in runs:
        is_hit[start:end] = True
    span_starts, span_ends = _find_true_runs(is_hit)
    return list(
        zip(span_starts, span_ends, word_starts[span_starts], word_ends[span_ends - 1])
    )


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    transitions = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return transitions[::2], transitions[1::2]
