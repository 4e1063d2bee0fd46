"""Aggregate a fixed-size vector of counts over a DataFrame of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from spendtrace.llm.batches import iter_text_chunks
from spendtrace.session import get_shuffle_partitions


def count_hash_bins(
    df: DataFrame,
    extract_bins: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    n_bins: int,
) -> np.ndarray:
    """Count each bin index in `[0, n_bins)` that `extract_bins` yields for the chunks of `df`, which needs a `text`.

    Each task builds a local count vector. The vectors are split into stripes and each stripe is summed by a reduce
    task, so the driver collects only one vector regardless of the number of tasks.
    """
    n_stripes = get_shuffle_partitions(df.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_bins, np.int64)
        has_rows = False
        for chunk in iter_text_chunks(batches):
            has_rows = True
            for bin_indices in extract_bins(chunk):
                np.add.at(counts, bin_indices, 1)
        if has_rows:
            yield pa.record_batch(
                {
                    "stripe": range(n_stripes),
                    "counts": map(_compress_counts, np.array_split(counts, n_stripes)),
                }
            )

    def sum_stripe(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = sum(
            _decompress_counts(compressed.as_py())
            for batch in batches
            for compressed in batch["counts"]
        )
        yield pa.record_batch(
            {"stripe": [key[0].as_py()], "counts": [_compress_counts(counts)]}
        )

    schema = "stripe long, counts binary"
    totals = np.zeros(n_bins, np.int64)
    stripe_views = np.array_split(totals, n_stripes)
    for stripe, counts in (
        df.mapInArrow(count_partition, schema)
        .groupBy("stripe")
        .applyInArrow(sum_stripe, schema)
        .collect()
    ):
        stripe_views[stripe] += _decompress_counts(counts)
    return totals


def _compress_counts(counts: np.ndarray) -> bytes:
    return zstandard.compress(counts.tobytes(), 1)


def _decompress_counts(counts: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(counts), np.int64)
