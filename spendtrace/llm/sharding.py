"""Shuffle rows uniformly into shards of exact sizes, without running Python on the executors.

Implements Gustedt's method ("Randomized permutations in a coarse grained parallel environment", 2003). In a uniform
permutation, the row counts sent from each partition to each shard follow a multivariate hypergeometric distribution.
We sample that communication matrix, permute each partition, split it according to the sampled counts, exchange the
splits, and permute the rows within each shard.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from spendtrace.llm.frames import (
    create_literal_df,
    pack_row,
    materialize_compact,
    unpack_row,
)
from spendtrace.session import get_shuffle_partitions

MAX_MATRIX_CELLS = 2**21
SPLITS_PER_TASK = 8
# `monotonically_increasing_id` stores the row's position in this many low bits, with the partition ID above them.
_POSITION_BITS = 33


def shuffle_into_shards(df: DataFrame, num_shards: int, *, seed: int = 0) -> DataFrame:
    """Assign each row a random zero-based `shard` and a contiguous zero-based `slot` within that shard.

    Shard sizes differ by at most one row, with larger shards first, and all such assignments are equally likely.
    Assignment ignores row contents, so nulls, long texts and duplicates need no special handling and there are no hot
    keys. The result is deterministic for a given seed, input partitioning and row order. Existing `shard` and `slot`
    columns are replaced. Empty input returns an empty DataFrame.

    Rows are materialized once and shuffled once. Input partitions are coalesced so that the broadcast communication
    matrix has at most `MAX_MATRIX_CELLS` cells.
    """
    if not 1 <= num_shards <= MAX_MATRIX_CELLS:
        raise ValueError(f"shards must be between 1 and {MAX_MATRIX_CELLS}")
    permuted_df = _permute_partitions(df.coalesce(MAX_MATRIX_CELLS // num_shards), seed)
    sharded_df = permuted_df.join(
        broadcast(_compute_shard_boundaries(permuted_df, num_shards, seed)), "partition"
    ).select(
        "row",
        _find_shard_index(num_shards).alias("shard"),
        xxhash64(lit(seed), "partition", "position").alias("lot"),
    )
    return unpack_row(_permute_shards(sharded_df, num_shards), "shard", "slot")


def sample_communication_matrix(
    partition_sizes: list[int], num_shards: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample the number of rows that each partition sends to each shard."""
    base_size, remainder = divmod(sum(partition_sizes), num_shards)
    remaining_capacity = base_size + (np.arange(num_shards) < remainder)
    matrix = np.zeros((len(partition_sizes), num_shards), np.int64)
    for shard_counts, size in zip(matrix, partition_sizes):
        shard_counts += sample_hypergeometric(remaining_capacity, size, rng)
        remaining_capacity -= shard_counts
    return matrix


def sample_hypergeometric(
    population: np.ndarray, num_draws: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample per-category counts for `num_draws` draws without replacement (multivariate hypergeometric).

    NumPy's sampler is limited to a billion items. Instead, select each item with an independent Bernoulli trial,
    which gives a uniform subset of roughly the right size. If the subset is too large, resample within it; otherwise
    draw the shortfall from the remaining items. Every step treats items symmetrically, so the distribution is exact.
    """
    counts = np.zeros_like(population)
    while num_draws:
        sampled = rng.binomial(population, num_draws / population.sum())
        if sampled.sum() > num_draws:
            population = sampled
        else:
            counts = counts + sampled
            population = population - sampled
            num_draws = num_draws - sampled.sum()
    return counts


def _permute_partitions(df: DataFrame, seed: int) -> DataFrame:
    """Randomly permute each partition and return `(row, partition, position)`.

    The result is materialized so that partition row counts stay valid if the cluster changes.
    """
    row_id = monotonically_increasing_id()
    permuted_df = pack_row(df, lot=xxhash64(lit(seed), row_id)).sortWithinPartitions(
        "lot"
    )
    indexed_df = permuted_df.select(
        "row", spark_partition_id(), row_id.bitwiseAND(2**_POSITION_BITS - 1)
    )
    return materialize_compact(
        indexed_df.toDF("row", "partition", "position"), "permuted"
    )


def _compute_shard_boundaries(
    permuted_df: DataFrame, num_shards: int, seed: int
) -> DataFrame:
    """Return the exclusive end position of each shard's row range (`cuts`) for each partition."""
    sizes = dict(sorted(permuted_df.groupBy("partition").count().collect()))
    matrix = sample_communication_matrix(
        list(sizes.values()), num_shards, np.random.default_rng(seed)
    )
    records = [
        {"partition": partition, "cuts": shard_counts.cumsum().tolist()}
        for partition, shard_counts in zip(sizes, matrix)
    ]
    return create_literal_df(
        permuted_df.sparkSession, records, "partition: int, cuts: array<bigint>"
    )


def _find_shard_index(num_shards: int) -> Column:
    """Find a row's shard by binary search, as the number of boundaries in `cuts` at or before its position."""

    def advance(index: Column, step: Column) -> Column:
        return when(
            get("cuts", index + step - 1) <= col("position"), index + step
        ).otherwise(index)

    return aggregate(
        lit([2**power for power in reversed(range(num_shards.bit_length()))]),
        lit(0),
        advance,
    )


def _permute_shards(sharded_df: DataFrame, num_shards: int) -> DataFrame:
    """Assign slots within each shard using the random sort key `lot`.

    A shard may be too large for one task, so it is divided into random splits that are sorted separately.
    """
    splits_per_shard = math.ceil(
        SPLITS_PER_TASK * get_shuffle_partitions(sharded_df.sparkSession) / num_shards
    )
    split_df = sharded_df.withColumn("piece", pmod("lot", lit(splits_per_shard)))
    start_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("piece")
    ) - col("count")
    offsets_df = (
        split_df.groupBy("shard", "piece")
        .count()
        .select("shard", "piece", start_offset.alias("start"))
    )
    ranked_df = split_df.withColumn(
        "rank", row_number().over(Window.partitionBy("shard", "piece").orderBy("lot"))
    )
    return ranked_df.join(broadcast(offsets_df), ["shard", "piece"]).withColumn(
        "slot", expr("start + rank - 1")
    )
