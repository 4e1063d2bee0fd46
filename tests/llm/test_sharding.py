"""Tests that shards have exact sizes and that each row is assigned to one shard, uniformly at random."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest

from spendtrace.llm.sharding import (
    sample_communication_matrix,
    sample_hypergeometric,
    shuffle_into_shards,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows, initial_plan, to_tuples


def places(num_rows, num_shards):
    return [(index % num_shards, index // num_shards) for index in range(num_rows)]


@pytest.mark.parametrize("shards", [1, 8, 100])
def test_shard_sizes_are_exact_with_edge_case_and_duplicate_rows(spark, shards):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(100_000, 1)),
        *[(7, "again")] * 30,
    ]
    sharded_df = shuffle_into_shards(
        with_conflicting_columns(table(spark, rows), "SLOT"), shards
    )
    assert sharded_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "shard",
        "slot",
    ]
    assert_rows(
        sharded_df.drop("shard", "slot"), [(*row, *CONFLICTING_COLUMNS) for row in rows]
    )
    assert_rows(sharded_df.select("shard", "slot"), places(len(rows), shards))


def test_assignment_is_uncorrelated_with_input_order_and_deterministic_per_seed(spark):
    df = spark.range(20_003, numPartitions=5)
    sharded_df = shuffle_into_shards(df, 7)
    assignments = np.array(sorted(to_tuples(sharded_df)))
    assert sorted(map(tuple, assignments[:, 1:].tolist())) == sorted(places(20_003, 7))
    assert np.abs(np.corrcoef(assignments.T) - np.eye(3)).max() < 0.03
    assert np.mean(assignments[1:, 1] == assignments[:-1, 1]) == pytest.approx(
        1 / 7, abs=0.01
    )
    assert_rows(shuffle_into_shards(df, 7), map(tuple, assignments.tolist()))
    assert (
        len(
            set(to_tuples(shuffle_into_shards(df, 7, seed=1)))
            & set(map(tuple, assignments.tolist()))
        )
        < 10
    )
    assert not re.search("Python|Arrow|RDD", initial_plan(sharded_df))


def test_samples_follow_hypergeometric_distribution():
    population = np.array([2, 3, 5])
    rng = np.random.default_rng(0)
    observed = Counter(
        tuple(sample_hypergeometric(population, 4, rng)) for _ in range(10_000)
    )
    for sample, count in observed.items():
        assert count / 10_000 == pytest.approx(
            math.prod(map(math.comb, population, sample)) / math.comb(10, 4), abs=0.015
        )


def test_matrix_distribution_matches_brute_force_permutations():
    partitions = [0, 0, 0, 1, 2, 2, 2]
    shards = [0, 0, 0, 1, 1, 2, 2]
    rng = np.random.default_rng(0)
    permuted_cells = (
        np.array(permutation) * 3 + shards
        for permutation in itertools.permutations(partitions)
    )
    expected = Counter(
        tuple(np.bincount(cells, minlength=9)) for cells in permuted_cells
    )
    observed = Counter(
        tuple(sample_communication_matrix([3, 1, 3], 3, rng).ravel())
        for _ in range(10_000)
    )
    assert observed.keys() == expected.keys()
    for matrix, count in expected.items():
        assert observed[matrix] / observed.total() == pytest.approx(
            count / expected.total(), abs=0.012
        )


def test_matrix_has_exact_marginals_for_trillions_of_rows():
    partition_sizes = [10**12, 0, 7, 3 * 10**11]
    matrix = sample_communication_matrix(partition_sizes, 40, np.random.default_rng(0))
    assert (
        matrix.min() >= 0
        and matrix.sum(axis=1).tolist() == partition_sizes
        and np.ptp(matrix.sum(axis=0)) == 1
    )


def test_accepts_empty_table_and_rejects_zero_shards(spark):
    assert shuffle_into_shards(table(spark, []), 4).collect() == []
    with pytest.raises(ValueError, match="shards"):
        shuffle_into_shards(table(spark, []), 0)
