"""Skew-tolerant equi-joins for data in which one key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

ROWS_PER_BLOCK = 256


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def as_non_nullable(numeric_key: Column) -> Column:
    """Mark a computed join key as non-nullable.

    Spark would otherwise infer a null filter below the join. That evaluates the key twice and makes the plans
    of two branches over the same rows differ, which prevents exchange reuse.
    """
    return coalesce(numeric_key, lit(0))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    where: str | None = None,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table that has few rows per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise it shuffles both sides, and adaptive
    query execution splits a hot key's rows across tasks. That split only happens when both sides come
    directly from a shuffle and no later step relies on their partitioning, which is not the case for a
    table that was just aggregated by the same key. Also joining on a hash of the key guarantees both conditions.

    Args:
        df: The large side of the join.
        lookup_df: The lookup table. Its non-key columns must not occur in `df`.
        on: Join key columns, with the same name and type on both sides. Null keys never match.
        how: Any join type that does not keep unmatched rows of `lookup_df`.
        where: An additional SQL join condition.
    """
    right_keys = [f"_{name}" for name in on]
    conditions = [f"xxhash64({', '.join(on)}) = xxhash64({', '.join(right_keys)})"]
    conditions += [
        f"{left_key} = {right_key}" for left_key, right_key in zip(on, right_keys)
    ]
    if where:
        conditions.append(f"({where})")
    renamed_lookup = lookup_df.withColumnsRenamed(dict(zip(on, right_keys)))
    return df.join(renamed_lookup, expr(" AND ".join(conditions)), how).drop(
        *right_keys
    )


def repeat_rows(
    df: DataFrame, count_column: str = "copies", block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Repeat each row by its `count_column` value, exploding in blocks to avoid building large arrays."""
    return explode_blocks(split_into_blocks(df, count_column, block), count_column)


def split_into_blocks(df: DataFrame, count_column: str, block: int) -> DataFrame:
    """Split each row into rows whose `count_column` is at most `block`, preserving the total count."""
    with_offsets = df.withColumn(
        "_start", expr(f"explode(sequence(0, {count_column} - 1, {block}))")
    )
    return with_offsets.withColumn(
        count_column, expr(f"CAST(least({count_column} - _start, {block}) AS INT)")
    )


def explode_blocks(blocks: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row from `split_into_blocks` by its `count_column` value."""
    return blocks.withColumn(
        "_start", expr(f"explode(array_repeat(0, {count_column}))")
    ).drop(count_column, "_start")
