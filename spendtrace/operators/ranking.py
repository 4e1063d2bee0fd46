"""Select one row or value per group.

These helpers use aggregations rather than window functions. Partial aggregation runs before the shuffle, so
even a skewed group that holds a third of the table shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64


def ascending_sort_key(*columns: str) -> Column:
    """Build a struct that sorts by each column in turn, with nulls last and strings ordered by code point."""
    fields = ", ".join(f"{name} IS NULL AS _no_{name}, {name}" for name in columns)
    return expr(f"struct({fields})")


def sort_aggregate(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run `groupBy(keys).agg(...)` for string or struct aggregates, for which Spark uses sort-based aggregation.

    A leading hash column lets the sort order almost all rows by one integer, without comparing their keys.
    """
    return (
        df.groupBy(xxhash64(*keys).alias("_hash"), *keys).agg(*aggregates).drop("_hash")
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the keys and `order_by` columns of each group's first row, sorted ascending with nulls last."""
    first_rows = sort_aggregate(
        df, keys, F.min(ascending_sort_key(*order_by)).alias("best")
    )
    return first_rows.selectExpr(*keys, *(f"best.{name}" for name in order_by))


def count_votes(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], weight: Column
) -> DataFrame:
    """Sum `weight` into `votes` per group and value of each measure. The other measures are null on that row."""
    weighted = df.select(*keys, *measures, weight.alias("votes"))
    grouping_sets = [[*keys, measure] for measure in measures]
    return weighted.groupingSets(grouping_sets, *keys, *measures).agg(
        F.sum("votes").alias("votes")
    )


def mode_by_votes(measure: str) -> Column:
    """Aggregate `count_votes` output to the non-null value with the most votes. Ties go to the lowest value."""
    return expr(
        f"(min(struct(-votes, {measure})) FILTER (WHERE {measure} IS NOT NULL)).{measure}"
    )


def mode_per_group(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], weight: Column
) -> DataFrame:
    """Return each group's weighted mode of every measure, computed independently and ignoring nulls."""
    vote_counts = count_votes(df, keys, measures, weight)
    return sort_aggregate(
        vote_counts,
        keys,
        *(mode_by_votes(measure).alias(measure) for measure in measures),
    )
