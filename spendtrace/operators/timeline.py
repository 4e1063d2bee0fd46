"""Running aggregates over each visitor's timeline, evaluated at query timestamps called *marks*.

This is the as-of join behind the attribution models. Joining leads to their visitor's sessions would
produce every pair, and a window partitioned by visitor would send all of a bot's sessions to one task.
To avoid that skew, each timeline is bucketed into one-minute slices. One window runs within each slice.
A second runs over the slice totals, at most one per visitor and minute, and propagates them across slices.
A bot with 300 billion touches spread over a year thus puts about half a million rows in a partition of either window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_or,
    coalesce,
    col,
    desc,
    greatest,
    isnotnull,
    least,
    when,
)

from spendtrace.functions.dates import floor_div, micros
from spendtrace.operators.joins import as_non_nullable, union_by_name

SLICE_DURATION = timedelta(minutes=1)


class RunningAggregate(NamedTuple):
    """An aggregate of `value` over the points up to and including a mark or, if `ahead`, strictly after it."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    ahead: bool = False


def running_sum(value: Column) -> RunningAggregate:
    """Define a running sum, which is null until the first non-null value."""
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum."""
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    """Define a running minimum."""
    return RunningAggregate(value, F.min, least)


def following_min(value: Column) -> RunningAggregate:
    """Define a minimum over all following points."""
    return RunningAggregate(value, F.min, least, ahead=True)


def build_timeline(
    touches: DataFrame, marks: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Combine touches and marks into one point per key and `instant`, which also deduplicates sessions.

    Args:
        touches: The key columns, `instant`, and a `channels` bitmask.
        marks: The key columns, `instant`, and `marks`: caller-defined bit flags.
        key_columns: The columns that identify a timeline. They and `instant` must not be null.

    Returns:
        Points where `channels` is null if there is no touch, and `marks` is null if there is no mark.
    """
    flags = bit_or("channels").alias("channels"), bit_or("marks").alias("marks")
    return union_by_name(touches, marks).groupBy(*key_columns, "instant").agg(*flags)


def evaluate_at_marks(
    points: DataFrame,
    key_columns: Sequence[str],
    measures: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Return the marked points of a `build_timeline` result, with one column per running measure."""
    slice_key = [*key_columns, "slice"]
    # Both branches below reuse this shuffle. The measures are computed after it to keep the shuffled rows narrow.
    sliced = points.withColumn(
        "slice", as_non_nullable(floor_div(col("instant"), micros(SLICE_DURATION)))
    ).repartition(*slice_key)
    within_slice = _aggregate_within_slices(sliced, slice_key, measures).filter(
        "marks IS NOT NULL"
    )
    grouped = sliced.withColumns(_value_columns(measures)).groupBy(*slice_key)
    slice_totals = grouped.agg(
        F.max(when(isnotnull("marks"), col("instant"))).alias("last_mark"),
        *(measure.aggregate(name).alias(name) for name, measure in measures.items()),
    )
    cross_slice = (
        slice_totals.withColumns(
            _window_columns(measures, key_columns, "slice", inclusive=False)
        )
        .filter("last_mark IS NOT NULL")
        .selectExpr(*slice_key, *(f"{name} AS far_{name}" for name in measures))
    )
    merged = (
        measure.merge(col(name), col(f"far_{name}")).alias(name)
        for name, measure in measures.items()
    )
    return within_slice.join(cross_slice, slice_key).select(
        *key_columns, "instant", "marks", *merged
    )


def _aggregate_within_slices(
    points: DataFrame,
    slice_key: Sequence[str],
    measures: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Compute the measures within each slice, adding each direction's columns after its sort to keep rows narrow."""
    for ahead, sort_order in ((True, desc("instant")), (False, asc("instant"))):
        if selected := {
            name: measure
            for name, measure in measures.items()
            if measure.ahead == ahead
        }:
            with_values = points.sortWithinPartitions(
                *slice_key, sort_order
            ).withColumns(_value_columns(selected))
            points = with_values.withColumns(
                _window_columns(selected, slice_key, "instant", inclusive=True)
            )
    return points


def _value_columns(measures: Mapping[str, RunningAggregate]) -> dict[str, Column]:
    return {name: measure.value for name, measure in measures.items()}


def _window_columns(
    measures: Mapping[str, RunningAggregate],
    partition_by: Sequence[str],
    order_by: str,
    inclusive: bool,
) -> dict[str, Column]:
    window = Window.partitionBy(*partition_by)
    preceding = window.orderBy(order_by).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    # Spark recomputes an unbounded following frame for every row, so use a preceding frame in descending order.
    following = window.orderBy(desc(order_by)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return {
        name: measure.aggregate(name).over(following if measure.ahead else preceding)
        for name, measure in measures.items()
    }
