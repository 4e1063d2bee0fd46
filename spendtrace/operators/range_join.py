"""Range join on equal keys and ordered dates, for many-to-many keys.

A small input can produce a huge output, so the pairs of a skewed key are spread across many tasks. Each side of the key
is ordered by date and split into slices, and a left slice and a right slice form a *tile*. A row is replicated only to
the tiles in which it has a match. A tile whose left rows are all later than its right rows is therefore never created,
and a row with no match is dropped before the shuffle:

                 right slices, by date
    left slices      # # # #
    by date          . # # #
                     . . . #
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from spendtrace.operators.joins import (
    ROWS_PER_BLOCK,
    split_into_blocks,
    lookup_join,
    explode_blocks,
)
from spendtrace.sources.scratch import materialize, materialize_concurrently

TILE_KEY = ("_left", "_right")
# Keys that would need more slices than this get larger slices instead, which caps row replication.
MAX_SLICES = 4096


def join_on_date_order(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    date_cols: tuple[str, str],
    rows_per_slice: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Inner join on equal keys and `date_cols[0] <= date_cols[1]`, the date columns of `left` and `right`.

    Each row of `right` represents `copies` identical rows, which are only exploded after the join.
    Null keys and dates never match.
    """
    left_tiled, right_tiled = assign_tiles(left, right, on, date_cols, rows_per_slice)
    # Force a sort-merge join: Spark's size estimate ignores tile replication, and a broadcast would undo the tiling.
    joined = left_tiled.join(right_tiled.hint("merge"), [*on, *TILE_KEY]).filter(
        " <= ".join(date_cols)
    )
    return explode_blocks(joined.drop(*TILE_KEY), "copies")


def assign_tiles(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    date_cols: tuple[str, str],
    rows_per_slice: int,
) -> tuple[DataFrame, DataFrame]:
    """Return both sides with each row replicated to every `TILE_KEY` that needs it. Non-skewed keys use one tile."""
    left, right = materialize_concurrently(
        left_rows=left.dropna(subset=[*on, date_cols[0]]),
        right_rows=right.dropna(subset=[*on, date_cols[1]]),
    )
    key_hash = xxhash64(*on)
    weights = left.select(key_hash, date_cols[0], lit(1), lit(0)).union(
        right.select(key_hash, date_cols[1], lit(0), "copies")
    )
    calendar = materialize(
        _build_skewed_key_calendar(weights, rows_per_slice), "calendar"
    )

    def replicate_to_tiles(
        df: DataFrame, date_col: str, slice_col: str, other_slice_col: str
    ) -> DataFrame:
        placements = calendar.selectExpr(
            "_key", f"_day AS {date_col}", "_size", f"{slice_col} AS _place"
        )
        # Hash each row to a rank within its day's range, so that a single skewed day is also split across slices.
        rank = col("_place.first") + pmod(
            xxhash64(*df.columns), greatest("_place.rows", lit(1))
        )
        matching_slices = "IF(_place.last_partner >= 0, sequence(_place.first_partner, _place.last_partner), NULL)"
        return (
            lookup_join(df.withColumn("_key", key_hash), placements, ["_key", date_col])
            .withColumn(slice_col, coalesce(floor(rank / col("_size")), lit(0)))
            .withColumn(
                other_slice_col,
                expr(f"explode(IF(_size IS NULL, array(0L), {matching_slices}))"),
            )
            .drop("_key", "_size", "_place")
        )

    return replicate_to_tiles(left, date_cols[0], *TILE_KEY), replicate_to_tiles(
        split_into_blocks(right, "copies", rows_per_slice),
        date_cols[1],
        *reversed(TILE_KEY),
    )


def _build_skewed_key_calendar(weights: DataFrame, rows_per_slice: int) -> DataFrame:
    """Compute the rank range and the other side's matching slices for each skewed key, day and side."""
    total_window = "OVER (PARTITION BY _key)"
    running_window = "OVER (PARTITION BY _key ORDER BY _day)"
    return (
        weights.toDF("_key", "_day", "lefts", "rights")
        .groupBy("_key", "_day")
        .agg(F.sum("lefts").alias("lefts"), F.sum("rights").alias("rights"))
        .selectExpr(
            "*",
            *(
                f"sum({side}) {running_window} AS {side}_so_far"
                for side in ("lefts", "rights")
            ),
            *(
                f"sum({side}) {total_window} AS all_{side}"
                for side in ("lefts", "rights")
            ),
        )
        .filter(f"greatest(all_lefts, all_rights) > {rows_per_slice}")
        .selectExpr(
            "*",
            f"greatest({rows_per_slice}, ceil(greatest(all_lefts, all_rights) / {MAX_SLICES})) AS _size",
        )
        .selectExpr(
            "_key",
            "_day",
            "_size",
            f"{_slice_placement_sql('lefts', 'rights_so_far - rights', 'all_rights')} AS _left",
            f"{_slice_placement_sql('rights', '0', 'lefts_so_far')} AS _right",
        )
    )


def _slice_placement_sql(side: str, match_start: str, match_end: str) -> str:
    """Build SQL for a day's rank range and the other side's slices that cover ranks `[match_start, match_end)`."""
    return (
        f"struct({side}_so_far - {side} AS first, {side} AS rows, ({match_start}) div _size AS first_partner, "
        f"IF({match_start} < {match_end}, ({match_end} - 1) div _size, -1) AS last_partner)"
    )
