"""Tests for the core join and ranking operators, checked against brute-force results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from spendtrace.operators.joins import lookup_join, repeat_rows
from spendtrace.operators.range_join import TILE_KEY, join_on_date_order, assign_tiles
from spendtrace.operators.ranking import first_per_group, mode_per_group
from tests.support import assert_rows, get_final_plan


@pytest.fixture
def cluster_like(spark):
    """Return a session with size thresholds low enough that a few thousand rows behave like a large table."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def test_lookup_join_splits_skewed_key_between_two_aggregations(cluster_like):
    ids_df = cluster_like.range(60_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "sha1(string(id)) AS note"
    )
    joined_df = (
        lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.sum("count"), F.max("note"))
    )
    assert "skew=true" in get_final_plan(joined_df)
    assert_rows(joined_df.filter("key < 2").drop("max(note)"), [(0, 20_000**2), (1, 1)])


def test_lookup_join_never_matches_null_keys(spark):
    df = spark.createDataFrame([("a", 1), ("a", 5), (None, 1)], "key string, level int")
    lookup_df = spark.createDataFrame([("a", 3), (None, 3)], "key string, ceiling int")
    assert_rows(
        lookup_join(df, lookup_df, ["key"], where="level < ceiling"),
        [("a", 1, 3), ("a", 5, None), (None, 1, None)],
    )


def create_skewed_join_inputs(
    session, num_leads, num_buyers, copies, lead_day_expr, sale_day_expr
):
    """Build range join arguments that are skewed on key 0.

    Key 0 has `num_leads` rows on the left and `num_buyers` on the right; other keys have at most one row per side.
    `lead_day_expr` and `sale_day_expr` are SQL expressions for days since the Unix epoch.
    """
    left_df = session.range(300).selectExpr(
        f"IF(id < {num_leads}, 0, nullif(id, 222)) AS key", "id AS lead"
    )
    right_df = session.range(250).selectExpr(
        f"IF(id < {num_buyers}, 0, nullif(id, 222)) AS key", "id AS buyer"
    )
    return (
        left_df.selectExpr("*", f"date_from_unix_date({lead_day_expr}) AS sent"),
        right_df.selectExpr(
            "*",
            f"date_from_unix_date({sale_day_expr}) AS sold",
            f"IF(key = 0, {copies}L, 1L) AS copies",
        ),
        ["key"],
        ("sent", "sold"),
    )


@pytest.mark.parametrize(
    "shape",
    [
        (200, 50, 1, "0", "0"),
        (1, 200, 1, "0", "buyer % 3"),
        (1, 1, 203, "0", "1"),
        (200, 100, 3, "nullif(lead * 7 % 31, 4)", "nullif(buyer * 5 % 23, 9) + 3"),
    ],
)
def test_join_on_date_order_returns_all_pairs_and_distributes_skewed_key(
    cluster_like, shape
):
    left_df, right_df, *_ = join_args = create_skewed_join_inputs(cluster_like, *shape)
    pairs_df = join_on_date_order(*join_args, rows_per_slice=8)
    expected = left_df.join(right_df, "key").filter("sent <= sold").collect()
    assert_rows(pairs_df, [row[:-1] for row in expected for _ in range(row.copies)])
    assert (
        pairs_df.filter("key = 0").select(spark_partition_id()).distinct().count() > 8
    )


def test_assign_tiles_prunes_tiles_with_all_leads_after_sales(spark):
    left_df, right_df = assign_tiles(
        *create_skewed_join_inputs(spark, 200, 200, 1, "lead + 100", "buyer"),
        rows_per_slice=10,
    )
    lead_bounds_df = (
        left_df.filter("key = 0")
        .groupBy(*TILE_KEY)
        .agg(F.min("sent").alias("sent"), F.max("lead").alias("lead"))
    )
    sale_bounds_df = (
        right_df.filter("key = 0")
        .groupBy(*TILE_KEY)
        .agg(F.max("sold").alias("sold"), F.min("buyer").alias("buyer"))
    )
    tiles = lead_bounds_df.join(sale_bounds_df, list(TILE_KEY), "full").collect()
    assert len(tiles) == 55, "of the 400 that all slices would make"
    assert all(
        tile.sent <= tile.sold and tile.lead < 100 <= tile.buyer for tile in tiles
    )


def test_repeat_rows_across_blocks(spark):
    df = spark.createDataFrame(
        [("a", 1), ("b", 4), ("c", 9)], "name string, copies bigint"
    )
    assert_rows(repeat_rows(df, block=4), [("a",)] + [("b",)] * 4 + [("c",)] * 9)


def test_first_per_group_sorts_nulls_last_and_returns_whole_row(spark):
    rows = [
        ("g", None, "a"),
        ("g", 2, None),
        ("g", 2, "z"),
        ("g", 3, "b"),
        (None, None, None),
    ]
    first_df = first_per_group(
        spark.createDataFrame(rows, "key string, rank int, name string"),
        ["key"],
        ["rank", "name"],
    )
    assert_rows(first_df, [("g", 2, "z"), (None, None, None)])


def test_mode_per_group_ignores_nulls_and_breaks_ties_by_lowest_value(spark):
    rows = [
        ("g", 9, 1, 2),
        ("g", 4, 2, 1),
        ("g", 4, 3, 1),
        ("g", None, 3, 7),
        ("h", None, None, 1),
    ]
    metrics_df = spark.createDataFrame(
        rows, "key string, clicks int, spend int, weight int"
    )
    modes_df = mode_per_group(metrics_df, ["key"], ["clicks", "spend"], col("weight"))
    assert_rows(modes_df, [("g", 4, 3), ("h", None, None)])
