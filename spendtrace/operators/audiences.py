"""Distinct visitor counts and heavy hitters, computed from mergeable summaries to minimise shuffling of visitor ids."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_entries,
    pmod,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    try_element_at,
    xxhash64,
)

from spendtrace.functions.channels import ChannelRules, with_normalized_source_medium
from spendtrace.functions.dates import truncate_to_month
from spendtrace.operators.joins import union_by_name
from spendtrace.sources.scratch import materialize

# Sketch sizes as powers of two. The standard errors are about 0.6% and 0.4%.
HLL_PRECISION = 15
THETA_PRECISION = 16
# Number of salt values used to spread the merge of one channel's sketches across tasks.
MERGE_PARTITIONS = 256


def build_daily_sketches(sessions: DataFrame, rules: ChannelRules) -> DataFrame:
    """Return `(day, channel, sessions, visitors)`, where `visitors` is a HyperLogLog sketch."""
    valid_sessions = with_normalized_source_medium(
        sessions.filter("client_id IS NOT NULL AND start_time IS NOT NULL")
    )
    grouped = valid_sessions.groupBy(
        col("start_time").cast("date").alias("day"), rules.label().alias("channel")
    )
    return grouped.agg(
        count("*").alias("sessions"),
        hll_sketch_agg(_visitor_hash(), HLL_PRECISION).alias("visitors"),
    )


def estimate_channel_reach(daily_sketches: DataFrame) -> DataFrame:
    """Return sessions and estimated visitors per month and channel, with subtotals for each and a grand total.

    Filter the sketches by `day` first to get the reach of any other period.
    """
    totals = (
        coalesce(F.sum("sessions"), lit(0)).alias("sessions"),
        hll_sketch_estimate(hll_union_agg("visitors")).alias("visitors"),
    )
    grouping_sets = [["month", "channel"], ["month"], ["channel"]]
    grouped = daily_sketches.withColumn("month", truncate_to_month("day")).groupingSets(
        grouping_sets, "month", "channel"
    )
    # A cube would omit the grand total row for a period without sessions.
    return union_by_name(grouped.agg(*totals), daily_sketches.agg(*totals))


def estimate_channel_overlap(sessions: DataFrame, rules: ChannelRules) -> DataFrame:
    """Estimate the size of the audience intersection and union for each pair of channels that have visitors.

    There is only one theta sketch per channel in `rules`, so all of them fit in a single row.
    """
    audiences = (
        with_normalized_source_medium(sessions.filter("client_id IS NOT NULL"))
        .withColumn("merger", spark_partition_id() % MERGE_PARTITIONS)
        .groupBy(rules.label().alias("channel"), "merger")
        .agg(theta_sketch_agg(_visitor_hash(), THETA_PRECISION).alias("audience"))
        .groupBy("channel")
        .agg(theta_union_agg("audience", THETA_PRECISION).alias("audience"))
        .agg(
            map_from_entries(collect_list(struct("channel", "audience"))).alias(
                "audiences"
            )
        )
    )
    channel_pairs = [
        struct(lit(channel_a).alias("channel_a"), lit(channel_b).alias("channel_b"))
        for channel_a, channel_b in combinations(rules.channels, 2)
    ]
    sketch_a, sketch_b = (
        try_element_at("audiences", col(name)) for name in ("channel_a", "channel_b")
    )
    return (
        audiences.select("audiences", inline(array(*channel_pairs)))
        .filter(sketch_a.isNotNull() & sketch_b.isNotNull())
        .select(
            "channel_a",
            "channel_b",
            theta_sketch_estimate(theta_intersection(sketch_a, sketch_b)).alias(
                "shared_visitors"
            ),
            theta_sketch_estimate(
                theta_union(sketch_a, sketch_b, THETA_PRECISION)
            ).alias("either_visitors"),
        )
    )


def find_heavy_hitters(sessions: DataFrame, one_in: int) -> DataFrame:
    """Return the visitor ids that account for at least `1 / one_in` of sessions, with exact counts.

    The first pass counts sessions per hash bucket. At most `one_in` buckets can reach the threshold,
    which is few enough to broadcast. The second pass counts only the ids in those buckets.
    """
    bucket = pmod(_visitor_hash(), lit(64 * one_in)).alias("bucket")
    visits = sessions.filter("client_id IS NOT NULL").select("client_id", bucket)
    bucket_counts = materialize(
        visits.groupBy("bucket").agg(count("*").alias("sessions")), "visitor-buckets"
    )
    total_sessions = lit(bucket_counts.agg(F.sum("sessions")).first()[0]).cast("bigint")
    is_heavy = col("sessions") * one_in >= total_sessions
    candidates = visits.join(
        broadcast(bucket_counts.filter(is_heavy)), "bucket", "left_semi"
    )
    visitor_counts = candidates.groupBy("client_id").agg(count("*").alias("sessions"))
    return visitor_counts.filter(is_heavy).withColumn("total_sessions", total_sessions)


def _visitor_hash() -> Column:
    """Hash the visitor id, because sketches ignore empty strings but an empty id counts as a visitor."""
    return xxhash64("client_id")
