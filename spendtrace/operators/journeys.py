"""Sessionisation of each visitor's touches into journeys, split wherever inactivity exceeds a maximum gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count_if, expr, lit, pmod

from spendtrace.functions.channels import (
    ChannelRules,
    first_channel_index,
    last_channel_index,
)
from spendtrace.functions.dates import floor_div, from_micros, micros, to_micros

JOURNEY_SCHEMA = (
    "client_id string, journey_start timestamp_ntz, journey_end timestamp_ntz, touches bigint, "
    "first_channel string, last_channel string"
)


def build_journey_fragments(
    touches: DataFrame, rules: ChannelRules, max_gap: timedelta
) -> DataFrame:
    """Aggregate distinct touches into journey fragments, one per visitor and time bucket of length `max_gap`.

    No two touches in a bucket are far enough apart to end a journey, so a plain aggregation can
    combine them. Even a high-volume bot is reduced to one row per bucket.
    """
    radix = len(rules.channels)
    instant = col("instant")
    channel_mask = col("channels")
    buckets = touches.groupBy("client_id", floor_div(instant, micros(max_gap))).agg(
        F.min(instant * radix + first_channel_index(channel_mask)).alias("first"),
        F.max(instant * radix + last_channel_index(channel_mask)).alias("last"),
        F.sum(bit_count(channel_mask)).alias("touches"),
    )
    packed_first = col("first")
    packed_last = col("last")
    return buckets.select(
        "client_id",
        from_micros(floor_div(packed_first, radix)).alias("journey_start"),
        from_micros(floor_div(packed_last, radix)).alias("journey_end"),
        "touches",
        rules.name_at(pmod(packed_first, lit(radix))).alias("first_channel"),
        rules.name_at(pmod(packed_last, lit(radix))).alias("last_channel"),
    )


def merge_journey_fragments(fragments: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge fragments into complete journeys. Fragments may overlap in time but must not share touches."""
    visitor_window = Window.partitionBy("client_id").orderBy("journey_start")
    max_previous_end = F.max(to_micros("journey_end")).over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fragments.withColumn(
            "opens", to_micros("journey_start") - max_previous_end > micros(max_gap)
        )
        .withColumn("journey", count_if("opens").over(visitor_window))
        .groupBy("client_id", "journey")
        .agg(
            F.min("journey_start").alias("journey_start"),
            F.max("journey_end").alias("journey_end"),
            F.sum("touches").alias("touches"),
            expr(
                "min(struct(journey_start, first_channel)).first_channel AS first_channel"
            ),
            expr("max(struct(journey_end, last_channel)).last_channel AS last_channel"),
        )
        .drop("journey")
    )
