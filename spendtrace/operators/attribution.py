"""Rule-based attribution models that split conversion credit across channels.

A lead's touches are stored in the columns added by `touches.summarize_lookback_touches`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    expr,
    get,
    inline,
    lit,
    posexplode_outer,
    struct,
    transform,
    try_divide,
    when,
)

from spendtrace.functions.channels import ChannelRules, fill_unknown_channel

# Weight that the position-based model assigns to each of the first and last touches.
ENDPOINT_WEIGHT = 0.4


def aggregate_converting_leads(conversions: DataFrame) -> DataFrame:
    """Count `conversions` and sum their `revenue` per tenant, month, visitor and lead timestamp.

    A single lead with a placeholder phone number can match a large share of all sales. Those sales have the same
    touches, so they are pre-aggregated and attributed together.
    """
    by_lead = conversions.groupBy("tenant_id", "month", "client_id", "lead_utc")
    return by_lead.agg(
        count("*").alias("conversions"), F.sum("revenue").alias("revenue")
    )


def compute_multi_touch_credit(leads: DataFrame, rules: ChannelRules) -> DataFrame:
    """Compute attributed conversions and revenue per tenant, month, model and channel.

    `leads` is the output of `aggregate_converting_leads` with touch columns added.
    The models are `first`, `last`, `linear` and `position`. Each preserves the totals per tenant and month.
    """
    per_channel = leads.withColumns(
        {"opening": get("route", 0), "total": _total_touches()}
    ).select("*", posexplode_outer("touch_counts").alias("position", "touches"))
    touches, total = col("touches"), col("total")
    is_first, is_last = (
        (col("position") == col(endpoint)).cast("double")
        for endpoint in ("opening", "closing")
    )
    endpoint_touches = is_first + is_last
    linear_share = touches / total
    position_share = ENDPOINT_WEIGHT * endpoint_touches + (
        1 - 2 * ENDPOINT_WEIGHT
    ) * try_divide(touches - endpoint_touches, total - 2)
    models = {
        "first": is_first,
        "last": is_last,
        "linear": linear_share,
        "position": when(total > 2, position_share).otherwise(linear_share),
    }
    shares = array(
        *(
            struct(lit(name).alias("model"), share.alias("share"))
            for name, share in models.items()
        )
    )
    per_model = (
        per_channel.filter("touches IS NULL OR touches > 0")
        .withColumn("channel", rules.name_at(col("position")))
        .select("*", inline(shares))
    )
    return sum_shares(per_model.filter("share IS NULL OR share > 0"), "model")


def sum_shares(shares: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum share-weighted conversions and revenue per tenant, month, `extra_keys` and channel.

    `shares` holds `(channel, share)` rows for the output of `aggregate_converting_leads`. A row where both are null
    is credited in full to Unknown.
    """
    share = coalesce("share", lit(1.0))
    # Sum as decimals so that rounding errors do not accumulate over a large tenant's conversions.
    revenue = (share * coalesce("revenue", lit(0))).cast("decimal(38,12)")
    grouped = shares.groupBy(
        "tenant_id",
        "month",
        *extra_keys,
        fill_unknown_channel("channel").alias("channel"),
    )
    return grouped.agg(
        F.sum(share * col("conversions")).alias("conversions"),
        F.sum(revenue).cast("double").alias("revenue"),
    )


def aggregate_conversion_paths(leads: DataFrame, rules: ChannelRules) -> DataFrame:
    """Sum conversions, touches and revenue per tenant and conversion path (`route`).

    `leads` is the output of `aggregate_converting_leads` with touch columns added.
    """
    channel_names = transform(
        "route", lambda channel_index: rules.name_at(channel_index)
    )
    paths = leads.withColumn("route", array_join(channel_names, " > "))
    return paths.groupBy("tenant_id", fill_unknown_channel("route").alias("route")).agg(
        F.sum("conversions").alias("conversions"),
        coalesce(F.sum(_total_touches() * col("conversions")), lit(0)).alias("touches"),
        F.sum("revenue").alias("revenue"),
    )


def _total_touches() -> Column:
    return expr("aggregate(touch_counts, 0L, (total, touches) -> total + touches)")
