"""Enrich leads with the visitor's preceding site activity.

A *touch* is a distinct visitor, time and channel. Each operator takes `leads`, any DataFrame with `client_id`
and `lead_utc`, and returns it with extra columns. None of them joins leads to sessions pairwise, so the work is
linear even when one visitor id accounts for a third of both. Most read `leads` several times: materialize it first.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    expr,
    lit,
    pmod,
    posexplode,
    when,
)

from spendtrace.functions.channels import (
    ChannelRules,
    first_channel_index,
    last_channel_index,
)
from spendtrace.functions.dates import floor_div, micros, to_micros
from spendtrace.operators.joins import lookup_join, as_non_nullable, union_by_name
from spendtrace.operators.sessions import (
    TOUCH_KEY,
    RecencyEncoder,
    extract_touches,
    get_bloom_filter_conf,
)
from spendtrace.operators.timeline import (
    running_max,
    following_min,
    running_min,
    evaluate_at_marks,
    build_timeline,
    running_sum,
)
from spendtrace.sources.scratch import materialize

VISITOR_KEY = ("client_id",)
_AT_LEAD, _BEFORE_WINDOW = 1, 2
# Weights within an epoch of this many half-lives stay well within the range of a double.
_HALF_LIVES_PER_EPOCH = 512


def attach_latest_touch_rank(
    leads: DataFrame,
    touches: DataFrame,
    encoder: RecencyEncoder,
    key_column: str = "client_id",
) -> DataFrame:
    """Add the `rank` of the latest touch at or before each lead, by `key_column`, and the count of `prior_touches`.

    Both are null if there is no such touch.
    """
    timed_leads = _with_instant(leads)
    rank = encoder.rank(col("instant"), first_channel_index(col("channels")))
    measures = {
        "rank": running_min(rank),
        "prior_touches": running_sum(bit_count("channels")),
    }
    aggregates = evaluate_at_marks(
        _build_lead_timeline(timed_leads, touches, key_column), [key_column], measures
    )
    return lookup_join(
        timed_leads, aggregates.drop("marks"), [key_column, "instant"]
    ).drop("instant")


def prior_touch(
    leads: DataFrame, sessions: DataFrame, rules: ChannelRules
) -> DataFrame:
    """Add `prior_time` and `prior_touch` from the visitor's latest session at or before the lead, however old."""
    encoder = RecencyEncoder(rules)
    ranked = attach_latest_touch_rank(leads, extract_touches(sessions, rules), encoder)
    decoded_columns = {
        "prior_time": encoder.time("rank"),
        "prior_touch": encoder.channel("rank"),
    }
    return ranked.withColumns(decoded_columns).drop("rank")


def summarize_lookback_touches(
    leads: DataFrame, sessions: DataFrame, rules: ChannelRules, lookback: timedelta
) -> DataFrame:
    """Summarize the touches in the `lookback` window ending at each lead, inclusive of both bounds.

    Channels are identified by their index in `rules.channels`. All three columns are null if there is no touch:

    - `touch_counts`: the number of touches per channel.
    - `route`: the touched channels ordered by first touch, with ties broken alphabetically.
    - `closing`: the channel of the last touch, taking the alphabetically last on ties.

    The timeline is evaluated at the lead and just before the window starts. Counts are the difference between
    the two running sums, and first touches are the earliest ones following the earlier mark.
    """
    timed_leads = _with_instant(leads)
    span = micros(lookback) + 1
    radix = len(rules.channels)
    positions = range(radix)
    measures = {
        "closing": running_max(
            col("instant") * radix + last_channel_index(col("channels"))
        )
    }
    for position in positions:
        measures[f"count_{position}"] = running_sum(
            expr(f"bit_get(channels, {position})")
        )
        measures[f"next_{position}"] = following_min(
            when(_has_channel(position), col("instant"))
        )
    points = _build_lead_timeline(
        timed_leads, extract_touches(sessions, rules), span=span
    )

    boundary_expr = f"explode(array({_AT_LEAD}, {_BEFORE_WINDOW})) AS edge"
    boundaries = (
        evaluate_at_marks(points, VISITOR_KEY, measures)
        .selectExpr("*", boundary_expr)
        .filter("(marks & edge) > 0")
    )
    at_lead = f"edge = {_AT_LEAD}"
    windows = boundaries.groupBy(
        "client_id", expr(f"IF({at_lead}, instant, instant + {span}) AS instant")
    ).agg(
        expr(f"max(IF({at_lead}, pmod(closing, {radix}), NULL)) AS closing"),
        *(
            expr(f"sum(IF({at_lead}, count_{p}, -count_{p})) AS count_{p}")
            for p in positions
        ),
        *(expr(f"min(IF({at_lead}, NULL, next_{p})) AS next_{p}") for p in positions),
    )
    count_exprs = ", ".join(f"coalesce(count_{p}, 0)" for p in positions)
    first_touch_exprs = ", ".join(
        f"struct(next_{p} AS first, {p} AS position)" for p in positions
    )
    summaries = windows.filter(
        " OR ".join(f"next_{p} <= instant" for p in positions)
    ).selectExpr(
        *TOUCH_KEY,
        "closing",
        f"array({count_exprs}) AS touch_counts",
        f"sort_array(filter(array({first_touch_exprs}), touch -> touch.first <= instant)).position AS route",
    )
    return lookup_join(timed_leads, summaries, TOUCH_KEY).drop("instant")


def compute_time_decay_shares(
    leads: DataFrame, sessions: DataFrame, rules: ChannelRules, half_life: timedelta
) -> DataFrame:
    """Expand each lead into `(channel, share)` rows that sum to 1, or one row of nulls if it has no touch.

    Every earlier touch counts, with a weight that halves each `half_life`. Shares depend only on the ratios of
    weights, so it is equivalent to double the weight of later touches, which allows a running sum. The sum resets
    in each epoch (the `era` column) to avoid overflow, and earlier epochs' totals are rescaled and added afterwards.
    """
    timed_leads = _with_instant(leads)
    epoch_length = _HALF_LIVES_PER_EPOCH * micros(half_life)
    points = _build_lead_timeline(timed_leads, extract_touches(sessions, rules))
    points = points.withColumn(
        "era", as_non_nullable(floor_div(col("instant"), epoch_length))
    )
    touch_weight = F.pow(2.0, pmod("instant", lit(epoch_length)) / micros(half_life))
    weights = {
        f"weight_{p}": when(_has_channel(p), touch_weight)
        for p in range(len(rules.channels))
    }

    current_epoch = evaluate_at_marks(
        points,
        ["client_id", "era"],
        {name: running_sum(w) for name, w in weights.items()},
    )
    epoch_totals = points.groupBy("client_id", "era").agg(
        *(F.sum(w).alias(name) for name, w in weights.items())
    )
    marks = points.filter("marks IS NOT NULL").selectExpr(*TOUCH_KEY, "era AS lead_era")
    earlier_epochs = lookup_join(
        marks, epoch_totals, VISITOR_KEY, "inner", "era < lead_era"
    )

    lead_window = Window.partitionBy(*TOUCH_KEY)
    epoch_offset = F.max("era").over(lead_window) - col("era")
    shares = (
        union_by_name(current_epoch, earlier_epochs)
        .select(
            *TOUCH_KEY, "era", posexplode(array(*weights)).alias("position", "weight")
        )
        .filter("weight IS NOT NULL")
        .withColumn(
            "weight", col("weight") * F.pow(0.5, epoch_offset * _HALF_LIVES_PER_EPOCH)
        )
        .select(
            *TOUCH_KEY,
            rules.name_at(col("position")).alias("channel"),
            (col("weight") / F.sum("weight").over(lead_window)).alias("share"),
        )
    )
    return lookup_join(timed_leads, shares, TOUCH_KEY).drop("instant")


def _with_instant(leads: DataFrame) -> DataFrame:
    return leads.withColumn("instant", to_micros("lead_utc"))


def _has_channel(position: int) -> Column:
    return expr(f"bit_get(channels, {position}) = 1")


def _build_lead_timeline(
    timed_leads: DataFrame,
    touches: DataFrame,
    key_column: str = "client_id",
    span: int | None = None,
) -> DataFrame:
    """Materialize a timeline with a mark at every lead and, if `span` is given, another `span` microseconds earlier.

    Touches outside the range of every mark are filtered out. Most visitors never become leads, and their touches are
    dropped at the scan: by the join itself if Spark can broadcast the lead keys, otherwise by a runtime Bloom filter.
    """
    marks = timed_leads.selectExpr(
        key_column, "instant", f"{_AT_LEAD} AS marks"
    ).dropna()
    in_range = "instant <= last_mark"
    if span is not None:
        boundary_expr = f"stack(2, instant, {_AT_LEAD}, instant - {span}, {_BEFORE_WINDOW}) AS (instant, marks)"
        marks = marks.selectExpr(key_column, boundary_expr)
        in_range = "instant BETWEEN first_mark AND last_mark"
    bounds = marks.groupBy(key_column).agg(
        F.min("instant").alias("first_mark"), F.max("instant").alias("last_mark")
    )
    stored_bounds = materialize(bounds, "mark-extents")
    # This filter is always true, but Spark only builds a Bloom filter from a table scanned with a selective predicate.
    relevant_touches = lookup_join(
        touches,
        stored_bounds.filter("first_mark <= last_mark"),
        [key_column],
        "left_semi",
        in_range,
    )
    return materialize(
        build_timeline(relevant_touches, marks, [key_column]),
        "touch-points",
        get_bloom_filter_conf(stored_bounds.count()),
    )
