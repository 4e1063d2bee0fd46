"""Classify web sessions by channel and find each visitor's last touch."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, pmod

from spendtrace.functions.channels import ChannelRules, with_normalized_source_medium
from spendtrace.functions.dates import floor_div, from_micros, to_micros
from spendtrace.operators.joins import lookup_join, as_non_nullable
from spendtrace.settings import Settings
from spendtrace.sources.scratch import materialize

TOUCH_KEY = ("client_id", "instant")
BLOOM_BITS_PER_VISITOR = 12
MAX_BLOOM_BITS = 2**29


@dataclass(frozen=True)
class RecencyEncoder:
    """Encodes a session's timestamp and channel as one integer rank, which is smallest for the latest session.

    Null timestamps sort last, and ties go to the alphabetically first channel. Spark can take the minimum
    of an integer with hash aggregation during the scan, whereas a struct would require sorting the whole table.
    """

    rules: ChannelRules

    def rank(self, epoch_micros: Column, channel_index: Column) -> Column:
        """Encode epoch microseconds and a channel index as a rank."""
        return coalesce(-epoch_micros, lit(self._undated)) * self._radix + channel_index

    def time(self, rank_col: str) -> Column:
        """Decode the timestamp from a rank."""
        return from_micros(
            -nullif(floor_div(col(rank_col), self._radix), lit(self._undated))
        )

    def channel(self, rank_col: str) -> Column:
        """Decode the channel from a rank."""
        return self.rules.name_at(pmod(rank_col, lit(self._radix)))

    @property
    def _radix(self) -> int:
        return len(self.rules.channels)

    @property
    def _undated(self) -> int:
        return 2**63 // self._radix - 1


def classify_sessions(sessions: DataFrame, settings: Settings) -> DataFrame:
    """Add `session_channel`, the full marketing channel, and `last_touch`, the label used in the report."""
    labels = {
        "session_channel": settings.session_rules.label(),
        "last_touch": settings.last_touch_rules.label(),
    }
    return (
        with_normalized_source_medium(sessions)
        .withColumns(labels)
        .select(*sessions.columns, *labels)
    )


def extract_touches(sessions: DataFrame, rules: ChannelRules) -> DataFrame:
    """Return `(client_id, instant, channels)` for each session that has a visitor id and a start time.

    `instant` is in epoch microseconds, and `channels` is a bitmask with only the session's channel set.
    """
    valid_sessions = with_normalized_source_medium(
        sessions.filter("client_id IS NOT NULL AND start_time IS NOT NULL")
    )
    epoch_micros = as_non_nullable(to_micros("start_time"))
    return valid_sessions.select(
        "client_id", epoch_micros.alias("instant"), rules.bit().alias("channels")
    )


def get_latest_sessions(sessions: DataFrame, rules: ChannelRules) -> DataFrame:
    """Return `(client_id, start_time, last_touch)` for each visitor's latest raw session."""
    valid_sessions = with_normalized_source_medium(
        sessions.filter("client_id IS NOT NULL")
    )
    encoder = RecencyEncoder(rules)
    latest = valid_sessions.groupBy("client_id").agg(
        F.min(encoder.rank(to_micros("start_time"), rules.position())).alias("rank")
    )
    return latest.withColumns(
        {"start_time": encoder.time("rank"), "last_touch": encoder.channel("rank")}
    ).drop("rank")


def get_last_touches(
    visitors: DataFrame, sessions: DataFrame, rules: ChannelRules
) -> DataFrame:
    """Return `(client_id, last_touch)` for a materialized `visitors` table. Run with `get_bloom_filter_conf` settings.

    Most visitors never enquire, so Spark filters out their sessions during the scan: through the join itself if it can
    broadcast `visitors`, and otherwise through a runtime Bloom filter.
    """
    # This only drops nulls, but Spark builds a runtime Bloom filter only from a scan with a selective predicate.
    visitor_ids = visitors.filter("client_id >= ''").select("client_id")
    return (
        get_latest_sessions(sessions, rules)
        .join(visitor_ids, "client_id", "left_semi")
        .select("client_id", "last_touch")
    )


def get_bloom_filter_conf(visitor_count: int) -> dict[str, str]:
    """Return the Spark conf for a runtime Bloom filter sized for `visitor_count`, capped at `MAX_BLOOM_BITS`."""
    num_items = max(visitor_count, 1)
    num_bits = min(BLOOM_BITS_PER_VISITOR * num_items, MAX_BLOOM_BITS)
    options = {
        "enabled": "true",
        "creationSideThreshold": 2**62,
        "applicationSideScanSizeThreshold": 0,
        "expectedNumItems": num_items,
        "maxNumItems": num_items,
        "numBits": num_bits,
        "maxNumBits": num_bits,
    }
    return {
        f"spark.sql.optimizer.runtime.bloomFilter.{name}": str(value)
        for name, value in options.items()
    }


def attach_last_touch(
    df: DataFrame, sessions: DataFrame, rules: ChannelRules
) -> DataFrame:
    """Add the `last_touch` of each row's visitor. It is null, not Other, if the visitor has no session."""
    materialized = materialize(df, "awaiting-touch")
    last_touches = materialize(
        get_last_touches(materialized, sessions, rules),
        "last-touches",
        get_bloom_filter_conf(materialized.count()),
    )
    return lookup_join(materialized, last_touches, ["client_id"])
