"""Ordered rules that classify a visit's traffic source into a marketing channel."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, expr, get, length, lit, when

SEO = "SEO"
GOOGLE_ADS = "Google Ads"
FACEBOOK_ADS = "Facebook Ads"
LINKEDIN = "LinkedIn"
SOCIAL = "Social"
DIRECT = "Direct"
DISPLAY = "Display"
EMAIL = "Email"
OTHER = "Other"
UNKNOWN = "Unknown"

# A channel index and a timestamp must pack into a single 64-bit integer.
MAX_CHANNELS = 32


@dataclass(frozen=True)
class ChannelRules:
    """Ordered (channel, Spark SQL predicate) pairs. The first matching rule applies; null counts as false.

    Predicates may reference `src` and `med` as well as the input columns, so apply `with_normalized_source_medium`
    first. Channels are indexed alphabetically, so a set of channels fits in an integer bitmask and can be
    aggregated without shuffling strings.
    """

    rules: tuple[tuple[str, str], ...]
    fallback: str = OTHER

    def __post_init__(self) -> None:
        if len(self.channels) > MAX_CHANNELS:
            raise ValueError(f"rules may name at most {MAX_CHANNELS} channels")

    @property
    def channels(self) -> tuple[str, ...]:
        """All channels the rules can produce, sorted alphabetically."""
        return tuple(sorted({self.fallback, *(channel for channel, _ in self.rules)}))

    def relabelled(self, labels: Mapping[str, str]) -> ChannelRules:
        """Return a copy with the same predicates and with channels renamed according to `labels`."""
        rules = tuple(
            (labels.get(channel, channel), predicate)
            for channel, predicate in self.rules
        )
        return ChannelRules(rules, labels.get(self.fallback, self.fallback))

    def label(self) -> Column:
        """Return the row's channel name."""
        return self._choose(str)

    def position(self) -> Column:
        """Return the index of the row's channel in `channels`."""
        return self._choose(self.channels.index)

    def bit(self) -> Column:
        """Return a bitmask with only the bit for the row's channel set."""
        return self._choose(lambda channel: 1 << self.channels.index(channel)).cast(
            "bigint"
        )

    def name_at(self, index: Column) -> Column:
        """Return the channel name at `index`, or null if the index is null."""
        return get(lit(list(self.channels)), index.cast("int"))

    def _choose(self, value_fn: Callable[[str], object]) -> Column:
        case_expr = when(lit(False), None)
        for channel, predicate in self.rules:
            case_expr = case_expr.when(expr(predicate), value_fn(channel))
        return case_expr.otherwise(value_fn(self.fallback))


def with_normalized_source_medium(visits_df: DataFrame) -> DataFrame:
    """Add the lowercased source and medium as `src` and `med`, so that each rule doesn't have to lowercase them."""
    return visits_df.selectExpr("*", "lower(source) AS src", "lower(medium) AS med")


def first_channel_index(channel_mask: Column) -> Column:
    """Return the index of the alphabetically first channel in a non-zero bitmask."""
    return bit_count(channel_mask.bitwiseXOR(channel_mask - 1)) - 1


def last_channel_index(channel_mask: Column) -> Column:
    """Return the index of the alphabetically last channel in a non-zero bitmask."""
    return length(F.bin(channel_mask)) - 1


def fill_unknown_channel(channel: Column | str) -> Column:
    """Replace a null channel with the `UNKNOWN` label."""
    return coalesce(channel, lit(UNKNOWN))


# Rules on the source, medium, network and channel values that web analytics tools emit, in order of precedence.
_PAID_CLICK_PREDICATE = "med IN ('cpc', 'ppc')"
_ORGANIC_AND_SOCIAL_RULES = (
    (SEO, "medium = 'organic'"),
    (
        FACEBOOK_ADS,
        f"{_PAID_CLICK_PREDICATE} AND src LIKE ANY ('%facebook%', 'social')",
    ),
    (LINKEDIN, f"{_PAID_CLICK_PREDICATE} AND src LIKE '%linkedin%'"),
    (
        SOCIAL,
        "src LIKE ANY ('%facebook%', '%instagram%', '%linkedin%', '%lnkd.in%', 'social') OR med = 'social'",
    ),
)
TRAFFIC_RULES = ChannelRules(
    (
        *_ORGANIC_AND_SOCIAL_RULES,
        (
            GOOGLE_ADS,
            "medium IN ('cpc', 'ppc') AND network <> 'Content' AND src = 'google'",
        ),
        (DIRECT, "source = '(direct)' AND medium IN ('(not set)', '(none)')"),
        (DISPLAY, "medium IN ('display', 'cpm', 'banner') OR network = 'Content'"),
        (EMAIL, "medium = 'email'"),
    )
)
SESSION_RULES = ChannelRules(
    (
        *_ORGANIC_AND_SOCIAL_RULES,
        (GOOGLE_ADS, "channel LIKE '%Paid Search%' AND src = 'google'"),
        (DIRECT, "channel = 'Direct'"),
        (DISPLAY, "channel = 'Display'"),
        (EMAIL, "medium = 'email'"),
    )
)
LAST_TOUCH_RULES = SESSION_RULES.relabelled(
    {SOCIAL: LINKEDIN, DISPLAY: OTHER, EMAIL: OTHER}
)
