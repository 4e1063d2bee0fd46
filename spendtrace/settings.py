"""Business configuration shared by all jobs, and optional report corrections."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace
from decimal import Decimal

from spendtrace.functions.channels import (
    LAST_TOUCH_RULES,
    SESSION_RULES,
    TRAFFIC_RULES,
    ChannelRules,
)


@dataclass(frozen=True)
class PhonePlan:
    """A national phone numbering plan. Defaults to Australia's."""

    country_code: str = "61"
    leading_digits: str = "23478"
    national_length: int = 9


@dataclass(frozen=True)
class Corrections:
    """Opt-in fixes for known issues in the standard report. Each one changes published numbers.

    Attributes:
        strict_sale_phones: Add the country code to a sale's phone number only if it has the full national length.
        keep_forms_without_phone: Allow forms with no digit in the phone field to match by email.
        normalize_emails: Trim and lowercase all emails, and never match empty ones.
        whole_account_ids: Match IDs against whole entries of a registry list instead of by substring.
        count_null_status: Count invoice lines with a null status toward revenue.
        count_revenue_once: Prevent duplicate registry, contact and phone rows from multiplying revenue.
        own_ledgers_only: Count a contact's revenue only from the tenant's own ledgers.
        prefer_final_feed: Drop a recent feed row when the final feed has the same campaign and day.
        full_channel_labels: Keep Social, Display and Email as separate last-touch channels.
    """

    strict_sale_phones: bool = False
    keep_forms_without_phone: bool = False
    normalize_emails: bool = False
    whole_account_ids: bool = False
    count_null_status: bool = False
    count_revenue_once: bool = False
    own_ledgers_only: bool = False
    prefer_final_feed: bool = False
    full_channel_labels: bool = False

    @classmethod
    def names(cls) -> tuple[str, ...]:
        """Return the names of all corrections."""
        return tuple(field.name for field in fields(cls))

    @classmethod
    def all(cls) -> Corrections:
        """Return an instance with all corrections enabled."""
        return cls(**dict.fromkeys(cls.names(), True))


@dataclass(frozen=True)
class Settings:
    """Accounting and channel classification settings for one agency.

    Attributes:
        agency_ledger: The ledger in which the agency bills its tenants.
        retainer_codes: The product codes of the monthly SEO retainer in that ledger.
        time_zone: The time zone used to derive a lead's date and month.
        phone_plan: The national numbering plan.
        chat_form: The form name that identifies the chat widget, also used as the method for its leads.
        media_share: The fraction of a tenant's ad bill paid to the platform. Cost is spend divided by this value.
        campaign_types: The search campaign types that count toward cost.
        traffic_rules: Channel classification rules for aggregated site traffic.
        session_rules: Channel classification rules for individual web sessions.
        report_rules: The coarser rules that the report uses to classify a visitor's last session.
        corrections: The optional fixes to apply.
    """

    agency_ledger: str = "AGENCY"
    retainer_codes: tuple[str, ...] = (
        "SEO-1",
        "SEO-2",
        "SEO-3",
        "SEO-4",
        "SEO-5",
        "SEO-6",
    )
    time_zone: str = "Australia/Melbourne"
    phone_plan: PhonePlan = PhonePlan()
    chat_form: str = "Podium"
    media_share: Decimal = Decimal("0.75")
    campaign_types: tuple[str, ...] = ("DISPLAY", "SEARCH", "SHOPPING")
    traffic_rules: ChannelRules = TRAFFIC_RULES
    session_rules: ChannelRules = SESSION_RULES
    report_rules: ChannelRules = LAST_TOUCH_RULES
    corrections: Corrections = Corrections()

    @property
    def last_touch_rules(self) -> ChannelRules:
        """The last-touch channel rules in effect, given the enabled corrections."""
        return (
            self.session_rules
            if self.corrections.full_channel_labels
            else self.report_rules
        )

    def corrected(self, **flags: bool) -> Settings:
        """Return a copy with the given corrections enabled or disabled."""
        return replace(self, corrections=replace(self.corrections, **flags))


DEFAULT_SETTINGS = Settings()
