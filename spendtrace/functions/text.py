"""Normalization of emails, visitor ids and account ids."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    col,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    split,
    trim,
    when,
)

# Prefixes that the analytics cookie adds to visitor ids and the social platform adds to account ids.
COOKIE_PREFIX = r"GA1\.[0-9]\."
SOCIAL_ACCOUNT_PREFIX = "act_"


def has_digit(col_name: str) -> Column:
    """Check whether the column contains an ASCII digit."""
    return col(col_name).rlike("[0-9]")


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(text, "[^0-9]+", "")


def blank_to_null(text: Column) -> Column:
    """Convert empty strings to null so that they never match in a join."""
    return nullif(text, lit(""))


def normalize_visitor_id(cookie: Column | str) -> Column:
    """Strip the cookie prefix from a visitor id to match the format used in web sessions."""
    return regexp_replace(cookie, COOKIE_PREFIX, "")


def normalize_social_account_id(account_id: Column | str) -> Column:
    """Strip the prefix from a social ad account id to match the format used in the registry."""
    return replace(account_id, lit(SOCIAL_ACCOUNT_PREFIX), lit(""))


def normalized_email(email: Column | str) -> Column:
    """Lowercase an email and trim spaces. Returns null if the result is empty."""
    return blank_to_null(lower(trim(email)))


def identity_email(email: str) -> Column:
    """Lowercase an email and trim all surrounding whitespace. Returns null unless it contains an `@`."""
    return when(col(email).contains("@"), lower(btrim(email, lit(string.whitespace))))


def split_distinct_entries(text: Column | str) -> Column:
    """Split a comma-separated string into an array of distinct, non-empty entries, trimmed of spaces."""
    return array_distinct(array_remove(split(trim(text), " *, *"), ""))
