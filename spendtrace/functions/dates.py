"""Date and time helpers. Timestamps are TIMESTAMP_NTZ values in UTC, so the session time zone has no effect."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    from_utc_timestamp,
    lit,
    pmod,
    substring,
    timestamp_micros,
    trunc,
    try_make_timestamp_ntz,
    unix_micros,
    when,
)

from spendtrace.functions import as_column

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def to_local_time(utc_ts: Column | str, time_zone: str) -> Column:
    """Convert a UTC timestamp to local time. Avoids `convert_timezone`, which re-parses both zones for every row."""
    return from_micros(
        unix_micros(from_utc_timestamp(timestamp_micros(to_micros(utc_ts)), time_zone))
    )


def to_local_date(utc_ts: Column | str, time_zone: str) -> Column:
    """Convert a UTC timestamp to the local date in `time_zone`."""
    return to_local_time(utc_ts, time_zone).cast("date")


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month number that increases by one each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date from year, month and day. Returns null if any part is missing or invalid."""
    zero = lit(0)
    midnight = try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    return when(year.between(date.min.year, date.max.year), midnight.cast("date"))


def start_date() -> Column:
    """Build the date of a professional-network record from its separate year, month and day columns."""
    return date_from_parts(col("start_year"), col("start_month"), col("start_day"))


def parse_date_prefix(col_name: str) -> Column:
    """Parse the yyyyMMdd prefix of a string column. Returns null if it is malformed or not a valid date."""
    parts = (
        substring(col_name, start, width).cast("int")
        for start, width in ((1, 4), (5, 2), (7, 2))
    )
    return when(col(col_name).rlike(r"\A[0-9]{8}"), date_from_parts(*parts))


def to_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return call_function("div", as_column(timestamp) - expr(_EPOCH), expr(_MICROSECOND))


def from_micros(epoch_micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp. Inverse of `to_micros`."""
    return expr(_EPOCH) + expr(_MICROSECOND) * epoch_micros


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding down even for negative numbers."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def micros(span: timedelta) -> int:
    """Convert a timedelta to microseconds."""
    return span // timedelta(microseconds=1)


def add_months(month: date, num_months: int) -> date:
    """Return the first day of the month that is `num_months` after `month`."""
    year, index = divmod(month.year * 12 + month.month - 1 + num_months, 12)
    return date(year, index + 1, 1)
