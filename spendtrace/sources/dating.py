"""Event date expressions for the raw tables, which store dates in different formats."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col

from spendtrace.functions.dates import add_months, parse_date_prefix, start_date

# Dates are used as stored, without time zone conversion, and are null when unparseable.
# Tables not listed here hold account and contact reference data rather than events.
ROW_DATE_EXPRESSIONS: dict[str, Callable[[], Column]] = {
    "invoices": lambda: col("invoice_date"),
    "uploaded_sales": lambda: col("sale_date"),
    "web_forms": lambda: col("lead_utc").cast("date"),
    "phone_calls": lambda: col("lead_utc").cast("date"),
    "ad_days": lambda: col("ad_date"),
    "pro_days": start_date,
    "site_traffic": lambda: parse_date_prefix("minute_stamp"),
    "web_sessions": lambda: col("start_time").cast("date"),
}


def build_month_predicate(table: str, month: date) -> Column:
    """Build a month filter on stored columns so that predicate pushdown can skip other files.

    Rows with an invalid day of month also pass; their date parses to null, so no monthly total includes them.
    """
    if table == "site_traffic":
        return col("minute_stamp").startswith(f"{month.year:04}{month.month:02}")
    if table == "pro_days":
        return (col("start_year") == month.year) & (col("start_month") == month.month)
    row_date = ROW_DATE_EXPRESSIONS[table]()
    return (row_date >= month) & (row_date < add_months(month, 1))
