"""Money helpers. Amounts are decimals, so totals are exact regardless of summation order. Only ratios are doubles."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import lit, try_divide

from spendtrace.functions import as_column

REVENUE_TYPE = "decimal(38,2)"
COST_TYPE = "decimal(38,6)"
MICROS_PER_UNIT = 1_000_000


def gross_up(spend: Column, media_share: Decimal, per_unit: int = 1) -> Column:
    """Convert platform spend, in `1 / per_unit` currency units, to the tenant's gross cost, to six decimal places."""
    return (spend / lit(media_share * per_unit)).cast(COST_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles. Returns null if either operand is null or the denominator is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
