"""Phone number normalization for join keys. Each source is cleaned differently before the country code is added."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, regexp_replace

from spendtrace.functions.text import extract_digits
from spendtrace.settings import PhonePlan


def _national_number_pattern(plan: PhonePlan) -> str:
    return f"[{plan.leading_digits}][0-9]{{{plan.national_length - 1}}}"


def _add_country_code(phone: Column | str, pattern: str, plan: PhonePlan) -> Column:
    """Replace a full match of `pattern` with the country code and the captured number. Other values are unchanged."""
    return regexp_replace(phone, rf"\A{pattern}\z", f"{plan.country_code}$1")


def normalize_ledger_phone(phone: Column | str, plan: PhonePlan) -> Column:
    """Normalize a ledger contact's phone number. Only plain national numbers are rewritten."""
    return _add_country_code(
        phone, rf" *\+?0*({_national_number_pattern(plan)}) *", plan
    )


def normalize_form_phone(phone: Column | str, plan: PhonePlan) -> Column:
    """Normalize a form-entered phone number using all of its digits. Returns an empty string if it has none."""
    return _add_country_code(
        extract_digits(phone), f"0*({_national_number_pattern(plan)})", plan
    )


def normalize_sale_phone(
    text: Column | str, plan: PhonePlan, strict_length: bool = False
) -> Column:
    """Normalize the first number in a free-text sale field. Returns an empty string if there is none.

    Whitespace is ignored but punctuation ends the number, so `(03) 9123 4567` is parsed as `03`.
    Such fragments also get the country code unless `strict_length` is set.
    """
    first_number = regexp_extract(regexp_replace(text, r"\s+", ""), "[0-9]+", 0)
    national_pattern = (
        _national_number_pattern(plan)
        if strict_length
        else f"[{plan.leading_digits}][0-9]*"
    )
    return _add_country_code(first_number, f"0*({national_pattern})", plan)


def normalize_complete_phone(phone: Column | str, plan: PhonePlan) -> Column:
    """Apply `normalize_form_phone`, returning an empty string unless it gives a full number with the country code."""
    full_number_pattern = rf"\A{plan.country_code}[0-9]{{{plan.national_length}}}\z"
    return regexp_extract(normalize_form_phone(phone, plan), full_number_pattern, 0)
