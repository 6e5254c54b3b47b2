"""Scalar building blocks: native Spark column expressions, no Python UDFs."""

from ledgerflow.functions.dates import (
    add_months,
    business_days,
    day_number,
    hours_crossed,
    is_weekend_day,
    midnight,
    month_start,
    months_crossed,
    ts_literal,
    weeks_crossed,
    years_crossed,
)
from ledgerflow.functions.logic import count_where, flag, ladder, ratio_or, zero_if_null
from ledgerflow.functions.masking import MASK_VALUE, identity_hash, mask_columns, mask_value, surrogate_key
from ledgerflow.functions.text import clean_email, norm, phone_digits, strip_whitespace

__all__ = [
    "MASK_VALUE",
    "add_months",
    "business_days",
    "clean_email",
    "count_where",
    "day_number",
    "flag",
    "hours_crossed",
    "identity_hash",
    "is_weekend_day",
    "ladder",
    "mask_columns",
    "mask_value",
    "midnight",
    "month_start",
    "months_crossed",
    "norm",
    "phone_digits",
    "ratio_or",
    "strip_whitespace",
    "surrogate_key",
    "ts_literal",
    "weeks_crossed",
    "years_crossed",
    "zero_if_null",
]
