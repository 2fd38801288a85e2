"""Scalar column expressions: parsing exported text and exact rounding."""

from grantscope.functions.parse import (
    AMOUNT_PATTERN,
    DATE_PATTERN,
    alias_key,
    amount_is_bad,
    date_is_bad,
    parse_amount,
    parse_amount_decimal,
    parse_export_date,
    percent_share,
    round_half_up_ratio,
    utc_date,
    utc_month,
)

__all__ = [
    "AMOUNT_PATTERN",
    "DATE_PATTERN",
    "alias_key",
    "amount_is_bad",
    "date_is_bad",
    "parse_amount",
    "parse_amount_decimal",
    "parse_export_date",
    "percent_share",
    "round_half_up_ratio",
    "utc_date",
    "utc_month",
]
