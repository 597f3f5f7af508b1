"""Scalar Column functions: label normalisation, the two amount grammars,
header date inference, file-name keys and rounded ratios."""

from statement_marts.functions.dates import (
    DATE_FORMATS,
    with_period_dates,
    year_month,
)
from statement_marts.functions.text import (
    STANDARD_INDICATORS,
    bank_from_file_name,
    is_amount_token,
    normalize_label,
    parse_amount,
    quarter_end,
    report_name_parts,
    rule_key,
    trim_ws,
)

__all__ = [
    "DATE_FORMATS",
    "STANDARD_INDICATORS",
    "bank_from_file_name",
    "is_amount_token",
    "normalize_label",
    "parse_amount",
    "quarter_end",
    "report_name_parts",
    "rule_key",
    "trim_ws",
    "with_period_dates",
    "year_month",
]
