"""Scalar column expressions used across the panel build."""

from panelforge.functions.parsing import (
    DECIMAL_PATTERN,
    ISO_DATE_PATTERN,
    month_end,
    normalize_ticker,
    parse_decimal,
    parse_iso_date,
)

__all__ = [
    "DECIMAL_PATTERN",
    "ISO_DATE_PATTERN",
    "month_end",
    "normalize_ticker",
    "parse_decimal",
    "parse_iso_date",
]
