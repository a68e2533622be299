"""Column expressions that turn delivered text and dirty numbers into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen and never call into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text ISO calendar date: four-digit year, two-digit month and day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Whole-text decimal number: optional sign, digits with an optional fraction or
# a fraction alone, then an optional exponent. Rejects '.', '', 'NaN', 'inf',
# '1.5d', '2f' and anything with spaces.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Leading or trailing white space.
_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_ticker(c: str | Column) -> Column:
    """Instrument code with surrounding white space removed, in upper case."""
    return F.upper(F.regexp_replace(_col(c), _EDGE_SPACE, ""))


def parse_iso_date(c: str | Column) -> Column:
    """Date when the text is exactly ``yyyy-MM-dd`` and names a real day, else NULL.

    The pattern guard rejects lenient forms such as ``2019-2-3`` or padded text;
    ``try_to_date`` then rejects impossible days such as ``2019-02-30``.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def parse_decimal(c: str | Column) -> Column:
    """Double written by the text when it is a plain decimal number, else NULL.

    Never NaN or infinite: overflowing exponents become NULL too.
    """
    c = _col(c)
    v = c.try_cast("double")
    return F.when(c.rlike(DECIMAL_PATTERN) & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


def month_end(c: str | Column) -> Column:
    """Calendar month of a date, labelled by its last day."""
    return F.last_day(_col(c))
