"""Column expressions that parse landed text into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation. A value that does not parse becomes null; the matching
``is_*`` expression tells a bad value apart from an ordinary null, which is
what the all-or-nothing batch checks need.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional fraction, optional
# exponent, with surrounding spaces allowed. Both patterns end in \z because $
# would also accept a newline at the end.
NUMBER_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *\z"

# ISO-8601 date-time with an optional 1-6 digit fraction and a 'Z' or
# +hh:mm / -hh:mm offset.
ISO_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})\z"
)

_MAX_DOUBLE = 1.7976931348623157e308


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_number(text: Column | str) -> Column:
    """The double value of decimal text, or null if it is not a finite number."""
    t = _col(text)
    value = F.trim(t).try_cast("double")
    return F.when(t.rlike(NUMBER_PATTERN) & (F.abs(value) <= F.lit(_MAX_DOUBLE)), value)


def is_finite_number(text: Column | str) -> Column:
    """True when the text is a finite decimal number; false for null text."""
    return F.coalesce(finite_number(text).isNotNull(), F.lit(False))


def iso_timestamp(text: Column | str) -> Column:
    """The UTC instant of ISO-8601 text with a zone, or null if it does not parse.

    The layout is checked first, then the calendar: '2025-02-30T...' matches
    the layout but is not a date, so it gives null as well.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_TIMESTAMP_PATTERN), t.try_cast("timestamp"))


def empty_to_null(text: Column | str) -> Column:
    """'' becomes null; any other text, padded or not, is kept as it is."""
    t = _col(text)
    return F.when(t != F.lit(""), t)


def is_empty(text: Column | str) -> Column:
    """True for null or '' text."""
    t = _col(text)
    return t.isNull() | (t == F.lit(""))


def fold_text(text: Column | str) -> Column:
    """Trim surrounding spaces and lower-case, to compare spellings loosely."""
    return F.lower(F.trim(_col(text)))


def cents(amount: Column | str) -> Column:
    """Money as whole cents: amount x 100 rounded half away from zero."""
    return F.round(_col(amount) * F.lit(100)).cast("long")

