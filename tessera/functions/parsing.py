"""Parsing of text cells into typed values, all as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as typed into a sheet: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"
# Optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Month/day/year with one- or two-digit month and day.
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, with empty text as NULL."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def whole_number(c: Column | str) -> Column:
    """Count stored as text, as a bigint.

    The text is trimmed; empty text is 0; a decimal number gives its whole
    part (truncated toward zero); anything else, or NULL, gives NULL.
    """
    t = F.trim(_col(c))
    digits = F.regexp_extract(t, r"^[+-]?([0-9]*)", 1)
    magnitude = F.when(digits == "", F.lit(0).cast("long")).otherwise(digits.try_cast("long"))
    signed = F.when(t.startswith("-"), -magnitude).otherwise(magnitude)
    return (F.when(t == "", F.lit(0).cast("long"))
            .when(t.rlike(DECIMAL_PATTERN), signed)
            .otherwise(F.lit(None).cast("long")))


def decimal_number(c: Column | str) -> Column:
    """Trimmed text read as a double when it is a decimal number, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def integer_number(c: Column | str) -> Column:
    """Trimmed text read as a bigint when it is an optional sign and digits, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("long"))


def us_date(c: Column | str) -> Column:
    """Trimmed ``M/D/YYYY`` text as a date; impossible dates and other text give NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(US_DATE_PATTERN), F.try_to_date(t, "M/d/yyyy"))


def to_sale_date(c: Column | str) -> Column:
    """Calendar date of a timestamp, dropping the time of day."""
    return F.to_date(_col(c))
