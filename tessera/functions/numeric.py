"""Arithmetic expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent(num: Column | str, den: Column | str) -> Column:
    """``num / den * 100`` as a double; NULL when either is NULL or ``den`` is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double")) * F.lit(100.0)


def is_positive(c: Column | str) -> Column:
    """Whether a number is above 0 and finite."""
    return (_col(c) > 0) & (_col(c) < float("inf"))


def snap_to_grid(c: Column | str, step: int) -> Column:
    """Index of the nearest grid point of spacing ``step``; halves round up."""
    return F.floor(_col(c) / F.lit(step) + F.lit(0.5)).cast("int")


def wrap_degrees(c: Column | str) -> Column:
    """Signed angle in degrees wrapped to -180..179."""
    return (F.pmod(_col(c) + F.lit(180), F.lit(360)) - F.lit(180)).cast("int")


def clamp(c: Column | str, low: float, high: float) -> Column:
    """Value limited to ``low``..``high``; NULL stays NULL."""
    v = _col(c)
    return F.when(v.isNotNull(), F.least(F.greatest(v, F.lit(low)), F.lit(high)))


def discount(amount: Column | str, rate: Column | str, year: Column | str) -> Column:
    """Present value of ``amount`` paid at the end of ``year`` at ``rate``."""
    return _col(amount) / F.pow(F.lit(1.0) + _col(rate), _col(year))
