"""Text expressions for addresses, codes and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_first_comma(c: Column | str) -> tuple[Column, Column]:
    """Split at the first comma into (before, after).

    The part after the comma keeps its leading spaces. Text without a comma
    gives the whole text and NULL.
    """
    text = _col(c)
    pos = F.instr(text, ",")
    before = F.when(pos == 0, text).otherwise(text.substr(F.lit(1), pos - 1))
    after = F.when(pos > 0, text.substr(pos + 1, F.length(text)))
    return before, after


def part_from_right(c: Column | str, n: int, separators: str = ",.", max_parts: int = 4) -> Column:
    """The ``n``-th part counted from the right, cutting at any of ``separators``.

    Parts are kept exactly as written. A missing or empty part is NULL, and
    text with more than ``max_parts`` parts gives NULL for every part.
    """
    parts = F.split(_col(c), "[" + "".join("\\" + s for s in separators) + "]", -1)
    part = F.try_element_at(parts, F.lit(-n))
    return F.when((F.size(parts) <= max_parts) & (part != ""), part)


def recode_yes_no(c: Column | str) -> Column:
    """``Y`` and ``N`` (any case, trailing spaces ignored) become ``Yes`` and ``No``; others stay."""
    text = _col(c)
    key = F.lower(F.rtrim(text))
    return F.when(key == "y", F.lit("Yes")).when(key == "n", F.lit("No")).otherwise(text)


def compose_key(cols: list[Column | str], sep: str = "-") -> Column:
    """Join the columns with ``sep``, reading NULL as empty text."""
    return F.concat_ws(sep, *[F.coalesce(_col(c), F.lit("")) for c in cols])


def year_prefix(c: Column | str) -> Column:
    """First four characters of the text, or ``nan`` when it is NULL."""
    return F.substring(F.coalesce(_col(c), F.lit("nan")), 1, 4)


def matches_pattern(c: Column | str, pattern: str) -> Column:
    """SQL ``LIKE`` match that ignores case (``%`` any text, ``_`` one character)."""
    return _col(c).ilike(pattern)
