"""Typed ingest of text records, with a rejects frame, and report validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.parsing import (
    DECIMAL_PATTERN, INTEGER_PATTERN, US_DATE_PATTERN, blank_to_null,
)

TEXT, BIGINT, DOUBLE, DATE = "text", "bigint", "double", "date"


def parses(kind: str, c: Column) -> Column:
    """Whether a trimmed, non-blank cell parses as ``kind``."""
    t = F.trim(c.cast("string"))
    if kind == BIGINT:
        return t.rlike(INTEGER_PATTERN) & t.try_cast("long").isNotNull()
    if kind == DOUBLE:
        return t.rlike(DECIMAL_PATTERN)
    if kind == DATE:
        return t.rlike(US_DATE_PATTERN) & F.try_to_date(t, "M/d/yyyy").isNotNull()
    return F.lit(True)


def typed_value(kind: str, c: Column) -> Column:
    """The cell as ``kind``: trimmed, blank as NULL; text is kept as written."""
    if kind == TEXT:
        return c
    t = blank_to_null(c.cast("string"))
    if kind == BIGINT:
        return t.try_cast("long")
    if kind == DOUBLE:
        return t.try_cast("double")
    return F.try_to_date(t, "M/d/yyyy")


def _fails(cell: Column) -> Column:
    """Whether a (name, kind, raw) cell holds a non-blank value that does not parse as its kind."""
    raw = cell["raw_value"]
    t = F.trim(raw)
    kind = cell["kind"]
    ok = (F.when(kind == BIGINT, parses(BIGINT, raw))
          .when(kind == DOUBLE, parses(DOUBLE, raw))
          .when(kind == DATE, parses(DATE, raw))
          .otherwise(F.lit(True)))
    return raw.isNotNull() & (t != "") & ~ok


def with_first_failure(df: DataFrame, fields: list[tuple[str, str]], out: str = "_fail") -> DataFrame:
    """Add ``out``: struct (reject_column, raw_value) of the first typed field whose non-blank cell fails.

    The typed cells of a row are gathered into one array in field order and a
    single check runs over its elements, so the generated code stays small
    however many fields are typed.
    """
    cells = F.array(*[F.struct(F.lit(name).alias("reject_column"), F.lit(kind).alias("kind"),
                               F.col(name).cast("string").alias("raw_value"))
                      for name, kind in fields if kind != TEXT])
    first = F.try_element_at(F.filter(cells, _fails), F.lit(1))
    return df.withColumn(out, F.when(first.isNotNull(), F.struct(
        first["reject_column"].alias("reject_column"), first["raw_value"].alias("raw_value"))))


def split_typed(df: DataFrame, fields: list[tuple[str, str]]) -> tuple[DataFrame, DataFrame]:
    """(typed rows, rejected rows) of a frame of text cells.

    Rows whose typed cells all parse (or are blank) come back typed; the rest
    come back as they were with ``reject_column`` and ``raw_value`` naming the
    first failing field. Both frames come from one flagged pass.
    """
    flagged = with_first_failure(df, fields)
    good = flagged.where(F.col("_fail").isNull()).select(
        *[typed_value(kind, F.col(name)).alias(name) for name, kind in fields])
    bad = flagged.where(F.col("_fail").isNotNull()).select(
        *df.columns, "_fail.reject_column", "_fail.raw_value")
    return good, bad
