"""Counts, pick lists, top-k, peer fills and lookup joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(df: DataFrame, lookup: DataFrame, on, how: str = "left") -> DataFrame:
    """Join a lookup table; Spark broadcasts it if its size in bytes allows."""
    return df.join(lookup, on, how)


def value_counts(df: DataFrame, col: str, out: str = "n") -> DataFrame:
    """Count of non-NULL cells per distinct value; the NULL value shows 0."""
    return df.groupBy(col).agg(F.count(col).alias(out))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``col``, NULL included once when present."""
    return df.select(col).distinct()


def dependent_values(df: DataFrame, parent: str, value: str, child: str) -> DataFrame:
    """Distinct ``child`` values among rows whose ``parent`` equals ``value`` exactly."""
    return df.where(F.col(parent) == F.lit(value)).select(child).distinct()


def top_k(df: DataFrame, order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows in ``order`` with their 1-based ``rank_col``.

    Spark plans ``orderBy().limit()`` as a per-partition top-k followed by a
    merge of ``k`` rows per partition, so no full sort is made.
    """
    from pyspark.sql import Window
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def fill_from_peers(df: DataFrame, key: str, id_col: str, col: str,
                    filled_flag: str | None = None) -> DataFrame:
    """Fill NULL ``col`` from the row of the same ``key`` with the lowest ``id_col`` that has a value.

    Donors are reduced to one row per key with a map-side ``min_by``
    aggregate, and only the rows lacking a value are joined to them; the
    other rows pass through unshuffled. Rows whose key has no donor, or whose
    key is NULL, keep their NULL. The result carries no partitioning, so a
    following aggregate still combines map-side and shuffles on its own keys.
    """
    present = df.where(F.col(col).isNotNull())
    absent = df.where(F.col(col).isNull())
    donors = present.where(F.col(key).isNotNull()) \
        .groupBy(key).agg(F.min_by(col, id_col).alias("_donor"))
    filled = absent.join(donors, key, "left")
    if filled_flag:
        present = present.withColumn(filled_flag, F.lit(False))
        filled = filled.withColumn(filled_flag, F.col("_donor").isNotNull())
    filled = filled.withColumn(col, F.col("_donor")).drop("_donor")
    return present.unionByName(filled.select(*present.columns))


def peer_candidates(df: DataFrame, key: str, id_col: str, col: str) -> DataFrame:
    """Every ordered pair (a, b) of rows with equal ``key``, different ids and NULL ``col`` on a.

    Only rows lacking a value enter the left side, so the join emits exactly
    the pairs asked for; the preview is defined as all of them.
    """
    a = df.where(F.col(col).isNull()).select(
        F.col(key).alias("_akey"), F.col(id_col).alias("_aid"), F.col(col).alias("_aval"))
    b = df.select(F.col(key).alias("_bkey"), F.col(id_col).alias("_bid"), F.col(col).alias("_bval"))
    pairs = a.join(b, (F.col("_akey") == F.col("_bkey")) & (F.col("_aid") != F.col("_bid")), "inner")
    return pairs.select(
        F.col("_akey").alias(key), F.col("_aid").alias(id_col), F.col("_bid").alias(f"peer_{id_col}"),
        F.col("_bval").alias("peer_value"), F.coalesce("_aval", "_bval").alias("filled_value"))


def assign_ids(new: DataFrame, existing: DataFrame, id_col: str, order: list[str],
               partitions: int | None = None) -> DataFrame:
    """Number ``new`` rows from the next free ``id_col`` of ``existing``, in ``order``.

    The next id is the largest existing id plus one (1 when there is none);
    rows are numbered by a range-partitioned ordinal, so the batch is never
    gathered into one task. Rows tied on ``order`` get distinct ids in an
    arbitrary order. Assumes one writer allocates ids at a time.
    """
    from tessera.operators.ordinals import ordinal_within
    base = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).scalar()
    numbered = ordinal_within(new.drop(id_col) if id_col in new.columns else new, [], order, "_ord",
                              partitions=partitions, few_groups=True)
    return numbered.withColumn(id_col, base + F.col("_ord")).drop("_ord")
