"""Profiles, correlations, category codes, fits and binned counts."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.numeric import clamp
from tessera.operators.ordinals import ordinal_within

# Executors receive this module's functions by value, so they need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def missing(c: str, dtype: str) -> Column:
    """True where the cell is NULL, or NaN in a floating-point column."""
    col = F.col(c)
    if dtype in ("double", "float"):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: name, 1-based position, Spark type name and missing share (0 to 1).

    One aggregate pass computes every share; the single result row is then
    turned into one row per column.
    """
    dtypes = df.dtypes
    agg = df.agg(*[F.avg(missing(c, t).cast("double")).alias(f"_m{i}")
                   for i, (c, t) in enumerate(dtypes)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                        F.lit(t).alias("data_type"), F.col(f"_m{i}").alias("missing_share"))
               for i, (c, t) in enumerate(dtypes)]
    return agg.select(F.inline(F.array(*entries)))


def pearson(a: str, b: str) -> Column:
    """Pearson correlation of two numeric columns over rows where both are present.

    NULL with fewer than two such rows or when either column is constant over
    them; constancy is checked exactly (min below max), since merged sums of
    squares can keep rounding noise for a constant column.
    """
    x, y = F.col(a), F.col(b)
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    both = x.isNotNull() & y.isNotNull()
    varies = F.coalesce((F.min(F.when(both, x)) < F.max(F.when(both, x)))
                        & (F.min(F.when(both, y)) < F.max(F.when(both, y))), F.lit(False))
    if a == b:
        return F.when(varies, F.lit(1.0))
    return F.when(varies, clamp(r, -1.0, 1.0))


def _pair_moments(cols: int, means: list[float]):
    """Arrow function: per task, one row of sums, minima and maxima for each pair of the upper triangle.

    A pair counts the rows where both values are present. Values are taken
    from the columns' means, so that large ones don't cancel.
    """
    first, second = np.triu_indices(cols)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((4, cols, cols))
        low, high = np.full((cols, cols), np.inf), np.full((cols, cols), -np.inf)
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]).astype(float)
            there = ~np.isnan(x)
            for j in range(cols):
                both = x[there[:, j]]
                low[:, j] = np.fmin(low[:, j], np.fmin.reduce(both, initial=np.inf))
                high[:, j] = np.fmax(high[:, j], np.fmax.reduce(both, initial=-np.inf))
            x = np.where(there, x - means, 0.0)
            there = there.astype(float)
            sums += [there.T @ there, x.T @ there, (x * x).T @ there, x.T @ x]
        n, total, squares, products = sums
        yield pa.RecordBatch.from_arrays(
            [pa.array(v) for v in (first, second, n[first, second], total[first, second], total[second, first],
                                   squares[first, second], squares[second, first], products[first, second],
                                   low[first, second], high[first, second], low[second, first], high[second, first])],
            ["a", "b", "n", "x", "y", "xx", "yy", "xy", "x_min", "x_max", "y_min", "y_max"])

    return moments


def corr_pairs(df: DataFrame, cols: list[str]) -> DataFrame:
    """Long table (col_a, col_b, corr) over every ordered pair of ``cols``, diagonal included.

    Each task reduces its rows to one row per pair with matrix products, so
    only ``pairs x tasks`` small rows move. NaN counts as missing. ``df`` is
    read twice, first for the means: store it when it is costly to derive.
    """
    values = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    means = values.agg(*[F.avg(F.when(~F.isnan(c), F.col(c))) for c in cols]).first()
    found = values.mapInArrow(
        _pair_moments(len(cols), [m or 0.0 for m in means]),
        "a long, b long, n double, x double, y double, xx double, yy double, xy double,"
        " x_min double, x_max double, y_min double, y_max double")
    total = found.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ("n", "x", "y", "xx", "yy", "xy")],
                                        *[F.min(c).alias(c) for c in ("x_min", "y_min")],
                                        *[F.max(c).alias(c) for c in ("x_max", "y_max")])
    n, x, y = F.col("n"), F.col("x"), F.col("y")
    r = F.try_divide(F.col("xy") - x * y / n, F.sqrt((F.col("xx") - x * x / n) * (F.col("yy") - y * y / n)))
    varies = (F.col("x_min") < F.col("x_max")) & (F.col("y_min") < F.col("y_max"))
    corr = F.when(varies, F.when(F.col("a") == F.col("b"), 1.0).otherwise(clamp(r, -1.0, 1.0)))
    names = F.array(*[F.lit(c) for c in cols])
    upper = total.select(names[F.col("a")].alias("col_a"), names[F.col("b")].alias("col_b"), corr.alias("corr"))
    lower = F.struct(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "corr")
    own = F.struct("col_a", "col_b", "corr")
    return upper.select(F.inline(F.when(F.col("col_a") == F.col("col_b"), F.array(own)).otherwise(F.array(own, lower))))


def category_codes(df: DataFrame, cols: list[str], partitions: int | None = None) -> DataFrame:
    """Dictionary (column_name, value, code) for text columns.

    A value's code is its zero-based place among the column's distinct
    non-NULL values in binary (code point) order; NULL has code -1 when the
    column holds NULLs. The ordinal is computed over range partitions, so a
    column with many distinct values is numbered by many tasks.
    """
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols])))
    distinct = long.distinct()
    present = distinct.where(F.col("value").isNotNull())
    numbered = ordinal_within(present, ["column_name"], ["value"], "_ord",
                              partitions=partitions, few_groups=True)
    codes = numbered.select("column_name", "value", (F.col("_ord") - 1).cast("int").alias("code"))
    nulls = distinct.where(F.col("value").isNull()).select(
        "column_name", "value", F.lit(-1).alias("code"))
    return codes.unionByName(nulls)


def encode_with_codes(df: DataFrame, codes: DataFrame, cols: list[str]) -> DataFrame:
    """Replace each text column by its code from ``codes``; NULL becomes -1.

    The dictionary is stored once, so the per-column joins read it instead of
    deriving the codes again, and Spark broadcasts a column's part if its size
    in bytes allows.
    """
    from tessera.sources import materialize, run_folder
    spark = df.sparkSession
    codes = materialize(spark, codes.where(F.col("value").isNotNull()), run_folder(spark, "category-codes"))
    out = df
    for c in cols:
        d = codes.where(F.col("column_name") == c) \
            .select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_code_{c}"))
        out = out.join(d, out[c] == d[f"_v_{c}"], "left") \
            .withColumn(c, F.coalesce(F.col(f"_code_{c}"), F.lit(-1))) \
            .drop(f"_v_{c}", f"_code_{c}")
    return out


def linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: n, slope, intercept and r2 of the least-squares line ``y = intercept + slope * x``."""
    xs, ys = F.col(x), F.col(y)
    both = xs.isNotNull() & ys.isNotNull()
    defined = (F.regr_count(ys, xs) >= 2) & (F.min(F.when(both, xs)) < F.max(F.when(both, xs)))
    r = pearson(x, y)
    return df.agg(
        F.regr_count(ys, xs).alias("n"),
        F.when(defined, F.regr_slope(ys, xs)).alias("slope"),
        F.when(defined, F.regr_intercept(ys, xs)).alias("intercept"),
        F.when(defined, F.pow(r, 2)).alias("r2"))


def with_bounds(df: DataFrame, cols: list[str]) -> DataFrame:
    """Attach each column's minimum and maximum (``_min_c``, ``_max_c``) to every row.

    The bounds are scalar subqueries over the same frame; Spark computes them
    once, in one aggregate, and reads them as constants in the projection.
    """
    return df.withColumns({
        **{f"_min_{c}": df.agg(F.min(c)).scalar() for c in cols},
        **{f"_max_{c}": df.agg(F.max(c)).scalar() for c in cols},
    })


def equal_width_bin(c: str, bins: int) -> Column:
    """Bin 1..``bins`` of ``c`` between its attached bounds; the maximum lands in the last bin."""
    lo, hi = F.col(f"_min_{c}"), F.col(f"_max_{c}")
    raw = F.floor((F.col(c) - lo) / (hi - lo) * F.lit(bins)) + 1
    binned = F.when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(bins)))
    return F.when(F.col(c).isNotNull(), binned).cast("int")


def scatter_bins(df: DataFrame, x: str, y: str, bins: int,
                 x_out: str = "x_bin", y_out: str = "y_bin") -> DataFrame:
    """Counts of rows per (x bin, y bin) cell over equal-width bins of each axis."""
    bounded = with_bounds(df, [x, y])
    return bounded.groupBy(equal_width_bin(x, bins).alias(x_out),
                           equal_width_bin(y, bins).alias(y_out)).agg(F.count(F.lit(1)).alias("n"))


def average_ranks(df: DataFrame, cols: list[str], weight: str,
                  partitions: int | None = None) -> DataFrame:
    """Average rank of every distinct value of each column, over weighted rows.

    Returns (column_name, value, avg_rank) where tied values take the mean of
    the ranks they span. The running count of smaller values comes from a
    range-partitioned prefix sum, not from one sorted task.
    """
    from tessera.operators.ordinals import prefix_sum_within
    counts = None
    for c in cols:
        part = df.groupBy(F.col(c).cast("double").alias("value")).agg(F.sum(weight).alias("_c")) \
            .withColumn("column_name", F.lit(c))
        counts = part if counts is None else counts.unionByName(part)
    ranked = prefix_sum_within(counts, ["column_name"], "value", "_c", "_before",
                               partitions=partitions, few_groups=True)
    return ranked.select("column_name", "value",
                         (F.col("_before") + (F.col("_c") + 1) / 2.0).alias("avg_rank"))


def spearman(df: DataFrame, x: str, y: str, partitions: int | None = None) -> DataFrame:
    """One row (n, spearman) over rows where both columns are present.

    Rows are first reduced to distinct (x, y) pairs with counts, ranks are
    attached by joins on value, and the correlation is taken over weighted
    pairs. Without such rows n is 0; the correlation is NULL if a column is constant.
    """
    used = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    pairs = used.groupBy(F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")) \
        .agg(F.count(F.lit(1)).alias("_w"))
    ranks = average_ranks(pairs.select(F.col("_x").alias(x), F.col("_y").alias(y), "_w"),
                          [x, y], "_w", partitions)
    rx = ranks.where(F.col("column_name") == x).select(F.col("value").alias("_x"),
                                                        F.col("avg_rank").alias("_rx"))
    ry = ranks.where(F.col("column_name") == y).select(F.col("value").alias("_y"),
                                                        F.col("avg_rank").alias("_ry"))
    ranked = pairs.join(rx, "_x").join(ry, "_y")
    w = F.col("_w").cast("double")
    # Ranks are taken from their mean, so that large ones don't cancel.
    mean = (pairs.agg(F.sum("_w")).scalar() + 1) / 2.0
    dx, dy = F.col("_rx") - mean, F.col("_ry") - mean
    rho = F.try_divide(F.sum(w * dx * dy), F.sqrt(F.sum(w * dx * dx) * F.sum(w * dy * dy)))
    varies = (F.min("_x") < F.max("_x")) & (F.min("_y") < F.max("_y"))
    return ranked.agg(F.coalesce(F.sum("_w"), F.lit(0)).cast("long").alias("n"),
                      F.when(varies, clamp(rho, -1.0, 1.0)).alias("spearman"))
