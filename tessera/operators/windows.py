"""Running totals, previous-row values and per-group first rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ordinals import ordinal_within


def running_total(df: DataFrame, partition: list[str], order: str, value: Column | str,
                  out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the partition up to and including this ``order``.

    Rows with equal ``order`` share one total (a range frame); NULLs are
    skipped and the total is NULL until the first non-NULL value. The sum is
    taken per (partition, order) first, so repeated rows never pile up in one
    window partition: the window runs over one row per distinct order value.
    """
    v = F.col(value) if isinstance(value, str) else value
    daily = df.groupBy(*partition, order).agg(F.sum(v).alias("_day"))
    w = Window.partitionBy(*partition).orderBy(order)
    totals = daily.select(*partition, order, F.sum("_day").over(w).alias(out))
    return df.join(totals, [*partition, order], "inner")


def previous_values(df: DataFrame, key: str, order: list[str], values: list[str],
                    segment: Column, prefix: str = "prev_",
                    copies_of: list[str] | None = None, stretch: int = 1024) -> DataFrame:
    """Add ``prefix + v``: each value of the row just before this one within ``key`` by ``order``.

    A single key can hold a large share of all rows, so rows are windowed per
    (key, segment) instead of per key. ``segment`` is a whole number that must
    not decrease along ``order`` (for example a time bucket of the timestamp
    that leads ``order``). The first row of a segment takes the last row of the
    key's previous non-empty segment, from a one-row-per-segment table built
    with a map-side ``max_by`` aggregate. That table is split in the same way,
    into stretches of ``stretch`` segments, so no window holds a key's whole
    history. ``order`` must be unique within a key.

    ``copies_of`` names columns (with ``key``) on which equal rows are exact
    copies; one row per such group is kept. The rows are shuffled once, by
    (key, segment), and deduplicated and windowed in place.
    """
    seg = "_segment"
    rows = df.withColumn(seg, segment).repartition(key, seg)
    if copies_of:
        rows = rows.dropDuplicates([key, seg, *copies_of])
    w = Window.partitionBy(key, seg).orderBy(*order)
    rows = rows.withColumn("_rn", F.row_number().over(w))
    for v in values:
        rows = rows.withColumn(prefix + v, F.lag(v).over(w))
    lasts = df.withColumn(seg, segment).groupBy(key, seg) \
        .agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_last"))
    carry = _last_before(lasts, key, seg, stretch).select(
        F.col(key).alias("_ckey"), F.col(seg).alias("_cseg"), "_carry")
    joined = rows.join(carry, (rows[key] == carry["_ckey"]) & (rows[seg] == carry["_cseg"]), "left")
    for v in values:
        joined = joined.withColumn(
            prefix + v, F.when(F.col("_rn") == 1, F.col("_carry")[v]).otherwise(F.col(prefix + v)))
    return joined.drop(seg, "_rn", "_ckey", "_cseg", "_carry")


def _last_before(lasts: DataFrame, key: str, seg: str, stretch: int) -> DataFrame:
    """Add ``_carry`` to one row per (key, segment): ``_last`` of the key's previous segment."""
    split = lasts.withColumn("_stretch", F.floor(F.col(seg) / stretch))
    ends = split.groupBy(key, "_stretch").agg(F.max_by("_last", seg).alias("_end"))
    before = ends.select(
        F.col(key).alias("_bkey"), F.col("_stretch").alias("_bstretch"),
        F.lag("_end").over(Window.partitionBy(key).orderBy("_stretch")).alias("_before"))
    near = split.withColumn("_near", F.lag("_last").over(Window.partitionBy(key, "_stretch").orderBy(seg)))
    return near.join(before, (near[key] == before["_bkey"]) & (near["_stretch"] == before["_bstretch"]), "left") \
        .select(key, seg, F.coalesce("_near", "_before").alias("_carry"))


def keep_first(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """One row per group of ``keys`` (NULLs equal): the row with the lowest ``order``.

    A ``min_by`` aggregate is combined on the map side, so a group that holds
    a large share of the rows is reduced before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*others), F.col(order)).alias("_row"))
    return picked.select(*keys, "_row.*").select(*df.columns)


def surplus_rows(df: DataFrame, keys: list[str], order: str, out: str = "row_num",
                 partitions: int | None = None) -> DataFrame:
    """Rows numbered 2 or more within their group of ``keys`` (NULLs equal) by ascending ``order``.

    Groups with more than one row are found first with a map-side count;
    only their rows are numbered, by a range-partitioned ordinal, so a large
    group is numbered by many tasks. The repeated keys are an aggregate, so
    adaptive execution decides from their measured size whether to broadcast
    them. ``out`` holds the number.
    """
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1) \
        .select(*[F.col(k).alias(f"_g_{k}") for k in keys])
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(repeated[f"_g_{k}"])
        cond = c if cond is None else cond & c
    candidates = df.join(repeated, cond, "left_semi")
    numbered = ordinal_within(candidates, keys, [order], out, partitions=partitions)
    return numbered.where(F.col(out) >= 2).withColumn(out, F.col(out).cast("int"))


def running_max(df: DataFrame, keys: list[str], order: list[str], value: Column, segment: Column, out: str,
                before: bool = False, stretch: int = 1024) -> DataFrame:
    """Add ``out``: the largest ``value`` of the key's rows up to this one in ``order``, without this one if ``before``.

    NULLs are skipped. With a struct that starts with the columns of ``order``
    this is the latest value so far. As in ``previous_values``, rows are
    windowed per (keys, segment) and segments are bridged from a table with one
    row each, so no window holds a busy key's whole history. Rows that tie in
    ``order`` share a value unless ``before`` is set.
    """
    rows = df.withColumn("_segment", segment)
    within = Window.partitionBy(*keys, "_segment").orderBy(*order)
    so_far = within.rowsBetween(Window.unboundedPreceding, -1) if before else within
    tops = rows.groupBy(*keys, "_segment").agg(F.max(value).alias("_top")) \
        .withColumn("_stretch", F.floor(F.col("_segment") / stretch))
    earlier = lambda c, by, at: F.max(c).over(Window.partitionBy(*by).orderBy(at).rowsBetween(Window.unboundedPreceding, -1))
    stretches = tops.groupBy(*keys, "_stretch").agg(F.max("_top").alias("_top")) \
        .select(*keys, "_stretch", earlier("_top", keys, "_stretch").alias("_far"))
    carried = tops.withColumn("_near", earlier("_top", [*keys, "_stretch"], "_segment")) \
        .join(stretches, [*keys, "_stretch"]).select(*keys, "_segment", F.greatest("_near", "_far").alias("_carried"))
    return rows.withColumn("_own", F.max(value).over(so_far)).join(carried, [*keys, "_segment"]) \
        .withColumn(out, F.greatest("_own", "_carried")).drop("_segment", "_own", "_carried")


def with_run_start(df: DataFrame, key: str, start: str, end: str, gap_seconds: int, out: str) -> DataFrame:
    """Add ``out``: where the row's run began. A run ends before a ``start`` more than ``gap_seconds`` after every earlier ``end``."""
    hour = F.floor(F.unix_seconds(F.col(start).cast("timestamp")) / 3600)
    rows = running_max(df, [key], [start], F.col(end), hour, "_until", before=True)
    joined = F.col(start) - F.col("_until") <= F.make_dt_interval(secs=F.lit(gap_seconds))
    return running_max(rows, [key], [start], F.when(joined, None).otherwise(F.col(start)), hour, out).drop("_until")


def gap_runs(df: DataFrame, key: str, ts: str, gap_seconds: int, sums: list[str] = (),
             lows: list[str] = (), highs: list[str] = ()) -> DataFrame:
    """One row per run of ``key``: rows in ``ts`` order with at most ``gap_seconds`` between neighbours.

    Adds started_at and ended_at, and the runs' sums, minima and maxima of the
    named columns. Each row learns where its run began, then runs are grouped,
    combined per task first, so no window holds a busy key's whole history.
    """
    return with_run_start(df, key, ts, ts, gap_seconds, "started_at").groupBy(key, "started_at").agg(
        F.max(ts).alias("ended_at"), *[F.sum(c).alias(c) for c in sums],
        *[F.min(c).alias(c) for c in lows], *[F.max(c).alias(c) for c in highs])
