"""Global ordinals and prefix sums without sending a whole group to one task.

A window partitioned by a group puts every row of that group in one task,
and an unpartitioned window puts the whole table there. These operators range
partition the rows on (group, order) instead, so a large group is spread over
many tasks; each task numbers its own rows, and a small table of per-partition
counts turns the local numbers into global ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.workspace import ensure_checkpoint_dir


def _range_partitioned(df: DataFrame, keys: list[str], partitions: int | None) -> DataFrame:
    """Range partition on ``keys``.

    Without an explicit count, adaptive execution may merge neighbouring
    ranges of small data; merged partitions are still contiguous ranges in
    key order, which is all the numbering below relies on.
    """
    if partitions:
        return df.repartitionByRange(partitions, *keys)
    return df.repartitionByRange(*keys)


def ordinal_within(df: DataFrame, group_cols: list[str], order_cols: list[str], out: str,
                   partitions: int | None = None, few_groups: bool = False) -> DataFrame:
    """Add ``out``: the 1-based place of each row within its group in ``order_cols``.

    ``order_cols`` should be unique within a group (ties get distinct numbers
    in an arbitrary order). NULL group values form their own group. Set
    ``few_groups`` when the number of groups is small and fixed (such as one
    group per column of a table): the table of partition offsets, at most
    ``partitions + groups`` rows, is then broadcast instead of shuffled.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = [*group_cols, *order_cols]
    ranged = (_range_partitioned(df, keys, partitions)
              .sortWithinPartitions(*keys)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    # Freeze partition ids and positions: both uses below must see the same numbering.
    ranged = ranged.checkpoint(eager=True)
    spans = ranged.groupBy("_part", *group_cols).agg(
        F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.select(
        F.col("_part").alias("_opart"),
        *[F.col(g).alias(f"_o_{g}") for g in group_cols],
        "_start",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    if few_groups:
        offsets = F.broadcast(offsets)
    cond = (ranged["_part"] == offsets["_opart"])
    for g in group_cols:
        cond = cond & ranged[g].eqNullSafe(offsets[f"_o_{g}"])
    joined = ranged.join(offsets, cond, "inner")
    return (joined.withColumn(out, (F.col("_base") + F.col("_pos") - F.col("_start") + 1).cast("long"))
            .drop("_part", "_pos", "_opart", "_start", "_base", *[f"_o_{g}" for g in group_cols]))


def prefix_sum_within(df: DataFrame, group_cols: list[str], order_col: str, weight: str, out: str,
                      partitions: int | None = None, few_groups: bool = False) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over earlier rows of the group in ``order_col``.

    Rows must be unique in (group, order). The sum excludes the row itself.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = [*group_cols, order_col]
    ranged = (_range_partitioned(df, keys, partitions)
              .withColumn("_part", F.spark_partition_id())).checkpoint(eager=True)
    totals = ranged.groupBy("_part", *group_cols).agg(F.sum(weight).alias("_w"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("_part").alias("_opart"),
        *[F.col(g).alias(f"_o_{g}") for g in group_cols],
        F.coalesce(F.sum("_w").over(before), F.lit(0)).alias("_base"))
    if few_groups:
        offsets = F.broadcast(offsets)
    # Within a range partition the group is a contiguous slice; the window below is
    # partitioned by (partition, group), so even a very large group is split.
    local = Window.partitionBy("_part", *group_cols).orderBy(order_col) \
        .rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("_local", F.coalesce(F.sum(weight).over(local), F.lit(0)))
    cond = (ranged["_part"] == offsets["_opart"])
    for g in group_cols:
        cond = cond & ranged[g].eqNullSafe(offsets[f"_o_{g}"])
    joined = ranged.join(offsets, cond, "inner")
    return (joined.withColumn(out, F.col("_base") + F.col("_local"))
            .drop("_part", "_local", "_opart", "_base", *[f"_o_{g}" for g in group_cols]))
