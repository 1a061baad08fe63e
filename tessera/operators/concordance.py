"""Kendall tau-b without enumerating row pairs or sending a large key to one task.

Rows are reduced to distinct (x, y) cells with counts w. Ordering the cells by
(x, y), the pair sum S = sum of w_i w_j sign(dx) sign(dy) equals
M - E, where M sums w_i w_j sign(y_j - y_i) over cell pairs i before j in that
order and E sums w_i w_j over pairs sharing x (counted as rising in M, but
tied in truth). E is a plain aggregate.

M is split by range partitioning the ordered cells into blocks (cells are
distinct, so blocks stay balanced even when one x value is very common):

* pairs inside a block are counted per block by a divide-and-conquer count
  in numpy;
* pairs across blocks are counted by sweeping the cells in (y, block, x)
  order, range partitioned into chunks: each cell needs the weight of earlier
  cells from earlier blocks, which a distributed (chunk, block) weight table
  supplies across chunks. Cells with equal y in earlier blocks are tied, not
  rising; their share is again a plain aggregate.

The number of blocks follows the number of cells, so a task's work stays the
same however large the table is.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.numeric import clamp
from tessera.sources.workspace import ensure_checkpoint_dir

# Executors receive this module's functions by value, so they need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELLS_PER_BLOCK = 500_000


def _earlier_smaller(pos_order_y: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position j: weight of earlier positions with smaller y, and with equal y.

    ``pos_order_y`` holds y in position order. Divide and conquer over
    position runs of doubling size: at each level every right run counts the
    weights of its left neighbour run below and equal to each of its y
    values, all runs at once with one vectorised sort.
    """
    m = len(pos_order_y)
    less = np.zeros(m, dtype=np.float64)
    equal = np.zeros(m, dtype=np.float64)
    if m < 2:
        return less, equal
    pos = np.arange(m)
    y_rank = np.unique(pos_order_y, return_inverse=True)[1].astype(np.int64)
    size = 1
    while size < m:
        pair = pos // (2 * size)
        side = (pos // size) % 2
        order = np.lexsort((side, y_rank, pair))
        p, yr, sd = pair[order], y_rank[order], side[order]
        left_w = np.where(sd == 0, w[order], 0.0)
        upto = np.r_[0.0, np.cumsum(left_w)]
        pair_start = np.r_[0, np.flatnonzero(np.diff(p)) + 1]
        pair_base = np.repeat(upto[pair_start], np.diff(np.r_[pair_start, m]))
        key_start = np.r_[0, np.flatnonzero((np.diff(p) != 0) | (np.diff(yr) != 0)) + 1]
        key_len = np.diff(np.r_[key_start, m])
        below_key = np.repeat(upto[key_start], key_len) - pair_base
        key_left = np.repeat(np.add.reduceat(left_w, key_start), key_len)
        right = sd == 1
        less[order[right]] += below_key[right]
        equal[order[right]] += key_left[right]
        size *= 2
    return less, equal


def _within_block(pdf: pd.DataFrame) -> pd.DataFrame:
    """M over pairs of cells inside one block, in (x, y) order."""
    pdf = pdf.sort_values(["x", "y"], kind="mergesort")
    y = pdf["y"].to_numpy(dtype=np.float64)
    w = pdf["w"].to_numpy(dtype=np.float64)
    less, equal = _earlier_smaller(y, w)
    greater = (np.cumsum(w) - w) - less - equal
    return pd.DataFrame({"s": [float(np.sum(w * (less - greater)))]})


def _across_blocks(cells: pd.DataFrame, weights: pd.DataFrame) -> pd.DataFrame:
    """One chunk of the (y, block, x) order: sum of w_j * (2 A_j - weight of earlier blocks).

    A_j is the weight of cells before j in that order that lie in an earlier
    block; ``weights`` has, per block, the part from earlier chunks (``base``)
    and the weight of all earlier blocks (``before``).
    """
    cells = cells.sort_values(["y", "_xb", "x"], kind="mergesort")
    weights = weights.sort_values("_xb")
    w = cells["w"].to_numpy(dtype=np.float64)
    block = cells["_xb"].to_numpy(dtype=np.int64)
    at = np.searchsorted(weights["_xb"].to_numpy(), block)
    a = weights["base"].to_numpy()[at] + _earlier_smaller(block, w)[0]
    return pd.DataFrame({"s": [float(np.sum(w * (2 * a - weights["before"].to_numpy()[at])))]})


def _earlier_weights(by_y: DataFrame, blocks: int) -> DataFrame:
    """Per chunk and block: weight of earlier blocks, in earlier chunks (``base``) and in all (``before``).

    Running sums need every (chunk, block), with or without cells. That grid
    is far smaller than the cells, and no window holds more than ``blocks`` rows.
    """
    spark = by_y.sparkSession
    grid = spark.range(blocks * blocks).select(
        F.floor(F.col("id") / blocks).cast("int").alias("_yq"), (F.col("id") % blocks).cast("int").alias("_xb"))
    found = by_y.groupBy("_yq", "_xb").agg(F.sum("w").alias("w"))
    filled = grid.join(found, ["_yq", "_xb"], "left").fillna(0.0, ["w"])
    chunks = Window.partitionBy("_xb").orderBy("_yq")
    earlier = Window.partitionBy("_yq").orderBy("_xb").rowsBetween(Window.unboundedPreceding, -1)
    sums = filled.select("_yq", "_xb", (F.sum("w").over(chunks) - F.col("w")).alias("_above"),
                         F.sum("w").over(Window.partitionBy("_xb")).alias("_all"))
    return sums.select("_yq", "_xb", F.coalesce(F.sum("_above").over(earlier), F.lit(0.0)).alias("base"),
                       F.coalesce(F.sum("_all").over(earlier), F.lit(0.0)).alias("before"))


def kendall_tau_b(df: DataFrame, x: str, y: str, blocks: int | None = None) -> DataFrame:
    """One row (n, kendall_tau_b) over rows where both columns are present.

    tau-b = S / sqrt((P - Tx) * (P - Ty)) with P = n(n-1)/2 and Tx, Ty the
    pairs tied in each column; NULL when n < 2 or a column is constant.
    ``blocks`` sets the number of blocks and of chunks; by default one for
    every ``CELLS_PER_BLOCK`` distinct (x, y) cells, but not fewer than 8.
    """
    ensure_checkpoint_dir(df.sparkSession)
    used = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()) \
        .select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    cells = used.groupBy("x", "y").agg(F.count(F.lit(1)).cast("double").alias("w")).checkpoint(eager=True)
    k = blocks or max(8, -(-cells.count() // CELLS_PER_BLOCK))
    by_x = cells.repartitionByRange(k, "x", "y").withColumn("_xb", F.spark_partition_id()) \
        .checkpoint(eager=True)
    by_y = by_x.repartitionByRange(k, "y", "_xb", "x").withColumn("_yq", F.spark_partition_id()) \
        .checkpoint(eager=True)

    within = by_x.groupBy("_xb").applyInPandas(_within_block, "s double")
    across = by_y.groupBy("_yq").cogroup(_earlier_weights(by_y, k).groupBy("_yq")).applyInPandas(_across_blocks, "s double")
    rising = within.unionByName(across).agg(F.coalesce(F.sum("s"), F.lit(0.0))).scalar()

    def shared_pairs(key: list[str], group: str):
        # Sum over groups of ``group`` of the pair products of their ``key`` sub-totals.
        parts = by_y.groupBy(*key).agg(F.sum("w").alias("t"))
        per = parts.groupBy(group).agg(((F.pow(F.sum("t"), 2) - F.sum(F.col("t") * F.col("t"))) / 2)
                                       .alias("p"))
        return per.agg(F.coalesce(F.sum("p"), F.lit(0.0))).scalar()

    same_x = shared_pairs(["x", "y"], "x")
    same_y_across = shared_pairs(["y", "_xb"], "y")
    s = rising - same_x - same_y_across

    def ties(c: str):
        counts = used.groupBy(c).agg(F.count(F.lit(1)).cast("double").alias("c"))
        return counts.agg(F.coalesce(F.sum(F.col("c") * (F.col("c") - 1) / 2), F.lit(0.0))).scalar()

    n = F.col("n")
    pairs = n.cast("double") * (n - 1) / 2
    den = (pairs - ties("x")) * (pairs - ties("y"))
    tau = F.when((n >= 2) & (den > 0), s / F.sqrt(den))
    counted = used.agg(F.count(F.lit(1)).alias("n"))
    return counted.select("n", clamp(tau, -1.0, 1.0).alias("kendall_tau_b"))
