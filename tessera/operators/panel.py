"""Least squares over rows that belong to a unit and a period."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linked_levels(df: DataFrame, unit: str, period: str, value: str) -> list[tuple[object, int, float, int]]:
    """Explain ``value`` as a level of its unit plus a level of its period.

    Returns (period, number of rows, level, group) per period. Periods that
    share a unit, or a chain of such periods, form a group; its earliest period
    has level 0. The unit levels are eliminated in Spark: what remains is one
    equation per period, so the driver holds (periods x periods) numbers, however
    many rows and units there are. Periods should be few, such as quarters.
    """
    cells = df.groupBy(unit, period).agg(F.count("*").alias("n"), F.sum(value).alias("total"))
    # A unit holds at most one cell per period.
    units = cells.groupBy(unit).agg(F.sum("n").alias("rows"), (F.sum("total") / F.sum("n")).alias("mean"),
                                    F.collect_list(F.struct(period, "n", "total")).alias("cells"))
    left = units.select("rows", "mean", "cells", F.explode("cells").alias("a"))
    sides = left.select("a", "rows", (F.col("a.total") - F.col("a.n") * F.col("mean")).alias("side"), F.explode("cells").alias("b"))
    own = F.col(f"a.{period}") == F.col(f"b.{period}")
    sums = sides.groupBy(F.col(f"a.{period}").alias("p"), F.col(f"b.{period}").alias("q")).agg(
        F.sum(F.col("a.n") * F.col("b.n") / F.col("rows")).alias("shared"),
        F.sum(F.when(own, F.col("a.n"))).alias("n"), F.sum(F.when(own, F.col("side"))).alias("side")).collect()

    periods = sorted({r.p for r in sums})
    at = {p: i for i, p in enumerate(periods)}
    system, side, count = np.zeros((len(periods), len(periods))), np.zeros(len(periods)), np.zeros(len(periods), int)
    for r in sums:
        system[at[r.p], at[r.q]] -= r.shared
        if r.p == r.q:
            count[at[r.p]], side[at[r.p]] = r.n, r.side
    np.fill_diagonal(system, 0)
    np.fill_diagonal(system, -system.sum(axis=1))
    level, group = np.zeros(len(periods)), np.full(len(periods), -1)
    for first in range(len(periods)):
        if group[first] < 0:
            reached = [first]
            group[first] = first
            for p in reached:
                near = np.flatnonzero((system[p] < 0) & (group < 0))
                group[near] = first
                reached.extend(near.tolist())
            rest = sorted(reached[1:])
            if rest:
                level[rest] = np.linalg.solve(system[np.ix_(rest, rest)], side[rest])
    return [(p, int(count[i]), float(level[i]), int(group[i])) for i, p in enumerate(periods)]
