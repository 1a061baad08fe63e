"""Outlines of paths: the few points from which the others lie at most a tolerance away."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.sinks import materialize
from tessera.sources.workspace import run_folder

# Distances that differ by less are equal.
SAME = 1e-6


def segment_distance(x, y, ax, ay, bx, by, sqrt, where, clip):
    """Distance of (x, y) from the straight segment a-b; the last three arguments are the functions of numpy or of columns."""
    dx, dy = bx - ax, by - ay
    length = dx * dx + dy * dy
    along = clip(((x - ax) * dx + (y - ay) * dy) / where(length > 0, length, 1.0))
    return sqrt((x - ax - along * dx) ** 2 + (y - ay - along * dy) ** 2)


def outline_points(x: np.ndarray, y: np.ndarray, tolerance: float) -> np.ndarray:
    """Which points of one path to keep: the ends, then the farthest ones beyond the tolerance, until none is left."""
    kept = np.zeros(len(x), bool)
    kept[[0, -1]] = True
    open_parts = [(0, len(x) - 1)]
    while open_parts:
        a, b = open_parts.pop()
        if b - a < 2:
            continue
        away = segment_distance(x[a + 1:b], y[a + 1:b], x[a], y[a], x[b], y[b], np.sqrt, np.where, lambda v: np.clip(v, 0, 1))
        if away.max() >= tolerance + SAME:
            far = a + 1 + int(np.argmax(away > away.max() - SAME))
            kept[far] = True
            open_parts += [(a, far), (far, b)]
    return kept


def path_outline(df: DataFrame, path: list[str], order: list[str], tolerance: float, part_rows: int = 100_000) -> DataFrame:
    """The rows of each path (columns ``path``, points x and y in ``order``) that form its outline.

    Parts of at most ``part_rows`` points are finished within a task. A longer path is
    split at its farthest points first, all such parts at once, so no task ever
    holds a long path.
    """
    spark, job = df.sparkSession, "path-outline"
    point = F.struct(*order, "x", "y")
    part = [*path, "low", "high"]

    def between(rows: DataFrame) -> DataFrame:
        """Rows with the size of their part, stored, so that the next round starts from files."""
        sizes = rows.groupBy(*part).agg(F.count("*").alias("size"))
        return materialize(spark, rows.join(sizes, part), run_folder(spark, job))

    ends = df.groupBy(*path).agg(F.min(point).alias("low"), F.max(point).alias("high"))
    kept = ends.select(*path, F.explode(F.array_distinct(F.array("low", "high"))).alias("point"))
    rows = between(df.select(*path, point.alias("point")).join(ends, path).where("point > low and point < high"))
    away = segment_distance(*[F.col(c).cast("double") for c in ("point.x", "point.y", "low.x", "low.y", "high.x", "high.y")],
                            F.sqrt, lambda c, a, b: F.when(c, a).otherwise(b), lambda v: F.least(F.greatest(v, F.lit(0.0)), F.lit(1.0)))
    short = []
    while True:
        short.append(rows.where(F.col("size") <= part_rows).drop("size"))
        long = rows.where(F.col("size") > part_rows).drop("size").withColumn("away", away)
        if long.isEmpty():
            break
        most = long.groupBy(*part).agg(F.max("away").alias("most")).where(F.col("most") >= tolerance + SAME)
        far = materialize(spark, long.join(most, part).where(F.col("away") > F.col("most") - SAME)
                          .groupBy(*part).agg(F.min("point").alias("far")), run_folder(spark, job))
        kept = kept.unionByName(far.select(*path, F.col("far").alias("point")))
        first = F.col("point") < F.col("far")
        rows = between(long.join(far, part).where("point <> far").select(
            *path, "point", F.when(first, F.col("low")).otherwise(F.col("far")).alias("low"),
            F.when(first, F.col("far")).otherwise(F.col("high")).alias("high")))

    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(order)
        low, high = rows["low"].iloc[0], rows["high"].iloc[0]
        x, y = (np.concatenate(([low[c]], rows[c], [high[c]])).astype(float) for c in ("x", "y"))
        return rows.loc[outline_points(x, y, tolerance)[1:-1], [*path, *order, "x", "y"]]

    whole = short[0]
    for more in short[1:]:
        whole = whole.unionByName(more)
    schema = df.select(*path, *order, "x", "y").schema
    inner = whole.select(*part, "point.*").groupBy(*part).applyInPandas(finish, schema)
    return kept.select(*path, "point.*").unionByName(inner)
