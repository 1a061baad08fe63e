"""Robot pose log: heading checks, move bearings and distances, battery and velocity limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import clamp
from tessera.operators.ordinals import ordinal_within
from tessera.operators.outlines import path_outline
from tessera.operators.telemetry import (
    approx_distance, bearing, distinct_readings, heading_error, with_previous,
)
from tessera.operators.windows import gap_runs, with_run_start
from tessera.sources import read_table

ON_TARGET_DEGREES = 3
MIN_BATTERY_TENTHS = 140
VELOCITY_LIMIT = 510


def poses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "robot_poses")


def robot_heading_check(spark: SparkSession, root: str,
                        tolerance: int = ON_TARGET_DEGREES) -> DataFrame:
    """Signed heading error against the target and whether it is within ``tolerance``."""
    p = distinct_readings(poses(spark, root))
    err = heading_error()
    return p.select("device_id", "seq", "ts", "heading", "target", err.alias("heading_error"),
                    (F.abs(err) <= tolerance).alias("on_target"))


def steps(df: DataFrame, segment_seconds: int = 60) -> DataFrame:
    """Offsets, bearing and distances of each move from the device's previous pose."""
    p = with_previous(df, ["x", "y"], segment_seconds=segment_seconds)
    dx = (F.col("x") - F.col("prev_x")).cast("int")
    dy = (F.col("y") - F.col("prev_y")).cast("int")
    return p.select("device_id", "seq", "ts", dx.alias("dx"), dy.alias("dy")).select(
        "device_id", "seq", "ts", "dx", "dy", bearing(F.col("dx"), F.col("dy")).alias("bearing"),
        approx_distance(F.col("dx"), F.col("dy")).alias("approx_distance"),
        F.sqrt(F.col("dx").cast("double") ** 2 + F.col("dy").cast("double") ** 2).alias("exact_distance"))


def robot_steps(spark: SparkSession, root: str) -> DataFrame:
    return steps(poses(spark, root))


def low_battery(df: DataFrame, minimum: int = MIN_BATTERY_TENTHS) -> DataFrame:
    """Readings with a battery value present (non-zero) and below ``minimum`` tenths of a volt."""
    return df.where((F.col("battery") != 0) & (F.col("battery") < minimum)) \
        .select("device_id", "seq", "ts", "battery")


def robot_low_battery(spark: SparkSession, root: str,
                      minimum: int = MIN_BATTERY_TENTHS) -> DataFrame:
    return low_battery(distinct_readings(poses(spark, root)), minimum)


def robot_velocity_limits(spark: SparkSession, root: str, limit: int = VELOCITY_LIMIT) -> DataFrame:
    """Velocity capped to plus or minus ``limit`` and a flag on capped readings."""
    p = distinct_readings(poses(spark, root))
    v = F.col("velocity")
    return p.select("device_id", "seq", "ts", "velocity",
                    clamp(v, -limit, limit).cast("int").alias("velocity_capped"),
                    F.coalesce(F.abs(v) > limit, F.lit(False)).alias("capped"))


ROBOT_HEADING_CHECK_SQL = """
SELECT DISTINCT device_id, seq, ts, heading, target,
       CAST(((target - heading + 180) % 360 + 360) % 360 - 180 AS INTEGER) AS heading_error,
       abs(((target - heading + 180) % 360 + 360) % 360 - 180) <= 3 AS on_target
FROM robot_poses
"""

ROBOT_STEPS_SQL = """
WITH p AS (SELECT DISTINCT device_id, seq, ts, x, y FROM robot_poses),
d AS (SELECT device_id, seq, ts,
             CAST(x - lag(x) OVER w AS INTEGER) AS dx, CAST(y - lag(y) OVER w AS INTEGER) AS dy
      FROM p WINDOW w AS (PARTITION BY device_id ORDER BY ts, seq))
SELECT device_id, seq, ts, dx, dy,
       CASE WHEN NOT (dx = 0 AND dy = 0)
            THEN CAST(((round(degrees(atan2(dy, dx))) % 360) + 360) % 360 AS INTEGER) END AS bearing,
       CAST(floor(246 * greatest(abs(dx), abs(dy)) / 256) + floor(104 * least(abs(dx), abs(dy)) / 256) AS INTEGER)
         AS approx_distance,
       sqrt(CAST(dx AS DOUBLE) * dx + CAST(dy AS DOUBLE) * dy) AS exact_distance
FROM d
"""

ROBOT_LOW_BATTERY_SQL = """
SELECT DISTINCT device_id, seq, ts, battery FROM robot_poses WHERE battery <> 0 AND battery < 140
"""

ROBOT_VELOCITY_LIMITS_SQL = """
SELECT DISTINCT device_id, seq, ts, velocity, CAST(greatest(least(velocity, 510), -510) AS INTEGER) AS velocity_capped,
       COALESCE(abs(velocity) > 510, false) AS capped
FROM robot_poses
"""


def robot_run_report(spark: SparkSession, root: str, gap_seconds: int = 60) -> DataFrame:
    """How far and how directly each robot run drove, how well it held its heading and what battery it used.

    A pause of more than ``gap_seconds`` ends a run. Battery readings of 0 are missing ones.
    """
    p = with_previous(poses(spark, root), ["x", "y", "ts"])
    square = lambda c: F.pow(c.cast("double"), F.lit(2.0))
    distance = lambda ax, ay, bx, by: F.sqrt(square(F.col(ax) - F.col(bx)) + square(F.col(ay) - F.col(by)))
    driven = F.col("ts") - F.col("prev_ts") <= F.make_dt_interval(secs=F.lit(gap_seconds))
    charge = F.when(F.col("battery") != 0, F.struct("ts", "seq", "battery"))
    place = F.struct("ts", "seq", "x", "y")
    readings = p.select(
        "device_id", "ts", F.lit(1).alias("n_readings"),
        F.when(driven, distance("x", "y", "prev_x", "prev_y")).otherwise(0.0).alias("path_length"),
        (F.abs(heading_error()) <= ON_TARGET_DEGREES).cast("int").alias("on_target"),
        place.alias("first"), place.alias("last"), charge.alias("full"), charge.alias("left"))
    runs = gap_runs(readings, "device_id", "ts", gap_seconds, sums=["n_readings", "path_length", "on_target"],
                    lows=["first", "full"], highs=["last", "left"])
    return runs.select(
        "device_id", "started_at", "ended_at", "n_readings", "path_length",
        distance("last.x", "last.y", "first.x", "first.y").alias("displacement"),
        (F.col("on_target") * 100.0 / F.col("n_readings")).alias("on_target_pct"),
        (F.col("full.battery") - F.col("left.battery")).alias("battery_used"))


ROBOT_RUN_REPORT_SQL = """
WITH poses AS (SELECT DISTINCT * FROM robot_poses),
moves AS (SELECT *, ts - lag(ts) OVER w <= INTERVAL 60 SECOND AS same,
                 sqrt(pow(x - lag(x) OVER w, 2) + pow(y - lag(y) OVER w, 2)) AS step
          FROM poses WINDOW w AS (PARTITION BY device_id ORDER BY ts, seq)),
runs AS (SELECT *, sum(CASE WHEN same THEN 0 ELSE 1 END) OVER (
           PARTITION BY device_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS run FROM moves)
SELECT device_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_readings,
       COALESCE(sum(step) FILTER (same), 0.0) AS path_length,
       sqrt(pow(last(x ORDER BY ts, seq) - first(x ORDER BY ts, seq), 2)
            + pow(last(y ORDER BY ts, seq) - first(y ORDER BY ts, seq), 2)) AS displacement,
       100.0 * count(*) FILTER (least(abs(heading - target) % 360, 360 - abs(heading - target) % 360) <= 3)
         / count(*) AS on_target_pct,
       first(battery ORDER BY ts, seq) FILTER (battery <> 0)
         - last(battery ORDER BY ts, seq) FILTER (battery <> 0) AS battery_used
FROM runs GROUP BY device_id, run
"""


def robot_path_outlines(spark: SparkSession, root: str, tolerance: float = 20.0, gap_seconds: int = 60) -> DataFrame:
    """The few positions that show each robot run's path, for maps and for keeping runs at small cost.

    Every position left out lies within ``tolerance`` of the straight line between the
    kept ones around it. A pause of more than ``gap_seconds`` ends a run.
    """
    p = distinct_readings(poses(spark, root)).select("device_id", "seq", "ts", "x", "y")
    runs = with_run_start(p, "device_id", "ts", "ts", gap_seconds, "started_at")
    kept = path_outline(runs, ["device_id", "started_at"], ["ts", "seq"], tolerance)
    return ordinal_within(kept, ["device_id", "started_at"], ["ts", "seq"], "point").select(
        "device_id", "seq", "started_at", F.col("point").cast("int").alias("point"), "x", "y")
