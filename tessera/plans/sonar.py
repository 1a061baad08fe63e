"""Sonar fleet telemetry: echo distances, proximity alerts, distance jumps and per-device summaries.

Readings are keyed by (device_id, seq); exact re-sent repeats count once.
One device can carry a large share of all readings, so per-device ordering
work is split into time segments (see ``with_previous``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.telemetry import distinct_readings, echo_distance, jump_flag, with_previous
from tessera.operators.windows import gap_runs
from tessera.sources import read_table

PROXIMITY_CM = 12.0
JUMP_CM = 2.0


def readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sonar_readings")


def distances(df: DataFrame) -> DataFrame:
    """Distinct readings with their distance in cm."""
    return distinct_readings(df).select("device_id", "seq", "ts",
                                        echo_distance().alias("distance_cm"))


def sonar_distances(spark: SparkSession, root: str) -> DataFrame:
    """Distance of each distinct sonar reading from its echo timing."""
    return distances(readings(spark, root))


def proximity_alerts(df: DataFrame, threshold: float = PROXIMITY_CM) -> DataFrame:
    """Readings (with ``distance_cm``) strictly closer than ``threshold``."""
    return df.where(F.col("distance_cm") < threshold)


def sonar_proximity_alerts(spark: SparkSession, root: str,
                           threshold: float = PROXIMITY_CM) -> DataFrame:
    """One alert per distinct reading closer than ``threshold`` cm."""
    return proximity_alerts(distances(readings(spark, root)), threshold)


def jumps(df: DataFrame, delta: float = JUMP_CM, segment_seconds: int = 60) -> DataFrame:
    """Distinct readings with the previous reading's distance and the jump flag."""
    readings_with_distance = df.select("device_id", "seq", "ts", echo_distance().alias("distance_cm"))
    with_prev = with_previous(readings_with_distance, ["distance_cm"], segment_seconds=segment_seconds)
    return with_prev.select("device_id", "seq", "ts", "distance_cm", "prev_distance_cm",
                            jump_flag("distance_cm", "prev_distance_cm", delta).alias("is_jump"))


def sonar_jumps(spark: SparkSession, root: str, delta: float = JUMP_CM) -> DataFrame:
    """Readings flagged when distance rises more than ``delta`` over the device's previous one."""
    return jumps(readings(spark, root), delta)


def device_alert_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per device: readings, lost echoes, proximity alerts, jumps and active period."""
    j = jumps(readings(spark, root))
    d = F.col("distance_cm")
    return j.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count(F.when(d.isNull(), 1)).alias("n_lost"),
        F.count(F.when(d < PROXIMITY_CM, 1)).alias("n_alerts"),
        F.count(F.when(F.col("is_jump"), 1)).alias("n_jumps"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


_DISTANCE_SQL = ("CASE WHEN echo_stop >= echo_start THEN "
                 "(epoch_us(echo_stop) - epoch_us(echo_start)) / 1000000.0 * 17150.0 END")

SONAR_DISTANCES_SQL = f"""
SELECT DISTINCT device_id, seq, ts, {_DISTANCE_SQL} AS distance_cm FROM sonar_readings
"""

SONAR_PROXIMITY_ALERTS_SQL = f"""
SELECT * FROM ({SONAR_DISTANCES_SQL}) WHERE distance_cm < 12
"""

SONAR_JUMPS_SQL = f"""
WITH d AS ({SONAR_DISTANCES_SQL}),
p AS (SELECT *, lag(distance_cm) OVER (PARTITION BY device_id ORDER BY ts, seq) AS prev_distance_cm FROM d)
SELECT device_id, seq, ts, distance_cm, prev_distance_cm,
       COALESCE(distance_cm > prev_distance_cm + 2.0, false) AS is_jump
FROM p
"""

DEVICE_ALERT_SUMMARY_SQL = f"""
SELECT device_id, count(*) AS n_readings, count(*) FILTER (WHERE distance_cm IS NULL) AS n_lost,
       count(*) FILTER (WHERE distance_cm < 12) AS n_alerts, count(*) FILTER (WHERE is_jump) AS n_jumps,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ({SONAR_JUMPS_SQL}) GROUP BY device_id
"""


def sonar_obstacle_episodes(spark: SparkSession, root: str, gap_seconds: int = 60) -> DataFrame:
    """Proximity alerts joined into episodes, so that one approach of an obstacle raises one notice.

    Alerts of a device at most ``gap_seconds`` apart belong together, whatever is read between them.
    """
    alerts = sonar_proximity_alerts(spark, root).select(
        "device_id", "ts", F.lit(1).alias("n_alerts"), F.col("distance_cm").alias("closest_cm"))
    return gap_runs(alerts, "device_id", "ts", gap_seconds, sums=["n_alerts"], lows=["closest_cm"])


SONAR_OBSTACLE_EPISODES_SQL = f"""
WITH alerts AS ({SONAR_PROXIMITY_ALERTS_SQL}),
marked AS (SELECT *, COALESCE(ts - lag(ts) OVER w > INTERVAL 60 SECOND, true) AS starts
           FROM alerts WINDOW w AS (PARTITION BY device_id ORDER BY ts, seq)),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY device_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS run
             FROM marked)
SELECT device_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_alerts, min(distance_cm) AS closest_cm
FROM numbered GROUP BY device_id, run
"""
