"""Light-tracker signal analysis: calibration grid, corrected readings and winning directions.

A tracker first sweeps a grid of altitude 0..90 (step 5) by azimuth 0..120
(step 10), then tracks. The sweep gives a per-device baseline; track readings
subtract the nearest cell's baseline and vote for a direction to move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import snap_to_grid
from tessera.operators.telemetry import (
    DIRECTION_STEPS, direction_winners, distinct_readings, grid_baseline, subtract_baseline,
)
from tessera.operators.windows import running_max
from tessera.sources import materialize, read_table, run_folder
from tessera.sources.schemas import LIGHT_CHANNELS

CHANNELS = list(LIGHT_CHANNELS)
WIN_COLUMNS = ["win_north", "win_south", "win_ne", "win_sw", "win_nw", "win_se"]


def readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "light_readings")


def baseline_of(df: DataFrame) -> DataFrame:
    """Calibration grid from the sweep rows of a readings frame."""
    sweeps = df.where(F.col("phase") == "sweep")
    return grid_baseline(sweeps, CHANNELS)


def light_baseline(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Calibration grid per tracker, written under ``out_dir`` for the live tracking job."""
    return materialize(spark, baseline_of(readings(spark, root)), f"{out_dir}/light_baseline")


def light_baseline_run(spark: SparkSession, root: str) -> DataFrame:
    return light_baseline(spark, root, run_folder(spark, "light_baseline"))


def corrected(track: DataFrame, baseline: DataFrame) -> DataFrame:
    """Distinct track readings minus their nearest baseline cell."""
    rows = distinct_readings(track).select("device_id", "seq", "ts", "alt", "az", *CHANNELS)
    out = subtract_baseline(rows, baseline, CHANNELS)
    return out.select("device_id", "seq", "ts", "alt", "az", "alt_idx", "az_idx", "has_baseline",
                      *CHANNELS)


def light_corrected(spark: SparkSession, root: str) -> DataFrame:
    r = readings(spark, root)
    return corrected(r.where(F.col("phase") == "track"), baseline_of(r))


def directions(corrected_rows: DataFrame) -> DataFrame:
    """Winning directions and requested servo step per corrected reading."""
    return direction_winners(corrected_rows).select("device_id", "seq", "ts", *WIN_COLUMNS,
                                                    "step_alt", "step_az")


def light_direction(spark: SparkSession, root: str) -> DataFrame:
    return directions(light_corrected(spark, root))


_CH = ", ".join(CHANNELS)

LIGHT_BASELINE_SQL = f"""
SELECT device_id, alt_idx, az_idx, {", ".join(f"r.{c} AS {c}" for c in CHANNELS)} FROM (
  SELECT device_id, CAST(alt / 5 AS INTEGER) AS alt_idx, CAST(az / 10 AS INTEGER) AS az_idx,
         arg_max(struct_pack({", ".join(f"{c} := {c}" for c in CHANNELS)}), (ts, seq)) AS r
  FROM (SELECT DISTINCT * FROM light_readings)
  WHERE phase = 'sweep' AND alt % 5 = 0 AND alt BETWEEN 0 AND 90 AND az % 10 = 0 AND az BETWEEN 0 AND 120
  GROUP BY ALL)
"""

LIGHT_CORRECTED_SQL = f"""
WITH b AS ({LIGHT_BASELINE_SQL}),
t AS (SELECT DISTINCT device_id, seq, ts, alt, az, {_CH},
             CAST(floor(alt / 5 + 0.5) AS INTEGER) AS alt_idx, CAST(floor(az / 10 + 0.5) AS INTEGER) AS az_idx
      FROM light_readings WHERE phase = 'track')
SELECT t.device_id, t.seq, t.ts, t.alt, t.az, t.alt_idx, t.az_idx, b.device_id IS NOT NULL AS has_baseline,
       {", ".join(f"CAST(t.{c} - b.{c} AS INTEGER) AS {c}" for c in CHANNELS)}
FROM t LEFT JOIN b ON t.device_id = b.device_id AND t.alt_idx = b.alt_idx AND t.az_idx = b.az_idx
"""


def _win_sql(side: str, other: str, slack: int) -> str:
    m = "greatest(north, sw, ne, se, nw, south)"
    return f"COALESCE({side} > {other} + 100 AND {side} > {m} - {slack}, false)"


LIGHT_DIRECTION_SQL = f"""
WITH c AS ({LIGHT_CORRECTED_SQL}),
w AS (SELECT device_id, seq, ts,
  {_win_sql('north', 'south', 10)} AS win_north, {_win_sql('south', 'north', 10)} AS win_south,
  {_win_sql('ne', 'sw', 5)} AS win_ne, {_win_sql('sw', 'ne', 5)} AS win_sw,
  {_win_sql('nw', 'se', 5)} AS win_nw, {_win_sql('se', 'nw', 5)} AS win_se FROM c)
SELECT *,
  CAST({" + ".join(f"CASE WHEN win_{d} THEN {s[0]} ELSE 0 END" for d, s in DIRECTION_STEPS.items())} AS INTEGER) AS step_alt,
  CAST({" + ".join(f"CASE WHEN win_{d} THEN {s[1]} ELSE 0 END" for d, s in DIRECTION_STEPS.items())} AS INTEGER) AS step_az
FROM w
"""


def light_corrected_in_force(spark: SparkSession, root: str) -> DataFrame:
    """Track readings minus the calibration that was in force when they were taken.

    A tracker may sweep its grid again later. Each reading takes the latest
    earlier sample of its nearest cell, by (ts, seq), and not that of a later
    sweep; ``calibrated_at`` tells when it was taken. Channels are NULL before the
    cell's first sample.
    """
    r = distinct_readings(readings(spark, root))
    on_grid = (F.col("alt") % 5 == 0) & F.col("alt").between(0, 90) & (F.col("az") % 10 == 0) & F.col("az").between(0, 120)
    used = r.where((F.col("phase") == "track") | ((F.col("phase") == "sweep") & on_grid)) \
        .withColumns({"alt_idx": snap_to_grid("alt", 5), "az_idx": snap_to_grid("az", 10)})
    sample = F.when(F.col("phase") == "sweep", F.struct("ts", "seq", *CHANNELS))
    hour = F.floor(F.unix_seconds("ts") / 3600)
    found = running_max(used, ["device_id", "alt_idx", "az_idx"], ["ts", "seq"], sample, hour, "base")
    return found.where(F.col("phase") == "track").select(
        "device_id", "seq", "ts", "alt", "az", F.col("base.ts").alias("calibrated_at"),
        *[(F.col(c) - F.col(f"base.{c}")).alias(c) for c in CHANNELS])


LIGHT_CORRECTED_IN_FORCE_SQL = """
WITH r AS (SELECT DISTINCT * FROM light_readings),
track AS (SELECT *, floor(alt / 5.0 + 0.5) * 5 AS cell_alt, floor(az / 10.0 + 0.5) * 10 AS cell_az FROM r WHERE phase = 'track')
SELECT t.device_id, t.seq, t.ts, t.alt, t.az, s.ts AS calibrated_at, """ + ", ".join(f"t.{c} - s.{c} AS {c}" for c in CHANNELS) + """
FROM track t LEFT JOIN r s ON s.phase = 'sweep' AND s.device_id = t.device_id AND s.alt = t.cell_alt AND s.az = t.cell_az
  AND s.alt BETWEEN 0 AND 90 AND s.az BETWEEN 0 AND 120 AND (s.ts, s.seq) < (t.ts, t.seq)
QUALIFY row_number() OVER (PARTITION BY t.device_id, t.seq ORDER BY s.ts DESC NULLS LAST, s.seq DESC) = 1
"""
