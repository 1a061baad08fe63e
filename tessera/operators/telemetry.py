"""Device telemetry: echo distances, jumps, calibration grids, direction and motion maths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.numeric import snap_to_grid, wrap_degrees
from tessera.operators.windows import previous_values

# Half the speed of sound in air, in centimetres per second.
HALF_SOUND_CM_PER_S = 34300.0 / 2


def echo_distance(start: str = "echo_start", stop: str = "echo_stop") -> Column:
    """Distance in cm from the echo pulse: elapsed seconds * 34300 / 2, timed to the microsecond.

    NULL when the echo is lost (no stop) or the stop precedes the start.
    """
    micros = F.unix_micros(F.col(stop)) - F.unix_micros(F.col(start))
    return F.when(micros >= 0, micros / F.lit(1_000_000.0) * F.lit(HALF_SOUND_CM_PER_S))


def distinct_readings(df: DataFrame, key: str = "device_id", seq: str = "seq") -> DataFrame:
    """One row per reading (device, seq); exact repeats collapse, combined per task first."""
    return df.dropDuplicates([key, seq])


def time_segment(ts: str = "ts", seconds: int = 60) -> Column:
    """Bucket number of a timestamp, ``seconds`` wide; used to split a device's history."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * 1_000_000)).cast("long")


def with_previous(df: DataFrame, values: list[str], key: str = "device_id",
                  order: tuple[str, ...] = ("ts", "seq"), segment_seconds: int = 60,
                  copies_of: list[str] | None = ("seq",)) -> DataFrame:
    """Distinct readings with ``prev_<v>``: the device's immediately preceding reading by (ts, seq).

    Rows equal in (device, seq) are taken as copies and kept once. The window
    runs per (device, time segment of ``segment_seconds``), so one task holds
    at most one device's readings of one segment, and the bridge between
    segments holds at most one row per segment of a device's history.
    """
    return previous_values(df, key, list(order), values, time_segment(order[0], segment_seconds),
                           copies_of=list(copies_of) if copies_of else None)


def jump_flag(value: str, prev: str, delta: float) -> Column:
    """A rise of more than ``delta`` over the previous value; NULL on either side gives false."""
    return F.coalesce(F.col(value) > F.col(prev) + F.lit(delta), F.lit(False))


def grid_baseline(sweeps: DataFrame, channels: list[str], alt_step: int = 5, alt_max: int = 90,
                  az_step: int = 10, az_max: int = 120) -> DataFrame:
    """Latest sweep sample per device and grid cell (alt_idx, az_idx), by (ts, seq).

    Only readings exactly on the grid count. ``max_by`` keeps the latest row
    and is combined per task before the shuffle, so a device that sweeps
    many times never gathers its raw sweeps in one place.
    """
    on_grid = sweeps.where(
        (F.pmod(F.col("alt"), F.lit(alt_step)) == 0) & F.col("alt").between(0, alt_max)
        & (F.pmod(F.col("az"), F.lit(az_step)) == 0) & F.col("az").between(0, az_max))
    cells = on_grid.groupBy(
        "device_id", (F.col("alt") / alt_step).cast("int").alias("alt_idx"),
        (F.col("az") / az_step).cast("int").alias("az_idx"),
    ).agg(F.max_by(F.struct(*channels), F.struct("ts", "seq")).alias("_latest"))
    return cells.select("device_id", "alt_idx", "az_idx", *[F.col(f"_latest.{c}").alias(c) for c in channels])


def subtract_baseline(readings: DataFrame, baseline: DataFrame, channels: list[str],
                      alt_step: int = 5, az_step: int = 10) -> DataFrame:
    """Readings with the nearest grid cell's channels subtracted (halves round up).

    ``has_baseline`` tells whether the device has that cell; channels are
    NULL without it. The baseline holds at most one row per device and cell,
    so the join never multiplies readings.
    """
    snapped = readings.withColumns({"alt_idx": snap_to_grid("alt", alt_step),
                                    "az_idx": snap_to_grid("az", az_step)})
    base = baseline.select("device_id", "alt_idx", "az_idx", F.lit(True).alias("has_baseline"),
                           *[F.col(c).alias(f"_base_{c}") for c in channels])
    # The grid is an aggregate, so its size is known only once computed: adaptive execution
    # measures it and broadcasts it when small, else keeps a shuffled join and splits a cell
    # that holds many readings. Checking it beforehand would compute the grid twice.
    joined = snapped.join(base, ["device_id", "alt_idx", "az_idx"], "left")
    return joined.withColumn("has_baseline", F.coalesce("has_baseline", F.lit(False))) \
        .withColumns({c: (F.col(c) - F.col(f"_base_{c}")).cast("int") for c in channels}) \
        .drop(*[f"_base_{c}" for c in channels])


# Opposed direction pairs, the slack below the row maximum each side must beat,
# and each direction's servo step as (altitude, azimuth).
OPPOSED_PAIRS = [("north", "south", 10), ("ne", "sw", 5), ("nw", "se", 5)]
DIRECTION_STEPS = {"north": (-2, 0), "south": (2, 0), "nw": (-2, -2), "se": (2, 2),
                   "ne": (-2, 2), "sw": (2, -2)}
DIRECTION_CHANNELS = ["north", "sw", "ne", "se", "nw", "south"]


def direction_winners(df: DataFrame, margin: int = 100) -> DataFrame:
    """Add ``win_<side>`` flags and the summed servo step (step_alt, step_az).

    A side wins when it beats its opposite by more than ``margin`` and is
    above the row maximum minus its pair's slack; any NULL comparison fails.
    """
    m = F.greatest(*[F.col(c) for c in DIRECTION_CHANNELS])
    out = df.withColumn("_m", m)
    for a, b, slack in OPPOSED_PAIRS:
        for side, other in ((a, b), (b, a)):
            wins = (F.col(side) > F.col(other) + margin) & (F.col(side) > F.col("_m") - slack)
            out = out.withColumn(f"win_{side}", F.coalesce(wins, F.lit(False)))
    step_alt = sum(F.when(F.col(f"win_{d}"), F.lit(s[0])).otherwise(F.lit(0)) for d, s in DIRECTION_STEPS.items())
    step_az = sum(F.when(F.col(f"win_{d}"), F.lit(s[1])).otherwise(F.lit(0)) for d, s in DIRECTION_STEPS.items())
    return out.withColumns({"step_alt": step_alt.cast("int"), "step_az": step_az.cast("int")}).drop("_m")


def heading_error(target: str = "target", heading: str = "heading") -> Column:
    """Signed error from heading to target, wrapped to -180..179 degrees."""
    return wrap_degrees(F.col(target) - F.col(heading))


def bearing(dx: Column, dy: Column) -> Column:
    """Whole-degree bearing 0..359 of a move; NULL when there is no movement."""
    deg = F.round(F.degrees(F.atan2(dy.cast("double"), dx.cast("double"))))
    return F.when(~((dx == 0) & (dy == 0)), F.pmod(deg, F.lit(360.0)).cast("int"))


def approx_distance(dx: Column, dy: Column) -> Column:
    """Integer distance estimate: floor(246 * max / 256) + floor(104 * min / 256) of |dx|, |dy|."""
    hi = F.greatest(F.abs(dx), F.abs(dy)).cast("long")
    lo = F.least(F.abs(dx), F.abs(dy)).cast("long")
    return F.when(dx.isNotNull() & dy.isNotNull(),
                  F.floor(hi * 246 / 256) + F.floor(lo * 104 / 256)).cast("int")
