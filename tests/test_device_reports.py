"""Silences, runs, outlines and calibrations of device readings against small worked examples."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck, spark_pdf
from conftest import data_root
from tessera.operators.outlines import outline_points, path_outline
from tessera.operators.windows import running_max
from tessera.plans import light, robots

START = dt.datetime(2024, 3, 1, 12)


def at(minutes, **more):
    return START + dt.timedelta(minutes=minutes, **more)


def sonar_rows():
    """(device, seq, ts, received_at): gaps at and just beyond the limit, a late reading, a repeat and a quiet end."""
    one = [(1, 1, at(0)), (1, 2, at(10)), (1, 3, at(20, milliseconds=1)), (1, 4, at(60)), (1, 4, at(60)), (1, 5, at(60))]
    rows = [(d, s, t, t + dt.timedelta(seconds=1)) for d, s, t in one]
    rows += [(1, 6, at(65), at(126)), (1, 7, at(66), at(126))]
    rows += [(2, 1, at(0), at(60)), (2, 2, at(5), at(65, milliseconds=1)), (3, 1, at(56), at(56)), (4, 1, at(55, milliseconds=59_999), at(56))]
    return rows


def plain_silences(rows, minutes=10, late=60):
    clock = max(r[3] for r in rows)
    timely = sorted({(d, t, s) for d, s, t, got in rows if got - t <= dt.timedelta(minutes=late)})
    found = []
    for (d, t, s), after in zip(timely, [*timely[1:], (None, None, None)]):
        until, wait = (after[1], minutes) if after[0] == d else (clock, minutes + late)
        if until - t > dt.timedelta(minutes=wait):
            found.append((d, s, t))
    return sorted(found)


def test_running_maximum_crosses_segments(spark):
    rng = random.Random(1)
    rows = [(rng.randint(1, 2), i, rng.choice([None, rng.randint(0, 99)])) for i in range(200)]
    df = spark.createDataFrame(rows, "k int, i int, v int")
    for before in (False, True):
        found = running_max(df, ["k"], ["i"], F.col("v"), F.floor(F.col("i") / 7), "top", before=before, stretch=3).collect()
        assert len(found) == len(rows)
        for r in found:
            seen = [v for k, i, v in rows if k == r.k and (i < r.i or i == r.i and not before) and v is not None]
            assert r.top == max(seen, default=None)


def test_outline_of_long_paths_matches_the_one_of_short_parts(spark):
    rng = np.random.default_rng(3)
    rows = []
    for path, size in ((1, 400), (2, 1), (3, 2), (4, 60)):
        steps = rng.integers(-9, 10, (size, 2)).cumsum(axis=0)
        rows += [(path, i, int(x), int(y)) for i, (x, y) in enumerate(steps)]
    rows += [(5, i, 0, y) for i, y in enumerate([0, 30, 0, 30, 0])] + [(6, i, x, 0) for i, x in enumerate([0, 20, 0])]
    df = spark.createDataFrame(rows, "path int, i int, x int, y int")
    expected = []
    for path in range(1, 7):
        own = np.array([r[1:] for r in rows if r[0] == path])
        expected += [(path, *p) for p in own[outline_points(own[:, 1].astype(float), own[:, 2].astype(float), 20.0)].tolist()]
    for part_rows in (100_000, 12):
        assert sorted(map(tuple, path_outline(df, ["path"], ["i"], 20.0, part_rows).collect())) == expected
    assert [e[1] for e in expected if e[0] == 5] == [0, 1, 4] and [e[1] for e in expected if e[0] == 6] == [0, 2]


def distance(p, a, b):
    (px, py), (ax, ay), (bx, by) = p, a, b
    length = (bx - ax) ** 2 + (by - ay) ** 2
    t = min(1, max(0, ((px - ax) * (bx - ax) + (py - ay) * (by - ay)) / length)) if length else 0
    return ((px - ax - t * (bx - ax)) ** 2 + (py - ay - t * (by - ay)) ** 2) ** 0.5


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dropped_positions_lie_near_the_outline(spark, folder):
    root = data_root(folder)
    kept = {(r.device_id, r.seq): r for r in robots.robot_path_outlines(spark, root).collect()}
    readings = duck("SELECT DISTINCT device_id, seq, ts, x, y FROM robot_poses ORDER BY device_id, ts, seq", root)
    run, before, open_, number = None, None, [], 0
    for r in readings.itertuples():
        new = run is None or r.device_id != before.device_id or (r.ts - before.ts).total_seconds() > 60
        if new:
            assert not open_ and (r.device_id, r.seq) in kept
            run, number = r.ts, 0
        found = kept.pop((r.device_id, r.seq), None)
        if found:
            number += 1
            assert (found.point, found.x, found.y) == (number, r.x, r.y)
            assert found.started_at == run.tz_localize(None).to_pydatetime()
            assert all(distance(p, last, (r.x, r.y)) < 20 + 1e-5 for p in open_)
            last, open_ = (r.x, r.y), []
        else:
            open_.append((r.x, r.y))
        before = r
    assert not kept and not open_


def test_calibration_in_force_is_the_latest_earlier_one(spark, monkeypatch):
    rows = [(1, 1, at(0), "sweep", 10, 20, 5), (1, 2, at(1), "track", 11, 24, 9), (1, 3, at(200), "sweep", 10, 20, 7),
            (1, 3, at(200), "sweep", 10, 20, 7), (1, 4, at(200), "track", 10, 20, 9), (1, 5, at(900), "track", 12, 15, 9),
            (1, 6, at(901), "track", 40, 20, 9), (2, 1, at(2), "track", 10, 20, 9), (1, 7, at(950), "sweep", 11, 20, 1)]
    df = spark.createDataFrame([(*r, *[r[6]] * 6) for r in rows], light.readings(spark, data_root()).schema)
    monkeypatch.setattr(light, "readings", lambda *_: df)
    found = light.light_corrected_in_force(spark, "").orderBy("device_id", "seq").collect()
    assert [(r.device_id, r.seq, r.calibrated_at, r.north, r.head) for r in found] == [
        (1, 2, at(0), 4, 4), (1, 4, at(200), 2, 2), (1, 5, at(200), 2, 2), (1, 6, None, None, None), (2, 1, None, None, None)]
