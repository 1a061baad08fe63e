"""Runoff counts, runs of readings and CSV exports against small worked examples."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tessera.operators.windows import gap_runs
from tessera.plans.films import load_listings
from tessera.plans.runoff import preferences, runoff


def plain_runoff(ballots, options, low, high):
    left, places = list(options), []
    while len(left) > 1:
        votes = dict.fromkeys(left, 0)
        for ballot in ballots:
            ranked = [(int(ballot[o]), i) for i, o in enumerate(options)
                      if o in left and ballot[o] is not None and low <= int(ballot[o]) <= high]
            if ranked:
                votes[options[min(ranked)[1]]] += 1
        out = min(left, key=lambda o: (votes[o], -options.index(o)))
        places.append((out, len(left), votes[out]))
        left.remove(out)
    return [*places, (left[0], 1, votes[left[0]])]


def test_runoff_matches_plain_count(spark):
    rng = random.Random(4)
    options = list("abcdefg")
    for ballots in (1, 7, 60):
        rows = [{o: rng.choice([None, "1", "2", "3", "4", "9"]) for o in options} for _ in range(ballots)]
        df = spark.createDataFrame([("f", *r.values()) for r in rows], "form string, " + ", ".join(f"{o} string" for o in options))
        found = runoff(preferences(df, options, {"f": (1, 4)}), options)
        assert sorted(f[1:] for f in found) == sorted(plain_runoff(rows, options, 1, 4))


def test_runs_end_after_a_longer_gap(spark):
    start = dt.datetime(2024, 1, 1, 0, 58)
    seconds = [0, 60, 120, 180, 240.5, 4000, 4000, 4061]
    rows = [(1, start + dt.timedelta(seconds=s), 1, s) for s in seconds] + [(2, start, 1, 5.0)]
    df = spark.createDataFrame([(k, t, n, float(v)) for k, t, n, v in rows], "k long, ts timestamp, n int, v double")
    found = gap_runs(df, "k", "ts", 60, sums=["n"], lows=["v"]).orderBy("k", "started_at").collect()
    assert [(r.k, r.n, r.v) for r in found] == [(1, 4, 0.0), (1, 1, 240.5), (1, 2, 4000.0), (1, 1, 4061.0), (2, 1, 5.0)]
    assert found[0].ended_at - found[0].started_at == dt.timedelta(minutes=3)


def test_listings_from_a_csv_export(spark, scratch):
    # A made-up export with the cells that CSV readers tend to spoil.
    header = "name,rating,genre,year,released,score,votes,director,writer,star,country,budget,gross,company,runtime"
    with open(f"{scratch}/export.csv", "w", newline="") as file:
        file.write(header + '\n" A ""b"", \\c\nd ",,NA,1999,null,7.5,,É,x,y,"",1e6,NaN,z,90.0\n')
    row = load_listings(spark, scratch).collect()
    assert [tuple(r) for r in row] == [(' A "b", \\c\nd ', None, "NA", 1999, "null", 7.5, None, "É", "x", "y", None, 1e6, None, "z", 90.0)]
    assert load_listings(spark, scratch).where(F.col("name") == "name").count() == 0
