"""Edge cases of the parsing, address, scoring and telemetry rules on small made-up rows."""

import datetime as dt
import math

import pandas as pd
from pyspark.sql import functions as F

from tessera.functions import (
    part_from_right, recode_yes_no, split_first_comma, us_date, whole_number, year_prefix,
)
from tessera.operators.graph import is_selected, selected_pairs, signed_score_ranks
from tessera.operators.ordinals import ordinal_within
from tessera.operators.relational import fill_from_peers
from tessera.operators.stats import category_codes, corr_pairs, spearman
from tessera.operators.telemetry import approx_distance, bearing, direction_winners, heading_error
from tessera.operators.windows import previous_values, running_total
from tessera.plans.costs import lifecycle_rows


def test_whole_number(spark):
    rows = [(" 12",), ("",), ("12.0",), ("12.9",), ("-3.5",), ("abc",), (None,), ("1e5",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(whole_number("s")).collect()]
    assert got == [12, 0, 12, 12, -3, None, None, None]


def test_owner_address_parts(spark):
    rows = [("a,b,c",), ("a,b",), ("1 ST. JOHN,b,c",), ("a,b,c,d,e",), (None,), ("a,,c",)]
    df = spark.createDataFrame(rows, "s string")
    got = df.select(part_from_right("s", 3), part_from_right("s", 2), part_from_right("s", 1)).collect()
    assert [tuple(r) for r in got] == [
        ("a", "b", "c"), (None, "a", "b"), (" JOHN", "b", "c"), (None, None, None),
        (None, None, None), ("a", None, "c")]


def test_split_first_comma_and_recode(spark):
    df = spark.createDataFrame([("1 ELM ST, TOWN", "Y"), ("1 ELM ST", "n "), (None, "Yes"), ("x,y,z", None)],
                               "a string, v string")
    street, city = split_first_comma("a")
    got = [tuple(r) for r in df.select(street, city, recode_yes_no("v")).collect()]
    assert got == [("1 ELM ST", " TOWN", "Yes"), ("1 ELM ST", None, "No"), (None, None, "Yes"),
                   ("x", "y,z", None)]


def test_year_prefix_and_dates(spark):
    df = spark.createDataFrame([("1986-08-22", "2/30/2024"), ("June 13, 1980", "12/7/2024"), (None, "TBD")],
                               "r string, d string")
    got = [tuple(r) for r in df.select(year_prefix("r"), us_date("d")).collect()]
    assert got == [("1986", None), ("June", dt.date(2024, 12, 7)), ("nan", None)]


def test_running_total_shares_ties_and_skips_nulls(spark):
    df = spark.createDataFrame([("a", 0, None), ("a", 1, 10), ("a", 1, 5), ("a", 2, None), ("b", 1, 7)],
                               "k string, d int, v long")
    got = sorted(tuple(r) for r in running_total(df, ["k"], "d", "v", "t").select("k", "d", "t").collect())
    assert got == [("a", 0, None), ("a", 1, 15), ("a", 1, 15), ("a", 2, 15), ("b", 1, 7)]


def test_fill_from_peers_lowest_donor(spark):
    df = spark.createDataFrame([(1, "p", None), (2, "p", "A"), (3, "p", "B"), (4, "q", None), (5, None, None)],
                               "id long, k string, a string")
    got = sorted(tuple(r) for r in fill_from_peers(df, "k", "id", "a").select("id", "a").collect())
    assert got == [(1, "A"), (2, "A"), (3, "B"), (4, None), (5, None)]


def test_ordinal_within_matches_brute_force(spark):
    # A hot group (g = 0) holding most rows, plus NULL group keys.
    rows = [(0, i) for i in range(300)] + [(1, i) for i in range(5)] + [(None, i) for i in range(4)]
    df = spark.createDataFrame(rows, "g int, o int")
    for partitions in (7, None):
        got = {(r.g, r.o): r.n for r in ordinal_within(df, ["g"], ["o"], "n", partitions=partitions).collect()}
        assert all(got[(g, o)] == o + 1 for g, o in rows)


def test_previous_values_of_one_busy_device(spark):
    # One device has most of the readings, over many segments with gaps between them.
    rows = [("busy", t, -t if t % 5 else None) for t in range(-300, 3000) if t % 97 < 60]
    rows += [("quiet", t, t) for t in (-40, 7, 2500)]
    df = spark.createDataFrame(rows, "dev string, t long, v long")
    expected = {(d, t): rows[i - 1][2] if i and rows[i - 1][0] == d else None for i, (d, t, _) in enumerate(rows)}
    for stretch in (2, 7, 1024):
        out = previous_values(df, "dev", ["t"], ["v"], F.floor(F.col("t") / 10), stretch=stretch)
        assert {(r.dev, r.t): r.prev_v for r in out.collect()} == expected


def test_previous_values_across_segments(spark):
    # Readings of one device spread over several segments; the previous value crosses segment edges.
    rows = [(1, i, i * 10, float(i)) for i in range(12)] + [(2, 0, 5, 9.0)]
    df = spark.createDataFrame(rows, "dev long, seq long, t long, v double")
    out = previous_values(df, "dev", ["t", "seq"], ["v"], (F.col("t") / 25).cast("long"))
    got = {(r.dev, r.seq): r.prev_v for r in out.collect()}
    assert got[(1, 0)] is None and got[(2, 0)] is None
    assert all(got[(1, i)] == float(i - 1) for i in range(1, 12))


def test_category_codes_example(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("B",)], "c string")
    got = {r.value: r.code for r in category_codes(df, ["c"]).collect()}
    assert got == {"B": 0, "a": 1, "b": 2, None: -1}


def test_corr_pairs_with_null_and_constant(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, None, 5.0), (4.0, 8.0, 5.0)],
                               "x double, y double, k double")
    got = {(r.col_a, r.col_b): r.corr for r in corr_pairs(df, ["x", "y", "k"]).collect()}
    assert math.isclose(got[("x", "y")], 1.0) and got[("x", "y")] == got[("y", "x")]
    assert got[("x", "k")] is None and got[("k", "k")] is None and got[("x", "x")] == 1.0


def test_spearman_matches_pandas(spark):
    pdf = pd.DataFrame({"x": [1.0, 2.0, 2.0, 3.0, 5.0, 4.0, None, 7.0],
                        "y": [3.0, 1.0, 4.0, 4.0, 9.0, 2.0, 6.0, None]})
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "x double, y double")
    got = spearman(df, "x", "y", partitions=3).collect()[0]
    ref = pdf.dropna().corr(method="spearman").loc["x", "y"]
    assert got.n == 6 and math.isclose(got.spearman, ref, rel_tol=1e-9)


def test_selection_and_pairs(spark):
    rows = [("3", "0", "2,12", None), ("n/a", " 1", "", "0.0"), ("1", "1", "1", "1")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    sel = [tuple(r) for r in df.select(*[is_selected(F.col(c)) for c in "abcd"]).collect()]
    assert sel == [(True, False, True, False), (True, True, False, False), (True, True, True, True)]
    edges = {(r.n1, r.n2): r.weight for r in selected_pairs(df, list("abcd"), []).collect()}
    assert edges == {("a", "b"): 2, ("a", "c"): 2, ("a", "d"): 1, ("b", "c"): 1, ("b", "d"): 1, ("c", "d"): 1}


def test_signed_ranks(spark):
    rows = [("3",), ("3.0",), ("2,12,14",), ("0",), ("n/a",), ("8",), ("x,12",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "c string").select(signed_score_ranks(F.col("c"))).collect()]
    assert got == [-5, -5, 0, 0, 0, 0, 5, 0]


def test_heading_bearing_distance(spark):
    df = spark.createDataFrame([(10, 350, 1, 1), (180, 0, 0, -1), (0, 0, 300, 400), (0, 0, 100, 0), (0, 0, 0, 0)],
                               "target int, heading int, dx int, dy int")
    got = [tuple(r) for r in df.select(heading_error(), bearing(F.col("dx"), F.col("dy")),
                                       approx_distance(F.col("dx"), F.col("dy"))).collect()]
    assert got == [(20, 45, 0), (-180, 270, 0), (0, 53, 505), (0, 0, 96), (0, None, 0)]


def test_direction_example(spark):
    df = spark.createDataFrame([(300, 0, 296, 0, 0, 100), (300, 0, 295, 0, 0, 100)],
                               "north int, sw int, ne int, se int, nw int, south int")
    got = [(r.step_alt, r.step_az) for r in direction_winners(df).collect()]
    assert got == [(-4, 2), (-2, 0)]


def test_lifecycle_worked_example(spark):
    df = spark.createDataFrame(
        [(1, 0.5, 0.45, 0.55, 1.0, 1050000000.0, 1.0, [0.10, 0.23, 0.23, 0.22, 0.22], 0.02, 0.0, 0.0, [0.05]),
         (2, 0.5, 0.45, 0.55, 1.0, 1050000000.0, 1.0, [0.10, None], 0.0, 1.0, 1.0, [0.05])],
        "scenario_id long, cost_ratio double, reject_rate double, accept_rate double, candidates double, "
        "mean_length double, unit_cost double, replacement_share array<double>, discount_rate double, "
        "outage double, reliability double, failure_pct array<double>")
    a, b = sorted(lifecycle_rows(df).collect())
    assert round(a.pv_replacement, 2) == 443369876.14
    assert b.pv_replacement is None and b.total_rejuvenation is None
    assert math.isclose(b.pv_rejuvenation, 0.5 * 1050000000.0 * 0.55 + 1050000000.0 * 0.55 * 0.05 / 100)


def _kendall_brute(xs, ys):
    n = len(xs)
    s = sum(((xs[i] > xs[j]) - (xs[i] < xs[j])) * ((ys[i] > ys[j]) - (ys[i] < ys[j]))
            for i in range(n) for j in range(i + 1, n))
    pairs = n * (n - 1) / 2
    tx = sum(c * (c - 1) / 2 for c in pd.Series(xs).value_counts())
    ty = sum(c * (c - 1) / 2 for c in pd.Series(ys).value_counts())
    return s / math.sqrt((pairs - tx) * (pairs - ty))


def test_kendall_matches_brute_force_with_hot_keys(spark):
    from tessera.operators.concordance import kendall_tau_b
    # One x value holds a third of the rows with distinct y; one y value is shared by many x.
    xs = [7.0] * 40 + [float(i % 9) for i in range(50)] + [float(i % 13) for i in range(30)]
    ys = [float((i * 7) % 40) for i in range(40)] + [float((i * 5) % 11) for i in range(50)] + [3.0] * 30
    df = spark.createDataFrame(list(zip(xs, ys)) + [(None, 1.0), (2.0, None)], "x double, y double")
    expected = _kendall_brute(xs, ys)
    for blocks in (1, 4, 7):
        got = kendall_tau_b(df, "x", "y", blocks=blocks).collect()[0]
        assert got.n == len(xs) and math.isclose(got.kendall_tau_b, expected, rel_tol=1e-12)
    constant = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert kendall_tau_b(constant, "x", "y", blocks=2).collect()[0].kendall_tau_b is None


def test_undefined_statistics_stay_null(spark):
    from tessera.operators.stats import equal_width_bin, with_bounds
    constant = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "x double, y double")
    assert spearman(constant, "x", "y", partitions=2).collect()[0].spearman is None
    values = spark.createDataFrame([(0.0,), (10.0,), (None,), (5.0,)], "v double")
    got = [r[0] for r in with_bounds(values, ["v"]).select(equal_width_bin("v", 20)).collect()]
    assert got == [1, 20, None, 11]


def test_assign_ids_continue_after_existing(spark):
    from tessera.operators.relational import assign_ids
    existing = spark.createDataFrame([(3,), (9,), (4,), (None,)], "entry long")
    new = spark.createDataFrame([("c",), ("a",), ("b",)], "name string")
    got = sorted((r.name, r.entry) for r in assign_ids(new, existing, "entry", ["name"], partitions=2).collect())
    assert got == [("a", 10), ("b", 11), ("c", 12)]
    empty = spark.createDataFrame([], "entry long")
    assert sorted(r.entry for r in assign_ids(new, empty, "entry", ["name"]).collect()) == [1, 2, 3]


def test_positional_csv_binding(spark, scratch):
    from tessera.sources import read_positional_csv
    # A made-up sheet export whose header labels carry symbols and a trailing space.
    path = f"{scratch}/sheet.csv"
    with open(path, "w") as fh:
        fh.write('Entry,Project #,Comments \n1,24-117,"ok, with comma"\n2,25-002\n')
    got = [tuple(r) for r in read_positional_csv(spark, path, ["entry", "project", "comments"]).collect()]
    assert got == [("1", "24-117", "ok, with comma"), ("2", "25-002", None)]


def test_surplus_rows_with_hot_and_null_groups(spark):
    from tessera.operators.windows import surplus_rows
    # One hot group with a NULL key part, a small repeated group and single rows.
    rows = [(i, None, "a") for i in range(200)] + [(1000 + i, "p", "b") for i in range(3)] \
        + [(2000 + i, f"q{i}", "c") for i in range(5)]
    df = spark.createDataFrame(rows, "id long, k1 string, k2 string")
    got = sorted((r.id, r.row_num) for r in surplus_rows(df, ["k1", "k2"], "id", partitions=5).collect())
    expected = sorted([(i, i + 1) for i in range(1, 200)] + [(1001, 2), (1002, 3)])
    assert got == expected
