"""Properties the jobs must keep, and the shape of their physical plans."""

import contextlib
import io
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import data_root
from tessera.functions import whole_number
from tessera.plans import cables, costs, epidemic, films, housing, light, robots, sonar, survey


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duplicates_and_kept_rows_partition_the_input(spark, folder):
    root = data_root(folder)
    ids = {r.unique_id for r in housing.sales(spark, root).select("unique_id").collect()}
    kept = {r.unique_id for r in housing.clean_sales(housing.sales(spark, root)).select("unique_id").collect()}
    surplus = [r.unique_id for r in housing.property_duplicate_rows(spark, root).select("unique_id").collect()]
    assert not kept & set(surplus) and len(surplus) == len(set(surplus))
    assert kept | set(surplus) == ids


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_address_fill_keeps_rows(spark, folder):
    root = data_root(folder)
    assert housing.property_address_fill(spark, root).count() == housing.sales(spark, root).count()


def test_degrees_sum_to_twice_the_edges(spark, root):
    rows = survey.ballots(spark, root).where(F.col("form") == "form_a")
    from tessera.operators.graph import selected_pairs
    edges = selected_pairs(rows, survey.OPTIONS, []).count()
    vertices = survey.option_scores_top_band(spark, root)
    assert vertices.count() == 45
    assert vertices.agg(F.sum("degree")).first()[0] == 2 * edges


def test_correlations_symmetric_and_bounded(spark, root):
    corr = {(r.col_a, r.col_b): r.corr for r in films.film_encoded_correlations(spark, root).collect()}
    assert len(corr) == 256
    for (a, b), v in corr.items():
        assert v == corr[(b, a)]
        assert v is None or -1.0 <= v <= 1.0
        if a == b:
            assert v in (None, 1.0)


def test_zero_discount_gives_plain_sums(spark, root):
    s = costs.scenarios(spark, root).withColumn("discount_rate", F.lit(0.0))
    out = costs.lifecycle_rows(s).join(s, "scenario_id")
    check = out.select(
        "pv_replacement",
        (F.col("full_replacement") * F.col("reject_rate")
         * F.aggregate("replacement_share", F.lit(0.0), lambda a, v: a + v)).alias("plain")).collect()
    for r in check:
        if r.pv_replacement is not None:
            assert abs(r.pv_replacement - r.plain) <= 1e-6 * max(1.0, abs(r.plain))


def _whole_number_rule(text):
    if text is None:
        return None
    t = text.strip(" ")
    if t == "":
        return 0
    if not re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)", t):
        return None
    digits = re.match(r"[+-]?([0-9]*)", t).group(1) or "0"
    value = int(digits) * (-1 if t.startswith("-") else 1)
    return value if -(2 ** 63) <= value < 2 ** 63 else None


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" 0123456789.-+eax", max_size=8)), min_size=1, max_size=30))
def test_whole_number_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(whole_number("s")).collect()]
    assert got == [_whole_number_rule(t) for t in texts]


BATCH_JOBS = [
    epidemic.location_latest_coverage, epidemic.daily_global_totals, housing.property_duplicate_rows,
    housing.address_peer_candidates, films.film_encoded_correlations, films.budget_gross_bins,
    films.budget_gross_spearman, survey.option_cooccurrence, cables.cable_limit_check,
    cables.cable_test_rejects, cables.pending_reports, costs.failure_schedule,
    sonar.device_alert_summary, light.light_direction, robots.robot_steps,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_plans_avoid_pair_products_and_python_rows(spark, root, job):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        job(spark, root).explain(mode="formatted")
    plan = buf.getvalue()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_and_rejects_hold_every_row_once(spark, folder):
    root = data_root(folder)
    n = cables.records(spark, root).count()
    assert cables.cable_test_ingest(spark, root).count() + cables.cable_test_rejects(spark, root).count() == n


def test_report_export_writes_each_report_once(spark, root, scratch):
    recs, log = cables.records(spark, root), cables.report_log(spark, root)
    first = cables.export_reports(spark, recs, log, scratch)
    new_ids = {r.report_id for r in first.where(F.col("status") == "written").select("report_id").collect()}
    reports = spark.read.parquet(f"{scratch}/reports")
    assert {r.report_id for r in reports.select("report_id").distinct().collect()} == new_ids
    assert len(reports.columns) == 1 + 71
    second = cables.export_reports(spark, recs, log, scratch)
    assert sorted(map(str, second.collect())) == sorted(map(str, first.collect()))
    assert spark.read.parquet(f"{scratch}/reports").count() == reports.count()
    logged = [r.report_id for r in spark.read.parquet(f"{scratch}/report_log").collect()]
    assert sorted(logged) == sorted(new_ids)


def _part_rule(text, n):
    if text is None:
        return None
    parts = re.split(r"[,.]", text)
    if len(parts) > 4 or n > len(parts):
        return None
    part = parts[-n]
    return part if part != "" else None


def _split_rule(text):
    if text is None:
        return (None, None)
    if "," not in text:
        return (text, None)
    i = text.index(",")
    return (text[:i], text[i + 1:])


_ADDRESS_TEXT = st.one_of(st.none(), st.text(alphabet="ab ,.1", max_size=12))


@settings(max_examples=40, deadline=None)
@given(st.lists(_ADDRESS_TEXT, min_size=1, max_size=25))
def test_address_splits_match_rules(spark, texts):
    from tessera.functions import part_from_right, split_first_comma
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    street, city = split_first_comma("s")
    got = df.select(part_from_right("s", 3), part_from_right("s", 2), part_from_right("s", 1),
                    street, city).collect()
    for t, r in zip(texts, got):
        assert tuple(r) == (_part_rule(t, 3), _part_rule(t, 2), _part_rule(t, 1), *_split_rule(t))


def _number(text):
    t = text.strip(" ")
    return float(t) if re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)", t) else None


def _selected_rule(text):
    if text is None:
        return False
    num = _number(text)
    return num != 0 if num is not None else text.strip(" ") != ""


def _ranks_rule(text):
    if text is None:
        return 0
    ranks = []
    for token in text.strip(" ").split(","):
        v = _number(token)
        if v is not None and v == int(v):
            ranks.append(v)
    return sum(0 if r < 1 else -5 if r < 6 else 5 if r > 10 else 0 for r in ranks[:2])


_CELL_TEXT = st.one_of(st.none(), st.text(alphabet="0123456789 ,.n/a-", max_size=7))


@settings(max_examples=40, deadline=None)
@given(st.lists(_CELL_TEXT, min_size=1, max_size=25))
def test_ballot_cell_rules(spark, cells):
    from tessera.operators.graph import is_selected, signed_score_ranks
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = df.select(is_selected(F.col("c")), signed_score_ranks(F.col("c"))).collect()
    for c, r in zip(cells, got):
        assert (r[0], r[1]) == (_selected_rule(c), _ranks_rule(c)), c


def _literal_rule(cell, is_list):
    def signed(v):
        return -5 if v < 6 else 5 if v > 10 else 0
    if cell is None or cell.strip(" ") in ("", "n/a"):
        return -5
    t = cell.strip(" ")
    if is_list:
        if "," not in t:
            return 0
        tokens = [k.strip(" ") for k in t.split(",")[:2]]
        return sum(signed(int(k)) for k in tokens if re.fullmatch(r"[+-]?[0-9]+", k))
    num = _number(cell)
    return signed(num if num is not None else 0.0)


@settings(max_examples=40, deadline=None)
@given(st.lists(_CELL_TEXT, min_size=1, max_size=25))
def test_literal_signed_rule(spark, cells):
    from tessera.operators.graph import signed_score_literal
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = df.select(signed_score_literal(F.lit(True))(F.col("c")),
                    signed_score_literal(F.lit(False))(F.col("c"))).collect()
    for c, r in zip(cells, got):
        assert (r[0], r[1]) == (_literal_rule(c, True), _literal_rule(c, False)), c


def _parses_rule(kind, text):
    import datetime as dt
    t = text.strip(" ")
    if kind == "bigint":
        return bool(re.fullmatch(r"[+-]?[0-9]+", t)) and -(2 ** 63) <= int(t) < 2 ** 63
    if kind == "double":
        return bool(re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)", t))
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", t)
    if not m:
        return False
    try:
        dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
        return True
    except ValueError:
        return False


_DATE_LIKE = st.builds(lambda m, d, y, pad: (f"{m:02d}" if pad else str(m)) + f"/{d}/{y}",
                       st.integers(0, 13), st.integers(0, 32), st.integers(1900, 2100), st.booleans())
_TYPED_TEXT = st.one_of(_DATE_LIKE, st.text(alphabet="0123456789/.-+ e", min_size=1, max_size=10))


@settings(max_examples=40, deadline=None)
@given(st.lists(_TYPED_TEXT, min_size=1, max_size=25))
def test_cell_parsing_rules(spark, texts):
    from tessera.operators.quality import BIGINT, DATE, DOUBLE, parses
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    got = df.select(*[parses(k, F.col("c")) for k in (BIGINT, DOUBLE, DATE)]).collect()
    for t, r in zip(texts, got):
        assert tuple(r) == tuple(_parses_rule(k, t) for k in ("bigint", "double", "date")), t


def _bearing_rule(dx, dy):
    import math
    if dx == 0 and dy == 0:
        return None
    deg = math.degrees(math.atan2(dy, dx))
    whole = math.floor(abs(deg) + 0.5) * (1 if deg >= 0 else -1)
    return whole % 360


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(-2000, 2000), st.integers(-2000, 2000),
                          st.integers(0, 359), st.integers(0, 359)), min_size=1, max_size=30))
def test_robot_maths(spark, moves):
    from tessera.operators.telemetry import approx_distance, bearing, heading_error
    df = spark.createDataFrame(moves, "dx int, dy int, target int, heading int")
    got = df.select(bearing(F.col("dx"), F.col("dy")), approx_distance(F.col("dx"), F.col("dy")),
                    heading_error()).collect()
    for (dx, dy, t, h), r in zip(moves, got):
        hi, lo = max(abs(dx), abs(dy)), min(abs(dx), abs(dy))
        expected = (_bearing_rule(dx, dy), 246 * hi // 256 + 104 * lo // 256, (t - h + 180) % 360 - 180)
        assert tuple(r) == expected, (dx, dy, t, h)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_generic_operators_match_pandas(spark, seed):
    import random

    import pandas as pd

    from tessera.operators.windows import keep_first, previous_values, running_total
    rng = random.Random(seed)
    # Made-up rows: one hot key, sparse others, NULL values and repeated order values.
    rows = []
    for i in range(400):
        key = 0 if rng.random() < 0.4 else rng.randint(1, 12)
        rows.append((key, i, rng.randint(0, 60), None if rng.random() < 0.1 else float(rng.randint(-5, 20))))
    df = spark.createDataFrame(rows, "k long, seq long, t long, v double")
    pdf = pd.DataFrame(rows, columns=["k", "seq", "t", "v"])

    got = {(r.k, r.seq): r.prev_v for r in
           previous_values(df, "k", ["t", "seq"], ["v"], (F.col("t") / 7).cast("long")).collect()}
    ordered = pdf.sort_values(["k", "t", "seq"])
    expected = ordered.groupby("k")["v"].shift(1)
    for (k, s), prev in zip(zip(ordered["k"], ordered["seq"]), expected):
        want = None if pd.isna(prev) else prev
        assert got[(k, s)] == want

    totals = {(r.k, r.t): r.total for r in running_total(df, ["k"], "t", "v", "total").collect()}
    day = pdf.groupby(["k", "t"])["v"].sum(min_count=1).reset_index()
    day["total"] = day.groupby("k")["v"].transform(lambda s: s.fillna(0).cumsum().where(s.notna().cumsum() > 0))
    for k, t, total in day[["k", "t", "total"]].itertuples(index=False):
        got_total = totals[(k, t)]
        assert (got_total is None and pd.isna(total)) or got_total == total

    kept = sorted((r.k, r.t, r.seq) for r in keep_first(df.select("k", "t", "seq"), ["k", "t"], "seq").collect())
    want = sorted(pdf.groupby(["k", "t"])["seq"].min().reset_index().itertuples(index=False, name=None))
    assert kept == want


def test_coverage_is_written_and_named_as_a_view(spark, root, scratch):
    stored = epidemic.vaccination_coverage(spark, root, scratch, view_name="coverage_view")
    assert spark.read.parquet(f"{scratch}/vaccination_coverage").count() == stored.count()
    view = spark.table("coverage_view")
    assert view.count() == stored.count()
    # The view reads the report tables themselves, not the written result.
    assert any(f.endswith("case_reports.parquet") for f in view.inputFiles())


def test_coverage_table_is_stored_with_declared_types(spark, root, scratch):
    epidemic.vaccination_coverage_table(spark, root, scratch)
    stored = spark.read.parquet(f"{scratch}/vaccination_coverage_table")
    assert dict(stored.dtypes) == {
        "continent": "string", "location": "string", "report_date": "timestamp_ntz",
        "population": "decimal(18,0)", "new_vaccinations": "decimal(18,0)",
        "rolling_people_vaccinated": "decimal(18,0)"}


def test_cleaning_writes_a_new_table_and_keeps_the_input(spark, root, scratch):
    before = housing.sales(spark, root).count()
    cleaned = housing.clean_property_sales(spark, root, scratch)
    assert spark.read.parquet(f"{scratch}/clean_property_sales").count() == cleaned.count()
    assert not {"owner_address", "tax_district", "property_address", "sale_date"} & set(cleaned.columns)
    assert housing.sales(spark, root).count() == before


def test_band_graph_stores_its_edges_and_vertices(spark, root, scratch):
    vertices = survey.band_graph(spark, root, "form_a", 1, 5, scratch)
    edges = spark.read.parquet(f"{scratch}/form_a_edges")
    expected = survey.option_cooccurrence(spark, root).where(F.col("form") == "form_a").drop("form")
    assert sorted(map(tuple, edges.collect())) == sorted(map(tuple, expected.collect()))
    assert spark.read.parquet(f"{scratch}/form_a_vertices").count() == vertices.count() == 45
