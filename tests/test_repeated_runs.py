"""Jobs that run again over grown or unchanged tables, and rank correlations at their limits."""

import datetime

import pytest
from pyspark.sql import functions as F

from tessera.operators.stats import spearman
from tessera.plans import cables, epidemic, films
from tessera.sources import read_csv
from tessera.sources.schemas import TABLES


def test_coverage_by_hand_and_view_sees_new_files(spark, scratch):
    day = lambda d: datetime.date(2021, 1, d)
    case = lambda place, d, people, continent="Asia": {"continent": continent, "location": place, "report_date": day(d), "population": people}
    shot = lambda place, d, n: {"location": place, "report_date": day(d), "new_vaccinations": n}

    def add(name, rows):
        spark.createDataFrame([[r.get(c) for c in TABLES[name].names] for r in rows], TABLES[name]) \
            .write.mode("append").parquet(f"{scratch}/{name}.parquet")

    # Both tables repeat the row of the first day, which gives four joined rows.
    add("case_reports", [case("A", 1, 200.0), case("A", 1, 200.0), case("A", 2, 200.0), case("G", 1, 5.0, None)])
    add("vaccination_reports", [shot("A", 1, "5"), shot("A", 1, "5"), shot("A", 2, " 10.9 "), shot("G", 1, "3"), shot("a", 2, "7")])
    expected = [("Asia", "A", day(1), 200.0, 5, 20, 10.0)] * 4 + [("Asia", "A", day(2), 200.0, 10, 30, 15.0)]
    found = epidemic.vaccination_coverage(spark, scratch, f"{scratch}/out", "grown_coverage")
    assert sorted(map(tuple, found.collect())) == expected
    view = spark.table("grown_coverage")
    assert view.dtypes == found.dtypes and sorted(map(tuple, view.collect())) == expected
    add("case_reports", [case("B", 1, 0.0)])
    add("vaccination_reports", [shot("B", 1, "")])
    assert sorted(map(tuple, spark.table("grown_coverage").collect())) == expected + [("Asia", "B", day(1), 0.0, 0, 0, None)]


def test_reports_are_exported_once(spark, root):
    first = sorted(map(str, cables.cable_report_export(spark, root).collect()))
    reports = f"{cables.export_folder(spark, root)}/reports"
    files = sorted(spark.read.parquet(reports).inputFiles())
    assert files
    assert sorted(map(str, cables.cable_report_export(spark, root).collect())) == first
    assert sorted(spark.read.parquet(reports).inputFiles()) == files


def test_export_stopped_before_logging_is_completed(spark, root, scratch, monkeypatch):
    def stop(*_):
        raise InterruptedError
    with monkeypatch.context() as patched:
        patched.setattr(cables, "append_rows", stop)
        with pytest.raises(InterruptedError):
            cables.export_reports(spark, cables.records(spark, root), cables.report_log(spark, root), scratch)
    written = spark.read.parquet(f"{scratch}/reports")
    cables.export_reports(spark, cables.records(spark, root), cables.report_log(spark, root), scratch)
    assert spark.read.parquet(f"{scratch}/reports").count() == written.count()
    logged = spark.read.parquet(f"{scratch}/report_log")
    assert sorted(r[0] for r in logged.select("report_id").collect()) == \
        sorted(r[0] for r in written.select("report_id").distinct().collect())


@pytest.mark.parametrize("rows, expected", [
    ([], (0, None, None)), ([(None, 1.0)], (0, None, None)), ([(1.0, 2.0)], (1, None, None)),
    ([(1.0, 2.0), (1.0, 3.0)], (2, None, None)), ([(1.0, 2.0), (2.0, 3.0), (None, 1.0)], (2, 1.0, 1.0))])
def test_rank_correlation_of_few_rows(spark, monkeypatch, rows, expected):
    monkeypatch.setattr(films, "films", lambda *_: spark.createDataFrame(rows, "budget double, gross double"))
    assert [tuple(r) for r in films.budget_gross_rank_correlation(spark, "").collect()] == [expected]


def test_spearman_of_a_nearly_constant_column(spark):
    n = 300_000_000
    df = spark.range(n).select((F.col("id") == n - 1).cast("double").alias("x"), (F.col("id") % 2).cast("double").alias("y"))
    row = spearman(df, "x", "y").first()
    # One row of many, in the upper half: the correlation of two indicators.
    assert row.n == n and abs(row.spearman - (1 / (n - 1)) ** 0.5) < 1e-9


def test_csv_with_quotes_and_blanks(spark, scratch):
    with open(f"{scratch}/films.csv", "w", encoding="utf-8") as file:
        file.write('name,budget\n"A ""new"" day, again",12.5\nÉté,\n')
    found = read_csv(spark, f"{scratch}/films.csv", "name string, budget double")
    assert [tuple(r) for r in found.collect()] == [('A "new" day, again', 12.5), ("Été", None)]
