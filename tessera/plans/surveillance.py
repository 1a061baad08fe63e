"""Weekly situation reports and a check that the two daily report tables fit together."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import whole_number
from tessera.plans.epidemic import KEYS, cases, vaccinations
from tessera.plans.sql_snippets import whole_number_sql


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole)


def weekly_epidemic_report(spark: SparkSession, root: str) -> DataFrame:
    """Cases, deaths and tests per location and week, with incidence, positivity and growth.

    Weeks start on Monday. Reports sent twice count once. Positivity uses only
    days with both cases and tests; growth compares with the calendar week before.
    """
    days = cases(spark, root).where(F.col("continent").isNotNull()).dropDuplicates(KEYS)
    tests = vaccinations(spark, root).dropDuplicates(KEYS).select(*KEYS, whole_number("new_tests").alias("new_tests"))
    both = F.col("new_cases").isNotNull() & F.col("new_tests").isNotNull()
    weeks = days.withColumn("new_deaths", whole_number("new_deaths")).join(tests, KEYS, "left") \
        .groupBy("location", F.date_trunc("week", "report_date").cast("date").alias("week_start")).agg(
            *[F.sum(c).alias(c) for c in ("new_cases", "new_deaths", "new_tests")],
            F.max_by("population", "report_date").alias("population"),
            F.sum(F.when(both, F.col("new_cases"))).alias("tested_cases"),
            F.sum(F.when(both, F.col("new_tests"))).alias("tests"))
    order = Window.partitionBy("location").orderBy("week_start")
    before = F.when(F.date_add(F.lag("week_start").over(order), 7) == F.col("week_start"), F.lag("new_cases").over(order))
    return weeks.withColumn("before", before).select(
        "location", "week_start", "new_cases", "new_deaths", "new_tests",
        (_ratio(F.col("new_cases"), F.col("population")) * 100000).alias("cases_per_100k"),
        (_ratio(F.col("tested_cases"), F.col("tests")) * 100).alias("positive_pct"),
        ((_ratio(F.col("new_cases"), F.col("before")) - 1) * 100).alias("growth_pct"))


WEEKLY_EPIDEMIC_REPORT_SQL = f"""
WITH days AS (SELECT DISTINCT * FROM case_reports WHERE continent IS NOT NULL),
tests AS (SELECT DISTINCT location, report_date, {whole_number_sql("new_tests")} AS t FROM vaccination_reports),
weeks AS (
  SELECT d.location, CAST(date_trunc('week', d.report_date) AS DATE) AS week_start, sum(new_cases) AS c,
         CAST(sum({whole_number_sql("new_deaths")}) AS BIGINT) AS new_deaths, CAST(sum(t) AS BIGINT) AS new_tests,
         last(population ORDER BY d.report_date) AS population,
         sum(new_cases) FILTER (t IS NOT NULL) AS tested_cases, sum(t) FILTER (new_cases IS NOT NULL) AS tested
  FROM days d LEFT JOIN tests USING (location, report_date) GROUP BY 1, 2)
SELECT w.location, w.week_start, w.c AS new_cases, w.new_deaths, w.new_tests,
       CASE WHEN w.population > 0 THEN w.c / w.population * 100000 END AS cases_per_100k,
       CASE WHEN w.tested > 0 THEN w.tested_cases / w.tested * 100 END AS positive_pct,
       CASE WHEN b.c > 0 THEN (w.c / b.c - 1) * 100 END AS growth_pct
FROM weeks w LEFT JOIN weeks b ON b.location = w.location AND b.week_start = w.week_start - 7
"""


def report_panel_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Daily reports that only one of the two tables has, which a join of the tables loses.

    ``other_spelling`` is the other table's location of that day that differs
    only in case or outer spaces, if there is one.
    """
    same = F.lower(F.trim("location"))
    panels = {"cases": cases(spark, root).select(*KEYS).distinct(),
              "vaccinations": vaccinations(spark, root).select(*KEYS).distinct()}

    def unmatched(name: str, other: str) -> DataFrame:
        lost = panels[name].join(panels[other], KEYS, "left_anti").withColumn("_same", same)
        spellings = panels[other].groupBy("report_date", same.alias("_same")).agg(F.min("location").alias("other_spelling"))
        return lost.join(spellings, ["report_date", "_same"], "left").select(
            *KEYS, F.lit(name).alias("found_in"), "other_spelling")

    return unmatched("cases", "vaccinations").unionByName(unmatched("vaccinations", "cases"))


def _unmatched_sql(name: str, table: str, other: str) -> str:
    return f"""
SELECT DISTINCT a.location, a.report_date, '{name}' AS found_in,
       (SELECT min(b.location) FROM {other} b WHERE b.report_date = a.report_date
        AND lower(trim(b.location)) = lower(trim(a.location))) AS other_spelling
FROM {table} a ANTI JOIN {other} o USING (location, report_date)"""


REPORT_PANEL_RECONCILIATION_SQL = (_unmatched_sql("cases", "case_reports", "vaccination_reports") + "\nUNION ALL"
                                   + _unmatched_sql("vaccinations", "vaccination_reports", "case_reports"))


# How strongly a case infects others this many days later; the curve is scaled to sum to 1.
INFECTIOUS_DAYS = 14
INFECTIOUS_SCALE = 2.5


def _pressure_weights(days: int) -> list[float]:
    """Weight of the cases 0, 1, ... days back in the infection pressure summed over the last ``days`` days."""
    curve = [s * math.exp(-s / INFECTIOUS_SCALE) for s in range(1, INFECTIOUS_DAYS + 1)]
    return [sum(curve[age - k - 1] for k in range(days) if 1 <= age - k <= INFECTIOUS_DAYS) / sum(curve)
            for age in range(days + INFECTIOUS_DAYS)]


def reproduction_numbers(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """How many people one case infects, per location and day: above 1 an outbreak grows, below 1 it fades.

    Cases of the last ``days`` days are divided by the infection pressure of the
    same days, which earlier cases exert as long as they are infectious. Days
    without a report or number have no cases. There is no estimate until the whole
    infectious period lies within the reports, nor from a negative or no pressure.
    """
    weights = _pressure_weights(days)
    reports = cases(spark, root).where("continent is not null") \
        .select("location", "report_date", "new_cases").dropDuplicates(["location", "report_date"]) \
        .withColumn("day", F.unix_date("report_date"))
    history = Window.partitionBy("location").orderBy("day")
    recent = F.collect_list(F.struct("day", F.coalesce("new_cases", F.lit(0.0)).alias("cases"))) \
        .over(history.rangeBetween(1 - len(weights), 0))
    age = lambda r: F.col("day") - r["day"]
    total = lambda part: F.aggregate(F.transform("recent", part), F.lit(0.0), lambda s, v: s + v)
    summed = reports.withColumn("recent", recent).select(
        "location", "report_date",
        total(lambda r: F.when(age(r) < days, r["cases"]).otherwise(0.0)).alias("cases_7d"),
        total(lambda r: r["cases"] * F.get(F.array(*[F.lit(w) for w in weights]), age(r))).alias("pressure"),
        (F.col("day") - F.min("day").over(history) >= len(weights) - 1).alias("covered"))
    known = F.col("covered") & (F.col("cases_7d") >= 0) & (F.col("pressure") > 0)
    return summed.select("location", "report_date", "cases_7d",
                         F.when(known, F.col("cases_7d") / F.col("pressure")).alias("reproduction"))


REPRODUCTION_NUMBERS_SQL = """
WITH r AS (SELECT DISTINCT ON (location, report_date) location, report_date, COALESCE(new_cases, 0) AS cases
           FROM case_reports WHERE continent IS NOT NULL),
w AS (SELECT s, s * exp(-s / 2.5) / sum(s * exp(-s / 2.5)) OVER () AS w FROM range(1, 15) t(s)),
p AS (SELECT location, report_date + CAST(s AS INTEGER) AS d, sum(w * cases) AS pressure FROM r, w GROUP BY ALL),
c AS (SELECT a.location, a.report_date, sum(b.cases) AS cases_7d FROM r a JOIN r b
        ON a.location = b.location AND b.report_date BETWEEN a.report_date - 6 AND a.report_date GROUP BY ALL),
q AS (SELECT a.location, a.report_date, sum(p.pressure) AS pressure FROM r a JOIN p
        ON a.location = p.location AND p.d BETWEEN a.report_date - 6 AND a.report_date GROUP BY ALL)
SELECT location, report_date, cases_7d,
       CASE WHEN cases_7d >= 0 AND pressure > 0 AND report_date - min(report_date) OVER (PARTITION BY location) >= 20
            THEN cases_7d / pressure END AS reproduction
FROM c LEFT JOIN q USING (location, report_date)
"""
