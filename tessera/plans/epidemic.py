"""Case, death and vaccination rates and running totals over daily location panels.

Two panels share the key (location, report_date): ``case_reports`` holds
cases, deaths and population, ``vaccination_reports`` tests and vaccinations.
Counts arrive as text, so each job parses them with ``whole_number``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import matches_pattern, percent, whole_number
from tessera.operators.windows import running_total
from tessera.plans.sql_snippets import percent_sql, whole_number_sql
from tessera.functions.parsing import DECIMAL_PATTERN
from tessera.sources import create_view, materialize, read_table, run_folder
from tessera.sources.tables import table_path

KEYS = ["location", "report_date"]


def cases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "case_reports")


def vaccinations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "vaccination_reports")


def coverage_rows(case_reports: DataFrame, vaccination_reports: DataFrame) -> DataFrame:
    """Joined case and vaccination rows with running vaccinations and coverage percent.

    Inner join on exact location and date; rows without a continent (group
    rows) are dropped. The running sum is taken per location over dates, with
    rows of one date sharing a value. A date's share of the sum is
    (its case rows) x (sum of its vaccinations), so the daily totals come from
    two map-side aggregates and the large join is computed only once.
    """
    c = case_reports.where(F.col("continent").isNotNull()) \
        .select("continent", *KEYS, "population")
    v = vaccination_reports.select(*KEYS, whole_number("new_vaccinations").alias("new_vaccinations"))
    joined = c.join(v, KEYS, "inner")
    case_days = c.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("_cases"))
    vacc_days = v.groupBy(*KEYS).agg(F.sum("new_vaccinations").alias("_vacc"))
    daily = case_days.join(vacc_days, KEYS, "inner") \
        .select(*KEYS, (F.col("_cases") * F.col("_vacc")).alias("_day"))
    running = daily.select(*KEYS, F.sum("_day").over(
        Window.partitionBy("location").orderBy("report_date")).alias("rolling_vaccinated"))
    return joined.join(running, KEYS, "inner").select(
        "continent", "location", "report_date", "population", "new_vaccinations",
        "rolling_vaccinated",
        percent("rolling_vaccinated", "population").alias("pct_vaccinated"))


# The coverage rows as Spark SQL over the stored tables; the patterns are those of ``whole_number``.
COVERAGE_VIEW_QUERY = """
WITH c AS (SELECT CAST(continent AS STRING), CAST(location AS STRING), CAST(report_date AS DATE),
                  CAST(population AS DOUBLE) FROM parquet.`{cases}` WHERE continent IS NOT NULL),
t AS (SELECT CAST(location AS STRING), CAST(report_date AS DATE), trim(new_vaccinations) AS typed
      FROM parquet.`{vaccinations}`),
v AS (SELECT location, report_date,
             CASE WHEN typed = '' THEN 0L
                  WHEN typed RLIKE r'{number}' THEN IF(startswith(typed, '-'), -1L, 1L)
                    * try_cast('0' || regexp_extract(typed, '^[+-]?([0-9]*)', 1) AS BIGINT) END AS new_vaccinations
      FROM t),
r AS (SELECT continent, location, report_date, population, new_vaccinations,
             SUM(new_vaccinations) OVER (PARTITION BY location ORDER BY report_date) AS rolling_vaccinated
      FROM c JOIN v USING (location, report_date))
SELECT *, try_divide(CAST(rolling_vaccinated AS DOUBLE), population) * 100 AS pct_vaccinated FROM r
"""


def vaccination_coverage(spark: SparkSession, root: str, out_dir: str,
                         view_name: str = "vaccination_coverage") -> DataFrame:
    """Running vaccinations per location and the share of population they reach.

    Writes the rows as a table under ``out_dir`` and registers ``view_name``
    as a view that re-runs the query over the report tables on every read.
    Returns the written table.
    """
    rows = coverage_rows(cases(spark, root), vaccinations(spark, root))
    create_view(spark, view_name, COVERAGE_VIEW_QUERY.format(
        cases=table_path(root, "case_reports"), vaccinations=table_path(root, "vaccination_reports"),
        number=DECIMAL_PATTERN))
    return materialize(spark, rows, f"{out_dir}/vaccination_coverage")


VACCINATION_COVERAGE_SQL = f"""
WITH j AS (
  SELECT c.continent, c.location, c.report_date, c.population,
         {whole_number_sql('v.new_vaccinations')} AS new_vaccinations
  FROM case_reports c JOIN vaccination_reports v
    ON c.location = v.location AND c.report_date = v.report_date
  WHERE c.continent IS NOT NULL)
SELECT continent, location, report_date, population, new_vaccinations,
       CAST(SUM(new_vaccinations) OVER (PARTITION BY location ORDER BY report_date) AS BIGINT)
         AS rolling_vaccinated,
       {percent_sql('SUM(new_vaccinations) OVER (PARTITION BY location ORDER BY report_date)', 'population')}
         AS pct_vaccinated
FROM j
"""

COVERAGE_TABLE_SCHEMA = T.StructType([
    T.StructField("continent", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("report_date", T.TimestampNTZType()),
    T.StructField("population", T.DecimalType(18, 0)),
    T.StructField("new_vaccinations", T.DecimalType(18, 0)),
    T.StructField("rolling_people_vaccinated", T.DecimalType(18, 0)),
])


def vaccination_coverage_table(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Coverage rows stored in a declared typed table and read back.

    Dates become midnight timestamps and counts ``decimal(18,0)`` (half away
    from zero); the percentage is recomputed from the stored values.
    """
    rows = coverage_rows(cases(spark, root), vaccinations(spark, root))
    typed = rows.select(*[
        F.col(src).cast(field.dataType).alias(field.name)
        for src, field in zip(
            ["continent", "location", "report_date", "population", "new_vaccinations",
             "rolling_vaccinated"], COVERAGE_TABLE_SCHEMA.fields)])
    path = f"{out_dir}/vaccination_coverage_table"
    typed.write.mode("errorifexists").parquet(path)
    stored = spark.read.schema(COVERAGE_TABLE_SCHEMA).parquet(path)
    return stored.withColumn(
        "pct_vaccinated", percent("rolling_people_vaccinated", "population"))


VACCINATION_COVERAGE_TABLE_SQL = f"""
WITH j AS (
  SELECT c.continent, c.location, c.report_date, c.population,
         {whole_number_sql('v.new_vaccinations')} AS new_vaccinations
  FROM case_reports c JOIN vaccination_reports v
    ON c.location = v.location AND c.report_date = v.report_date
  WHERE c.continent IS NOT NULL),
r AS (
  SELECT continent, location, CAST(report_date AS TIMESTAMP) AS report_date,
         CAST(ROUND(population) AS DECIMAL(18,0)) AS population,
         CAST(new_vaccinations AS DECIMAL(18,0)) AS new_vaccinations,
         CAST(SUM(new_vaccinations) OVER (PARTITION BY location ORDER BY report_date) AS DECIMAL(18,0))
           AS rolling_people_vaccinated
  FROM j)
SELECT *, {percent_sql('rolling_people_vaccinated', 'population')} AS pct_vaccinated FROM r
"""


def location_vaccination_totals(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative vaccinations per location (exact text) over report dates."""
    v = vaccinations(spark, root).select(
        *KEYS, whole_number("new_vaccinations").alias("new_vaccinations"))
    return running_total(v, ["location"], "report_date", "new_vaccinations",
                         "running_vaccinations") \
        .select("location", "report_date", "new_vaccinations", "running_vaccinations")


LOCATION_VACCINATION_TOTALS_SQL = f"""
WITH v AS (SELECT location, report_date, {whole_number_sql('new_vaccinations')} AS new_vaccinations
           FROM vaccination_reports)
SELECT location, report_date, new_vaccinations,
       CAST(SUM(new_vaccinations) OVER (PARTITION BY location ORDER BY report_date) AS BIGINT)
         AS running_vaccinations
FROM v
"""

DEFAULT_PATTERN = "%saint%"


def death_rate_series(spark: SparkSession, root: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Daily deaths as a percentage of cases for locations matching ``pattern`` (any case)."""
    c = cases(spark, root).where(matches_pattern("location", pattern))
    deaths = whole_number("total_deaths")
    return c.select("location", "report_date", "total_cases", deaths.alias("total_deaths"),
                    percent(deaths, "total_cases").alias("death_pct"))


DEATH_RATE_SERIES_SQL = f"""
SELECT location, report_date, total_cases, {whole_number_sql('total_deaths')} AS total_deaths,
       {percent_sql(whole_number_sql('total_deaths'), 'total_cases')} AS death_pct
FROM case_reports WHERE location ILIKE '{DEFAULT_PATTERN}'
"""


def infection_rate_series(spark: SparkSession, root: str,
                          pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Daily cumulative cases as a percentage of population for matching locations."""
    c = cases(spark, root).where(matches_pattern("location", pattern))
    return c.select("location", "report_date", "population", "total_cases",
                    percent("total_cases", "population").alias("infection_pct"))


INFECTION_RATE_SERIES_SQL = f"""
SELECT location, report_date, population, total_cases,
       {percent_sql('total_cases', 'population')} AS infection_pct
FROM case_reports WHERE location ILIKE '{DEFAULT_PATTERN}'
"""

DEFAULT_AS_OF = _dt.date(2023, 12, 31)


def _snapshot_day(as_of: _dt.date | None):
    day = as_of if as_of is not None else F.current_date()
    return F.date_sub(F.lit(day) if isinstance(day, _dt.date) else day, 1)


def infection_snapshot(spark: SparkSession, root: str,
                       as_of: _dt.date | None = DEFAULT_AS_OF) -> DataFrame:
    """Locations ranked by cases per population on the day before ``as_of`` (today when None)."""
    c = cases(spark, root).where(F.col("report_date") == _snapshot_day(as_of))
    out = c.select("location", "population", "total_cases",
                   percent("total_cases", "population").alias("infection_pct"))
    return out.orderBy(F.desc_nulls_last("infection_pct"), F.asc("location"))


INFECTION_SNAPSHOT_SQL = f"""
SELECT location, population, total_cases, {percent_sql('total_cases', 'population')} AS infection_pct
FROM case_reports WHERE report_date = DATE '2023-12-30'
ORDER BY infection_pct DESC NULLS LAST, location
"""


def death_snapshot(spark: SparkSession, root: str,
                   as_of: _dt.date | None = DEFAULT_AS_OF) -> DataFrame:
    """Locations ranked by deaths per population on the day before ``as_of`` (today when None)."""
    c = cases(spark, root).where(F.col("report_date") == _snapshot_day(as_of))
    deaths = whole_number("total_deaths")
    out = c.select("location", "population", deaths.alias("total_deaths"),
                   percent(deaths, "population").alias("death_pct"))
    return out.orderBy(F.desc_nulls_last("death_pct"), F.asc("location"))


DEATH_SNAPSHOT_SQL = f"""
SELECT location, population, {whole_number_sql('total_deaths')} AS total_deaths,
       {percent_sql(whole_number_sql('total_deaths'), 'population')} AS death_pct
FROM case_reports WHERE report_date = DATE '2023-12-30'
ORDER BY death_pct DESC NULLS LAST, location
"""


def peak_infection_rates(spark: SparkSession, root: str) -> DataFrame:
    """Highest cumulative cases and highest case share of population per location and population."""
    c = cases(spark, root)
    return c.groupBy("location", "population").agg(
        F.max("total_cases").alias("max_total_cases"),
        (F.max(F.try_divide("total_cases", "population")) * F.lit(100.0)).alias("peak_infection_pct"))


PEAK_INFECTION_RATES_SQL = """
SELECT location, population, max(total_cases) AS max_total_cases,
       max(total_cases / NULLIF(population, 0)) * 100 AS peak_infection_pct
FROM case_reports GROUP BY location, population
"""


def continent_max_deaths(spark: SparkSession, root: str) -> DataFrame:
    """Largest single cumulative death count reported in each continent."""
    c = cases(spark, root).where(F.col("continent").isNotNull())
    return c.groupBy("continent").agg(F.max(whole_number("total_deaths")).alias("max_total_deaths"))


CONTINENT_MAX_DEATHS_SQL = f"""
SELECT continent, max({whole_number_sql('total_deaths')}) AS max_total_deaths
FROM case_reports WHERE continent IS NOT NULL GROUP BY continent
"""


def _totals(df: DataFrame) -> list:
    total_cases = F.sum("new_cases")
    total_deaths = F.sum(whole_number("new_deaths"))
    return [total_cases.alias("total_cases"), total_deaths.alias("total_deaths"),
            percent(total_deaths, total_cases).alias("death_pct")]


def global_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total new cases and deaths over every location that belongs to a continent."""
    c = cases(spark, root).where(F.col("continent").isNotNull())
    return c.agg(*_totals(c))


GLOBAL_TOTALS_SQL = f"""
SELECT sum(new_cases) AS total_cases, CAST(sum({whole_number_sql('new_deaths')}) AS BIGINT) AS total_deaths,
       {percent_sql(f"sum({whole_number_sql('new_deaths')})", 'sum(new_cases)')} AS death_pct
FROM case_reports WHERE continent IS NOT NULL
"""


def daily_global_totals(spark: SparkSession, root: str) -> DataFrame:
    """New cases and deaths summed over continent locations per report date."""
    c = cases(spark, root).where(F.col("continent").isNotNull())
    return c.groupBy("report_date").agg(*_totals(c))


DAILY_GLOBAL_TOTALS_SQL = f"""
SELECT report_date, sum(new_cases) AS total_cases,
       CAST(sum({whole_number_sql('new_deaths')}) AS BIGINT) AS total_deaths,
       {percent_sql(f"sum({whole_number_sql('new_deaths')})", 'sum(new_cases)')} AS death_pct
FROM case_reports WHERE continent IS NOT NULL GROUP BY report_date
"""


def location_latest_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Each location's coverage on its latest joined report date."""
    rows = coverage_rows(cases(spark, root), vaccinations(spark, root))
    latest = rows.groupBy("location").agg(F.max_by(
        F.struct("continent", "report_date", "rolling_vaccinated", "pct_vaccinated"),
        "report_date").alias("_l"))
    return latest.select("location", "_l.continent", "_l.report_date", "_l.rolling_vaccinated",
                         "_l.pct_vaccinated")


LOCATION_LATEST_COVERAGE_SQL = f"""
WITH cov AS ({VACCINATION_COVERAGE_SQL})
SELECT DISTINCT location, continent, report_date, rolling_vaccinated, pct_vaccinated
FROM cov WHERE (location, report_date) IN (SELECT location, max(report_date) FROM cov GROUP BY location)
"""


def case_overview(spark: SparkSession, root: str) -> DataFrame:
    """The case columns the analysis uses, ordered by location then date (NULLs first)."""
    c = cases(spark, root)
    return c.select("location", "report_date", "total_cases", "new_cases", "total_deaths",
                    "population") \
        .orderBy(F.asc_nulls_first("location"), F.asc_nulls_first("report_date"))


CASE_OVERVIEW_SQL = """
SELECT location, report_date, total_cases, new_cases, total_deaths, population
FROM case_reports ORDER BY location NULLS FIRST, report_date NULLS FIRST
"""


def vaccination_coverage_run(spark: SparkSession, root: str) -> DataFrame:
    """``vaccination_coverage`` writing into a new folder of the shared workspace."""
    return vaccination_coverage(spark, root, run_folder(spark, "vaccination_coverage"))


def vaccination_coverage_table_run(spark: SparkSession, root: str) -> DataFrame:
    """``vaccination_coverage_table`` writing into a new folder of the shared workspace."""
    return vaccination_coverage_table(spark, root, run_folder(spark, "vaccination_coverage_table"))
