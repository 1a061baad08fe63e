"""Profiling, category codes, correlations and the budget/gross relation of film listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import year_prefix
from tessera.operators.concordance import kendall_tau_b
from tessera.operators.relational import top_k
from tessera.operators.stats import (
    category_codes, corr_pairs, encode_with_codes, linear_fit, null_profile, scatter_bins, spearman,
)
from tessera.sources import materialize, read_csv, read_table, run_folder
from tessera.sources.schemas import TABLES

NUMERIC_COLUMNS = ["year", "score", "votes", "budget", "gross", "runtime"]
TEXT_COLUMNS = ["name", "rating", "genre", "released", "director", "writer", "star", "country",
                "company", "year_correct"]
FILM_COLUMNS = ["name", "rating", "genre", "year", "released", "score", "votes", "director",
                "writer", "star", "country", "budget", "gross", "company", "runtime"]
ENCODED_COLUMNS = FILM_COLUMNS + ["year_correct"]


def films(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "films")


def load_listings(spark: SparkSession, path: str) -> DataFrame:
    """Film listings from a CSV export with a header line; blank cells and NaN are missing values."""
    rows = read_csv(spark, path, TABLES["films"])
    return rows.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if kind == "string"
                         else F.when(~F.isnan(c), F.col(c)).alias(c) if kind == "double" else c
                         for c, kind in rows.dtypes])


def whole_money(df: DataFrame) -> DataFrame:
    """Budget and gross cut to whole numbers toward zero."""
    return df.withColumns({c: F.col(c).cast("long").cast("double") for c in ("budget", "gross")})


def with_year_correct(df: DataFrame) -> DataFrame:
    return df.withColumn("year_correct", year_prefix("released"))


def film_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing share and type of every film column."""
    return null_profile(films(spark, root))


FILM_NULL_PROFILE_SQL = """
SELECT * FROM (VALUES
  ('name', 1, 'string'), ('rating', 2, 'string'), ('genre', 3, 'string'), ('year', 4, 'bigint'),
  ('released', 5, 'string'), ('score', 6, 'double'), ('votes', 7, 'double'),
  ('director', 8, 'string'), ('writer', 9, 'string'), ('star', 10, 'string'),
  ('country', 11, 'string'), ('budget', 12, 'double'), ('gross', 13, 'double'),
  ('company', 14, 'string'), ('runtime', 15, 'double')) t(column_name, position, data_type)
JOIN (UNPIVOT (SELECT
  avg(CASE WHEN name IS NULL THEN 1.0 ELSE 0.0 END) AS name,
  avg(CASE WHEN rating IS NULL THEN 1.0 ELSE 0.0 END) AS rating,
  avg(CASE WHEN genre IS NULL THEN 1.0 ELSE 0.0 END) AS genre,
  avg(CASE WHEN year IS NULL THEN 1.0 ELSE 0.0 END) AS year,
  avg(CASE WHEN released IS NULL THEN 1.0 ELSE 0.0 END) AS released,
  avg(CASE WHEN score IS NULL OR isnan(score) THEN 1.0 ELSE 0.0 END) AS score,
  avg(CASE WHEN votes IS NULL OR isnan(votes) THEN 1.0 ELSE 0.0 END) AS votes,
  avg(CASE WHEN director IS NULL THEN 1.0 ELSE 0.0 END) AS director,
  avg(CASE WHEN writer IS NULL THEN 1.0 ELSE 0.0 END) AS writer,
  avg(CASE WHEN star IS NULL THEN 1.0 ELSE 0.0 END) AS star,
  avg(CASE WHEN country IS NULL THEN 1.0 ELSE 0.0 END) AS country,
  avg(CASE WHEN budget IS NULL OR isnan(budget) THEN 1.0 ELSE 0.0 END) AS budget,
  avg(CASE WHEN gross IS NULL OR isnan(gross) THEN 1.0 ELSE 0.0 END) AS gross,
  avg(CASE WHEN company IS NULL THEN 1.0 ELSE 0.0 END) AS company,
  avg(CASE WHEN runtime IS NULL OR isnan(runtime) THEN 1.0 ELSE 0.0 END) AS runtime
  FROM films) ON COLUMNS(*) INTO NAME column_name VALUE missing_share) m USING (column_name)
"""


def film_distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Film listings with exact repeated rows removed."""
    return films(spark, root).dropDuplicates()


FILM_DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM films"


def film_numeric_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric film columns."""
    return corr_pairs(whole_money(films(spark, root)), NUMERIC_COLUMNS)


def film_category_codes(spark: SparkSession, root: str) -> DataFrame:
    """Integer codes replacing each text value of the film columns."""
    return category_codes(with_year_correct(films(spark, root)), TEXT_COLUMNS)


FILM_CATEGORY_CODES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, v AS value, "
    f"CAST(CASE WHEN v IS NULL THEN -1 ELSE dense_rank() OVER (ORDER BY v) - 1 END AS INTEGER)"
    f" AS code FROM (SELECT DISTINCT "
    + ("CASE WHEN released IS NULL THEN 'nan' ELSE substr(released, 1, 4) END" if c == "year_correct" else c)
    + " AS v FROM films) d"
    for c in TEXT_COLUMNS)


def encoded_films(spark: SparkSession, root: str) -> DataFrame:
    """Films with year_correct added and every text column replaced by its category code."""
    rows = with_year_correct(whole_money(films(spark, root)))
    codes = category_codes(with_year_correct(films(spark, root)), TEXT_COLUMNS)
    return encode_with_codes(rows, codes, TEXT_COLUMNS)


def film_encoded_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the 16 encoded film columns."""
    encoded = materialize(spark, encoded_films(spark, root), run_folder(spark, "encoded-films"))
    return corr_pairs(encoded, ENCODED_COLUMNS)


def film_strong_pairs(spark: SparkSession, root: str, out_dir: str,
                      threshold: float = 0.5) -> DataFrame:
    """Encoded column pairs with correlation strictly above ``threshold``.

    The full long correlation table is written under ``out_dir`` first; the
    report is read from it.
    """
    table = materialize(spark, film_encoded_correlations(spark, root),
                        f"{out_dir}/film_encoded_correlations")
    return table.where(F.col("corr") > threshold).orderBy("corr", "col_a", "col_b")


def film_strong_pairs_run(spark: SparkSession, root: str) -> DataFrame:
    return film_strong_pairs(spark, root, run_folder(spark, "film_strong_pairs"))


def film_release_years(spark: SparkSession, root: str) -> DataFrame:
    """Release-text year prefix beside the recorded year."""
    f = with_year_correct(films(spark, root))
    return f.select("name", "year", "released", "year_correct",
                    (F.col("year").cast("string") == F.col("year_correct")).alias("year_matches"))


FILM_RELEASE_YEARS_SQL = """
SELECT name, year, released, COALESCE(substr(released, 1, 4), 'nan') AS year_correct,
       CAST(year AS VARCHAR) = COALESCE(substr(released, 1, 4), 'nan') AS year_matches
FROM films
"""


def top_grossing_films(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-grossing listings with their rank."""
    order = [F.desc_nulls_last("gross"), F.asc_nulls_last("name"), F.asc_nulls_last("year"),
             F.asc_nulls_last("released")]
    best = top_k(films(spark, root), order, k)
    return best.select("rank", "name", "year", "released", "gross", "budget", "company")


def _money_pairs(spark: SparkSession, root: str) -> DataFrame:
    f = films(spark, root).where(F.col("budget").isNotNull() & F.col("gross").isNotNull())
    return whole_money(f)


def budget_gross_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of gross on budget with n and r2."""
    return linear_fit(_money_pairs(spark, root), "budget", "gross")


BUDGET_GROSS_FIT_SQL = """
WITH f AS (SELECT CAST(trunc(budget) AS DOUBLE) AS x, CAST(trunc(gross) AS DOUBLE) AS y FROM films
           WHERE budget IS NOT NULL AND gross IS NOT NULL)
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN power(corr(x, y), 2) END AS r2
FROM f
"""


def budget_gross_bins(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Two-way counts over ``bins`` equal-width budget and gross bins."""
    f = films(spark, root).where(F.col("budget").isNotNull() & F.col("gross").isNotNull())
    return scatter_bins(f, "budget", "gross", bins, "budget_bin", "gross_bin")


BUDGET_GROSS_BINS_SQL = """
WITH f AS (SELECT budget, gross FROM films WHERE budget IS NOT NULL AND gross IS NOT NULL),
b AS (SELECT min(budget) AS bl, max(budget) AS bh, min(gross) AS gl, max(gross) AS gh FROM f)
SELECT CAST(CASE WHEN bh = bl THEN 1 ELSE least(floor((budget - bl) / (bh - bl) * 20) + 1, 20) END AS INTEGER) AS budget_bin,
       CAST(CASE WHEN gh = gl THEN 1 ELSE least(floor((gross - gl) / (gh - gl) * 20) + 1, 20) END AS INTEGER) AS gross_bin,
       count(*) AS n
FROM f, b GROUP BY 1, 2
"""


def budget_gross_spearman(spark: SparkSession, root: str) -> DataFrame:
    """Spearman rank correlation of budget and gross (n, spearman)."""
    return spearman(films(spark, root), "budget", "gross")


def budget_gross_rank_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Spearman and Kendall tau-b rank correlations of budget and gross over rows with both."""
    f = films(spark, root)
    rho = spearman(f, "budget", "gross")
    tau = kendall_tau_b(f, "budget", "gross")
    return rho.select("n", "spearman", tau.select("kendall_tau_b").scalar().alias("kendall_tau_b"))


_RANKED_SQL = """
WITH f AS (SELECT row_number() OVER () AS id, budget AS x, gross AS y FROM films
           WHERE budget IS NOT NULL AND gross IS NOT NULL),
r AS (SELECT id, x, y,
             rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
             rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM f),
pairs AS (SELECT sum(sign(a.x - b.x) * sign(a.y - b.y)) AS s FROM f a JOIN f b ON a.id < b.id),
ties AS (SELECT (SELECT COALESCE(sum(c * (c - 1) / 2), 0) FROM (SELECT count(*) AS c FROM f GROUP BY x)) AS tx,
                (SELECT COALESCE(sum(c * (c - 1) / 2), 0) FROM (SELECT count(*) AS c FROM f GROUP BY y)) AS ty),
n AS (SELECT count(*) AS n, CASE WHEN count(*) >= 2 AND var_pop(rx) > 0 AND var_pop(ry) > 0 THEN corr(rx, ry) END AS rho FROM r)"""

BUDGET_GROSS_RANK_CORRELATION_SQL = _RANKED_SQL + """
SELECT n.n, n.rho AS spearman,
       CASE WHEN n.n >= 2 AND (n.n * (n.n - 1) / 2.0 - tx) * (n.n * (n.n - 1) / 2.0 - ty) > 0
            THEN COALESCE(pairs.s, 0) / sqrt((n.n * (n.n - 1) / 2.0 - tx) * (n.n * (n.n - 1) / 2.0 - ty)) END
         AS kendall_tau_b
FROM n, pairs, ties
"""

BUDGET_GROSS_SPEARMAN_SQL = _RANKED_SQL + """
SELECT n.n, n.rho AS spearman FROM n
"""


def _corr_pairs_sql(source: str, cols: list[str]) -> str:
    """DuckDB text of the long correlation table over ``cols`` of the ``source`` query."""
    parts = []
    for a in cols:
        for b in cols:
            if a == b:
                expr = f"CASE WHEN count({a}) >= 2 AND var_pop({a}) > 0 THEN 1.0 END"
            else:
                expr = (f"CASE WHEN isnan(corr({a}, {b})) THEN NULL "
                        f"ELSE greatest(least(corr({a}, {b}), 1.0), -1.0) END")
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST({expr} AS DOUBLE) AS corr FROM src")
    return f"WITH src AS ({source})\n" + "\nUNION ALL\n".join(parts)


FILM_NUMERIC_CORRELATIONS_SQL = _corr_pairs_sql(
    "SELECT CAST(year AS DOUBLE) AS year, score, votes, CAST(trunc(budget) AS DOUBLE) AS budget, "
    "CAST(trunc(gross) AS DOUBLE) AS gross, runtime FROM films", NUMERIC_COLUMNS)


def _code_sql(c: str) -> str:
    v = "COALESCE(substr(released, 1, 4), 'nan')" if c == "year_correct" else c
    return (f"CASE WHEN {v} IS NULL THEN -1 ELSE "
            f"dense_rank() OVER (ORDER BY {v}) - 1 END AS {c}")


FILM_ENCODED_CORRELATIONS_SQL = _corr_pairs_sql(
    "SELECT " + ", ".join(
        _code_sql(c) if c in TEXT_COLUMNS else
        (f"CAST(trunc({c}) AS DOUBLE) AS {c}" if c in ("budget", "gross") else f"CAST({c} AS DOUBLE) AS {c}")
        for c in ENCODED_COLUMNS) + " FROM films", ENCODED_COLUMNS)

FILM_STRONG_PAIRS_SQL = (
    f"WITH pairs AS ({FILM_ENCODED_CORRELATIONS_SQL})\n"
    "SELECT * FROM pairs WHERE corr > 0.5 ORDER BY corr, col_a, col_b")

TOP_GROSSING_FILMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY gross DESC NULLS LAST, name NULLS LAST, year NULLS LAST,
                                 released NULLS LAST) AS INTEGER) AS rank,
       name, year, released, gross, budget, company
FROM films ORDER BY gross DESC NULLS LAST, name NULLS LAST, year NULLS LAST, released NULLS LAST LIMIT 10
"""
