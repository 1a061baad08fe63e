"""Co-selection graph of the ranked-choice survey: long form, edges and scored vertex tables.

Three ballot forms exist: ``form_a`` ranks 1 to 5, ``form_b`` ranks 11 to 15
and ``form_c`` ranks 1 to 15, sometimes several ranks in one cell. Each form
gives one graph: options are vertices, and an edge counts ballots that
selected both of its options.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.graph import (
    band_score, column_sums, degrees, list_columns, min_max_scale, selected_pairs,
    signed_score_literal, signed_score_ranks, to_long,
)
from tessera.sources import materialize, read_table, run_folder, write_table
from tessera.sources.schemas import BALLOT_OPTIONS

OPTIONS = list(BALLOT_OPTIONS)


def ballots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ballots")


def ballot_long_form(spark: SparkSession, root: str) -> DataFrame:
    """One row per ballot row and option column, raw cell text kept."""
    return to_long(ballots(spark, root), ["respondent_id", "form", "submitted_at"], OPTIONS)


def option_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Per form and option pair, the number of ballots that selected both (weight above 0)."""
    return selected_pairs(ballots(spark, root), OPTIONS, ["form"])


def _form(spark: SparkSession, root: str, form: str) -> DataFrame:
    return ballots(spark, root).where(F.col("form") == form)


def _stored_edges(spark: SparkSession, edges: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Write the edge table under ``out_dir`` and return the stored copy (or ``edges`` when None)."""
    if out_dir is None:
        return edges
    path = f"{out_dir}/{name}_edges"
    write_table(edges, path)
    return spark.read.schema(edges.schema).parquet(path)


def _stored_vertices(spark: SparkSession, vertices: DataFrame, out_dir: str | None,
                     name: str) -> DataFrame:
    if out_dir is None:
        return vertices
    path = f"{out_dir}/{name}_vertices"
    write_table(vertices, path)
    return spark.read.schema(vertices.schema).parquet(path)


def band_graph(spark: SparkSession, root: str, form: str, lo: int, hi: int,
               out_dir: str) -> DataFrame:
    """Vertex table of a band-scored form: option, weight, degree and node_size = 400 * weight.

    The form's edge table is written under ``out_dir`` first and degrees are
    read from it; the vertex table is written beside it.
    """
    rows = _form(spark, root, form)
    edges = _stored_edges(spark, selected_pairs(rows, OPTIONS, []), out_dir, form)
    weights = column_sums(rows, OPTIONS, band_score(lo, hi))
    vertices = degrees(edges, weights).select(
        "option", "weight", "degree", (F.col("weight") * 400).cast("long").alias("node_size"))
    return _stored_vertices(spark, vertices, out_dir, form)


def option_scores_top_band(spark: SparkSession, root: str) -> DataFrame:
    return band_graph(spark, root, "form_a", 1, 5, run_folder(spark, "option_scores_top_band"))


def option_scores_low_band(spark: SparkSession, root: str) -> DataFrame:
    return band_graph(spark, root, "form_b", 11, 15, run_folder(spark, "option_scores_low_band"))


def signed_weights(rows: DataFrame, mode: str = "literal") -> DataFrame:
    """Signed option weights of ``form_c`` rows.

    ``literal`` keeps the survey's own rule: a blank cell (NULL, empty or
    ``n/a``) scores -5 everywhere; in a column where any cell lists ranks with
    commas, only list cells count, by their first two integer tokens; in other
    columns a cell is read as one number (unreadable text as 0). ``ranks``
    counts every given rank (first two whole-number tokens, 1 or more) and
    ignores blanks. In both, a rank below 6 scores -5 and above 10 scores +5.
    """
    if mode == "ranks":
        return column_sums(rows, OPTIONS, signed_score_ranks)
    flags = list_columns(rows, OPTIONS)
    return column_sums(rows, OPTIONS, signed_score_literal(F.coalesce(F.col("is_list"), F.lit(False))),
                       per_option=[flags])


def signed_graph(spark: SparkSession, root: str, mode: str, out_dir: str) -> DataFrame:
    """Vertex table of the ``form_c`` graph: weight, scaled weight, degree, node_size = 200 * degree.

    The weights are stored before their bounds are taken, so the ballots are scored once.
    """
    rows = _form(spark, root, "form_c")
    name = f"form_c_{mode}"
    edges = _stored_edges(spark, selected_pairs(rows, OPTIONS, []), out_dir, name)
    weights = materialize(spark, signed_weights(rows, mode), f"{out_dir}/{name}_weights")
    scored = min_max_scale(weights, "weight", "scaled")
    vertices = degrees(edges, scored).select(
        "option", "weight", "scaled", "degree", (F.col("degree") * 200).cast("long").alias("node_size"))
    return _stored_vertices(spark, vertices, out_dir, name)


def option_scores_signed(spark: SparkSession, root: str) -> DataFrame:
    return signed_graph(spark, root, "literal", run_folder(spark, "option_scores_signed"))


def option_scores_signed_ranks(spark: SparkSession, root: str) -> DataFrame:
    return signed_graph(spark, root, "ranks", run_folder(spark, "option_scores_signed_ranks"))


_NUMBER = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'"
_SELECTED = (f"(CASE WHEN regexp_full_match(trim(raw), {_NUMBER}) THEN CAST(trim(raw) AS DOUBLE) <> 0 "
             f"ELSE COALESCE(trim(raw) <> '', false) END)")

BALLOT_LONG_FORM_SQL = "\nUNION ALL\n".join(
    f"SELECT respondent_id, form, submitted_at, '{o}' AS option, {i + 1} AS option_pos, {o} AS raw "
    f"FROM ballots" for i, o in enumerate(OPTIONS))

# Ballot rows numbered once, then one row per (ballot row, option).
_LONG_CTE = ("b AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM ballots),\n"
             "cells AS (" + "\nUNION ALL\n".join(
                 f"SELECT rid, form, '{o}' AS option, {i + 1} AS pos, {o} AS raw FROM b"
                 for i, o in enumerate(OPTIONS)) + ")")

_EDGES_CTE = (f"sel AS (SELECT rid, form, option, pos FROM cells WHERE {_SELECTED}),\n"
              "edges AS (SELECT a.form, a.option AS n1, b.option AS n2, count(*) AS weight\n"
              "  FROM sel a JOIN sel b ON a.rid = b.rid AND a.pos < b.pos GROUP BY 1, 2, 3)")

OPTION_COOCCURRENCE_SQL = f"WITH {_LONG_CTE},\n{_EDGES_CTE}\nSELECT * FROM edges"

_OPTIONS_VALUES = "options(option) AS (VALUES " + ", ".join(f"('{o}')" for o in OPTIONS) + ")"


def _vertices_sql(form: str, score: str, size: str, scaled: bool, extra_cte: str = "") -> str:
    scaled_col = (", CASE WHEN max(weight) OVER () = min(weight) OVER () THEN 0.0 ELSE "
                  "(weight - min(weight) OVER ()) / (max(weight) OVER () - min(weight) OVER ()) END AS scaled"
                  if scaled else "")
    return f"""
WITH {_LONG_CTE},
{_EDGES_CTE},
{_OPTIONS_VALUES},{extra_cte}
w AS (SELECT option, sum({score}) AS weight FROM cells WHERE form = '{form}' GROUP BY option),
deg AS (SELECT option, count(*) AS degree FROM (
          SELECT n1 AS option FROM edges WHERE form = '{form}'
          UNION ALL SELECT n2 FROM edges WHERE form = '{form}') GROUP BY option),
v AS (SELECT o.option, CAST(COALESCE(w.weight, 0) AS BIGINT) AS weight,
             CAST(COALESCE(deg.degree, 0) AS BIGINT) AS degree
      FROM options o LEFT JOIN w USING (option) LEFT JOIN deg USING (option))
SELECT option, weight{scaled_col}, degree, CAST({size} AS BIGINT) AS node_size FROM v
"""


def _band_score_sql(lo: int, hi: int) -> str:
    num = f"(CASE WHEN regexp_full_match(trim(raw), {_NUMBER}) THEN CAST(trim(raw) AS DOUBLE) END)"
    return (f"(CASE WHEN {num} = floor({num}) AND {num} BETWEEN {lo} AND {hi} "
            f"THEN {hi + 1} - {num} ELSE 0 END)")


def _signed_sql(v: str) -> str:
    return f"(CASE WHEN {v} < 6 THEN -5 WHEN {v} > 10 THEN 5 ELSE 0 END)"


OPTION_SCORES_TOP_BAND_SQL = _vertices_sql("form_a", _band_score_sql(1, 5), "400 * weight", False)
OPTION_SCORES_LOW_BAND_SQL = _vertices_sql("form_b", _band_score_sql(11, 15), "400 * weight", False)

_LITERAL_SCORE = (
    "(CASE WHEN raw IS NULL OR trim(raw) = '' OR trim(raw) = 'n/a' THEN -5 "
    "WHEN (SELECT is_list FROM lists l WHERE l.option = cells.option) THEN "
    "  (CASE WHEN strpos(trim(raw), ',') > 0 THEN list_sum(list_transform(string_split(trim(raw), ',')[1:2], "
    "     lambda t: CASE WHEN regexp_full_match(trim(t), '[+-]?[0-9]+') THEN "
    + _signed_sql("CAST(trim(t) AS BIGINT)") + " ELSE 0 END)) ELSE 0 END) "
    "ELSE " + _signed_sql(f"COALESCE(CASE WHEN regexp_full_match(trim(raw), {_NUMBER}) "
                          "THEN CAST(trim(raw) AS DOUBLE) END, 0)") + " END)")

OPTION_SCORES_SIGNED_SQL = _vertices_sql(
    "form_c", _LITERAL_SCORE, "200 * degree", True,
    "\nlists AS (SELECT option, COALESCE(bool_or(strpos(raw, ',') > 0), false) AS is_list "
    "FROM cells WHERE form = 'form_c' GROUP BY option),")

_RANKS_SCORE = (
    "COALESCE(list_sum(list_transform(list_filter(list_transform(string_split(trim(raw), ','), "
    f"lambda t: CASE WHEN regexp_full_match(trim(t), {_NUMBER}) THEN CAST(trim(t) AS DOUBLE) END), "
    "lambda v: v IS NOT NULL AND v = floor(v) AND v >= 1)[1:2], lambda r: " + _signed_sql("r") + ")), 0)")

OPTION_SCORES_SIGNED_RANKS_SQL = _vertices_sql("form_c", _RANKS_SCORE, "200 * degree", True)
