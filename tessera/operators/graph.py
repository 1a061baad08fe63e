"""Co-selection graphs of ranked-choice ballots held in wide form (one column per option)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.parsing import DECIMAL_PATTERN, INTEGER_PATTERN


def to_long(df: DataFrame, id_cols: list[str], options: list[str]) -> DataFrame:
    """One row per input row and option: id columns, option, 1-based option_pos and raw text."""
    return df.select(*id_cols, F.inline(F.array(*[
        F.struct(F.lit(o).alias("option"), F.lit(i + 1).alias("option_pos"),
                 F.col(o).cast("string").alias("raw"))
        for i, o in enumerate(options)])))


def cell_number(c: Column) -> Column:
    """Trimmed cell text read as a double when it is a decimal number, else NULL."""
    t = F.trim(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def is_selected(c: Column) -> Column:
    """A non-zero number, or non-empty text that is not a number (such as a rank list)."""
    t = F.trim(c)
    num = cell_number(c)
    return F.coalesce(F.when(num.isNotNull(), num != 0).when(t != "", F.lit(True)), F.lit(False))


def selected_pairs(df: DataFrame, options: list[str], by: list[str]) -> DataFrame:
    """Per ``by`` group and unordered option pair, the number of rows selecting both.

    Each row's selected options become an array of column positions and its
    pairs are generated in the row (at most n(n-1)/2 for n options); the
    count aggregate is combined per task before the shuffle. Pairs with no
    common selection produce no row.
    """
    positions = F.filter(F.array(*[F.when(is_selected(F.col(o)), F.lit(i + 1))
                                   for i, o in enumerate(options)]), lambda p: p.isNotNull())
    sel = F.col("_sel")
    pairs = F.flatten(F.transform(sel, lambda a: F.transform(
        F.filter(sel, lambda b: b > a), lambda b: F.struct(a.alias("p1"), b.alias("p2")))))
    names = F.array(*[F.lit(o) for o in options])
    exploded = df.select(*by, positions.alias("_sel")).select(*by, F.explode(pairs).alias("_pair"))
    counts = exploded.groupBy(*by, "_pair.p1", "_pair.p2").agg(F.count(F.lit(1)).alias("weight"))
    return counts.select(*by, F.element_at(names, F.col("p1")).alias("n1"),
                         F.element_at(names, F.col("p2")).alias("n2"), "weight")


def column_sums(df: DataFrame, options: list[str], score,
                per_option: list[DataFrame] | None = None) -> DataFrame:
    """(option, weight): the sum of ``score(cell)`` down each option column, 0 when empty.

    Cells are turned into one (option, raw) row each and grouped by option, so
    a single scoring expression serves all columns and each task sends one
    partial sum per option. ``per_option`` frames, keyed by ``option`` (one
    row per option), are joined in first for rules that depend on the column.
    """
    long = to_long(df, [], options)
    for lookup in per_option or []:
        long = long.join(F.broadcast(lookup), "option", "left")
    sums = long.groupBy("option").agg(F.sum(score(F.col("raw"))).alias("weight"))
    every = df.sparkSession.createDataFrame([(o,) for o in options], "option string")
    return every.join(F.broadcast(sums), "option", "left").select(
        "option", F.coalesce(F.col("weight"), F.lit(0)).cast("long").alias("weight"))


def band_score(lo: int, hi: int):
    """Score of a cell: ``hi + 1 - r`` for a whole-number rank r in lo..hi, else 0."""
    def score(c: Column) -> Column:
        r = cell_number(c)
        ok = r.isNotNull() & (r == F.floor(r)) & (r >= lo) & (r <= hi)
        return F.when(ok, F.lit(hi + 1) - r).otherwise(F.lit(0)).cast("long")
    return score


def _signed(r: Column) -> Column:
    return F.when(r < 6, F.lit(-5)).when(r > 10, F.lit(5)).otherwise(F.lit(0))


def is_blank_answer(c: Column) -> Column:
    t = F.trim(c)
    return c.isNull() | (t == "") | (t == "n/a")


def signed_score_literal(is_list_column: Column):
    """Signed score following the survey's own rule (see ``signed_weights``)."""
    def score(c: Column) -> Column:
        t = F.trim(c)
        tokens = F.slice(F.split(t, ","), 1, 2)
        token_scores = F.transform(tokens, lambda k: F.when(
            F.trim(k).rlike(INTEGER_PATTERN), _signed(F.trim(k).try_cast("long"))).otherwise(F.lit(0)))
        list_cell = F.aggregate(token_scores, F.lit(0), lambda acc, v: acc + v)
        plain = _signed(F.coalesce(cell_number(c), F.lit(0.0)))
        return (F.when(is_blank_answer(c), F.lit(-5))
                .when(is_list_column, F.when(F.instr(t, ",") > 0, list_cell).otherwise(F.lit(0)))
                .otherwise(plain)).cast("long")
    return score


def signed_score_ranks(c: Column) -> Column:
    """Signed score of the first two whole numbers: -5 for ranks below 6, +5 above 10; blanks and values below 1 add nothing."""
    tokens = F.split(F.trim(c), ",")
    nums = F.transform(tokens, lambda k: cell_number(k))
    ranks = F.slice(F.filter(nums, lambda v: v.isNotNull() & (v == F.floor(v))), 1, 2)
    total = F.aggregate(F.transform(ranks, lambda v: F.when(v >= 1, _signed(v)).otherwise(F.lit(0))), F.lit(0), lambda acc, v: acc + v)
    return F.coalesce(total, F.lit(0)).cast("long")


def list_columns(df: DataFrame, options: list[str]) -> DataFrame:
    """(option, is_list): whether any cell of the option column holds a comma."""
    long = to_long(df, [], options)
    return long.groupBy("option").agg(
        F.coalesce(F.max(F.instr(F.col("raw"), ",") > 0), F.lit(False)).alias("is_list"))


def degrees(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Attach ``degree``: neighbours over positive-weight edges; isolated vertices get 0."""
    live = edges.where(F.col("weight") > 0)
    ends = live.select(F.col("n1").alias("option")).unionAll(live.select(F.col("n2").alias("option")))
    counts = ends.groupBy("option").agg(F.count(F.lit(1)).alias("degree"))
    return vertices.join(counts, "option", "left") \
        .withColumn("degree", F.coalesce(F.col("degree"), F.lit(0)).cast("long"))


def min_max_scale(df: DataFrame, col: str, out: str) -> DataFrame:
    """``(v - min) / (max - min)`` over the frame; all 0 when max equals min."""
    from tessera.operators.stats import with_bounds
    b = with_bounds(df, [col])
    lo, hi = F.col(f"_min_{col}"), F.col(f"_max_{col}")
    scaled = F.when(hi == lo, F.lit(0.0)).otherwise((F.col(col) - lo) / (hi - lo))
    return b.withColumn(out, scaled.cast("double")).drop(f"_min_{col}", f"_max_{col}")
