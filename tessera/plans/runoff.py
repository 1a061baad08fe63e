"""Instant runoff of the ranked-choice survey's forms with a single order of preference.

``form_a`` ranks 1 to 5 and ``form_b`` 11 to 15. ``form_c`` mixes both bands,
at times in one cell, so its ballots have no single order and are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.graph import cell_number
from tessera.sources import materialize, read_table, run_folder
from tessera.sources.schemas import BALLOT_OPTIONS

# First and last rank that each form asks for.
FORM_RANKS = {"form_a": (1, 5), "form_b": (11, 15)}


def preferences(ballots: DataFrame, options: list[str], ranks: dict[str, tuple[int, int]]) -> DataFrame:
    """Different orders of preference with their number of ballots: (form, choices, n).

    ``choices`` holds the positions of the ranked options, best first; equal ranks keep column order.
    """
    low, high = (F.create_map(*[F.lit(v) for form, band in ranks.items() for v in (form, band[i])])[F.col("form")]
                 for i in (0, 1))
    number = [cell_number(F.col(o)) for o in options]
    ranked = F.array(*[F.when((r == F.floor(r)) & r.between(low, high), F.struct(r.alias("rank"), F.lit(i).alias("option")))
                       for i, r in enumerate(number)])
    choices = F.array_sort(F.filter(ranked, lambda c: c.isNotNull()))["option"]
    return ballots.where(F.col("form").isin(*ranks)).groupBy("form", choices.alias("choices")).agg(F.count(F.lit(1)).alias("n"))


def runoff(orders: DataFrame, options: list[str]) -> list[tuple[str, str, int, int]]:
    """(form, option, place, votes) of every option, from stored ``preferences``.

    Each round counts the ballots' best options still standing; the driver
    reads one count per form and option. Options without votes leave together,
    since that moves no vote.
    """
    standing = {r.form: list(range(len(options))) for r in orders.select("form").distinct().collect()}
    places = []
    while any(len(left) > 1 for left in standing.values()):
        still = F.create_map(*[part for form, left in standing.items()
                               for part in (F.lit(form), F.array(*[F.lit(o) for o in left]))])[F.col("form")]
        best = F.get(F.array_intersect("choices", still), F.lit(0))
        counted = orders.groupBy("form", best.alias("option")).agg(F.sum("n").alias("votes")).collect()
        votes = {(r.form, r.option): r.votes for r in counted}
        for form, left in standing.items():
            while len(left) > 1:
                out = min(left, key=lambda o: (votes.get((form, o), 0), -o))
                had = votes.get((form, out), 0)
                places.append((form, options[out], len(left), had))
                left.remove(out)
                if len(left) == 1:
                    places.append((form, options[left[0]], 1, votes.get((form, left[0]), 0)))
                if had:
                    break
    return places


def ranked_choice_runoff(spark: SparkSession, root: str) -> DataFrame:
    """The order in which options drop out of the instant runoffs of form_a and form_b, and the winners."""
    orders = materialize(spark, preferences(read_table(spark, root, "ballots"), BALLOT_OPTIONS, FORM_RANKS),
                         run_folder(spark, "ballot-preferences"))
    return spark.createDataFrame(runoff(orders, BALLOT_OPTIONS), "form string, option string, place int, votes long")
