"""Order of the survey's options by pairwise majorities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.graph import cell_number
from tessera.plans.runoff import FORM_RANKS
from tessera.sources import read_table
from tessera.sources.schemas import BALLOT_OPTIONS


def pairwise_wins(ballots: DataFrame, options: list[str], ranks: dict[str, tuple[int, int]]) -> DataFrame:
    """How many ballots prefer one option to another: (form, better, worse, n) with option positions.

    A ballot prefers an option with a lower rank, or the only ranked one. Ballots
    become one row per ranked option and each option it beats, counted within
    the task first. Every form with ballots has a row, if need be with NULL positions.
    """
    low, high = (F.create_map(*[F.lit(v) for form, band in ranks.items() for v in (form, band[i])])[F.col("form")]
                 for i in (0, 1))
    rank = F.transform(F.array(*[F.col(o).cast("string") for o in options]), cell_number)
    rank = F.transform(rank, lambda r: F.when((r == F.floor(r)) & r.between(low, high), r.cast("int")))
    beaten = F.filter(F.transform("ranks", lambda r, i: F.when(r.isNull() | (r > F.col("rank")), i)), lambda i: i.isNotNull())
    return ballots.where(F.col("form").isin(*ranks)).select("form", rank.alias("ranks")) \
        .select("form", "ranks", F.posexplode("ranks").alias("better", "rank")).where("rank is not null or better = 0") \
        .select("form", F.when(F.col("rank").isNotNull(), F.col("better")).alias("better"),
                F.explode_outer(F.when(F.col("rank").isNotNull(), beaten)).alias("worse")) \
        .groupBy("form", "better", "worse").agg(F.count("*").alias("n"))


def strongest_chains(wins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each option and how many it defeats, from ``wins[a, b]``: ballots that prefer a to b.

    A chain of defeats is as strong as its weakest one; an option stands above
    another if its strongest chain to it is stronger than the one back.
    """
    defeats = wins > wins.T
    chain = np.where(defeats, wins, 0)
    for via in range(len(wins)):
        chain = np.maximum(chain, np.minimum(chain[:, via, None], chain[None, via, :]))
    np.fill_diagonal(chain, 0)
    return 1 + (chain.T > chain).sum(axis=1), defeats.sum(axis=1)


def ballot_pairwise_order(spark: SparkSession, root: str) -> DataFrame:
    """Place of every option on form_a and form_b by its strongest chains of pairwise majorities; equals share a place.

    The driver holds one count per pair of options.
    """
    counts = {}
    for r in pairwise_wins(read_table(spark, root, "ballots"), BALLOT_OPTIONS, FORM_RANKS).collect():
        wins = counts.setdefault(r.form, np.zeros((len(BALLOT_OPTIONS),) * 2, np.int64))
        if r.better is not None and r.worse is not None:
            wins[r.better, r.worse] = r.n
    rows = [(form, option, int(place), int(defeated)) for form, wins in sorted(counts.items())
            for option, place, defeated in zip(BALLOT_OPTIONS, *strongest_chains(wins))]
    return spark.createDataFrame(rows, "form string, option string, place int, n_defeated long")
