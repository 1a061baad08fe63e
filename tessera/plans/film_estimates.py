"""Estimates of what a film earns, learned from other films."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import is_positive
from tessera.plans.films import FILM_COLUMNS, films

FOLDS = 10
# Always known, as a missing value counts as the middle of its scale: (column, middle, spread).
TRAITS = [("year", 2000.0, 20.0), ("score", 6.0, 2.0), ("runtime", 100.0, 30.0)]
AMOUNTS = ["budget", "votes"]
TERMS = ["one", *[c for c, _, _ in TRAITS], *AMOUNTS]


def _terms(rows: DataFrame) -> DataFrame:
    """Numbers that the estimate is a weighted sum of, whether each amount is known, and the fold.

    The fold depends on all columns but the gross, so that copies with another gross share it.
    """
    traits = {f"t_{c}": F.coalesce(F.when(F.abs(F.col(c)) < float("inf"), (F.col(c) - middle) / spread), F.lit(0.0))
              for c, middle, spread in TRAITS}
    amounts = {f"t_{c}": F.when(is_positive(c), F.log(c) - 12).otherwise(0.0) for c in AMOUNTS}
    known = {f"has_{c}": F.coalesce(is_positive(c), F.lit(False)) for c in AMOUNTS}
    fold = F.pmod(F.xxhash64(*[c for c in FILM_COLUMNS if c != "gross"]), F.lit(FOLDS)).cast("int")
    return rows.withColumns({"t_one": F.lit(1.0), **traits, **amounts, **known, "fold": fold,
                             "earned": F.when(is_positive("gross"), F.log("gross"))})


def _fit(sums: dict, fold: int, known: tuple[bool, ...]) -> tuple[list[float], float, float]:
    """Weights of ``TERMS``, learned outside the fold from films with at least the known amounts, and the range earned there."""
    taken = [s for (f, has), s in sums.items() if f != fold and all(h or not k for h, k in zip(has, known))]
    weights = np.zeros(len(TERMS))
    if not taken:
        return (_fit(sums, fold, (False,) * len(known)) if any(known) else (weights.tolist(), 0.0, 0.0))
    total = sum(s[0] for s in taken)
    used = [i for i, t in enumerate(TERMS) if t not in AMOUNTS or known[AMOUNTS.index(t)]]
    if total[0, 0] < 10 * len(used):
        used = [0]
    # A slight pull to 0 keeps terms that hardly vary from taking large weights.
    system = total[np.ix_(used, used)] + 1e-6 * np.diag([0.0] + [1.0] * (len(used) - 1))
    weights[used] = np.linalg.lstsq(system, total[used, -1], rcond=None)[0]
    return weights.tolist(), min(s[1] for s in taken), max(s[2] for s in taken)


def film_gross_estimate(spark: SparkSession, root: str, min_films: int = 30) -> DataFrame:
    """What every film listing would be expected to earn, from its other columns.

    The logarithm of the gross is a weighted sum of the film's year, score and
    runtime and the logarithms of its budget and votes, as far as these are known.
    Films are dealt into folds, and each is estimated from the other folds, so
    its own gross has no say. An estimate stays within what those films earned.
    Fewer than ``min_films`` listings with a gross give no estimates; 1 is the
    estimate where no other fold has a gross. The driver sees only sums per fold.
    """
    rows = _terms(films(spark, root).dropDuplicates())
    terms = [f"t_{t}" for t in TERMS] + ["earned"]
    pairs = [(i, j) for i in range(len(terms)) for j in range(i, len(terms))]
    keys = ["fold", *[f"has_{c}" for c in AMOUNTS]]
    learned = rows.where("earned is not null").groupBy(*keys).agg(
        F.min("earned").alias("low"), F.max("earned").alias("high"),
        F.array(*[F.sum(F.col(terms[i]) * F.col(terms[j])) for i, j in pairs]).alias("sums")).collect()
    sums = {}
    for r in learned:
        matrix = np.zeros((len(terms),) * 2)
        for (i, j), v in zip(pairs, r.sums):
            matrix[i, j] = matrix[j, i] = v
        sums[r.fold, tuple(r[k] for k in keys[1:])] = (matrix, r.low, r.high)

    enough = films(spark, root).where(is_positive("gross")).limit(min_films).count() == min_films
    has = [(a, b) for a in (False, True) for b in (False, True)]
    models = spark.createDataFrame([(fold, *known, *_fit(sums, fold, known)) for fold in range(FOLDS) for known in has],
                                   ", ".join(["fold int", *[f"{k} boolean" for k in keys[1:]]]) + ", weights array<double>, low double, high double")
    expected = sum((F.col("weights")[i] * F.col(t) for i, t in enumerate(terms[:-1])), F.lit(0.0))
    estimate = F.exp(F.least(F.greatest(expected, "low"), "high"))
    return rows.join(F.broadcast(models), keys).select(
        "name", "year", "released", "director", "budget", "votes", "gross",
        (estimate if enough else F.lit(None).cast("double")).alias("estimated_gross"))
