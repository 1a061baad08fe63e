"""Discounted lifecycle cost of rejuvenating versus replacing cable, per scenario.

Each scenario row carries its yearly schedules as arrays, so every cost is a
per-row expression over the arrays: no shuffle is needed.
With ``base = candidates * mean_length * unit_cost``, rejected cable is
replaced over the years of ``replacement_share`` and accepted cable is
rejuvenated up front and then fails at the yearly ``failure_pct`` rates
(percentages of the original population).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources import materialize, read_table, run_folder


def scenarios(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cost_scenarios")


def base_cost() -> Column:
    return F.col("candidates") * F.col("mean_length") * F.col("unit_cost")


def _any_null(arr: str) -> Column:
    return F.exists(F.col(arr), lambda v: v.isNull())


def _present_value(arr: str, scale: Column) -> Column:
    """Sum over years t = 1.. of ``scale * arr[t] / (1 + r) ^ t``; NULL if an element is NULL."""
    r = F.col("discount_rate")
    terms = F.transform(F.col(arr), lambda v, i: scale * v / F.pow(F.lit(1.0) + r, i + 1))
    total = F.aggregate(terms, F.lit(0.0), lambda acc, v: acc + v)
    return F.when(~_any_null(arr), total)


def replacement_cost_pv() -> Column:
    return _present_value("replacement_share", base_cost() * F.col("reject_rate"))


def failure_cost_pv() -> Column:
    return _present_value("failure_pct", base_cost() * F.col("accept_rate") / F.lit(100.0))


def initial_rejuvenation() -> Column:
    return F.col("cost_ratio") * base_cost() * F.col("accept_rate")


def lifecycle_rows(df: DataFrame) -> DataFrame:
    """Seven cost outputs per scenario from one projection over the arrays."""
    pv_rej = initial_rejuvenation() + failure_cost_pv()
    return df.select(
        "scenario_id",
        base_cost().alias("full_replacement"),
        replacement_cost_pv().alias("pv_replacement"),
        initial_rejuvenation().alias("initial_rejuvenation"),
        pv_rej.alias("pv_rejuvenation"),
        (F.col("outage") + F.col("reliability") + replacement_cost_pv() + pv_rej)
        .alias("total_rejuvenation"))


def lifecycle_cost(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """One cost row per scenario, written as a table under ``out_dir``."""
    return materialize(spark, lifecycle_rows(scenarios(spark, root)), f"{out_dir}/lifecycle_cost")


def lifecycle_cost_run(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle_cost(spark, root, run_folder(spark, "lifecycle_cost"))


def _schedule(df: DataFrame, arr: str, scale: Column) -> DataFrame:
    exploded = df.select("scenario_id", "discount_rate", scale.alias("_scale"),
                         F.posexplode(arr).alias("_i", "_v"))
    amount = F.col("_scale") * F.col("_v")
    year = (F.col("_i") + 1).cast("int")
    return exploded.select("scenario_id", year.alias("year"), amount.alias("amount"),
                           (amount / F.pow(F.lit(1.0) + F.col("discount_rate"), year)).alias("discounted"))


def replacement_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Yearly replacement cost of rejected cable, plain and discounted."""
    return _schedule(scenarios(spark, root), "replacement_share", base_cost() * F.col("reject_rate"))


def failure_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Yearly failure cost of rejuvenated cable, plain and discounted."""
    return _schedule(scenarios(spark, root), "failure_pct",
                     base_cost() * F.col("accept_rate") / F.lit(100.0))


REPLACEMENT_SCHEDULE_SQL = """
SELECT scenario_id, CAST(t.i AS INTEGER) AS year,
       candidates * mean_length * unit_cost * reject_rate * replacement_share[t.i] AS amount,
       candidates * mean_length * unit_cost * reject_rate * replacement_share[t.i]
         / power(1 + discount_rate, t.i) AS discounted
FROM cost_scenarios, LATERAL (SELECT unnest(range(1, len(replacement_share) + 1)) AS i) t
"""

FAILURE_SCHEDULE_SQL = """
SELECT scenario_id, CAST(t.i AS INTEGER) AS year,
       candidates * mean_length * unit_cost * accept_rate / 100 * failure_pct[t.i] AS amount,
       candidates * mean_length * unit_cost * accept_rate / 100 * failure_pct[t.i]
         / power(1 + discount_rate, t.i) AS discounted
FROM cost_scenarios, LATERAL (SELECT unnest(range(1, len(failure_pct) + 1)) AS i) t
"""


def _pv_sql(arr: str, scale: str) -> str:
    return (f"CASE WHEN list_count({arr}) = len({arr}) THEN list_sum(list_transform({arr}, "
            f"lambda v, t: {scale} * v / power(1 + discount_rate, t))) END")


_BASE_SQL = "candidates * mean_length * unit_cost"
_PV_REPLACEMENT_SQL = _pv_sql("replacement_share", f"{_BASE_SQL} * reject_rate")
_PV_REJUVENATION_SQL = (f"cost_ratio * {_BASE_SQL} * accept_rate + "
                        + _pv_sql("failure_pct", f"{_BASE_SQL} * accept_rate / 100"))

LIFECYCLE_COST_SQL = f"""
SELECT scenario_id, {_BASE_SQL} AS full_replacement,
       CAST({_PV_REPLACEMENT_SQL} AS DOUBLE) AS pv_replacement,
       cost_ratio * {_BASE_SQL} * accept_rate AS initial_rejuvenation,
       CAST({_PV_REJUVENATION_SQL} AS DOUBLE) AS pv_rejuvenation,
       CAST(outage + reliability + ({_PV_REPLACEMENT_SQL}) + ({_PV_REJUVENATION_SQL}) AS DOUBLE)
         AS total_rejuvenation
FROM cost_scenarios
"""


def _yearly_costs() -> Column:
    """Undiscounted cost of rejuvenation in each year from the first on; NULL if an element of the schedules is NULL."""
    replaced = F.transform("replacement_share", lambda v: base_cost() * F.col("reject_rate") * v)
    failed = F.transform("failure_pct", lambda v: base_cost() * F.col("accept_rate") * v / 100)
    years = F.greatest(F.size(replaced), F.size(failed))
    total = F.zip_with(replaced, failed, lambda a, b: F.coalesce(a, F.lit(0.0)) + F.coalesce(b, F.lit(0.0)))
    known = ~_any_null("replacement_share") & ~_any_null("failure_pct") & base_cost().isNotNull() \
        & F.col("reject_rate").isNotNull() & F.col("accept_rate").isNotNull()
    return F.when(known & (years >= 0), total)


def _break_even(costs: Column, budget: Column, steps: int = 40) -> Column:
    """The rate at which ``costs``, discounted by year, come down to ``budget``; both above 0.

    Newton's method on the logarithms, from rate 0: there the cost is a convex
    curve that rises by 1 to (number of years) per unit, so the steps approach the
    only root from one side and never leave it.
    """
    def step(log_factor: Column, _: Column) -> Column:
        factor = F.exp(log_factor)
        # Value and slope together, from the last year to the first.
        sums = F.aggregate(F.reverse(costs), F.struct(F.lit(0.0).alias("value"), F.lit(0.0).alias("slope")), lambda s, c: F.struct(
            ((s["value"] + c) * factor).alias("value"), (s["slope"] * factor + (s["value"] + c) * factor).alias("slope")))
        return F.aggregate(F.array(sums), log_factor, lambda at, s: F.least(
            F.lit(0.0), at - F.log(s["value"] / budget) * s["value"] / s["slope"]))
    return F.expm1(-F.aggregate(F.sequence(F.lit(1), F.lit(steps)), F.lit(0.0), step))


def rejuvenation_break_even(spark: SparkSession, root: str) -> DataFrame:
    """Whether rejuvenating beats replacing all cable, and the lowest discount rate at which it costs no more.

    The rate is 0 if rejuvenating is no dearer even undiscounted, and NULL if no
    rate reaches that point or an input is negative. A discount rate of -1 or
    less is no rate.
    """
    numbers = ["candidates", "mean_length", "unit_cost", "cost_ratio", "accept_rate", "reject_rate", "outage", "reliability"]
    negative = F.lit(False)
    for c in numbers:
        negative = negative | (F.col(c) < 0)
    for c in ("replacement_share", "failure_pct"):
        negative = negative | F.exists(c, lambda v: v < 0)
    now = F.col("outage") + F.col("reliability") + initial_rejuvenation()
    costed = scenarios(spark, root).select(
        "scenario_id", "discount_rate", base_cost().alias("base"), (base_cost() - now).alias("left"),
        _yearly_costs().alias("costs"), negative.alias("negative"))
    undiscounted = F.aggregate("costs", F.lit(0.0), lambda s, c: s + c)
    rate = F.when(F.col("discount_rate") > -1, F.col("discount_rate"))
    later = F.aggregate(F.transform("costs", lambda c, i: c / F.pow(1 + rate, i + 1)), F.lit(0.0), lambda s, c: s + c)
    return costed.withColumn("saving", F.col("left") - later).select(
        "scenario_id", "saving",
        F.when(F.col("saving") > 0, "rejuvenate").when(F.col("saving").isNotNull(), "replace").alias("cheaper"),
        F.when(~F.col("negative"), F.when(undiscounted <= F.col("left"), 0.0)
               .when(F.col("left") > 0, _break_even(F.col("costs"), F.col("left")))).alias("break_even_rate"))
