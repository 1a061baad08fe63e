"""Market views of recorded property sales: a repeat-sales price index and a study of assessed values."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import is_positive
from tessera.operators.ordinals import ordinal_within
from tessera.operators.panel import linked_levels
from tessera.operators.windows import keep_first
from tessera.plans.housing import sales

# Rows equal in these columns are one sale, recorded more than once.
RECORDED_SALE = ["parcel_id", "sale_date", "sale_price", "legal_reference"]


def parcel_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly price index from parcels that sold repeatedly; the earliest quarter has 100.

    The logarithm of each price is explained as a level of its parcel plus a
    level of its quarter, by least squares over all sales, so a changing mix of
    parcels moves no index. A quarter that no chain of resold parcels links to
    the earliest one has no index.
    """
    sold = sales(spark, root).where(is_positive("sale_price")).dropDuplicates(RECORDED_SALE) \
        .select("parcel_id", F.trunc("sale_date", "quarter").alias("quarter_start"), F.log("sale_price").alias("price"))
    quarters = sorted(linked_levels(sold, "parcel_id", "quarter_start", "price"))
    first = quarters[0][3] if quarters else None
    rows = [(quarter, n, float(100 * np.exp(level)) if group == first else None) for quarter, n, level, group in quarters]
    return spark.createDataFrame(rows, "quarter_start date, n_sales long, price_index double")


def assessment_ratio_study(spark: SparkSession, root: str) -> DataFrame:
    """How assessed values compare with sale prices, per land use.

    A sale's ratio is its assessed value over its price. ``dispersion_pct`` is
    the mean distance from the median ratio in percent of it. ``price_bias``
    above 1 means that cheap property is assessed higher for its price than
    dear property. The median is taken from a range-partitioned order, so a
    land use with most of the sales is spread over many tasks.
    """
    once = keep_first(sales(spark, root).select("unique_id", "land_use", "total_value", *RECORDED_SALE), RECORDED_SALE, "unique_id")
    rated = once.where(is_positive("sale_price") & is_positive("total_value")) \
        .select("land_use", "sale_price", "total_value", (F.col("total_value") / F.col("sale_price")).alias("ratio"))
    placed = ordinal_within(rated, ["land_use"], ["ratio"], "place")
    sums = placed.groupBy("land_use").agg(
        F.count("*").alias("n_sales"),
        (F.avg("ratio") / (F.sum("total_value") / F.sum("sale_price"))).alias("price_bias"))
    middle = placed.join(sums, "land_use").where(F.abs(2 * F.col("place") - F.col("n_sales") - 1) <= 1) \
        .groupBy("land_use").agg(F.avg("ratio").alias("median_ratio"))
    spread = placed.join(middle, "land_use").groupBy("land_use", "median_ratio") \
        .agg((F.avg(F.abs(F.col("ratio") - F.col("median_ratio"))) / F.col("median_ratio") * 100).alias("dispersion_pct"))
    return sums.join(spread, "land_use").select("land_use", "n_sales", "median_ratio", "dispersion_pct", "price_bias")


ASSESSMENT_RATIO_STUDY_SQL = """
WITH once AS (SELECT * FROM property_sales QUALIFY row_number() OVER (
                PARTITION BY parcel_id, sale_date, sale_price, legal_reference ORDER BY unique_id) = 1),
rated AS (SELECT land_use, total_value, sale_price, total_value / sale_price AS ratio FROM once
          WHERE sale_price > 0 AND isfinite(sale_price) AND total_value > 0 AND isfinite(total_value)),
middle AS (SELECT land_use, median(ratio) AS median_ratio FROM rated GROUP BY land_use)
SELECT land_use, count(*) AS n_sales, any_value(median_ratio) AS median_ratio,
       avg(abs(ratio - median_ratio)) / any_value(median_ratio) * 100 AS dispersion_pct,
       avg(ratio) / (sum(total_value) / sum(sale_price)) AS price_bias
FROM rated JOIN middle USING (land_use) GROUP BY land_use
"""
