"""Cleaning of recorded property sales.

The cleaning runs in a fixed order because later steps read earlier results:
the address fill feeds both the address split and the duplicate key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import part_from_right, recode_yes_no, split_first_comma, to_sale_date
from tessera.operators.relational import fill_from_peers, peer_candidates, value_counts
from tessera.operators.windows import keep_first, surplus_rows
from tessera.sources import materialize, read_table, run_folder

# Columns that identify one sale when it was recorded more than once.
SALE_KEYS = ["parcel_id", "property_address", "sale_price", "sale_date", "legal_reference"]
UNUSED_COLUMNS = ["owner_address", "tax_district", "property_address", "sale_date"]


def sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "property_sales")


def fill_addresses(df: DataFrame, filled_flag: str | None = None) -> DataFrame:
    """NULL property addresses take the parcel's address with the lowest unique_id."""
    return fill_from_peers(df, "parcel_id", "unique_id", "property_address", filled_flag)


def add_address_splits(df: DataFrame) -> DataFrame:
    """Property address split at its first comma; owner address in three parts from the right."""
    street, city = split_first_comma("property_address")
    return df.withColumns({
        "property_split_address": street,
        "property_split_city": city,
        "owner_split_address": part_from_right("owner_address", 3),
        "owner_split_city": part_from_right("owner_address", 2),
        "owner_split_state": part_from_right("owner_address", 1),
    })


CLEAN_COLUMNS = [
    "unique_id", "parcel_id", "land_use", "sale_date_converted", "sale_price", "legal_reference",
    "sold_as_vacant", "owner_name", "acreage", "land_value", "building_value", "total_value",
    "year_built", "bedrooms", "full_bath", "half_bath", "property_split_address",
    "property_split_city", "owner_split_address", "owner_split_city", "owner_split_state",
]


def clean_sales(df: DataFrame) -> DataFrame:
    """Whole cleaning of a sales frame: fill, dedup, date, splits, recode, drop."""
    filled = fill_addresses(df)
    kept = keep_first(filled, SALE_KEYS, "unique_id")
    out = add_address_splits(kept).withColumns({
        "sale_date_converted": to_sale_date("sale_date"),
        "sold_as_vacant": recode_yes_no("sold_as_vacant"),
    }).drop(*UNUSED_COLUMNS)
    return out.select(*CLEAN_COLUMNS)


def clean_property_sales(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Clean the sales table into a new table under ``out_dir``; the input is left unchanged."""
    return materialize(spark, clean_sales(sales(spark, root)), f"{out_dir}/clean_property_sales")


def clean_property_sales_run(spark: SparkSession, root: str) -> DataFrame:
    return clean_property_sales(spark, root, run_folder(spark, "clean_property_sales"))


_FILLED_SQL = """
filled AS (
  SELECT s.* REPLACE (COALESCE(s.property_address, d.addr) AS property_address),
         s.property_address IS NULL AND d.addr IS NOT NULL AS filled
  FROM property_sales s LEFT JOIN (
    SELECT parcel_id, arg_min(property_address, unique_id) AS addr
    FROM property_sales WHERE property_address IS NOT NULL GROUP BY parcel_id) d
  ON s.parcel_id = d.parcel_id),
numbered AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY parcel_id, property_address, sale_price, sale_date,
                                            legal_reference ORDER BY unique_id) AS row_num
  FROM filled)"""


def _part_sql(n: int) -> str:
    parts = "string_split_regex(owner_address, '[,.]')"
    return f"(CASE WHEN len({parts}) <= 4 THEN NULLIF({parts}[-{n}], '') END)"


CLEAN_PROPERTY_SALES_SQL = f"""
WITH {_FILLED_SQL}
SELECT unique_id, parcel_id, land_use, CAST(sale_date AS DATE) AS sale_date_converted, sale_price,
       legal_reference,
       CASE WHEN lower(rtrim(sold_as_vacant)) = 'y' THEN 'Yes'
            WHEN lower(rtrim(sold_as_vacant)) = 'n' THEN 'No' ELSE sold_as_vacant END AS sold_as_vacant,
       owner_name, acreage, land_value, building_value, total_value, year_built, bedrooms,
       full_bath, half_bath,
       CASE WHEN strpos(property_address, ',') = 0 THEN property_address
            ELSE substr(property_address, 1, strpos(property_address, ',') - 1) END
         AS property_split_address,
       CASE WHEN strpos(property_address, ',') > 0
            THEN substr(property_address, strpos(property_address, ',') + 1) END AS property_split_city,
       {_part_sql(3)} AS owner_split_address, {_part_sql(2)} AS owner_split_city,
       {_part_sql(1)} AS owner_split_state
FROM numbered WHERE row_num = 1
"""


def property_address_fill(spark: SparkSession, root: str) -> DataFrame:
    """Every sale with its address filled from another sale of the parcel where missing."""
    filled = fill_addresses(sales(spark, root), filled_flag="filled")
    return filled.select("unique_id", "parcel_id", "property_address", "filled")


PROPERTY_ADDRESS_FILL_SQL = f"""
WITH {_FILLED_SQL}
SELECT unique_id, parcel_id, property_address, filled FROM filled
"""


def address_peer_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of sales of one parcel where the first lacks an address, with the other's address."""
    pairs = peer_candidates(sales(spark, root), "parcel_id", "unique_id", "property_address")
    return pairs.select("parcel_id", "unique_id", "peer_unique_id",
                        F.col("peer_value").alias("peer_address"),
                        F.col("filled_value").alias("filled_address"))


ADDRESS_PEER_CANDIDATES_SQL = """
SELECT a.parcel_id, a.unique_id, b.unique_id AS peer_unique_id, b.property_address AS peer_address,
       COALESCE(a.property_address, b.property_address) AS filled_address
FROM property_sales a JOIN property_sales b
  ON a.parcel_id = b.parcel_id AND a.unique_id <> b.unique_id
WHERE a.property_address IS NULL
"""


def vacancy_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each raw sold-as-vacant value occurs, fewest first."""
    counts = value_counts(sales(spark, root), "sold_as_vacant")
    return counts.orderBy(F.asc("n"), F.asc_nulls_first("sold_as_vacant"))


VACANCY_VALUE_COUNTS_SQL = """
SELECT sold_as_vacant, count(sold_as_vacant) AS n FROM property_sales
GROUP BY sold_as_vacant ORDER BY n, sold_as_vacant NULLS FIRST
"""


def property_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Surplus copies of sales recorded more than once, with their number in the group."""
    columns = sales(spark, root).select("unique_id", *SALE_KEYS)
    filled = materialize(spark, fill_addresses(columns), run_folder(spark, "filled-addresses"))
    surplus = surplus_rows(filled, SALE_KEYS, "unique_id", "row_num")
    return surplus.select("unique_id", "parcel_id", "property_address", "sale_price", "sale_date",
                          "legal_reference", "row_num")


PROPERTY_DUPLICATE_ROWS_SQL = f"""
WITH {_FILLED_SQL}
SELECT unique_id, parcel_id, property_address, sale_price, sale_date, legal_reference,
       CAST(row_num AS INTEGER) AS row_num
FROM numbered WHERE row_num > 1
"""


def owner_address_parts(spark: SparkSession, root: str) -> DataFrame:
    """Owner address cut at commas and dots into street, city and state from the right."""
    s = sales(spark, root)
    return s.select("unique_id", "owner_address",
                    part_from_right("owner_address", 3).alias("owner_split_address"),
                    part_from_right("owner_address", 2).alias("owner_split_city"),
                    part_from_right("owner_address", 1).alias("owner_split_state"))


OWNER_ADDRESS_PARTS_SQL = f"""
SELECT unique_id, owner_address, {_part_sql(3)} AS owner_split_address,
       {_part_sql(2)} AS owner_split_city, {_part_sql(1)} AS owner_split_state
FROM property_sales
"""
