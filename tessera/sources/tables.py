"""Readers for stored tables, CSV exports and external databases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """Path for streaming table ``name``, whether stored as one Parquet file or a folder of parts.

    A file stream source needs a folder or a glob; the one-character class
    matches exactly ``<name>.parquet``, so new part files dropped into a table
    folder are picked up as they arrive.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema.

    The declared schema keeps the scan's types fixed; Parquet still prunes
    columns and pushes filters into the scan.
    """
    declared = schema if schema is not None else TABLES[name]
    return spark.read.schema(declared).parquet(table_path(root, name))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV export with a header row.

    With a schema the types are fixed; without one they are inferred, which
    costs an extra pass over the data and should stay a one-off exploration.
    Quoted cells may hold line breaks, so each file is read by one task: export
    a large table to many files. Spaces around text are kept.
    """
    reader = spark.read.options(header=True, escape='"', multiLine=True,
                                ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def read_database(spark: SparkSession, url: str, table: str, column: str,
                  lower: int, upper: int, num_partitions: int,
                  properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table of an external database in parallel ranges of ``column``.

    Spark issues ``num_partitions`` queries, each covering one stride of the
    ``lower``..``upper`` range of the numeric column (rows outside the range
    fall into the first or last stride, so none is lost). ``table`` may also be
    a parenthesised query with an alias.
    """
    return spark.read.jdbc(
        url=url, table=table, column=column, lowerBound=lower, upperBound=upper,
        numPartitions=num_partitions, properties=dict(properties or {}),
    )


def read_positional_csv(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Read a sheet export, binding its cells to ``names`` by position after one header row.

    Every cell is read as text (typing is a separate, checked step); the
    header's own labels are ignored, so exported titles with symbols or
    trailing spaces do not matter. A row with fewer cells gets NULLs.
    """
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    return (spark.read.option("header", True).option("enforceSchema", True)
            .option("escape", '"').option("mode", "PERMISSIVE").schema(schema).csv(path))
