"""Writers: new tables, appends and per-key report folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a new Parquet table; an existing table at ``path`` is an error."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Append ``df`` to the Parquet table at ``path``; no duplicate check is made."""
    df.write.mode("append").parquet(path)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return a frame that reads the written table.

    Reading back cuts the lineage: later steps start from stored files, so a
    lost executor costs a re-read instead of a recomputation of the whole plan.
    """
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def create_view(spark: SparkSession, name: str, query: str) -> None:
    """Name a query given as SQL text; every read of the view plans it anew, so it sees files added since."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")
