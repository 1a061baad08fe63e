"""Corpus tables and intermediate results of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.sinks import materialize
from tessera.sources.tables import table_path
from tessera.sources.workspace import run_folder


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The corpus table ``name`` stored under ``root``."""
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared workspace and read it back.

    What follows starts from files every executor can read, so it is neither
    computed twice nor lost with an executor.
    """
    return materialize(df.sparkSession, df, run_folder(df.sparkSession, job))
