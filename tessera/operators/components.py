"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.sinks import materialize
from tessera.sources.workspace import run_folder


def _towards_smallest_neighbour(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("root"))
    return (both.filter("low > high").join(smallest, "high")
            .select(F.col("low").alias("high"), F.col("root").alias("low")).distinct())


def _towards_smallest_parent(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("root"))
    moved = (links.join(smallest, "high").filter("low > root")
             .select(F.col("low").alias("high"), F.col("root").alias("low")))
    return moved.unionByName(smallest.withColumnRenamed("root", "low")).distinct()


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The smallest node reachable from each linked node, as (node, root).

    Links may come in any order and repeat; nodes without a link to another
    node are absent. Each round is stored, so links of a long chain are not
    recomputed, and the driver sees only a count and a checksum per round.
    """
    def stored(df: DataFrame) -> DataFrame:
        return materialize(df.sparkSession, df, run_folder(df.sparkSession, "components"))

    current = stored(links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
                     .filter("high <> low").distinct())
    seen = None
    while True:
        mark = tuple(current.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
        if mark == seen or mark[0] == 0:
            return current.select(F.col("high").alias("node"), F.col("low").alias("root"))
        seen = mark
        current = stored(_towards_smallest_parent(_towards_smallest_neighbour(current)))
