"""Placement of documents on shards that hardly moves when shards come or go.

Every shard has its own order of preference over the slots of a table of prime
size. The shards take turns to claim the next free slot of their order, so all
get the same number of slots (give or take one), and most slots keep their shard
when another one leaves. A document's slot comes from a hash of its id.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import corpus_table

SLOTS = 65_537
SHARDS = 256


def lookup_table(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """Index of the shard of each slot; ``slots`` must be prime and no less than the number of shards."""
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be named, different and no more than the slots")
    place = [xxhash.xxh64_intdigest(name, 1) % slots for name in shards]
    step = [xxhash.xxh64_intdigest(name, 2) % (slots - 1) + 1 for name in shards]
    table, free = np.full(slots, -1, np.int32), slots
    while free:
        for shard in range(len(shards)):
            while table[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            table[place[shard]] = shard
            free -= 1
            if not free:
                break
    return table


def place(documents: DataFrame, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """Give each row its shard: (doc_id, slot, shard).

    The lookup table has ``slots`` rows whatever the number of documents, so it is
    broadcast. Rows that share a doc_id share a shard, and so do rows without one.
    """
    spark = documents.sparkSession
    table = spark.createDataFrame([(i, shards[s]) for i, s in enumerate(lookup_table(shards, slots).tolist())],
                                  "slot long, shard string")
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(slots)).alias("slot")
    return documents.select("doc_id", slot).join(F.broadcast(table), "slot").select("doc_id", "slot", "shard")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard of every document among 256."""
    return place(corpus_table(spark, root, "documents"), [f"shard-{i:03d}" for i in range(SHARDS)])
