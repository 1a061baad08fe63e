"""Packing tokenised documents into as few fixed-length sequences as possible.

Only the number of pieces of each length matters for packing, and lengths are
bounded, so a packing is a short list of bin patterns with how often each is
used, whatever the number of documents. A grouping genetic algorithm evolves
such packings on several islands in parallel; the best ones migrate. The pieces
then take their places in the best packing with a lookup.
"""

from __future__ import annotations

import json
import math
import os
import random
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.storage import corpus_table, stored

CAPACITY = 2048
TOKENIZER = "byte_bpe_50k.json"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Pattern = tuple[int, ...]
Packing = dict[Pattern, int]


def load_tokenizer(path: str) -> tiktoken.Encoding:
    """Encoder for a byte-level BPE file whose ids follow the order of its merges; its added tokens keep their own ids."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    added = {t["content"]: t["id"] for t in content["added_tokens"]}
    if any(t[rule] for t in content["added_tokens"] for rule in ("single_word", "lstrip", "rstrip")):
        raise ValueError("added tokens that depend on the text around them are not supported")
    # Byte-level vocabularies write printable bytes as themselves and the rest as the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    to_byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
    ranks = {bytes(to_byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in added}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


def cut_documents(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Pieces of the tokenised documents: (doc_id, piece, start, length, ids_crc32, task, place).

    Each text (NULL: empty) is followed by ``end_id``. Documents of more than
    ``capacity`` ids are cut; all pieces but the first are then full. ``place``
    numbers the pieces of one length within a task.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_tokenizer(tokenizer)
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            pa.default_memory_pool().release_unused()
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*encoder.encode(text.as_py() or "", allowed_special="all"), end_id], "<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                start = 0
                for piece, end in enumerate(ends):
                    length = end - start
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[start:end].tobytes()), task, seen[length]))
                    seen[length] += 1
                    start = end
            columns = zip(*rows) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
                pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32", "task", "place"])

    return documents.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long")


def best_fit(packing: Packing, items: dict[int, int], order: list[int], capacity: int) -> Packing:
    """Add ``items`` (length: how many) in ``order``, each to the fullest bin that takes it or else to a new one."""
    by_room: dict[int, list[tuple[Pattern, int]]] = {}
    rooms = 0
    for pattern, count in packing.items():
        room = capacity - sum(pattern)
        by_room.setdefault(room, []).append((pattern, count))
        rooms |= 1 << room
    for length in order:
        left = items.get(length, 0)
        while left:
            fitting = rooms >> length
            if not fitting:
                most = capacity // length
                full, rest = divmod(left, most)
                for pattern, count in (((length,) * most, full), ((length,) * rest, int(rest > 0))):
                    if count:
                        room = capacity - sum(pattern)
                        by_room.setdefault(room, []).append((pattern, count))
                        rooms |= 1 << room
                break
            room = length + (fitting & -fitting).bit_length() - 1
            pattern, count = by_room[room].pop()
            taken = min(left, count)
            if count > taken:
                by_room[room].append((pattern, count - taken))
            elif not by_room[room]:
                rooms ^= 1 << room
            by_room.setdefault(room - length, []).append(((*pattern, length), taken))
            rooms |= 1 << (room - length)
            left -= taken
    out: Packing = {}
    for bins in by_room.values():
        for pattern, count in bins:
            pattern = tuple(sorted(pattern, reverse=True))
            out[pattern] = out.get(pattern, 0) + count
    return out


def crossover(giver: Packing, taker: Packing, items: dict[int, int], capacity: int, rng: random.Random) -> Packing:
    """Put whole well-filled bins of ``giver`` into ``taker``.

    Bins of ``taker`` that hold an item twice as a result are dissolved, and
    their other items go where they fit best.
    """
    left, child = dict(items), {}

    def keep(pattern: Pattern, wanted: int) -> None:
        needed = Counter(pattern)
        count = min([wanted, *(left[length] // n for length, n in needed.items())])
        if count:
            child[pattern] = child.get(pattern, 0) + count
            for length, n in needed.items():
                left[length] -= n * count

    filled = sorted(giver, key=sum, reverse=True)
    for pattern in filled[:max(1, len(filled) // 2)]:
        if rng.random() < 0.7:
            keep(pattern, giver[pattern])
    for pattern in sorted(taker, key=sum, reverse=True):
        keep(pattern, taker[pattern])
    return best_fit(child, left, sorted(left, reverse=True), capacity)


def fitness(packing: Packing) -> tuple[int, int]:
    """Fewer bins first; among equals, fuller bins leave more room in the others."""
    return sum(packing.values()), -sum(n * sum(p) ** 2 for p, n in packing.items())


def evolve(items: dict[int, int], settlers: list[Packing], capacity: int, seed: int,
           population: int = 6, generations: int = 8) -> list[Packing]:
    """One island's packings after some generations, best first."""
    rng = random.Random(seed)
    people = list(settlers)
    while len(people) < population:
        spread = 0.2 * len(people)
        order = sorted(items, key=lambda n: n * (1 + spread * rng.random()), reverse=True)
        people.append(best_fit({}, items, order, capacity))
    least = math.ceil(sum(length * n for length, n in items.items()) / capacity)
    for _ in range(generations):
        people.sort(key=fitness)
        if fitness(people[0])[0] == least:
            break
        giver, taker = rng.sample(people[:max(2, population // 2)], 2)
        people[-1] = crossover(giver, taker, items, capacity, rng)
    return sorted(people, key=fitness)


def pack_lengths(spark: SparkSession, items: dict[int, int], capacity: int = CAPACITY,
                 islands: int = 4, epochs: int = 2) -> Packing:
    """A packing of ``items`` (length: how many), evolved on islands that exchange their best after each epoch.

    What travels is bounded by the number of distinct lengths, not of pieces.
    """
    elite: list[Packing] = []
    least = math.ceil(sum(length * n for length, n in items.items()) / capacity)
    for epoch in range(epochs):
        settlers = spark.sparkContext.broadcast((items, elite))

        def island(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for seed in batch.column(0).to_pylist():
                    best = evolve(*settlers.value, capacity, seed)[0]
                    yield pa.RecordBatch.from_arrays([pa.array([json.dumps(list(best.items()))])], ["packing"])

        seeds = spark.range(epoch * islands, (epoch + 1) * islands, numPartitions=islands)
        arrived = [{tuple(p): n for p, n in json.loads(r["packing"])} for r in seeds.mapInArrow(island, "packing string").collect()]
        elite = sorted(elite + arrived, key=fitness)[:2]
        if not items or fitness(elite[0])[0] == least:
            break
    return elite[0]


def _seats(packing: Packing) -> dict[int, np.ndarray]:
    """For each length the rows (first place, first sequence, offset) of its seats, in order of place."""
    seats: dict[int, list[tuple[int, int, int]]] = {}
    taken: Counter = Counter()
    sequence = 0
    for pattern, count in packing.items():
        offset = 0
        for length in pattern:
            seats.setdefault(length, []).append((taken[length], sequence, offset))
            taken[length] += count
            offset += length
        sequence += count
    return {length: np.array(rows, np.int64) for length, rows in seats.items()}


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every stored piece its sequence_id and offset there; see ``cut_documents`` for the columns."""
    spark = pieces.sparkSession
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    items = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    seats = spark.sparkContext.broadcast(_seats(pack_lengths(spark, items, capacity)))

    def seat(length: pa.Array, place: pa.Array) -> pa.Array:
        length, place = length.to_numpy(), place.to_numpy()
        found = np.zeros((2, len(length)), np.int64)
        for one in np.unique(length):
            own, rows = length == one, seats.value[int(one)]
            row = rows[np.searchsorted(rows[:, 0], place[own], "right") - 1]
            found[:, own] = row[:, 1] + place[own] - row[:, 0], row[:, 2]
        return pa.StructArray.from_arrays([pa.array(found[0]), pa.array(found[1])], ["sequence_id", "offset"])

    seat.__annotations__ = {"length": pa.Array, "place": pa.Array, "return": pa.Array}
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    earlier = per_task.select("length", "task", F.coalesce(before, F.lit(0)).alias("before"))
    seated = F.arrow_udf(seat, "sequence_id long, offset long")("length", F.col("place") + F.col("before"))
    return (pieces.join(earlier, ["length", "task"]).withColumn("seat", seated)
            .select("doc_id", "piece", "start", "length", "ids_crc32", "seat.sequence_id", "seat.offset"))


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack ``documents`` (doc_id, text) into sequences of at most ``capacity`` token ids, one row per piece.

    Every input row is packed, also those with a NULL text (just the end id), a
    NULL or a repeated doc_id. An empty table gives no rows.
    """
    return pack(stored(cut_documents(documents, tokenizer, capacity), "token-pieces"), capacity)


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(corpus_table(spark, root, "documents"), default_tokenizer())
