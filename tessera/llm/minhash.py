"""Document fingerprints: MinHash signatures of word shingles.

A signature keeps, for each of many universal hash functions, the smallest hash
of a text's shingles. The share of equal places of two signatures estimates the
Jaccard similarity of the shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.hashing import blocks, gram_hashes, prefix_sums, span_hashes, split_words
from tessera.llm.storage import corpus_table, stored
from tessera.operators.components import components

SHINGLE_WORDS = 5
PERMUTATIONS = 128
BANDS = 32
PER_BLOCK = 400
_RANDOM = np.random.default_rng(20240229)
FACTORS = _RANDOM.integers(0, 1 << 63, PERMUTATIONS, np.uint64) * np.uint64(2) + np.uint64(1)
TERMS = _RANDOM.integers(0, 1 << 63, PERMUTATIONS, np.uint64)


def shingles(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Shingle hashes as (first row, hashes, index of each row's first hash), block by block.

    A text of fewer words is one shingle, and so is a text without words.
    """
    for block in blocks(texts):
        words = split_words(block)
        counts = np.diff(words.offsets)
        full = np.maximum(counts - size + 1, 0)
        index = np.concatenate(([0], np.cumsum(np.maximum(full, 1))))
        hashes = np.zeros(index[-1], np.uint64)
        row = np.repeat(np.arange(len(full)), full)
        within = np.arange(len(row)) - np.repeat(np.cumsum(full) - full, full)
        grams = gram_hashes(words.hashes, size)
        hashes[index[row] + within] = grams[words.offsets[row] + within]
        few = np.flatnonzero(full == 0)
        hashes[index[few]] = span_hashes(prefix_sums(words.hashes), words.offsets[few], words.offsets[few + 1])
        yield block.first, hashes, index


def signatures(texts: pa.Array) -> np.ndarray:
    """A row of 16-bit minima for each text; NULL is an empty text."""
    out = np.zeros((len(texts), PERMUTATIONS), np.uint16)
    for first, hashes, index in shingles(texts):
        rows = slice(first, first + len(index) - 1)
        for k in range(PERMUTATIONS):
            low = np.minimum.reduceat(hashes * FACTORS[k] + TERMS[k], index[:-1])
            out[rows, k] = low >> np.uint64(16) & np.uint64(0xFFFF)
    return out


def _hex(rows: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes().hex() for r in rows], pa.string())


def minhash(text: Column) -> Column:
    """MinHash signature of each text as hexadecimal text; equal texts have equal signatures."""
    def of_batch(texts: pa.Array) -> pa.Array:
        return _hex(signatures(texts))
    of_batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(of_batch, "string")(text)


def _links(sets: pa.ListArray, similarity: float) -> tuple[list[int], list[int]]:
    """Pairs of alike sets that connect all sets whose Jaccard similarity is at least ``similarity``."""
    starts = sets.offsets.to_numpy() - sets.offsets[0].as_py()
    known, items = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    sizes, group = np.diff(starts), np.arange(len(sets))
    left, right = [], []
    for i in range(len(sets) - 1):
        if (group[i + 1:] == group[i]).all():
            continue
        own = np.zeros(len(known), bool)
        own[items[starts[i]:starts[i + 1]]] = True
        both = np.add.reduceat(own[items[starts[i + 1]:]], starts[i + 1:-1] - starts[i + 1], dtype=np.int64)
        for j in np.flatnonzero(both / (sizes[i] + sizes[i + 1:] - both) >= similarity) + i + 1:
            if group[j] != group[i]:
                left.append(i)
                right.append(int(j))
                group[group == group[j]] = group[i]
    return left, right


def near_duplicates(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Group documents whose shingle sets are alike: (doc_id, component_id), one row per input row.

    Different shingle sets whose signatures agree in a whole band are all
    compared with each other, large buckets in blocks that each pair of slots
    forms. At a similarity of 0.8 about one pair in 20 million shares no band.
    ``component_id`` is the smallest doc_id reachable. NULL texts count as
    empty, empty texts equal each other, and an empty table gives no rows.
    """
    def shingle_sets(texts: pa.Array) -> pa.Array:
        return pa.array([np.unique(h[a:b]).view(np.int64) for _, h, i in shingles(texts) for a, b in zip(i, i[1:])],
                        pa.list_(pa.int64()))

    def links(block: pa.Table) -> pa.Table:
        left, right = _links(block["shingles"].combine_chunks(), similarity)
        return pa.table({"a": block["node"].take(pa.array(left, pa.int64())), "b": block["node"].take(pa.array(right, pa.int64()))})

    shingle_sets.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    node = F.concat_ws("-", F.hex(F.xxhash64("shingles")), F.hex(F.xxhash64(F.lit(1), "shingles")))
    prints = stored(documents.select("doc_id", minhash(F.col("text")).alias("print"),
                                     F.arrow_udf(shingle_sets, "array<long>")("text").alias("shingles"))
                    .withColumn("node", node), "minhash")
    width = PERMUTATIONS * 4 // BANDS
    band = F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.struct(
        b.alias("band"), F.substring("print", b * width + 1, F.lit(width)).alias("part"))))
    banded = prints.select("node", "print").distinct().select("node", band.alias("at"))
    # Alike texts meet in many bands; buckets with the same members are compared once.
    buckets = (banded.groupBy("at").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("members"),
                                        F.bit_xor(F.xxhash64(F.lit(1), "node")).alias("check"))
               .filter("n > 1").groupBy("n", "members", "check").agg(F.min("at").alias("at")))
    slots = F.ceil(F.col("n") / PER_BLOCK)
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1), lambda i: (i != F.col("slot")) | (F.col("slots") == 1))
    placed = (banded.join(buckets.select("at", slots.alias("slots")), "at")
              .withColumn("slot", F.pmod(F.xxhash64("node"), F.col("slots"))).withColumn("other", F.explode(others))
              .select("at", F.least("slot", "other").alias("low"), F.greatest("slot", "other").alias("high"), "node"))
    near = (placed.join(prints.select("node", "shingles").dropDuplicates(["node"]), "node")
            .groupBy("at", "low", "high").applyInArrow(links, "a string, b string"))
    groups = (prints.groupBy(F.col("node").alias("own")).agg(F.min("doc_id").alias("smallest"))
              .join(components(near, "a", "b"), F.col("own") == F.col("node"), "left")
              .select("own", "smallest", F.coalesce("root", "own").alias("root")))
    smallest = groups.groupBy("root").agg(F.min("smallest").alias("component_id"))
    return (prints.select("doc_id", F.col("node").alias("own")).join(groups.select("own", "root"), "own").join(smallest, "root")
            .select("doc_id", "component_id"))


def _with_next(documents: DataFrame, per_block: int = 50_000) -> DataFrame:
    """Rows (block, copy, doc_id, text) so that each document's successor lies in its block.

    Blocks are ranges of doc_id, one for each partition. The first document of
    a block is also copied to the end of the block before, and the very first
    to the last block. The driver knows only where each block begins.
    """
    place = F.coalesce("doc_id", F.lit(-(1 << 63)))
    rows = documents.select("doc_id", "text", place.alias("place"))
    cuts = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows.count() // per_block)
    found = rows.agg(F.percentile_approx("place", [i / cuts for i in range(1, cuts)] or [0.5], max(10_000, 10 * cuts))).first()[0]
    bounds = np.unique(found or []).astype(np.int64)

    def block_of(place: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, place.to_numpy(), "right"))

    block_of.__annotations__ = {"place": pa.Array, "return": pa.Array}
    block = F.arrow_udf(block_of, "long")("place")
    firsts = rows.select("place", block.alias("block")).groupBy("block").agg(F.min("place").alias("first")).collect()
    firsts = sorted((r["first"], r["block"]) for r in firsts)
    first, own = (np.array([r[k] for r in firsts], np.int64) for k in (0, 1))
    before = np.roll(own, 1)

    def block_before(place: pa.Array) -> pa.Array:
        values = place.to_numpy()
        at = np.minimum(np.searchsorted(first, values), len(first) - 1)
        return pa.array(before[at], pa.int64(), mask=first[at] != values)

    block_before.__annotations__ = {"place": pa.Array, "return": pa.Array}
    places = F.array(F.struct(block.alias("block"), F.lit(False).alias("copy")),
                     F.struct(F.arrow_udf(block_before, "long")("place").alias("block"), F.lit(True).alias("copy")))
    return (rows.withColumn("at", F.explode(F.filter(places, lambda a: a["block"].isNotNull())))
            .select("at.block", "at.copy", "place", "doc_id", "text")
            .repartitionById(len(bounds) + 1, F.col("block").cast("int")).sortWithinPartitions("block", "copy", "place", "text"))


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and a copy of it whose second half comes from the next document.

    The last half of the characters (rounded down) is replaced by as many, or
    all, of the start of the next text in order of doc_id; the first follows the
    last. Likenesses are those of the fingerprints. NULL texts are empty; a row
    without doc_id comes first; repeated ids are ordered by text.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            rows = held + list(zip(*(batch.column(c).to_pylist() for c in ("block", "copy", "doc_id", "text"))))
            held = rows[-1:]
            texts = [r[3] or "" for r in rows]
            edited = [t[:len(t) - len(t) // 2] + n[:len(t) // 2] for t, n in zip(texts, texts[1:])]
            prints, changed = signatures(pa.array(texts, pa.large_string())), signatures(pa.array(edited, pa.large_string()))
            own = [i for i in range(len(edited)) if not rows[i][1]]
            likeness = lambda other: pa.array((prints[own] == other[own]).mean(axis=1))
            yield pa.RecordBatch.from_arrays([
                pa.array([rows[i][2] for i in own], pa.int64()), pa.array([len(texts[i]) for i in own], pa.int64()),
                pa.array([hashlib.sha256(edited[i].encode()).hexdigest() for i in own], pa.string()),
                _hex(prints[own]), _hex(changed[own]), likeness(np.vstack((changed, prints[-1:]))), likeness(np.roll(prints, -1, 0))],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return _with_next(documents).select("block", "copy", "doc_id", "text").mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return edited_fingerprints(corpus_table(spark, root, "documents"))
