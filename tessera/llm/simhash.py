"""Near-duplicate documents: SimHash fingerprints that differ in a few bits.

Fingerprints within three bits of each other meet in the middle: one of them
with up to two bits flipped equals the other with up to one bit flipped. Only
fingerprints of even weight flip two bits, since three differing bits mean
opposite weights, and only pairs of bits in the same half, since two of three
bits always share one. Such variants keep the other half unchanged, so the
fingerprints are shuffled by halves and the two-bit variants are made there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.hashing import gathered
from tessera.llm.storage import corpus_table, stored
from tessera.operators.components import components

SEED = 42
HALF = 32
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
HASHES_AT_ONCE = 1 << 16
VARIANTS_AT_ONCE = 1 << 12


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of one text: a bit is set if more than half of the shingle hashes have it."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(words) - size + 1].tolist()
    ends = ends[size - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), HASHES_AT_ONCE):
        digests = b"".join([xxhash.xxh64_digest(joined[a:b], SEED) for a, b in
                            zip(starts[at:at + HASHES_AT_ONCE], ends[at:at + HASHES_AT_ONCE])])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """64-bit SimHash of each text's word shingles; a text without words, or NULL, has 0."""
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py() or b"", shingle_words) for t in texts.cast(pa.binary())], pa.int64())
    of_batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(of_batch, "long")(text)


def _meeting_places(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """One row per half of a fingerprint, with at most one bit of that half flipped."""
    flips = [0] + [1 << b for b in range(HALF)]
    odd = F.bit_count("fingerprint") % 2 == 1
    halves = []
    for side in (0, 1) if max_bits == 3 else (0,):
        half = F.shiftrightunsigned("fingerprint", HALF * side).bitwiseAND(F.lit((1 << HALF) - 1))
        flipped = F.array(*[half.bitwiseXOR(F.lit(m)) for m in flips])
        places = flipped if side == 0 else F.when(odd, flipped).otherwise(F.array(half))
        halves.append(fingerprints.select(F.lit(side).alias("side"), F.explode(places).alias("half"), "fingerprint"))
    return halves[0] if len(halves) == 1 else halves[0].unionByName(halves[1])


def _meet(side: int, half: np.ndarray, prints: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Pairs of fingerprints with a variant in common; each variant's smallest fingerprint stands for all."""
    shift, other = np.uint64(HALF * side), HALF * (1 - side)
    flip = half ^ ((prints >> shift) & np.uint64((1 << HALF) - 1))
    whole = prints[flip == 0]
    single = np.array([1 << (other + b) for b in range(HALF)], np.uint64)
    variants = np.concatenate((prints ^ (flip << shift), (whole[:, None] ^ single).ravel()))
    owners = np.concatenate((prints, np.repeat(whole, HALF)))
    order = np.lexsort((owners, variants))
    variants, owners = variants[order], owners[order]
    first = np.flatnonzero(np.concatenate(([True], variants[1:] != variants[:-1])))
    leaders = owners[first]
    yield np.stack((owners, np.repeat(leaders, np.diff(np.append(first, len(owners))))), axis=1)
    if max_bits < 3:
        return
    variants = variants[first]
    double = np.array([1 << (other + a) | 1 << (other + b) for a, b in combinations(range(HALF), 2)], np.uint64)
    even = np.unique(whole[np.bitwise_count(whole) % 2 == 0])
    for at in range(0, len(even), VARIANTS_AT_ONCE):
        far = (even[at:at + VARIANTS_AT_ONCE, None] ^ double).ravel()
        place = np.minimum(np.searchsorted(variants, far), len(variants) - 1)
        hit = np.flatnonzero(variants[place] == far)
        yield np.stack((even[at + hit // len(double)], leaders[place[hit]]), axis=1)


def near_links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints at ``max_bits`` (2 or 3) or fewer differing bits.

    Every link is checked for its distance. Not every near pair is listed, but
    each is connected through links, so large groups cost no more than their size.
    """
    if max_bits not in (2, 3):
        raise ValueError("max_bits must be 2 or 3")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides, half, prints = gathered(batches, 3)
        for side in np.unique(sides):
            own = sides == side
            for pairs in _meet(int(side), half[own].view(np.uint64), prints[own].view(np.uint64), max_bits):
                near = np.bitwise_count(pairs[:, 0] ^ pairs[:, 1])
                pairs = np.unique(pairs[(near > 0) & (near <= max_bits)], axis=0).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    distinct = fingerprints.select("fingerprint").distinct()
    return (_meeting_places(distinct, max_bits).repartition("side", "half")
            .mapInArrow(links, "a long, b long").distinct())


def _grouped(prints: DataFrame, max_bits: int) -> DataFrame:
    """Stored rows with a fingerprint, each with its group's ``root`` and smallest doc_id, ``component_id``."""
    roots = components(near_links(prints, max_bits), "a", "b")
    groups = (prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
              .join(roots, F.col("fingerprint") == F.col("node"), "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    smallest = groups.groupBy("root").agg(F.min("smallest").alias("component_id"))
    return prints.join(groups.select("fingerprint", "root").join(smallest, "root"), "fingerprint")


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked: (doc_id, fingerprint, component_id).

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``max_bits`` differing bits. There is one row per input row. Texts without
    words have fingerprint 0 and are linked like any other; a row without a
    doc_id gets a component but never names one. An empty table gives no rows.
    """
    prints = stored(documents.select("doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")), "simhash")
    return _grouped(prints, max_bits).select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest doc_id.

    Of different texts in a group that share this doc_id, the one with the
    smallest hash stays. Rows without doc_id can't be told apart and all stay.
    """
    text_hash = F.xxhash64("text").alias("text_hash")
    prints = stored(documents.select("doc_id", text_hash, simhash(F.col("text"), shingle_words).alias("fingerprint")), "simhash")
    first = (_grouped(prints, max_bits).filter("doc_id = component_id")
             .groupBy("root", "doc_id").agg(F.min("text_hash").alias("text_hash")))
    kept = (documents.select("doc_id", text_hash, F.struct("*").alias("document"))
            .join(first, ["doc_id", "text_hash"], "left_semi").dropDuplicates(["doc_id", "text_hash"]).select("document.*"))
    return kept.unionByName(documents.filter("doc_id is null"))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint (as hexadecimal text) and near-duplicate component of every document."""
    found = near_duplicates(corpus_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
