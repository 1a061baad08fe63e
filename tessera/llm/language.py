"""Language of each text, from Bloom filters that hold the n-grams of all languages at once.

One bit of every filter slot belongs to one language, so a single lookup tells
all languages that know an n-gram. A language's count of known n-grams is
corrected for the lookups its filter answers by chance; the largest count wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.hashing import blocks, mix
from tessera.llm.storage import corpus_table

GRAM_BYTES = 4
PROBES = 3
UNKNOWN = "und"
MIN_SCORE = 0.25


class Filters(NamedTuple):
    """``slots[w, s]`` has bit ``b`` set if language ``64 w + b`` uses slot ``s``."""

    languages: list[str]
    slots: np.ndarray


def _letters_only() -> np.ndarray:
    table = np.full(256, 32, np.uint8)
    table[97:123] = np.arange(97, 123)
    table[65:91] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    return table


LETTERS_ONLY = _letters_only()


def grams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Letter n-grams as (first row, n-grams, index of each row's first n-gram), block by block.

    Other ASCII characters count as spaces, and a text is read with spaces
    around it, so even a single letter has n-grams.
    """
    gap = GRAM_BYTES - 1
    for block in blocks(texts):
        rows = len(block.offsets) - 1
        starts = block.offsets[:-1] + gap * np.arange(1, rows + 1)
        data = np.full(len(block.data) + gap * (rows + 1), 32, np.uint8)
        shift = np.repeat(gap * np.arange(1, rows + 1), np.diff(block.offsets))
        data[np.arange(len(block.data)) + shift] = LETTERS_ONLY[block.data]
        gram = np.zeros(len(data) - gap, np.uint32)
        for k in range(GRAM_BYTES):
            gram |= data[k:k + len(gram)].astype(np.uint32) << np.uint32(8 * k)
        used = np.flatnonzero((data[:len(gram)] != 32) | (data[1:len(gram) + 1] != 32))
        yield block.first, gram[used], np.searchsorted(used, np.append(starts - gap, len(data)))


def _probes(gram: np.ndarray, slots: int) -> list[np.ndarray]:
    mixed = mix(gram.astype(np.uint64))
    return [(mixed >> np.uint64(21 * k)).astype(np.int64) & (slots - 1) for k in range(PROBES)]


def fit(labelled: DataFrame, texts_per_language: int = 2000, min_share: float = 2e-5) -> Filters:
    """Filters of the n-grams that are usual in every language of ``labelled`` (text, lang).

    An n-gram is usual if it makes up ``min_share`` or more of those of its
    language, so a language has at most one over ``min_share`` of them. The fit reads
    about ``texts_per_language`` texts of each language, drawn at random with a fixed
    seed; that bounds its cost. Rows without text or lang
    are ignored; without any usable row there are no languages.
    """
    usable = labelled.select("text", "lang").filter("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return Filters(languages, np.zeros((0, 1), np.uint64))
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, texts_per_language / n)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, langs = batch.columns
            for lang in langs.unique():
                for _, gram, _ in grams(texts.filter(pc.equal(langs, lang))):
                    found, n = np.unique(gram, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang.as_py()] * len(found), pa.string()), pa.array(found, pa.int64()), pa.array(n)],
                        ["lang", "gram", "n"])

    counted = (usable.filter(F.rand(7) < share[F.col("lang")])
               .mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    whole = F.sum("n").over(Window.partitionBy("lang"))
    usual = (counted.withColumn("least", min_share * whole).filter("n >= least")
             .groupBy("lang").agg(F.collect_list("gram").alias("grams")).collect())
    slots = 1 << max(10, int(4 * PROBES * max((len(r.grams) for r in usual), default=0)).bit_length())
    filters = np.zeros(((len(languages) + 63) // 64, slots), np.uint64)
    for row in usual:
        word, bit = divmod(languages.index(row["lang"]), 64)
        for places in _probes(np.array(row["grams"], np.uint32), slots):
            filters[word, places] |= np.uint64(1 << bit)
    return Filters(languages, filters)


def identify(texts: pa.Array, filters: Filters) -> tuple[np.ndarray, np.ndarray]:
    """Index of the best language of each text, and the share of its n-grams that language knows."""
    best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
    size = filters.slots.shape[1]
    chance = [float(np.mean(filters.slots[k // 64] >> np.uint64(k % 64) & np.uint64(1))) ** PROBES
              for k in range(len(filters.languages))]
    for first, gram, index in grams(texts):
        total = np.diff(index)
        known = np.zeros((len(filters.languages), len(total)))
        places = _probes(gram, size)
        for word in range(len(filters.slots)):
            both = np.bitwise_and.reduce([filters.slots[word][p] for p in places])
            for bit in range(min(64, len(filters.languages) - 64 * word)):
                sums = np.concatenate(([0], np.cumsum(both >> np.uint64(bit) & np.uint64(1), dtype=np.int64)))
                k = 64 * word + bit
                known[k] = (np.diff(sums[index]) - chance[k] * total) / (1 - chance[k])
        rows = slice(first, first + len(total))
        best[rows] = known.argmax(axis=0)
        score[rows] = np.clip(known.max(axis=0) / np.maximum(total, 1), 0, 1)
    return best, score


def detect(spark: SparkSession, text: Column, filters: Filters) -> Column:
    """Struct (lang, score) of each text.

    A text that is NULL or has no letter is ``und`` with score 0; so is every
    text if no language was learned. Any other text gets the language that
    knows most of its n-grams (the first by name on a tie) and that share.
    """
    shared = spark.sparkContext.broadcast(filters)

    def of_batch(texts: pa.Array) -> pa.Array:
        filters = shared.value
        worded = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if not filters.languages:
            worded[:] = False
            best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        else:
            best, score = identify(texts, filters)
        names = np.array([*filters.languages, UNKNOWN], object)
        return pa.StructArray.from_arrays([
            pa.array(names[np.where(worded, best, len(names) - 1)], pa.string()),
            pa.array(np.where(worded, score, 0.0))], ["lang", "score"])

    of_batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(of_batch, "lang string, score double")(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents kept aside for measuring accuracy: a third, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def in_known_language(documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``documents`` whose text is in one of the languages that its labels name; none if no row has a label."""
    found = detect(documents.sparkSession, F.col("text"), fit(documents))
    return documents.filter((found["lang"] != UNKNOWN) & (found["score"] >= min_score))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    documents = corpus_table(spark, root, "documents")
    filters = fit(documents.filter(~held_out()))
    return (documents.select("doc_id", held_out().alias("held_out"), detect(spark, F.col("text"), filters).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
