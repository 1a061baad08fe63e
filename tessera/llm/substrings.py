"""Removal of repeated word passages by seed and extend.

Documents meet on their shared seeds. From each seed the comparison extends word
by word both ways over all windows around it, and what other documents had
before is merged to maximal runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.hashing import Block, gram_hashes, split_words
from tessera.llm.repeats import Units, covered, doc_id, keyed, repeated_spans, with_spans
from tessera.llm.storage import corpus_table

SEED_WORDS = 8


def word_units(window: int) -> Units:
    """Texts as words between white space; a context carries a content hash of each of its windows."""
    def cut(block: Block) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(block)
        return words.hashes, words.offsets

    def content(block: Block, values: np.ndarray, first: np.ndarray, count: np.ndarray, at: np.ndarray) -> list[bytes]:
        data = gram_hashes(values, window).tobytes()
        return [data[8 * a:8 * b] for a, b in zip(first.tolist(), (first + count).tolist())]

    return Units(cut, window, min(SEED_WORDS, window), content)


def earliest_windows(place: np.ndarray, seed: np.ndarray, anchor: np.ndarray, windows: np.ndarray,
                     content: list[bytes]) -> np.ndarray:
    """For every window of every context the smallest place of an equal window, by seed and content hash."""
    hashes = np.frombuffer(b"".join(content), np.uint64)
    place, seed = np.repeat(place, windows), np.repeat(seed, windows)
    order = np.lexsort((place, seed, hashes))
    new = np.concatenate(([True], (np.diff(hashes[order]) != 0) | (np.diff(seed[order]) != 0)))
    least = np.empty(len(order), np.int64)
    least[order] = place[order[new]][np.cumsum(new) - 1]
    return least


def remove_substrings(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word inside ``window`` consecutive words that also start in a document with a smaller doc_id.

    Returns doc_id, n_words, n_removed and kept (the other words, joined by single
    spaces), one row per input row. Texts are judged as they came in. A NULL text
    has no words. A row without doc_id comes after all others; rows that share a
    doc_id take nothing from each other.
    """
    rows = keyed(documents)

    def remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
        total, removed, kept = [], [], []
        for text, found in zip(texts.cast(pa.binary()), spans):
            words = (text.as_py() or b"").split()
            gone = covered(found.as_py(), len(words), window)
            total.append(len(words))
            removed.append(int(gone.sum()))
            kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g]))
        return pa.StructArray.from_arrays([pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                                           pa.array(kept, pa.binary()).cast(pa.string())], ["n_words", "n_removed", "kept"])

    remove.__annotations__ = {"texts": pa.Array, "spans": pa.Array, "return": pa.Array}
    spans = repeated_spans(rows, word_units(window), earliest_windows)
    removing = F.arrow_udf(remove, "n_words long, n_removed long, kept string")("text", "spans")
    return with_spans(rows, spans).select("key", "digest", removing.alias("r")).select(doc_id(), "r.*")


def document_substrings(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document repeat earlier documents, with a digest of what is left."""
    found = remove_substrings(corpus_table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
