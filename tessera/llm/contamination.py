"""Documents that contain passages of a benchmark, found by winnowing.

Of every window of consecutive words the smallest hash of its short word runs
is kept. A document and a benchmark item that share a window share that hash,
so a join on the kept hashes misses nothing. In the documents it finds, every
window is then compared, which extends the hits to all shared words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import corpus_table, stored

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RUN_WORDS = 4


def words(text: str) -> Column:
    """Words of a text with A-Z lower-cased: runs of ASCII letters, digits and non-ASCII characters."""
    ascii_only = F.length(text) == F.octet_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.coalesce(F.array_remove(F.split(lowered, BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def _each_run(items: Column, size: int | Column, make: Callable[[Column], Column]) -> Column:
    """``make`` applied to every start (from 1) of ``size`` consecutive items; empty if there are fewer."""
    last = F.size(items) - size + 1
    return F.when(last >= 1, F.transform(F.sequence(F.lit(1), last), make)).otherwise(F.array())


def _least_ahead(values: Column, ahead: int) -> Column:
    """Each value, or the one ``ahead`` places on if that is smaller."""
    # The one-element array names the values, so that they are computed once and not for every place.
    return F.transform(F.array(values), lambda v: F.transform(v, lambda x, i: F.least(x, F.get(v, i + ahead))))[0]


def _winnowed(items: Column, window: int) -> Column:
    """Distinct smallest run hashes over all windows of ``window`` words."""
    low = F.transform(items, lambda word, i: F.xxhash64(word, *[F.get(items, i + k) for k in range(1, RUN_WORDS)]))
    # Minima of 2, 4, 8... hashes, then of two such stretches that overlap: no array is made for a window.
    width, span = window - RUN_WORDS + 1, 1
    while span < width:
        step = min(span, width - span)
        low, span = _least_ahead(low, step), span + step
    return F.array_distinct(F.slice(low, 1, F.greatest(F.lit(0), F.size(items) - window + 1)))


def _windows(items: Column, size: Column) -> Column:
    """Start, size and 128-bit content hash of every window of ``size`` words."""
    return _each_run(items, size, lambda i: F.struct(
        i.alias("start"), size.alias("size"), F.xxhash64(F.slice(items, i, size)).alias("hash"),
        F.xxhash64(F.lit(1), F.slice(items, i, size)).alias("check")))


def _covered(spans: Column) -> Column:
    """Number of words covered by sorted spans (start, size) that may overlap."""
    zero = F.struct(F.lit(1).alias("next"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(spans, zero, lambda a, s: F.struct(
        F.greatest(a["next"], s["start"] + s["size"]).alias("next"),
        (a["n"] + F.greatest(F.lit(0), s["start"] + s["size"] - F.greatest(a["next"], s["start"]))).alias("n")),
        lambda a: a["n"])


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Benchmark words in each document: (doc_id, text_hash, n_words, n_hit, items), one row per input row.

    An item's windows are its runs of ``window`` words; an item with fewer words
    is one window, an item without words none. ``n_hit`` counts the document's
    words inside any occurrence of a window, ``items`` lists the ids of the items
    concerned as sorted text (an item without id counts but isn't listed). A NULL
    text has no words. Rows without doc_id or with repeated ids are each judged
    by their own text.
    """
    if window <= RUN_WORDS:
        raise ValueError(f"window must be over {RUN_WORDS} words")
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document")
    parted = documents.select(key, words("text").alias("words"))
    prints = stored(parted.select("document", F.size("words").alias("n_words"),
                                  _winnowed(F.col("words"), window).alias("prints")), "winnowed-documents")
    items = stored(benchmark.select(F.col("item_id").cast("string").alias("item"), words("text").alias("words"))
                   .filter(F.size("words") > 0).distinct(), "benchmark-words")

    whole = items.filter(F.size("words") >= window)
    kept = whole.select(F.explode(_winnowed(F.col("words"), window)).alias("print")).distinct()
    likely = (prints.select("document", F.explode("prints").alias("print")).join(kept, "print", "left_semi")
              .select("document", F.lit(window).alias("size")))
    # An item shorter than a window is sought by its longest word.
    longest = F.array_max(F.transform("words", lambda w: F.struct(F.length(w).alias("n"), w.alias("word"))))["word"]
    short = items.filter(F.size("words") < window).select(
        longest.alias("word"), F.size("words").alias("size")).distinct()
    likely_short = (parted.select("document", F.explode(F.array_distinct("words")).alias("word"))
                    .join(short, "word").select("document", "size"))

    sizes = likely.unionByName(likely_short).groupBy("document").agg(F.collect_set("size").alias("sizes"))
    found = (parted.join(sizes, "document").select(
        "document", F.inline(F.flatten(F.transform("sizes", lambda n: _windows(F.col("words"), n))))))
    sought = items.select("item", F.inline(_windows(F.col("words"), F.least(F.size("words"), F.lit(window)))))
    hits = (found.join(sought.drop("start"), ["size", "hash", "check"]).groupBy("document").agg(
        F.array_sort(F.collect_set(F.struct("start", "size"))).alias("spans"),
        F.array_sort(F.collect_set("item")).alias("items")))
    return prints.select("document", "n_words").join(hits, "document", "left").select(
        "document.*", F.col("n_words").cast("long").alias("n_words"),
        F.coalesce(_covered(F.col("spans")), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contaminated() -> Column:
    """Whether at least a twentieth of a document's words come from a benchmark."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def uncontaminated(documents: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """The rows of ``documents`` that aren't contaminated."""
    found = (contamination(documents, benchmark, window).filter(contaminated())
             .select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")))
    same = F.col("found_id").eqNullSafe(documents["doc_id"]) & (F.col("found_hash") == F.xxhash64(documents["text"]))
    return documents.join(found, same, "left_anti")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark overlap of every document, with a digest of the items concerned."""
    found = contamination(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        contaminated().alias("contaminated"))
