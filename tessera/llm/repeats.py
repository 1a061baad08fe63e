"""Common ground of the removers of repeated passages.

A passage is a window of consecutive units (bytes or words) that also starts in
a document with a smaller doc_id. The smallest hash of the short runs within a
window is its seed. Equal windows have equal seeds, so only windows whose seed
occurs in several documents need a closer look. They travel to the task of their
seed as contexts: a context is a row of neighbouring windows with one seed.

A common passage would bring its context from every place it stands in. So equal
contexts are combined before they travel: a document sends each once, and only
the first document of a block sends its content, as the others have it from there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.groups import whole_groups
from tessera.llm.hashing import Block, blocks, gram_hashes, mix, prefix_sums, span_hashes, window_minima, window_places

PLACE = ["place", "digest"]
LAST = (1 << 63) - 1
CONTEXTS = "place long, digest long, seed long, starts array<long>, anchor int, windows int, content binary"
CONTEXT_COLUMNS = [field.split()[0] for field in CONTEXTS.split(", ")]
# Contexts that recur within so many bytes of text travel once.
CONTEXT_BYTES = 1 << 19
# Shared seeds are found by their upper 48 bits, which travel lighter; a chance match only means a needless comparison.
SEED_SHIFT = np.uint64(16)


class Units(NamedTuple):
    """How a text is cut: unit hashes and document bounds, window and seed sizes, and what a context carries."""

    cut: Callable[[Block], tuple[np.ndarray, np.ndarray]]
    window: int
    seed: int
    content: Callable[[Block, np.ndarray, np.ndarray, np.ndarray, np.ndarray], list[bytes]]


def keyed(documents: DataFrame, carry: bool = False) -> DataFrame:
    """Rows (key, digest, text): the key is the doc_id, or the digest where there is none.

    Rows may share a doc_id; the digest then tells which is meant. With ``carry`` the
    struct ``rest`` follows, with the other columns and whether the text is
    missing. Every step takes whole rows, so that Spark shuffles the texts once for
    all of them.
    """
    rest = F.struct(F.col("text").isNull().alias("no text"), *[c for c in documents.columns if c != "text"]).alias("rest")
    digest = F.xxhash64("text")
    return documents.select(F.coalesce("doc_id", digest).alias("key"), digest.alias("digest"), "text", *[rest] * carry)


def doc_id() -> Column:
    """The document's id again, from its key."""
    return F.when(F.col("key") != F.col("digest"), F.col("key")).alias("doc_id")


def _key() -> Column:
    """The key again, from place and digest."""
    return F.when(F.col("place") == LAST, F.col("digest")).otherwise(F.col("place")).alias("key")


def _texts(rows: DataFrame) -> DataFrame:
    """Where texts occur: (place, digest, twin). ``place`` orders the documents, those without doc_id last.

    Different texts differ in digest or twin, 128 bits in all.
    """
    return rows.select(F.coalesce(doc_id(), F.lit(LAST)).alias("place"), "digest", F.xxhash64(F.lit(1), "text").alias("twin"))


def _inside(bounds: np.ndarray, count: int, window: int) -> np.ndarray:
    """Which of ``count`` windows lie within one document."""
    return np.arange(count) + window <= np.repeat(bounds[1:], np.diff(bounds))[:count]


def shared_seeds(rows: DataFrame, units: Units) -> DataFrame:
    """The seeds of each document that occur in other documents, too: (key, seeds)."""
    width = units.window - units.seed + 1

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch["key"].to_numpy()
            for block in blocks(batch["text"]):
                values, bounds = units.cut(block)
                low = window_minima(gram_hashes(values, units.seed) >> SEED_SHIFT, width)
                inside = _inside(bounds, len(low), units.window)
                row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(low)][inside]
                low = low[inside]
                new = np.flatnonzero(np.concatenate(([True], (low[1:] != low[:-1]) | (row[1:] != row[:-1])))[:len(low)])
                yield pa.RecordBatch.from_arrays([pa.array(key[block.first + row[new]]), pa.array(low[new].view(np.int64))], ["key", "seed"])

    found = rows.mapInArrow(seeds, "key long, seed long")
    everywhere = Window.partitionBy("seed")
    return (found.withColumn("low", F.min("key").over(everywhere)).withColumn("high", F.max("key").over(everywhere))
            .filter("low < high").groupBy("key").agg(F.collect_list("seed").alias("seeds")))


def contexts(rows: DataFrame, units: Units) -> DataFrame:
    """Contexts of the windows with shared seeds, in the columns of ``CONTEXTS``.

    ``starts`` are the places of the first window in the document, ``anchor`` is the seed's place from there.
    ``content`` is NULL where an earlier document of the block has the same context; ``seed`` then only spreads the rows.
    """
    width = units.window - units.seed + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, digest, shared = batch["key"].to_numpy(), batch["digest"].to_numpy(), batch["seeds"]
            place = np.where(key == digest, LAST, key)
            sizes = np.diff(shared.offsets.to_numpy())
            known = shared.flatten().to_numpy().view(np.uint64) ^ mix(np.repeat(np.arange(len(sizes)), sizes).astype(np.uint64))
            known.sort()
            for block in blocks(batch["text"], CONTEXT_BYTES):
                values, bounds = units.cut(block)
                grams = gram_hashes(values, units.seed)
                at = window_places(grams, width)
                inside = np.flatnonzero(_inside(bounds, len(at), units.window))
                if not len(inside):
                    continue
                new = np.concatenate(([True], (at[inside][1:] != at[inside][:-1]) | (np.diff(inside) > 1)))
                first = inside[new]
                count = np.diff(np.append(np.flatnonzero(new), len(inside)))
                row = np.searchsorted(bounds, first, "right") - 1
                seed = grams[at[first]]
                sought = seed >> SEED_SHIFT ^ mix((block.first + row).astype(np.uint64))
                kept = known[np.minimum(np.searchsorted(known, sought), len(known) - 1)] == sought
                first, count, row, seed = first[kept], count[kept], row[kept], seed[kept]
                if not len(first):
                    continue
                anchor, source = at[first] - first, block.first + row
                same = span_hashes(prefix_sums(values), first, first + count + units.window - 1) ^ mix(anchor.astype(np.uint64))
                order = np.lexsort((source, place[source], same))
                other = np.diff(same[order]) != 0
                new = np.flatnonzero(np.concatenate(([True], other | (np.diff(source[order]) != 0))))
                kind = np.concatenate(([0], np.cumsum(other)))
                leader = place[source[order[np.concatenate(([True], other))]]][kind[new]]
                starts = pa.ListArray.from_arrays(pa.array(np.append(new, len(order)), pa.int32()),
                                                  pa.array((first - bounds[row])[order]))
                one = order[new]
                source = source[one]
                sent = place[source] == leader
                first, count = first[one], count[one]
                content = np.full(len(one), None, object)
                content[sent] = units.content(block, values, first[sent], count[sent], at[first[sent]])
                spread = np.where(sent, seed[one], mix(place[source].view(np.uint64)))
                yield pa.RecordBatch.from_arrays([
                    pa.array(place[source]), pa.array(digest[source]), pa.array(spread.view(np.int64)), starts,
                    pa.array(anchor[one].astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(content, pa.binary())],
                    [*PLACE, "seed", "starts", "anchor", "windows", "content"])

    return rows.join(shared_seeds(rows, units), "key").mapInArrow(cut, CONTEXTS)


def repeated_spans(rows: DataFrame, units: Units,
                   earliest: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[bytes]], np.ndarray]) -> DataFrame:
    """Spans of each document covered by earlier windows: (key, spans of digest, start and end).

    Only the first of equal texts is compared; the others are covered as a whole.

    ``earliest`` gets the contexts of whole seeds as (place, seed, anchor, windows,
    content) and gives for every window the smallest place that has it.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 1):
            yield from compare_seeds(table)

    def compare_seeds(table: pa.Table) -> Iterator[pa.RecordBatch]:
        known = table.filter(pc.is_null(table["content"]))
        yield from spans(known, np.arange(len(known)), np.zeros(len(known), np.int64), known["windows"].to_numpy() - 1)
        table = table.filter(pc.is_valid(table["content"]))
        if not len(table):
            return
        place, seed, anchor, windows = (table[c].to_numpy() for c in ("place", "seed", "anchor", "windows"))
        least = earliest(place, seed, anchor, windows, table["content"].to_pylist())
        ends = np.cumsum(windows)
        again = np.flatnonzero(least < np.repeat(place, windows))
        if not len(again):
            return
        row = np.searchsorted(ends, again, "right")
        new = np.concatenate(([True], (np.diff(again) > 1) | (np.diff(row) > 0)))
        last = np.append(np.flatnonzero(new)[1:], len(again)) - 1
        row, begin = row[new], (ends - windows)[row[new]]
        yield from spans(table, row, again[new] - begin, again[last] - begin)

    def spans(table: pa.Table, row: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Windows ``low`` to ``high`` of the contexts ``row``, wherever these start."""
        starts = table["starts"].combine_chunks()
        index, values = starts.offsets.to_numpy(), starts.values.to_numpy()
        times = np.diff(index)[row]
        which = np.repeat(np.arange(len(row)), times)
        start = values[np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times) + index[row][which]]
        row = row[which]
        if len(row):
            yield pa.RecordBatch.from_arrays(
                [pa.array(table["place"].to_numpy()[row]), pa.array(table["digest"].to_numpy()[row]),
                 pa.array(start + low[which]), pa.array(start + high[which] + units.window)], [*PLACE, "start", "end"])

    first = _texts(rows).groupBy("digest", "twin").agg(F.min("place").alias("place"))
    # A later copy may come along where rows share a doc_id, which changes nothing.
    leads = rows.join(first.select(_key()), "key", "left_semi")
    found = (contexts(leads, units).select("seed", *[c for c in CONTEXT_COLUMNS if c != "seed"]).repartition("seed").sortWithinPartitions("seed")
             .mapInArrow(compare, "place long, digest long, start long, end long"))
    copies = (_texts(rows).join(first.withColumnRenamed("place", "first"), ["digest", "twin"]).filter("place > first")
              .select(*PLACE, F.lit(0).cast("long").alias("start"), F.lit(LAST).alias("end")))
    return found.unionByName(copies).groupBy(_key()).agg(F.collect_set(F.struct("digest", "start", "end")).alias("spans"))


def with_spans(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """``rows`` with the spans of their own text; rows may share a key."""
    return rows.join(spans, "key", "left").withColumn("spans", F.filter("spans", lambda s: s["digest"] == F.col("digest")))


def covered(spans: list[dict] | None, size: int, window: int) -> np.ndarray:
    """Which of a document's units lie in any of the spans; what is shorter than a window doesn't count."""
    change = np.zeros(size + 1, np.int64)
    for span in spans or []:
        end = min(span["end"], size)
        if end - span["start"] >= window:
            change[span["start"]] += 1
            change[end] -= 1
    return np.cumsum(change[:-1]) > 0
