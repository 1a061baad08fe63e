"""Stretches of a text that repeat themselves, word for word, at a fixed period.

A word of such a run recurs in it. So a text is split at every word that occurs
too rarely in the current segment, and the segments again, until none has such
a word; in ordinary prose nothing is left. What survives is searched for words
that recur after a lag, and each lag is followed in both directions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.hashing import blocks, mix, prefix_sums, span_hashes, split_words

RUNS = "array<struct<start: long, length: long, period: long>>"


def frequent_segments(words: np.ndarray, bounds: np.ndarray, min_words: int, min_repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Words in segments of at least ``min_words`` in which every word occurs ``min_repeats`` times.

    ``bounds`` are the documents' first words. Returns the words' places and their segments' numbers.
    """
    ids = np.unique(words, return_inverse=True)[1]
    place = np.arange(len(words))
    segment = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    done = []
    while len(place):
        _, kind, count = np.unique(segment * len(words) + ids[place], return_inverse=True, return_counts=True)
        frequent = count[kind] >= min_repeats
        first = np.flatnonzero(np.concatenate(([True], segment[1:] != segment[:-1])))
        stable = np.repeat(np.logical_and.reduceat(frequent, first), np.diff(np.append(first, len(place))))
        done.append(place[stable])
        left = frequent & ~stable
        place, segment = place[left], segment[left]
        new = np.concatenate(([True], (np.diff(place) > 1) | (np.diff(segment) > 0)))[:len(place)]
        segment = np.cumsum(new) - 1
        long = np.bincount(segment)[segment] >= min_words if len(place) else new
        place, segment = place[long], segment[long]
    place = np.sort(np.concatenate(done)) if done else place
    cut = np.zeros(len(words) + 1, bool)
    cut[bounds] = True
    new = np.concatenate(([True], np.diff(place) > 1))[:len(place)] | cut[place]
    return place, np.cumsum(new) - 1


def _followed(sums: np.ndarray, at: np.ndarray, lag: np.ndarray, limit: np.ndarray, forward: bool) -> np.ndarray:
    """How far from ``at`` words equal those ``lag`` before them, up to ``limit`` words."""
    reach = np.zeros(len(at), np.int64)
    for power in reversed(range(int(limit.max(initial=0)).bit_length())):
        step = np.where(reach + (1 << power) <= limit, 1 << power, 0)
        low = at + reach if forward else at - reach - step
        same = span_hashes(sums, low, low + step) == span_hashes(sums, low - lag, low - lag + step)
        reach += np.where(same, step, 0)
    return reach


def periodic_runs(words: np.ndarray, bounds: np.ndarray, min_words: int, min_repeats: int) -> np.ndarray:
    """Rows (first word, length, period) of the runs in documents of hashed words, by first word, then period.

    Where q or more words recur after a lag of q, but not earlier, the run's
    smallest period is q. So lags are searched in ranges that double, with
    stretches of words as long as the range's largest lag; a run of three periods
    is long enough to hold such a stretch twice.
    """
    place, segment = frequent_segments(words, bounds, min_words, min_repeats)
    runs = [np.zeros((0, 3), np.int64)]
    if not len(place):
        return runs[0]
    sums = prefix_sums(mix(words[place]))
    size = np.bincount(segment)
    first = np.cumsum(size) - size
    width = 1
    while min_repeats * (width // 2 + 1) <= size.max():
        at = np.arange(len(place))
        at = at[(at + width <= (first + size)[segment]) & (size[segment] >= min_repeats * (width // 2 + 1))]
        key = span_hashes(sums, at, at + width) ^ mix(segment[at].astype(np.uint64))
        order = np.argsort(key, kind="stable")
        again = np.flatnonzero(key[order[1:]] == key[order[:-1]])
        at, lag = at[order[again + 1]], at[order[again + 1]] - at[order[again]]
        near = (lag > width // 2) & (lag <= width)
        order = np.lexsort((at[near], lag[near]))
        at, lag = at[near][order], lag[near][order]
        new = np.concatenate(([True], (np.diff(at) != 1) | (np.diff(lag) != 0)))[:len(at)]
        at, lag = at[new], lag[new]
        low = first[segment[at]]
        before = _followed(sums, at, lag, at - lag - low, False)
        length = before + lag + _followed(sums, at, lag, low + size[segment[at]] - at, True)
        kept = length >= np.maximum(min_words, min_repeats * lag)
        runs.append(np.stack((place[(at - lag - before)[kept]], length[kept], lag[kept]), axis=1))
        width *= 2
    found = np.unique(np.concatenate(runs), axis=0)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def collapse_runs(documents: DataFrame, min_words: int = 24, min_repeats: int = 3) -> DataFrame:
    """Find the periodic runs of every text and keep only the first period of each.

    Returns doc_id, ``runs`` (first word, length in words and period, by first word, then
    period) and ``collapsed``, the kept words joined by single spaces; one row per
    input row, other columns are left out. A run has at least ``min_words`` words and
    ``min_repeats`` periods, and reaches as far as words equal those a period before.
    Runs may overlap. A NULL text has no words. Fewer than three periods are no run.
    """
    if min_repeats < 3:
        raise ValueError("min_repeats must be 3 or more")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                words = split_words(block)
                runs = periodic_runs(words.hashes, words.offsets, min_words, min_repeats)
                row = np.searchsorted(words.offsets, runs[:, 0], "right") - 1
                gone = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
                np.add.at(gone, runs[:, 0] + runs[:, 1], -1)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, len(block.offsets) - 1),
                    pa.ListArray.from_arrays(
                        pa.array(np.searchsorted(row, np.arange(len(block.offsets))), pa.int32()),
                        pa.StructArray.from_arrays([pa.array(runs[:, 0] - words.offsets[row]), pa.array(runs[:, 1]), pa.array(runs[:, 2])],
                                                   ["start", "length", "period"])),
                    joined(block.data, words.starts, words.ends, words.offsets, np.cumsum(gone[:-1]) == 0)],
                    ["doc_id", "runs", "collapsed"])

    return documents.select("doc_id", "text").mapInArrow(search, f"doc_id long, runs {RUNS}, collapsed string")


def joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray, kept: np.ndarray) -> pa.Array:
    """Each document's kept words, joined by single spaces."""
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[kept]
    starts, ends = starts[kept], ends[kept]
    inner = np.concatenate((row[1:] == row[:-1], [False]))[:len(row)]
    # The white space after a word becomes its space; only a document's last word may end without any.
    data = np.append(data, np.uint8(32))
    data[ends[inner]] = 32
    size = ends - starts + inner
    taken = np.arange(size.sum()) + np.repeat(starts - np.cumsum(size) + size, size)
    index = np.concatenate(([0], np.cumsum(np.bincount(row, weights=size, minlength=len(offsets) - 1)))).astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(index), pa.py_buffer(data[taken]))


def run_report(documents: DataFrame) -> DataFrame:
    """Per document the number of periodic runs, the one with most periods, and digests of all runs and of the collapsed text."""
    ranked = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("periods"), r["start"], r["period"], r["length"]))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return collapse_runs(documents).withColumn("best", F.array_min(ranked)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
