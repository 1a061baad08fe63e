"""Spelling variants: words one typing error apart, and the frequent form of each.

The search needs no pairs. A typing error changes one place of a word, so two
words an error apart agree on all but one part of ``PART`` letters. Each word is
sent to the tasks of its other letters once per part, and only words that meet
there are compared, on the missing part. A group holds at most as many words as
a part has spellings. Within a group a bit-sliced index tells for every position
and letter which words have it, 64 words at once. Reading a word letter by
letter, shifts of that index give the words that agree so far and those with one
error so far.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.groups import whole_groups
from tessera.llm.storage import stored
from tessera.operators.ordinals import ordinal_within

PART = 3
LETTERS = "A-Za-zÀ-ÿ"
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
WORDS_AT_ONCE = 1 << 17
LONGER, LAST = 1, 2


def word_counts(documents: DataFrame, min_letters: int = 7) -> DataFrame:
    """How often each run of at least ``min_letters`` Latin letters occurs: (word, n), with A-Z lower-cased.

    A NULL text has no words.
    """
    run = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()

        def counted() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])
            found.clear()
            return out

        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                found.update(run.findall((text.as_py() or b"").translate(LOWER).decode()))
                if len(found) > WORDS_AT_ONCE:
                    yield counted()
        yield counted()

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word once per part: a hash of the other letters, the part's letters and the word's place.

    A word also comes as the longer one of a pair; its part then has a letter more.
    """
    for batch in batches:
        keys, places, flags, parts = [], [], [], []
        for place, word in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for size, longer in ((len(word), 0), (len(word) - 1, LONGER)):
                for at in range(0, size, PART):
                    end = at + PART + longer
                    # The size is hashed as text: as a small seed it could cancel out a difference between letters.
                    keys.append(blake2b(f"{size}\0{word[:at]}\0{word[end:]}".encode(), digest_size=16).digest())
                    places.append(place)
                    flags.append(longer | LAST * (at + PART >= size))
                    parts.append(word[at:end].ljust(PART + 1, "\0"))
        letters = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32).reshape(-1, PART + 1).view(np.int32)
        high, low = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2).T.copy()
        yield pa.RecordBatch.from_arrays(
            [pa.array(high), pa.array(low), pa.array(places, pa.int64()), pa.array(flags, pa.int32()),
             *[pa.array(np.ascontiguousarray(letters[:, i])) for i in range(PART + 1)]],
            ["high", "low", "place", "flags", *[f"letter_{i}" for i in range(PART + 1)]])


class _Index:
    """For each lane of 64 words, position and letter, a bit for every word that has it."""

    def __init__(self, lane: np.ndarray, bit: np.ndarray, letters: np.ndarray):
        row, position = np.nonzero(letters)
        codes = self._code(lane[row], position, letters[row, position])
        order = np.argsort(codes, kind="stable")
        codes = codes[order]
        first = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1])))
        self.codes, self.bits = codes[first], np.bitwise_or.reduceat(bit[row][order], first)

    @staticmethod
    def _code(lane: np.ndarray, position: np.ndarray | int, letter: np.ndarray) -> np.ndarray:
        return (lane * (PART + 1) + position) << 21 | letter

    def words(self, lane: np.ndarray, position: int, letter: np.ndarray) -> np.ndarray:
        if not 0 <= position <= PART:
            return np.zeros(len(lane), np.uint64)
        code = self._code(lane, position, letter)
        at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        return np.where(self.codes[at] == code, self.bits[at], np.uint64(0))


def _near(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """For each row the number of words one error away in its group, and the row of the first of them (-1: none).

    A pair that differs by one of several equal letters meets in several groups.
    It counts in the one where the words first disagree.
    """
    high, low, flags = (table[c].to_numpy() for c in ("high", "low", "flags"))
    letters = np.stack([table[f"letter_{i}"].to_numpy() for i in range(PART + 1)], axis=1).astype(np.int64)
    rows = np.arange(len(high))
    first = np.flatnonzero(np.concatenate(([True], (high[1:] != high[:-1]) | (low[1:] != low[:-1]))))
    size = np.diff(np.append(first, len(rows)))
    lanes = -(-size // 64)
    group = np.repeat(np.arange(len(first)), size)
    start_lane = np.cumsum(lanes) - lanes
    inside = rows - first[group]
    lane = start_lane[group] + inside // 64
    bit = np.uint64(1) << (inside % 64).astype(np.uint64)
    index = _Index(lane, bit, letters)
    lane_rows = np.flatnonzero(np.concatenate(([True], lane[1:] != lane[:-1])))
    is_longer = flags & LONGER > 0
    longer_words = np.bitwise_or.reduceat(np.where(is_longer, bit, np.uint64(0)), lane_rows)
    other_words = np.bitwise_or.reduceat(np.where(is_longer, np.uint64(0), bit), lane_rows)
    length = np.count_nonzero(letters, axis=1)

    count, best = np.zeros(len(rows), np.int64), np.full(len(rows), -1)
    for step in range(int(lanes.max())):
        own = np.flatnonzero((lanes[group] > step) & (size[group] > 1))
        at, word, end = start_lane[group[own]] + step, letters[own], length[own]
        same = np.zeros(len(own), np.uint64)
        replaced, added, left_out = same, same, same
        same = longer_words[at] | other_words[at]
        equal_start = same
        for i in range(PART + 1):
            here, after, before = (index.words(at, i + shift, word[:, i]) for shift in (0, 1, -1))
            equal_start = np.where(i == end - 1, same, equal_start)
            on = i < end
            added = np.where(on, (added | same) & after, added)
            left_out = np.where(on, left_out & before | same, left_out)
            replaced = np.where(on, replaced & here | same & ~here, replaced)
            same = np.where(on, same & here, same)
        last = flags[own] & LAST > 0
        found = np.where(is_longer[own], np.where(last, left_out, left_out & ~equal_start) & other_words[at],
                         replaced & other_words[at] | np.where(last, added | same, added & ~same) & longer_words[at])
        count[own] += np.bitwise_count(found)
        lowest = np.bitwise_count((found & (~found + np.uint64(1))) - np.uint64(1)).astype(np.int64)
        new = (found > 0) & (best[own] < 0)
        best[own[new]] = first[group[own[new]]] + 64 * step + lowest[new]
    return count, best


def near_words(placed: DataFrame) -> DataFrame:
    """Number of words one typing error away and the smallest place among them: (place, n_near, nearest).

    ``placed`` has different words with different places; words without a near word are absent.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 2):
            count, best = _near(table)
            place, found = table["place"].to_numpy(), np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays([pa.array(place[found]), pa.array(count[found]), pa.array(place[best[found]])],
                                             ["place", "n_near", "nearest"])

    columns = ", ".join(f"letter_{i} int" for i in range(PART + 1))
    parts = placed.select("place", "word").mapInArrow(_parts, f"high long, low long, place long, flags int, {columns}")
    return (parts.repartition("high", "low").sortWithinPartitions("high", "low", "place")
            .mapInArrow(compare, "place long, n_near long, nearest long")
            .groupBy("place").agg(F.sum("n_near").alias("n_near"), F.min("nearest").alias("nearest")))


def spelling_forms(words: DataFrame, min_count: int = 2, factor: int = 10) -> DataFrame:
    """The likely intended form of every word of ``words`` (word, n) that occurs at least ``min_count`` times.

    Returns word, form, root, n, n_near and form_n. Two words are near if one
    inserted, deleted or replaced letter turns one into the other. ``form`` is the most
    frequent near word (of equals the first in code-point order) if it is at least
    ``factor`` times as frequent, else NULL. ``root`` is where following the forms
    ends, the word itself without a form. An empty table gives no rows. Words
    should come once each; other columns are ignored.
    """
    placed = stored(ordinal_within(words.where(F.col("n") >= min_count).select("word", "n", (-F.col("n")).alias("order")),
                                   [], ["order", "word"], "place", few_groups=True).drop("order"), "spelling-words")
    target = placed.select(F.col("place").alias("nearest"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    known = stored(placed.join(near_words(placed), "place", "left").join(target, "nearest", "left").withColumn(
        "up", F.when(F.col("form_n") >= factor * F.col("n"), F.col("nearest"))), "spelling-near")

    # Each step up multiplies the count, which bounds the chain; a round doubles the steps taken.
    most = placed.agg(F.max("n")).first()[0] or 1
    steps = max(1, math.floor(math.log(max(1, most / min_count), factor)) + 1)
    up = known.where("up is not null").select("place", "up")
    for _ in range(math.ceil(math.log2(steps))):
        further = up.select(F.col("place").alias("up"), F.col("up").alias("top"))
        up = stored(up.join(further, "up", "left").select("place", F.coalesce("top", "up").alias("up")), "spelling-roots")
    roots = up.join(placed.select(F.col("place").alias("up"), F.col("word").alias("root")), "up").select("place", "root")
    has_form = F.col("up").isNotNull()
    return known.join(roots, "place", "left").select(
        "word", F.when(has_form, F.col("form")).alias("form"), F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(has_form, F.col("form_n")).alias("form_n"))
