"""Removal of repeated byte passages with suffix arrays.

Contexts of one seed are suffix-sorted together: equal windows then stand side
by side. A context that is the only one of its seed needs no sorting, as all its
windows recur wherever it does.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.hashing import Block, byte_values
from tessera.llm.repeats import Units, covered, doc_id, keyed, repeated_spans, with_spans
from tessera.llm.storage import corpus_table
from tessera.llm.suffixarray import suffix_array

SEED_BYTES = 20
SYMBOLS_AT_ONCE = 1 << 17
RESULT = "n_bytes long, spans array<struct<start: long, end: long>>, kept "


def byte_units(window: int) -> Units:
    """Texts as UTF-8 bytes; a context carries the bytes of its windows but for its seed, which its hash stands for."""
    seed = min(SEED_BYTES, window)

    def content(block: Block, values: np.ndarray, first: np.ndarray, count: np.ndarray, at: np.ndarray) -> list[bytes]:
        data = block.data.tobytes()
        return [data[a:s] + data[s + seed:b] for a, s, b in zip(first.tolist(), at.tolist(), (first + count + window - 1).tolist())]

    return Units(lambda block: (byte_values()[block.data], block.offsets), window, seed, content)


def _symbols(content: bytes, anchor: int, seed: int) -> np.ndarray:
    """A context in fewer symbols of the same order: bytes, the seed as one symbol, then eight bytes each.

    Windows start at or before the seed, so what follows it is only compared from its end on.
    """
    after = content[anchor:]
    after += b"\0" * (-len(after) % 8)
    return np.concatenate((np.frombuffer(content, np.uint8, anchor).astype(np.uint64) + np.uint64(1),
                           [np.uint64(seed) | np.uint64(256)], np.frombuffer(after, ">u8").astype(np.uint64),
                           [np.uint64(0)]))


def _sorted_windows(texts: list[tuple[int, int, int, bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows of contexts (seed, anchor, windows, content) in suffix order: indices of context and window."""
    at = 0
    while at < len(texts):
        parts, end, size = [], at, 0
        # Contexts of one seed stay together.
        while end < len(texts) and (size < SYMBOLS_AT_ONCE or texts[end][0] == texts[end - 1][0]):
            seed, anchor, _, content = texts[end]
            parts.append(_symbols(content, anchor, seed))
            size += len(parts[-1])
            end += 1
        order = suffix_array(np.unique(np.concatenate(parts), return_inverse=True)[1])
        bounds = np.cumsum([0, *map(len, parts)])
        context = np.searchsorted(bounds, order, "right") - 1
        window = order - bounds[context]
        wanted = window < np.array([t[2] for t in texts[at:end]])[context]
        yield at + context[wanted], window[wanted]
        at = end


def _comparable(order: list[int], texts: list[tuple[int, int, bytes]], size: int, seed_size: int) -> list[int]:
    """Contexts that may share a window: a window holds half of its other bytes before the seed, or the rest after it."""
    before = (size - seed_size) // 2
    after = size - seed_size - before + 1
    halves = []
    for i in order:
        seed, anchor, content = texts[i]
        end = anchor + after
        halves.append(((seed, 0, content[anchor - before:anchor]) if anchor >= before else None,
                       (seed, 1, content[end - after:end]) if len(content) >= end else None))
    seen = Counter(half for both in halves for half in both if half)
    return [i for i, both in zip(order, halves) if any(half and seen[half] > 1 for half in both)]


def earliest_windows(size: int, seed_size: int, place: np.ndarray, seed: np.ndarray, anchor: np.ndarray,
                     windows: np.ndarray, content: list[bytes]) -> np.ndarray:
    """For every window of every context the smallest place of a context with the same ``size`` bytes."""
    number: dict[tuple[int, int, bytes], int] = {}
    which = np.array([number.setdefault(k, len(number)) for k in zip(seed.view(np.uint64).tolist(), anchor.tolist(), content)])
    first = np.full(len(number), np.iinfo(np.int64).max)
    np.minimum.at(first, which, place)
    kinds = np.zeros(len(number), np.int64)
    kinds[which] = windows
    bounds = np.cumsum(kinds) - kinds
    least = np.repeat(first, kinds)
    texts = list(number)
    order = sorted(range(len(texts)), key=lambda i: texts[i][0])
    alone = {i for i, before, after in zip(order, [None, *order], [*order[1:], None])
             if (before is None or texts[before][0] != texts[i][0]) and (after is None or texts[after][0] != texts[i][0])}
    order = _comparable([i for i in order if i not in alone], texts, size, seed_size)
    several = [(texts[i][0], texts[i][1], int(kinds[i]), texts[i][2]) for i in order]
    joined = np.frombuffer(b"".join(t[3] for t in several), np.uint8)
    begins = np.cumsum([0, *(len(t[3]) for t in several)])
    order = np.array(order, np.int64)
    numbers, anchors = np.array([t[0] for t in several], np.uint64), np.array([t[1] for t in several], np.int64)
    for context, window in _sorted_windows(several):
        if not len(context):
            continue
        begin = begins[context] + window
        seeds, before = numbers[context], anchors[context] - window
        same = (seeds[1:] == seeds[:-1]) & (before[1:] == before[:-1])
        for k in range(size - seed_size):
            same &= joined[begin[1:] + k] == joined[begin[:-1] + k]
        group = np.concatenate(([0], np.cumsum(~same)))
        starts = np.flatnonzero(np.concatenate(([True], ~same)))
        at = bounds[order[context]] + window
        least[at] = np.minimum.reduceat(least[at], starts)[group]
    # From the windows of each different context to those of every context.
    skip = np.cumsum(windows) - windows
    return least[np.arange(int(windows.sum())) + np.repeat(bounds[which] - skip, windows)]


def _removed(rows: DataFrame, window: int, as_text: bool = False) -> DataFrame:
    """``rows`` with the struct ``r`` of n_bytes, spans and kept in place of text.

    ``as_text`` gives kept as text, without the bytes of characters that were cut.
    """
    units = byte_units(window)
    spans = repeated_spans(rows, units, lambda *contexts: earliest_windows(window, units.seed, *contexts))

    def remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.cast(pa.binary()), spans):
            data, found = text.as_py() or b"", found.as_py()
            edges, kept = [], data
            if found:
                gone = covered(found, len(data), window)
                edges = np.flatnonzero(np.diff(np.concatenate(([0], gone, [0])))).reshape(-1, 2).tolist()
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            out.append({"n_bytes": len(data), "spans": [{"start": a, "end": b} for a, b in edges],
                        "kept": kept.decode(errors="ignore") if as_text else kept})
        return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("spans", pa.list_(
            pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.string() if as_text else pa.binary())]))

    remove.__annotations__ = {"texts": pa.Array, "spans": pa.Array, "return": pa.Array}
    removed = F.arrow_udf(remove, RESULT + ("string" if as_text else "binary"))("text", "spans")
    return with_spans(rows, spans).withColumn("r", removed).drop("text", "spans")


def remove_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove every byte inside a ``window``-byte string that also starts in a document with a smaller doc_id.

    Returns doc_id, n_bytes, spans (the maximal removed runs) and kept (the bytes
    left), one row per input row. Texts are judged as they came in. A NULL text is
    empty. A row without doc_id comes after all others; rows that share a doc_id
    take nothing from each other.
    """
    return _removed(keyed(documents), window).select(doc_id(), "r.*")


def without_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """``documents`` with the same columns, their texts without the repeated passages.

    Bytes of a character that was cut are dropped with it. A NULL text stays NULL,
    a text that is repeated as a whole becomes empty.
    """
    found = _removed(keyed(documents, carry=True), window, as_text=True).select(
        "rest", F.when(~F.col("rest")["no text"], F.col("r.kept")).alias("left"))
    return found.select(*[F.col("left" if c == "text" else f"rest.`{c}`").alias(c) for c in documents.columns])


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier documents, with a digest of what is left."""
    found = remove_passages(corpus_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
