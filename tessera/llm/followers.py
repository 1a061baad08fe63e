"""Chances of a word after the word before it, from all training texts.

Texts are held in blocks of documents. Each block asks once for each different
pair of neighbouring words, and tells how often its training texts have it. The
questions are dealt by their first word. One task then counts the pairs of its
first words over all blocks, stores them in a trie and answers every block.
A very frequent first word is dealt over many tasks by the second word, so no
task grows with it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tessera.llm import trie
from tessera.llm.hashing import blocks, split_words

END = np.uint32(0)
ASKED = "block long, part int, contexts binary, sizes binary, symbols binary, counts binary"
ANSWERED = "block long, part int, chances binary, unseen binary"


class Frequent(NamedTuple):
    """First words that fill more than their share of a task: sorted hashes, counts, and tasks to spread each over."""

    hashes: np.ndarray
    counts: np.ndarray
    spread: np.ndarray


class Pairs(NamedTuple):
    """Different pairs of a block in the order of their parts; ``inverse`` is the pair that each word begins."""

    contexts: np.ndarray
    symbols: np.ndarray
    parts: np.ndarray
    inverse: np.ndarray


class Tokens(NamedTuple):
    """Word hashes of a group of documents, and where each document's words begin."""

    hashes: np.ndarray
    offsets: np.ndarray


def tokens_of(texts: pa.ChunkedArray) -> Tokens:
    """Lower-cased words of all texts of a group, split a small piece at a time."""
    hashes, offsets, count = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)], 0
    for chunk in texts.chunks:
        for block in blocks(chunk):
            words = split_words(block, lower=True)
            hashes.append(words.hashes)
            offsets.append(words.offsets[1:] + count)
            count += len(words.hashes)
    return Tokens(np.concatenate(hashes), np.concatenate(offsets))


def pairs_of(words: Tokens, frequent: Frequent, parts: int) -> Pairs:
    """Pairs of each word and what follows it in its document, the next word or the end.

    A second word is told apart from others after the same first word by 32 bits.
    """
    after = np.append(words.hashes[1:] >> np.uint64(32), 0).astype(np.uint32)
    last = words.offsets[1:][np.diff(words.offsets) > 0] - 1
    after[last] = END
    contexts, place = np.unique(words.hashes, return_inverse=True)
    keys, inverse = np.unique(place.astype(np.uint64) << np.uint64(32) | after, return_inverse=True)
    contexts, symbols = contexts[keys >> np.uint64(32)], keys.astype(np.uint32)
    part = (contexts % np.uint64(parts)).astype(np.int64)
    if len(frequent.hashes):
        at = np.minimum(np.searchsorted(frequent.hashes, contexts), len(frequent.hashes) - 1)
        part += np.where(frequent.hashes[at] == contexts, symbols % frequent.spread[at], 0)
        part %= parts
    order = np.argsort(part, kind="stable")
    moved = np.empty(len(order), np.int64)
    moved[order] = np.arange(len(order))
    return Pairs(contexts[order], symbols[order], part[order], moved[inverse])


def _runs(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin, and the end of the last."""
    return np.concatenate(([0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)])) if len(values) else np.zeros(1, np.int64)


def ask(texts: DataFrame, frequent: Broadcast, parts: int) -> DataFrame:
    """Different pairs of each block of ``texts`` (block, text, training) with their training counts, by part."""
    def questions(rows: pa.Table) -> pa.Table:
        words = tokens_of(rows["text"])
        pairs = pairs_of(words, frequent.value, parts)
        training = np.repeat(rows["training"].to_numpy(), np.diff(words.offsets))
        counts = np.bincount(pairs.inverse, training, len(pairs.parts)).astype(np.uint32)
        found, cuts = [], _runs(pairs.parts)
        for low, high in zip(cuts[:-1], cuts[1:]):
            first = _runs(pairs.contexts[low:high])
            found.append((rows["block"][0].as_py(), int(pairs.parts[low]), pairs.contexts[low:high][first[:-1]].tobytes(),
                          np.diff(first).astype(np.uint32).tobytes(), pairs.symbols[low:high].tobytes(), counts[low:high].tobytes()))
        types = [pa.int64(), pa.int32()] + [pa.binary()] * 4
        columns = zip(*found) if found else [[]] * 6
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                    ["block", "part", "contexts", "sizes", "symbols", "counts"])

    return texts.groupBy("block").applyInArrow(questions, ASKED)


def build(contexts: np.ndarray, sizes: np.ndarray, symbols: np.ndarray, counts: np.ndarray, frequent: Frequent) -> dict[str, np.ndarray]:
    """Trie of two levels: first words, and after each the second words seen there with their chances.

    ``contexts`` may repeat; each has the next ``sizes`` of ``symbols`` and
    ``counts``. A first word seen n times keeps n ** 0.9 further counts for
    words never seen after it, about as fast as new followers turn up.
    """
    first = np.union1d(contexts, frequent.hashes)
    parent = np.repeat(np.searchsorted(first, contexts).astype(np.uint64), sizes)
    seen = np.flatnonzero(counts)
    keys = parent[seen] << np.uint64(32) | symbols[seen]
    order = np.argsort(keys)
    keys, n = keys[order], counts[seen][order].astype(np.int64)
    cuts = _runs(keys)[:-1]
    n = np.add.reduceat(n, cuts) if len(n) else n
    keys = keys[cuts] if len(keys) else keys
    parent = (keys >> np.uint64(32)).astype(np.int64)
    # A frequent word's followers are dealt over many tasks, so its count comes from outside.
    total = np.bincount(parent, n, len(first))
    total[np.searchsorted(first, frequent.hashes)] = frequent.counts
    kept = np.where(total > 0, total ** 0.9, 1)
    found = {"1.symbols": first, "1.unseen": trie.quantise(np.log10(kept / (total + kept))),
             "2.symbols": keys.astype(np.uint32), "2.chance": trie.quantise(np.log10(n / (total + kept)[parent]))}
    children = np.concatenate(([0], np.cumsum(np.bincount(parent, minlength=len(first)))))
    return found | {f"2.{k}": v for k, v in trie.encode_monotone(children).items()}


def answer(asked: DataFrame, frequent: Broadcast) -> DataFrame:
    """For each question the chance of its pairs (0: never seen) and, by first word, the weight of words never seen after it.

    Both are quantised log probabilities; a weight of 0 is one. Chances are stored one step up, to leave 0 free.
    """
    def answers(rows: pa.Table) -> pa.Table:
        read = lambda name, kind: [np.frombuffer(b, kind) for b in rows[name].to_pylist()]
        contexts, sizes = read("contexts", np.uint64), read("sizes", np.uint32)
        symbols, counts = read("symbols", np.uint32), read("counts", np.uint32)
        model = trie.mapped(build(*(np.concatenate(c) for c in (contexts, sizes, symbols, counts)), frequent.value))
        chances, unseen = [], []
        for context, size, symbol in zip(contexts, sizes, symbols):
            node = np.repeat(np.searchsorted(model["1.symbols"], context), size)
            child = trie.successors(model, 2, node, symbol)
            chance = np.zeros(len(symbol), np.uint16)
            chance[child >= 0] = np.minimum(model["2.chance"][child[child >= 0]], 65534) + 1
            chances.append(chance.tobytes())
            unseen.append(model["1.unseen"][node].tobytes())
        return pa.Table.from_arrays([rows["block"], rows["part"], pa.array(chances, pa.binary()), pa.array(unseen, pa.binary())],
                                    ["block", "part", "chances", "unseen"])

    return asked.groupBy("part").applyInArrow(answers, ANSWERED)


def read_answers(rows: pa.Table, pairs: Pairs) -> tuple[np.ndarray, np.ndarray]:
    """For each word of a block: whether what follows it was seen there, and the log10 of its chance or else of the unseen weight."""
    rows = rows.sort_by("part")
    chance, unseen = (np.frombuffer(b"".join(rows[c].to_pylist()), np.uint16).astype(float) for c in ("chances", "unseen"))
    value = np.where(chance > 0, chance - 1, unseen) * -trie.STEP
    return chance[pairs.inverse] > 0, value[pairs.inverse]
