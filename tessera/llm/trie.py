"""A compact trie of byte n-grams with smoothed probabilities.

A node is an n-gram; its children are the symbols seen after it. Each level
keeps one byte per node for the symbol, 16-bit quantised log probabilities, and
the children's positions: a monotone sequence, stored in Elias-Fano form as a
bit vector with a zero for every child and a one at the end of each node's
children. All levels lie in one block of bytes that can be memory-mapped.
"""

from __future__ import annotations

import tempfile

import numpy as np

STEP = 1 / 4096
HINT = 64


def encode_monotone(values: np.ndarray) -> dict[str, np.ndarray]:
    """Bit vector of a rising sequence: bit ``values[i] + i`` is set, with a rank for each 64-bit word."""
    places = values.astype(np.int64) + np.arange(len(values))
    bits = np.zeros((int(places[-1]) // 64 + 2) * 64, np.uint8)
    bits[places] = 1
    words = np.packbits(bits, bitorder="little").view(np.uint64)
    ranks = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))
    hints = places[::HINT] // 64
    return {"words": words, "ranks": ranks.astype(np.uint32), "hints": hints.astype(np.uint32)}


def read_monotone(code: dict[str, np.ndarray], index: np.ndarray) -> np.ndarray:
    """The values at ``index``: each is found as the place of a set bit."""
    words, ranks = code["words"], code["ranks"]
    at = code["hints"][index // HINT].astype(np.int64)
    late = np.flatnonzero(ranks[at + 1] <= index)
    while len(late):
        at[late] += 1
        late = late[ranks[at[late] + 1] <= index[late]]
    word, left = words[at], (index - ranks[at]).astype(np.uint64)
    place = np.zeros(len(index), np.uint64)
    for width in (32, 16, 8, 4, 2, 1):
        low = np.bitwise_count(word & np.uint64((1 << width) - 1)).astype(np.uint64)
        beyond = left >= low
        left -= np.where(beyond, low, np.uint64(0))
        shift = np.where(beyond, np.uint64(width), np.uint64(0))
        word >>= shift
        place += shift
    return at * 64 + place.astype(np.int64) - index


def quantise(log10: np.ndarray) -> np.ndarray:
    """Log probabilities down to -16 as 16-bit steps."""
    return np.minimum(np.round(-log10 / STEP), 65535).astype(np.uint16)


def build(grams: np.ndarray, counts: np.ndarray, order: int) -> dict[str, np.ndarray]:
    """Trie of the byte strings ``grams`` (first symbol in the highest byte used, length in the top byte).

    Probabilities are Witten-Bell smoothed: a context's unseen symbols share the
    weight of its number of different symbols, and are told apart by the next
    shorter context, down to equal odds for all bytes.
    """
    trie: dict[str, np.ndarray] = {}
    sizes = grams >> np.uint64(56)
    mask = np.uint64((1 << 56) - 1)
    above, lower = np.zeros(1, np.uint64), {}
    for level in range(1, order + 1):
        own = np.flatnonzero(sizes == level)
        own = own[np.argsort(grams[own])]
        keys, n = grams[own] & mask, counts[own].astype(float)
        parent = np.minimum(np.searchsorted(above, keys >> np.uint64(8)), len(above) - 1)
        there = above[parent] == keys >> np.uint64(8) if len(above) else np.zeros(len(keys), bool)
        keys, n, parent = keys[there], n[there], parent[there]
        total = np.bincount(parent, n, len(above))
        kinds = np.bincount(parent, minlength=len(above))
        unseen = np.where(kinds > 0, kinds / np.maximum(total + kinds, 1), 1.0)
        if level == 1:
            shorter = np.full(len(keys), 1 / 256)
        else:
            # The same symbol after the context without its first byte.
            tail = keys & np.uint64((1 << 8 * (level - 1)) - 1)
            shorter = _probability(lower, tail, level - 1)
        chance = n / (total + kinds)[parent] + unseen[parent] * shorter
        lower[level] = keys, chance, above, unseen
        trie |= {f"{level}.symbols": (keys & np.uint64(255)).astype(np.uint8), f"{level}.chance": quantise(np.log10(chance)),
                 f"{level}.unseen": quantise(np.log10(unseen))}
        trie |= {f"{level}.{k}": v for k, v in encode_monotone(np.concatenate(([0], np.cumsum(kinds)))).items()}
        above = keys
    return trie


def _probability(lower: dict, keys: np.ndarray, level: int) -> np.ndarray:
    """Smoothed probability of the last symbol of each key at a level already built."""
    if level == 0:
        return np.full(len(keys), 1 / 256)
    known, chance, contexts, unseen = lower[level]
    out = np.zeros(len(keys))
    at = np.minimum(np.searchsorted(known, keys), max(0, len(known) - 1))
    seen = known[at] == keys if len(known) else np.zeros(len(keys), bool)
    out[seen] = chance[at[seen]]
    rest = ~seen
    if rest.any():
        context = keys[rest] >> np.uint64(8)
        place = np.minimum(np.searchsorted(contexts, context), max(0, len(contexts) - 1))
        weight = np.where(contexts[place] == context, unseen[place], 1.0) if len(contexts) else 1.0
        out[rest] = weight * _probability(lower, keys[rest] & np.uint64((1 << 8 * (level - 1)) - 1), level - 1)
    return out


def mapped(trie: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The same trie over a memory-mapped file, which vanishes with the last use of it."""
    with tempfile.TemporaryFile() as file:
        places = {}
        for name, part in trie.items():
            file.write(b"\0" * (-file.tell() % 8))
            places[name] = file.tell()
            file.write(part.tobytes())
        file.write(b"\0")
        file.flush()
        whole = np.memmap(file, np.uint8, "r")
    return {name: np.ndarray(part.shape, part.dtype, whole, places[name]) for name, part in trie.items()}


def successors(trie: dict[str, np.ndarray], level: int, node: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    """Node of ``symbol`` among the children of each node, or -1: the successor of the symbol in their range."""
    symbols = trie[f"{level}.symbols"]
    code = {k: trie[f"{level}.{k}"] for k in ("words", "ranks", "hints")}
    low, end = read_monotone(code, node), read_monotone(code, node + 1)
    high = end.copy()
    while True:
        open_ = np.flatnonzero(low < high)
        if not len(open_):
            break
        middle = (low[open_] + high[open_]) // 2
        right = symbols[middle] < symbol[open_]
        low[open_[right]] = middle[right] + 1
        high[open_[~right]] = middle[~right]
    inside = np.flatnonzero(low < end)
    found = np.full(len(node), -1)
    hit = inside[symbols[low[inside]] == symbol[inside]]
    found[hit] = low[hit]
    return found


def score(trie: dict[str, np.ndarray], data: np.ndarray, starts: np.ndarray, ends: np.ndarray, order: int) -> np.ndarray:
    """Log10 probability of each span of ``data``, read from an empty context; spans advance together."""
    total = np.zeros(len(starts))
    by_length = np.argsort(starts - ends, kind="stable")
    starts, lengths = starts[by_length], (ends - starts)[by_length]
    # contexts[k]: node of the last k symbols, or -1.
    contexts = np.full((order, len(starts)), -1)
    contexts[0] = 0
    for step in range(int(lengths[0]) if len(lengths) else 0):
        live = int(np.searchsorted(-lengths, -step, "left"))
        symbol = data[starts[:live] + step]
        chance = np.full(live, -np.log10(256))
        following = np.full((order, live), -1)
        following[0] = 0
        for level in range(1, min(order, step + 1) + 1):
            known = np.flatnonzero(contexts[level - 1, :live] >= 0)
            node = contexts[level - 1, known]
            child = successors(trie, level, node, symbol[known])
            seen = child >= 0
            chance[known] -= trie[f"{level}.unseen"][node] * STEP
            chance[known[seen]] = trie[f"{level}.chance"][child[seen]] * -STEP
            if level < order:
                following[level, known] = child
        contexts[:, :live] = following
        total[by_length[:live]] += chance
    return total
