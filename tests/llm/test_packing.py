import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import packing

SCHEMA = "doc_id long, text string, length string"


def check_places(rows, capacity):
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_pieces_are_whole_and_sequences_gapless(spark):
    rng = random.Random(1)
    texts = [None, "", "<|endoftext|> é\n\n x", "one  <|endoftext|><|endoftext|>\n two <|endoftext", "word " * 3000] + [
        "".join(rng.choice("ab cdé,1\n") for _ in range(rng.randint(1, 900))) for _ in range(60)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(4, texts[4], "clash"), (None, "no id", "clash")]
    path = packing.default_tokenizer()
    found = packing.pack_documents(spark.createDataFrame(rows, SCHEMA), path, 256).collect()
    plain = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text, _ in rows:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        first = len(ids) % 256 or 256
        cuts = [0, *range(min(first, len(ids)), len(ids) + 1, 256)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            expected[doc_id, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == expected
    used = check_places(found, 256)
    assert used <= -(-sum(r.length for r in found) // 256) + 1


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), packing.default_tokenizer()).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_evolution_keeps_items_and_beats_or_equals_best_fit(seed):
    rng = random.Random(seed)
    items = dict(Counter(rng.randint(15, 60) for _ in range(400)))
    start = packing.best_fit({}, items, sorted(items, reverse=True), 100)
    best = packing.evolve(items, [start], 100, seed, generations=30)[0]
    held = Counter()
    for pattern, count in best.items():
        assert sum(pattern) <= 100
        for length in pattern:
            held[length] += count
    assert held == items
    assert packing.fitness(best) <= packing.fitness(start)
