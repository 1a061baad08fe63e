import random

import pytest
from pyspark.sql import functions as F

from tessera.llm import passages, repeats, substrings

SCHEMA = "doc_id long, text string, spans string"


def plain(rows, window, units):
    """Which units of each row lie in a window that also starts in a document with a smaller doc_id."""
    last = (1 << 63) - 1
    first = {}
    for doc_id, text, _ in rows:
        own = units(text)
        for i in range(len(own) - window + 1):
            w = tuple(own[i:i + window])
            first[w] = min(first.get(w, last), last if doc_id is None else doc_id)
    for doc_id, text, _ in rows:
        own = units(text)
        gone = [False] * len(own)
        for i in range(len(own) - window + 1):
            if first[tuple(own[i:i + window])] < (last if doc_id is None else doc_id):
                gone[i:i + window] = [True] * window
        yield doc_id, own, gone


def corpus(seed, unit):
    """Invented texts that share passages, with periodic stretches and odd rows."""
    rng = random.Random(seed)
    speak = lambda n: "".join(rng.choice(unit) for _ in range(n))
    shared = [speak(rng.randint(20, 200)) for _ in range(6)] + [unit[0] * 90, (unit[0] + unit[1]) * 60]
    texts = [None, "", unit[0], shared[0], shared[0]]
    for _ in range(30):
        part = rng.choice(shared)
        a, b = sorted(rng.randint(0, len(part)) for _ in range(2))
        texts.append(speak(rng.randint(0, 60)) + part[a:b] + speak(rng.randint(0, 9)) + rng.choice(shared))
    order = rng.sample(range(100), len(texts))
    rows = [(i, t, "clash") for i, t in zip(order, texts)]
    return rows + [rows[-1], (rows[-2][0], shared[1], "repeated id"), (None, shared[2], "no id"), (None, shared[2], "no id")]


@pytest.mark.parametrize("seed", range(3))
def test_passages_match_brute_force(spark, seed):
    rows = corpus(seed, ["a", "b", "é", "c "])
    found = passages.remove_passages(spark.createDataFrame(rows, SCHEMA), 30).collect()
    expected = []
    for doc_id, data, gone in plain(rows, 30, lambda t: (t or "").encode()):
        edges = [i for i in range(len(gone) + 1) if (i > 0 and gone[i - 1]) != (i < len(gone) and gone[i])]
        expected.append((doc_id, len(data), list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(data, gone) if not g)))
    assert sorted(((r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in found), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("seed", range(3))
def test_substrings_match_brute_force(spark, seed):
    rows = corpus(seed, ["oak ", "Elm\n", "fir\t ", "é "])
    found = substrings.remove_substrings(spark.createDataFrame(rows, SCHEMA), 12).collect()
    expected = [(doc_id, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
                for doc_id, words, gone in plain(rows, 12, lambda t: (t or "").split())]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_common_passage_travels_once(spark):
    """A line that fills many documents is sent by one document of each block, once."""
    line = "all rights reserved by the owners of this site "
    rows = spark.createDataFrame([(i, f"page {i} " + line * 40, "") for i in range(50)], SCHEMA).coalesce(1)
    found = repeats.contexts(repeats.keyed(rows), passages.byte_units(50))
    sent = found.filter("content is not null").groupBy("place").count().collect()
    assert len([r for r in sent if r["count"] > 8]) <= 1
    assert found.count() < 50 * 16
    assert {r.doc_id for r in passages.remove_passages(rows).collect() if r.spans} == set(range(1, 50))


def test_texts_with_equal_hashes_stay_apart(spark):
    """Two texts whose 64-bit digests collide, which is forced here, are no copies of each other."""
    rows = repeats.keyed(spark.createDataFrame([(1, "one text", ""), (2, "another", ""), (3, "one text", "")], SCHEMA)).withColumn("digest", F.lit(7).cast("long"))
    spans = repeats.repeated_spans(rows, substrings.word_units(12), substrings.earliest_windows)
    assert {r.key for r in spans.collect()} == {3}


def test_edges(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert passages.remove_passages(empty).count() == substrings.remove_substrings(empty).count() == 0
    long = spark.createDataFrame([(1, "word " * 50_000, ""), (2, "word " * 50_000, "")], SCHEMA)
    assert {r.doc_id: r.n_removed for r in substrings.remove_substrings(long).collect()} == {1: 0, 2: 50_000}
    assert {r.doc_id: len(r.kept) for r in passages.remove_passages(long).collect()} == {1: 250_000, 2: 0}


def test_cleaned_texts_take_one_python_step(spark):
    # Each step holds a Python process for every core. The second text shares half of its last character's bytes.
    start = "".join(map(chr, range(65, 91))) + "0123456789" * 3
    documents = spark.createDataFrame([(1, start + "é"), (2, "own " + start + "è"), (3, None), (4, start + "é")], "doc_id long, text string")
    cleaned = passages.without_passages(documents)
    assert dict(map(tuple, cleaned.collect())) == {1: start + "é", 2: "own ", 3: None, 4: ""}
    assert cleaned._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
