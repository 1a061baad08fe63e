import hashlib
import random

import pyarrow as pa

from tessera.llm import minhash

SCHEMA = "doc_id long, text string, fingerprint string"


def likeness(a, b):
    return sum(a[i:i + 4] == b[i:i + 4] for i in range(0, len(a), 4)) / (len(a) // 4)


def test_signatures_estimate_jaccard():
    words = [str(i) for i in range(3000)]
    first, second = words[:2000], words[1000:]
    a, b = minhash.signatures(pa.array([" ".join(first), " ".join(second)]))
    assert abs((a == b).mean() - 996 / 2996) < 0.13


def test_edited_copies(spark, monkeypatch):
    rng = random.Random(2)
    texts = [None, "", "é" * 7, "one two", "x " * 20000] + [
        " ".join(rng.choice("abcdefgh") * 3 for _ in range(rng.randint(1, 60))) for _ in range(40)]
    rows = [(i * 7 - 30, t, "clash") for i, t in enumerate(texts)] + [(None, "no id", "clash")]
    docs = spark.createDataFrame(rows, SCHEMA)
    original = minhash._with_next
    for per_block in (5, 2000):
        monkeypatch.setattr(minhash, "_with_next", lambda d: original(d, per_block))
        found = {r.doc_id: r for r in minhash.edited_fingerprints(docs).collect()}
        assert len(found) == len(rows)
        ordered = [rows[-1], *rows[:-1]]
        for (doc_id, text, _), (after, follower, _) in zip(ordered, [*ordered[1:], ordered[0]]):
            text, r = text or "", found[doc_id]
            half = len(text) // 2
            edited = text[:len(text) - half] + (follower or "")[:half]
            assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
            assert r.near_edited == likeness(r.fingerprint, r.edited_fingerprint)
            assert r.near_next == likeness(r.fingerprint, found[after].fingerprint)
            assert text != edited or r.near_edited == 1


def test_edges(spark):
    assert minhash.edited_fingerprints(spark.createDataFrame([], SCHEMA)).count() == 0
    row, = minhash.edited_fingerprints(spark.createDataFrame([(1, "a b", "")], SCHEMA)).collect()
    assert row.near_next == 1
    assert minhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_near_duplicates(spark):
    rng = random.Random(4)
    base = [[rng.choice("abcdefghijklmnop") * 3 for _ in range(300)] for _ in range(4)]
    rows = [(10 + i, " ".join(b), "x") for i, b in enumerate(base)]
    rows += [(20 + i, " ".join([*b, "end"]), "x") for i, b in enumerate(base)] + [(5, None, "x"), (6, "", "x"), rows[0]]
    found = {(r.doc_id, r.component_id) for r in minhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {(10 + i, 10 + i) for i in range(4)} | {(20 + i, 10 + i) for i in range(4)} | {(5, 5), (6, 5)}


def test_alike_texts_among_shared_boilerplate(spark, monkeypatch):
    rng = random.Random(5)
    words = lambda n: [str(rng.randrange(10 ** 9)) for _ in range(n)]
    shared, rows = words(760), []
    for i in range(60):
        own = shared + words(40)
        rows += [(2 * i, " ".join(own + words(88)), "x"), (2 * i + 1, " ".join(own + words(88)), "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    for per_block in (7, 400):
        monkeypatch.setattr(minhash, "PER_BLOCK", per_block)
        found = {(r.doc_id, r.component_id) for r in minhash.near_duplicates(docs).collect()}
        assert found == {(i, i - i % 2) for i in range(120)}
