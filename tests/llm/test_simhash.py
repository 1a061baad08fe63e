import random

import pytest
import xxhash
from pyspark.sql import functions as F

from tessera.llm import simhash


def plain_fingerprint(text, size=3):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, bits):
    group = dict.fromkeys(prints)
    for start in sorted(group):
        if group[start] is None:
            todo = [start]
            while todo:
                a = todo.pop()
                if group[a] is None:
                    group[a] = start
                    todo += [b for b in group if group[b] is None and (a ^ b).bit_count() <= bits]
    return group


@pytest.mark.parametrize("bits", [2, 3])
def test_links_join_exactly_the_near_fingerprints(spark, bits):
    rng = random.Random(bits)
    prints = {0, (1 << 64) - 1}
    for _ in range(40):
        p = rng.getrandbits(64)
        for _ in range(6):
            prints.add(p)
            for b in rng.sample(range(64), rng.randint(1, 4)):
                p ^= 1 << b
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = simhash.near_links(spark.createDataFrame(signed, "fingerprint long"), bits).collect()
    pairs = [(r.a % (1 << 64), r.b % (1 << 64)) for r in links]
    assert all(0 < (a ^ b).bit_count() <= bits for a, b in pairs)
    group = {p: p for p in prints}

    def top(x):
        while group[x] != x:
            x = group[x]
        return x
    for a, b in pairs:
        low, high = sorted((top(a), top(b)))
        group[high] = low
    assert {p: top(p) for p in prints} == plain_components(prints, bits)


def test_documents_match_a_plain_version(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choice(["Oak", "elm", "É", "fir x", "yew"]) for _ in range(60)) for _ in range(5)]
    texts = [None, "", " \n ", "one", "One two", *base, *base[:2], *(b + " end" for b in base), "x " * 3000]
    rows = [(i * 3, t, "clash") for i, t in enumerate(texts)] + [(15, base[0], "clash")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
    assert len(found) == len(rows)
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    roots = plain_components(set(prints.values()), 3)
    smallest = {r: min(i for i in prints if roots[prints[i]] == r) for r in set(roots.values())}
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in found} == {
        i: (p, smallest[roots[p]]) for i, p in prints.items()}


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = simhash.near_duplicates(spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (None, "q r s t u")], schema))
    assert {(r.doc_id, r.component_id) for r in rows.collect()} == {(None, 4), (4, 4), (None, None)}


def test_shingle_hash_is_the_one_spark_computes(spark):
    row = spark.range(1).select(F.xxhash64(F.lit("one two")).alias("h"), simhash.simhash(F.lit("One  two")).alias("f")).first()
    assert row.h == row.f


def test_different_texts_with_one_id_are_both_kept(spark):
    texts = [" ".join(f"{name}{i}" for i in range(200)) for name in ("river", "engine")]
    rows = [(1, texts[0], "x"), (1, texts[1], "x"), (1, texts[1], "x"), (2, texts[0], "x"), (None, texts[0], "x")]
    found = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, text_hash string"))
    assert sorted(tuple(r) for r in found.filter("doc_id is not null").collect()) == sorted(rows[:2])
    assert found.filter("doc_id is null").count() == 1
