import random
import re

import pytest

from tessera.llm import contamination

DOCS = "doc_id long, text string, n_words string"
ITEMS = "item_id long, text string"


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)


def plain(docs, items, window):
    for doc_id, text, _ in docs:
        own, hit, named = words(text), set(), set()
        for item, sought in items:
            sought = words(sought)
            size = min(window, len(sought))
            runs = {tuple(sought[i:i + size]) for i in range(len(sought) - size + 1)} if sought else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in runs:
                    hit |= set(range(i, i + size))
                    named |= {str(item)} if item is not None else set()
        yield doc_id, len(own), len(hit), sorted(named)


@pytest.mark.parametrize("seed", range(2))
def test_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    vocabulary = ["Oak", "elm", "fir", "É", "yew7", "ash"]
    speak = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", ",", "!\n"]) for _ in range(n))
    items = [(i, speak(rng.randint(5, 40))) for i in range(8)] + [(8, speak(3)), (8, "lone"), (None, speak(20)), (9, None), (10, "--")]
    docs = [(1, None, "x"), (2, "", "x"), (3, "...", "x"), (4, "a Lone word", "x"), (None, items[0][1], "x"), (None, "zz", "x")]
    for i in range(5, 25):
        part = words(rng.choice(items)[1])
        cut = rng.randint(0, len(part))
        docs.append((i, " ".join([speak(rng.randint(0, 30)), *part[cut // 2:], speak(rng.randint(0, 9))]), "x"))
    docs += [docs[-1], (24, "another text under a repeated id", "x")]
    found = contamination.contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), 7)
    key = lambda r: (str(r[0]), *map(str, r[1:]))
    assert sorted(map(tuple, found.drop("text_hash").collect()), key=key) == sorted(plain(docs, items, 7), key=key)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b c", "x")], DOCS), spark.createDataFrame([(1, "a b c")], ITEMS)
    assert contamination.contamination(docs.limit(0), items).count() == 0
    assert [tuple(r) for r in contamination.contamination(docs, items.limit(0)).drop("text_hash").collect()] == [(1, 3, 0, [])]


def test_main_path_has_no_python(spark):
    found = contamination.contamination(spark.createDataFrame([(1, "a", "x")], DOCS).limit(1), spark.createDataFrame([(1, "a")], ITEMS))
    plan = found._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
