import random

import pytest

from tessera.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(words, factor):
    words = {w: n for w, n in words.items() if n >= 2}
    forms, rows = {}, []
    for w, n in words.items():
        found = sorted((x for x in words if near(w, x)), key=lambda x: (-words[x], x))
        forms[w] = found[0] if found and words[found[0]] >= factor * n else None
        rows.append([w, len(found)])
    for w, count in rows:
        root = w
        while forms[root]:
            root = forms[root]
        yield w, forms[w], root, words[w], count, words.get(forms[w])


@pytest.mark.parametrize("seed, letters, sizes", [(1, "ab", (1, 7)), (2, "aabcé", (3, 12)), (3, "ab一\U0001f600", (5, 10))])
def test_forms_match_all_pairs(spark, seed, letters, sizes):
    rng = random.Random(seed)
    words = {"".join(rng.choice(letters) for _ in range(rng.randint(*sizes))): rng.choice([1, 2, 3, 9, 30, 300, 4000]) for _ in range(400)}
    found = spelling.spelling_forms(spark.createDataFrame(list(words.items()), "word string, n long"), factor=3).collect()
    assert sorted(map(tuple, found)) == sorted(plain(words, 3))


def test_large_groups_use_several_lanes(spark):
    words = {f"pre{chr(97 + i // 20)}{chr(97 + i % 20)}xfix": 2 + i for i in range(400)}
    found = spelling.spelling_forms(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert sorted(map(tuple, found)) == sorted(plain(words, 10))


def test_words_of_other_lengths_and_letters_stay_apart(spark):
    # Made-up words: without their last parts they differ by one bit of a letter, and so do their lengths.
    words = {"ézyxxÉxzÉyzzxÉ": 2, "ézyxxÉyzÉyzzxxÉ": 30}
    found = spelling.spelling_forms(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert sorted(map(tuple, found)) == sorted(plain(words, 10))


def test_counts_of_odd_texts(spark):
    texts = [None, "", "Éclair-ÉCLAIRS éclairs,Eclairs x" + "longword " * 50_000, "naïveté×÷ ABCDEFG abcdefg", "ΑΒΓΔΕΖΗΘ abcdeſgh"]
    rows = [(i, t, "clash") for i, t in enumerate(texts + texts[3:4])]
    found = spelling.word_counts(spark.createDataFrame(rows, "doc_id long, text string, word string"))
    expected = {"éclairs": 1, "eclairs": 1, "Éclairs": 1, "xlongword": 1, "longword": 49_999, "naïveté×÷": 2, "abcdefg": 4}
    assert {r.word: r.n for r in found.collect()} == expected


def test_empty(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.spelling_forms(spelling.word_counts(empty)).count() == 0
    very_long = [("ab" * 2000, 5), ("ab" * 1999 + "a", 50), ("x" * 3000, 2), ("x" * 3001, 20)]
    found = spelling.spelling_forms(spark.createDataFrame(very_long, "word string, n long")).collect()
    assert {len(r.word): r.form and len(r.form) for r in found} == {4000: 3999, 3999: None, 3000: 3001, 3001: None}
