import functools
import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import scoring, trie
from tests_corpus import invented_language

SCHEMA = "doc_id long, text string, n_tokens string"


def test_monotone_sequences():
    rng = np.random.default_rng(1)
    for high in (1, 5, 400):
        values = np.cumsum(rng.integers(0, high, 3000))
        code = trie.encode_monotone(values)
        assert (trie.read_monotone(code, np.arange(3000)) == values).all()


def grams_of(words, order):
    found = Counter()
    for w in words:
        w += b" "
        for i in range(len(w)):
            for size in range(1, min(order, i + 1) + 1):
                found[w[i - size + 1:i + 1]] += 1
    return found


def plain_chance(found, context, symbol):
    """Witten-Bell probability straight from the counts."""
    shorter = plain_chance(found, context[1:], symbol) if context else 1 / 256
    after = {g: n for g, n in found.items() if len(g) == len(context) + 1 and g[:-1] == context}
    total, kinds = sum(after.values()), len(after)
    return (after.get(context + symbol, 0) + kinds * shorter) / (total + kinds) if kinds else shorter


def test_trie_matches_plain_probabilities():
    rng = random.Random(3)
    words = ["".join(rng.choice("abcé") for _ in range(rng.randint(1, 7))).encode() for _ in range(60)]
    order = 4
    found = grams_of(words, order)
    keys = np.array([int.from_bytes(g, "big") | len(g) << 56 for g in found], np.uint64)
    model = trie.mapped(trie.build(keys, np.array(list(found.values())), order))
    tried = [b"abca ", b" ", b"zz ", "caéb ".encode(), b"aaaaaaaaaaaa "]
    ends = np.cumsum([len(t) for t in tried])
    scores = trie.score(model, np.frombuffer(b"".join(tried), np.uint8), ends - [len(t) for t in tried], ends, order)
    for word, score in zip(tried, scores):
        plain = sum(math.log10(plain_chance(found, word[max(0, i - order + 1):i], word[i:i + 1])) for i in range(len(word)))
        assert abs(plain - score) < 0.01 * len(word)


def test_spelling_probabilities_sum_to_one():
    found = grams_of([b"ab", b"ba", b"abb"], 3)
    for context in (b"", b"a", b"ab", b"q"):
        assert abs(sum(plain_chance(found, context, bytes([b])) for b in range(256)) - 1) < 1e-9


def test_base_scores_and_held_out_texts(spark):
    rng = random.Random(6)
    speak = invented_language(rng)
    texts = [None, "", "New\tWORD É", speak(5000)] + [speak(rng.randint(1, 80)) for _ in range(150)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(4, texts[4], "clash"), (None, "no id", "clash")]
    for frequent in (10, 100_000):
        found = scoring.score_documents(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") % 10 != 0,
                                        frequent_words=frequent).collect()
        assert len(found) == len(rows)
        split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
        counts = Counter(w for i, t, _ in rows if i is not None and i % 10 for w in split(t))
        total, kinds = sum(counts.values()), len(counts)
        by_id = {i: t for i, t, _ in rows}
        for r in found:
            tokens = split(by_id[r.doc_id])
            base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (kinds + 1))) for t in tokens)
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
            assert math.isclose(r.base_score, base, rel_tol=1e-9)
            assert -4 * (len((by_id[r.doc_id] or "").encode()) + 2) < r.score < 0


def test_held_out_texts_score_above_word_frequencies(spark):
    rng = random.Random(8)
    speak = invented_language(rng)
    sentences = [speak(rng.randint(8, 20)) for _ in range(300)]
    rows = [(i, " ".join([speak(10), *rng.sample(sentences, 6)]), "x") for i in range(400)]
    found = scoring.score_documents(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") % 10 != 0).collect()
    held_out = [r for r in found if r.doc_id % 10 == 0]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def plain_model(texts):
    """Log10 probability of a text, straight from the word pairs of ``texts``."""
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    seen = Counter(w for t in texts for w in split(t))
    pairs = Counter(p for t in texts for w in [split(t)] for p in zip(w, [*w[1:], None]))
    words, once, spelled = sum(seen.values()), sum(n == 1 for n in seen.values()), grams_of([w.encode() for w in seen], scoring.ORDER)
    new, stop = (once + 1) / (words + 2), (len(texts) + 1) / (words + len(texts) + 2)

    @functools.cache
    def alone(word):
        if word is None:
            return stop
        data = word.encode() + b" "
        spelling = math.prod(plain_chance(spelled, data[max(0, i - scoring.ORDER + 1):i], data[i:i + 1]) for i in range(len(data)))
        return (1 - stop) * ((1 - new) * seen[word] / max(1, words) + new * spelling)

    def chance(before, word):
        n = seen[before] if before else 0
        kept = n ** 0.9
        if n and pairs[before, word]:
            return pairs[before, word] / (n + kept)
        return alone(word) * (kept / (n + kept) if n else 1)

    def score(text):
        tokens = [*split(text), None]
        return sum(math.log10(chance(before, word)) for before, word in zip([None, *tokens], tokens))
    return chance, score


def test_scores_match_a_plain_model(spark):
    rng = random.Random(5)
    speak = invented_language(rng)
    sentences = [speak(9) for _ in range(12)]
    # One word makes up a third of all, so its followers are dealt over many parts.
    texts = [" ".join(f"The {w}" if rng.random() < 0.5 else w for w in " ".join(rng.sample(sentences, 3)).split()) for _ in range(40)]
    texts += [None, "", "the", "the the the the", texts[0], texts[0], speak(30), "É ñandú"]
    rows = [(i % 45, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    _, plain = plain_model([t for i, t, _ in rows if i % 4])
    expected = sorted((i, plain(t)) for i, t, _ in rows)
    for sizes in ({}, {"block_bytes": 700, "part_tokens": 60, "frequent_words": 5}):
        found = sorted((r.doc_id, r.score) for r in scoring.score_documents(docs, F.col("doc_id") % 4 != 0, **sizes).collect())
        assert [i for i, _ in found] == [i for i, _ in expected]
        assert np.allclose([s for _, s in found], [s for _, s in expected], rtol=1e-3, atol=1e-3)


def test_chances_of_the_next_word_add_up_to_one_at_most():
    speak = invented_language(random.Random(5))
    texts = [speak(12) for _ in range(30)]
    chance, _ = plain_model(texts)
    words = sorted({w for t in texts for w in t.split()})
    for before in [None, "unseen", *words[:50]]:
        assert 0.5 < sum(chance(before, w) for w in [*words, None]) <= 1


def test_most_frequent_rows(spark):
    rows = spark.range(5000).selectExpr("id % 1000 + 1 as n")
    for limit in (0, 4, 50, 5000, 9999):
        found = [r.n for r in scoring.most_frequent(rows, limit).collect()]
        assert len(found) <= limit and len(found) >= 0.9 * min(limit, 5000) - 60
        assert not found or sorted(found) == sorted(n for n in [*range(1, 1001)] * 5 if n >= min(found))


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", "x")], SCHEMA)
    assert scoring.score_documents(docs.limit(0), F.lit(True)).count() == 0
    row = scoring.score_documents(docs, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and math.isfinite(row.score)
