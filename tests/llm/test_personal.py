import hashlib
import random
import re
import time

import numpy as np
import pytest

from tessera.llm import personal

# Invented addresses and numbers; the card numbers only fit their check digit.
EMAILS = ["ann.roe@mail1.example.com", "b@c-d.example", "x_y+z@h.example.org"]
IPS = ["10.0.0.255", "192.0.2.7", "1.2.3.4"]
CARDS = ["4465758382889437", "4111 1111 1111 1111", "5500-0000-0000-0004"]
PHONES = ["+1 (663) 555-6869", "+44 20 7946 0000", "+1.202.555.0143"]


def plain(text):
    found = []
    for kind, pattern in enumerate([r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                                    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]):
        for m in re.finditer(pattern, text):
            digits = "".join(c for c in m[0] if c in "0123456789")
            right = [True, all(int(p) <= 255 for p in m[0].split(".")) if kind == 1 else True, 14 <= len(digits) <= 19 and check_digit(digits),
                     10 <= len(digits) <= 15][kind]
            if right:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def check_digit(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        v = int(d) * (1 + i % 2)
        total += v // 10 + v % 10
    return total % 10 == 0


def test_patterns_match_plain_expressions():
    rng = random.Random(3)
    pieces = EMAILS + IPS + CARDS + PHONES + list("@.+-()% \né") + ["0", "255", "256", "00255", "+1", "a", "@@", "a@b.c", "٣"]
    for _ in range(5000):
        text = "".join(rng.choice(pieces) + rng.choice(["", "", " "]) for _ in range(rng.randint(0, 9)))
        assert personal.pattern_spans(text) == plain(text), text


def readings(found, n, at=0):
    """Every way to cover tokens with candidates of one kind each and single tokens."""
    if at == n:
        yield []
        return
    yield from ([(None, at), *rest] for rest in readings(found, n, at + 1))
    for i, c in enumerate(found):
        if c.start == at:
            yield from ([(i, k), *rest] for k in range(4) if c.kinds[k] for rest in readings(found, n, c.end))


@pytest.mark.parametrize("text", [f"{PHONES[0]} {IPS[1]}", f"{CARDS[0]} {CARDS[1]}", f"a {EMAILS[1]} 1.2.3.4.5"])
def test_best_reading_and_probabilities_match_all_readings(text):
    rng = np.random.default_rng(1)
    model = personal.Model(rng.normal(size=(4, personal.FEATURES)), rng.normal(size=personal.OUTSIDE))
    tokens = personal.TOKEN.findall(text)
    found = [c for i in range(len(tokens)) for c in personal.candidates(tokens, i)]
    e = personal.example(text, [])
    scores, outside = model.scores(e.kinds, e.features), model.outside[e.tokens]
    ways = [*readings(found, len(tokens))]
    value = np.array([sum(outside[b] if a is None else scores[a, b] for a, b in way) for way in ways])
    edges = np.cumsum([0, *map(len, tokens)])
    best = ways[value.argmax()]
    for at_once in (512, 3):
        assert personal.best_spans(text, model, at_once) == [(edges[found[a].start], k, edges[found[a].end]) for a, k in best if a is not None]
    chance = np.exp(value - np.logaddexp.reduce(value))
    spans, alone = personal._expected(e, model)
    for i in range(len(found)):
        for k in range(4):
            assert spans[i, k] == pytest.approx(sum(p for p, way in zip(chance, ways) if (i, k) in way), abs=1e-9)
    assert alone[0] == pytest.approx(sum(p for p, way in zip(chance, ways) if (None, 0) in way))


def test_numbers_side_by_side_are_told_apart(spark):
    rng = random.Random(9)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))

    def card():
        return next(c for c in iter(lambda: "4" + digits(15), None) if check_digit(c))
    made = [lambda: f"{rng.choice('abcd')}.{digits(2)}@mail{digits(1)}.example.com", lambda: ".".join(str(rng.randrange(256)) for _ in range(4)), card,
            lambda: f"+1 ({digits(3)}) 555-{digits(4)}"]
    rows = [(i, f"some words {rng.choice(made)()} and {digits(rng.randint(1, 17))} or {digits(4)}-{digits(2)}-{digits(2)} too", "clash") for i in range(1500)]
    rows += [(None, None, None), (-1, "", ""), rows[0]]
    documents = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    model = personal.fit(documents)
    right = wrong = missed = 0
    for _ in range(300):
        kinds = [rng.randrange(4) for _ in range(3)]
        items = [made[k]() for k in kinds]
        text = "words " + " ".join(items) + " words"
        at, expected = 6, set()
        for kind, item in zip(kinds, items):
            expected.add((at, kind, at + len(item)))
            at += len(item) + 1
        base = personal.pattern_spans(text)
        spans = personal.all_spans(text, base, model)
        assert set(base) <= set(spans)
        right, wrong, missed = right + len(expected & set(spans)), wrong + len(set(spans) - expected), missed + len(expected - set(spans))
    assert right > 0.95 * (right + missed) and wrong < 0.05 * right
    found = documents.select("doc_id", personal.find_personal_data(spark, documents["text"], model).alias("f")).collect()
    assert len(found) == len(rows) and all(not r.f.spans for r in found if r.doc_id in (None, -1))


def test_report_of_the_stored_documents(spark, root):
    found = {r.doc_id: r for r in personal.document_personal_data(spark, root).collect()}
    documents = spark.read.parquet(f"{root}/documents.parquet").collect()
    assert len(found) == len(documents)
    for d in documents:
        spans, r = plain(d.text or ""), found[d.doc_id]
        written = [f"{personal.KINDS[k]}:{a}:{b}" for a, k, b in spans]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for _, k, _ in spans) for kind in range(4)]
        assert r.base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest() and set(written) <= set(r.spans.split(",")) | {""}


def test_no_model_without_finds_and_long_texts(spark):
    assert personal.fit(spark.createDataFrame([], "text string")) is None
    assert personal.fit(spark.createDataFrame([("no data 12",), (None,)], "text string")) is None
    model = personal.Model(np.zeros((4, personal.FEATURES)), np.zeros(personal.OUTSIDE))
    for text in ("a" * 500_000, "1" * 500_000, "@" * 500_000, "+1" + " " * 500_000, "1 22 " * 20_000):
        start = time.time()
        personal.all_spans(text, personal.pattern_spans(text), model)
        assert time.time() - start < 20
