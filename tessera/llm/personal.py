"""Personal data in texts: e-mail addresses, IP addresses, card numbers and phone numbers.

Patterns find the plain cases. They read greedily, so numbers that stand side by
side become one match, which then fails its checks. A semi-Markov conditional
random field sorts these out: it scores whole spans (how many digits, which
separators, do the check digits fit, what stands next to them) and chooses the
boundaries and kinds of all spans of a stretch of text together. It learns
from the patterns' own finds, set side by side.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import corpus_table

KINDS = ["email", "ip", "card", "phone"]
EMAIL, IP, CARD, PHONE = range(4)
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])++")
INTERNATIONAL = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Neighbouring words, a space apart, that hold a digit or an at sign.
STRETCH = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?: [^\s0-9@]*+[0-9@]\S*+)*+")
TOKEN = re.compile(r"[0-9]+|[A-Za-z]+|.", re.DOTALL)
MAX_TOKENS = 20

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether a card number's check digit fits."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _octets(parts: list[str]) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts)


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find: (start, kind, end), sorted. Matches that fail a check are dropped and not tried again."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            found.append((start, EMAIL, free))
        at = text.find("@", free)
    found += [(m.start(), IP, m.end()) for m in ADDRESS.finditer(text) if _octets(m[0].split("."))]
    for m in DIGIT_GROUPS.finditer(text):
        if 14 <= m.end() - m.start() and 14 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append((m.start(), CARD, m.end()))
    found += [(m.start(), PHONE, m.end()) for m in INTERNATIONAL.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


# Sizes of the features' value ranges, in the order in which ``_features`` gives them.
RANGES = [21, 8, 2, 2, 2, 2, 2, 3, 3, 7, 7, 2, 8]
FEATURES = sum(RANGES)
OFFSETS = np.cumsum([0, *RANGES[:-1]])
OUTSIDE = 4


def _side(token: str | None) -> int:
    if token is None:
        return 0
    return 1 if token[0].isdecimal() else 2 if token[0].isalpha() else 3 + " .-".find(token) if token in " .-" else 6


def _features(tokens: list[str], i: int, j: int, digits: str, groups: list[str]) -> list[int]:
    span = "".join(tokens[i:j])
    card = 0 if len(digits) < 14 or len(digits) > 19 else 1 + luhn(digits)
    address = 0 if len(groups) != 4 or span != ".".join(groups) else 1 + _octets(groups)
    return [min(len(digits), 20), min(len(groups), 7), " " in span, "-" in span, "." in span, "(" in span, span[0] == "+", card, address,
            _side(tokens[i - 1] if i else None), _side(tokens[j] if j < len(tokens) else None), "@" in span, min(len(groups[-1]) if groups else 0, 7)]


class Candidate(NamedTuple):
    """Tokens ``start`` to ``end`` as a possible entity, with its possible kinds and features."""

    start: int
    end: int
    kinds: list[bool]
    features: list[int]


def _candidate(tokens: list[str], i: int, j: int, kinds: set[int], groups: list[str]) -> Candidate:
    return Candidate(i, j, [k in kinds for k in range(len(KINDS))], _features(tokens, i, j, "".join(groups), groups))


def candidates(tokens: list[str], i: int) -> Iterator[Candidate]:
    """Numbers that start at token ``i``, and the address around it if it is an at sign."""
    if "0" <= tokens[i][0] <= "9" or tokens[i] in "+(":
        groups, size = [], 0
        for j in range(i, min(len(tokens), i + MAX_TOKENS)):
            part = tokens[j]
            if "0" <= part[0] <= "9":
                groups.append(part)
                size += len(part)
                if size > 19:
                    break
                kinds = {PHONE} if 10 <= size <= 15 else set()
                if size >= 14 and luhn("".join(groups)):
                    kinds.add(CARD)
                if len(groups) == 4 and "".join(tokens[i:j + 1]) == ".".join(groups) and _octets(groups):
                    kinds.add(IP)
                if kinds:
                    yield _candidate(tokens, i, j + 1, kinds, groups)
            elif part not in " -.()" and j > i:
                break
    elif tokens[i] == "@":
        low, high = i, i + 1
        while low and i - low < MAX_TOKENS // 2 and tokens[low - 1][0] in LOCAL:
            low -= 1
        while high < len(tokens) and high - i < MAX_TOKENS // 2 and tokens[high][0] in LOCAL and tokens[high] not in "_%+":
            high += 1
        while tokens[high - 1] in ".-":
            high -= 1
        if low < i and "." in tokens[i + 1:high]:
            yield _candidate(tokens, low, high, {EMAIL}, [t[:20] for t in tokens[low:high] if "0" <= t[0] <= "9"])


def _token_kinds(tokens: list[str]) -> np.ndarray:
    return np.array([0 if "0" <= t[0] <= "9" else 1 if t[0].isalpha() else 2 if t == "@" else 3 for t in tokens])


class Model(NamedTuple):
    """Weights of the span features per kind, and of tokens outside of spans."""

    spans: np.ndarray
    outside: np.ndarray

    def scores(self, kinds: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Score of every candidate and kind; impossible kinds have minus infinity."""
        return np.where(kinds, self.spans[:, features].sum(axis=2).T, -np.inf)


def best_spans(text: str, model: Model, at_once: int = 512) -> list[Span]:
    """The spans of the best way to read a stretch of text: (start, kind, end).

    Scores are kept only for the candidates of ``at_once`` tokens, so a long table of numbers takes little memory.
    """
    tokens = TOKEN.findall(text)
    n = len(tokens)
    best, via = [0.0] + [-np.inf] * n, [None] * (n + 1)
    for block in range(0, n, at_once):
        own = range(block, min(n, block + at_once))
        found = [[*candidates(tokens, i)] for i in own]
        flat = [c for row in found for c in row]
        if flat:
            scores = model.scores(np.array([c.kinds for c in flat]), np.array([c.features for c in flat]) + OFFSETS)
            choice = zip(scores.max(axis=1).tolist(), scores.argmax(axis=1).tolist())
        outside = model.outside[_token_kinds(tokens[own.start:own.stop])].tolist()
        for i, row, alone in zip(own, found, outside):
            for c in row:
                score, kind = next(choice)
                if best[c.start] + score > best[c.end]:
                    best[c.end], via[c.end] = best[c.start] + score, (c.start, kind)
            if best[i] + alone >= best[i + 1]:
                best[i + 1], via[i + 1] = best[i] + alone, None
    edges = np.cumsum([0, *map(len, tokens)]).tolist()
    spans, at = [], n
    while at:
        if via[at]:
            start, kind = via[at]
            spans.append((edges[start], kind, edges[at]))
            at = start
        else:
            at -= 1
    return spans[::-1]


class Example(NamedTuple):
    """A stretch to learn from: its tokens' kinds, its candidates, and which of both are right."""

    tokens: np.ndarray
    bounds: np.ndarray
    kinds: np.ndarray
    features: np.ndarray
    spans: np.ndarray
    outside: np.ndarray


def example(text: str, spans: list[Span]) -> Example | None:
    """A stretch with known spans; None if one of them is no candidate."""
    tokens = TOKEN.findall(text)
    edges = np.cumsum([0, *map(len, tokens)]).tolist()
    found = [c for i in range(len(tokens)) for c in candidates(tokens, i)]
    place = {(edges[c.start], edges[c.end]): i for i, c in enumerate(found)}
    right, outside = np.zeros((len(found), len(KINDS))), np.ones(len(tokens))
    for start, kind, end in spans:
        if (start, end) not in place:
            return None
        right[place[start, end], kind] = 1
        outside[edges.index(start):edges.index(end)] = 0
    return Example(_token_kinds(tokens), np.array([c[:2] for c in found], int).reshape(-1, 2),
                   np.array([c.kinds for c in found], bool).reshape(-1, len(KINDS)),
                   np.array([c.features for c in found], int).reshape(-1, len(RANGES)) + OFFSETS, right, outside)


def _expected(s: Example, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Probability of every candidate and kind, and of every token to be outside, over all ways to read the stretch."""
    scores, outside = model.scores(s.kinds, s.features), model.outside[s.tokens]
    total, n = np.logaddexp.reduce(scores, axis=1), len(s.tokens)
    forward, backward = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
    forward[0] = backward[n] = 0
    for end in range(1, n + 1):
        own = s.bounds[:, 1] == end
        forward[end] = np.logaddexp.reduce(np.append(forward[s.bounds[own, 0]] + total[own], forward[end - 1] + outside[end - 1]))
    for start in range(n - 1, -1, -1):
        own = s.bounds[:, 0] == start
        backward[start] = np.logaddexp.reduce(np.append(backward[s.bounds[own, 1]] + total[own], backward[start + 1] + outside[start]))
    around = forward[s.bounds[:, 0]] + backward[s.bounds[:, 1]] - forward[n]
    return np.exp(scores + around[:, None]), np.exp(forward[:-1] + outside + backward[1:] - forward[n])


def train(examples: list[Example], rounds: int = 12, rate: float = 0.5, pull: float = 1e-3) -> Model:
    """Fit the weights to stretches with known spans by maximum likelihood, a step for each stretch."""
    model = Model(np.zeros((len(KINDS), FEATURES)), np.zeros(OUTSIDE))
    seen = [np.full_like(w, 1e-6) for w in model]
    for _ in range(rounds):
        for s in examples:
            spans, outside = _expected(s, model)
            slope = [-pull * w for w in model]
            for kind in range(len(KINDS)):
                np.add.at(slope[0][kind], s.features, (s.spans - spans)[:, kind, None])
            np.add.at(slope[1], s.tokens, s.outside - outside)
            for weights, change, past in zip(model, slope, seen):
                past += change ** 2
                weights += rate * change / np.sqrt(past)
    return model


def fit(documents: DataFrame, max_documents: int = 5000, max_samples: int = 1500, examples: int = 500) -> Model | None:
    """Learn from the patterns' finds in about ``max_documents`` texts, drawn at random with a fixed seed.

    At most ``max_samples`` finds and other words with digits reach the driver. They are
    set side by side at random, which gives stretches with known spans. Without any find there is no model.
    """
    def samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, texts = [], []
            for text in filter(None, batch.column(0).to_pylist()):
                spans = pattern_spans(text)
                kinds += [k for _, k, _ in spans]
                texts += [text[a:b] for a, _, b in spans]
                for m in STRETCH.finditer(text):
                    words = [w for w in m[0].split(" ") if len(w) <= 40 and not pattern_spans(w)]
                    # Parts of a find, such as a phone number's last group, are no words of their own.
                    if not any(a < m.end() and b > m.start() for a, _, b in spans):
                        kinds += [-1] * len(words)
                        texts += words
            yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.int32()), pa.array(texts, pa.string())], ["kind", "text"])

    count = documents.count()
    drawn = documents.select("text").where(F.rand(7) < max_documents / max(count, 1))
    found = drawn.mapInArrow(samples, "kind int, text string").where("length(text) <= 60").distinct() \
        .orderBy(F.xxhash64("kind", "text"), "kind", "text").limit(max_samples).collect()
    pools = [[r.text for r in found if r.kind == kind] for kind in range(-1, len(KINDS))]
    if not any(pools[1:]):
        return None
    rng, made = random.Random(7), []
    used = [kind for kind, pool in enumerate(pools, -1) if pool]
    for _ in range(examples):
        text, spans = "", []
        for _ in range(rng.randint(1, 3)):
            kind = rng.choice([-1, *used])
            # Every other stretch without a find is a row of short numbers, as tables have them.
            numbers = " ".join(str(rng.randrange(10 ** rng.randint(1, 5))) for _ in range(rng.randint(1, 8)))
            item = rng.choice(pools[kind + 1]) if kind in used and (kind >= 0 or rng.random() < 0.5) else numbers
            text += " " * bool(text)
            if kind >= 0:
                spans.append((len(text), kind, len(text) + len(item)))
            text += item
        made.append(example(text, spans))
    return train([e for e in made if e])


def all_spans(text: str, base: list[Span], model: Model | None) -> list[Span]:
    """The patterns' spans and those that the model adds beside them."""
    if model is None:
        return base
    taken = []
    for start, _, end in base:
        if taken and start < taken[-1][1]:
            taken[-1][1] = max(end, taken[-1][1])
        else:
            taken.append([start, end])
    added, i = [], 0
    for m in STRETCH.finditer(text):
        for start, kind, end in best_spans(m[0], model):
            start, end = start + m.start(), end + m.start()
            while i < len(taken) and taken[i][1] <= start:
                i += 1
            if i == len(taken) or end <= taken[i][0]:
                added.append((start, kind, end))
    return sorted(base + added)


def find_personal_data(spark: SparkSession, text: Column, model: Model | None) -> Column:
    """Struct of each text's personal data: ``base`` (found by patterns) and ``spans`` (all), as arrays of kind, start and end.

    Places count code points, the end is exclusive. Spans are sorted by start, then in
    the order of ``KINDS``. A text that is NULL or empty has none.
    """
    shared = spark.sparkContext.broadcast(model)

    def of_batch(texts: pa.Array) -> pa.Array:
        base, spans = [], []
        for text in texts:
            text = text.as_py() or ""
            own = pattern_spans(text)
            base.append(own)
            spans.append(all_spans(text, own, shared.value))
        return pa.StructArray.from_arrays([_listed(base), _listed(spans)], ["base", "spans"])

    def _listed(rows: list[list[Span]]) -> pa.Array:
        flat = [span for row in rows for span in row]
        columns = [pa.array([KINDS[k] for _, k, _ in flat], pa.string()), pa.array([a for a, _, _ in flat], pa.int64()),
                   pa.array([b for _, _, b in flat], pa.int64())]
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()),
                                        pa.StructArray.from_arrays(columns, ["kind", "start", "end"]))

    of_batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    spans = "array<struct<kind: string, start: long, end: long>>"
    return F.arrow_udf(of_batch, f"base {spans}, spans {spans}")(text)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Per document how many spans of each kind the patterns find, a digest of these, and all spans as text."""
    documents = corpus_table(spark, root, "documents")
    found = documents.select("doc_id", find_personal_data(spark, F.col("text"), fit(documents)).alias("found"))
    written = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("found.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[number(kind) for kind in KINDS], F.sha2(written("found.base"), 256).alias("base_sha256"), written("found.spans").alias("spans"))
