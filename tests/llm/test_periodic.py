import hashlib
import random

import pytest

from tessera.llm import periodic


def plain(words, min_words, min_repeats):
    """Runs of every period, those left out that also have a smaller one."""
    runs = []
    for q in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            own = words[start:end]
            if end - start >= max(min_words, min_repeats * q) and not any(own[p:] == own[:-p] for p in range(1, q)):
                runs.append((start, end - start, q))
            start = end - q + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    return [w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs)]


def texts(rng):
    yield from (None, "", " \t\n", "a", "a " * 23, "a " * 24, "\va b\f" * 400)
    for _ in range(60):
        words = []
        for _ in range(rng.randint(1, 5)):
            piece = [rng.choice("ab é cc d".split() if rng.random() < 0.5 else [str(i) for i in range(40)]) for _ in range(rng.randint(1, 15))]
            words += piece * rng.randint(1, 7) + piece[:rng.randint(0, len(piece))]
        yield "".join(w + rng.choice([" ", "  ", "\n"]) for w in words)


@pytest.mark.parametrize("seed, min_words, min_repeats", [(1, 24, 3), (2, 6, 3), (3, 10, 4)])
def test_runs_match_every_lag(spark, seed, min_words, min_repeats):
    rows = [(i, t, "clash") for i, t in enumerate(texts(random.Random(seed)))]
    rows.append(rows[-1])
    found = periodic.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string"), min_words, min_repeats).collect()
    expected = []
    for i, text, _ in rows:
        words = (text or "").split()
        runs = plain(words, min_words, min_repeats)
        expected.append((i, runs, " ".join(collapsed(words, runs))))
    assert sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found) == sorted(expected)
    assert any(len(e[1]) > 1 for e in expected)


def test_report_names_the_run_with_most_periods(spark):
    lines = ["x " + "a b " * 15 + "c " + "d " * 30 + "e f g " * 10, "one two", None, "long text " * 100_000]
    found = periodic.run_report(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).orderBy("doc_id").collect()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(found[0])[1:] == (3, 32, 30, 1, 30_000, sha("1,30,2\n32,30,1\n62,30,3\n"), sha("x a b c d e f g"))
    assert tuple(found[1])[1:] == (0, None, None, None, None, sha(""), sha("one two"))
    assert tuple(found[2])[1:] == (0, None, None, None, None, sha(""), sha(""))
    assert tuple(found[3])[1:6] == (1, 0, 200_000, 2, 100_000_000) and found[3].collapsed_sha256 == sha("long text")
    with pytest.raises(ValueError):
        periodic.collapse_runs(spark.createDataFrame([], "doc_id long, text string"), min_repeats=2)
    assert periodic.run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
