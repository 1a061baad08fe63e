"""Price index, owners, film estimates, majorities and break-even rates against plain versions on small rows."""

import datetime as dt
import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from tessera.plans import costs, film_estimates, owners, pairwise, surveillance, valuation
from tessera.sources.schemas import BALLOT_OPTIONS, TABLES


def table(spark, name, rows):
    return spark.createDataFrame([[r.get(c) for c in TABLES[name].names] for r in rows], TABLES[name])


def test_price_index_is_the_least_squares_one(spark, monkeypatch):
    rng = random.Random(5)
    quarters = [dt.datetime(2013 + q // 4, 3 * (q % 4) + 1, 9) for q in range(7)]
    # Parcels above 20 only sell in the last two quarters, which nothing links to the others.
    sold = [(p, rng.choice(quarters[5:] if p > 20 else quarters[:5]), rng.uniform(1, 9)) for p in range(28) for _ in range(4)]
    sold += [(99, quarters[0], 0.0), (99, quarters[1], math.inf), (99, quarters[1], math.nan), (99, quarters[2], None)]
    rows = [{"unique_id": i, "parcel_id": str(p), "sale_date": d, "sale_price": v, "legal_reference": str(i % len(sold))}
            for i, (p, d, v) in enumerate(sold + sold[:9])]

    def index(factor):
        changed = [{**r, "sale_price": r["sale_price"] and r["sale_price"] * (factor if r["parcel_id"] == "3" else 1)} for r in rows]
        monkeypatch.setattr(valuation, "sales", lambda *_: table(spark, "property_sales", changed))
        return [tuple(r) for r in valuation.parcel_price_index(spark, "").orderBy("quarter_start").collect()]

    used = [s for s in sold if s[2] and math.isfinite(s[2])]
    design = np.zeros((len(used), 28 + 7))
    for i, (p, d, _) in enumerate(used):
        design[i, p] = design[i, 28 + quarters.index(d)] = 1
    level = np.linalg.lstsq(design, np.log([s[2] for s in used]), rcond=None)[0][28:]
    found = index(1.0)
    assert [r[1] for r in found] == [sum(s[1] == q for s in used) for q in quarters]
    assert [r[2] for r in found[:5]] == pytest.approx((100 * np.exp(level - level[0]))[:5].tolist())
    assert [r[2] for r in found[5:]] == [None, None]
    assert [r[2] for r in index(7.0)[:5]] == pytest.approx([r[2] for r in found[:5]])
    monkeypatch.setattr(valuation, "sales", lambda *_: table(spark, "property_sales", []))
    assert valuation.parcel_price_index(spark, "").count() == valuation.assessment_ratio_study(spark, "").count() == 0


def one_slip(a, b):
    """Whether one character added, left out or replaced, or two neighbours swapped, turns a into b, without digits."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) == 1:
        return any(b[:i] + b[i + 1:] == a and not b[i].isdecimal() for i in range(len(b)))
    other = [i for i in range(len(a)) if a[i] != b[i]] if len(a) == len(b) else []
    changed = "".join(a[i] + b[i] for i in other)
    swapped = len(other) == 2 and other[1] == other[0] + 1 and changed == changed[::-1]
    return bool(other) and (len(other) == 1 or swapped) and not any(c.isdecimal() for c in changed)


def test_owners_match_all_pairs(spark, monkeypatch):
    rng = random.Random(2)
    names = ["ROE, ANN & BO", "Roe, Bo & Ann", "O'DELL, ANN", "ODELL, ANN", "LOT 1", "LOT 2", "LOT 12", "LOT", "--", " ", "", None, "É", "E", "ÉA"]
    for base in ("MARLOWE, KIRA", "ST JOHN, A", "UNIT 7 LLC"):
        for _ in range(25):
            i = rng.randrange(len(base))
            names.append(rng.choice([base[:i] + base[i + 1:], base[:i] + rng.choice("AB7 ") + base[i:], base[:i] + rng.choice("XY8,") + base[i + 1:],
                                     base[:i] + base[i:i + 2][::-1] + base[i + 2:]]))
    rows = [{"owner_name": n} for n in names + names[::3]]
    monkeypatch.setattr(owners, "sales", lambda *_: table(spark, "property_sales", rows))
    found = {r.owner_name: tuple(r)[1:] for r in owners.owner_name_spellings(spark, "").collect()}

    count = {n: sum(r["owner_name"] == n for r in rows) for n in names if n is not None}
    words = {n: [w.lower() for w in re.findall(r"[^\W_]+", n)] for n in count}
    group = {n: n for n in count}
    for a, b in itertools.combinations(count, 2):
        if words[a] and words[b] and (sorted(words[a]) == sorted(words[b]) or one_slip(" ".join(words[a]), " ".join(words[b]))):
            old, new = group[a], group[b]
            group = {n: new if g == old else g for n, g in group.items()}
    for name in count:
        own = [n for n in count if group[n] == group[name]]
        assert found.pop(name) == (min(own, key=lambda n: (-count[n], n)), len(own), count[name])
    assert not found


def test_estimate_ignores_the_films_own_gross(spark, monkeypatch):
    rng = random.Random(8)
    rows = []
    for i in range(260):
        budget, votes = rng.uniform(1e5, 1e8), rng.uniform(10, 1e5)
        gross = budget ** 0.7 * votes ** 0.4 * math.exp(rng.gauss(0, 0.5))
        rows.append({"name": str(i), "genre": "g", "director": "d", "year": 1990 + i % 30, "budget": budget if i % 4 else None,
                     "votes": votes if i % 9 else None, "gross": gross if i % 17 else rng.choice([None, 0.0])})
    rows += rows[:20] + [{**rows[1], "gross": 5.0}]

    def estimates(rows):
        monkeypatch.setattr(film_estimates, "films", lambda *_: table(spark, "films", rows))
        return film_estimates.film_gross_estimate(spark, "").collect()

    first = estimates(rows)
    assert len(first) == 261 and all(0 < r.estimated_gross < math.inf for r in first)
    both = [r for r in first if r.gross and r.budget and r.votes]
    design, earned = np.array([[1, math.log(r.budget), math.log(r.votes)] for r in both]), np.log([r.gross for r in both])
    fitted = design @ np.linalg.lstsq(design, earned, rcond=None)[0]
    assert np.std(np.log([r.estimated_gross for r in both]) - earned) < 1.2 * np.sqrt(np.mean((fitted - earned) ** 2))
    for new in (None, 1e12):
        changed = estimates([{**r, "gross": new} if r["name"] == "1" else r for r in rows])
        assert {r.estimated_gross for r in changed if r.name == "1"} == {r.estimated_gross for r in first if r.name == "1"}
    assert [r.estimated_gross for r in estimates(rows[1:12])] == [None] * 11


def test_majorities_match_plain_count(spark, monkeypatch):
    rng = random.Random(6)
    rows = [{"form": rng.choice(["form_a", "form_b", "form_c"]), **{o: rng.choice([None, "", "1", " 2", "3.0", "3.5", "7", "11", "12", "15", "n/a"])
                                                                  for o in BALLOT_OPTIONS[:9]}} for _ in range(40)]
    rows += rows[:5]
    monkeypatch.setattr(pairwise, "read_table", lambda *_: table(spark, "ballots", rows))
    found = {(r.form, r.option): (r.place, r.n_defeated) for r in pairwise.ballot_pairwise_order(spark, "").collect()}
    assert len(found) == 90
    for form, low, high in (("form_a", 1, 5), ("form_b", 11, 15)):
        def rank(row, option):
            try:
                value = float(row.get(option) or "")
            except ValueError:
                return math.inf
            return value if low <= value <= high and value == int(value) else math.inf
        ballots = [{o: rank(r, o) for o in BALLOT_OPTIONS} for r in rows if r["form"] == form]
        prefer = {(a, b): sum(r[a] < r[b] for r in ballots) for a in BALLOT_OPTIONS for b in BALLOT_OPTIONS}
        defeats = {p: n for p, n in prefer.items() if n > prefer[p[::-1]]}

        def reached(a, least):
            """Options that a chain of defeats of at least this strength reaches from a."""
            seen = [a]
            for x in seen:
                seen += [b for b in BALLOT_OPTIONS if b not in seen and defeats.get((x, b), 0) >= least]
            return set(seen[1:])
        strength = {}
        for least in sorted(set(defeats.values())):
            for a in BALLOT_OPTIONS:
                strength.update({(a, b): least for b in reached(a, least)})
        for o in BALLOT_OPTIONS:
            above = sum(strength.get((x, o), 0) > strength.get((o, x), 0) for x in BALLOT_OPTIONS)
            assert found[form, o] == (1 + above, sum(a == o for a, _ in defeats))
    monkeypatch.setattr(pairwise, "read_table", lambda *_: table(spark, "ballots", [{"form": "form_b"}]))
    assert {tuple(r)[::2] for r in pairwise.ballot_pairwise_order(spark, "").collect()} == {("form_b", 1)}


def scenario(i, **changed):
    return {"scenario_id": i, "cost_ratio": 0.4, "reject_rate": 0.3, "accept_rate": 0.7, "candidates": 10.0, "mean_length": 2.0, "unit_cost": 5.0,
            "replacement_share": [0.2] * 5, "discount_rate": 0.05, "outage": 0.0, "reliability": 0.0, "failure_pct": [4.0] * 30, **changed}


def test_break_even_rates(spark, monkeypatch):
    rows = [scenario(1), scenario(2, failure_pct=[0.1] * 30), scenario(3, outage=1000.0), scenario(4, discount_rate=None), scenario(5, discount_rate=-1.0),
            scenario(6, failure_pct=[4.0, None]), scenario(7, outage=None), scenario(8, reliability=-1.0), scenario(9, replacement_share=[0.2] * 4),
            scenario(10, failure_pct=[0.0] * 29 + [500.0]), scenario(11, failure_pct=[1e7]), scenario(12, candidates=0.0), scenario(13, unit_cost=None),
            scenario(14, replacement_share=[], failure_pct=[]), scenario(15, failure_pct=[3.857143] * 30)]
    monkeypatch.setattr(costs, "scenarios", lambda *_: table(spark, "cost_scenarios", rows))
    found = {r.scenario_id: r for r in costs.rejuvenation_break_even(spark, "").collect()}

    def saving(r, rate):
        base = r["candidates"] * r["mean_length"] * r["unit_cost"]
        later = sum(base * r["reject_rate"] * v / (1 + rate) ** t for t, v in enumerate(r["replacement_share"], 1)) \
            + sum(base * r["accept_rate"] * v / 100 / (1 + rate) ** t for t, v in enumerate(r["failure_pct"], 1))
        return base - r["outage"] - r["reliability"] - r["cost_ratio"] * base * r["accept_rate"] - later

    assert {i for i, r in found.items() if r.break_even_rate is None} == {3, 6, 7, 8, 13}
    assert {i for i, r in found.items() if r.saving is None} == {4, 5, 6, 7, 13} == {i for i, r in found.items() if r.cheaper is None}
    for row in rows:
        r = found[row["scenario_id"]]
        if r.saving is not None:
            assert r.saving == pytest.approx(saving(row, row["discount_rate"])) and r.cheaper == ("rejuvenate" if r.saving > 0 else "replace")
        if r.break_even_rate == 0:
            assert saving(row, 0) >= 0
        elif r.break_even_rate:
            assert saving(row, 0) < 0 and abs(saving(row, r.break_even_rate)) < 1e-9 * 100
    assert found[12].break_even_rate == 0 and found[10].break_even_rate > 0 and found[11].break_even_rate > 1000


def test_steady_and_scaled_cases(spark, monkeypatch):
    days = [dt.date(2021, 1, 1) + dt.timedelta(days=i) for i in range(40)]
    rows = [{"continent": "Asia", "location": "steady", "report_date": d, "new_cases": 6.0} for d in days]
    rng = random.Random(4)
    wild = [None if i % 7 == 3 else float(rng.randint(-3, 40)) for i in range(40)]
    for place, factor in (("wild", 1), ("scaled", 8)):
        rows += [{"continent": "Asia", "location": place, "report_date": d, "new_cases": v and v * factor} for d, v in zip(days, wild) if d.day != 17]
    rows += rows[:50] + [{"location": "group", "report_date": days[0], "new_cases": 1.0}]
    monkeypatch.setattr(surveillance, "cases", lambda *_: table(spark, "case_reports", rows))
    found = surveillance.reproduction_numbers(spark, "").orderBy("report_date").collect()
    by = {p: [r for r in found if r.location == p] for p in ("steady", "wild", "scaled", "group")}
    assert [len(v) for v in by.values()] == [40, 39, 39, 0]
    assert [r.reproduction is None for r in by["steady"]] == [True] * 20 + [False] * 20
    assert all(r.reproduction == pytest.approx(1) for r in by["steady"][20:])
    assert [r.reproduction for r in by["scaled"]] == [r.reproduction and pytest.approx(r.reproduction) for r in by["wild"]]


def test_recorded_twice_counts_once_in_the_ratio_study(spark, monkeypatch):
    sale = lambda i, ref, price, value, use="A": {"unique_id": i, "parcel_id": "p", "sale_date": dt.datetime(2015, 1, 1), "legal_reference": ref,
                                                "sale_price": price, "total_value": value, "land_use": use}
    rows = [sale(2, "a", 100.0, 900.0), sale(1, "a", 100.0, 50.0), sale(3, "b", 100.0, 100.0), sale(4, "c", 200.0, 100.0), sale(5, "d", 10.0, 20.0),
            sale(6, "e", 10.0, None), sale(7, "f", 0.0, 5.0), sale(8, "g", 4.0, 1.0, "B")]
    monkeypatch.setattr(valuation, "sales", lambda *_: table(spark, "property_sales", rows))
    found = sorted(map(tuple, valuation.assessment_ratio_study(spark, "").collect()))
    assert found == [("A", 4, 0.75, pytest.approx(100 * (0.25 + 0.25 + 0.25 + 1.25) / 4 / 0.75), pytest.approx(1.0 / (270 / 410))), ("B", 1, 0.25, 0.0, 1.0)]
