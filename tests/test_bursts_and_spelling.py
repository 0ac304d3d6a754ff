"""Burst days against trying every path, and search and spelling on small made-up tables."""

from __future__ import annotations

from datetime import date
from itertools import product
from math import log

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from disruptext.operators.bursts import burst_days, burst_periods
from disruptext.operators.spelling import one_edit_away


def cost(path, hits, events):
    p = sum(hits) / sum(events)
    total, before = 0.0, False
    for burst, r, d in zip(path, hits, events, strict=True):
        s = 2 * p / (1 + p) if burst else p
        total += (log(len(hits)) if burst and not before else 0) - r * log(s) - (d - r) * log(1 - s)
        before = burst
    return total


@settings(deadline=None, max_examples=150)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1, max_size=8))
def test_burst_days_have_the_least_cost(days):
    hits, events = [r for r, _ in days], [r + more for r, more in days]
    found = burst_days(hits, events)
    if sum(hits) in (0, sum(events)):
        assert not any(found)
        return
    costs = {path: cost(path, hits, events) for path in product([False, True], repeat=len(days))}
    least = min(costs.values())
    assert costs[tuple(found)] <= least + 1e-6
    assert sum(found) <= min(sum(path) for path, c in costs.items() if c <= least + 1e-12)


def test_a_burst_is_one_period(spark):
    day = lambda k: date(2017, 3, 1 + k)
    rows = [("idrico", day(k), 60 if 3 <= k <= 5 else 5, 100) for k in range(20)] + [("none", day(k), 0, 100) for k in range(20)]
    found = burst_periods(spark.createDataFrame(rows, "topic string, day date, r long, d long"))
    assert [tuple(r) for r in found.collect()] == [("idrico", day(3), day(5), 180)]


def test_corrections_are_one_edit_away(spark):
    dictionary = [(1, "viabilità", "viabilità"), (2, "strade", "strada"), (3, "strada", "strada"), (4, "a", "a")]
    words = ["viabilit", "viabilita", "strad", "stradaa", "trade", "estrada", "strada", "stradale", "b", "", "x" * 5000, "vvviabilit"]
    found = one_edit_away(
        spark.createDataFrame([(w, len(w)) for w in words], "word string, n int"),
        spark.createDataFrame(dictionary, "ord long, form string, lemma string"),
    )
    assert {(r.word, r.form) for r in found.collect()} == {
        ("viabilit", "viabilità"), ("viabilita", "viabilità"), ("strad", "strade"), ("stradaa", "strada"), ("trade", "strade"),
        ("estrada", "strada"), ("strada", "strade"), ("b", "a"), ("", "a"),
    }
