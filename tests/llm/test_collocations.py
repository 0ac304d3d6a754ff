"""Collocations against counting by brute force, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from disruptext.llm import collocations


def by_brute_force(rows, least, kept, covered=80):
    counts = defaultdict(Counter)
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[k : k + n]) for k in range(len(words) - n + 1))
    out = set()
    for lang, count in counts.items():
        total = sum(n for p, n in count.items() if len(p) == 1)
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and any(q[k : k + len(p)] == p for k in range(len(q))) and 100 * b >= covered * a for q, b in candidates.items()):
                continue
            score, _, left, right = min((2000000 * a // (count[p[:k]] + count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        out |= {(lang, k, p.decode(), -a, left, right, total, -score) for k, (score, a, p, left, right) in enumerate(sorted(found)[:kept], 1)}
    return out


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with frequent phrases, rare words, odd white space, repeated rows and a long text."""
    rng = random.Random(5)
    phrases = ["New York", "in spite of", "as well as the", "ça va", "x x x x", "the the", "on the other hand"]
    rows = []
    for _ in range(300):
        words = [rng.choice(phrases) if rng.random() < 0.3 else f"w{int(rng.paretovariate(0.8))}" for _ in range(rng.randrange(60))]
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", " ", "\r"]) for w in words)
        rows.append((rng.choice(["en", "en", "en", "de", None, "und"]), text))
    return [*rows, *rows[:20], ("en", None), (None, ""), ("fr", " . \n"), ("en", "the other hand " * 3000)]


def test_collocations_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(*row, 1) for row in texts], "lang string, text string, n int").repartition(5)
    found = collocations.collocations(docs, least=8, kept=40)
    assert {tuple(r) for r in found.collect()} == by_brute_force(texts, 8, 40)


def test_counts_stay_the_same_when_memory_is_short(texts, monkeypatch):
    """Tables burst, subtrees are given up, words are forgotten and texts are cut all the time."""
    roomy = count_here(texts)
    for name, value in {"BURST": 4, "PHRASES": 50, "CHUNK": 300, "WORDS": 100}.items():
        monkeypatch.setattr(collocations, name, value)
    assert count_here(texts) == roomy


def count_here(texts):
    """The counter's result without Spark and without filters."""
    counter, found = collocations.PhraseCounter([None] * 4), Counter()

    def add(batches):
        for batch in batches:
            for row in batch.to_pylist():
                found[row["lang"], row["phrase"]] += row["n"]

    for lang, text in texts:
        add(counter.read(lang or "und", (text or "").encode().translate(collocations.CLEAN)))
    add(counter.give_up(0))
    return found


def test_an_empty_table_has_no_collocations(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
