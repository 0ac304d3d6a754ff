"""Heavy hitters and cluster errors against brute-force counts on hand-made rows."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from disruptext.functions.hashing import bucket_counts, term_bucket_of
from disruptext.functions.text import split_words
from disruptext.operators import models as MD
from disruptext.operators.lexicon import heavy_hitters, stem_frequencies


def test_heavy_hitters_within_bounds(spark):
    # Made-up Zipf-like texts spread over many partitions.
    rnd = random.Random(11)
    words = [f"w{i}" for i in range(3000)]
    weights = [1.0 / (i + 1) for i in range(3000)]
    texts = [" ".join(rnd.choices(words, weights, k=rnd.randint(1, 40))) for _ in range(4000)] + ["", None]
    df = spark.createDataFrame([(t,) for t in texts], "text string").repartition(13)
    exact = Counter(w for t in texts if t for w in t.split(" "))
    total = sum(exact.values())
    got = {r["term"]: r["n_est"] for r in heavy_hitters(df, "text", support=1e-3, error=5e-4).collect()}
    assert all(w in got for w, n in exact.items() if n >= total / 1000)
    assert all(exact[w] >= total / 2000 for w in got)
    assert all(abs(got[w] - exact[w]) <= total / 2000 for w in got)


def test_heavy_hitters_with_one_hot_term(spark):
    # Made-up repeated terms, with one very frequent term split over many rows.
    rnd = random.Random(5)
    rows = [("hot", 7)] * 300 + [(f"t{rnd.randint(0, 2000)}", rnd.randint(1, 4)) for _ in range(5000)] + [(None, 3)]
    df = spark.createDataFrame([(" ".join([t] * n) if t else None,) for t, n in rows], "term string").repartition(9)
    exact = Counter()
    for t, n in rows:
        if t is not None:
            exact[t] += n
    total = sum(exact.values())
    got = {r["term"]: r["n_est"] for r in heavy_hitters(df, "term", support=1e-3, error=5e-4).collect()}
    assert all(w in got for w, n in exact.items() if n >= total / 1000)
    assert all(exact[w] >= total / 2000 and abs(got[w] - exact[w]) <= total / 2000 for w in got)


def test_stems_take_longest_suffix_and_keep_three_letters(spark):
    df = spark.createDataFrame([("cantando cantare tare casa ore io",)], "text string")
    got = {r["stem"]: r["n"] for r in stem_frequencies(df).collect()}
    assert got == {"cant": 2, "tare": 1, "cas": 1, "ore": 1, "io": 1}


def test_cluster_errors_equal_brute_force(spark):
    # Made-up documents and a fixed assignment.
    docs = [(1, "a b b", 0), (2, "a c", 0), (3, "d d d e", 1), (4, "", 1), (5, "b", 0)]
    df = spark.createDataFrame(docs, "id long, text string, cluster int")
    cells = bucket_counts(df, "id", split_words(F.col("text")), 8)
    got = {r["cluster"]: (r["n"], r["sse"], r["total_sse"]) for r in MD.cluster_sse(df, "id", cells).collect()}
    vecs = {}
    for i, t, c in docs:
        v = [0.0] * 8
        for w in t.split():
            v[term_bucket_of(w, 8)] += 1
        vecs[i] = (v, c)
    expect = {}
    for c in (0, 1):
        pts = [v for v, k in vecs.values() if k == c]
        centre = [sum(p[j] for p in pts) / len(pts) for j in range(8)]
        expect[c] = (len(pts), sum(sum((p[j] - centre[j]) ** 2 for j in range(8)) for p in pts))
    total = sum(e[1] for e in expect.values())
    for c in (0, 1):
        assert got[c][0] == expect[c][0]
        assert abs(got[c][1] - expect[c][1]) < 1e-9 and abs(got[c][2] - total) < 1e-9
