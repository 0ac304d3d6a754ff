"""Shards of equal bytes, and vector codes against computing every distance, on made-up rows."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from disruptext.llm import vector_codes
from disruptext.llm.sharding import byte_size, find_borders, shard_documents, write_shards


@pytest.fixture(scope="module")
def documents():
    """Made-up texts: many short ones, pairs and a third of all rows alike, a long one, nulls and a repeated row."""
    rng = random.Random(3)
    texts = [f"text {rng.random()} " * rng.randrange(1, 30) for _ in range(1500)]
    texts += texts[:200] + ["the same text over and over"] * 900 + ["long " * 4000, None, None, "", "è più"]
    rows = [(k, text, k % 7) for k, text in enumerate(texts)]
    return [*rows, rows[0], (None, "no id", 1), (None, None, None)]


@pytest.mark.parametrize("shards", [1, 7, 24])
def test_shards_hold_equal_bytes_and_number_their_rows(spark, documents, shards, tmp_path):
    docs = spark.createDataFrame(documents, "doc_id long, text string, slot int").repartition(4)
    found = shard_documents(docs, shards).select("*", byte_size(F.col("text")).alias("size"))
    rows = found.collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.text or "") for r in rows) == sorted((i is None, i or 0, t or "") for i, t, _ in documents)
    size, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        homes[r.text].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    ideal, largest = sum(size.values()) / shards, max(r["size"] for r in rows)
    assert max(abs(size[k] - ideal) for k in range(shards)) <= largest + 0.01 * ideal
    parted = [t for t, where in homes.items() if len(where) > 1]
    assert len(parted) < shards
    write_shards(found, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(documents)


def test_borders_split_keys_of_one_text_only_where_they_must(spark):
    """One text has two thirds of all bytes; the others are small."""
    heavy = [((5 << 23) + k * 1000, 10) for k in range(2000)]
    sizes = spark.createDataFrame(heavy + [((100 + k) << 40, 10) for k in range(1000)], "key long, size long")
    borders = find_borders(sizes, 3)
    assert borders[0] >> 23 == 5 and abs(sum(key < borders[0] for key, _ in heavy) - 1000) <= 6
    assert borders[1] > heavy[-1][0]


def test_an_empty_table_has_no_shards(spark):
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string"), 24).count() == 0


def by_every_distance(rows, parts, entries, rounds):
    kept = sorted((i, np.floor(np.array(v, np.float32).astype(float) * 256).astype(int)) for i, v, _ in rows if v is not None and None not in v and np.isfinite(v).all())
    points = np.array([v for _, v in kept]).reshape(len(kept), parts, -1)
    books = points[:entries].swapaxes(0, 1).copy()

    def codes():
        return np.array([[min(range(books.shape[1]), key=lambda e: (int(((x[p] - books[p, e]) ** 2).sum()), e)) for p in range(parts)] for x in points])

    for _ in range(rounds):
        found, old = codes(), books.copy()
        for p in range(parts):
            for e in range(books.shape[1]):
                mine = points[found[:, p] == e, p]
                if len(mine):
                    books[p, e] = [int(s) // len(mine) for s in mine.sum(axis=0)]
                else:
                    books[p, e] = old[p, e]
    found = codes()
    errors = [int(sum(((x[p] - books[p, c[p]]) ** 2).sum() for p in range(parts))) for x, c in zip(points, found, strict=True)]
    return {(i, tuple(c), e) for (i, _), c, e in zip(kept, found.tolist(), errors, strict=True)}, books


@pytest.mark.parametrize("n", [3, 1200])
def test_codes_equal_computing_every_distance(spark, n):
    """Clustered, repeated and coarse vectors, so that many distances are equal."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8)) / 4
    vectors = [(centres[rng.integers(12)] + rng.normal(size=8) * rng.choice([0, 0.001, 0.1])).astype(np.float32) for _ in range(n)]
    vectors = [np.round(v * 16) / 16 if k % 3 else v for k, v in enumerate(vectors)]
    rows = [(k * 3, [float(x) for x in v], k % 4 or None) for k, v in enumerate(vectors)]
    odd = [(-1, None, 1), (-2, [None] * 8, 1), (-3, [float("nan")] * 8, 1), (-4, [float("inf")] + [0.0] * 7, 1)]
    df = spark.createDataFrame(odd + rows, "vec_id long, embedding array<float>, error int").repartition(3)
    found, books = vector_codes.compress_vectors(df, parts=4, entries=16)
    expected, expected_books = by_every_distance(odd + rows, 4, 16, 2)
    assert {(r.vec_id, tuple(r.code), r.error) for r in found.collect()} == expected
    assert (books == expected_books).all()


def test_a_cover_tree_covers_its_points():
    points = np.random.default_rng(1).integers(-50, 50, (700, 3))
    order, nodes = vector_codes.cover_tree(points)
    assert sorted(order) == list(range(700))
    for node in nodes:
        inside = points[order[node["start"] : node["end"]]]
        assert np.sqrt(((inside - inside[0]) ** 2).sum(axis=1)).max() <= node["radius"]
        below = nodes[node["child"] : node["child"] + node["children"]]
        assert not len(below) or (below["start"][0], below["end"][-1]) == (node["start"], node["end"])
        assert all(child["radius"] <= node["radius"] / 2 for child in below)


def test_codes_of_unusual_tables(spark):
    schema = "vec_id long, embedding array<double>"
    assert vector_codes.compress_vectors(spark.createDataFrame([], schema))[0].count() == 0
    mixed = [(1, []), (2, [0.5] * 16), (3, [0.25] * 32), (4, [1e300] * 16), (5, [0.5] * 16)]
    found, _ = vector_codes.compress_vectors(spark.createDataFrame(mixed, schema))
    assert sorted((r.vec_id, r.error) for r in found.collect()) == [(2, 0), (4, 0), (5, 0)]
