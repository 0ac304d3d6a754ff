"""Near duplicates, components, fingerprints and the whole pipeline, on made-up documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from disruptext.llm import near_duplicates
from disruptext.llm.components import connected_components
from disruptext.llm.fingerprints import as_text, likeness, order_minhash


def edited(words: list[str], rng: random.Random, changes: int) -> list[str]:
    out = list(words)
    for at in rng.sample(range(len(out)), changes):
        out[at] = f"n{rng.randrange(10**9)}"
    return out


@pytest.fixture(scope="module")
def documents() -> list[tuple[int | None, str | None]]:
    """Groups of exact and near copies, a passage that many documents share, and odd rows."""
    rng = random.Random(11)
    text = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    passage, docs = text(12), []
    for _ in range(40):
        base = text(rng.randrange(30, 200))
        docs += [" ".join(edited(base, rng, changes)) for changes in (0, 0, 1, 2, 3)]
    cloud = text(150)
    docs += [" ".join(edited(cloud, rng, rng.randrange(6))) for _ in range(60)]
    docs += [" ".join(passage + text(25)) for _ in range(40)]
    docs += ["one two", "ONE\ttwo ", "one two three", "", " \n", None]
    rng.shuffle(docs)
    return list(enumerate(docs, 100))


def by_brute_force(documents, percent=85):
    sets = {}
    for i, text in documents:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {(i, len(s), find(i), find(i) == i) for i, s in sets.items()}


@pytest.mark.parametrize("leaf", [3000, 40, 4])
def test_groups_equal_brute_force(spark, documents, leaf, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LEAF", leaf)
    if leaf == 4:
        # every set shares all tokens here, so nodes that no token can split are dealt out
        monkeypatch.setattr(near_duplicates, "TOKENS", near_duplicates.TREES)
        documents = [(i, " ".join(f"t{k}" for k in range(300)) + f" {i}") for i in range(30)]
        monkeypatch.setattr(near_duplicates, "_SEEDS", near_duplicates._SEEDS[:, : near_duplicates.TREES])
    frame = spark.createDataFrame([(i, t, 0) for i, t in documents], "doc_id long, text string, n int")
    assert {tuple(r) for r in near_duplicates.near_duplicates(frame).collect()} == by_brute_force(documents)


@pytest.mark.parametrize("kind", ["endings", "edits"])
def test_groups_much_larger_than_a_leaf(spark, kind, monkeypatch):
    """Texts with endings of their own, and copies that are similar to their original but not to each other."""
    monkeypatch.setattr(near_duplicates, "LEAF", 40)
    rng = random.Random(6)
    base = [f"w{k}" for k in range(204)]
    if kind == "endings":
        documents = [(i, " ".join(base[:104] + [f"e{i}x{k}" for k in range(5)])) for i in range(400)]
    else:
        documents = [(i, " ".join(edited(base, rng, 3))) for i in range(400)] + [(400, " ".join(base))]
    frame = spark.createDataFrame(documents, "doc_id long, text string")
    assert {tuple(r) for r in near_duplicates.near_duplicates(frame).collect()} == by_brute_force(documents)


def test_odd_rows_of_near_duplicates(spark):
    text = " ".join(map(str, range(20)))
    frame = spark.createDataFrame([(None, text), (5, text), (5, text), (7, text), (None, "alone")], "doc_id long, text string")
    rows = sorted(map(tuple, near_duplicates.near_duplicates(frame).collect()), key=str)
    assert rows == sorted([(None, 16, 5, False), (5, 16, 5, True), (5, 16, 5, True), (7, 16, 5, False), (None, 1, None, True)], key=str)
    assert near_duplicates.near_duplicates(frame.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 199), (199, 200)]
    found = {tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {(k, 0) for k in range(41)} | {(k, 100) for k in range(100, 140)} | {(199, 199), (200, 199)}


def test_fingerprints_follow_edits_and_order(spark):
    rng = random.Random(2)
    words = [f"w{rng.randrange(400)}" for _ in range(600)]
    quarter = words[:450] + [f"n{k}" for k in range(150)]
    moved = [w for k in range(0, 600, 3) for w in reversed(words[k : k + 3])]
    texts = {"same": words, "few": edited(words, rng, 5), "quarter": quarter, "moved": moved, "other": [f"z{k}" for k in range(600)]}
    rows = [(name, " ".join(words), " ".join(t)) for name, t in texts.items()]
    a, b = order_minhash(F.col("a")), order_minhash(F.col("b"))
    found = dict(spark.createDataFrame(rows, "name string, a string, b string").select("name", likeness(a, b)).collect())
    assert found["same"] == 1 and found["few"] > found["quarter"] > found["moved"] and found["other"] == 0


def test_fingerprints_of_odd_texts(spark):
    texts = [None, "", " \n", "one", "a a a a a a", "a a a a a a a", "中文 文中", "b " * 50_000]
    prints = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(as_text(order_minhash(F.col("t")))).collect()]
    assert prints[:3] == ["", "", ""] and len(set(prints)) == 6
    empty = F.array().cast("array<int>")
    assert spark.range(1).select(likeness(empty, empty), likeness(empty, F.array(F.lit(1)))).first() == (1.0, 0.0)


def test_pipeline_stages(spark, tmp_path):
    """Every stage removes or changes what it is for and nothing else."""
    rng = random.Random(4)
    prose = lambda n: " ".join(rng.choice(["river", "stone", "of", "the", "house", "green", f"tree{chr(97 + k % 26)}"]) for k in range(n))
    item, clean = "what is the capital of the green island in the northern sea", [prose(80) for _ in range(6)]
    texts = {k: t for k, t in enumerate(clean)}
    texts |= {10: clean[0] + " end", 11: clean[1], 12: f"{prose(40)} {item} {prose(40)}", 13: prose(60) + " joe@example.org", 14: "12345", 15: None}
    lone = prose(70)
    without_id = [clean[2], clean[3] + " end", lone, lone, lone + " end"]
    rows = [(k, t, "en", "s", len(t or "")) for k, t in [*texts.items(), *((None, t) for t in without_id)]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item), (2, "river"), (3, "The green house"), (4, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    out = {r["doc_id"]: r for r in found}
    assert set(out) == {None, 0, 1, 2, 3, 4, 5, 13} and len(found) == 8
    assert out[None]["text"] in (lone, lone + " end")
    assert all(out[k]["text"] == clean[k] for k in range(6))
    assert out[13]["text"].endswith(" [EMAIL]") and out[13]["n_chars"] == len(out[13]["text"]) and out[13]["token_ids"]
    empty = spark.read.parquet(str(tmp_path / "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0
