"""Tokenisers, hashed counts and label indexes on hand-made rows, odd ones included."""

from __future__ import annotations

from disruptext.operators import features as FE


def test_tokenize_and_tokenize_simple(spark):
    rows = [(1, "  Acqua  e\tLUCE\n"), (2, ""), (3, "   "), (4, None), (5, "a b c")]
    df = spark.createDataFrame(rows, "id long, d string")
    runs = {r["id"]: r["tokens"] for r in FE.tokenize(df, "d").collect()}
    assert runs == {1: ["acqua", "e", "luce"], 2: [], 3: [], 4: [], 5: ["a b", "c"]}
    single = {r["id"]: r["tokens"] for r in FE.tokenize_simple(df, "d").collect()}
    assert single == {1: ["", "", "acqua", "", "e", "luce"], 2: [""], 3: [], 4: [""], 5: ["a b", "c"]}


def test_hash_term_counts_sum_to_terms(spark):
    df = spark.createDataFrame([(1, ["a", "b", "a"]), (2, [])], "id long, terms array<string>")
    cells = FE.hash_term_counts(df, "id", "terms", 600).collect()
    assert sum(r["n"] for r in cells if r["id"] == 1) == 3 and all(r["id"] == 1 for r in cells)


def test_index_and_decode_labels(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), ("b",)], "source string")
    model = FE.index_labels(df, "source")
    assert model.labels == ["b", "c", "a"]
    back = FE.decode_labels(model.transform(df), model).collect()
    assert all(r["decoded"] == r["source"] for r in back)
