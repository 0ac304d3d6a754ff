"""Term hashing, file round trips, model fitting and streaming on small hand-made inputs."""

from __future__ import annotations

import math
import os
import random
from time import perf_counter

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from disruptext.functions.hashing import bucket_counts, term_bucket_of
from disruptext.functions.text import split_words
from disruptext.operators import models as MD
from disruptext.sources import csv as CSV
from disruptext.sources import lexicon as LX
from disruptext.sources import text_files as TF


def test_term_bucket_equals_hashing_tf(spark):
    words = ["a", "ab", "abc", "abcd", "abcde", "viabilità", "città", "tubo", "x" * 37, "l’acqua"]
    df = spark.createDataFrame([(w, [w]) for w in words], "w string, t array<string>")
    tf = HashingTF(inputCol="t", outputCol="v", numFeatures=600).transform(df)
    for r in tf.collect():
        assert r["v"].indices.tolist() == [term_bucket_of(r["w"], 600)]


def test_bucket_counts_sum_to_token_count(spark):
    df = spark.createDataFrame([(1, "a b a c"), (2, "")], "id long, text string")
    cells = bucket_counts(df, "id", split_words(F.col("text")), 600).collect()
    assert sum(r["n"] for r in cells if r["id"] == 1) == 4 and not [r for r in cells if r["id"] == 2]


def test_csv_round_trip_keeps_commas_quotes_newlines(spark, tmp_path):
    # Made-up item texts with the characters that break naive CSV handling.
    rows = [(1, 'a, "b"\nc\r\nd '), (2, None), (3, ""), (4, " padded\t")]
    df = spark.createDataFrame(rows, "id long, notizia string")
    path = str(tmp_path / "items")
    CSV.write_csv(df, path)
    back = {r["id"]: r["notizia"] for r in CSV.read_corpus_csv(spark, path).collect()}
    assert back == {str(k): v for k, v in rows}
    typed = CSV.read_csv_inferred(spark, path)
    assert dict(typed.dtypes)["id"] == "bigint"


def test_topic_corpora_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, "guasto", "tubo acqua", True), (1, "idrico", "tubo acqua", False),
                                (2, "guasto", "", False)], "id long, topic string, text string, label boolean")
    path = str(tmp_path / "corpora")
    CSV.write_topic_corpora(df, path, mode="overwrite")
    CSV.write_topic_corpora(df.where("topic = 'guasto'"), path, mode="overwrite")
    back = sorted(tuple(r) for r in CSV.read_topic_corpora(spark, path).collect())
    assert back == sorted(tuple(r) for r in df.collect())


def test_delimited_lines_cut_at_first_two_commas(spark, tmp_path):
    p = tmp_path / "lines.txt"
    p.write_text("1, a b,  true\n2, x,  false, extra\nno commas\n3,only one\n", encoding="utf-8")
    got = [tuple(r) for r in TF.read_delimited_lines(spark, str(p)).collect()]
    assert got == [("1", " a b", "  true"), ("2", " x", "  false, extra"), ("no commas", None, None), ("3", "only one", None)]


def test_text_documents_keep_every_character(spark, tmp_path):
    d = tmp_path / "docs"
    d.mkdir()
    (d / "1.txt").write_bytes("riga\r\nà capo\n".encode("utf-8"))
    (d / "2.txt").write_bytes(b"")
    got = {r["file_name"]: r["text"] for r in TF.read_text_documents(spark, str(d)).collect()}
    assert got == {"1.txt": "riga\r\nà capo\n", "2.txt": ""}


def test_text_documents_list_many_files_at_once(spark, tmp_path):
    (tmp_path / "inner").mkdir()
    for i in range(2000):
        (tmp_path / ("inner" if i % 2 else ".") / f"{i}.txt").touch()
    start = perf_counter()
    assert len(TF._empty_files(spark, str(tmp_path))) == 2000
    assert perf_counter() - start < 10


def test_lexicon_file_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, "tubi", "tubo"), (2, "rami", "ramo"), (3, "rami", "rame")], "ord long, form string, lemma string")
    path = str(tmp_path / "dict")
    LX.write_lexicon(df, path)
    back = [tuple(r) for r in LX.read_lexicon(spark, path, "dictionary").orderBy("ord").collect()]
    assert back == [tuple(r) for r in df.orderBy("ord").collect()]


def test_stop_list_keeps_padding_and_predictions_write_per_topic(spark, tmp_path):
    p = tmp_path / "stop.txt"
    p.write_text(" per \n e\n\n più \n", encoding="utf-8")
    assert [r["word"] for r in LX.read_stop_words(spark, str(p)).collect()] == [" per ", " e", " più "]
    preds = spark.createDataFrame([(1, 1.0, 0.0, "a"), (2, 0.0, 0.0, "b")], "id long, prediction double, label double, topic string")
    out = str(tmp_path / "preds")
    CSV.write_predictions(preds, out, by="topic")
    back = spark.read.csv(out, schema="id long, prediction double, label double, topic string")
    assert sorted(tuple(r) for r in back.collect()) == [(1, 1.0, 0.0, "a"), (2, 0.0, 0.0, "b")]


def _learnable(spark, n=240, seed=7):
    # Made-up documents: the topic is present exactly when the word "guasto" appears.
    rnd = random.Random(seed)
    vocab = ["acqua", "strada", "rete", "linea", "zona", "ora", "via", "tubo"]
    rows = []
    for i in range(n):
        pos = rnd.random() < 0.4
        words = [rnd.choice(vocab) for _ in range(rnd.randint(3, 8))] + (["guasto"] if pos else [])
        rnd.shuffle(words)
        rows.append((i, " ".join(words), float(pos)))
    return spark.createDataFrame(rows, "id long, text string, guasto double")


def test_logistic_beats_majority_and_reloads(spark, tmp_path):
    df = MD.featurize(_learnable(spark), 64)
    train, test = df.where("id % 4 <> 0"), df.where("id % 4 = 0")
    model = MD.fit_topics(train, ["guasto"], MD.logistic(max_iter=100))["guasto"]
    preds = MD.scored(model, test, "guasto")
    acc = preds.select(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    majority = max(test.select(F.avg("guasto")).first()[0], 1 - test.select(F.avg("guasto")).first()[0])
    assert acc > majority
    path = str(tmp_path / "m")
    MD.whole_chain(model, 64).write().overwrite().save(path)
    again = PipelineModel.load(path).transform(test.select("id", "text")).select("id", "prediction")
    before = {r["id"]: r["prediction"] for r in preds.collect()}
    assert {r["id"]: r["prediction"] for r in again.collect()} == before


def test_naive_bayes_matches_closed_form(spark):
    df = _learnable(spark, 120, 3)
    counts = bucket_counts(df, "id", split_words(F.col("text")), 50)
    train_ids = [r["id"] for r in df.collect() if r["id"] % 5]
    train = counts.where(F.col("id").isin(train_ids))
    test = counts.where(~F.col("id").isin(train_ids))
    got = {r["id"]: r["prediction"] for r in MD.naive_bayes(train, test, df.select("id", "guasto"), ["guasto"], 50).collect()}
    rows = {r["id"]: r for r in df.collect()}
    cnt = {}
    for r in counts.collect():
        cnt.setdefault(r["id"], {})[r["bucket"]] = r["n"]
    n = {0.0: 0, 1.0: 0}
    per = {0.0: [0] * 50, 1.0: [0] * 50}
    for i in train_ids:
        c = rows[i]["guasto"]
        n[c] += 1
        for b, k in cnt.get(i, {}).items():
            per[c][b] += k
    expect = {}
    for i in rows:
        if i in train_ids:
            continue
        s = {}
        for c in (0.0, 1.0):
            tot = sum(per[c])
            s[c] = math.log(n[c] / len(train_ids)) + sum(k * math.log((per[c][b] + 1) / (tot + 50)) for b, k in cnt.get(i, {}).items())
        expect[i] = 1.0 if s[1.0] > s[0.0] else 0.0
    assert got == expect
