"""Document assembly, topic flags, slicing and metrics on small hand-made tables."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from disruptext.operators import metrics as M
from disruptext.operators.corpus import min_words, short_documents
from disruptext.operators.documents import assemble_documents, category_flags, infrastructure_flags


def _alerts(spark, rows):
    return spark.createDataFrame(rows, "alert_id long, title string")


def _entries(spark, rows):
    return spark.createDataFrame(rows, "entry_id long, alert_id long, entry string")


def test_documents_order_entries_and_keep_lone_titles(spark):
    # Made-up alerts: entries out of order, a copied entry row, an alert without entries,
    # an entry of an absent alert, a null title, a null and an empty entry.
    alerts = _alerts(spark, [(1, "a"), (1, "a"), (2, "a"), (3, None), (4, None)])
    entries = _entries(spark, [(2, 1, "c"), (1, 1, "b"), (2, 1, "c"), (9, 99, "x"), (5, 3, None), (6, 3, ""),
                               (7000, 3, "z")])
    got = {r["alert_id"]: (r["document"], r["n_entries"]) for r in assemble_documents(alerts, entries).collect()}
    assert got == {1: ("a b c", 2), 2: ("a", 0), 3: (" z", 3), 4: ("", 0)}
    glued = {r["alert_id"]: r["document"] for r in assemble_documents(alerts, entries, sep="").collect()}
    assert glued[1] == "abc"


def test_flags_from_links(spark):
    ids = spark.createDataFrame([(1,), (2,)], "alert_id long")
    cats = spark.createDataFrame([(1, 101), (1, 101), (1, 999), (7, 102)], "alert_id long, category_id long")
    infs = spark.createDataFrame([(1, 48), (1, 51)], "alert_id long, infrastructure_id long")
    got = {tuple(r) for r in infrastructure_flags(category_flags(ids, cats), infs).collect()}
    assert got == {(1, True, False, False, True, False, False, True), (2, False, False, False, False, False, False, False)}


def test_min_words_and_short_documents_partition(spark):
    corpus = spark.createDataFrame([(1, "t", " ".join(["w"] * 10), True), (2, "t", " ".join(["w"] * 11), False)],
                                   "id long, topic string, text string, label boolean")
    assert [r["id"] for r in min_words(corpus, 11).collect()] == [2]
    assert [(r["id"], r["n_words"], r["n_chars"]) for r in short_documents(corpus, 11).collect()] == [(1, 10, 19)]


def _cells(spark, tn, fp, fn, tp):
    rows = [("t", 0.0, 0.0)] * tn + [("t", 0.0, 1.0)] * fp + [("t", 1.0, 0.0)] * fn + [("t", 1.0, 1.0)] * tp
    return spark.createDataFrame(rows, "topic string, label double, prediction double")


def test_rates_of_recorded_matrices(spark):
    r = M.with_rates(M.confusion_counts(_cells(spark, 479, 32, 33, 328), ["topic"])).first()
    assert round(r["accuracy"], 6) == 0.925459 and round(r["recall_1"], 6) == 0.908587 and round(r["fpr_1"], 6) == 0.062622
    pct = {(p["label"], p["prediction"]): round(p["percent"], 2)
           for p in M.confusion_percent(M.confusion_counts(_cells(spark, 479, 32, 33, 328), ["topic"]), ["topic"]).collect()}
    assert pct == {(0.0, 0.0): 93.74, (0.0, 1.0): 6.26, (1.0, 0.0): 9.14, (1.0, 1.0): 90.86}
    r = M.with_rates(M.confusion_counts(_cells(spark, 883, 10, 32, 153), ["topic"])).first()
    assert round(r["accuracy"], 4) == 0.9610 and round(r["recall_0"], 4) == 0.9888 and round(r["fpr_0"], 4) == 0.1730
    r = M.with_rates(M.confusion_counts(_cells(spark, 5, 0, 0, 0), ["topic"])).first()
    assert r["accuracy"] == 1.0 and r["recall_1"] is None


def test_auc_ties_count_half(spark):
    df = spark.createDataFrame([("t", 0.9, 1.0), ("t", 0.5, 1.0), ("t", 0.5, 0.0), ("t", 0.1, 0.0)],
                               "topic string, score double, label double")
    assert M.area_under_roc(df, ["topic"]).first()["auc"] == 0.875
    assert M.approx_area_under_roc(df, ["topic"]).first()["auc"] == 0.875
    one_class = spark.createDataFrame([("t", 0.3, 1.0)], "topic string, score double, label double")
    assert M.area_under_roc(one_class, ["topic"]).first()["auc"] is None


@pytest.mark.parametrize("seed", [1, 2])
def test_auc_and_f1_equal_mllib(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for _ in range(600):
        label = float(rnd.random() < 0.3)
        score = round(min(1.0, max(0.0, rnd.gauss(0.4 + 0.3 * label, 0.2))), 2 if seed == 1 else 6)
        rows.append(("t", score, label, float(score > 0.5)))
    df = spark.createDataFrame(rows, "topic string, score double, label double, prediction double")
    mine = M.area_under_roc(df, ["topic"]).first()["auc"]
    raw = df.withColumn("raw", array_to_vector(F.array(-F.col("score"), F.col("score"))))
    ref = BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label", numBins=0).evaluate(raw)
    assert abs(mine - ref) < 1e-9
    approx = M.approx_area_under_roc(df, ["topic"]).first()["auc"]
    assert abs(approx - mine) <= 0.01 * mine
    f1 = M.with_rates(M.confusion_counts(df, ["topic"])).first()["f1"]
    ref_f1 = MulticlassClassificationEvaluator(metricName="f1", labelCol="label", predictionCol="prediction").evaluate(df)
    assert abs(f1 - ref_f1) < 1e-9


def test_report_keeps_groups_without_usable_rows(spark):
    df = spark.createDataFrame([("a", "m", "v", 1, None, None, 1.0), ("b", "m", "v", 2, 0.7, 1.0, 1.0),
                                ("b", "m", "v", 2, 0.7, 1.0, 1.0), ("b", "m", "v", 3, 0.2, 0.0, 0.0)],
                               "topic string, model string, variant string, alert_id long, score double, prediction double, label double")
    got = {r["topic"]: r for r in M.evaluation_report(df).collect()}
    assert got["a"]["n_rows"] == 0 and got["a"]["accuracy"] is None and got["a"]["auc"] is None
    assert got["b"]["n_rows"] == 2 and got["b"]["accuracy"] == 1.0 and got["b"]["auc"] == 1.0


def test_named_metrics_agree_with_cells(spark):
    df = _cells(spark, 479, 32, 33, 328)
    assert round(M.accuracy(df, ["topic"]).first()["accuracy"], 6) == 0.925459
    assert round(M.recall(df, ["topic"]).first()["recall"], 6) == 0.908587
    assert round(M.false_positive_rate(df, ["topic"]).first()["fpr"], 6) == 0.062622
    other = _cells(spark, 883, 10, 32, 153)
    assert round(M.recall(other, ["topic"], label=0.0).first()["recall"], 4) == 0.9888
    assert round(M.false_positive_rate(other, ["topic"], label=0.0).first()["fpr"], 4) == 0.1730
    assert 0.0 <= M.weighted_f1(df, ["topic"]).first()["f1"] <= 1.0


def test_auc_of_scores_crowded_near_zero(spark):
    rows = [("t", k * 1e-8, float(k > 500)) for k in range(1, 1001)]
    df = spark.createDataFrame(rows, "topic string, score double, label double")
    assert M.area_under_roc(df, ["topic"]).first()["auc"] == 1.0
    assert M.approx_area_under_roc(df, ["topic"]).first()["auc"] > 0.99


def test_auc_of_groups_with_billions_of_rows(spark):
    n = 4_000_000_000
    counts = spark.createDataFrame([("t", n, 0, n), ("t", 0, n, 0)], "topic string, pos long, neg long, below long")
    assert M._auc_from_pairs(counts, ["topic"], F.col("below")).first()["auc"] == 1.0


def test_best_threshold_of_a_small_ranking(spark):
    rows = [("g", 0.9, 1.0), ("g", 0.6, 0.0), ("g", 0.4, 1.0), ("g", 0.1, 0.0), ("none", 0.7, 0.0)]
    got = M.best_thresholds(spark.createDataFrame(rows, "g string, score double, label double"), ["g"]).collect()
    assert [[round(x, 6) if isinstance(x, float) else x for x in r] for r in got] == [["g", 0.4, 0.8, 0.666667, 1.0, 0.5]]
