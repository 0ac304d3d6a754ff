"""Training jobs with small settings: their rows, their laws and the models they leave behind."""

from __future__ import annotations

from disruptext.operators import models as MD
from disruptext.plans import model_jobs as J
from disruptext.topics import TOPICS


def _check(rows, topics):
    assert sorted(r["topic"] for r in rows) == sorted(topics)
    for r in rows:
        assert r["n_train"] > 0 and r["tp"] + r["fp"] + r["fn"] + r["tn"] == r["n_test"]
        assert r["accuracy"] == (r["tp"] + r["tn"]) / r["n_test"] and (r["auc"] is None or 0 <= r["auc"] <= 1)


def test_logistic_and_presets_agree(spark, sf001):
    trained = J.train_logistic_topics(spark, sf001).collect()
    _check(trained, TOPICS)
    compared = J.compare_training_presets(spark, sf001).collect()
    assert len(compared) == 28
    final = {r["topic"]: r for r in compared if r["preset"] == "final"}
    for r in trained:
        assert (final[r["topic"]]["n_train"], final[r["topic"]]["n_test"]) == (r["n_train"], r["n_test"])
        assert abs(final[r["topic"]]["auc_test"] - r["auc"]) < 1e-3


def test_presets_without_long_documents_keep_their_rows(spark, sf0001):
    preset = MD.Preset("none", 10, MD.logistic(), 75, min_tokens=10**9)
    rows = J.compare_training_presets(spark, sf0001, ["guasto"], [preset]).collect()
    assert [tuple(r) for r in rows] == [("none", "guasto", 0, 0, None, None)]


def test_small_perceptron_and_svm(spark, sf0001):
    topics = ["guasto", "idrico"]
    preset = MD.Preset("perceptron", 20, MD.perceptron([20, 4, 2], max_iter=20), 80)
    _check(J.train_perceptron_topics(spark, sf0001, topics, preset).collect(), topics)
    assert set(J.load_models(spark, sf0001, "perceptron", topics, J.models_root(spark, sf0001))) == set(topics)
    svm = J.train_linear_svm(spark, sf0001, topics).collect()
    assert sorted(r["topic"] for r in svm) == topics and all(0 <= r["accuracy"] <= 1 for r in svm)


def test_cross_validation_marks_the_best_point(spark, sf0001):
    rows = J.cross_validate_logistic(spark, sf0001, ["guasto"], folds=2).collect()
    assert len(rows) == 12 and sum(r["best"] for r in rows) == 1
    assert max(r["mean_auc"] for r in rows) == next(r["mean_auc"] for r in rows if r["best"])


def test_every_corpus_recipe_is_compared(spark, sf0001):
    rows = J.compare_corpus_variants(spark, sf0001).collect()
    assert len(rows) == 3 * 7 + 2 * 3 == len({(r["variant"], r["topic"]) for r in rows})
    reduced = {r["topic"]: r for r in rows if r["variant"] == "build_dictionary_corpus"}
    assert all(r["n_test"] <= reduced[r["topic"]]["n_test"] for r in rows if r["variant"] == "dictionary_corpus_min_words")
