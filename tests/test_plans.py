"""Plan checks: the corpus recipes stay in the JVM and never pair rows without keys."""

from __future__ import annotations

import os

import pytest

from disruptext.operators import corpus as C
from disruptext.operators.documents import assemble_documents
from disruptext.sources.tables import Tables
from tests.conftest import data_root

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _recipes(t: Tables):
    stop, lemmas, dictionary = C.stop_lexicon(t.stop_words), C.lemma_lexicon(t.lemma_pairs), C.dictionary_lexicon(t.dictionary_pairs)
    return {
        "documents": assemble_documents(t.alerts, t.alert_entries),
        "dictionary": C.dictionary_corpus(t.alerts, t.alert_entries, t.alert_categories, t.alert_infrastructures, dictionary),
        "lemma": C.lemma_corpus(t.alerts, t.alert_entries, t.alert_categories, t.alert_infrastructures, stop, lemmas),
        "html": C.html_corpus(t.alerts, t.alert_categories, stop),
        "description": C.description_corpus(t.alerts, t.alert_categories, stop),
        "html_lemma": C.html_lemma_corpus(t.alerts, lemmas),
        "scoring": C.prepare_for_scoring(t.classifications, dictionary),
    }


@pytest.mark.parametrize("name", ["documents", "dictionary", "lemma", "html", "description", "html_lemma", "scoring"])
def test_recipe_plan_is_jvm_only_without_cartesian(spark, name):
    t = Tables(spark, os.path.join(data_root(), "sf0.01"))
    plan = _recipes(t)[name]._jdf.queryExecution().executedPlan().toString()
    assert not [f for f in FORBIDDEN if f in plan]
    if name not in ("documents",):
        assert "BroadcastHashJoin" in plan


def test_scans_read_only_needed_columns(spark):
    t = Tables(spark, os.path.join(data_root(), "sf0.01"))
    plan = C.description_corpus(t.alerts, t.alert_categories, C.stop_lexicon(t.stop_words))._jdf.queryExecution().executedPlan().toString()
    alert_scans = [line for line in plan.splitlines() if "alerts.parquet" in line and "ReadSchema" in line]
    assert alert_scans and all("html" not in line.split("ReadSchema")[1] for line in alert_scans)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_features_of_pieces_equal_those_of_the_text(spark, folder):
    from pyspark.ml.functions import vector_to_array

    from disruptext.operators import models as MD

    t = Tables(spark, os.path.join(data_root(), folder))
    lex = C.dictionary_lexicon(t.dictionary_pairs)
    counted = MD.document_features(C.dictionary_chunks(t.alerts, t.alert_entries, lex), {"features": 246})
    hashed = MD.featurize(C.dictionary_texts(t.alerts, t.alert_entries, lex), 246)
    a = {r[0]: r[1] for r in counted.select("alert_id", vector_to_array("features")).collect()}
    b = {r[0]: r[1] for r in hashed.select("alert_id", vector_to_array("features")).collect()}
    assert a == b and len(a) > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counted_tokens_are_those_of_the_texts(spark, folder):
    t = Tables(spark, os.path.join(data_root(), folder))
    source = t.alerts, t.alert_entries, C.stop_lexicon(t.stop_words), C.lemma_lexicon(t.lemma_pairs)
    tokens = C.lemma_tokens(*source)
    of_texts = C.lemma_texts(*source).selectExpr("alert_id", "explode(split(text, ' ')) as term")
    counts, expected = ({tuple(r) for r in x.groupBy("alert_id", "term").count().collect()} for x in (tokens, of_texts))
    assert counts == expected and counts
    # nothing is sorted or put together again
    assert "sort_array" not in tokens._jdf.queryExecution().optimizedPlan().toString()
