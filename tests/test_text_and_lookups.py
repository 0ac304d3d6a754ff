"""Text expressions and lexicon lookups on small hand-made rows, odd ones included."""

from __future__ import annotations

import pytest

from disruptext.functions import text as T
from disruptext.operators import corpus as C
from disruptext.operators.lexicon import expand_dictionary
from disruptext.operators.lookup import KEEP, LOOKUP, REMOVE, REPLACE, first_line_wins, map_tokens, map_tokens_chain, sized_for_join, word_set

# Made-up lexicons for the tests: a stop list, a lemma table and a ranked vocabulary.
STOP = ["e", " per ", "più"]
LEMMAS = [("tubo", "tubi"), ("strada", "strade"), ("ramo", "rami"), ("rame", "rami"),
          ("rompere", "rotti"), ("stato", "stati"), ("essere", "stato")]
VOCAB = ["acqua", "tubo", "strada", "ramo", "rame", "viabilità"]
EXPANDED = [("acqua", "acqua"), ("tubo", "tubo"), ("tubi", "tubo"), ("strada", "strada"), ("strade", "strada"),
            ("ramo", "ramo"), ("rami", "ramo"), ("rame", "rame"), ("rami", "rame"), ("viabilità", "viabilità")]
# Made-up input texts with the expected result of each chain of steps.
ROWS = [
    (1, "Tubi rotti: manca l'acqua per 24h", "tubi rotti manca l acqua per 24h", "tubi acqua", "tubo acqua",
     "tubo rompere manca l acqua h"),
    (2, "Rami e strade, viabilità più lenta", "rami e strade viabilit pi lenta", "rami strade", "ramo strada",
     "ramo strada viabilit pi lenta"),
    (3, "ACQUA, tubi, acqua!", "acqua tubi acqua", "acqua tubi acqua", "acqua tubo acqua", "acqua tubo acqua"),
    (4, "stati stato", "stati stato", "", "", "stato essere"),
    (5, "!!!", "", "", "", ""),
]


@pytest.fixture(scope="module")
def lex(spark):
    lemma_df = spark.createDataFrame([(i + 1, l, f) for i, (l, f) in enumerate(LEMMAS)], "ord long, lemma string, form string")
    vocab_df = spark.createDataFrame([(i + 1, t, 100 - i) for i, t in enumerate(VOCAB)], "rank int, term string, n long")
    dictionary = expand_dictionary(vocab_df, lemma_df)
    stop_df = spark.createDataFrame([(w,) for w in STOP], "word string")
    return {
        "lemma_df": lemma_df,
        "vocab_df": vocab_df,
        "dictionary_df": dictionary,
        "dictionary": sized_for_join(first_line_wins(dictionary, "form", "lemma")),
        "lemmas": sized_for_join(first_line_wins(lemma_df, "form", "lemma")),
        "stop": sized_for_join(word_set(stop_df)),
    }


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(r[0], r[1]) for r in ROWS], "id long, raw string")


def test_expand_dictionary_keeps_order_and_repeats(lex):
    got = [(r["form"], r["lemma"]) for r in lex["dictionary_df"].orderBy("ord").collect()]
    assert got == EXPANDED
    assert [r["ord"] for r in lex["dictionary_df"].orderBy("ord").collect()] == list(range(1, 11))


def _chain(df, steps, unicode=False):
    src = df.select("id", T.split_words(T.normalize_text("raw", unicode)).alias("tokens"))
    out = map_tokens_chain(src, ["id"], "tokens", steps, "t")
    return {r["id"]: " ".join(r["t"]) for r in out.collect()}


def test_normalize(texts):
    got = {r["id"]: r["n"] for r in texts.select("id", T.normalize_text("raw").alias("n")).collect()}
    assert got == {r[0]: r[2] for r in ROWS}


def test_keep_dictionary_words(texts, lex):
    assert _chain(texts, [(lex["dictionary"], KEEP)]) == {r[0]: r[3] for r in ROWS}


def test_reduce_to_dictionary(texts, lex):
    assert _chain(texts, [(lex["dictionary"], LOOKUP)]) == {r[0]: r[4] for r in ROWS}


def test_reduce_to_dictionary_unicode_keeps_accented_words(texts, lex):
    assert _chain(texts, [(lex["dictionary"], LOOKUP)], unicode=True)[2] == "ramo strada viabilità"


def test_letters_stop_words_then_lemmas(texts, lex):
    src = texts.select("id", T.split_words(T.letters_only(T.normalize_text("raw"))).alias("tokens"))
    out = map_tokens_chain(src, ["id"], "tokens", [(lex["stop"], REMOVE), (lex["lemmas"], REPLACE)], "t")
    assert {r["id"]: " ".join(r["t"]) for r in out.collect()} == {r[0]: r[5] for r in ROWS}


def test_lemmatize_keeps_token_count(texts, lex):
    src = texts.select("id", T.split_words(T.normalize_text("raw")).alias("tokens"))
    out = map_tokens(src, ["id"], "tokens", lex["lemmas"], REPLACE, "t").join(src, "id")
    assert all(len(r["t"]) == len(r["tokens"]) for r in out.collect())


def test_null_tokens_stay_null(spark, lex):
    df = spark.createDataFrame([(1, None), (2, [])], "id long, tokens array<string>")
    got = {r["id"]: r["t"] for r in map_tokens(df, ["id"], "tokens", lex["stop"], REMOVE, "t").collect()}
    assert got == {1: None, 2: []}


def test_normalize_is_idempotent_and_lower_case(texts):
    once = texts.select("id", T.normalize_text("raw").alias("a"))
    twice = once.select("id", "a", T.normalize_text("a").alias("b"))
    assert all(r["a"] == r["b"] for r in twice.collect())
    uni = texts.select(T.normalize_text("raw", unicode=True).alias("a")).select("a", T.normalize_text("a", True).alias("b"))
    assert all(r["a"] == r["b"] for r in uni.collect())


def test_html_to_text_drops_scripts_styles_comments(spark):
    # A made-up page whose script string holds a closing tag.
    html = '<style>p{}</style><script>x="</p>"</script><p>a &amp;lt; b</p><!-- c -->'
    df = spark.createDataFrame([(html,), (None,), ("<b>x</b>&nbsp;",)], "h string")
    got = [r[0] for r in df.select(T.html_to_text("h")).collect()]
    assert got == ["a &lt; b", None, "x  "]


def test_squeeze_whitespace(spark):
    df = spark.createDataFrame([("a\n  \n  \nb",), ("  \n\t x  y\n",), ("\n",), ("   ",), ("a  b",), (None,)], "t string")
    got = [r[0] for r in df.select(T.squeeze_whitespace("t")).collect()]
    assert got == ["a b", " x y\n", "", "", "a  b", None]


def test_letters_only(spark):
    df = spark.createDataFrame([("a1b",), ("l'acqua\tè",), (None,)], "t string")
    assert [r[0] for r in df.select(T.letters_only("t")).collect()] == ["ab", "lacqua", None]


def test_label_from_flag(spark):
    df = spark.createDataFrame([("true",), ("  true",), ("false",), ("TRUE",), (None,)], "f string")
    assert [r[0] for r in df.select(T.label_from_flag("f")).collect()] == [1.0, 1.0, 0.0, 0.0, None]


def test_word_and_char_counts(spark):
    df = spark.createDataFrame([("a  b\tc",), ("",), ("  ",), ("x y",), (None,)], "t string")
    got = [(r[0], r[1]) for r in df.select(T.word_count("t"), T.char_count("t")).collect()]
    assert got == [(3, 6), (0, 0), (0, 2), (1, 3), (None, None)]


def test_snippet_and_concat(spark):
    long = "é" * 151
    df = spark.createDataFrame([(long, "t"), ("x" * 150, None), (None, None), ("", "t")], "d string, title string")
    got = df.select(T.snippet("d"), T.concat_fields("d", "title")).collect()
    assert got[0][0] == "é" * 147 + "..." and len(got[0][0]) == 150
    assert got[1][0] == "x" * 150 and got[2][0] is None
    assert [r[1] for r in got] == [long + " t", "x" * 150, "", " t"]


def test_parse_number_or_zero(spark):
    df = spark.createDataFrame([("",), ("0.25",), ("1.0E-5",)], "s string")
    assert [r[0] for r in df.select(T.to_double_or_zero("s")).collect()] == [0.0, 0.25, 1e-5]


def test_prepare_for_scoring_keeps_empty(spark, lex):
    df = spark.createDataFrame([(1, "Tubi rotti!"), (2, None), (3, ""), (4, "nulla")], "id long, notizia string")
    got = {r["id"]: r["reduced"] for r in C.prepare_for_scoring(df, lex["dictionary"]).collect()}
    assert got == {1: "tubo", 2: "", 3: "", 4: ""}


def test_plan_has_no_python_or_cartesian(texts, lex):
    src = texts.select("id", T.split_words(T.normalize_text("raw")).alias("tokens"))
    plan = map_tokens(src, ["id"], "tokens", lex["dictionary"], LOOKUP, "t")._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "Cartesian" not in plan and "BroadcastNestedLoop" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_first_line_wins(spark):
    df = spark.createDataFrame([(2, "rami", "rame"), (1, "rami", "ramo"), (3, "x", "y")], "ord long, form string, lemma string")
    got = {r["_lex_token"]: r["_lex_value"] for r in first_line_wins(df, "form", "lemma").collect()}
    assert got == {"rami": "ramo", "x": "y"}
