"""Corpus recipes: from alert tables to labelled text, each one lazy DataFrame plan.

Every recipe returns the long layout ``id, topic, text, label`` (one row per alert and topic) or,
for the unlabelled ones, one row per alert. The recipes differ in which text they read and in
which lexicon steps they apply, and those differences are kept apart on purpose: the closed
dictionary recipe has no stop-word step, because some stop words are dictionary terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from disruptext.functions.hashing import term_bucket
from disruptext.functions.text import (
    html_to_text,
    join_words,
    letters_only,
    normalize_text,
    split_words,
    token_count,
)
from disruptext.operators.documents import (
    chunk_texts,
    piece_tokens,
    to_long,
    token_documents,
    topic_flags,
)
from disruptext.operators.lookup import (
    LOOKUP,
    REMOVE,
    REPLACE,
    Lexicon,
    first_line_wins,
    map_tokens,
    sized_for_join,
    word_set,
)
from disruptext.topics import CAUSE_TOPICS, TOPICS



def dictionary_lexicon(dictionary_pairs: DataFrame) -> Lexicon:
    """Form -> lemma of the lowest-ord line of a closed dictionary."""
    return sized_for_join(first_line_wins(dictionary_pairs, "form", "lemma"))


def lemma_lexicon(lemma_pairs: DataFrame) -> Lexicon:
    """Form -> lemma of the lowest-ord line of the full lemma table."""
    return sized_for_join(first_line_wins(lemma_pairs, "form", "lemma"))


def stop_lexicon(stop_words: DataFrame) -> Lexicon:
    """The stop list, each word trimmed of its padding spaces."""
    return sized_for_join(word_set(stop_words, "word"))


def _labelled(texts: DataFrame, categories: DataFrame, infrastructures: DataFrame | None, topics: list[str]) -> DataFrame:
    flagged = topic_flags(texts.select("alert_id", "text"), categories, infrastructures)
    long = to_long(flagged, ["alert_id", "text"], topics)
    return long.select(F.col("alert_id").alias("id"), "topic", "text", F.col("label").cast("boolean"))


def dictionary_texts(alerts: DataFrame, entries: DataFrame, dictionary: Lexicon) -> DataFrame:
    """alert_id, text: each alert's normalised document reduced to dictionary lemmas, if not empty."""
    docs = token_documents(alerts, entries, lambda c: normalize_text(c), [(dictionary, LOOKUP)])
    return drop_empty_documents(docs)


def dictionary_corpus(
    alerts: DataFrame,
    entries: DataFrame,
    categories: DataFrame,
    infrastructures: DataFrame,
    dictionary: Lexicon,
) -> DataFrame:
    """The main corpus: title and entries, normalised, reduced to dictionary lemmas, seven labels.

    Tokens outside the dictionary are dropped; alerts left with no token are left out.
    """
    return _labelled(dictionary_texts(alerts, entries, dictionary), categories, infrastructures, TOPICS)


def drop_empty_documents(df: DataFrame, text: str = "text") -> DataFrame:
    """Rows whose text has at least one token left after cleaning."""
    return df.where(token_count(text) > 0)


def min_words(corpus: DataFrame, n: int = 11) -> DataFrame:
    """Corpus rows whose text has at least ``n`` tokens, repeats counted."""
    return corpus.where(token_count("text") >= n)


def short_documents(corpus: DataFrame, n: int = 11) -> DataFrame:
    """One row per corpus document below ``n`` tokens, with its token and character counts."""
    docs = corpus.select("id", "text").dropDuplicates(["id"])
    return docs.where(token_count("text") < n).select(
        "id", token_count("text").alias("n_words"), F.length("text").alias("n_chars")
    )


def document_sizes(chunks: DataFrame) -> DataFrame:
    """id, n_words, n_chars of each document with a token, from its pieces (alert_id, text) joined by spaces."""
    sizes = chunks.where("text != ''").groupBy(F.col("alert_id").alias("id"))
    return sizes.agg(
        F.sum(token_count("text")).cast("int").alias("n_words"),
        (F.sum(F.length("text")) + F.count("*") - 1).cast("int").alias("n_chars"),
    )


def lemma_corpus(
    alerts: DataFrame,
    entries: DataFrame,
    categories: DataFrame,
    infrastructures: DataFrame,
    stop_words: Lexicon,
    lemmas: Lexicon,
) -> DataFrame:
    """The open-vocabulary corpus: letters only, stop words removed, then every word lemmatised."""
    return _labelled(lemma_texts(alerts, entries, stop_words, lemmas), categories, infrastructures, TOPICS)


def lemma_texts(alerts: DataFrame, entries: DataFrame, stop_words: Lexicon, lemmas: Lexicon) -> DataFrame:
    """alert_id, text: letters only, stop words removed before lemmatising; empty texts left out."""
    docs = token_documents(
        alerts,
        entries,
        lambda c: letters_only(normalize_text(c)),
        [(stop_words, REMOVE), (lemmas, REPLACE)],
    )
    return drop_empty_documents(docs)


def _of_known_alerts(chunks: DataFrame, alerts: DataFrame, column: str = "text") -> DataFrame:
    return chunks.select("alert_id", column).join(alerts.select("alert_id").distinct(), "alert_id", "left_semi")


def lemma_chunks(alerts: DataFrame, entries: DataFrame, stop_words: Lexicon, lemmas: Lexicon) -> DataFrame:
    """alert_id, text: the lemma corpus in pieces of bounded size, to count its tokens.

    An alert may hold a large share of all entries; its whole text is never built. Alerts missing
    from the alerts table are left out.
    """
    steps = [(stop_words, REMOVE), (lemmas, REPLACE)]
    return _of_known_alerts(chunk_texts(alerts, entries, lambda c: letters_only(normalize_text(c)), steps), alerts)


def lemma_tokens(alerts: DataFrame, entries: DataFrame, stop_words: Lexicon, lemmas: Lexicon) -> DataFrame:
    """alert_id, term: every token of the lemma corpus in no order, to count them. Unknown alerts are left out."""
    steps = [(stop_words, REMOVE), (lemmas, REPLACE)]
    return _of_known_alerts(piece_tokens(alerts, entries, lambda c: letters_only(normalize_text(c)), steps), alerts, "term")


def dictionary_chunks(alerts: DataFrame, entries: DataFrame, dictionary: Lexicon) -> DataFrame:
    """alert_id, text: the dictionary corpus in pieces of bounded size, to count or hash its tokens."""
    return _of_known_alerts(chunk_texts(alerts, entries, lambda c: normalize_text(c), [(dictionary, LOOKUP)]), alerts)


def document_chunks(alerts: DataFrame, entries: DataFrame) -> DataFrame:
    """alert_id, text: the normalised alert documents in pieces of bounded size."""
    return _of_known_alerts(chunk_texts(alerts, entries, lambda c: normalize_text(c), []), alerts)


def dictionary_term_counts(alerts: DataFrame, entries: DataFrame, dictionary: Lexicon) -> DataFrame:
    """alert_id, term, n: each alert's dictionary-corpus terms as the tokeniser sees them.

    Terms are the whitespace-separated tokens of the text, counted per alert from
    the bounded chunk texts, so the text of an alert with a large share of all entries is never
    built. Alerts missing from the alerts table are left out.
    """
    terms = F.explode(F.split("text", "\\s+")).alias("term")
    tokens = dictionary_chunks(alerts, entries, dictionary).select("alert_id", terms).where(F.col("term") != "")
    return tokens.groupBy("alert_id", "term").agg(F.count(F.lit(1)).alias("n"))


def term_buckets(term_counts: DataFrame, num_features: int, key: str = "alert_id") -> DataFrame:
    """key, bucket, n: term counts folded into HashingTF buckets, computed once per distinct term."""
    buckets = term_counts.select("term").distinct().select("term", term_bucket("term", num_features).alias("bucket"))
    return term_counts.join(buckets, "term").groupBy(key, "bucket").agg(F.sum("n").alias("n"))


def _body_and_title(alerts: DataFrame, body: str, to_text=None) -> DataFrame:
    """Distinct alerts with the normalised tokens of a body column followed by those of the title.

    The text work runs before the deduplicating shuffle.
    """
    raw = alerts.select("alert_id", "title", body)
    text = to_text(F.col(body)) if to_text else F.col(body)
    tokens = F.concat(
        split_words(normalize_text(F.coalesce(text, F.lit("")))),
        split_words(normalize_text(F.coalesce(F.col("title"), F.lit("")))),
    )
    return raw.select("alert_id", tokens.alias("tokens")).dropDuplicates(["alert_id"])


def html_corpus(alerts: DataFrame, categories: DataFrame, stop_words: Lexicon) -> DataFrame:
    """Page text and title without stop words, with the three cause labels; empty texts kept."""
    src = _body_and_title(alerts, "html", html_to_text)
    texts = map_tokens(src, ["alert_id"], "tokens", stop_words, REMOVE).select("alert_id", join_words("tokens").alias("text"))
    return _labelled(texts, categories, None, list(CAUSE_TOPICS))


def description_corpus(alerts: DataFrame, categories: DataFrame, stop_words: Lexicon) -> DataFrame:
    """Description and title without stop words, with the three cause labels; empty texts kept."""
    src = _body_and_title(alerts, "description")
    texts = map_tokens(src, ["alert_id"], "tokens", stop_words, REMOVE).select("alert_id", join_words("tokens").alias("text"))
    return _labelled(texts, categories, None, list(CAUSE_TOPICS))


def html_lemma_corpus(alerts: DataFrame, lemmas: Lexicon) -> DataFrame:
    """alert_id, text: the lemmatised page text of every distinct alert, unlabelled."""
    src = alerts.select("alert_id", "html").select(
        "alert_id", split_words(normalize_text(F.coalesce(html_to_text(F.col("html")), F.lit("")))).alias("tokens")
    ).dropDuplicates(["alert_id"])
    return map_tokens(src, ["alert_id"], "tokens", lemmas, REPLACE).select("alert_id", join_words("tokens").alias("text"))


def prepare_for_scoring(df: DataFrame, dictionary: Lexicon, key: str = "id", text: str = "notizia", out: str = "reduced") -> DataFrame:
    """key, reduced: raw item text normalised and reduced to dictionary lemmas; empty kept.

    Null or empty text gives the empty string. Rows must be unique on ``key``.
    """
    src = df.select(key, split_words(normalize_text(F.coalesce(F.col(text), F.lit("")))).alias("tokens"))
    return map_tokens(src, [key], "tokens", dictionary, LOOKUP).select(key, join_words("tokens").alias(out))


def wide_labels(corpus: DataFrame, topics: list[str] = TOPICS) -> DataFrame:
    """One row per corpus document: id, text and one 0/1 label column per topic."""
    return corpus.groupBy("id").agg(
        F.first("text").alias("text"),
        *[F.max(F.when(F.col("topic") == t, F.col("label").cast("double"))).alias(t) for t in topics],
    )
