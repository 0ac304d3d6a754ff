"""Jobs that apply one text operator to a column of the alert tables.

They are the building blocks of the corpus recipes, exposed one at a time so that each can be
inspected on real rows. Rows repeating a key are exact copies and are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from disruptext.functions import text as T
from disruptext.operators import corpus as C
from disruptext.operators import features as FE
from disruptext.operators.documents import distinct_alerts
from disruptext.operators import lookup as LK
from disruptext.plans.corpus_jobs import HTML_TEXT_SQL_EXPR
from disruptext.sources.tables import Tables

_WS = "[ \\t\\n\\r\\f\\x0B]"
_DISTINCT_ALERTS = "(SELECT alert_id, any_value(title) AS title, any_value(description) AS description, " \
    "any_value(html) AS html, any_value(source) AS source FROM alerts GROUP BY alert_id)"
_DISTINCT_ENTRIES = "(SELECT DISTINCT entry_id, entry FROM alert_entries)"
_NORM_DESC = "trim(lower(regexp_replace(description, '[^a-zA-Z0-9_]+', ' ', 'g')))"
_NORM_TITLE = "trim(lower(regexp_replace(title, '[^a-zA-Z0-9_]+', ' ', 'g')))"


def _alerts(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return distinct_alerts(Tables(spark, data_dir).alerts, *cols)


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).alert_entries.select("entry_id", "entry").dropDuplicates(["entry_id"])


def html_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of each alert's web page."""
    return _alerts(spark, data_dir, "html").select("alert_id", T.html_to_text("html").alias("text"))


HTML_TO_TEXT_SQL = f"SELECT alert_id, {HTML_TEXT_SQL_EXPR.format(col='html')} AS text FROM {_DISTINCT_ALERTS}"


def squeeze_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert entries with blank lines emptied and whitespace runs turned into one space."""
    return _entries(spark, data_dir).select("entry_id", T.squeeze_whitespace("entry").alias("entry"))


SQUEEZE_WHITESPACE_SQL = f"""SELECT entry_id,
  regexp_replace(regexp_replace(entry, '(?m)^{_WS}*$', '', 'g'), '{_WS}{{2,}}', ' ', 'g') AS entry
FROM {_DISTINCT_ENTRIES}"""


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert descriptions as lower-case ASCII words separated by single spaces."""
    return _alerts(spark, data_dir, "description").select("alert_id", T.normalize_text("description").alias("text"))


NORMALIZE_TEXT_SQL = f"SELECT alert_id, {_NORM_DESC} AS text FROM {_DISTINCT_ALERTS}"


def normalize_text_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert descriptions lower-cased with Unicode letters and digits kept as word characters."""
    return _alerts(spark, data_dir, "description").select(
        "alert_id", T.normalize_text("description", unicode=True).alias("text")
    )


NORMALIZE_TEXT_UNICODE_SQL = f"""SELECT alert_id,
  trim(regexp_replace(lower(description), '[^\\p{{L}}\\p{{N}}_]+', ' ', 'g')) AS text FROM {_DISTINCT_ALERTS}"""


def letters_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert titles stripped down to ASCII letters and spaces."""
    return _alerts(spark, data_dir, "title").select("alert_id", T.letters_only("title").alias("text"))


LETTERS_ONLY_SQL = f"SELECT alert_id, regexp_replace(title, '[^a-zA-Z ]', '', 'g') AS text FROM {_DISTINCT_ALERTS}"


def _mapped_words(df: DataFrame, col: str, lexicon, lookup) -> DataFrame:
    src = df.select("alert_id", T.split_words(T.normalize_text(col)).alias("tokens"))
    return lookup(src, ["alert_id"], "tokens", lexicon).select("alert_id", T.join_words("tokens").alias("text"))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised alert titles without stop words, other words in order with repeats."""
    t = Tables(spark, data_dir)
    return _mapped_words(distinct_alerts(t.alerts, "title"), "title", C.stop_lexicon(t.stop_words), LK.remove_stop_words)


REMOVE_STOP_WORDS_SQL = f"""
WITH stop AS (SELECT list(DISTINCT trim(word)) AS s FROM stop_words)
SELECT alert_id, array_to_string(list_filter(list_filter(string_split({_NORM_TITLE}, ' '), lambda x: x <> ''),
                                 lambda x: NOT list_contains(stop.s, x)), ' ') AS text
FROM {_DISTINCT_ALERTS}, stop
"""


def lemmatize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised alert descriptions with each word replaced once by its first-listed lemma."""
    t = Tables(spark, data_dir)
    return _mapped_words(distinct_alerts(t.alerts, "description"), "description", C.lemma_lexicon(t.lemma_pairs), LK.lemmatize)


def _lexicon_words_sql(table: str, body: str) -> str:
    return f"""
WITH lex AS (SELECT form, arg_min(lemma, ord) AS lemma FROM {table} GROUP BY form),
m AS (SELECT map(list(form), list(lemma)) AS m FROM lex)
SELECT alert_id, array_to_string({body}, ' ') AS text
FROM {_DISTINCT_ALERTS}, m
"""


_DESC_TOKENS = f"list_filter(string_split({_NORM_DESC}, ' '), lambda x: x <> '')"
LEMMATIZE_TOKENS_SQL = _lexicon_words_sql("lemma_pairs", f"list_transform({_DESC_TOKENS}, lambda x: coalesce(m.m[x], x))")


def keep_dictionary_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised alert descriptions keeping only accepted dictionary forms, unchanged."""
    t = Tables(spark, data_dir)
    return _mapped_words(distinct_alerts(t.alerts, "description"), "description", C.dictionary_lexicon(t.dictionary_pairs), LK.keep_dictionary_words)


KEEP_DICTIONARY_WORDS_SQL = _lexicon_words_sql(
    "dictionary_pairs", f"list_filter({_DESC_TOKENS}, lambda x: m.m[x] IS NOT NULL)"
)


def reduce_to_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised alert descriptions mapped to dictionary lemmas, other words dropped."""
    t = Tables(spark, data_dir)
    return _mapped_words(distinct_alerts(t.alerts, "description"), "description", C.dictionary_lexicon(t.dictionary_pairs), LK.reduce_to_dictionary)


REDUCE_TO_DICTIONARY_SQL = _lexicon_words_sql(
    "dictionary_pairs", f"list_filter(list_transform({_DESC_TOKENS}, lambda x: m.m[x]), lambda x: x IS NOT NULL)"
)


def prepare_for_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted items reduced to the dictionary text that the models score."""
    t = Tables(spark, data_dir)
    return C.prepare_for_scoring(t.classifications.select("id", "notizia"), C.dictionary_lexicon(t.dictionary_pairs))


# Dictionary text of every classified item, the input of the saved models.
PREPARE_FOR_SCORING_SQL = """
WITH lex AS (SELECT form, arg_min(lemma, ord) AS lemma FROM dictionary_pairs GROUP BY form),
m AS (SELECT map(list(form), list(lemma)) AS m FROM lex)
SELECT id, array_to_string(list_filter(list_transform(
    list_filter(string_split(trim(lower(regexp_replace(coalesce(notizia, ''), '[^a-zA-Z0-9_]+', ' ', 'g'))), ' '),
                lambda x: x <> ''), lambda x: m.m[x]), lambda x: x IS NOT NULL), ' ') AS reduced
FROM classifications, m
"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and characters of every distinct alert entry."""
    return _entries(spark, data_dir).select(
        "entry_id", T.word_count("entry").alias("n_words"), T.char_count("entry").alias("n_chars")
    )


WORD_COUNT_SQL = f"""SELECT entry_id, len(regexp_extract_all(entry, '[^ \\t\\n\\r\\f\\x0B]+'))::INTEGER AS n_words,
  length(entry)::INTEGER AS n_chars FROM {_DISTINCT_ENTRIES}"""


def concat_title_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each alert's description and title as one text, body first."""
    return _alerts(spark, data_dir, "title", "description").select(
        "alert_id", T.concat_fields("description", "title").alias("text")
    )


CONCAT_TITLE_BODY_SQL = f"SELECT alert_id, concat_ws(' ', description, title) AS text FROM {_DISTINCT_ALERTS}"


def snippet_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 150-character preview of each classified item's text."""
    return Tables(spark, data_dir).classifications.select("id", T.snippet("notizia", 150).alias("snippet"))


SNIPPET_TEXT_SQL = """SELECT id, CASE WHEN length(notizia) > 150 THEN substring(notizia, 1, 147) || '...'
  ELSE notizia END AS snippet FROM classifications"""


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert descriptions as lower-case tokens split at whitespace runs, with Spark ML's tokenizer."""
    return FE.tokenize(_alerts(spark, data_dir, "description"), "description").select("alert_id", "tokens")


TOKENIZE_SQL = f"""SELECT alert_id, list_filter(regexp_split_to_array(lower(coalesce(description, '')), '{_WS}+'),
  lambda x: x <> '') AS tokens FROM {_DISTINCT_ALERTS}"""


def tokenize_simple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert descriptions split at every single whitespace character, with Spark ML's simple tokenizer."""
    return FE.tokenize_simple(_alerts(spark, data_dir, "description"), "description").select("alert_id", "tokens")


TOKENIZE_SIMPLE_SQL = f"""
WITH d AS (SELECT alert_id, lower(coalesce(description, '')) AS d FROM {_DISTINCT_ALERTS})
SELECT alert_id, CASE WHEN d = '' THEN [''] WHEN regexp_replace(d, '{_WS}+$', '') = '' THEN []::VARCHAR[]
  ELSE regexp_split_to_array(regexp_replace(d, '{_WS}+$', ''), '{_WS}') END AS tokens FROM d
"""


def hash_term_counts(spark: SparkSession, data_dir: str, num_features: int = 600) -> DataFrame:
    """id, bucket, n: each reduced item's term counts in hashed buckets, as the models see them."""
    t = Tables(spark, data_dir)
    reduced = C.prepare_for_scoring(t.classifications.select("id", "notizia"), C.dictionary_lexicon(t.dictionary_pairs))
    return FE.hash_term_counts(reduced.select("id", T.split_words("reduced").alias("terms")), "id", "terms", num_features)


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publisher values numbered by descending alert count, ties by name."""
    alerts = _alerts(spark, data_dir, "source")
    counts = alerts.groupBy("source").agg(F.count(F.lit(1)).alias("n_alerts"))
    return FE.index_labels(alerts, "source").transform(counts).select("source", "n_alerts", "label_index")


INDEX_LABELS_SQL = f"""SELECT source, count(*) AS n_alerts,
  (row_number() OVER (ORDER BY count(*) DESC, source) - 1)::DOUBLE AS label_index
FROM {_DISTINCT_ALERTS} GROUP BY source"""


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each alert's source index mapped back to the source name through the fitted labels."""
    alerts = _alerts(spark, data_dir, "source")
    model = FE.index_labels(alerts, "source")
    return FE.decode_labels(model.transform(alerts), model).select("alert_id", "label_index", "decoded")


DECODE_LABELS_SQL = f"""
WITH idx AS ({INDEX_LABELS_SQL})
SELECT a.alert_id, idx.label_index, idx.source AS decoded FROM {_DISTINCT_ALERTS} a JOIN idx USING (source)
"""
