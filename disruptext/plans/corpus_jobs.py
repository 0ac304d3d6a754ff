"""Jobs that build documents, flags, splits and labelled corpora from the alert tables.

Each job takes a Spark session and the folder holding the tables and returns a DataFrame. The
SQL constants beside them state the same results for DuckDB over the same tables (registered as
views under their table names); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from disruptext.operators import corpus as C
from disruptext.operators.documents import (
    assemble_documents,
    category_flags,
    distinct_alerts,
    infrastructure_flags,
    select_by_ids,
    to_long,
    topic_flags,
)
from disruptext.operators.split import hash_bucket, train_test_split
from disruptext.session import data_tag, run_dir
from disruptext.sources.csv import read_topic_corpora, write_topic_corpora
from disruptext.sources.tables import Tables
from disruptext.topics import TOPICS

# ---------------------------------------------------------------------------------------------
# Shared SQL pieces (DuckDB).

# Each alert's document: title, then its distinct entries by entry id, one space apart.
ALERT_DOCUMENTS_SQL = """
WITH t AS (SELECT alert_id, any_value(title) AS title FROM alerts GROUP BY alert_id),
e AS (SELECT DISTINCT entry_id, alert_id, entry FROM alert_entries),
agg AS (SELECT alert_id, string_agg(entry, ' ' ORDER BY entry_id) AS ents, count(*) AS n
        FROM e GROUP BY alert_id)
SELECT t.alert_id, concat_ws(' ', t.title, agg.ents) AS document, coalesce(agg.n, 0)::BIGINT AS n_entries
FROM t LEFT JOIN agg USING (alert_id)
"""

# The seven topic flags of every distinct alert.
TOPIC_FLAGS_SQL = """
WITH a AS (SELECT DISTINCT alert_id FROM alerts),
cat AS (SELECT alert_id, bool_or(category_id = 101) AS guasto, bool_or(category_id = 102) AS manutenzione,
               bool_or(category_id = 103) AS maltempo FROM alert_categories GROUP BY alert_id),
inf AS (SELECT alert_id, bool_or(infrastructure_id = 48) AS idrico, bool_or(infrastructure_id = 49) AS stradale,
               bool_or(infrastructure_id = 50) AS telecomunicazioni, bool_or(infrastructure_id = 51) AS elettrico
        FROM alert_infrastructures GROUP BY alert_id)
SELECT a.alert_id,
       coalesce(cat.guasto, false) AS guasto, coalesce(cat.manutenzione, false) AS manutenzione,
       coalesce(cat.maltempo, false) AS maltempo, coalesce(inf.idrico, false) AS idrico,
       coalesce(inf.stradale, false) AS stradale, coalesce(inf.telecomunicazioni, false) AS telecomunicazioni,
       coalesce(inf.elettrico, false) AS elettrico
FROM a LEFT JOIN cat USING (alert_id) LEFT JOIN inf USING (alert_id)
"""

# Dictionary corpus text of every alert whose reduced text is not empty.
DICTIONARY_TEXT_SQL = f"""
WITH docs AS ({ALERT_DOCUMENTS_SQL}),
lex AS (SELECT form, arg_min(lemma, ord) AS lemma FROM dictionary_pairs GROUP BY form),
m AS (SELECT map(list(form), list(lemma)) AS m FROM lex),
red AS (
  SELECT d.alert_id,
         array_to_string(list_filter(list_transform(
             list_filter(string_split(trim(lower(regexp_replace(d.document, '[^a-zA-Z0-9_]+', ' ', 'g'))), ' '),
                         lambda x: x <> ''),
             lambda x: m.m[x]), lambda x: x IS NOT NULL), ' ') AS text
  FROM docs d, m)
SELECT alert_id, text FROM red WHERE text <> ''
"""

# The main labelled corpus in long layout.
DICTIONARY_CORPUS_SQL = f"""
WITH txt AS ({DICTIONARY_TEXT_SQL}), fl AS ({TOPIC_FLAGS_SQL}),
w AS (SELECT txt.alert_id AS id, txt.text, fl.* EXCLUDE (alert_id) FROM txt JOIN fl USING (alert_id))
UNPIVOT w ON guasto, manutenzione, maltempo, idrico, stradale, telecomunicazioni, elettrico
INTO NAME topic VALUE label
"""

# Lemma corpus text: letters only, stop words out, then lemmas, of alerts with a non-empty text.
LEMMA_TEXT_SQL = f"""
WITH docs AS ({ALERT_DOCUMENTS_SQL}),
stop AS (SELECT list(DISTINCT trim(word)) AS s FROM stop_words),
lex AS (SELECT form, arg_min(lemma, ord) AS lemma FROM lemma_pairs GROUP BY form),
m AS (SELECT map(list(form), list(lemma)) AS m FROM lex),
red AS (
  SELECT d.alert_id,
         array_to_string(list_transform(
             list_filter(
                 list_filter(string_split(regexp_replace(
                     trim(lower(regexp_replace(d.document, '[^a-zA-Z0-9_]+', ' ', 'g'))), '[^a-zA-Z ]', '', 'g'), ' '),
                     lambda x: x <> ''),
                 lambda x: NOT list_contains(stop.s, x)),
             lambda x: coalesce(m.m[x], x)), ' ') AS text
  FROM docs d, stop, m)
SELECT alert_id, text FROM red WHERE text <> ''
"""

LEMMA_CORPUS_SQL = f"""
WITH txt AS ({LEMMA_TEXT_SQL}), fl AS ({TOPIC_FLAGS_SQL}),
w AS (SELECT txt.alert_id AS id, txt.text, fl.* EXCLUDE (alert_id) FROM txt JOIN fl USING (alert_id))
UNPIVOT w ON guasto, manutenzione, maltempo, idrico, stradale, telecomunicazioni, elettrico
INTO NAME topic VALUE label
"""

# html_to_text in DuckDB: the same regular expressions and entity order as the Spark expression;
# only ASCII spaces are trimmed, since DuckDB's trim would also strip U+00A0.
HTML_TEXT_SQL_EXPR = """
regexp_replace(regexp_replace(
  replace(replace(replace(replace(replace(replace(replace(replace(
    regexp_replace(regexp_replace(regexp_replace(regexp_replace({col},
      '(?is)<script\\b[^>]*>.*?</script\\s*>', ' ', 'g'),
      '(?is)<style\\b[^>]*>.*?</style\\s*>', ' ', 'g'),
      '(?s)<!--.*?-->', ' ', 'g'),
      '<[^>]*>', ' ', 'g'),
    '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', chr(160)), '&copy;', chr(169)),
    '&middot;', chr(183)), '&amp;', '&'),
  '[ \\t\\n\\r\\f\\x0B]+', ' ', 'g'), '^ +| +$', '', 'g')
"""


def _cause_corpus_sql(body: str) -> str:
    norm_body = f"trim(lower(regexp_replace(coalesce({body}, ''), '[^a-zA-Z0-9_]+', ' ', 'g')))"
    norm_title = "trim(lower(regexp_replace(coalesce(title, ''), '[^a-zA-Z0-9_]+', ' ', 'g')))"
    return f"""
WITH a AS (SELECT alert_id, any_value(title) AS title, any_value(description) AS description,
                  any_value(html) AS html FROM alerts GROUP BY alert_id),
stop AS (SELECT list(DISTINCT trim(word)) AS s FROM stop_words),
t AS (SELECT a.alert_id,
             array_to_string(list_filter(
                 list_concat(list_filter(string_split({norm_body}, ' '), lambda x: x <> ''),
                             list_filter(string_split({norm_title}, ' '), lambda x: x <> '')),
                 lambda x: NOT list_contains(stop.s, x)), ' ') AS text
      FROM a, stop),
cat AS (SELECT alert_id, bool_or(category_id = 101) AS guasto, bool_or(category_id = 102) AS manutenzione,
               bool_or(category_id = 103) AS maltempo FROM alert_categories GROUP BY alert_id),
w AS (SELECT t.alert_id AS id, t.text, coalesce(cat.guasto, false) AS guasto,
             coalesce(cat.manutenzione, false) AS manutenzione, coalesce(cat.maltempo, false) AS maltempo
      FROM t LEFT JOIN cat USING (alert_id))
UNPIVOT w ON guasto, manutenzione, maltempo INTO NAME topic VALUE label
"""


HTML_CORPUS_SQL = _cause_corpus_sql(HTML_TEXT_SQL_EXPR.format(col="html"))
DESCRIPTION_CORPUS_SQL = _cause_corpus_sql("description")

HTML_LEMMA_CORPUS_SQL = f"""
WITH a AS (SELECT alert_id, any_value(html) AS html FROM alerts GROUP BY alert_id),
lex AS (SELECT form, arg_min(lemma, ord) AS lemma FROM lemma_pairs GROUP BY form),
m AS (SELECT map(list(form), list(lemma)) AS m FROM lex)
SELECT a.alert_id, array_to_string(list_transform(
    list_filter(string_split(trim(lower(regexp_replace(coalesce({HTML_TEXT_SQL_EXPR.format(col="a.html")}, ''),
        '[^a-zA-Z0-9_]+', ' ', 'g'))), ' '), lambda x: x <> ''),
    lambda x: coalesce(m.m[x], x)), ' ') AS text
FROM a, m
"""

# ---------------------------------------------------------------------------------------------
# Documents, flags and id lists.


def alert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each alert's title followed by its entries in entry-id order, and its entry count."""
    t = Tables(spark, data_dir)
    return assemble_documents(t.alerts, t.alert_entries)


def category_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three cause flags of every distinct alert."""
    t = Tables(spark, data_dir)
    return category_flags(t.alerts.select("alert_id").distinct(), t.alert_categories)


CATEGORY_FLAGS_SQL = f"SELECT alert_id, guasto, manutenzione, maltempo FROM ({TOPIC_FLAGS_SQL})"


def infrastructure_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four infrastructure flags of every distinct alert."""
    t = Tables(spark, data_dir)
    return infrastructure_flags(t.alerts.select("alert_id").distinct(), t.alert_infrastructures)


INFRASTRUCTURE_FLAGS_SQL = f"SELECT alert_id, idrico, stradale, telecomunicazioni, elettrico FROM ({TOPIC_FLAGS_SQL})"


def _flagged(spark: SparkSession, data_dir: str, keep: bool) -> DataFrame:
    t = Tables(spark, data_dir)
    alerts = distinct_alerts(t.alerts, "title", "source", "created_at")
    return select_by_ids(alerts, t.flagged_ids, keep=keep).select("alert_id", "title", "source", "created_at")


def select_flagged_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct alerts whose id is on the flagged list."""
    return _flagged(spark, data_dir, True)


def drop_flagged_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct alerts whose id is not on the flagged list; null list entries exclude nothing."""
    return _flagged(spark, data_dir, False)


_DISTINCT_ALERTS_SQL = """(SELECT alert_id, any_value(title) AS title, any_value(source) AS source,
  any_value(created_at) AS created_at FROM alerts GROUP BY alert_id)"""
SELECT_FLAGGED_SQL = f"""SELECT * FROM {_DISTINCT_ALERTS_SQL} a
WHERE alert_id IN (SELECT alert_id FROM flagged_ids WHERE alert_id IS NOT NULL)"""
DROP_FLAGGED_SQL = f"""SELECT * FROM {_DISTINCT_ALERTS_SQL} a
WHERE alert_id NOT IN (SELECT alert_id FROM flagged_ids WHERE alert_id IS NOT NULL)"""


def count_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the alerts table, copies included, and distinct alerts."""
    return Tables(spark, data_dir).alerts.agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("alert_id").alias("n_alerts")
    )


COUNT_ALERTS_SQL = "SELECT count(*) AS n_rows, count(DISTINCT alert_id) AS n_alerts FROM alerts"


def train_test_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct alert's hash bucket and its side of the 75/25 split."""
    ids = Tables(spark, data_dir).alerts.select("alert_id").distinct()
    return train_test_split(ids, "alert_id", 75)


TRAIN_TEST_SPLIT_SQL = """
SELECT alert_id, (('0x' || substr(md5('1234:' || alert_id::VARCHAR), 1, 8))::BIGINT % 100)::INTEGER AS bucket,
       CASE WHEN ('0x' || substr(md5('1234:' || alert_id::VARCHAR), 1, 8))::BIGINT % 100 < 75
            THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT alert_id FROM alerts)
"""


def topic_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance of each topic over all distinct alerts."""
    t = Tables(spark, data_dir)
    flags = topic_flags(t.alerts.select("alert_id").distinct(), t.alert_categories, t.alert_infrastructures)
    long = to_long(flags, ["alert_id"], TOPICS)
    counts = long.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_alerts"), F.count_if(F.col("label")).alias("n_positive")
    )
    return counts.select("topic", "n_alerts", "n_positive", (F.col("n_positive") / F.col("n_alerts")).alias("share"))


TOPIC_LABEL_COUNTS_SQL = f"""
WITH f AS ({TOPIC_FLAGS_SQL}),
l AS (UNPIVOT f ON guasto, manutenzione, maltempo, idrico, stradale, telecomunicazioni, elettrico
      INTO NAME topic VALUE label)
SELECT topic, count(*) AS n_alerts, count(*) FILTER (WHERE label) AS n_positive,
       count(*) FILTER (WHERE label) / count(*) AS share
FROM l GROUP BY topic
"""

# ---------------------------------------------------------------------------------------------
# Corpora.


def dictionary_corpus_frame(t: Tables) -> DataFrame:
    """The dictionary corpus of a table folder, as a lazy plan."""
    lex = C.dictionary_lexicon(t.dictionary_pairs)
    return C.dictionary_corpus(t.alerts, t.alert_entries, t.alert_categories, t.alert_infrastructures, lex)


def lemma_corpus_frame(t: Tables) -> DataFrame:
    """The open-vocabulary lemma corpus of a table folder, as a lazy plan."""
    return C.lemma_corpus(
        t.alerts,
        t.alert_entries,
        t.alert_categories,
        t.alert_infrastructures,
        C.stop_lexicon(t.stop_words),
        C.lemma_lexicon(t.lemma_pairs),
    )


def _written(spark: SparkSession, data_dir: str, name: str, corpus: DataFrame) -> DataFrame:
    """Write one CSV corpus per topic under this run's folder and return what was written."""
    path = run_dir(spark, data_tag(data_dir), "corpora", name)
    write_topic_corpora(corpus, path, mode="overwrite")
    return read_topic_corpora(spark, path)


def build_dictionary_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main labelled corpus, written as one CSV per topic and read back."""
    t = Tables(spark, data_dir)
    return _written(spark, data_dir, "dictionary", dictionary_corpus_frame(t))


def build_lemma_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The open-vocabulary labelled corpus, written as one CSV per topic and read back."""
    return _written(spark, data_dir, "lemma", lemma_corpus_frame(Tables(spark, data_dir)))


def build_html_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cause-labelled page corpus, written as one CSV per cause topic and read back."""
    t = Tables(spark, data_dir)
    corpus = C.html_corpus(t.alerts, t.alert_categories, C.stop_lexicon(t.stop_words))
    return _written(spark, data_dir, "html", corpus)


def build_description_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cause-labelled description corpus, written as one CSV per cause topic and read back."""
    t = Tables(spark, data_dir)
    corpus = C.description_corpus(t.alerts, t.alert_categories, C.stop_lexicon(t.stop_words))
    return _written(spark, data_dir, "description", corpus)


def build_html_lemma_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lemmatised page text of every alert, unlabelled."""
    t = Tables(spark, data_dir)
    return C.html_lemma_corpus(t.alerts, C.lemma_lexicon(t.lemma_pairs))


def dictionary_corpus_min_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dictionary corpus restricted to documents of at least eleven tokens, written per topic."""
    corpus = C.min_words(dictionary_corpus_frame(Tables(spark, data_dir)), 11)
    return _written(spark, data_dir, "min_words", corpus)


DICTIONARY_CORPUS_MIN_WORDS_SQL = f"""
SELECT * FROM ({DICTIONARY_CORPUS_SQL}) WHERE len(string_split(text, ' ')) >= 11
"""


def short_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus documents below eleven tokens with their token and character counts."""
    t = Tables(spark, data_dir)
    chunks = C.dictionary_chunks(t.alerts, t.alert_entries, C.dictionary_lexicon(t.dictionary_pairs))
    return C.document_sizes(chunks).where("n_words < 11")


SHORT_DOCUMENTS_SQL = f"""
SELECT alert_id AS id, len(string_split(text, ' '))::INTEGER AS n_words, length(text)::INTEGER AS n_chars
FROM ({DICTIONARY_TEXT_SQL}) WHERE len(string_split(text, ' ')) < 11
"""


def train_test_split_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus alerts split on a hash of their reduced text, so exact copies stay together."""
    docs = dictionary_corpus_frame(Tables(spark, data_dir)).where(F.col("topic") == TOPICS[0])
    b = hash_bucket("text", 1234)
    return docs.select(
        F.col("id").alias("alert_id"),
        b.alias("bucket"),
        F.when(b < 75, F.lit("train")).otherwise(F.lit("test")).alias("split"),
    )


TRAIN_TEST_SPLIT_BY_TEXT_SQL = f"""
SELECT alert_id, (('0x' || substr(md5('1234:' || text), 1, 8))::BIGINT % 100)::INTEGER AS bucket,
       CASE WHEN ('0x' || substr(md5('1234:' || text), 1, 8))::BIGINT % 100 < 75 THEN 'train' ELSE 'test' END AS split
FROM ({DICTIONARY_TEXT_SQL})
"""
