"""Jobs that build and measure vocabularies: frequencies, ranked terms, expanded dictionaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from disruptext.operators import corpus as C
from disruptext.operators import lexicon as L
from disruptext.operators.documents import dictionary_coverage as coverage_per_alert
from disruptext.operators.split import hash_bucket
from disruptext.plans.corpus_jobs import ALERT_DOCUMENTS_SQL, LEMMA_TEXT_SQL
from disruptext.session import data_tag, run_dir, shared_root
from disruptext.sources.lexicon import write_lexicon
from disruptext.sources.tables import Tables


def _lemma_tokens(t: Tables) -> DataFrame:
    return C.lemma_tokens(t.alerts, t.alert_entries, C.stop_lexicon(t.stop_words), C.lemma_lexicon(t.lemma_pairs))


def expand_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked vocabulary expanded with every inflected form, also written as text lines."""
    t = Tables(spark, data_dir)
    out = L.expand_dictionary(t.vocabulary, t.lemma_pairs)
    write_lexicon(out, run_dir(spark, data_tag(data_dir), "lexicons", "expanded_dictionary"), mode="overwrite")
    return out


def _expand_sql(vocab: str) -> str:
    return f"""
WITH v AS ({vocab}),
r AS (SELECT rank, 0 AS kind, 0 AS lord, term AS form, term AS lemma FROM v
      UNION ALL
      SELECT v.rank, 1, l.ord, l.form, v.term FROM v JOIN lemma_pairs l ON l.lemma = v.term)
SELECT row_number() OVER (ORDER BY rank, kind, lord) AS ord, form, lemma FROM r
"""


# Each ranked term to itself, then each of its lemma-table forms in table order.
EXPAND_VOCABULARY_SQL = _expand_sql("SELECT rank, term FROM vocabulary")


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of every lemma across the lemma corpus, once per alert."""
    return L.count_terms(_lemma_tokens(Tables(spark, data_dir)))


TERM_FREQUENCIES_SQL = f"""
SELECT term, count(*) AS n FROM (SELECT unnest(string_split(text, ' ')) AS term FROM ({LEMMA_TEXT_SQL}))
GROUP BY term
"""


def stem_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of word stems across the normalised alert documents."""
    t = Tables(spark, data_dir)
    return L.stem_frequencies(C.document_chunks(t.alerts, t.alert_entries))


STEM_FREQUENCIES_SQL = f"""
WITH tok AS (
  SELECT unnest(list_filter(string_split(trim(lower(regexp_replace(document, '[^a-zA-Z0-9_]+', ' ', 'g'))), ' '),
                            lambda x: x <> '')) AS term
  FROM ({ALERT_DOCUMENTS_SQL})),
s AS (SELECT term, regexp_extract(term, '(ando|are|ano|ato|ati|a|e|i|o)$', 1) AS suf FROM tok)
SELECT CASE WHEN length(suf) > 0 AND length(term) - length(suf) >= 3
            THEN substring(term, 1, length(term) - length(suf)) ELSE term END AS stem,
       count(*) AS n
FROM s GROUP BY 1
"""


def top_terms(spark: SparkSession, data_dir: str, k: int = 245, min_count: int = 1) -> DataFrame:
    """The most frequent corpus lemmas as a ranked vocabulary of fixed size."""
    return L.top_terms(L.count_terms(_lemma_tokens(Tables(spark, data_dir))), k, min_count)


TOP_TERMS_SQL = f"""
SELECT (row_number() OVER (ORDER BY n DESC, term))::INTEGER AS rank, term, n
FROM ({TERM_FREQUENCIES_SQL}) WHERE n >= 1 ORDER BY n DESC, term LIMIT 245
"""


def training_split_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expanded dictionary built from training-split documents only."""
    t = Tables(spark, data_dir)
    train = _lemma_tokens(t).where(hash_bucket("alert_id", 1234) < 75)
    shared_root(spark)
    # the expansion reads the ranked terms several times
    ranked = L.top_terms(L.count_terms(train), 245, 1).checkpoint()
    return L.expand_dictionary(ranked, t.lemma_pairs)


TRAINING_SPLIT_VOCABULARY_SQL = _expand_sql(f"""
SELECT (row_number() OVER (ORDER BY n DESC, term))::INTEGER AS rank, term FROM (
  SELECT term, count(*) AS n FROM (
    SELECT unnest(string_split(text, ' ')) AS term FROM ({LEMMA_TEXT_SQL})
    WHERE ('0x' || substr(md5('1234:' || alert_id::VARCHAR), 1, 8))::BIGINT % 100 < 75)
  GROUP BY term) ORDER BY n DESC, term LIMIT 245
""")


def dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each alert's normalised tokens that the closed dictionary keeps."""
    t = Tables(spark, data_dir)
    return coverage_per_alert(t.alerts, t.alert_entries, C.dictionary_lexicon(t.dictionary_pairs))


DICTIONARY_COVERAGE_SQL = f"""
WITH forms AS (SELECT list(DISTINCT form) AS f FROM dictionary_pairs),
tok AS (SELECT alert_id, list_filter(string_split(trim(lower(regexp_replace(document, '[^a-zA-Z0-9_]+', ' ', 'g'))), ' '),
                                     lambda x: x <> '') AS t FROM ({ALERT_DOCUMENTS_SQL}))
SELECT alert_id, len(t)::BIGINT AS n_tokens, len(list_filter(t, lambda x: list_contains(forms.f, x)))::BIGINT AS n_kept,
       CASE WHEN len(t) > 0 THEN len(list_filter(t, lambda x: list_contains(forms.f, x))) / len(t) END AS coverage
FROM tok, forms
"""


def approx_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent lemmas of the lemma corpus with counts within T/2000, from mergeable summaries."""
    return L.heavy_hitters(_lemma_tokens(Tables(spark, data_dir)), "term", support=1e-3, error=5e-4)
