"""From raw documents to token ids: a cleaning pipeline for language-model training text.

Documents without a recognisable language go first, then near copies and documents that repeat
benchmark passages. What is left has its personal data replaced and is encoded. Each stage takes
(spark, docs, data_dir), returns a DataFrame, and reads what the stage before it has written.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from disruptext.llm import bpe, decontaminate, language, near_duplicates, personal_data
from disruptext.session import run_dir
from disruptext.sources.tables import table

# Words of a benchmark item that are enough to tell a copy from chance.
LEAST_WORDS = 5


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share at least one frequent n-gram with a known language.

    Profiles are learned from the labelled documents. Documents without a text or without letters go, as
    do those in a script that no profile has. Without labelled documents none can be recognised.
    """
    profiles = language.learn_profiles(docs)
    found = language.detect_language(docs, profiles, into="_language")
    return found.where(F.col("_language.score") > 0).drop("_language")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Near copies share 80 % of their runs of five words. Of rows that repeat both id and text one stays.
    A document without an id stays only if its group has none with an id, and once for each group.
    """
    # ids of their own, above all others and equal for equal texts, for documents that have none
    own = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64("text"), 2)
    named = docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("long"), own))
    kept = near_duplicates.near_duplicates(named, doc_id="_key", percent=80).where("kept").select(F.col("doc_id").alias("_key")).distinct()
    return named.join(kept, "_key", "left_semi").dropDuplicates(["_key", "text"]).select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no ten words in a row, and no whole item of five to nine words, with the benchmark.

    Shorter items, such as a city's name as an answer, prove nothing: a copied question gives the copy away.
    """
    items = table(spark, data_dir, "benchmark")
    windows = decontaminate.benchmark_windows(items.where(F.regexp_count("text", F.lit(decontaminate.WORD.pattern)) >= LEAST_WORDS))
    found = decontaminate.find_contamination(docs, windows, into="_found")
    return found.where(F.col("_found.n_hit") == 0).drop("_found")


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with e-mail and IP addresses, card and phone numbers replaced by their kind."""
    clean = personal_data.redact_personal_data(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their BPE token ids."""
    return bpe.encode(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_copies),
    ("personal data", replace_personal_data),
    ("BPE encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table documents; each stage's result stays in a new shared folder."""
    folder = run_dir(spark, "corpus", uuid4().hex)
    docs = table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
