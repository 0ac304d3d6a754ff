"""Jobs that move the alert tables between formats: slices, columnar round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from disruptext.operators.slices import with_slices
from disruptext.plans.corpus_jobs import dictionary_corpus_frame
from disruptext.session import data_tag, run_dir
from disruptext.sources.snapshots import parquet_roundtrip
from disruptext.sources.tables import Tables


def extract_alerts_in_slices(spark: SparkSession, data_dir: str, n: int = 16) -> DataFrame:
    """Every alert row exactly once, copies included, with its slice of 16 id ranges."""
    return with_slices(Tables(spark, data_dir).alerts, "alert_id", n)


def corpus_parquet_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dictionary corpus stored as Parquet and read back unchanged."""
    corpus = dictionary_corpus_frame(Tables(spark, data_dir))
    path = run_dir(spark, data_tag(data_dir), "corpora", "dictionary_parquet")
    return parquet_roundtrip(corpus, path, mode="overwrite")
