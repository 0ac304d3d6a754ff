"""Loading the alert service's tables from a folder of Parquet files, one file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The service's tables, by the file name they are stored under.
ALERT_TABLES = [
    "alerts",
    "alert_entries",
    "alert_categories",
    "alert_infrastructures",
    "lemma_pairs",
    "stop_words",
    "vocabulary",
    "dictionary_pairs",
    "classifications",
    "classification_edits",
    "model_scores",
    "flagged_ids",
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, path).alerts``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return table(self.spark, self.data_dir, name)
