"""Tokens, hashed term counts and label indexes, with Spark ML's feature transformers."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer, StringIndexerModel, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tokenize(df: DataFrame, col: str, out: str = "tokens") -> DataFrame:
    """Lower-case tokens split at runs of whitespace, empty ones dropped; null reads as empty."""
    src = df.withColumn("_text", F.coalesce(F.col(col), F.lit("")))
    tok = RegexTokenizer(inputCol="_text", outputCol=out, pattern="\\s+", gaps=True, toLowercase=True)
    return tok.transform(src).drop("_text")


def tokenize_simple(df: DataFrame, col: str, out: str = "tokens") -> DataFrame:
    """Lower-case tokens split at every single whitespace character, so doubled or leading
    whitespace gives empty tokens; null reads as empty."""
    src = df.withColumn("_text", F.coalesce(F.col(col), F.lit("")))
    return Tokenizer(inputCol="_text", outputCol=out).transform(src).drop("_text")


def hash_term_counts(df: DataFrame, key: str, terms: str, num_features: int) -> DataFrame:
    """key, bucket, n: raw term counts in HashingTF buckets, one row per non-empty bucket.

    No weighting or normalisation; the counts of a row add up to its number of terms.
    """
    vec = HashingTF(inputCol=terms, outputCol="_tf", numFeatures=num_features).transform(df.select(key, terms))
    cells = vec.select(key, F.posexplode(vector_to_array("_tf")).alias("bucket", "n"))
    return cells.where(F.col("n") > 0).select(key, F.col("bucket").cast("int"), F.col("n").cast("long"))


def index_labels(df: DataFrame, col: str, out: str = "label_index") -> StringIndexerModel:
    """A fitted indexer numbering the values of ``col`` by descending frequency, ties by value."""
    return StringIndexer(inputCol=col, outputCol=out, stringOrderType="frequencyDesc").fit(df)


def decode_labels(df: DataFrame, model: StringIndexerModel, col: str = "label_index", out: str = "decoded") -> DataFrame:
    """Label numbers mapped back to the values through the fitted indexer's labels."""
    return IndexToString(inputCol=col, outputCol=out, labels=model.labels).transform(df)
