"""Deterministic train/test splits and cross-validation folds.

A split is a filter on a hash bucket of a seed and a key, so it does not depend on row order,
partitioning or repeated runs, unlike ``randomSplit``. Splitting on the text instead of the id
keeps exact copies of a document on the same side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_bucket(key, seed: int = 1234, buckets: int = 100) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') as an unsigned number, modulo ``buckets``."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % buckets).cast("int")


def train_test_split(df: DataFrame, key: str, train_percent: int = 75, seed: int = 1234) -> DataFrame:
    """``df`` with bucket (0-99) and split ('train' below ``train_percent``, else 'test')."""
    b = hash_bucket(key, seed)
    return df.withColumn("bucket", b).withColumn(
        "split", F.when(F.col("bucket") < train_percent, F.lit("train")).otherwise(F.lit("test"))
    )


def fold_column(key, folds: int = 10, seed: int = 99) -> Column:
    """A fold number 0..folds-1 from a hash of the key, independent of partitioning."""
    return hash_bucket(key, seed, folds)
