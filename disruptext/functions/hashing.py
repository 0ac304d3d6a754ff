"""The term bucket of Spark ML's HashingTF, computed once per distinct term.

HashingTF puts a term in bucket ``murmur3_x86_32(utf8(term), seed=42) mod n`` (non-negative).
Spark SQL's ``hash`` function hashes strings differently, so jobs that need the bucket of a
term as a column (term counts without dense vectors, naive Bayes from aggregates) compute it
here, on the distinct terms only, and join it back.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ship this module's code with the UDF, so Python workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEED = 42
_M = 0xFFFFFFFF


def _rotl(x: int, r: int) -> int:
    return ((x << r) | (x >> (32 - r))) & _M


def murmur3_32(data: bytes, seed: int = SEED) -> int:
    """MurmurHash3 x86 32-bit of ``data``, as a signed 32-bit integer."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & _M
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (_rotl((k * c1) & _M, 15) * c2) & _M
        h = (_rotl(h ^ k, 13) * 5 + 0xE6546B64) & _M
    tail = data[n:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (_rotl((k * c1) & _M, 15) * c2) & _M
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & _M
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & _M
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def term_bucket_of(term: str, num_features: int) -> int:
    """The HashingTF bucket of one term."""
    return murmur3_32(term.encode("utf-8")) % num_features


def term_bucket(col, num_features: int) -> Column:
    """An Arrow-batched column of HashingTF buckets; use it on distinct terms."""

    @F.pandas_udf("int")
    def bucket(terms: pd.Series) -> pd.Series:
        return terms.map(lambda t: None if t is None else term_bucket_of(t, num_features)).astype("Int32")

    return bucket(F.col(col) if isinstance(col, str) else col)


def bucket_counts(docs: DataFrame, key: str, tokens, num_features: int) -> DataFrame:
    """key, bucket, n: hashed term counts as rows, without building dense vectors.

    Tokens are counted per (key, term) first; buckets are computed for the distinct terms and
    joined back, then counts are summed per (key, bucket).
    """
    tok = F.col(tokens) if isinstance(tokens, str) else tokens
    per_term = docs.select(key, F.explode(tok).alias("term")).groupBy(key, "term").agg(F.count(F.lit(1)).alias("n"))
    terms = per_term.select("term").distinct()
    buckets = terms.select("term", term_bucket("term", num_features).alias("bucket"))
    j = per_term.join(buckets, "term")
    return j.groupBy(key, "bucket").agg(F.sum("n").alias("n"))
