"""Reading the alert service's relational store over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """One relational table (or a parenthesised query with an alias) as a DataFrame."""
    return spark.read.jdbc(url, table, properties=properties or {})


def read_jdbc_sharded(spark: SparkSession, url: str, table: str, key: str, n: int = 16,
                      properties: dict[str, str] | None = None) -> DataFrame:
    """The table read as ``n`` parallel slices on contiguous ranges of a numeric key.

    The bounds come from one MIN/MAX query. Spark's first and last slices are open-ended, so
    every row is read exactly once whatever the bounds, unlike fixed-size offset pages.
    """
    props = properties or {}
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b", properties=props).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return read_jdbc_table(spark, url, table, props)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1, numPartitions=n,
                           properties=props)
