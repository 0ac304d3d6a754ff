"""Readers for plain text: whole files as documents, and unquoted delimited lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_documents(spark: SparkSession, path: str) -> DataFrame:
    """file_name, text: each file under ``path`` as one document, every character kept.

    The file name is the bare name, without folders. A file is one value, so this suits
    documents, not logs of unbounded size. Spark's file scans skip zero-length files, so those
    are taken from the folder listing and added as empty documents.
    """
    df = spark.read.text(path, wholetext=True)
    docs = df.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("text"))
    empty = _empty_files(spark, path)
    if empty:
        docs = docs.unionByName(spark.createDataFrame([(n, "") for n in empty], "file_name string, text string"))
    return docs


def _empty_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible zero-length files under ``path``, from the file system listing.

    The folders' plain listing is taken, because a listing with locations also asks for the owner and
    permissions of each file, which starts a process per file on a local file system.
    """
    jvm = spark.sparkContext._jvm
    top = jvm.org.apache.hadoop.fs.Path(path)
    fs = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out, folders = [], [top]
    while folders:
        for st in fs.listStatus(folders.pop()):
            if st.isDirectory():
                folders.append(st.getPath())
            elif st.getLen() == 0 and not (name := st.getPath().getName()).startswith((".", "_")):
                out.append(name)
    return out


def read_delimited_lines(spark: SparkSession, path: str, names: tuple[str, str, str] = ("id", "text", "category")) -> DataFrame:
    """Unquoted lines cut at their first two commas into three columns; missing parts are null.

    The third column keeps the rest of the line, further commas included, and spaces are kept.
    """
    parts = F.split(F.col("value"), ",", 3)
    return spark.read.text(path).select(*[F.try_element_at(parts, F.lit(i + 1)).alias(n) for i, n in enumerate(names)])
