"""Lexicon files: whitespace-separated lines read and written in line order.

Line order carries meaning (the first line for a form wins), so reading numbers the lines in
file order and writing sorts by that number. Lexicons have a bounded size, which is what lets a
whole file be read as one value before it is split into lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Column names of each kind of lexicon file, in line order.
LEXICON_KINDS = {
    "lemmas": ["lemma", "form"],
    "dictionary": ["form", "lemma"],
    "stop_words": ["word"],
    "forms": ["form"],
    "vocabulary": ["term", "n"],
}


def read_lexicon(spark: SparkSession, path: str, kind: str = "lemmas", skip_header: bool = False) -> DataFrame:
    """ord, then the kind's columns: one row per non-blank line, numbered from 1 in file order.

    Each line is split at runs of whitespace. Several files are taken in file-name order.
    ``skip_header`` drops the first line of each file (a timestamp line in older exports).
    """
    cols = LEXICON_KINDS[kind]
    files = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("f"), "value")
    lines = files.select("f", F.posexplode(F.split("value", "\r?\n")).alias("line_no", "line"))
    if skip_header:
        lines = lines.where(F.col("line_no") > 0)
    parts = F.split(F.trim(F.regexp_replace("line", "[ \\t\\r\\f\\x0B]+", " ")), " ")
    lines = lines.where(F.trim(F.col("line")) != "").select("f", "line_no", parts.alias("p"))
    w = Window.orderBy("f", "line_no")
    out = lines.select(
        F.row_number().over(w).cast("long").alias("ord"),
        *[F.get(F.col("p"), i).alias(c) for i, c in enumerate(cols)],
    )
    if kind == "vocabulary":
        out = out.withColumn("n", F.col("n").cast("long"))
    return out


def write_lexicon(df: DataFrame, path: str, cols: tuple[str, str] = ("form", "lemma"), mode: str = "errorifexists") -> None:
    """Write space-separated lines in ``ord`` order as one text file."""
    lines = df.orderBy("ord").select(F.concat_ws(" ", *cols).alias("value"))
    lines.coalesce(1).write.mode(mode).text(path)


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """word: one per line, padding spaces kept as in the file."""
    return spark.read.text(path).select(F.col("value").alias("word")).where(F.trim("word") != "")
