"""CSV readers and writers for corpora, predictions and small reports.

Corpora are written with a header and every field quoted, one folder per topic, so that a
reader with ``header=True`` and ``multiLine=True`` gets back exactly what was written, commas,
quotes and line breaks inside the text included.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from pyspark.ml.linalg import VectorUDT

# Spark's CSV writer trims values by default; text must round-trip exactly.
_KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_QUOTED = {"header": "true", "quoteAll": "true", "escape": '"', "encoding": "UTF-8", **_KEEP_SPACES}

# Spark reads both an empty unquoted field and ``""`` as null unless the null marker is something
# else; with this marker an unquoted empty field is null and ``""`` is the empty string.
_NULL_MARKER = "\u0000null\u0000"


def _reader(spark: SparkSession):
    return (
        spark.read.option("header", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("nullValue", _NULL_MARKER)
    )


def read_corpus_csv(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame:
    """A headed CSV with every column as a string (or the given schema); records may span lines."""
    reader = _reader(spark)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV whose column types are inferred from the data (an extra pass over the file).

    Whole numbers are bigint, whatever their size, so the type does not change as the data grows.
    """
    df = _reader(spark).option("inferSchema", "true").csv(path)
    return df.withColumns({name: df[name].cast("bigint") for name, kind in df.dtypes if kind == "int"})


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", quote_all: bool = False) -> None:
    """A headed CSV; null is an empty unquoted field and the empty string is ``""``.

    Fields holding a comma, quote or line break are quoted with quotes doubled. ``quote_all``
    quotes every field, which also writes null as ``""``, so use it only without nulls.
    """
    w = df.write.mode(mode).option("header", "true").option("escape", '"').option("encoding", "UTF-8").options(**_KEEP_SPACES)
    if quote_all:
        w = w.option("quoteAll", "true")
    w.csv(path)


def write_topic_corpora(corpus: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One quoted, headed CSV corpus per topic under ``path/topic=<name>``.

    With ``mode='overwrite'`` only the topics present in ``corpus`` are replaced, so a rerun
    after a stop replaces each topic's corpus instead of appending to it. Each text is written once
    for every topic, so the files are compressed (gzip); Spark's readers open them as they are.
    """
    w = corpus.select("id", "text", F.col("label").cast("string").alias("label"), "topic").write
    if mode == "overwrite":
        w = w.option("partitionOverwriteMode", "dynamic")
    w.mode(mode).partitionBy("topic").options(**_QUOTED, compression="gzip").csv(path)


def read_topic_corpora(spark: SparkSession, path: str, topics: Iterable[str] | None = None) -> DataFrame:
    """id, topic, text, label from :func:`write_topic_corpora`; a topic filter prunes folders."""
    df = read_corpus_csv(spark, path, "id bigint, text string, label boolean, topic string")
    if topics is not None:
        df = df.where(F.col("topic").isin(list(topics)))
    return df.select("id", "topic", "text", "label")


def write_predictions(predictions: DataFrame, path: str, mode: str = "errorifexists", by: str | None = None) -> None:
    """Headerless CSV of id, prediction, label; with ``by``, one folder per value (such as topic)."""
    cols = ["id", "prediction", "label"] + ([by] if by else [])
    w = predictions.select(*cols).write.mode(mode).options(**_KEEP_SPACES)
    if by:
        w = w.partitionBy(by)
    w.csv(path)


def write_single_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """A small result as one headed CSV file; array and vector columns are dropped first.

    Only for results whose size is bounded (reports, grids): it runs in one task.
    """
    keep = [f.name for f in df.schema.fields if not isinstance(f.dataType, (ArrayType, VectorUDT, StructType))]
    write_csv(df.select(*keep).coalesce(1), path, mode)


def merge_shards(spark: SparkSession, shards: str | list[str], path: str) -> DataFrame:
    """Write all shard corpora under ``shards`` as one corpus per topic in the new folder ``path``.

    Returns the merged corpora as read from ``path``; duplicates are kept.
    """
    write_topic_corpora(read_topic_corpora(spark, shards), path)
    return read_topic_corpora(spark, path)
