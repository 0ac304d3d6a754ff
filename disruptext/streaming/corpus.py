"""Keeping the dictionary corpus current while alert entries arrive.

Entries stream in (from files, in arrival order); alerts, links and the dictionary are tables.
Each micro-batch, inside ``foreachBatch``:

1. appends its entries to an entry store, under its batch id;
2. recomputes the reduced text of every entry chunk it touched (a chunk is a fixed range of
   entry ids of one alert), from all entries of that chunk so far, and stores the new chunk
   versions under its batch id;
3. rebuilds the text of every touched alert from the latest version of each of its chunks and
   its title, and writes the alert's corpus rows (seven topics) to the corpus log under its
   batch id, or a tombstone when the alert has no text.

The current corpus is the latest batch's rows per alert. Every write replaces only its own
batch partition, so a batch replayed after a stop rewrites the same rows: no loss and no
duplicates. A batch's cost follows the chunks it touches, not the size of the alerts: an alert
holding a large share of all entries costs one chunk rebuild plus one concatenation of its
chunk strings per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from disruptext.functions.text import normalize_text
from disruptext.operators.documents import CHUNK_BITS, ENTRY, alert_texts, chunk_texts, to_long, topic_flags
from disruptext.operators.lookup import LOOKUP, Lexicon
from disruptext.topics import TOPICS

ENTRY_STREAM_SCHEMA = "entry_id long, alert_id long, entry string, created_at timestamp_ntz"

# The entry store is also partitioned by ranges of 2**RANGE_BITS entry ids. Entry ids follow
# arrival, so a batch touches the newest ranges only, and reading a batch's chunks prunes the
# store to those range folders instead of scanning every entry received so far.
RANGE_BITS = 20


def _clean(c):
    return normalize_text(c)


def _write_partition(df: DataFrame, path: str, batch_id: int, *extra: str) -> None:
    df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch_id", *extra).parquet(path)


def _keys_for_join(keys: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """The batch's key set, broadcast when its checked size allows."""
    return F.broadcast(keys) if keys.count() <= max_rows else keys


def update_corpus(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    alerts: DataFrame,
    categories: DataFrame,
    infrastructures: DataFrame,
    dictionary: Lexicon,
    state: str,
) -> None:
    """Apply one micro-batch of entries to the corpus state under ``state``."""
    entries_path, chunks_path, corpus_path = f"{state}/entries", f"{state}/chunks", f"{state}/corpus"
    new = batch.select("entry_id", "alert_id", "entry").withColumn("chunk", F.shiftright("entry_id", CHUNK_BITS))
    new = new.withColumn("id_range", F.shiftright("entry_id", RANGE_BITS))
    _write_partition(new, entries_path, batch_id, "id_range")
    mine = spark.read.parquet(entries_path).where(F.col("batch_id") == batch_id)
    # A handful of values: the id ranges one batch of arrivals spans.
    ranges = [r["id_range"] for r in mine.select("id_range").distinct().collect()]
    store = spark.read.parquet(entries_path).where((F.col("batch_id") <= batch_id) & F.col("id_range").isin(ranges))
    touched = _keys_for_join(mine.select("alert_id", "chunk").distinct())
    ents = store.join(touched, ["alert_id", "chunk"], "left_semi")
    fresh = chunk_texts(None, ents, _clean, [(dictionary, LOOKUP)]).where(F.col("kind") == ENTRY)
    _write_partition(fresh, chunks_path, batch_id)

    alert_ids = _keys_for_join(touched.select("alert_id").distinct())
    versions = spark.read.parquet(chunks_path).where(F.col("batch_id") <= batch_id).join(alert_ids, "alert_id", "left_semi")
    latest = versions.groupBy("alert_id", "kind", "chunk").agg(F.max_by("text", "batch_id").alias("text"))
    titles = chunk_texts(alerts.join(alert_ids, "alert_id", "left_semi"), None, _clean, [(dictionary, LOOKUP)])
    texts = alert_texts(latest.unionByName(titles)).where(F.col("text") != "")
    flagged = topic_flags(texts, categories, infrastructures)
    rows = to_long(flagged, ["alert_id", "text"], TOPICS).select(
        F.col("alert_id").alias("id"), "topic", "text", F.col("label").cast("boolean"), F.lit(False).alias("deleted")
    )
    gone = alert_ids.join(texts, "alert_id", "left_anti").select(
        F.col("alert_id").alias("id"),
        F.lit(None).cast("string").alias("topic"),
        F.lit(None).cast("string").alias("text"),
        F.lit(None).cast("boolean").alias("label"),
        F.lit(True).alias("deleted"),
    )
    _write_partition(rows.unionByName(gone), corpus_path, batch_id)


def start_corpus_stream(
    entries: DataFrame,
    alerts: DataFrame,
    categories: DataFrame,
    infrastructures: DataFrame,
    dictionary: Lexicon,
    state: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start maintaining the corpus under ``state`` from a streaming DataFrame of entries."""
    spark = entries.sparkSession

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        update_corpus(spark, batch, batch_id, alerts, categories, infrastructures, dictionary, state)

    w = entries.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def current_corpus(spark: SparkSession, state: str) -> DataFrame:
    """id, topic, text, label: the latest rows of every alert in the corpus log."""
    log = spark.read.parquet(f"{state}/corpus")
    last = log.groupBy("id").agg(F.max("batch_id").alias("batch_id"))
    return log.join(last, ["id", "batch_id"]).where(~F.col("deleted")).select("id", "topic", "text", "label")
