"""Daily counts of alert updates per topic, kept current while entries arrive, late ones included.

Each micro-batch adds its entries to a log partitioned by month, then counts the days it touched again
from the log. A batch may touch hundreds of days, and a folder for each would take longer to write than
the entries. A late entry changes its own day, and copies of an entry count once however far apart they
arrive. Every write replaces only the partitions of its own batch, so a batch that runs again after a stop
leaves the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from disruptext.operators.documents import topic_flags
from disruptext.topics import TOPICS

ACTIVITY_STREAM_SCHEMA = "entry_id long, alert_id long, created_at timestamp_ntz"


def _replace_batch(df: DataFrame, path: str, batch_id: int, *extra: str) -> None:
    out = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", *extra).parquet(path)


def daily_activity(entries: DataFrame, flags: DataFrame) -> DataFrame:
    """day, topic, n_entries, n_alerts from entries (day, alert_id, entry_id) and one flag per topic and alert.

    Entries are counted per alert first, so an alert with very many of them is one row a day after that.
    """
    per_alert = entries.select("day", "alert_id", "entry_id").distinct().groupBy("day", "alert_id").agg(F.count("*").alias("n"))
    counts = per_alert.join(flags, "alert_id").groupBy("day").agg(
        *[F.sum(F.when(F.col(x), F.col("n")).otherwise(0)).alias(f"{x}_entries") for x in TOPICS],
        *[F.count_if(x).alias(f"{x}_alerts") for x in TOPICS],
    )
    rows = [F.struct(F.lit(x).alias("topic"), F.col(f"{x}_entries").alias("n_entries"), F.col(f"{x}_alerts").alias("n_alerts")) for x in TOPICS]
    return counts.select("day", F.inline(F.array(*rows)))


def update_activity(spark: SparkSession, batch: DataFrame, batch_id: int, alerts: DataFrame, categories: DataFrame,
                    infrastructures: DataFrame, state: str) -> None:
    """Apply one micro-batch of entries to the counts under ``state``; entries without a time belong to no day."""
    dated = batch.select("entry_id", "alert_id", F.to_date("created_at").alias("day")).where("day is not null").distinct()
    days = [r["day"] for r in dated.select("day").distinct().collect()]
    if not days:
        return
    monthly = dated.withColumn("month", F.trunc("day", "month")).repartition("month", F.pmod(F.xxhash64("entry_id"), F.lit(8)))
    _replace_batch(monthly, f"{state}/entries", batch_id, "month")
    months = list({day.replace(day=1) for day in days})
    log = spark.read.parquet(f"{state}/entries").where(F.col("month").isin(months) & F.col("day").isin(days) & (F.col("batch_id") <= batch_id))
    flags = topic_flags(alerts.select("alert_id").distinct(), categories, infrastructures)
    _replace_batch(daily_activity(log, flags), f"{state}/counts", batch_id)


def start_activity_stream(entries: DataFrame, alerts: DataFrame, categories: DataFrame, infrastructures: DataFrame,
                          state: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start counting a streaming DataFrame of entries (entry_id, alert_id, created_at) under ``state``."""
    spark = entries.sparkSession

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        update_activity(spark, batch, batch_id, alerts, categories, infrastructures, state)

    w = entries.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def current_activity(spark: SparkSession, state: str) -> DataFrame:
    """day, topic, n_entries, n_alerts: the latest counts of every day and topic with an entry."""
    counts = spark.read.parquet(f"{state}/counts").groupBy("day", "topic").agg(
        F.max_by("n_entries", "batch_id").alias("n_entries"), F.max_by("n_alerts", "batch_id").alias("n_alerts")
    )
    return counts.where("n_entries > 0")
